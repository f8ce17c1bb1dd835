"""Main text of made-up web pages."""

from __future__ import annotations

from collections import Counter

import pytest

from riskloom.llm import main_text

BODY = ("<p>The first long paragraph, with commas, says a lot. It goes on, and on.</p>"
        "<p>Another one follows here, and it has <b>more</b> to say, too.</p>")
TEXT = "The first long paragraph, with commas, says a lot. It goes on, and on.\nAnother one follows here, and it has more to say, too."
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>"


# Made-up pages.
@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<nav>a</nav><footer>b</footer>", ""),
    ("<html><head><title>t</title><style>p{}</style></head><body><header>top</header><ul class='menu'><li>x</ul><article><h1>Head &amp; more</h1>"
     "<p>First,  long\n <b>bold</b> words. And so on.<p>Second&nbsp;one, here.</p><div class='comments'><p>I disagree, strongly.</p></div></article>"
     "<aside>side</aside><script>var a='<p>no</p>';</script></body></html>", "Head & more\nFirst, long bold words. And so on.\nSecond one, here."),
])
def test_extracted_text(html, text):
    assert main_text.main_text(html or "") == text


@pytest.mark.parametrize("opening, closing", [
    ("<div class='content has-sidebar'>", "</div>"), ("<div class='post comments-closed'>", "</div>"), ("<div class='share-price-report'>", "</div>"),
    ("<form action='/'><input name=q><label>Search</label><button>Go</button>", "</form>"), ("<div class='widget'>", "</div>"), ("<div hidden>", "</div>"),
    ("<table><tr><td>", "</td></tr></table>"), ("", ""),
])
def test_wrappers_do_not_hide_the_article(opening, closing):
    assert main_text.main_text(f"<body>{MENU}{opening}{BODY}{closing}<footer>Imprint</footer></body>") == TEXT


def test_paragraphs_stay_whole_around_inline_elements():
    page = "<article><p>See the <a class='related'>linked page</a> here,<script>x()</script> and go<button>Go</button> on.</p></article>"
    assert main_text.main_text(page) == "See the linked page here, and go on."


@pytest.mark.parametrize("tag", ["div", "section"])
def test_path_ratios_decide_without_names(tag, monkeypatch):
    """Nothing but the ratios tells the notices and the link list of this page from its article."""
    page = (f"<body><{tag}>Small files help us</{tag}><{tag}><ul><li><a>One</a></li><li><a>Two</a></li></ul></{tag}>"
            f"<{tag}><{tag}><h1>Title</h1></{tag}><{tag}>{BODY}<ul><li>short</li><li>list</li></ul></{tag}></{tag}><{tag}>All rights</{tag}></body>")
    assert main_text.main_text(page) == f"Title\n{TEXT}\nshort\nlist"
    monkeypatch.setattr(main_text, "path_ratios", lambda page, aside: ([1.0] * len(page.blocks), [0.0] * len(page.blocks)))
    assert "Small files" in main_text.main_text(page)


def test_named_parts_inside_the_article_are_left_out():
    page = f"<body>{MENU}<div class='post'>{BODY}<div class='ad-banner'><p>Buy this, now.</p></div><div id='comments'><p>I disagree, strongly.</p></div></div></body>"
    assert main_text.main_text(page) == TEXT


def test_deep_and_unclosed_markup():
    deep = "<div>" * 20_000 + BODY
    assert main_text.main_text(deep) == TEXT
    assert main_text.main_text("<p>a, b.<p>c, d.<li>e</b></i></div></p") .startswith("a, b.\nc, d.")


def test_table_of_pages(spark):
    rows = [(1, "u", f"<body>{MENU}{BODY}</body>", "x", 1, "y"), (1, "u", f"<body>{MENU}{BODY}</body>", "x", 1, "y"), (2, None, None, "x", 1, "y"),
            (None, "v", "", "x", 1, "y"), (3, "w", "<p>" + "word, " * 200_000 + "</p>", "x", 1, "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int, page string").repartition(3)
    got = Counter(tuple(r) for r in main_text.extract_main_text(pages).collect())
    long = ("word, " * 200_000).strip()
    assert got == Counter({(1, "u", TEXT, len(TEXT)): 2, (2, None, "", 0): 1, (None, "v", "", 0): 1, (3, "w", long, len(long)): 1})
    assert main_text.extract_main_text(pages.where("page_id = 9")).count() == 0
