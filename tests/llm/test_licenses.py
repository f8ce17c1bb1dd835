"""License scan against a plain search for phrases; notices with changed words. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from riskloom.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, id string, row int, w string, label int, run string, n_words int"


def scan(spark, texts: list, **options) -> list:
    return licenses.scan_licenses(spark.createDataFrame([(k, t, "x", 1, "y", 2, "z", 3) for k, t in texts], DOCS).repartition(3), **options).collect()


def test_phrases_equal_plain_search(spark):
    rng = random.Random(5)
    words = ["MIT", "license", "License.", "apache", "general", "public", "GENERAL-public", "é", "mit\x00license"]
    texts = [(k, " ".join(rng.choice(words) for _ in range(rng.randrange(40)))) for k in range(150)]
    texts += [(200, None), (201, ""), (202, "..."), (203, "license"), (7, "mit license"), (7, "mit license"), (None, "apache license"),
              (204, "mit license " * 20_000)]
    phrases = {p.label: p.text.split() for p in licenses.PHRASES}
    want = Counter()
    for key, text in texts:
        w = WORD.findall((text or "").lower())
        hits = [(i, label) for label, p in phrases.items() for i in range(len(w)) if w[i:i + len(p)] == p]
        at = [i for i, _ in hits]
        want[key, len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits}))] += 1
    got = scan(spark, texts)
    assert Counter(tuple(r)[:6] for r in got) == want
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 for r in got)


def test_notices_survive_changed_added_and_missing_words(spark):
    grant = licenses.NOTICES[0].text.split()
    changed = [*grant[:9], "whatsoever", *grant[9:13], *grant[14:]]  # one word added, another missing
    scattered = [w if k % 3 else "other" for k, w in enumerate(grant)]
    texts = [(1, "Intro. " + " ".join(grant)), (2, " ".join(changed)), (3, " ".join(scattered)), (4, " ".join(grant[:8])),
             (5, "Licensed under CC BY-NC 4.0.")]
    got = {r.doc_id: r for r in scan(spark, texts)}
    assert [got[k].labels for k in range(1, 6)] == ["mit", "mit", "", "", "cc-by,cc-by-nc"]
    assert got[1].score == 1 and 0.8 <= got[2].score < 1 and got[3].score == 0 and 0 < got[4].score < 0.8
    assert all(r.n_base == 0 and r.base_labels == "" for r in got.values())


def test_own_templates_and_empty_table(spark):
    own = (licenses.Template("a", "one two one two"),)
    got = scan(spark, [(1, "one two one two one two"), (2, "one two one")], phrases=own, notices=())
    assert {r.doc_id: (r.n_base, r.first_word, r.last_word) for r in got} == {1: (2, 0, 2), 2: (0, None, None)}
    assert scan(spark, []) == []
