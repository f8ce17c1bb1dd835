"""Corpus operators against plain calculations on small, made-up documents."""

from __future__ import annotations

import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm import (components, decontamination, exact_duplicates, language, main_text, markov, near_duplicates, packing, quality,
                          sharding)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, row int, n int, component string"
WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "l")]


def prose(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(size))


def frame(spark, texts: dict[int, str | None] | list[tuple[int | None, str | None]], lang=lambda k: "aa", source=lambda k: "web"):
    """Documents with extra columns whose names the operators also use inside."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame([(k, t, lang(k), source(k), 0, "x", 1, 2, "y") for k, t in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def odd_texts() -> dict[int, str | None]:
    """Nulls, empty and wordless texts, copies, near copies, a very long text and a repeated passage."""
    base, passage = prose(1, 200), prose(2, 70)
    changed = base.split()
    changed[50] = "other"
    return {1: None, 2: "", 3: " \n\t", 4: "one two", 5: "ONE two", 6: base, 7: base.upper(), 8: " ".join(changed), 9: base,
            10: prose(3, 30_000), 11: f"{prose(4, 40)} {passage} {prose(5, 30)}", 12: f"{prose(6, 90)} {passage}", 13: "é É é", 14: "12 ... !!",
            15: prose(7, 60), 16: "the the " * 80, 17: "the the " * 90}


def sets(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_exact_duplicates(spark, odd_texts):
    want = {}
    groups = defaultdict(list)
    for k, t in odd_texts.items():
        groups[(t or "").encode().lower()].append(k)
    for text, ids in groups.items():
        want |= {k: (max(ids), len(ids), k == max(ids), hashlib.sha256(text).hexdigest()) for k in ids}
    for key_bytes in (32, 1, 0):  # a short key makes different texts collide
        got = exact_duplicates.exact_duplicates(frame(spark, odd_texts), key_bytes=key_bytes).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_late_copies_meet_the_kept_state(spark):
    from riskloom import workspace

    root = workspace.fresh_folder(spark, "t")
    for batch in ({1: "A b", 2: "c"}, {5: "a B"}, {3: "a b"}):  # each run restarts the stream on its checkpoint
        exact_duplicates.fingerprints(frame(spark, batch).select("doc_id", "text").withColumnRenamed("doc_id", "id")).write.mode("append").parquet(f"{root}/in")
        stream = exact_duplicates._stateful_session(spark).readStream.schema(exact_duplicates.FINGERPRINT).parquet(f"{root}/in")
        exact_duplicates.start_digest_state(stream, f"{root}/groups", f"{root}/state").awaitTermination()
    assert sorted((r.n, r.id) for r in exact_duplicates.current_groups(spark, f"{root}/groups").collect()) == [(1, 2), (3, 5)]


def components_of(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_near_duplicates(spark, odd_texts):
    rng, base = random.Random(9), prose(8, 120).split()
    texts = dict(odd_texts)
    for k in range(100, 180):  # a cloud of copies around the limit of similarity
        copy = list(base)
        for at in rng.sample(range(120), rng.randint(0, 5)):
            copy[at] = f"new{k}x{at}"
        texts[k] = " ".join(copy)
    held = {k: sets(t) for k, t in texts.items()}
    links = [(a, b) for a, b in combinations(held, 2) if held[a] and held[b] and 100 * len(held[a] & held[b]) >= 85 * len(held[a] | held[b])]
    want = components_of(held, links)
    got = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(held[k]), want[k], want[k] == k) for k in held}


def test_documents_of_80_percent_similarity_are_dropped(spark):
    base = prose(60, 120).split()
    texts = {1: " ".join(base), 2: " ".join("new" if k in (40, 80) else w for k, w in enumerate(base)), 3: prose(61, 120)}
    assert 0.8 < len(sets(texts[1]) & sets(texts[2])) / len(sets(texts[1]) | sets(texts[2])) < 0.85
    assert {r.doc_id for r in near_duplicates.keep_one_of_each(spark, frame(spark, texts), "").collect()} == {1, 3}


def test_components_of_random_graphs(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(0, k) for k in range(400, 460)] + [(7, 7)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == components_of(nodes, [x for x in links if x[0] != x[1]])


def test_benchmark_items_are_found_inside_long_texts(spark, odd_texts):
    items = {1: prose(21, 30), 2: prose(22, 400), 3: "rare pair", 4: None, 5: "...", 6: prose(23, 30), 7: prose(24, 30)}
    part = items[7].split()
    texts = odd_texts | {50: f"{prose(30, 5000)} {items[1].upper().replace(' ', ', ')} {prose(31, 5000)}", 51: f"{items[2]} {prose(32, 50)}",
                         52: f"a rare pair b {items[6]}", 53: " ".join(part[:28]), 54: " ".join(part[:15])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = decontamination.contained_items(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(50, 1), (51, 2), (52, 3), (52, 6), (53, 7)]
    assert {(r.n_found, r.n_shingles) for r in got if r.item_id == 7} == {(24, 26)}


def test_packing_keeps_every_token_once(spark, odd_texts):
    from tokenizers import Tokenizer

    texts = odd_texts | {60: "a <|endoftext|> b", 61: "ÀÉ 漢字 \n\n  x"}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for k, t in texts.items()}
    rows = packing.packed(frame(spark, texts, source=lambda k: None if k == 4 else f"s{k % 3}")).collect()
    assert all(r.ids == ids[r.doc_id][r.start:r.start + r.length] and r.doc_tokens == len(ids[r.doc_id]) for r in rows)
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    for spans, end in [(pieces[k], len(ids[k])) for k in ids] + [(spans, None) for spans in places.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == end if end else at <= 1024 and at & (at - 1) == 0


def test_very_long_runs_are_packed_whole(spark):
    from tokenizers import Tokenizer

    texts = {1: " " * 2_000_000, 2: "\n" * 1_200_000 + "end", 3: "a" * 300_000, 4: "word" + "\t " * 600_000 + "next"}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(dict)
    for r in packing.packed(frame(spark, texts)).select("doc_id", "start", "ids").collect():
        pieces[r.doc_id][r.start] = r.ids
    for k, text in texts.items():
        assert [x for start in sorted(pieces[k]) for x in pieces[k][start]] == tokenizer.encode(text, add_special_tokens=False).ids + [0]


def test_windows_follow_the_mixture(spark):
    texts = {k: prose(k, 60) for k in range(600)}
    sources = lambda k: "big" if k % 3 else "small"
    share = defaultdict(Counter)
    for r in packing.packed(frame(spark, texts, source=sources)).collect():
        share[r.sequence_id][sources(r.doc_id)] += r.length
    full = [c for c in share.values() if sum(c.values()) == 1024]
    assert len(full) > 20 and all(abs(c["small"] / 1024 - 1 / 3) < 0.3 for c in full)
    assert abs(sum(c["small"] for c in full[:10]) / 10_240 - 1 / 3) < 0.06


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcdeo", "bb": "klmnou", "cc": "éèçaui"}
    make = lambda k: " ".join("".join(random.Random(k * 100 + w).choices(letters[sorted(letters)[k % 3]], k=5)) for w in range(20))
    texts = {k: make(k) for k in range(300)} | {900: None, 901: "", 902: "123 !?"}
    got = {r.doc_id: r for r in language.document_languages(frame(spark, texts, lang=lambda k: sorted(letters)[k % 3] if k % 7 else None)).collect()}
    assert all(got[k].held_out == (zlib.crc32(str(k).encode()) % 4 == 2) for k in texts)
    assert all((got[k].lang_pred, got[k].score) == ("und", 0) for k in (900, 901, 902))
    assert all(got[k].lang_pred == sorted(letters)[k % 3] and 0 <= got[k].score <= 1 for k in range(300))


def test_language_sample_is_bounded_without_ids(spark):
    rows = [(None, "same text" if k % 2 else f"text {k}", "aa") for k in range(6000)] + [(k, f"own {k}", "bb") for k in range(3000)]
    labelled = spark.createDataFrame(rows, "id long, text string, lang string").repartition(3)
    got = Counter(r.lang for r in language.training_sample(labelled, 9000, language.LanguageParams(train_rows=900)).collect())
    assert 480 < got["aa"] < 720 and 220 < got["bb"] < 380


def test_shards_are_even_and_keep_copies_together(spark):
    texts = {k: prose(k, 5) for k in range(300)} | {k: prose(k // 3, 4) for k in range(1000, 1060)} | {k: "hot" for k in range(2000, 2180)} | {3000: None}
    rows = sharding.balanced_shards(frame(spark, texts)).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
    assert len(rows) == len(texts) and len(shards) == 40
    assert all(sorted(s) == list(range(len(s))) for s in shards.values()) and {len(s) for s in shards.values()} <= {13, 14}
    places = defaultdict(set)
    for r in rows:
        places[texts[r.doc_id]].add(r.shard)
    assert sum(len(places[texts[k]]) > 1 for k in range(1000, 1060, 3)) <= 2 and len(places["hot"]) <= 22


@pytest.mark.parametrize("hot, pairs, free", [(1334, 300, 2066), (1334, 1333, 0), (0, 2000, 0), (4000, 0, 0)])
def test_shards_gather_large_groups_and_full_tables(spark, hot, pairs, free):
    """A group of a third of all rows fills 14 of 40 shards of 100 rows, and pairs stay together though no shard has room to spare."""
    texts = ["hot"] * hot + [f"pair {k // 2}" for k in range(2 * pairs)] + [f"free {k}" for k in range(free)]
    rows = sharding.balanced_shards(frame(spark, dict(enumerate(texts)))).collect()
    places, sizes = defaultdict(set), Counter(r.shard for r in rows)
    for r in rows:
        places[texts[r.doc_id]].add(r.shard)
    assert set(sizes.values()) == {100} and len(sizes) == 40 and len({(r.shard, r.slot) for r in rows}) == 4000
    assert len(places["hot"]) == -(-hot // 100)
    assert sum(len(places[f"pair {k}"]) > 1 for k in range(pairs)) <= 20  # shards with an odd number of rows left


def test_likelihood_counts_and_gain(spark, odd_texts):
    make = lambda k: " ".join(random.Random(k).choices(WORDS[:60] if k % 2 else WORDS[60:], k=40))
    texts = odd_texts | {k: make(k) for k in range(100, 400)}
    tokens = {k: (t or "").encode().lower().split() + [None] for k, t in texts.items()}
    counts = Counter(w for k, ws in tokens.items() if zlib.crc32(str(k).encode()) % 10 for w in ws)
    total, types = sum(counts.values()), len(counts)
    params = markov.MarkovParams(states=3, symbols=60, known_words=100, passes=2)
    got = {r.doc_id: r for r in markov.text_likelihoods(frame(spark, texts), params=params).collect()}
    for k, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in ws)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert got[k].base_score == pytest.approx(base)
    held = [r for r in got.values() if r.held_out and r.doc_id >= 100]
    assert sum(r.score - r.base_score for r in held) > 5 * len(held)


def test_forward_recursion_sums_all_paths():
    rng = np.random.default_rng(1)
    share = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(rng.random(shape))
    model = markov.HiddenMarkov(share(3), share(3, 3), share(3, 5).T)
    texts = [np.array(t, np.uint16) for t in ([0, 1, 2, 3], [4], [2, 2])]
    for text, got in zip(texts, model.log10_likelihood(texts)):
        paths = 0.0
        for path in np.ndindex(*[3] * len(text)):
            p = model.start[path[0]] * model.emits[text[0], path[0]]
            for t in range(1, len(text)):
                p *= model.moves[path[t - 1], path[t]] * model.emits[text[t], path[t]]
            paths += p
        assert got == pytest.approx(math.log10(paths))


def test_expected_counts_sum_all_paths_of_uncut_texts():
    rng = np.random.default_rng(2)
    share = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(rng.random(shape))
    model = markov.HiddenMarkov(share(2), share(2, 2), share(2, 4).T)
    texts = [rng.integers(0, 4, size).astype(np.uint16) for size in (1, 7, 3, 7, 2, 0, 9)]
    start, moves, used = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    for text in filter(len, texts):
        paths = {}
        for path in np.ndindex(*[2] * len(text)):
            steps = [model.moves[a, b] for a, b in zip(path, path[1:])]
            paths[path] = model.start[path[0]] * math.prod(steps) * math.prod(model.emits[s, k] for s, k in zip(text, path))
        for path, p in paths.items():
            p /= sum(paths.values())
            start[path[0]] += p
            for a, b in zip(path, path[1:]):
                moves[a, b] += p
            for s, k in zip(text, path):
                used[s, k] += p
    for cells in (1, 12, 1000):  # blocks of one step, of a few, and one for everything
        for got, want in zip(model.expected_counts(texts, cells), (start, moves, used)):
            assert got == pytest.approx(want)


def test_quality_of_held_out_texts(spark):
    texts = {k: (prose(k, 40) if k % 3 else prose(k, 4) + " $$ ||" * 20) for k in range(600)} | {900: None, 901: "", 902: "x" * 100_000}
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(600)] + [(900, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.document_quality(frame(spark, texts), labels).collect()}
    assert len(got) == len(texts) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got.values())
    assert all(got[k].predicted == int(k % 3 > 0) for k in range(600))


def test_stored_tables_leave_no_shuffle_files(spark):
    from pathlib import Path

    from riskloom.llm.tables import settle

    local = Path(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0])
    before = set(local.glob("*/shuffle_*.data"))
    assert settle(spark.range(1000).repartition(3, "id"), "numbers").count() == 1000
    for _ in range(50):  # files are removed in the background
        left = {path for path in set(local.glob("*/shuffle_*.data")) - before if path.stat().st_size > 1000}
        if not left:
            break
        time.sleep(0.1)
    assert not left


def test_pipeline_stages_filter_and_pack(spark, small):
    import corpus_pipeline

    docs, kept = spark.read.parquet(f"{small}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        out = near_duplicates.settle(stage(spark, docs, small), "stage")
        if name != "packing":
            assert out.columns == docs.columns
            kept.append(out.count())
            docs = out
    assert kept == sorted(kept, reverse=True) and kept[0] > 190 and kept[-1] > 100
    assert {r.doc_id for r in out.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
