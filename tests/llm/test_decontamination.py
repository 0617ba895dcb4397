"""Benchmark passages with replaced words, against sliding every item along every text."""

import random
from itertools import combinations

import numpy as np

from kirana.llm import decontamination as dc

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id int"


def expected(docs, items):
    out = set()
    for d, text, *_ in docs:
        words = (text or "").lower().split()
        for i, item, *_ in items:
            own = (item or "").lower().split()
            if 0 < len(own) < dc.WINDOW and any(words[k:k + len(own)] == own for k in range(len(words))):
                out.add((d, i))
            for shift in range(-len(own), len(words)):
                same = [0 <= shift + k < len(words) and words[shift + k] == w for k, w in enumerate(own)]
                inside = [0 <= shift + k < len(words) for k in range(len(own))]
                if any(all(inside[k:k + dc.WINDOW]) and sum(same[k:k + dc.WINDOW]) >= dc.EQUAL
                       for k in range(len(own) - dc.WINDOW + 1)):
                    out.add((d, i))
    return out


def test_masks_survive_any_three_replaced_words():
    for gone in combinations(range(dc.WINDOW), dc.WINDOW - dc.EQUAL):
        assert any(all(m[k] == "0" or at + k not in gone for k in range(len(m)))
                   for m in dc.MASKS for at in range(dc.WINDOW - len(m) + 1))


def test_finds_exactly_what_sliding_finds(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "the"] * 20
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(words(10 + i)), 0) for i in range(30)] + [(90, None, 0), (91, "", 0), (92, "short", 0)]
    docs = [(i, " ".join(words(60)), "") for i in range(40)]
    for i in range(150):
        part = items[rng.randrange(30)][1].split()
        part = part[rng.randrange(3):][: rng.randrange(9, 40)]
        for at in rng.sample(range(len(part)), min(len(part), rng.randrange(6))):
            part[at] = "other"
        text = " ".join(words(rng.randrange(20)) + part + words(rng.randrange(20)))
        docs.append((100 + i, text.upper() if i % 5 == 0 else text, ""))
    docs += [(300, None, ""), (301, "", ""), (302, "x " * 300_000 + items[20][1], ""), (None, items[25][1], "")]
    want = expected([d for d in docs if d[0] != 302], items) | {(302, 20)}
    frames = spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(items, ITEMS)
    assert {(None, 25), (302, 20)} <= want and len(want) > 60
    for block in (dc.BLOCK_WORDS, 200):
        monkeypatch.setattr(dc, "BLOCK_WORDS", block)
        got = [(r.doc_id, r.item_id) for r in dc.find_contamination(*frames).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert dc.find_contamination(frames[0].limit(0), frames[1]).collect() == []
    assert dc.find_contamination(frames[0], frames[1].limit(0)).collect() == []


def test_short_items_are_found_whole_only(spark):
    items = [(1, "What is the capital of France?", 0), (2, "what is THE capital of France?", 0), (3, "Who?", 0)]
    docs = [(1, "Quiz: what is the capital of france? Paris. What is the capital of France?", ""),
            (2, "What is the capital of", ""), (3, "France? who?", ""), (4, "What was the capital of France?", "")]
    frames = spark.createDataFrame(docs, DOCS).coalesce(1), spark.createDataFrame(items, ITEMS)
    assert sorted(map(tuple, dc.find_contamination(*frames).collect())) == [(1, 1, 1, 6), (1, 2, 1, 6), (3, 3, 1, 1)]


def test_whole_items_in_documents_are_found(spark, small_dir):
    docs = {r.doc_id: (r.text or "").lower() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    items = {r.item_id: r.text.lower() for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()}
    got = {(r.doc_id, r.item_id) for r in dc.find_benchmark_passages(spark, small_dir).collect()}
    assert got >= {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}


def test_a_repeated_word_meets_itself_once_per_shift():
    same = np.full(8_000, 7, np.uint64)
    known = dc.Benchmark([same[:1_000]])
    at, _, _ = known.hits(same, np.array([0, len(same)]))
    assert len(at) <= len(dc.MASKS) * (len(same) + 1_000)
    assert [(text, item, n) for text, item, _, n in known.overlaps(same, np.array([0, len(same)]))] == [(0, 0, 1_000)]
