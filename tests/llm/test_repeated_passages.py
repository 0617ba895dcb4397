"""Removed passages against looking up every string of 400 bytes."""

import hashlib
import random
from collections import Counter

import pytest

from kirana.llm.repeated_passages import LENGTH, remove_repeated_passages

SCHEMA = "doc_id long, text string, key string, kept int"


def expected(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[a: a + LENGTH] for _, t in texts for a in range(len(t) - LENGTH + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for a in range(len(t) - LENGTH + 1):
            if seen[t[a: a + LENGTH]] > 1:
                gone[a: a + LENGTH] = b"\x01" * LENGTH
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(g and (a == 0 or not gone[a - 1]) for a, g in enumerate(gone))
        out.append((i, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out, key=repr)


def cleaned(docs):
    return sorted(((*r[:5], bytes(r.kept)) for r in remove_repeated_passages(docs).collect()), key=repr)


def test_planted_passages_and_odd_rows(spark):
    rng = random.Random(3)
    words = lambda n: " ".join(f"{rng.randrange(10**5):x}é" for _ in range(n))
    passage = words(100)
    exact = passage.encode()[:LENGTH].decode(errors="ignore")
    rows = [(i, words(30 + i) + passage[i * 3: 300 + i * 40] + words(20)) for i in range(14)]
    rows += [(20, words(40) + exact), (21, exact + words(40)), (22, exact), (23, exact[:-1]), (24, None), (25, ""),
             (26, "ab" * 500), (27, "ha " * 200 + words(50)), (28, "=" * 399), (29, "=" * 401), (None, words(200))]
    rows += [rows[0], rows[-1], (30, words(60) + "=" * 600 + words(60))]
    docs = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA).repartition(5)
    assert cleaned(docs) == expected(rows)
    assert cleaned(docs.limit(0)) == []


def test_text_longer_than_one_block(spark):
    rng = random.Random(8)
    long = "".join(rng.choice("abcdefgh ") for _ in range(1_300_000))
    rows = [(1, long), (2, "x" * 50 + long[524_000: 525_500] + "y" * 500), (3, long[1_299_000:] + "z")]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_removed, got[1].n_spans) == (2500, 2)
    assert bytes(got[1].kept) == (long[:524_000] + long[525_500:1_299_000]).encode()
    assert bytes(got[2].kept) == b"x" * 50 and bytes(got[3].kept) == b"z"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text")
    assert cleaned(docs) == expected([tuple(r) for r in docs.collect()])
