"""Exact duplicates against a plain grouping by folded text."""

import hashlib
from collections import defaultdict

import numpy as np

from kirana.llm import exact_dedup as ed

SCHEMA = "doc_id long, text string, kept string, fingerprint long"


def fold(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def expected(rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[fold(text)].append(i)
    out = []
    for text, ids in groups.items():
        keep = max(ids, key=lambda i: (i is not None, i or 0))
        sha = hashlib.sha256(text.encode()).hexdigest()
        left = True
        for i in ids:
            out.append((i, keep, len(ids), i == keep and left, sha))
            left = left and i != keep
    return sorted(out, key=repr)


ROWS = [(1, "Same text", "x", 0), (2, "same TEXT", None, 1), (3, "Ärger", "", 2), (4, "ärger", "", 3),
        (5, None, "", 4), (6, "", "", 5), (7, " ", "", 6), (None, "no id", "", 7), (8, "NO id", "", 8),
        (None, "alone", "", 9), (9, "twice", "", 1), (9, "twice", "", 1), (9, "twice", "", 1),
        (10, "long " * 100_000, "", 1), (11, "Long " * 100_000, "", 1), (12, "K", "", 1), (13, "K", "", 1)]


def test_labels_match_grouping(spark):
    rows = ROWS + [(100 + i, f"text {i % 37}", "", i) for i in range(200)]
    got = ed.label_copies(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ed.label_copies(empty).collect() == []
    assert ed.drop_copies(empty).collect() == []


def test_rows_that_stay_keep_all_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    got = ed.drop_copies(docs)
    assert got.columns == docs.columns
    kept = sorted(repr(r[0]) for r in expected(ROWS) if r[3])
    assert sorted(repr(r.doc_id) for r in got.collect()) == kept


def test_texts_are_folded_without_python_workers(spark, capsys):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    ed.drop_copies(docs).explain()
    ed.label_copies(docs).explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out


def test_filters_merge_without_loss():
    rng = np.random.default_rng(5)
    parts = [rng.choice(rng.integers(0, 2**64, 400, dtype=np.uint64), 900) for _ in range(4)]
    parts.append(np.array([0, 2**64 - 1, 0], dtype=np.uint64))
    packed = []
    for p in parts:
        values, counts = np.unique(p, return_counts=True)
        back = ed.unpack(*ed.pack(values, counts))
        assert (back[0] == values).all() and (back[1] == counts).all()
        packed.append(back)
    values, counts = ed.merged(np.concatenate([p[0] for p in packed]),
                               np.concatenate([p[1] for p in packed]))
    want = np.unique(np.concatenate(parts), return_counts=True)
    assert (values == want[0]).all() and (counts == want[1]).all()
