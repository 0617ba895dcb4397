"""Placement on the hash ring: balance, slots and movement."""

import zlib
from collections import Counter

from kirana.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, shard string, seat int"


def make(spark, n):
    rows = [(i, "é" * (i % 50), "x", i) for i in range(n)]
    rows += [(None, None, None, None)] * 7 + [(3, "same", "", 1)] * 9 + [(4, "", "", 1), (5, None, "", 1)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_counts_slots_sizes_and_checksums(spark):
    rows, docs = make(spark, 1003)
    got = assign_shards(docs, 8).collect()
    counts = Counter(r.shard for r in got)
    assert len(got) == len(rows) and len(counts) == 8
    assert max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want


def test_fewer_rows_than_shards_and_empty(spark):
    docs = spark.createDataFrame([(1, "a", "", 1), (2, "a", "", 1)], SCHEMA)
    assert sorted(Counter(r.shard for r in assign_shards(docs, 8).collect()).values()) == [1, 1]
    assert assign_shards(docs.limit(0), 8).collect() == []


def test_growing_moves_few_rows(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id AS string) AS text")
    before = {r.doc_id: r.shard for r in assign_shards(docs, 8).collect()}
    after = {r.doc_id: r.shard for r in assign_shards(docs, 9).collect()}
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.4 * len(before)  # dealing anew would move 8 of 9 rows


def test_written_shards_read_back(spark, scratch):
    placed = assign_shards(make(spark, 300)[1], 4)
    write_shards(placed, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert Counter(r.shard for r in back.collect()) == Counter(r.shard for r in placed.collect())
