"""Archives written and read back, with payloads that look like records."""

import base64
import hashlib
import tracemalloc
from collections import defaultdict

import pytest

from kirana.llm import warc

SCHEMA = "page_id long, url string, html string, record_type string"
# Made up for the test: a payload that holds what looks like a whole record.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def expected(rows):
    groups = defaultdict(list)
    for i, _, html, _ in rows:
        groups[html or ""].append(i)
    out = []
    for html, ids in groups.items():
        first = max(ids)
        out += [(i, len(html.encode()), digest(html), "response" if i == first else "revisit",
                 None if i == first else first) for i in ids]
    return sorted(out)


def pages():
    rows = [(i, f"http://a.example/{i}", "<p>é " + "text " * (i % 40) + str(i % 90) + "</p>\r\n", "x") for i in range(120)]
    rows += [(200 + i, "http://b.example/\r\nX: y", FAKE * (i + 1) + "tail " * 60, None) for i in range(6)]
    rows += [(300, None, None, None), (301, "", "", ""), (302, "u", "WARC/1.1\r\n", ""), (303, "u", "\r\n\r\n" * 9, ""),
             (304, "u", "WARC/1.1\r\nContent-Length: 999999999\r\n\r\n", ""), (305, "u", "big " * 4_000 + FAKE, "")]
    return rows


@pytest.mark.parametrize("block_bytes", [6007, 128 << 20])
def test_round_trip_at_any_block_size(spark, scratch, block_bytes):
    rows = pages()
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(2), f"{scratch}/warc")
    spark.conf.set(name, block_bytes)
    try:
        got = warc.read_archives(spark, f"{scratch}/warc").selectExpr(
            "CAST(record_id AS long)", "payload_bytes", "payload_digest", "record_type",
            "CAST(refers_to AS long)").collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(map(tuple, got)) == expected(rows)


def test_empty_table_and_missing_ids(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    warc.write_archives(empty, f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").collect() == []
    warc.write_archives(spark.createDataFrame([(None, "u", "x", ""), (1, "u", "x", "")], SCHEMA), f"{scratch}/ids")
    got = warc.read_archives(spark, f"{scratch}/ids").collect()
    assert sorted((r.record_id or "", r.record_type, r.refers_to) for r in got) == [
        ("", "revisit", "1"), ("1", "response", None)]


def test_false_records_keep_no_copies_of_what_follows_them():
    # Made up for the test: each of many false heads claims all that follows.
    false = b"Content-Length: 99999999\r\n\r\nHTTP/1.1 200 OK\r\n\r\n" + b"x" * 10_000
    block = warc._Block("file", 1)
    tracemalloc.start()
    for _ in range(1_000):
        block.add(false)
    used, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(block.open) == 1_000 and used < 5_000_000
