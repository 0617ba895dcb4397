"""Web archives (WARC 1.1): write pages as records, and read them back from any byte range.

Writing: of pages with equal payloads the one with the largest id is stored as a response, and the
others become revisit records that refer to it.

Reading: archives are read in blocks, and any text between two magic strings may be a record.  Each
task lists its candidates with the offset where the next record must start.  Inside a block these
links are followed at once; between blocks they are joined by pointer jumping from the start of
each file.  Candidates that are not reached stood inside a payload and are rejected.

A missing payload counts as empty, and empty payloads are shared like others.  Missing ids are
allowed; rows that repeat the largest id of a payload are responses too.  An empty table writes no
records and reads back as an empty result.  Columns other than those named are never looked at.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.session import fresh_dir

MAGIC = b"WARC/1.1\r\n"
_INDEX = ("file string, block long, block_size long, at long, next long, leaves long, record_type string, "
          "record_id string, refers_to string, url string, payload_bytes long, payload_digest string, "
          "whole boolean")
_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")


def _base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.arrow_udf(T.StringType())
def payload_digest(payload: pa.Array) -> pa.Array:
    """Base-32 SHA-1 of a text in UTF-8; null counts as empty."""
    return pa.array([_base32_sha1((p.as_buffer() or b"") if p.is_valid else b"") for p in payload.cast(pa.binary())],
                    pa.string())


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html") -> None:
    """Write one record per page to archive files under ``path``."""
    rows = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("rank"),
                        F.col(url_column).alias("url"), F.coalesce(payload_column, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest("payload"))
    shared = (rows.groupBy("digest").agg(F.max("rank").alias("first_id"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").withColumnRenamed("digest", "shared_digest"))
    # Written first, so that Spark knows its size: if it is small, no payload has to be shuffled.
    shared_path = fresh_dir(pages.sparkSession, "warc-shared")
    shared.write.parquet(shared_path)
    shared = pages.sparkSession.read.parquet(shared_path)
    # Line breaks in an address would end the header line; they are written percent-encoded.
    records = rows.join(shared, F.col("digest") == F.col("shared_digest"), "left").selectExpr(
        "*", "copies > 1 AND NOT rank <=> first_id AS again",
        r"replace(replace(coalesce(url, ''), '\r', '%0D'), '\n', '%0A') AS address").selectExpr(
        "*", r"""concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ',
                        octet_length(payload), '\r\n\r\n', if(again, '', payload)) AS block""")
    records.selectExpr(r"""concat(
        'WARC/1.1\r\nWARC-Type: ', if(again, 'revisit', 'response'),
        '\r\nWARC-Record-ID: <urn:page:', coalesce(id, ''), '>\r\nWARC-Target-URI: ', address,
        '\r\nWARC-Date: ', date_format(current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        if(again, concat('\r\nWARC-Refers-To: <urn:page:', first_id, '>\r\nWARC-Profile: ',
                         'http://netpreserve.org/warc/1.1/revisit/identical-payload-digest'), ''),
        '\r\nWARC-Payload-Digest: sha1:', digest,
        '\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ', octet_length(block),
        '\r\n\r\n', block, '\r\n') AS record""").write.option("lineSep", "\r\n").text(path)


def _fields(header: bytes) -> dict[bytes, bytes]:
    return {name.strip().lower(): value.strip() for name, value in _FIELD.findall(header)}


class _Content:
    """The content of a record, taken in piece by piece; of the payload only length and digest are kept."""

    def __init__(self, header: dict[bytes, bytes]):
        self.header, self.left = header, int(header[b"content-length"])
        self.http, self.in_payload, self.payload_bytes, self.digest = b"", False, 0, hashlib.sha1()

    def take(self, piece: bytes) -> None:
        """The next part of the file; what lies behind the record's end is ignored."""
        piece = piece[: self.left]
        self.left -= len(piece)
        if not self.in_payload:
            self.http, blank, piece = (self.http + piece).partition(b"\r\n\r\n")
            self.in_payload = bool(blank)
        self.payload_bytes += len(piece)
        self.digest.update(piece)

    def described(self) -> dict:
        """What the record says of its page; length and digest come from a response's own payload."""
        kind = self.header.get(b"warc-type", b"").decode()
        name = lambda field: self.header.get(field, b"").decode().removeprefix("<urn:page:").removesuffix(">") or None
        again = kind == "revisit"
        return {"record_type": kind, "record_id": name(b"warc-record-id"), "refers_to": name(b"warc-refers-to"),
                "url": self.header.get(b"warc-target-uri", b"").decode(),
                "payload_bytes": int(_fields(self.http).get(b"content-length", b"0")) if again else self.payload_bytes,
                "payload_digest": (self.header.get(b"warc-payload-digest", b"").decode().removeprefix("sha1:") if again
                                   else base64.b32encode(self.digest.digest()).decode())}


class _Block:
    """Candidate records of one block of a file, in order; offsets count from the block's first text."""

    def __init__(self, file: str, block: int):
        self.key, self.size, self.found, self.open = {"file": file, "block": block}, 0, [], []

    def add(self, text: bytes) -> None:
        """Take the text after a magic string, up to the next one."""
        piece = MAGIC + text if self.open else b""
        for row, content in self.open:  # the magic string was part of these records' payloads, or they are false
            content.take(piece)
            if not content.left:
                row |= content.described() | {"whole": True}
        self.open = [(row, content) for row, content in self.open if content.left]
        at, self.size = self.size, self.size + len(text) + len(MAGIC)
        head, blank, rest = text.partition(b"\r\n\r\n")
        header = _fields(head)
        if (at == 0 and self.key["block"] == 0) or not blank or not header.get(b"content-length", b"").isdigit():
            return
        content = _Content(header)
        row = self.key | {"at": at, "next": at + len(head) + 4 + content.left + 4 + len(MAGIC), "whole": False}
        self.found.append(row)
        content.take(rest)
        if content.left:
            self.open.append((row, content))
        else:
            row |= content.described() | {"whole": True}

    def rows(self) -> list[dict]:
        """One row for the block itself, and its candidates with the offset where their chain leaves it."""
        leaves: dict[int, int | None] = {}
        for row in reversed(self.found):
            inside = row["next"] < self.size
            row["leaves"] = leaves[row["at"]] = leaves.get(row["next"]) if inside else row["next"]
        return [self.key | {"block_size": self.size}, *self.found]


def _texts(spark: SparkSession, path: str) -> DataFrame:
    """The texts between magic strings, in file order within each block of a file."""
    return (spark.read.option("lineSep", MAGIC.decode()).text(path)
            .selectExpr("_metadata.file_path AS file", "_metadata.file_block_start AS block",
                        "CAST(value AS binary) AS text"))


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[t])
                        for n, t in (c.split() for c in _INDEX.split(", "))])
    block = None
    for batch in batches:
        for file, start, text in zip(*(c.to_pylist() for c in batch.columns)):
            if block is None or block.key != {"file": file, "block": start}:
                if block:
                    yield pa.RecordBatch.from_pylist(block.rows(), schema)
                block = _Block(file, start)
            block.add(text)
    if block:
        yield pa.RecordBatch.from_pylist(block.rows(), schema)


def _reached_entries(candidates: DataFrame) -> DataFrame:
    """``(file, at)`` where the chain from each file's start enters a block, by pointer jumping."""
    jumps = candidates.selectExpr("file", "at", "leaves AS to").where("to IS NOT NULL")
    reached = candidates.where(F.col("at") == len(MAGIC)).select("file", "at").checkpoint()
    known = reached.count()
    while True:
        onward = (reached.join(jumps, ["file", "at"]).selectExpr("file", "to AS at")
                  .join(candidates.select("file", "at"), ["file", "at"], "left_semi"))
        reached = reached.union(onward).distinct().checkpoint()
        now = reached.count()
        if now == known:
            return reached
        known = now
        jumps = jumps.alias("a").join(jumps.alias("b"), F.expr("a.file = b.file AND a.to = b.at"), "left") \
            .selectExpr("a.file", "a.at", "coalesce(b.to, a.to) AS to").checkpoint()


def _follow(group: pd.DataFrame) -> pd.DataFrame:
    """The records of one block that its entry leads to."""
    by_start = dict(zip(group["at"], range(len(group))))
    at = group.loc[group["entry"], "at"].min()
    kept = []
    while at in by_start:
        kept.append(by_start[at])
        at = group["next"].iat[kept[-1]]
    return group.iloc[kept].drop(columns="entry")


def _described_across_blocks(spark: SparkSession, path: str, bases: DataFrame, cut: DataFrame) -> DataFrame:
    """Records whose payload holds a magic string and goes on in a later block, put together again."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, at = None, 0
        for batch in batches:
            starts = []
            for file, block, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                         pc.binary_length(batch.column(2)).to_pylist()):
                if key != (file, block):
                    key, at = (file, block), 0
                starts.append(at)
                at += size + len(MAGIC)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts, pa.int64())],
                                             ["file", "block", "text", "start"])

    def describe(group: pd.DataFrame) -> pd.DataFrame:
        head, _, rest = MAGIC.join(group.sort_values("start")["text"]).partition(b"\r\n\r\n")
        content = _Content(_fields(head))
        content.take(rest)
        first = group.iloc[0]
        return pd.DataFrame([{"file": first["file"], "at": first["at"], "next": first["next"]} | content.described()])

    texts = (_texts(spark, path).mapInArrow(place, "file string, block long, text binary, start long")
             .join(bases, ["file", "block"]).selectExpr("file", "text", "start + base AS start"))
    return (texts.join(cut.select("file", "at", "next"), "file").where("start >= at AND start < next")
            .groupBy("file", "at").applyInPandas(
                describe, "file string, at long, next long, record_type string, record_id string, "
                          "refers_to string, url string, payload_bytes long, payload_digest string"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, each with its place and its page's properties.

    Returns ``(file, at, next, record_type, record_id, refers_to, url, payload_bytes,
    payload_digest)``; ``at`` and ``next`` are the offsets behind the magic strings of the record
    and of its successor.  Length and digest of a response are computed from the payload read.
    """
    index_path = fresh_dir(spark, "warc-index")
    _texts(spark, path).mapInArrow(_index_blocks, _INDEX).write.parquet(index_path)
    index = spark.read.parquet(index_path)
    bases = index.where("block_size IS NOT NULL").selectExpr(
        "file", "block", "sum(block_size) OVER (PARTITION BY file ORDER BY block) - block_size AS base")
    candidates = (index.drop("block_size").where("at IS NOT NULL").join(bases, ["file", "block"])
                  .withColumns({c: F.col(c) + F.col("base") for c in ("at", "next", "leaves")}).drop("base"))
    entries = _reached_entries(candidates).withColumn("entry", F.lit(True))
    flagged = candidates.join(entries, ["file", "at"], "left").fillna(False, ["entry"])
    records = flagged.groupBy("file", "block").applyInPandas(_follow, flagged.drop("entry").schema)
    columns = ["file", "at", "next", "record_type", "record_id", "refers_to", "url", "payload_bytes",
               "payload_digest"]
    records = records.select(*columns, "whole").checkpoint()
    whole, cut = records.where("whole").drop("whole"), records.where("NOT whole")
    return whole if cut.isEmpty() else whole.unionByName(_described_across_blocks(spark, path, bases, cut))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read the archives back and list what they hold per page."""
    path = fresh_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path).selectExpr(
        "CAST(record_id AS long) AS page_id", "payload_bytes", "payload_digest", "record_type",
        "CAST(refers_to AS long) AS refers_to")
