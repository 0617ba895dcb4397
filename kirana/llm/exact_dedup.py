"""Exact duplicates through mergeable counting quotient filters.

Every partition packs the 64-bit fingerprints of its texts into a counting quotient filter: the
high bits (the quotient) pick a run, the low bits (the remainder) are kept sorted inside the run,
each with a count.  Filters of the same fingerprint range merge without loss by merging their
sorted remainders and adding counts.  Only texts whose fingerprint has a count above one are then
compared byte by byte.

Two texts are equal when they are identical after lower-casing A-Z only; a null text counts as
empty.  Of equal texts the row with the largest id stays; a missing id is smaller than any other.
Of rows that are equal in both id and text exactly one stays.  An empty table gives an empty
result, and columns other than the id and the text are never looked at.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.storage import in_small_batches, stored

#: Fingerprints that one merged filter segment holds on average; bounds the memory of a merge.
SEGMENT_ROWS = 500_000
REMAINDER_BITS = 40
_FILTER = "segment long, quotients binary, runs binary, remainders binary, counts binary"


def folded(text: str | Column) -> Column:
    """The text with A-Z in lower case; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def folded_digest(text: str | Column) -> Column:
    """SHA-256 of the folded text in UTF-8.

    Like :func:`folded` it takes no Python worker, of which a task would keep one for every place that uses it.
    """
    return F.unhex(F.sha2(folded(text), 256))


def fingerprint(digest: Column) -> Column:
    """The first eight bytes of a digest as a signed 64-bit number."""
    return F.conv(F.hex(F.substring(digest, 1, 8)), 16, -10).cast("long")


def pack(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """A counting quotient filter of sorted, distinct fingerprints.

    Holds the occupied quotients, the length of each quotient's run, all remainders in run
    order, and their counts.
    """
    quotients, runs = np.unique(fingerprints >> np.uint64(REMAINDER_BITS), return_counts=True)
    low = fingerprints & np.uint64((1 << REMAINDER_BITS) - 1)
    return (quotients.astype(np.uint32).tobytes(), runs.astype(np.uint32).tobytes(),
            low.tobytes(), counts.astype(np.int64).tobytes())


def unpack(quotients: bytes, runs: bytes, remainders: bytes,
           counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts that :func:`pack` stored."""
    high = np.repeat(np.frombuffer(quotients, np.uint32), np.frombuffer(runs, np.uint32))
    return ((high.astype(np.uint64) << np.uint64(REMAINDER_BITS)) | np.frombuffer(remainders, np.uint64),
            np.frombuffer(counts, np.int64))


def merged(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with their counts added up."""
    order = np.argsort(fingerprints, kind="stable")  # a merge: the input is made of sorted runs
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]][: len(fingerprints)])
    return fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts


def repeated_fingerprints(prints: DataFrame, segments: int) -> DataFrame:
    """``(fingerprint, copies)`` of every value of the single column that occurs more than once."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = np.sort(np.asarray(batch.column(0)).view(np.uint64))
            values, counts = merged(np.concatenate([values, new]),
                                    np.concatenate([counts, np.ones(len(new), np.int64)]))
        # The top 32 bits times the number of segments, over 2**32: equal ranges in value order.
        part = ((values >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
        rows = [(int(part[a]), *pack(values[a:b], counts[a:b]))
                for a, b in zip(cuts, [*cuts[1:], len(values)])]
        schema = pa.schema([("segment", pa.int64()), *((n, pa.binary()) for n in
                                                       ("quotients", "runs", "remainders", "counts"))])
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], schema.types[i]) for i in range(5)], schema=schema)

    def merge(group: pa.Table) -> pa.Table:
        parts = [unpack(*row) for row in
                 zip(*(group[c].to_pylist() for c in ("quotients", "runs", "remainders", "counts")))]
        values, counts = merged(np.concatenate([p[0] for p in parts]),
                                np.concatenate([p[1] for p in parts]))
        return pa.table({"fingerprint": values[counts > 1].view(np.int64), "copies": counts[counts > 1]})

    # Stored, so that no text is shuffled to find its copies as long as few texts have any.
    return stored(prints.mapInArrow(build, _FILTER).groupBy("segment")
                  .applyInArrow(merge, "fingerprint long, copies long"), "repeated-prints")


def _segments(docs: DataFrame) -> int:
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(tasks, docs.count() // SEGMENT_ROWS)


def _candidates(keyed: DataFrame) -> DataFrame:
    """Rows whose text may have a copy: their fingerprint was counted more than once."""
    repeated = repeated_fingerprints(keyed.select(fingerprint(F.col("_sha"))), _segments(keyed))
    return keyed.join(repeated.withColumnRenamed("fingerprint", "_print"),
                      fingerprint(F.col("_sha")) == F.col("_print"))


def label_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row the id that stays for its text, the number of copies, and whether it stays.

    Returns ``(<id_column>, keep_id, group_size, kept, text_sha256)``, one row per input row.
    """
    keyed = in_small_batches(docs).select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    keyed = keyed.withColumn("_sha", folded_digest("_text"))
    groups = (_candidates(keyed).groupBy(folded("_text").alias("_folded"))
              .agg(F.count(F.lit(1)).alias("_size"), F.max("_id").alias("_keep"))
              .select(F.unhex(F.sha2(F.col("_folded"), 256)).alias("_group"), "_size", "_keep"))
    rows = (keyed.select("_id", "_sha")
            .join(groups, F.col("_sha") == F.col("_group"), "left")
            .select("_id", "_sha", F.when(F.col("_size").isNull(), F.col("_id"))
                    .otherwise(F.col("_keep")).alias("_keep"),
                    F.coalesce("_size", F.lit(1)).cast("long").alias("_size")))
    # Equal ids with equal texts are numbered, so that one of them stays.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(tasks, "_id", "_sha").selectExpr(
        f"_id AS `{id_column}`", "_keep AS keep_id", "_size AS group_size",
        "_id <=> _keep AND row_number() OVER (PARTITION BY _id, _sha ORDER BY _size) = 1 AS kept",
        "lower(hex(_sha)) AS text_sha256"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows that stay, with the columns of ``docs``."""
    digest = folded_digest(F.col(text_column))
    repeated = repeated_fingerprints(in_small_batches(docs).select(fingerprint(digest)), _segments(docs))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    marked = docs.select(row.alias("_row"), fingerprint(digest).alias("_print")).join(
        repeated, F.col("_print") == F.col("fingerprint"), "left")
    single = marked.where(F.col("copies").isNull()).select("_row")
    best = (marked.where(F.col("copies").isNotNull()).groupBy(folded(F.col("_row")[text_column]))
            .agg(F.max_by("_row", F.struct(F.col("_row")[id_column])).alias("_row")).select("_row"))
    return single.unionByName(best).select("_row.*")


def label_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another one, and which copy of each text stays."""
    return label_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))


LABEL_DOCUMENT_COPIES_SQL = """
WITH folded AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(body) AS text_sha256
FROM folded WINDOW copies AS (PARTITION BY body)
"""
