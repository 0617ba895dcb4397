"""Removal of long passages that occur more than once, by sorting suffixes around a cover sample.

A byte is removed when it lies in a string of ``LENGTH`` bytes that also starts anywhere else, in
the same text or another one.  Deciding this takes the suffixes of all texts in sorted order, cut
off after ``LENGTH`` bytes, without ever holding that order as a whole:

* A cover sample picks places by their content such that every string of ``LENGTH`` bytes holds
  one, and equal strings hold it at the same offset.  The place picked is where the hash of
  ``GRAM`` bytes is least.  Suffixes fall into buckets by the sample that they run into.
* Buckets with one member are settled.  In the others the whole surroundings of each sample are
  ranked first: equal surroundings settle all their suffixes at once.
* What is left is split into blocks of ``BLOCK`` neighbouring suffixes.  Those have most of their
  bytes in common, so that ties are resolved by the rank of that common part and at most
  ``BLOCK - 1`` further bytes.

Ranks are 64-bit hashes that are counted by ordinary aggregates, so a passage that stands in a
third of all texts is spread over all tasks.  Texts are UTF-8 bytes; null counts as empty.  Rows with equal
texts get equal results, ids are passed through as they are, and an empty table gives an empty
result.  Columns other than the id and the text are never looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.storage import in_small_batches, stored
from kirana.llm.words import ROLL_DOWN, ROLL_UP, mix, text_buffers, text_runs

LENGTH = 400
GRAM = 64
BLOCK = 32
_RANGE = LENGTH - GRAM + 1  # places in a string where the sample can stand
_PLACE_BITS = 20
_SAMPLES = "key long, sample long, surroundings long, place long"


def text_key(text: bytes) -> int:
    """A signed 64-bit key of a text."""
    return int.from_bytes(hashlib.sha256(text).digest()[:8], "big", signed=True)


@F.arrow_udf(T.LongType())
def text_keys(texts: pa.Array) -> pa.Array:
    """The key of each text; null counts as empty."""
    return pa.array([text_key(t.as_buffer() if t.is_valid else b"") for t in texts.cast(pa.binary())], pa.int64())


@F.arrow_udf(T.BinaryType())
def compressed(texts: pa.Array) -> pa.Array:
    """The UTF-8 bytes of each text, compressed, since whole texts are shuffled twice."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(t.as_buffer() or b"") for t in texts.cast(pa.binary())], pa.binary())


def decompressed(texts: pa.Array) -> Iterator[bytes]:
    """The bytes that :func:`compressed` compressed."""
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(t.as_buffer()) for t in texts)


def cover_sample(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Samples of the texts between ``cuts``: hash, surroundings' hash, first start, last start, place.

    Starts are those of the strings that hold the sample; the surroundings are all their bytes.
    """
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(data * ROLL_UP[:n], out=total[1:])
    grams = n - GRAM + 1
    if grams < _RANGE:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    ranks = mix((total[GRAM:] - total[:grams]) * ROLL_DOWN[:grams])
    low_bits = np.uint64((1 << _PLACE_BITS) - 1)
    ranks = (ranks & ~low_bits) | np.arange(grams, dtype=np.uint64)
    # Least value of every range of places: the end of one row and the beginning of the next.
    rows = np.concatenate([ranks, np.full(-grams % _RANGE, ~np.uint64(0))]).reshape(-1, _RANGE)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = grams - _RANGE + 1
    least = np.minimum(behind[:starts], ahead[_RANGE - 1: _RANGE - 1 + starts])
    # Strings must not reach into the next text.
    at = np.flatnonzero(np.arange(starts) + LENGTH <= np.repeat(cuts[1:], np.diff(cuts))[:starts])
    place = (least[at] & low_bits).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (np.diff(at) > 1)][: len(at)])
    first, last = at[new], at[np.r_[new[1:] - 1, len(at) - 1][: len(new)]]
    place = place[new]
    around = mix((total[last + LENGTH] - total[first]) * ROLL_DOWN[first])
    around = mix(around + ((place - first) * LENGTH + last - first).astype(np.uint64))
    return least[first] >> np.uint64(_PLACE_BITS), around, first, last, place


def _find_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cover sample of each text; a place packs the first start, the sample and the last start."""
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        data, offsets = text_buffers(batch.column(1))
        for low, high in text_runs(offsets):
            begin, end = offsets[low], offsets[high]
            # A text longer than a block is read in parts that share all but one byte of a string.
            step = len(ROLL_UP) - LENGTH + 1 if end - begin > len(ROLL_UP) else end - begin
            for skip in range(0, end - begin, max(step, 1)):
                part = data[begin + skip: min(end, begin + skip + len(ROLL_UP))]
                cuts = offsets[low: high + 1] - begin if skip == 0 and high - low > 1 else np.array([0, len(part)])
                sample, around, first, last, place = cover_sample(part, cuts)
                text = np.searchsorted(cuts, first, side="right") - 1
                first_in_text = first - cuts[text] + skip
                packed = first_in_text << 18 | (place - first) << 9 | (last - first)
                yield pa.RecordBatch.from_arrays([pa.array(keys[low + text]), pa.array(sample.view(np.int64)),
                                                  pa.array(around.view(np.int64)), pa.array(packed)],
                                                 ["key", "sample", "surroundings", "place"])


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of suffixes around wanted samples: the hash of their common bytes, and the bytes beside them."""
    for batch in batches:
        rows = []
        keys, places = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for key, text, wanted in zip(keys, decompressed(batch.column(1)), places):
            for packed in wanted:
                first = packed >> 18
                sample, last = first + (packed >> 9 & 511), first + (packed & 511)
                for core in range(sample - (sample - last) // BLOCK * BLOCK, first - 1, -BLOCK):
                    end = core + LENGTH - BLOCK + 1
                    low, high = max(first, core - BLOCK + 1), min(last, core)
                    common = xxhash.xxh3_64_intdigest(text[core:end], sample - core)
                    rows.append((common - (1 << 63), key, core, text[low:core], text[end: high + LENGTH]))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
            ["common", "key", "core", "before", "behind"])


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """``(key, low, high)`` of byte ranges that cover all repeated strings of texts ``(key, text)``."""
    samples = keyed.mapInArrow(_find_samples, _SAMPLES)
    # Stored, so that Spark can split a frequent sample's rows over tasks in the join.
    shared = stored(samples.groupBy("sample").count().where("count > 1").select("sample"), "passage-shared")
    samples = stored(samples.join(shared, "sample", "left_semi"), "passage-samples")

    ranked = samples.groupBy("sample", "surroundings").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "place")).alias("one"))
    equal = ranked.where("times > 1").select("sample", "surroundings")
    spans = samples.join(equal, ["sample", "surroundings"], "left_semi").selectExpr(
        "key", "shiftright(place, 18) AS low", f"shiftright(place, 18) + (place & 511) + {LENGTH} AS high")

    unlike = ranked.groupBy("sample").count().where("count > 1").select("sample")
    wanted = (ranked.join(unlike, "sample", "left_semi").select("one.*")
              .groupBy("key").agg(F.collect_set("place").alias("wanted")))
    packed = keyed.select("key", compressed("text").alias("packed"))
    blocks = stored(packed.join(wanted, "key").select("key", "packed", "wanted").mapInArrow(
        _cut_blocks, "common long, key long, core long, before binary, behind binary"), "passage-blocks")

    ranked = blocks.groupBy("common", "before", "behind").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "core")).alias("one"))
    equal = ranked.where("times > 1").select("common", "before", "behind")
    spans = spans.union(blocks.join(equal, ["common", "before", "behind"], "left_semi").selectExpr(
        "key", "core - length(before)", f"core + {LENGTH - BLOCK + 1} + length(behind)"))

    unlike = ranked.groupBy("common").count().where("count > 1").select("common")
    suffixes = ranked.join(unlike, "common", "left_semi").selectExpr(
        "one.key", "one.core", "common", "before", "behind",
        f"explode(sequence({BLOCK - 1} - length(behind), length(before))) AS ahead").selectExpr(
        "key", "core - ahead AS low", f"""xxhash64(common, ahead, substring(before, length(before) - ahead + 1, ahead),
                                                   substring(behind, 1, {BLOCK - 1} - ahead)) AS suffix""")
    again = suffixes.groupBy("suffix").count().where("count > 1").select("suffix")
    return spans.union(suffixes.join(again, "suffix", "left_semi").selectExpr("key", "low", f"low + {LENGTH}"))


def _without_spans(with_text: bool):
    """UDF: what is left of a text without its spans."""

    @F.arrow_udf(T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                               T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType()),
                               T.StructField("kept", T.BinaryType())]))
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(decompressed(texts), spans):
            parts, at, removed, runs = [], 0, 0, 0
            for span in sorted((s["low"], s["high"]) for s in found.as_py() or ()):
                if span[0] > at or not runs:
                    parts.append(text[at: span[0]])
                    runs += 1
                    at = span[0]
                removed += max(0, span[1] - at)
                at = max(at, span[1])
            parts.append(text[at:])
            kept = b"".join(parts)
            rows.append({"n_bytes": len(text), "n_removed": removed, "n_spans": runs,
                         "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept if with_text else None})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                         ("kept_sha256", pa.string()), ("kept", pa.binary())]))

    return remove


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             with_text: bool = True) -> DataFrame:
    """``(<id_column>, n_bytes, n_removed, n_spans, kept_sha256, kept)``, one row per input row.

    ``kept`` holds the remaining bytes, or null if ``with_text`` is false.
    """
    keyed = in_small_batches(docs).select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    keyed = keyed.withColumn("key", text_keys("text"))
    spans = (repeated_spans(keyed.select("key", "text")).distinct().groupBy("key")
             .agg(F.collect_list(F.struct("low", "high")).alias("spans")))
    return (keyed.withColumn("packed", compressed("text")).drop("text").join(spans, "key", "left")
            .withColumn("left", _without_spans(with_text)("packed", "spans"))
            .select(F.col("id").alias(id_column), "left.*"))


def remove_repeats_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur elsewhere."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs, with_text=False).drop("kept")
