"""Near-copies among embedding vectors through cross-polytope hashing.

Two vectors with the same label are linked when their cosine is at least a threshold.  The work takes
three steps:

1. Every distinct vector is turned by fast Hadamard rotations with random signs.  The axis that it
   then lies closest to is its hash; several hashes make a bucket.  A vector enters its own bucket and
   the next likeliest ones, in several tables.
2. Rows that share a bucket and look alike in a sketch of half a byte a dimension are joined into loose
   groups.  A group only has to hold all links that were found; its size does not matter.
3. Within each loose group all cosines are computed in double precision, block by block, so that a
   group of any size is spread over tasks.  Only counts and one link per vector and block are written.

With the default settings two vectors whose cosine is exactly 0.93 share no bucket with a chance of
about 1 in 100; closer ones are missed less often, and never if others connect them.

Vectors that are missing, empty or zero or hold a missing or non-finite component are linked with
nothing, and so are rows without a label or an id.  Vectors of different lengths are never linked.
Equal vectors are linked, however many there are.  Rows that share an id are one member of a group.
An empty table gives an empty result; columns other than the three named ones are never looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.components import connected_components
from kirana.llm.storage import stored
from kirana.llm.words import mix

SIMILARITY = 0.93
#: Hashes in a bucket, tables, buckets that a vector enters in each table, and axes tried per hash.
HASHES, TABLES, PROBES, AXES = 3, 4, 5, 4
#: A sketch rounds to steps of this many standard deviations, which moves a cosine by 0.02 on average.
STEP = 0.4
#: Slack for that rounding, and how close a row must be to one that stands for it in a full bucket.
SLACK, STANDS_FOR = 0.08, 0.98
#: Rows of a loose group whose cosines are computed at once.
BLOCK = 1024


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, which keeps its length."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows / np.sqrt(width)


def rotated(units: np.ndarray, number: int) -> np.ndarray:
    """The rows after the pseudo-random rotation of that number."""
    random = np.random.default_rng([number, units.shape[1]])
    for _ in range(3):
        units = _hadamard(units * random.choice(np.array([-1, 1], np.float32), units.shape[1]))
    return units


def buckets(units: np.ndarray) -> np.ndarray:
    """For each row the numbers of the buckets that it enters, the likeliest of each table first."""
    ways = np.array(list(product(range(AXES), repeat=HASHES)))
    found = []
    for table in range(TABLES):
        codes, losses = np.full((len(units), len(ways)), table, np.uint64), np.zeros((len(units), len(ways)), np.float32)
        for number in range(HASHES):
            turned = rotated(units, table * HASHES + number)
            along = np.concatenate([turned, -turned], axis=1)
            near = np.argpartition(-along, AXES - 1, axis=1)[:, :AXES]
            values = np.take_along_axis(along, near, axis=1)
            order = np.argsort(-values, axis=1, kind="stable")
            near, values = np.take_along_axis(near, order, axis=1), np.take_along_axis(values, order, axis=1)
            codes = codes * np.uint64(along.shape[1]) + near[:, ways[:, number]].astype(np.uint64)
            losses += ((values[:, :1] - values) ** 2)[:, ways[:, number]]
        likeliest = np.argsort(losses, axis=1, kind="stable")[:, :PROBES]
        found.append(np.take_along_axis(codes, likeliest, axis=1))
    return np.concatenate(found, axis=1)


def sketch(units: np.ndarray) -> np.ndarray:
    """Half a byte for each dimension."""
    steps = np.clip(np.rint(units * np.sqrt(units.shape[1]) / STEP), -8, 7).astype(np.int8) + 8
    return (steps[:, ::2] << 4 | steps[:, 1::2]).astype(np.uint8)


def _sketched(column: pa.Array) -> np.ndarray:
    """Vectors of about unit length from their sketches."""
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    steps = np.stack([packed >> 4, packed & 15], axis=2).reshape(len(packed), -1).astype(np.float32) - 8
    return steps * np.float32(STEP / np.sqrt(steps.shape[1]))


def local_groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row of its connected group."""
    groups = np.arange(len(linked))
    while True:
        lower = np.minimum(groups, np.where(linked, groups, len(linked)).min(axis=1, initial=len(linked)))
        lower = lower[lower]
        if (lower == groups).all():
            return groups
        groups = lower


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each usable ``(id, label, vector)`` a digest that only equal vectors of one label share."""
    for batch in batches:
        names = []
        for row, label, vector in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2)):
            usable = row.is_valid and label is not None and vector.is_valid and vector.values.null_count == 0
            values = np.asarray(vector.values, np.float64) + 0.0 if usable else np.zeros(0)
            usable = np.isfinite(values).all() and values.any()
            names.append(hashlib.blake2b(values.tobytes() + label.encode(), digest_size=16).digest() if usable else None)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.binary())], [*batch.schema.names, "node"])


def _units(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors of one length, scaled to length 1 and filled with zeros up to a power of two, 16 at least."""
    rows = np.stack(vectors)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    width = 1 << max(4, int(rows.shape[1] - 1).bit_length())
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1]))).astype(np.float32)


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(bucket, alias, sketch)`` for every bucket that a vector enters."""
    for batch in batches:
        vectors = [np.asarray(v.values, np.float64) for v in batch.column(1)]
        lengths = np.array([len(v) for v in vectors])
        groups = batch.column(2).to_numpy().astype(np.uint64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for part in np.array_split(rows, len(rows) // 2000 + 1):
                units = _units([vectors[i] for i in part])
                found = mix(buckets(units) ^ mix(groups[part, None] + np.uint64(length)))
                sketches = pa.array([row.tobytes() for row in sketch(rotated(units, TABLES * HASHES))], pa.binary())
                aliases = batch.column(0).take(pa.array(part))
                for column in found.T:
                    yield pa.RecordBatch.from_arrays([pa.array(column.view(np.int64)), aliases, sketches],
                                                     ["bucket", "alias", "sketch"])


def _stand_ins(vectors: np.ndarray) -> np.ndarray:
    """Numbers of rows such that every row is close to one of them."""
    chosen, uncovered = [], np.arange(len(vectors))
    while len(uncovered):
        chosen.append(uncovered[0])
        uncovered = uncovered[1:][vectors[uncovered[1:]] @ vectors[uncovered[0]] < STANDS_FOR - SLACK / 2]
    return np.array(chosen, int)


def _meet(similarity: float):
    """Joins rows that share a bucket and look alike; writes one link ``(a, b)`` per row at most."""
    # A row that is linked with another one is at most this far from the one that stands for the other.
    angle = np.arccos(similarity) + np.arccos(STANDS_FOR)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held, held_names = None, None, None
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(numbers[1:] != numbers[:-1]) + 1, [len(numbers)]])
            names, links = batch.column(1).to_numpy(), []
            for start, end in zip(starts[:-1], starts[1:]):
                known = held is not None and numbers[start] == last
                if end - start == 1 and not known and end < len(numbers):
                    continue
                for low in range(start, end, BLOCK):
                    high = min(low + BLOCK, end)
                    rows, own = _sketched(batch.column(2).slice(low, high - low)), names[low:high]
                    before = 0
                    if known:
                        before, rows, own = len(held), np.concatenate([held, rows]), np.concatenate([held_names, own])
                    alike = rows @ rows.T
                    near = alike >= similarity - SLACK
                    near[:before] |= alike[:before] >= np.cos(angle) - SLACK
                    near[:, :before] |= alike[:, :before] >= np.cos(angle) - SLACK
                    groups = local_groups(near)
                    at = np.flatnonzero(groups != np.arange(len(groups)))
                    links.append(np.stack([own[at], own[groups[at]]]))
                    if high == len(numbers) or high < end:
                        keep = _stand_ins(rows)
                        last, held, held_names, known = numbers[start], rows[keep], own[keep], True
            pairs = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return meet


def _compare(similarity: float):
    """Links within one block of a loose group, or between two of its blocks."""

    def compare(table: pa.Table) -> pa.Table:
        vectors = np.stack([np.asarray(v.values, np.float64) for v in table["vector"].combine_chunks()])
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        linked = vectors @ vectors.T >= similarity
        side = table["part"].to_numpy()
        if side.min() < side.max():  # what lies within a block is compared once, in a group of its own
            linked &= side[:, None] != side
        np.fill_diagonal(linked, False)
        groups = local_groups(linked)
        return pa.table({"node": table["node"], "low": table["low"], "n": linked @ table["weight"].to_numpy(),
                         "near": table["low"].take(pa.array(groups))})

    return compare


def link_near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                      label_column: str = "label", similarity: float = SIMILARITY) -> DataFrame:
    """``(<id_column>, n_links, component_id, kept)``, one row per input row.

    ``n_links`` counts the other vectors that the row is linked with; ``component_id`` is the smallest id
    reachable over links, the row's own included; the row with that id is the one to keep.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).alias("vector"))
    id_type, vector_type = rows.schema["id"].dataType, rows.schema["vector"].dataType
    named = rows.mapInArrow(_name, T.StructType([*rows.schema.fields, T.StructField("node", T.BinaryType())]))
    alias = F.xxhash64("node").alias("alias")

    entered = (named.where("node IS NOT NULL").select(alias, "vector", F.xxhash64("label").alias("label"))
               .mapInArrow(_enter, "bucket long, alias long, sketch binary").distinct())
    met = stored(entered.repartition("bucket").sortWithinPartitions("bucket")
                 .mapInArrow(_meet(similarity), "a long, b long").distinct(), "vector-meetings")
    loose = connected_components(met).withColumnsRenamed({"node": "alias", "root": "loose"})

    members = stored(named.where("node IS NOT NULL").select("*", alias).join(loose, "alias")
                     .groupBy("node", "label", "loose")
                     .agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector")),
                     "vector-members")
    width = F.size("vector").alias("width")
    blocks = (members.groupBy("loose", "label", width)
              .agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")))
    dealt = (members.select("*", width).join(blocks, ["loose", "label", "width"])
             .withColumn("part", F.expr("pmod(xxhash64(node, 1), parts)"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")}))
    compared = stored(dealt.select("loose", "label", "width", "first", "second", "node", "low", "weight", "part", "vector")
                      .groupBy("loose", "label", "width", "first", "second")
                      .applyInArrow(_compare(similarity), T.StructType([
                          T.StructField("node", T.BinaryType()), T.StructField("low", id_type),
                          T.StructField("n", T.LongType()), T.StructField("near", id_type)])), "vector-links")

    links = compared.groupBy("node").agg(F.sum("n").alias("n"))
    roots = connected_components(compared.selectExpr("low AS a", "near AS b"))
    groups = (named.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("weight"))
              .join(links, "node", "left").join(roots.withColumnRenamed("node", "low"), "low", "left")
              .selectExpr("node", "weight - 1 + coalesce(n, 0) AS n", "coalesce(root, low) AS root"))
    return (named.select("id", "node").join(groups, "node", "left")
            .selectExpr(f"id AS `{id_column}`", "coalesce(n, 0) AS n_links", "coalesce(root, id) AS component_id",
                        "coalesce(root = id, true) AS kept"))


def link_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal embedding vectors, and the one of each group that stays."""
    return link_near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
