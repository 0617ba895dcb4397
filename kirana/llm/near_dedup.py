"""Near-duplicate documents through a forest of sorted MinHash signatures.

A document is the set of its distinct five-word shingles (words in lower case A-Z, split at white
space; a shorter text is one shingle).  Two documents are linked when their sets share at least 75
of every 100 shingles of their union.

Documents with equal sets form one class, and each class has one signature.  The signatures are
sorted in many orders, one for each tree of the forest, and only neighbours in an order that share
a long enough prefix are candidates.  How deep the prefix has to be adapts to the region: where few
documents share the first values all of them are compared; where many do, a document is compared
with those that share the longest prefixes and with the most central document of each depth.

Candidates whose signatures are alike are joined into regions.  A region only has to hold all links;
that two documents are in one says nothing yet.  Links are then confirmed on full sets.  A region is
dealt out in blocks, each with the region's first document, and all sets of a block are compared.  What
is still apart from the first document after that is compared with the whole region, block by block.  So
no link within a region is lost, a large group of copies is settled in one pass, and of all comparisons
only one link per document and block is written.

Missing and empty texts have no shingles and are linked with nothing.  Rows without an id get no
component and stay.  Rows that share an id count as one document.  An empty table gives an empty
result, and columns other than the id and the text are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.components import connected_components
from kirana.llm.storage import in_small_batches, stored
from kirana.llm.words import mix, shingles, words_of

SHINGLE_WORDS = 5
#: Linked sets share this many of every 100 shingles of their union.
SIMILARITY = 75
#: Values of a signature, sorted orders, and values that neighbours share at least.  A pair that is
#: just similar enough shares them in none of 24 orders with a chance of 2 in a million.
VALUES, TREES, SHARED, DEPTH = 128, 24, 3, 8
#: Rows to either side that are compared in an order.
NEIGHBOURS = 32
#: Of 128 two-bit samples a pair that is just similar enough differs in 24 on average; one that
#: differs in more than 44 is similar enough with a chance of 5 in a million.
MOST_DIFFERENT = 44
#: Documents of a region that are compared with each other at once.
BLOCK = 256
#: Shingles that more documents of a block share are counted by a product of matrices.
FREQUENT = 16

_RANDOM = np.random.default_rng(20)
_FACTOR = _RANDOM.integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RANDOM.integers(0, 1 << 32, VALUES, dtype=np.uint32)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set of 64-bit hashes: 16 bits of each minimum."""
    short, low = (hashes >> np.uint64(32)).astype(np.uint32), np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        low = np.minimum(low, (short[at: at + 1024, None] * _FACTOR + _SHIFT).min(axis=0))
    return ((low * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, words in words_of(texts):
        for a, b in zip(words.first[:-1], words.first[1:]):
            yield np.unique(shingles(words.hashes[a:b], SHINGLE_WORDS))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, n_shingles, class, signature)`` of each text; equal sets have equal classes."""
    for batch in batches:
        sizes, classes, signatures = [], [], []
        for found in shingle_sets(batch.column(1)):
            sizes.append(len(found))
            sums = np.array([found.sum(), mix(found).sum()], np.uint64)
            classes.append(sums.tobytes() if len(found) else None)
            signatures.append(signature(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()),
             pa.array(signatures, pa.binary())], ["id", "n_shingles", "class", "signature"])


def _binary(rows: np.ndarray) -> pa.Array:
    """A table of bytes as one binary value per row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets),
                                                          pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Binary values of equal length as the rows of a table."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and tree: its values in the tree's order, and a sample of two bits each.

    Columns after the id and the signature are passed on.
    """
    for batch in batches:
        for low in range(0, len(batch), 2000):
            part = batch.slice(low, 2000)
            values = _matrix(part.column(1), np.uint16)
            bits = np.unpackbits((values & 3).astype(np.uint8)[:, :, None], axis=2)[:, :, 6:]
            sample = np.packbits(bits.reshape(len(values), -1), axis=1)
            for tree in range(TREES):
                order = (np.arange(DEPTH) + SHARED * tree) % VALUES
                ordered = np.ascontiguousarray(values[:, order], dtype=">u2").view(np.uint8)
                label = np.concatenate([np.full((len(values), 1), tree, np.uint8), ordered], axis=1)
                yield pa.RecordBatch.from_arrays([part.column(0), _binary(label), _binary(sample), *part.columns[2:]],
                                                 ["id", "label", "sample", *part.schema.names[2:]])


def _differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many of the two-bit samples the rows differ."""
    x = a ^ b
    return np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(0x5555555555555555)).sum(axis=-1)


def _runs(labels: np.ndarray, width: int) -> np.ndarray:
    """Numbers the runs of rows whose first ``width`` bytes are equal."""
    change = (labels[1:, :width] != labels[:-1, :width]).any(axis=1)
    return np.concatenate([[0], np.cumsum(change)])


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that it is connected with through the links ``(a, b)``."""
    groups = np.arange(n)
    while True:
        lower = groups.copy()
        np.minimum.at(lower, a, groups[b])
        np.minimum.at(lower, b, groups[a])
        np.minimum.at(lower, groups, lower.copy())
        lower = lower[lower]
        if (lower == groups).all():
            return groups
        groups = lower


def neighbours(labels: np.ndarray, samples: np.ndarray, known: int = 0) -> tuple[np.ndarray, list[int]]:
    """For each of the sorted rows the first one that it is connected with through similar neighbours.

    The first ``known`` rows have been compared with each other before.  Also returns the rows that
    the following ones have to be compared with.
    """
    n, rows, others, centres = len(labels), [np.zeros(0, int)], [np.zeros(0, int)], []
    cell = _runs(labels, 1 + 2 * SHARED)
    for step in range(1, min(NEIGHBOURS, n - 1) + 1):
        at = np.flatnonzero(cell[step:] == cell[:-step])
        at = at[at + step >= known]
        at = at[_differences(samples[at], samples[at + step]) <= MOST_DIFFERENT]
        rows.append(at)
        others.append(at + step)
    for depth in range(SHARED, DEPTH + 1):
        runs = _runs(labels, 1 + 2 * depth)
        sizes = np.bincount(runs)
        starts = np.cumsum(sizes) - sizes
        for run in np.flatnonzero(sizes > NEIGHBOURS):
            members = np.arange(starts[run], starts[run] + sizes[run])
            votes = np.unpackbits(samples[members].view(np.uint8), axis=1).sum(axis=0)
            middle = np.packbits(votes * 2 > len(members)).view(np.uint64)
            centre = members[np.argmin(_differences(samples[members], middle))]
            near = members[_differences(samples[members], samples[centre]) <= MOST_DIFFERENT]
            rows.append(near)
            others.append(np.full(len(near), centre))
            if run == len(sizes) - 1:
                centres.append(int(centre))
    return joined(n, np.concatenate(rows), np.concatenate(others)), sorted({*centres, *range(max(0, n - NEIGHBOURS), n)})


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins similar neighbours among the sorted rows of one task; writes one link per row at most."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        known = 0
        if held is not None:
            known = len(held)
            table = pa.concat_tables([held, table]).combine_chunks()
        ids, label, sample = (c.combine_chunks() for c in table.columns)
        if len(table) > 1:
            groups, onward = neighbours(_matrix(label, np.uint8), _matrix(sample, np.uint64), known)
            at = np.flatnonzero(groups != np.arange(len(groups)))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(at)), ids.take(pa.array(groups[at]))], ["a", "b"])
            table = table.take(pa.array(onward))
        held = table


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    n = len(sets)
    owners = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owners, values = owners[order], values[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
    sizes = np.diff(np.r_[starts, len(values)])
    pairs = [np.zeros(0, int)]
    for size in np.unique(sizes[(sizes > 1) & (sizes <= FREQUENT)]):
        holders = owners[starts[sizes == size][:, None] + np.arange(size)]
        i, j = np.triu_indices(size, 1)
        pairs.append((holders[:, i] * n + holders[:, j]).ravel())
    counts = np.bincount(np.concatenate(pairs), minlength=n * n).reshape(n, n).astype(np.float32)
    counts += counts.T
    common = np.flatnonzero(sizes > FREQUENT)
    for low in range(0, len(common), 4096):
        part = common[low: low + 4096]
        held = np.zeros((len(part), n), np.float32)
        column = np.repeat(np.arange(len(part)), sizes[part])
        within = np.arange(len(column)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        held[column, owners[starts[part][column] + within]] = 1
        counts += held.T @ held
    return counts


def _confirm(table: pa.Table) -> pa.Table:
    """Links each text of a block to the first one that it is connected with through similar sets."""
    sets = list(shingle_sets(table["text"].combine_chunks()))
    sizes, both = np.array([len(s) for s in sets]), shared_counts(sets)
    linked = (both > 0) & (100 * both >= SIMILARITY * (sizes[:, None] + sizes - both))
    groups = joined(len(sets), *np.nonzero(np.triu(linked, 1)))
    at = np.flatnonzero(groups != np.arange(len(groups)))
    return pa.table({"a": table["node"].take(pa.array(at)), "b": table["node"].take(pa.array(groups[at]))})


def label_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, n_shingles, component_id, kept)``, one row per input row.

    ``component_id`` is the smallest id reachable over links, the row's own included; the row with
    that id is the one to keep.
    """
    docs = in_small_batches(docs).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType
    pair = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])
    described = stored(docs.mapInArrow(_describe, T.StructType([
        T.StructField("id", id_type), T.StructField("n_shingles", T.LongType()),
        T.StructField("class", T.BinaryType()), T.StructField("signature", T.BinaryType())])), "near-sets")
    classes = (described.where("class IS NOT NULL AND id IS NOT NULL").groupBy("class")
               .agg(F.min("id").alias("node"), F.first("signature").alias("signature")))

    planted = classes.select("node", "signature").mapInArrow(_plant, T.StructType([
        T.StructField("id", id_type), T.StructField("label", T.BinaryType()), T.StructField("sample", T.BinaryType())]))
    alike = stored(planted.repartitionByRange("label", "id").sortWithinPartitions("label", "id").mapInArrow(_walk, pair)
                   .where("a <> b").distinct(), "near-pairs")
    regions = stored(connected_components(alike).withColumnRenamed("root", "region"), "near-regions")
    # Most texts are in no region.  Which ones are grows with the input, so it is never sent to all tasks.
    texts = stored(docs.join(regions.hint("merge"), F.col("id") == F.col("node")).dropDuplicates(["node"]).select("node", "region", "text"),
                   "near-texts")
    sized = texts.join(regions.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "region")

    # The first document of a region goes to all of its blocks and ties them together.
    first = sized.withColumn("block", F.explode(F.expr("""
        if(node = region, sequence(0, blocks - 1), array(int(pmod(xxhash64(node), blocks))))""")))
    links = stored(first.groupBy("region", "block").applyInArrow(_confirm, pair), "near-links")
    roots = stored(connected_components(links), "near-roots")

    # Small regions are settled.  In others, what is apart from the first document meets all the rest.
    open_rows = (sized.where("blocks > 1").join(roots, "node", "left")
                 .withColumn("apart", F.expr("int(coalesce(root, node) <> region)")))
    shares = (open_rows.groupBy("region", "apart").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n"))
              .groupBy("region").agg(F.sum(F.expr("n * apart")).cast("int").alias("apart_blocks"), F.sum("n").cast("int").alias("all_blocks"))
              .where("apart_blocks > 0"))
    meeting = (open_rows.join(shares, "region")
               .withColumn("block", F.expr("""int(if(apart = 1, pmod(xxhash64(node), apart_blocks),
                                                  apart_blocks + pmod(xxhash64(node), all_blocks - apart_blocks)))"""))
               .withColumn("other", F.explode(F.expr("sequence(0, all_blocks - 1)")))
               .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
               .where("low < apart_blocks"))
    crossing = stored(meeting.select("region", "low", "high", "node", "text").groupBy("region", "low", "high")
                      .applyInArrow(_confirm, pair), "near-crossing")
    if not crossing.isEmpty():
        roots = connected_components(roots.selectExpr("node AS a", "root AS b").union(crossing))

    components = classes.select("class", "node").join(roots.withColumnRenamed("node", "linked"),
                                                      F.col("node") == F.col("linked"), "left") \
        .selectExpr("class", "coalesce(root, node) AS found")
    return (described.select("id", "n_shingles", "class").join(components, "class", "left")
            .selectExpr(f"id AS `{id_column}`", "n_shingles",
                        "if(id IS NULL, NULL, coalesce(found, id)) AS component_id",
                        "id IS NULL OR coalesce(found, id) = id AS kept"))


def label_near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents, and the one of each group that stays."""
    return label_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
