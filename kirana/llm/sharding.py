"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard takes many seats on a ring (its virtual nodes).  A row hashes to a seat and belongs to
the first shard found clockwise from there.  No shard takes more than its share of the rows: rows
that meet a full shard continue clockwise to the next one that has room.  Row counts of the shards
therefore differ by one at most, and adding a shard moves little more than the rows it takes.

Only counts per seat are needed to decide who overflows, so the ring itself is settled on at most
``shards * VIRTUAL_NODES`` numbers; rows are placed by DataFrame expressions.

Missing ids and texts are allowed and repeated rows are placed one by one.  An empty table gives an
empty result, and columns other than the id and the text are never looked at.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Seats on the ring; a constant, so tables with one row per seat have a fixed size.
SEATS = 1 << 16
VIRTUAL_NODES = 64


def ring_nodes(shards: int) -> dict[int, int]:
    """The taken seats of the ring and their shards; a seat hit twice goes to the lower shard."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for copy in range(VIRTUAL_NODES):
            taken.setdefault(zlib.crc32(f"{shard}/{copy}".encode()) % SEATS, shard)
    return dict(sorted(taken.items()))


def clockwise(nodes: dict[int, int]) -> dict[int, list[int]]:
    """For every taken seat the distinct shards met when going clockwise from it."""
    order = list(nodes.values()) * 2
    return {node: list(dict.fromkeys(order[i: i + len(nodes)])) for i, node in enumerate(nodes)}


def settle(arcs: list[tuple[int, int]], owners: dict[int, list[int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Share the rows of each arc of the ring out to shards with room, clockwise.

    ``arcs`` holds ``(node, rows)``, and ``owners`` each node's shards clockwise.  Returns pieces
    ``(node, first rank in the arc, end rank, shard, slot of the first rank)``.
    """
    total = sum(rows for _, rows in arcs)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    placed = dict.fromkeys(owners, 0)
    pieces = []
    for hop in range(shards):
        for node, rows in arcs:
            shard = owners[node][hop]
            take = min(rows - placed[node], room[shard] - used[shard])
            if take:
                pieces.append((node, placed[node], placed[node] + take, shard, used[shard]))
                placed[node] += take
                used[shard] += take
    return pieces


def assign_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Place every row: ``(<id_column>, size, text_crc32, shard, slot)``.

    ``size`` is the text's length in UTF-8 bytes plus one, ``text_crc32`` its checksum (that of an
    empty text if missing), and ``slot`` counts the rows of a shard from 0 without gaps.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.withColumn("_hash", F.xxhash64("_id", "text_crc32", "size"))
    rows = rows.withColumn("_seat", F.pmod("_hash", F.lit(SEATS)))
    nodes = ring_nodes(shards)
    taken = ", ".join(f"({node}L)" for node in nodes)
    # Seats in falling order, so that the last taken seat so far is the next one clockwise.
    ring = spark.sql(f"""
        SELECT seat, coalesce(min(taken) OVER (ORDER BY seat DESC), {min(nodes)}L) AS node
        FROM (SELECT id AS seat FROM range({SEATS})) LEFT JOIN (VALUES {taken}) AS t(taken) ON taken = seat""")
    seats = (rows.groupBy("_seat").agg(F.count(F.lit(1)).alias("_rows"))
             .join(ring, F.col("_seat") == F.col("seat")))
    arcs = [tuple(r) for r in seats.groupBy("node").agg(F.sum("_rows")).orderBy("node").collect()]
    if not arcs:
        return rows.selectExpr(f"_id AS `{id_column}`", "size", "text_crc32", "0 AS shard", "0L AS slot")
    values = ", ".join(f"({n}L, {a}L, {b}L, {s}, {slot}L)" for n, a, b, s, slot in settle(arcs, clockwise(nodes), shards))
    pieces = (spark.sql(f"SELECT * FROM VALUES {values} AS t(piece_node, low, high, shard, slot)")
              .groupBy("piece_node").agg(F.collect_list(F.struct("low", "high", "shard", "slot")).alias("pieces")))
    starts = (seats.join(pieces, F.col("node") == F.col("piece_node"))
              .selectExpr("seat", "pieces", "sum(_rows) OVER (PARTITION BY node ORDER BY seat) - _rows AS start"))
    ranked = rows.selectExpr("*", "row_number() OVER (PARTITION BY _seat ORDER BY _hash, _id, size) - 1 AS _rank")
    return (ranked.join(starts, F.col("_seat") == F.col("seat"))
            .withColumn("_rank", F.col("_rank") + F.col("start"))
            .withColumn("_piece", F.expr("filter(pieces, p -> _rank >= p.low AND _rank < p.high)[0]"))
            .selectExpr(f"_id AS `{id_column}`", "size", "text_crc32", "_piece.shard AS shard",
                        "_piece.slot + _rank - _piece.low AS slot"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write placed rows to one folder per shard, in slot order, large shards in several files."""
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents spread over eight shards whose row counts differ by one at most."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
