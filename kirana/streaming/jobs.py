"""Streaming jobs over the shop tables.

Each job reads a table as a stream with its declared schema, keeps its
state in Spark's state store (RocksDB when configured), checkpoints its
progress under ``checkpoint`` and writes so that a replayed batch changes nothing, so
a stopped job restarted on the same folders resumes from its saved
offsets without losing or double counting rows.  Every function returns
the job's result table once the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators.common import task_count
from kirana.sources.tables import CATALOG_LISTINGS, ORDER_UPDATES, PURCHASE_LINES
from kirana.streaming.core import KeyedTable, run_to_completion

#: Tasks that the lines of one product are dealt out to when they are joined.
SALTS = 16

DAILY_STATUS_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("status", T.StringType()),
    T.StructField("orders", T.LongType()), T.StructField("revenue", T.DoubleType())])

PRODUCT_UNITS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("lines", T.LongType()),
    T.StructField("units", T.LongType())])

QUARANTINED_LINES_SCHEMA = T.StructType([*PURCHASE_LINES.fields, T.StructField("reason", T.StringType())])

ORDER_STATE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.DoubleType()), T.StructField("last_updated_at", T.TimestampType())])


def daily_status_counts(spark: SparkSession, orders: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Running orders and exact revenue per (order_date, status) from a stream of orders.

    No watermark: an order dated months back still updates its day, which
    is what the report needs; the state is one row per (day, status).
    Revenue is kept as a decimal sum in state and published as double.
    """
    agg = orders.groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("total_amount").cast("decimal(18,2)")).alias("_rev"))
    table = KeyedTable(spark, out, DAILY_STATUS_SCHEMA, ["order_date", "status"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.select("order_date", "status", "orders",
                                  F.col("_rev").cast("double").alias("revenue")), batch_id)

    run_to_completion(agg.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return table.current()


def catalog_dedupe(spark: SparkSession, listings: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Emit each distinct listing content (all columns but ``line_no``) once.

    The state store is keyed by a SHA-256 digest of the content (its JSON
    form, where NULL and NaN have fixed spellings, timestamps are whole
    microseconds and a negative zero is a zero) rather than by the content itself, so state stays 32 bytes per listing however long the
    titles are.  The file sink's own commit log makes the appends
    exactly-once.
    """
    plain = {"timestamp": F.unix_micros, "double": lambda c: c + F.lit(0.0)}
    content = [plain.get(kind, lambda c: c)(F.col(name)).alias(name)
               for name, kind in listings.dtypes if name != "line_no"]
    digest = F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256)
    firsts = listings.withColumn("_content", digest).dropDuplicates(["_content"]).drop("_content")
    run_to_completion(firsts.writeStream.format("parquet").option("path", out).outputMode("append"),
                      checkpoint)
    return spark.read.schema(CATALOG_LISTINGS).parquet(out)


def product_units(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Units and distinct lines per product, exact redeliveries counted once.

    Whole-row de-duplication runs before the per-product aggregation; both
    live in the state store, and the per-product totals are upserted.
    """
    distinct_lines = lines.dropDuplicates()
    agg = (distinct_lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("_units")))
    table = KeyedTable(spark, out, PRODUCT_UNITS_SCHEMA, ["product_id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.select("product_id", "lines",
                                  F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("units")),
                     batch_id)

    run_to_completion(agg.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return table.current()


def ingest_order_lines(spark: SparkSession, lines: DataFrame, purchases: DataFrame,
                       products: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append accepted order lines to a table, quarantining lines with unknown parents.

    In each micro-batch a non-null order or product id that is not known
    sends a line to quarantine with its reason.  Redeliveries are dropped by
    ``item_id``, separately for accepted and quarantined lines: one row of an
    item in the batch, and none if one is stored already, be it by an earlier
    batch or by this one before a crash.  The tables themselves remember what
    was stored, so no state is held in memory, and each accepted item is
    stored once across restarts.  Rows are dealt out to as many tasks as a
    batch needs.  A NULL discount is stored as the column default, 0.
    """
    accepted_t = KeyedTable(spark, f"{out}/lines", PURCHASE_LINES, ["item_id"], write_once=True)
    quarantine_t = KeyedTable(spark, f"{out}/quarantine", QUARANTINED_LINES_SCHEMA, ["item_id"], write_once=True)
    order_keys = purchases.select(F.col("order_id").alias("_o")).where(F.col("_o").isNotNull())
    product_keys = products.select(F.col("product_id").alias("_p")).where(F.col("_p").isNotNull()).distinct()
    reason = (F.when(F.col("order_id").isNotNull() & F.col("_o").isNull(), F.lit("unknown_order"))
              .when(F.col("product_id").isNotNull() & F.col("_p").isNull(), F.lit("unknown_product")))
    # Streams don't split skewed joins, so the best seller's lines are dealt out by item.
    product_keys = product_keys.select("_p", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_s"))
    salt = F.pmod(F.hash("item_id"), F.lit(SALTS))

    def publish(batch: DataFrame, batch_id: int) -> None:
        tasks = task_count(batch)
        orders = order_keys.repartition(tasks, "_o").distinct()
        checked = (batch.repartition(tasks, "order_id").join(orders, F.col("order_id") == F.col("_o"), "left")
                   .withColumn("_salt", salt).repartition(tasks, "product_id", "_salt")
                   .join(product_keys.repartition(tasks, "_p", "_s"),
                         (F.col("product_id") == F.col("_p")) & (F.col("_salt") == F.col("_s")), "left")
                   .select(*PURCHASE_LINES.fieldNames(), reason.alias("reason"))
                   .withColumn("_accepted", F.col("reason").isNull()))
        stored = (accepted_t.keys_before(batch_id + 1).withColumn("_accepted", F.lit(True))
                  .union(quarantine_t.keys_before(batch_id + 1).withColumn("_accepted", F.lit(False))))
        # Grouping, unlike a join, also finds that a line without an item_id is stored.
        firsts = (checked.withColumn("_stored", F.lit(False))
                  .unionByName(stored.withColumn("_stored", F.lit(True)), allowMissingColumns=True)
                  .repartition(tasks, "item_id").groupBy("item_id", "_accepted")
                  .agg(*[F.first(c).alias(c) for c in QUARANTINED_LINES_SCHEMA.fieldNames() if c != "item_id"],
                       F.max("_stored").alias("_stored"))
                  .where(~F.col("_stored")).persist())
        accepted = firsts.where(F.col("_accepted")).select(
            "item_id", "order_id", "product_id", "quantity",
            F.coalesce(F.col("discount_pct"), F.lit(0.0)).alias("discount_pct"))
        accepted_t.append(accepted, batch_id)
        quarantine_t.append(firsts.where(~F.col("_accepted")), batch_id)
        firsts.unpersist()

    run_to_completion(lines.writeStream.foreachBatch(publish), checkpoint)
    return accepted_t.current()


def ingest_order_updates(spark: SparkSession, updates: DataFrame, purchases: DataFrame, out: str,
                         checkpoint: str) -> DataFrame:
    """Keep a current-state row per order from its change log.

    Updates naming unknown orders are quarantined.  The rest are folded in
    the state store: per order, the status and amount of the newest change
    that sets each (by ``updated_at`` then ``update_id``), and the newest
    ``updated_at``.  Late and repeated rows cannot override a newer value
    because the choice is by timestamp, not arrival.
    """
    keys = purchases.select(F.col("order_id").alias("_o")).where(F.col("_o").isNotNull()).distinct()
    quarantine = KeyedTable(spark, f"{out}/quarantine", ORDER_UPDATES, ["update_id"])
    rank = F.struct("updated_at", "update_id")
    checked = updates.join(keys, F.col("order_id") == F.col("_o"), "left")
    known = checked.where(F.col("_o").isNotNull()).drop("_o")
    state = known.groupBy("order_id").agg(
        F.max_by("status", F.when(F.col("status").isNotNull(), rank)).alias("status"),
        F.max_by("total_amount", F.when(F.col("total_amount").isNotNull(), rank)).alias("total_amount"),
        F.max("updated_at").alias("last_updated_at"))
    table = KeyedTable(spark, f"{out}/state", ORDER_STATE_SCHEMA, ["order_id"])
    run_to_completion(state.writeStream.outputMode("update").foreachBatch(table.append), f"{checkpoint}/state")
    unknown = checked.where(F.col("_o").isNull()).drop("_o")
    run_to_completion(unknown.writeStream.foreachBatch(quarantine.append), f"{checkpoint}/quarantine")
    return table.current()

