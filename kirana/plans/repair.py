"""Repairs the shop's orders and lines so that reports built on them agree."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.columns import line_value, nan_to_null, trimmed
from kirana.operators.common import qcol
from kirana.session import fresh_dir, setting
from kirana.sources.tables import SCHEMAS, commit_paths, paths_in_force, read_table


def uniform_spelling(rows: DataFrame, col: str, missing: str = "Unknown") -> DataFrame:
    """Give values of a column that differ only in case or surrounding white space one spelling.

    It is the most frequent one, of equally frequent ones the smallest.  Missing and blank values become
    ``missing`` first.
    """
    text = F.coalesce(F.nullif(trimmed(col), F.lit("")), F.lit(missing))
    spellings = rows.groupBy(text.alias("_text")).agg(F.count(F.lit(1)).alias("_n"))
    best = spellings.groupBy(F.lower("_text").alias("_key")).agg(
        F.min_by("_text", F.struct(-F.col("_n"), "_text")).alias("_best"))
    return (rows.withColumn("_key", F.lower(text)).join(best, "_key")
            .select(*[F.col("_best").alias(c) if c == col else qcol(c) for c in rows.columns]))


def one_row_per_line(lines: DataFrame) -> DataFrame:
    """One row of each ``item_id``: the smallest in its other columns, missing values last; no discount is 0."""
    rest = [c for c in lines.columns if c != "item_id"]
    clean = lines.withColumn("discount_pct", nan_to_null("discount_pct"))
    order = F.struct(*[part for c in rest for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    kept = clean.groupBy("item_id").agg(F.min(order).alias("_row"))
    return kept.select("item_id", *[F.col(f"_row.{c}").alias(c) for c in rest]).na.fill({"discount_pct": 0.0})


def _known(rows: DataFrame, key: str, parents: DataFrame, name: str) -> DataFrame:
    """Adds the flag ``name``: the key is missing, or a parent has it."""
    keys = parents.select(F.col(key).alias("_parent")).distinct()
    return (rows.join(keys, F.col(key) == F.col("_parent"), "left")
            .withColumn(name, F.col(key).isNull() | F.col("_parent").isNotNull()).drop("_parent"))


def repair_shop_orders(spark: SparkSession, data_dir: str, version_dir: str | None = None) -> DataFrame:
    """Repair orders, lines and product categories; return the repaired orders with their number of lines.

    Writes a new version of the shop tables to ``version_dir`` (a new folder by default), which any job takes
    as its data folder:

    * order statuses and product categories have one spelling each;
    * each order line stands once, with a discount;
    * orders of unknown customers, and lines of unknown orders or products, are set aside in
      ``orders_set_aside`` and ``lines_set_aside`` with the reason;
    * an order's total is the sum of its lines at list price after discount, where any has a price.

    Repairing a repaired version changes nothing.  The tables are published together, at the end.
    """
    version_dir = version_dir or fresh_dir(spark, "repaired_shop")
    attempt = uuid.uuid4().hex[:8]
    tables = paths_in_force(spark, data_dir)

    def write(name: str, rows: DataFrame) -> DataFrame:
        path = f"{version_dir}/{name}-{attempt}"
        rows.write.parquet(path)
        if name in SCHEMAS:
            tables[name] = [path]
        return spark.read.schema(rows.schema).parquet(path)

    def set_aside(name: str, rows: DataFrame) -> tuple[str, DataFrame]:
        """Write rows with a ``reason`` to ``<name>_set_aside``; return the folder of the others, and the others."""
        path = f"{version_dir}/checked_{name}-{attempt}"
        kept, others = f"{path}/reason=none", rows.drop("reason")
        others.limit(0).write.parquet(kept)  # so that it can be read if every row is set aside
        reasons = rows.na.fill({"reason": "none"})
        # With a file open for each of the few reasons, no task has to sort its rows by reason.
        with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
            reasons.write.mode("append").partitionBy("reason").parquet(path)
        write(f"{name}_set_aside", spark.read.schema(reasons.schema).parquet(path).where("reason <> 'none'"))
        return kept, spark.read.schema(others.schema).parquet(kept)

    products = write("products", uniform_spelling(read_table(spark, data_dir, "products"), "category"))

    orders = _known(uniform_spelling(read_table(spark, data_dir, "purchases"), "status"),
                    "customer_id", read_table(spark, data_dir, "shoppers"), "_customer")
    _, orders = set_aside("orders", orders.withColumn(
        "reason", F.when(~F.col("_customer"), F.lit("unknown_customer"))).drop("_customer"))

    lines = one_row_per_line(read_table(spark, data_dir, "purchase_lines"))
    lines = _known(_known(lines, "order_id", orders, "_order"), "product_id", products, "_product")
    path, lines = set_aside("lines", lines.withColumn(
        "reason", F.when(~F.col("_order"), F.lit("unknown_order"))
        .when(~F.col("_product"), F.lit("unknown_product"))).drop("_order", "_product"))
    tables["purchase_lines"] = [path]

    priced = lines.join(products.select("product_id", nan_to_null("price").alias("price")), "product_id", "left")
    totals = priced.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_value().cast("decimal(24,6)")).cast("double").alias("derived"))
    repaired = write("repaired_orders", orders.join(totals, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "status", F.coalesce("derived", "total_amount").alias("total_amount"),
        F.coalesce("lines", F.lit(0)).alias("lines")))
    write("purchases", repaired.drop("lines"))
    commit_paths(spark, version_dir, attempt, tables)
    return repaired


REPAIR_SHOP_ORDERS_SQL = r"""
WITH texts AS (
  SELECT order_id, coalesce(nullif(regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), 'Unknown') AS text
  FROM purchases),
spellings AS (
  SELECT lower(text) AS key, arg_min(text, (-n, text)) AS status
  FROM (SELECT text, count(*) AS n FROM texts GROUP BY text) GROUP BY lower(text)),
kept_orders AS (
  SELECT o.order_id, o.customer_id, o.order_date, s.status, o.total_amount
  FROM purchases o JOIN texts t ON o.order_id = t.order_id JOIN spellings s ON lower(t.text) = s.key
  WHERE o.customer_id IS NULL OR o.customer_id IN (SELECT customer_id FROM shoppers)),
clean AS (SELECT * REPLACE (CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS discount_pct) FROM purchase_lines),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY order_id NULLS LAST, product_id NULLS LAST,
                               quantity NULLS LAST, discount_pct NULLS LAST) AS n FROM clean),
totals AS (
  SELECT l.order_id, count(*) AS lines,
         CAST(sum(CAST(l.quantity * CASE WHEN isnan(p.price) THEN NULL ELSE p.price END
                       * (1 - coalesce(l.discount_pct, 0) / 100) AS DECIMAL(24, 6))) AS DOUBLE) AS derived
  FROM numbered l LEFT JOIN products p ON l.product_id = p.product_id
  WHERE l.n = 1 AND (l.product_id IS NULL OR p.product_id IS NOT NULL) GROUP BY l.order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.status, coalesce(t.derived, o.total_amount) AS total_amount,
       coalesce(t.lines, 0) AS lines
FROM kept_orders o LEFT JOIN totals t ON o.order_id = t.order_id
"""
