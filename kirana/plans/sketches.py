"""Approximate reports with stated error bounds (see ``kirana.operators.sketches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.sketches import heavy_hitters
from kirana.sources.tables import read_table


def approx_distinct_buyers_by_product(spark: SparkSession, data_dir: str,
                                      precision: int = 13) -> DataFrame:
    """Estimated distinct customers per product (HyperLogLog, relative error about 1%).

    Lines are joined to orders on ``order_id`` (a shuffle join on a key that
    is not skewed); the per-product sketches merge partially, so the best
    seller's lines are reduced on every executor before the shuffle.  A
    sketch starts small and grows up to ``2 ** precision`` registers.
    """
    lines = read_table(spark, data_dir, "purchase_lines").where(F.col("product_id").isNotNull())
    orders = read_table(spark, data_dir, "purchases").select("order_id", "customer_id")
    joined = lines.select("order_id", "product_id").join(orders, "order_id", "inner")
    return joined.groupBy("product_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)), F.lit(0))
        .cast("double").alias("approx_buyers"))


APPROX_DISTINCT_BUYERS_BY_PRODUCT_SQL = """
SELECT li.product_id, CAST(COUNT(DISTINCT o.customer_id) AS DOUBLE) AS approx_buyers
FROM purchase_lines li JOIN purchases o ON li.order_id = o.order_id
WHERE li.product_id IS NOT NULL GROUP BY li.product_id
"""


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str,
                                       accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile price per category, rank error ``1/accuracy``.

    Each value returned is a real price of the group.
    """
    p = read_table(spark, data_dir, "products").where(F.col("price").isNotNull())
    q = p.groupBy("category").agg(
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of order lines, with approximate line counts.

    No product at or above the share is missed (see ``kirana.operators.sketches``).
    """
    lines = read_table(spark, data_dir, "purchase_lines")
    return heavy_hitters(lines, "product_id", share).select(
        F.col("item").alias("product_id"), F.col("estimate").cast("double").alias("approx_lines"))
