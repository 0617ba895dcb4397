"""Jobs that decide which orders get the stock at hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.common import running_sum_before
from kirana.operators.joins import distinct_lines_of_orders
from kirana.session import fresh_dir
from kirana.sources.tables import read_table


def allocate(wanted: DataFrame, stock: DataFrame) -> DataFrame:
    """Share out stock in the order of order ids.

    ``wanted`` has one row per ``order_id`` and ``product_id`` with the units ``wanted``; ``stock`` has
    ``product_id`` and ``stock_qty``, where missing and negative stock is none.  An order gets what smaller
    order ids left, which may be a part of what it wants.  ``order_complete`` tells whether the order gets
    everything it wants, of all products.
    """
    queued = running_sum_before(wanted, ["product_id"], [F.col("order_id")], "wanted", "promised")
    at_hand = F.greatest(F.coalesce("stock_qty", F.lit(0)), F.lit(0))
    given = queued.join(stock.select("product_id", "stock_qty"), "product_id").select(
        "order_id", "product_id", "wanted",
        F.greatest(F.least("wanted", at_hand - F.col("promised")), F.lit(0)).alias("allocated"))
    # Only orders that go short are looked up, so one order with very many products is no burden.
    short = given.where("allocated < wanted").select("order_id", F.lit(True).alias("short")).distinct()
    return given.join(short, "order_id", "left").select(*given.columns, F.col("short").isNull().alias("order_complete"))


def allocate_stock_to_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Promise the stock to pending orders, first come first served, so that no unit is promised twice.

    Writes ``allocations``, which is returned, and ``products`` with the stock that is left, under
    ``out_dir`` (a new folder by default).  Repeated order lines count once; lines without a positive
    quantity or of unknown products want nothing.
    """
    out_dir = out_dir or fresh_dir(spark, "stock_allocation")
    products = read_table(spark, data_dir, "products")
    pending = read_table(spark, data_dir, "purchases").where("status = 'Pending'").select("order_id")
    wanted = (distinct_lines_of_orders(read_table(spark, data_dir, "purchase_lines"), pending, "left_semi")
              .where("quantity > 0").join(products, "product_id", "left_semi")
              .groupBy("order_id", "product_id").agg(F.sum("quantity").alias("wanted")))
    allocations = allocate(wanted, products)
    allocations.write.parquet(f"{out_dir}/allocations")
    allocations = spark.read.schema(allocations.schema).parquet(f"{out_dir}/allocations")

    promised = allocations.groupBy("product_id").agg(F.sum("allocated").alias("promised"))
    (products.join(promised, "product_id", "left")
     .withColumn("stock_qty", F.col("stock_qty") - F.coalesce("promised", F.lit(0))).select(*products.columns)
     .write.parquet(f"{out_dir}/products"))
    return allocations


ALLOCATE_STOCK_TO_ORDERS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM purchase_lines WHERE quantity > 0),
wanted AS (
  SELECT l.order_id, l.product_id, CAST(sum(l.quantity) AS BIGINT) AS wanted,
         greatest(coalesce(any_value(p.stock_qty), 0), 0) AS stock
  FROM lines l JOIN purchases o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
  WHERE o.status = 'Pending' GROUP BY l.order_id, l.product_id),
shared AS (
  SELECT order_id, product_id, wanted,
         CAST(greatest(0, least(wanted, stock - coalesce(sum(wanted) OVER (
           PARTITION BY product_id ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)))
           AS BIGINT) AS allocated
  FROM wanted)
SELECT *, bool_and(allocated = wanted) OVER (PARTITION BY order_id) AS order_complete FROM shared
"""
