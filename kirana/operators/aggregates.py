"""Grouped and global aggregates of the shop tables.

All of them are hash aggregates with a partial (map-side) step, so a hot
group key -- one status, one category, one reseller -- is collapsed on
every executor before the shuffle.  A NULL key is its own group and
aggregates skip NULL values, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions import exact_money_sum, round_half_even
from kirana.operators.common import qcol


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols`` (exact text comparison, NULL one value)."""
    return df.select(*[qcol(c) for c in cols]).distinct()


def count_rows(df: DataFrame, name: str = "total_orders") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def revenue_for_status(orders: DataFrame, status: str, amount: str = "total_amount") -> DataFrame:
    """``total_revenue``: exact sum of stored amounts over orders with one exact status."""
    return orders.where(F.col("status") == F.lit(status)).agg(
        exact_money_sum(qcol(amount)).alias("total_revenue"))


def avg_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return df.groupBy(qcol(key)).agg(F.avg(qcol(value)).alias(name))


def revenue_by_status(orders: DataFrame) -> DataFrame:
    """``status, total_orders, total_revenue``, highest revenue first (NULL last)."""
    return (orders.groupBy("status")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 exact_money_sum("total_amount").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("status")))


def price_range_by_category(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(F.max("price").alias("highest_price"),
                                             F.min("price").alias("lowest_price"))


def extreme_products(products: DataFrame) -> DataFrame:
    """Dearest and cheapest product per category, ties to the smallest product id.

    ``max_by``/``min_by`` over a (price, id) struct: one partial aggregate,
    no window and no self-join.
    """
    priced = F.col("price").isNotNull()
    dear = F.when(priced, F.struct(F.col("price"), (-F.col("product_id")).alias("k")))
    cheap = F.when(priced, F.struct(F.col("price"), F.col("product_id").alias("k")))
    row = F.struct("product_id", "product_name", "price")
    agg = products.groupBy("category").agg(F.max_by(row, dear).alias("_hi"),
                                           F.min_by(row, cheap).alias("_lo"))
    return agg.select(
        "category",
        F.col("_hi.product_id").alias("highest_product_id"),
        F.col("_hi.product_name").alias("highest_product_name"),
        F.col("_hi.price").alias("highest_price"),
        F.col("_lo.product_id").alias("lowest_product_id"),
        F.col("_lo.product_name").alias("lowest_product_name"),
        F.col("_lo.price").alias("lowest_price"))


def categories_above_avg(products: DataFrame, threshold: float) -> DataFrame:
    return (avg_by(products, "category", "price", "average_price")
            .where(F.col("average_price") > F.lit(float(threshold))))


def conditional_counts(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Matching and non-matching non-null statuses, in one pass; NULL counts in neither."""
    s = F.col("status")
    return orders.agg(F.count_if(s == F.lit(status)).alias("Delivered_Orders"),
                      F.count_if(s != F.lit(status)).alias("Not_Delivered_Orders"))


def rounded_means(df: DataFrame, cols: Sequence[str], digits: int = 2,
                  names: Sequence[str] | None = None) -> DataFrame:
    """Mean of each column, rounded half-to-even after scaling by 10**digits."""
    names = list(names or [f"avg_{c}" for c in cols])
    return df.agg(*[round_half_even(F.avg(qcol(c)), digits).alias(n) for c, n in zip(cols, names)])
