"""Single-key equi-joins between the shop tables.

Strategy is left to Spark: with adaptive execution a side whose
*measured* size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``
is broadcast at run time, everything else is a sort-merge join whose
skewed partitions (the reseller's orders, the best seller's lines) are
split by the adaptive skew-join rule.  No side is broadcast on a guess.
NULL keys never match.

That rule can split only an inner join's sides or the preserved side of
an outer join.  "Every customer with their orders" has the skewed orders
on the non-preserved side, so it is written as an inner join (which can
be split) plus the customers without orders, found by an anti join
against the *distinct* ordering customer ids (a partial aggregate
collapses the hot id first).  The full outer join is built the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.common import task_count


def join_inner(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their customer's name: ``order_id, order_date, customer_name, total_amount``."""
    o, c = orders.alias("o"), customers.alias("c")
    return o.join(c, F.col("o.customer_id") == F.col("c.customer_id"), "inner").select(
        "o.order_id", "o.order_date", "c.customer_name", "o.total_amount")


def _customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    buyers = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.join(buyers, "customer_id", "left_anti")


def join_left(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with each order; customers without orders padded with NULL."""
    c, o = customers.alias("c"), orders.alias("o")
    matched = c.join(o, F.col("c.customer_id") == F.col("o.customer_id"), "inner").select(
        "c.customer_id", "c.customer_name", "o.order_id", "o.order_date", "o.total_amount")
    alone = _customers_without_orders(customers, orders).select(
        "customer_id", "customer_name", F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("date").alias("order_date"), F.lit(None).cast("double").alias("total_amount"))
    return matched.unionByName(alone)


def join_order_details(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order and product both exist, with product name and list price.

    The order side only proves existence, so it is a semi join on the
    distinct order ids (no order columns are carried).
    """
    li, p = items.alias("li"), products.alias("p")
    known = li.join(orders.select("order_id"), "order_id", "left_semi").alias("li")
    return known.join(p, F.col("li.product_id") == F.col("p.product_id"), "inner").select(
        "li.order_id", "li.item_id", "p.product_name", "li.quantity",
        F.col("p.price").alias("unit_price"), "li.discount_pct")


def join_left_all_columns(left: DataFrame, right: DataFrame, key: str,
                          suffix_name: str) -> DataFrame:
    """Left join keeping every column of both sides; the right key is renamed.

    Built as matched pairs plus the unmatched left rows (see the module
    note), so a hot key on the right side can be split.
    """
    r = right.withColumnRenamed(key, suffix_name)
    matched = left.join(r, left[key] == r[suffix_name], "inner").select(
        *[left[c] for c in left.columns], *[r[c] for c in r.columns])
    keys = right.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    alone = left.join(keys, left[key] == keys["_k"], "left_anti").select(
        *[left[c] for c in left.columns],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in r.schema.fields])
    return matched.unionByName(alone)


def join_right(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with its customer's name where known (NULL otherwise)."""
    c, o = customers.alias("c"), orders.alias("o")
    return c.join(o, F.col("c.customer_id") == F.col("o.customer_id"), "right").select(
        "o.order_id", "o.customer_id", "c.customer_name", "o.order_date", "o.total_amount")


def join_full_outer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Matched pairs plus unmatched customers and unmatched orders, both padded.

    The unmatched orders come from an anti join with orders on the
    preserved side, which the skew rule can split.
    """
    c, o = customers.alias("c"), orders.alias("o")
    cols = ["shopper_customer_id", "customer_name", "order_id", "order_customer_id", "order_date",
            "total_amount"]
    matched = c.join(o, F.col("c.customer_id") == F.col("o.customer_id"), "inner").select(
        F.col("c.customer_id").alias("shopper_customer_id"), "c.customer_name", "o.order_id",
        F.col("o.customer_id").alias("order_customer_id"), "o.order_date", "o.total_amount")
    lonely_customers = _customers_without_orders(customers, orders).select(
        F.col("customer_id").alias("shopper_customer_id"), "customer_name",
        F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("bigint").alias("order_customer_id"),
        F.lit(None).cast("date").alias("order_date"), F.lit(None).cast("double").alias("total_amount"))
    known = customers.select(F.col("customer_id").alias("_k")).where(F.col("_k").isNotNull())
    lonely_orders = orders.join(known, orders["customer_id"] == known["_k"], "left_anti").select(
        F.lit(None).cast("bigint").alias("shopper_customer_id"),
        F.lit(None).cast("string").alias("customer_name"), "order_id",
        F.col("customer_id").alias("order_customer_id"), "order_date", "total_amount")
    return matched.unionByName(lonely_customers).unionByName(lonely_orders).select(*cols)


def distinct_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Order lines without exact copies, dealt out by order to as many tasks as they need.

    Hardly any line is a copy, so combining them before a shuffle would hold nearly all lines of a task in
    memory for nothing.  Dealt out by order, copies meet, and so do the lines of an order for whatever is
    counted per order next.
    """
    return lines.repartition(tasks or task_count(lines), "order_id").distinct()


def distinct_lines_of_orders(lines: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """:func:`distinct_lines` joined with their orders, dealt out alike; ``how`` is ``inner`` or ``left_semi``."""
    tasks = task_count(lines)
    known = distinct_lines(lines.where(F.col("order_id").isNotNull()), tasks)
    return known.join(orders.repartition(tasks, "order_id"), "order_id", how)
