"""Carries everything that came in since the last refresh into the shop tables, as a new version of them.

A version is a folder whose manifest names the files of each table.  Any job takes it as its data folder,
and so does the next refresh.  The manifest is written last, so a refresh that stops leaves the version
before it as it was, and running it again starts over with new files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.batches import apply_order_batches
from kirana.operators.changes import merge_latest
from kirana.plans.changes import submission_outcomes
from kirana.session import checkpoint_root, fresh_dir
from kirana.sources.tables import SCHEMAS, commit_paths, committed_paths, paths_in_force, read_table


def refresh_version(spark: SparkSession, data_dir: str, version_dir: str, run_date: str) -> None:
    """Write the next version of the shop tables to ``version_dir``, unless it is there already.

    1. Submitted products are added one by one under the key, name and price rules.
    2. Order batches are applied in order, each whole or not at all, against the products of step 1.
       Missing order dates become ``run_date``, and ordered units leave the stock.
    3. The change logs are merged into the orders of step 2 and into the customers.

    ``rejected_submissions`` and ``rejected_batches`` keep what was turned down, with the reasons.  All
    input tables are part of the version, and applying them again changes nothing: their products and
    orders are stored already, and the newest logged values are in force.  The order lines, the largest
    table, only gain files; the other tables are written anew.
    """
    if committed_paths(spark, version_dir, "purchases"):
        return
    checkpoint_root(spark)
    attempt = uuid.uuid4().hex[:8]
    tables = paths_in_force(spark, data_dir)

    def stored(name: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[name]).parquet(*tables[name])

    def write(name: str, rows: DataFrame, adds: bool = False) -> None:
        path = f"{version_dir}/{name}{'-added' if adds else ''}-{attempt}"
        rows.write.parquet(path)
        tables[name] = [*tables[name], path] if adds else [path]

    submitted = submission_outcomes(stored("products"), stored("product_submissions")).checkpoint()
    write("rejected_submissions", submitted.where("NOT accepted").drop("_sp", "_first_ok", "accepted"))
    write("products", submitted.where("accepted").select(*SCHEMAS["products"].names), adds=True)

    _, orders, lines, products, rejections = apply_order_batches(
        stored("order_batches"), stored("batch_lines"), stored("purchases"), stored("purchase_lines"),
        stored("shoppers"), stored("products"), run_date, lambda rows: rows.checkpoint())
    write("rejected_batches", rejections)
    write("purchase_lines", lines, adds=True)
    write("products", products)

    write("purchases", merge_latest(stored("purchases").unionByName(orders), stored("order_updates"), "order_id",
                                    ["status", "total_amount"]))
    write("shoppers", merge_latest(stored("shoppers"), stored("shopper_updates"), "customer_id",
                                   ["join_date", "state", "city"]))
    commit_paths(spark, version_dir, attempt, tables)


def orders_by_state_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and stored revenue per customer state and order status, both compared exactly.

    Orders of missing or unknown customers have no state.  Orders are summed up per customer before they
    meet the customers, so one with very many orders is no burden.
    """
    amount = F.sum(F.col("total_amount").cast("decimal(18,2)"))
    per_customer = (read_table(spark, data_dir, "purchases").groupBy("customer_id", "status")
                    .agg(F.count(F.lit(1)).alias("n"), amount.alias("amount")))
    states = read_table(spark, data_dir, "shoppers").select("customer_id", "state")
    return per_customer.join(states, "customer_id", "left").groupBy("state", "status").agg(
        F.sum("n").alias("orders"), F.sum("amount").cast("double").alias("revenue"))


def refresh_shop_tables(spark: SparkSession, data_dir: str, version_dir: str | None = None,
                        run_date: str = "2027-01-09") -> DataFrame:
    """Bring the shop tables up to date and report orders and revenue from the new version.

    Without ``version_dir`` the version gets a new folder of its own; see :func:`refresh_version`.
    """
    version_dir = version_dir or fresh_dir(spark, "shop_version")
    refresh_version(spark, data_dir, version_dir, run_date)
    return orders_by_state_and_status(spark, version_dir)
