"""Jobs about customer records: their history, and accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.columns import exact_money_sum, normalized_key
from kirana.operators.common import qcol
from kirana.operators.history import value_periods, values_on_dates
from kirana.session import fresh_dir
from kirana.sources.tables import read_table


def write_customer_history(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write where each customer lived from when to when, one row per period, and return it read back."""
    periods = value_periods(read_table(spark, data_dir, "shoppers"), read_table(spark, data_dir, "shopper_updates"),
                            "customer_id", ["city", "state"])
    periods.write.parquet(path)
    return spark.read.schema(periods.schema).parquet(path)


def orders_with_customer_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Each order with the city and state its customer had when the order's day began.

    The customer history is written first (to ``history_dir``, a new folder by default).  ``moved`` marks
    orders of customers whose state is another one today.  Orders of unknown customers have no places.
    """
    periods = write_customer_history(spark, data_dir, history_dir or fresh_dir(spark, "customer_history"))
    found = values_on_dates(read_table(spark, data_dir, "purchases").select("order_id", "customer_id", "order_date"),
                            periods, "customer_id", "order_date", ["city", "state"])
    return found.select("order_id", "customer_id", "order_date", "city_then", "state_then", "state_now",
                        F.coalesce(F.col("state_then") != F.col("state_now"), F.lit(False)).alias("moved"))


def _value_sql(col: str, before: str) -> str:
    return f"""coalesce((SELECT arg_max(u.{col}, (u.updated_at, u.update_id)) FROM shopper_updates u
                WHERE u.customer_id = c.customer_id AND u.{col} IS NOT NULL{before}), c.{col})"""


_BEFORE = " AND u.updated_at < CAST(o.order_date AS TIMESTAMP)"
ORDERS_WITH_CUSTOMER_HISTORY_SQL = f"""
WITH placed AS (
  SELECT o.order_id, o.customer_id, o.order_date,
         CASE WHEN o.order_date IS NOT NULL THEN {_value_sql('city', _BEFORE)} END AS city_then,
         CASE WHEN o.order_date IS NOT NULL THEN {_value_sql('state', _BEFORE)} END AS state_then,
         {_value_sql('state', '')} AS state_now
  FROM purchases o LEFT JOIN shoppers c ON o.customer_id = c.customer_id
)
SELECT *, coalesce(state_then <> state_now, false) AS moved FROM placed
"""


def survivors(accounts: DataFrame) -> DataFrame:
    """``(customer_id, survivor_id)``: the account that stands for each account.

    Accounts whose email address is the same but for case and surrounding white space belong to the one
    with the smallest id; accounts without an address stand for themselves.
    """
    keyed = accounts.select("customer_id", normalized_key("email").alias("email_key"))
    shared = (keyed.where("email_key <> ''").groupBy("email_key")
              .agg(F.min("customer_id").alias("survivor_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return keyed.join(shared, "email_key", "left").select(
        "customer_id", F.coalesce("survivor_id", "customer_id").alias("survivor_id"))


def merge_duplicate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts that share an email address into one customer, with all their orders.

    Writes three tables under ``out_dir`` (a new folder by default): ``account_map`` from every account to
    its survivor, ``purchases`` with merged accounts replaced by their survivor, and ``customers``, which is
    returned.  A customer's name, city and state come from the account with the smallest id that has one,
    the join date is the earliest.  Orders of unknown customers keep their customer id.
    """
    out_dir = out_dir or fresh_dir(spark, "merged_customers")
    accounts, purchases = read_table(spark, data_dir, "shoppers"), read_table(spark, data_dir, "purchases")
    mapping = survivors(accounts)
    mapping.write.parquet(f"{out_dir}/account_map")
    mapping = spark.read.schema(mapping.schema).parquet(f"{out_dir}/account_map")

    # Only accounts that lose their id take part in the join with the orders.
    replaced = mapping.where("customer_id <> survivor_id")
    (purchases.join(replaced, "customer_id", "left")
     .withColumn("customer_id", F.coalesce("survivor_id", "customer_id")).select(*purchases.columns)
     .write.parquet(f"{out_dir}/purchases"))
    bought = spark.read.schema(purchases.schema).parquet(f"{out_dir}/purchases").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_money_sum(F.when(F.col("status") == "Delivered", F.col("total_amount"))).alias("revenue"))

    def first_known(col: str):
        return F.min_by(qcol(col), F.when(qcol(col).isNotNull(), F.col("account"))).alias(col)

    merged = (accounts.join(mapping, "customer_id").withColumnsRenamed({"customer_id": "account", "survivor_id": "customer_id"})
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("accounts"), *map(first_known, ["customer_name", "city", "state"]),
                   F.min("join_date").alias("join_date")))
    customers = merged.join(bought, "customer_id", "left").select(
        *merged.columns, F.coalesce("orders", F.lit(0)).alias("orders"), "revenue")
    customers.write.parquet(f"{out_dir}/customers")
    return spark.read.schema(customers.schema).parquet(f"{out_dir}/customers")


MERGE_DUPLICATE_CUSTOMERS_SQL = r"""
WITH keyed AS (SELECT *, lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS email_key FROM shoppers),
mapped AS (SELECT *, CASE WHEN email_key <> '' THEN min(customer_id) OVER (PARTITION BY email_key)
                          ELSE customer_id END AS survivor_id FROM keyed),
bought AS (SELECT survivor_id, count(*) AS orders,
                  sum(CAST(total_amount AS DECIMAL(18, 2))) FILTER (WHERE status = 'Delivered') AS revenue
           FROM purchases JOIN mapped USING (customer_id) GROUP BY survivor_id)
SELECT m.survivor_id AS customer_id, count(*) AS accounts,
       arg_min(customer_name, customer_id) FILTER (WHERE customer_name IS NOT NULL) AS customer_name,
       arg_min(city, customer_id) FILTER (WHERE city IS NOT NULL) AS city,
       arg_min(state, customer_id) FILTER (WHERE state IS NOT NULL) AS state,
       min(join_date) AS join_date, coalesce(any_value(orders), 0) AS orders, CAST(any_value(revenue) AS DOUBLE) AS revenue
FROM mapped m LEFT JOIN bought b ON m.survivor_id = b.survivor_id GROUP BY m.survivor_id
"""
