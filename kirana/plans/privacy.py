"""Jobs that keep customers' personal data out of places where it is no longer, or not at all, needed."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.columns import normalized_key
from kirana.session import checkpoint_root, fresh_dir
from kirana.sources.tables import commit_paths, paths_in_force, read_table


def inactive_customers(shoppers: DataFrame, purchases: DataFrame, batches: DataFrame, cutoff: str) -> DataFrame:
    """``(customer_id, last_activity, orders)`` of customers without any activity since ``cutoff``.

    Joining, ordering, and standing in an incoming order batch are activity.  Orders without a date may be
    recent, so their customers stay.
    """
    since = F.lit(cutoff).cast("date")
    bought = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order"),
        F.max(F.col("order_date").isNull() | (F.col("order_date") >= since)).alias("recent"))
    return (shoppers.join(batches.select("customer_id").distinct(), "customer_id", "left_anti")
            .join(bought, "customer_id", "left")
            .where(~F.coalesce(F.col("join_date") >= since, F.lit(False)) & ~F.coalesce("recent", F.lit(False)))
            .select("customer_id", F.greatest("join_date", "last_order").alias("last_activity"),
                    F.coalesce("orders", F.lit(0)).alias("orders")))


def erase_inactive_customers(spark: SparkSession, data_dir: str, version_dir: str | None = None,
                             cutoff: str = "2025-01-01") -> DataFrame:
    """Erase customers who have been inactive since ``cutoff``, and report whom.

    Writes a new version of the shop tables to ``version_dir`` (a new folder by default), which any job
    takes as its data folder.  Erased customers are gone from the customers and their change log, and
    their orders stay without a customer.  The three tables are published together, at the end.  The
    report is no part of the version, in which no erased customer is named.
    """
    version_dir = version_dir or fresh_dir(spark, "shop_without_inactive")
    checkpoint_root(spark)
    attempt = uuid.uuid4().hex[:8]
    tables = paths_in_force(spark, data_dir)
    shoppers, purchases, log = [read_table(spark, data_dir, t) for t in ("shoppers", "purchases", "shopper_updates")]
    changes = log.groupBy("customer_id").agg(F.count(F.lit(1)).alias("updates"))
    erased = (inactive_customers(shoppers, purchases, read_table(spark, data_dir, "order_batches"), cutoff)
              .join(changes, "customer_id", "left").na.fill(0, ["updates"]).checkpoint())

    gone = erased.select(F.col("customer_id").alias("_gone"))
    nameless = purchases.join(gone, F.col("customer_id") == F.col("_gone"), "left").withColumn(
        "customer_id", F.when(F.col("_gone").isNull(), F.col("customer_id"))).select(*purchases.columns)
    for name, rows in {"shoppers": shoppers.join(erased, "customer_id", "left_anti"),
                       "shopper_updates": log.join(erased, "customer_id", "left_anti").select(*log.columns),
                       "purchases": nameless}.items():
        tables[name] = [f"{version_dir}/{name}-{attempt}"]
        rows.write.parquet(tables[name][0])
    commit_paths(spark, version_dir, attempt, tables)
    return erased


ERASE_INACTIVE_CUSTOMERS_SQL = """
SELECT c.customer_id,
       greatest(c.join_date, (SELECT max(order_date) FROM purchases o WHERE o.customer_id = c.customer_id)) AS last_activity,
       (SELECT count(*) FROM purchases o WHERE o.customer_id = c.customer_id) AS orders,
       (SELECT count(*) FROM shopper_updates u WHERE u.customer_id = c.customer_id) AS updates
FROM shoppers c
WHERE NOT coalesce(c.join_date >= DATE '2025-01-01', false)
  AND NOT EXISTS (SELECT 1 FROM purchases o WHERE o.customer_id = c.customer_id
                  AND (o.order_date IS NULL OR o.order_date >= DATE '2025-01-01'))
  AND NOT EXISTS (SELECT 1 FROM order_batches b WHERE b.customer_id = c.customer_id)
"""


#: Stands in for a secret that the caller doesn't give; never stored, so masks can't be traced later.
_PROCESS_SECRET = secrets.token_hex()


def keyed_digest(text: Column, secret: str) -> Column:
    """Digest of a text that only those who know the secret can compute; null stays null."""
    inner = F.sha2(F.concat(F.lit(f"{secret}\x00inner\x00"), text), 256)
    return F.sha2(F.concat(F.lit(f"{secret}\x00outer\x00"), inner), 256)


def make_masked_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None, share: float = 0.1,
                        seed: int = 1, secret: str | None = None) -> DataFrame:
    """Draw a share of the customers, with all their orders, lines and products, as a small copy of the shop.

    Writes the four shop tables to ``out_dir`` (a new folder by default), which any job of these tables takes
    as its data folder.  Names and email addresses are replaced by digests that depend on ``secret``; equal
    addresses (but for case and surrounding white space) stay equal.  Without a secret this process
    uses a random one, so that nobody can tell a mask's customer by trying names.  Returns the drawn customers with the
    number of their orders and lines.
    """
    out_dir, secret = out_dir or fresh_dir(spark, "masked_extract"), secret or _PROCESS_SECRET
    steps = 1_000_000
    drawn = F.pmod(F.xxhash64(F.lit(seed), "customer_id"), F.lit(steps)) < round(share * steps)

    def write(name: str, rows: DataFrame) -> DataFrame:
        source = read_table(spark, data_dir, name)
        rows.select(*source.columns).write.parquet(f"{out_dir}/{name}.parquet")
        return read_table(spark, out_dir, name)

    customers = write("shoppers", read_table(spark, data_dir, "shoppers").where(drawn).withColumns({
        "customer_name": F.concat(F.lit("Customer "), keyed_digest(F.col("customer_name"), secret)),
        "email": F.concat(keyed_digest(normalized_key("email"), secret), F.lit("@masked.invalid"))}))
    orders = write("purchases", read_table(spark, data_dir, "purchases").join(customers, "customer_id", "left_semi"))
    lines = write("purchase_lines", read_table(spark, data_dir, "purchase_lines").join(orders, "order_id", "left_semi"))
    write("products", read_table(spark, data_dir, "products").join(lines, "product_id", "left_semi"))

    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    counts = orders.join(per_order, "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"))
    return customers.join(counts, "customer_id", "left").na.fill(0, ["orders", "lines"])
