"""Reports on orders as the change log had them: at past month ends, and after late corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.columns import normalized_key
from kirana.operators.changes import merge_latest
from kirana.operators.common import null_safe_join
from kirana.session import fresh_dir
from kirana.sources.tables import read_table
from kirana.streaming.core import KeyedTable

#: Amounts are added and taken away again, so sums are kept exact.
EXACT = "decimal(24,6)"


def month_end_states(orders: DataFrame, log: DataFrame) -> DataFrame:
    """``(order_id, month_end, status, total_amount)``: what each order was from which month end on.

    An order starts at the end of the month of its date.  Changes are first reduced to one row per order
    and month, so an order has at most one row per month however often it changed.
    """
    dated = orders.where("order_date IS NOT NULL")
    start = F.last_day("order_date")
    rank = F.struct("updated_at", "update_id")
    monthly = log.groupBy("order_id", F.last_day(F.to_date("updated_at")).alias("changed")).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), rank)).alias(c) for c in ("status", "total_amount")])
    changes = monthly.join(dated.select("order_id", start.alias("start")), "order_id").select(
        "order_id", F.greatest("changed", "start").alias("month_end"), "changed", "status", "total_amount")
    stored = dated.select("order_id", start.alias("month_end"), F.lit(None).cast("date").alias("changed"), "status",
                          "total_amount")
    in_order = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("changed"))
    filled = stored.unionByName(changes).select(
        "order_id", "month_end", F.lead("month_end").over(in_order).alias("next"),
        *[F.last(c, ignorenulls=True).over(in_order).alias(c) for c in ("status", "total_amount")])
    # Changes of the months before an order's date all take effect at its first month end.
    return filled.where("next IS NULL OR next > month_end").drop("next")


def month_end_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders stood in each status at every month end, and their amount, as logged by then.

    Orders enter a status at one month end and leave it at another.  These moves are counted per month and
    status and summed up over time, so no order is repeated for every month it stood.  Statuses are
    compared without surrounding white space and in lower case.
    """
    orders = read_table(spark, data_dir, "purchases")
    states = month_end_states(orders, read_table(spark, data_dir, "order_updates")).select(
        "order_id", "month_end", normalized_key("status").alias("status"), F.col("total_amount").cast(EXACT).alias("amount"))
    leaves = F.lead("month_end").over(Window.partitionBy("order_id").orderBy("month_end"))
    moves = (states.withColumn("moves", F.array(F.struct(F.col("month_end").alias("at"), F.lit(1).alias("n")),
                                                F.struct(leaves.alias("at"), F.lit(-1).alias("n"))))
             .select("status", "amount", F.inline("moves")).where("at IS NOT NULL"))
    net = moves.groupBy("status", "at").agg(
        F.sum("n").alias("orders"), F.sum(F.when(F.col("amount").isNotNull(), F.col("n"))).alias("priced"),
        F.sum(F.when(F.col("n") > 0, F.col("amount")).otherwise(-F.col("amount"))).alias("amount"))
    over_time = Window.partitionBy("status").orderBy("at")
    standing = net.select("status", "at", F.lead("at").over(over_time).alias("until"),
                          *[F.sum(c).over(over_time).alias(c) for c in ("orders", "priced", "amount")])
    newest = orders.agg(F.last_day(F.max("order_date"))).first()[0]
    last = F.least(F.add_months(F.trunc("until", "month"), -1), F.trunc(F.lit(newest).cast("date"), "month"))
    first = F.trunc("at", "month")
    return (standing.where("orders > 0").withColumn("last", last).where(first <= F.col("last"))
            .select(F.explode(F.sequence(first, F.col("last"), F.expr("INTERVAL 1 MONTH"))).alias("month"), "*")
            .select(F.last_day("month").alias("month_end"), "status", "orders",
                    F.when(F.col("priced") > 0, F.col("amount").cast("double")).alias("amount")))


MONTH_END_ORDER_STATUS_SQL = r"""
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(CAST(date_trunc('month', min(order_date)) AS TIMESTAMP),
                                              CAST(max(order_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM purchases),
stood AS (
  SELECT m.month_end, o.order_id,
         coalesce(arg_max(u.status, (u.updated_at, u.update_id)) FILTER (WHERE u.status IS NOT NULL),
                  any_value(o.status)) AS status,
         coalesce(arg_max(u.total_amount, (u.updated_at, u.update_id)) FILTER (WHERE u.total_amount IS NOT NULL),
                  any_value(o.total_amount)) AS total_amount
  FROM months m JOIN purchases o ON o.order_date <= m.month_end
  LEFT JOIN order_updates u ON u.order_id = o.order_id AND u.updated_at < CAST(m.month_end + 1 AS TIMESTAMP)
  GROUP BY m.month_end, o.order_id)
SELECT month_end, lower(regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS status,
       count(*) AS orders, CAST(sum(CAST(total_amount AS DECIMAL(24, 6))) AS DOUBLE) AS amount
FROM stood GROUP BY ALL
"""


DAILY_SALES = T.StructType([T.StructField("order_date", T.DateType()), T.StructField("delivered", T.LongType()),
                            T.StructField("revenue", T.DoubleType())])


def daily_sales(orders: DataFrame) -> DataFrame:
    """Delivered orders and their revenue per order date; days without delivered orders have zeros."""
    delivered = F.col("status") == "Delivered"
    revenue = F.sum(F.when(delivered, F.col("total_amount")).cast(EXACT))
    return orders.groupBy("order_date").agg(
        F.count(F.when(delivered, 1)).alias("delivered"), F.coalesce(revenue.cast("double"), F.lit(0.0)).alias("revenue"))


def daily_sales_summary(spark: SparkSession, summary_dir: str) -> KeyedTable:
    """The stored summary of :func:`daily_sales`, one current row per day."""
    return KeyedTable(spark, f"{summary_dir}/days", DAILY_SALES, ["order_date"])


def restate_daily_sales(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Bring a stored daily sales summary up to date with the order change log; report the restated days.

    The summary in ``summary_dir`` (a new folder by default) is made from the orders as stored if there is
    none.  Only days whose delivered orders differ, or whose revenue differs by more than half a cent, are
    written again; running it once more with the same log writes and reports nothing.  The report is
    written before the summary changes, so a run that stops in between can simply be repeated.
    """
    summary_dir = summary_dir or fresh_dir(spark, "daily_sales")
    summary, orders = daily_sales_summary(spark, summary_dir), read_table(spark, data_dir, "purchases")
    version = summary.latest_batch()
    if version is None:
        version = 0
        summary.append(daily_sales(orders), version)
    updated = merge_latest(orders, read_table(spark, data_dir, "order_updates"), "order_id", ["status", "total_amount"])
    before, after = [days.select("order_date", F.col("delivered").alias(f"delivered_{when}"),
                                 F.col("revenue").alias(f"revenue_{when}"))
                     for when, days in (("before", summary.current()), ("after", daily_sales(updated)))]
    both = null_safe_join(before, after, ["order_date"], "full").na.fill(0)
    restated = both.where("delivered_before <> delivered_after OR abs(revenue_before - revenue_after) > 0.005").select(
        "order_date", "delivered_before", "delivered_after", "revenue_before", "revenue_after")
    report_dir = fresh_dir(spark, "restated_days")
    restated.write.parquet(report_dir)
    restated = spark.read.schema(restated.schema).parquet(report_dir)
    if not restated.isEmpty():
        summary.append(restated.selectExpr("order_date", "delivered_after AS delivered", "revenue_after AS revenue"),
                       version + 1)
    return restated


RESTATE_DAILY_SALES_SQL = """
WITH newest AS (
  SELECT order_id,
         arg_max(status, (updated_at, update_id)) FILTER (WHERE status IS NOT NULL) AS status,
         arg_max(total_amount, (updated_at, update_id)) FILTER (WHERE total_amount IS NOT NULL) AS total_amount
  FROM order_updates GROUP BY order_id),
both_ways AS (
  SELECT o.order_date, o.status AS s0, o.total_amount AS a0, coalesce(n.status, o.status) AS s1,
         coalesce(n.total_amount, o.total_amount) AS a1
  FROM purchases o LEFT JOIN newest n ON o.order_id = n.order_id),
days AS (
  SELECT order_date, count(*) FILTER (WHERE s0 = 'Delivered') AS delivered_before,
         count(*) FILTER (WHERE s1 = 'Delivered') AS delivered_after,
         CAST(coalesce(sum(CAST(a0 AS DECIMAL(24, 6))) FILTER (WHERE s0 = 'Delivered'), 0) AS DOUBLE) AS revenue_before,
         CAST(coalesce(sum(CAST(a1 AS DECIMAL(24, 6))) FILTER (WHERE s1 = 'Delivered'), 0) AS DOUBLE) AS revenue_after
  FROM both_ways GROUP BY order_date)
SELECT * FROM days WHERE delivered_before <> delivered_after OR abs(revenue_before - revenue_after) > 0.005
"""
