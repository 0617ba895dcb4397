"""Customer and product insights: rankings per group, order gaps, cohorts, clusters.

Where a per-key window would gather a hot key (the reseller account, the
best seller) into one task, the rows are first collapsed with a partial
aggregate to something bounded -- distinct days per customer, one row
per product -- and only that goes through the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.functions import exact_money_sum, line_value, normalized_key
from kirana.operators.common import first_per_key, running_max_before, task_count
from kirana.operators.joins import distinct_lines_of_orders
from kirana.operators.pairs import distinct_items, top_pairs
from kirana.operators.quantiles import exact_quantiles
from kirana.session import checkpoint_root
from kirana.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _known_customer_dated_orders(spark, data_dir) -> DataFrame:
    o = _t(spark, data_dir, "purchases").where(F.col("order_date").isNotNull())
    c = _t(spark, data_dir, "shoppers").select("customer_id")
    return o.join(c, "customer_id", "left_semi")


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` best-selling products of each category by units on delivered orders.

    Units are summed per product first (partial aggregate, so the best
    seller's lines collapse on each executor); the per-category window
    then sees one row per product and Spark trims it with a group limit.
    """
    delivered = _t(spark, data_dir, "purchases").where(F.col("status") == F.lit("Delivered"))
    units = (distinct_lines_of_orders(_t(spark, data_dir, "purchase_lines"), delivered.select("order_id"), "left_semi")
             .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    p = _t(spark, data_dir, "products").select("product_id", "product_name", "category")
    per = units.join(p, "product_id", "inner")
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("units"), F.asc("product_id"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("category", "rank", "product_id", "product_name", "units"))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH li AS (SELECT DISTINCT * FROM purchase_lines),
u AS (SELECT product_id, SUM(quantity) AS units FROM li
      WHERE order_id IN (SELECT order_id FROM purchases WHERE status = 'Delivered') GROUP BY product_id),
r AS (SELECT p.category, p.product_id, p.product_name, CAST(u.units AS BIGINT) AS units,
             ROW_NUMBER() OVER (PARTITION BY p.category ORDER BY u.units DESC NULLS LAST, p.product_id) AS rn
      FROM u JOIN products p ON u.product_id = p.product_id)
SELECT category, CAST(rn AS INTEGER) AS rank, product_id, product_name, units FROM r WHERE rn <= 3
"""


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeat customer: dated orders, mean and longest gap in days between orders.

    Orders are first counted per (customer, day): a customer has at most
    one row per calendar day whatever their volume, so the gap window is
    bounded.  Equal dates give a gap of 0, so a customer whose orders all
    fall on one day has a longest gap of 0.
    """
    days = (_known_customer_dated_orders(spark, data_dir)
            .groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    per = gaps.groupBy("customer_id").agg(
        F.sum("_c").alias("dated_orders"), F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"), F.max("_gap").alias("_max_gap"))
    return (per.where(F.col("dated_orders") >= 2).select(
        "customer_id", F.col("dated_orders").cast("bigint"),
        (F.datediff("_last", "_first") / (F.col("dated_orders") - 1)).alias("mean_gap_days"),
        F.coalesce(F.col("_max_gap"), F.lit(0)).cast("int").alias("max_gap_days")))


CUSTOMER_ORDER_GAPS_SQL = """
WITH o AS (SELECT customer_id, order_date FROM purchases
           WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shoppers)),
g AS (SELECT customer_id, order_date,
             order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM o)
SELECT customer_id, COUNT(*) AS dated_orders,
       CAST(MAX(order_date) - MIN(order_date) AS DOUBLE) / (COUNT(*) - 1) AS mean_gap_days,
       CAST(COALESCE(MAX(gap), 0) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
"""


def daily_orders_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily non-cancelled orders and revenue with a running revenue total.

    The running total is a window over days, after aggregation: one row
    per calendar day, a bounded input for the single ordered window.
    Sums stay decimal until the end so the running total is exact.
    """
    o = _t(spark, data_dir, "purchases").where(
        F.col("order_date").isNotNull()
        & (F.col("status").isNull() | (F.col("status") != F.lit("Cancelled"))))
    daily = o.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.col("total_amount").cast("decimal(18,2)")),
                   F.lit(0).cast("decimal(28,2)")).alias("_rev"))
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("order_date", "orders", F.col("_rev").cast("double").alias("revenue"),
                        F.sum("_rev").over(w).cast("double").alias("running_revenue"))


DAILY_ORDERS_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT order_date, COUNT(*) AS orders,
                  COALESCE(SUM(CAST(total_amount AS DECIMAL(18,2))), 0) AS rev
           FROM purchases WHERE order_date IS NOT NULL AND (status IS NULL OR status <> 'Cancelled')
           GROUP BY order_date)
SELECT order_date, orders, CAST(rev AS DOUBLE) AS revenue,
       CAST(SUM(rev) OVER (ORDER BY order_date) AS DOUBLE) AS running_revenue
FROM d
"""


def shopper_email_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers sharing an email once case and surrounding blanks are ignored.

    Cluster sizes come from a grouped count joined back by key, not a
    window, so a very popular address is counted with a partial aggregate.
    """
    c = (_t(spark, data_dir, "shoppers").where(F.col("email").isNotNull())
         .select("customer_id", normalized_key(F.col("email")).alias("email_key")))
    sizes = (c.groupBy("email_key").agg(F.count(F.lit(1)).alias("cluster_size"))
             .where(F.col("cluster_size") >= 2))
    return c.join(sizes, "email_key", "inner").select("customer_id", "email_key", "cluster_size")


SHOPPER_EMAIL_CLUSTERS_SQL = r"""
WITH c AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key
           FROM shoppers WHERE email IS NOT NULL),
s AS (SELECT email_key, COUNT(*) AS cluster_size FROM c GROUP BY email_key HAVING COUNT(*) >= 2)
SELECT c.customer_id, c.email_key, s.cluster_size FROM c JOIN s ON c.email_key = s.email_key
"""


def cohort_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per join-month cohort: customers, buyers (1+ orders) and repeaters (2+ orders)."""
    orders = (_t(spark, data_dir, "purchases").where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")))
    c = _t(spark, data_dir, "shoppers").select("customer_id", "join_date")
    per = c.join(orders, "customer_id", "left")
    return per.groupBy(F.trunc("join_date", "month").alias("cohort")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_n") >= 1).alias("buyers"),
        F.count_if(F.col("_n") >= 2).alias("repeaters"))


COHORT_REPEAT_RATE_SQL = """
WITH n AS (SELECT customer_id, COUNT(*) AS n FROM purchases GROUP BY customer_id)
SELECT CAST(date_trunc('month', c.join_date) AS DATE) AS cohort, COUNT(*) AS customers,
       COUNT(CASE WHEN n.n >= 1 THEN 1 END) AS buyers, COUNT(CASE WHEN n.n >= 2 THEN 1 END) AS repeaters
FROM shoppers c LEFT JOIN n ON c.customer_id = n.customer_id GROUP BY 1
"""


def category_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored category spelling with its normalized key, product count and variants."""
    p = _t(spark, data_dir, "products").where(F.col("category").isNotNull())
    per = p.groupBy("category").agg(F.count(F.lit(1)).alias("products"))
    per = per.withColumn("category_key", normalized_key(F.col("category")))
    variants = per.groupBy("category_key").agg(F.count(F.lit(1)).alias("variants"))
    return per.join(variants, "category_key").select("category", "category_key", "products", "variants")


CATEGORY_NAME_VARIANTS_SQL = r"""
WITH per AS (SELECT category, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category_key,
                    COUNT(*) AS products FROM products WHERE category IS NOT NULL GROUP BY category)
SELECT category, category_key, products,
       COUNT(*) OVER (PARTITION BY category_key) AS variants FROM per
"""


def customer_latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent dated order (ties to the larger order id) and order count.

    ``max_by`` over ``(order_date, order_id)`` is an ordinary aggregate with
    a partial step, so the reseller's many orders never meet in one task.
    """
    o = _known_customer_dated_orders(spark, data_dir)
    row = F.struct("order_id", "order_date", "status", "total_amount")
    per = o.groupBy("customer_id").agg(
        F.max_by(row, F.struct("order_date", "order_id")).alias("_o"),
        F.count(F.lit(1)).alias("orders"))
    return per.select("customer_id", "_o.order_id", "_o.order_date", "_o.status",
                      "_o.total_amount", "orders")


CUSTOMER_LATEST_ORDER_SQL = """
WITH o AS (SELECT * FROM purchases
           WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shoppers)),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS rn,
             COUNT(*) OVER (PARTITION BY customer_id) AS orders FROM o)
SELECT customer_id, order_id, order_date, status, total_amount, orders FROM r WHERE rn = 1
"""



def co_purchase_pairs(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` product pairs bought together in the most orders.

    Each order counts a pair once however many lines or units it has;
    unknown product ids count like any other.  Only products frequent enough
    to reach the top are paired (see ``kirana.operators.pairs``).
    """
    checkpoint_root(spark)
    lines = _t(spark, data_dir, "purchase_lines")
    top = top_pairs(lines, "order_id", "product_id", n)
    return top.select("rank", F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                      F.col("together").alias("pair_orders"))


CO_PURCHASE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM purchase_lines
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY pair_orders DESC, product_a, product_b) AS INTEGER) AS rank,
       product_a, product_b, pair_orders
FROM p ORDER BY rank LIMIT 1000
"""


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per basket size (distinct products on an order).

    Lines are de-duplicated and kept when their order is stored and their
    product is known; revenue is at list price after line discount.  The
    per-order step is a partial aggregate (distinct products through
    Spark's two-level distinct), so an order with a huge number of lines
    is combined on every executor; the second step groups a handful of
    basket sizes.
    """
    lines = distinct_lines_of_orders(_t(spark, data_dir, "purchase_lines"),
                                     _t(spark, data_dir, "purchases").select("order_id"), "left_semi")
    p = _t(spark, data_dir, "products").select("product_id", "price")
    per_order = lines.join(p, "product_id", "inner").groupBy("order_id").agg(
        F.count_distinct("product_id").alias("basket_size"),
        F.sum("quantity").alias("_units"), F.sum(line_value()).alias("_revenue"))
    return per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_units").alias("units"),
        F.sum("_revenue").alias("revenue"))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH li AS (SELECT DISTINCT * FROM purchase_lines),
o AS (SELECT li.order_id, COUNT(DISTINCT li.product_id) AS basket_size, SUM(li.quantity) AS units,
             SUM(li.quantity * p.price * (1 - COALESCE(li.discount_pct, 0) / 100.0)) AS revenue
      FROM li JOIN products p ON li.product_id = p.product_id
      WHERE li.order_id IN (SELECT order_id FROM purchases) GROUP BY li.order_id)
SELECT basket_size, COUNT(*) AS orders, CAST(SUM(units) AS BIGINT) AS units, SUM(revenue) AS revenue
FROM o GROUP BY basket_size
"""


def repeat_interval_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the exact median days between a customer's consecutive purchase days.

    Purchases are the lines of dated, not-cancelled orders of known
    customers, priced to a product with a category.  Each customer's
    purchase days in a category are made distinct first, so the gap window
    per (category, customer) holds at most one row per calendar day however
    many orders the customer places.  Rows are dealt out to as many tasks as
    the lines need, by day before days are made distinct.  The gaps are checkpointed once to the
    shared folder, since both the counts and the quantile operator read
    them.  The median over all gaps of a category
    goes through the range-partitioned exact quantile operator, so a
    category holding most purchases is not merged in one task.
    """
    o = (_known_customer_dated_orders(spark, data_dir)
         .where(F.col("status").isNull() | (F.col("status") != F.lit("Cancelled")))
         .select("order_id", "customer_id", "order_date"))
    p = (_t(spark, data_dir, "products").where(F.col("category").isNotNull())
         .select("product_id", "category"))
    lines = _t(spark, data_dir, "purchase_lines").select("order_id", "product_id")
    tasks = task_count(lines)
    days = (lines.where(F.col("order_id").isNotNull()).repartition(tasks, "order_id")
            .join(o.repartition(tasks, "order_id"), "order_id", "inner").join(p, "product_id", "inner")
            .select("category", "customer_id", "order_date")
            .repartition(tasks, "category", "customer_id", "order_date").distinct()
            .repartition(tasks, "category", "customer_id"))
    w = Window.partitionBy("category", "customer_id").orderBy("order_date")
    checkpoint_root(spark)
    gaps = (days.select("category", "customer_id",
                        F.datediff("order_date", F.lag("order_date").over(w))
                        .cast("double").alias("gap_days"))
            .where(F.col("gap_days").isNotNull())
            .checkpoint(eager=True))
    counts = gaps.groupBy("category").agg(
        F.count_distinct("customer_id").alias("repeat_customers"),
        F.count(F.lit(1)).alias("gaps"), F.avg("gap_days").alias("mean_gap_days"))
    medians = exact_quantiles(gaps, "gap_days", ["category"], [0.5],
                              ["median_gap_days"]).drop("n")
    return counts.join(medians, "category", "inner").select(
        "category", "repeat_customers", "gaps", "median_gap_days", "mean_gap_days")


REPEAT_INTERVAL_BY_CATEGORY_SQL = """
WITH o AS (SELECT order_id, customer_id, order_date FROM purchases
           WHERE order_date IS NOT NULL AND (status IS NULL OR status <> 'Cancelled')
             AND customer_id IN (SELECT customer_id FROM shoppers)),
d AS (SELECT DISTINCT p.category, o.customer_id, o.order_date
      FROM purchase_lines li JOIN o ON li.order_id = o.order_id
      JOIN products p ON li.product_id = p.product_id WHERE p.category IS NOT NULL),
g AS (SELECT category, customer_id,
             date_diff('day', LAG(order_date) OVER (PARTITION BY category, customer_id ORDER BY order_date),
                       order_date) AS gap_days FROM d)
SELECT category, COUNT(DISTINCT customer_id) AS repeat_customers, COUNT(*) AS gaps,
       quantile_cont(gap_days, 0.5) AS median_gap_days, AVG(gap_days) AS mean_gap_days
FROM g WHERE gap_days IS NOT NULL GROUP BY category
"""


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered revenue per category and calendar month, against the month before.

    Lines are de-duplicated and priced at list price after line discount;
    only lines of dated, delivered orders with a known product count.  Per
    (category, month) the job reports orders, units and revenue, and the
    revenue of the calendar month before (NULL when that month sold
    nothing in the category) with the change.  The month-over-month window
    sees one row per category and month after a partial aggregate, so it is
    bounded by the number of months whatever a category's volume.
    """
    o = (_t(spark, data_dir, "purchases")
         .where((F.col("status") == F.lit("Delivered")) & F.col("order_date").isNotNull())
         .select("order_id", F.trunc("order_date", "month").alias("month")))
    p = _t(spark, data_dir, "products").select("product_id", "category", "price")
    lines = distinct_lines_of_orders(_t(spark, data_dir, "purchase_lines"), o).join(p, "product_id", "inner")
    monthly = lines.groupBy("category", "month").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").alias("units"),
        F.sum(line_value()).alias("revenue"))
    w = Window.partitionBy("category").orderBy("month")
    adjacent = F.lag("month").over(w) == F.add_months(F.col("month"), -1)
    previous = F.when(adjacent, F.lag("revenue").over(w))
    return (monthly.withColumn("previous_revenue", previous)
            .withColumn("revenue_change", F.col("revenue") - F.col("previous_revenue"))
            .select("category", "month", "orders", "units", "revenue", "previous_revenue",
                    "revenue_change"))


CATEGORY_REVENUE_TREND_SQL = """
WITH li AS (SELECT DISTINCT * FROM purchase_lines),
m AS (SELECT p.category, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
             COUNT(DISTINCT li.order_id) AS orders, CAST(SUM(li.quantity) AS BIGINT) AS units,
             SUM(li.quantity * p.price * (1 - COALESCE(li.discount_pct, 0) / 100.0)) AS revenue
      FROM li JOIN purchases o ON li.order_id = o.order_id
      JOIN products p ON li.product_id = p.product_id
      WHERE o.status = 'Delivered' AND o.order_date IS NOT NULL
      GROUP BY p.category, CAST(date_trunc('month', o.order_date) AS DATE)),
w AS (SELECT *, LAG(month) OVER (PARTITION BY category ORDER BY month) AS pm,
             LAG(revenue) OVER (PARTITION BY category ORDER BY month) AS pr FROM m)
SELECT category, month, orders, units, revenue,
       CASE WHEN pm = CAST(month - INTERVAL 1 MONTH AS DATE) THEN pr END AS previous_revenue,
       revenue - CASE WHEN pm = CAST(month - INTERVAL 1 MONTH AS DATE) THEN pr END AS revenue_change
FROM w
"""


def city_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose state is missing or differs from their city's usual state.

    Cities are matched on their trimmed, lower-case spelling.  A city's
    usual state is the state most of its customers give (ties go to the
    first state name in sort order); each customer in a city with a usual
    state is reported when their state is missing (``reason`` 'missing') or
    different ('differs'), with the usual state as the suggested fix and
    the share of the city's stated customers that give it.  States are
    counted per (city, state) with a partial aggregate first, so the
    total and ranking windows see one row per state of a city.
    """
    c = (_t(spark, data_dir, "shoppers").where(F.col("city").isNotNull())
         .select("customer_id", "city", "state", normalized_key(F.col("city")).alias("city_key")))
    per_state = (c.where(F.col("state").isNotNull()).groupBy("city_key", "state")
                 .agg(F.count(F.lit(1)).alias("_n"))
                 .withColumn("_stated", F.sum("_n").over(Window.partitionBy("city_key"))))
    usual = first_per_key(per_state, ["city_key"], [F.desc("_n"), F.asc("state")])
    usual = usual.select("city_key", F.col("state").alias("usual_state"),
                         (F.col("_n") / F.col("_stated")).alias("usual_share"))
    reason = (F.when(F.col("state").isNull(), F.lit("missing"))
              .when(F.col("state") != F.col("usual_state"), F.lit("differs")))
    return (c.join(usual, "city_key", "inner").withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("customer_id", "city", "state", "usual_state", "usual_share", "reason"))


CITY_STATE_CONFLICTS_SQL = r"""
WITH c AS (SELECT customer_id, city, state, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city_key
           FROM shoppers WHERE city IS NOT NULL),
n AS (SELECT city_key, state, COUNT(*) AS n FROM c WHERE state IS NOT NULL GROUP BY city_key, state),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY city_key ORDER BY n DESC, state) AS rn,
             SUM(n) OVER (PARTITION BY city_key) AS stated FROM n),
u AS (SELECT city_key, state AS usual_state, n / stated AS usual_share FROM r WHERE rn = 1)
SELECT c.customer_id, c.city, c.state, u.usual_state, u.usual_share,
       CASE WHEN c.state IS NULL THEN 'missing' ELSE 'differs' END AS reason
FROM c JOIN u ON c.city_key = u.city_key
WHERE c.state IS NULL OR c.state <> u.usual_state
"""


def late_order_arrivals(spark: SparkSession, data_dir: str, min_days: int = 30) -> DataFrame:
    """Orders that arrived with a date well before orders already received.

    Order keys follow arrival, so an order whose date is more than
    ``min_days`` days older than the newest date among all lower keys
    arrived late: a date-sorted layout or a daily report over that date has
    to be redone.  Reports each such order with that newest earlier date and
    the days between.  The newest earlier date is a running maximum over the
    whole table in key order, computed per range partition with a carry of
    the earlier partitions' maxima, never in one task.
    """
    o = _t(spark, data_dir, "purchases").where(F.col("order_date").isNotNull()).select(
        "order_id", "order_date")
    seen = running_max_before(o, [F.asc("order_id")], "order_date", "newest_earlier_date")
    days = F.datediff("newest_earlier_date", "order_date")
    return (seen.where(days > min_days)
            .select("order_id", "order_date", "newest_earlier_date", days.alias("days_late")))


LATE_ORDER_ARRIVALS_SQL = """
WITH o AS (SELECT order_id, order_date,
                  MAX(order_date) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    AS newest_earlier_date
           FROM purchases WHERE order_date IS NOT NULL)
SELECT order_id, order_date, newest_earlier_date,
       CAST(date_diff('day', order_date, newest_earlier_date) AS INTEGER) AS days_late
FROM o WHERE date_diff('day', order_date, newest_earlier_date) > 30
"""


def discount_effect_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and line discount band: lines, units per line, revenue and discount given.

    Bands are by the line's discount percent, a missing one meaning 0:
    ``0``, ``(0,10]``, ``(10,25]``, ``(25,50]``, ``>50`` and ``<0``.  Only
    de-duplicated lines of delivered orders with a known product count.
    Revenue is at list price after the discount; the discount given is the
    list value minus that.  One partial aggregate per (category, band).
    """
    delivered = _t(spark, data_dir, "purchases").where(F.col("status") == F.lit("Delivered"))
    lines = distinct_lines_of_orders(_t(spark, data_dir, "purchase_lines"), delivered.select("order_id"), "left_semi")
    p = _t(spark, data_dir, "products").select("product_id", "category", "price")
    pct = F.coalesce(F.col("discount_pct"), F.lit(0.0))
    band = (F.when(pct < 0, F.lit("<0")).when(pct == 0, F.lit("0"))
            .when(pct <= 10, F.lit("(0,10]")).when(pct <= 25, F.lit("(10,25]"))
            .when(pct <= 50, F.lit("(25,50]")).otherwise(F.lit(">50")))
    list_value = F.col("quantity") * F.col("price")
    priced = lines.join(p, "product_id", "inner").withColumn("discount_band", band)
    return priced.groupBy("category", "discount_band").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.avg("quantity").alias("units_per_line"), F.sum(line_value()).alias("revenue"),
        F.sum(list_value - line_value()).alias("discount_given"))


DISCOUNT_EFFECT_BY_CATEGORY_SQL = """
WITH li AS (SELECT DISTINCT * FROM purchase_lines),
d AS (SELECT p.category, li.quantity, p.price, COALESCE(li.discount_pct, 0) AS pct
      FROM li JOIN products p ON li.product_id = p.product_id
      WHERE li.order_id IN (SELECT order_id FROM purchases WHERE status = 'Delivered'))
SELECT category,
       CASE WHEN pct < 0 THEN '<0' WHEN pct = 0 THEN '0' WHEN pct <= 10 THEN '(0,10]'
            WHEN pct <= 25 THEN '(10,25]' WHEN pct <= 50 THEN '(25,50]' ELSE '>50' END AS discount_band,
       COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, AVG(quantity) AS units_per_line,
       SUM(quantity * price * (1 - pct / 100.0)) AS revenue,
       SUM(quantity * price - quantity * price * (1 - pct / 100.0)) AS discount_given
FROM d GROUP BY 1, 2
"""


def price_elasticity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How units per line react to discounts, per category and discount band.

    Delivered lines with a quantity and a known product are grouped by their
    discount (a missing one means 0).  Each band is compared with the
    category's undiscounted lines: ``units_change_pct`` is the change of the mean
    quantity, and ``elasticity`` that change per percent of discount, sign
    reversed.  Without undiscounted lines to compare with both are NULL.
    """
    delivered = _t(spark, data_dir, "purchases").where(F.col("status") == F.lit("Delivered")).select("order_id")
    lines = (distinct_lines_of_orders(_t(spark, data_dir, "purchase_lines"), delivered, "left_semi")
             .where(F.col("quantity").isNotNull())
             .join(_t(spark, data_dir, "products").select("product_id", "category"), "product_id"))
    pct = F.coalesce(F.nanvl("discount_pct", F.lit(None).cast("double")), F.lit(0.0))
    band = (F.when(pct < 0, "<0").when(pct == 0, "0").when(pct <= 10, "(0,10]").when(pct <= 25, "(10,25]")
            .when(pct <= 50, "(25,50]").otherwise(">50"))
    bands = lines.groupBy("category", band.alias("discount_band")).agg(
        F.count(F.lit(1)).alias("lines"), F.avg("quantity").alias("units_per_line"), F.avg(pct).alias("mean_discount"))
    # At most six rows per category from here on.
    base = F.max(F.when(F.col("discount_band") == "0", F.col("units_per_line"))).over(Window.partitionBy("category"))
    change = F.when(F.col("base_units_per_line") > 0,
                    100 * (F.col("units_per_line") / F.col("base_units_per_line") - 1))
    return (bands.withColumn("base_units_per_line", base).where(F.col("discount_band") != "0")
            .withColumn("units_change_pct", change)
            .withColumn("elasticity", -F.col("units_change_pct") / F.col("mean_discount")))


PRICE_ELASTICITY_BY_CATEGORY_SQL = """
WITH li AS (SELECT DISTINCT * FROM purchase_lines),
d AS (SELECT p.category, li.quantity,
             CASE WHEN li.discount_pct IS NULL OR isnan(li.discount_pct) THEN 0 ELSE li.discount_pct END AS pct
      FROM li JOIN products p ON li.product_id = p.product_id
      WHERE li.quantity IS NOT NULL AND li.order_id IN (SELECT order_id FROM purchases WHERE status = 'Delivered')),
b AS (SELECT category, AVG(quantity) AS base FROM d WHERE pct = 0 GROUP BY category),
g AS (SELECT category,
             CASE WHEN pct < 0 THEN '<0' WHEN pct <= 10 THEN '(0,10]' WHEN pct <= 25 THEN '(10,25]'
                  WHEN pct <= 50 THEN '(25,50]' ELSE '>50' END AS discount_band,
             COUNT(*) AS lines, AVG(quantity) AS units_per_line, AVG(pct) AS mean_discount
      FROM d WHERE pct <> 0 GROUP BY 1, 2),
c AS (SELECT g.*, b.base AS base_units_per_line,
             CASE WHEN b.base > 0 THEN 100 * (units_per_line / b.base - 1) END AS units_change_pct
      FROM g LEFT JOIN b ON g.category IS NOT DISTINCT FROM b.category)
SELECT *, -units_change_pct / mean_discount AS elasticity FROM c
"""


def co_purchase_lift(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Association measures for the ``n`` pairs bought together in the most orders.

    For each top pair (from ``co_purchase_pairs``): the orders holding each
    product, support (share of all orders holding both), confidence each
    way (share of one product's orders that also hold the other) and lift
    (how much more often the two meet than if they were bought
    independently).  Orders are those with at least one line naming a
    product.  Per-product order counts are a partial aggregate over the
    distinct (order, product) rows; only the total order count reaches the
    Spark driver.
    """
    top = co_purchase_pairs(spark, data_dir, n)
    baskets = distinct_items(_t(spark, data_dir, "purchase_lines"), "order_id", "product_id").checkpoint()
    per_product = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("_orders"))
    total = baskets.select(F.count_distinct("basket")).first()[0] or 0
    a = per_product.select(F.col("item").alias("product_a"), F.col("_orders").alias("orders_a"))
    b = per_product.select(F.col("item").alias("product_b"), F.col("_orders").alias("orders_b"))
    both = F.col("pair_orders")
    return (top.join(a, "product_a").join(b, "product_b")
            .select("rank", "product_a", "product_b", "pair_orders", "orders_a", "orders_b",
                    (both / F.lit(total)).alias("support"),
                    (both / F.col("orders_a")).alias("confidence_a_to_b"),
                    (both / F.col("orders_b")).alias("confidence_b_to_a"),
                    (both * F.lit(total) / (F.col("orders_a") * F.col("orders_b"))).alias("lift")))


CO_PURCHASE_LIFT_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM purchase_lines
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
t AS (SELECT COUNT(DISTINCT order_id) AS total FROM b),
top AS ({CO_PURCHASE_PAIRS_SQL})
SELECT top.rank, top.product_a, top.product_b, top.pair_orders, na.orders AS orders_a, nb.orders AS orders_b,
       top.pair_orders / t.total AS support, top.pair_orders / na.orders AS confidence_a_to_b,
       top.pair_orders / nb.orders AS confidence_b_to_a,
       top.pair_orders * t.total / (na.orders * nb.orders) AS lift
FROM top JOIN n na ON top.product_a = na.product_id JOIN n nb ON top.product_b = nb.product_id, t
"""


def lapsed_customers(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Repeat customers whose silence is much longer than their usual gap between orders.

    Among known customers with at least two dated orders, reports those
    whose days since their last order, counted to the newest order date in
    the table, exceed ``factor`` times their mean gap (days from first to
    last order over orders minus one).  Everything per customer is a
    partial aggregate (count, first and last date), so the reseller account
    is combined on every executor; only the newest order date reaches the
    Spark driver.
    """
    o = _known_customer_dated_orders(spark, data_dir)
    as_of = (_t(spark, data_dir, "purchases").agg(F.max("order_date")).first()[0])
    per = (o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("dated_orders"), F.min("order_date").alias("_first"),
        F.max("order_date").alias("last_order_date"))
        .where(F.col("dated_orders") >= 2))
    mean_gap = F.datediff("last_order_date", "_first") / (F.col("dated_orders") - 1)
    since = F.datediff(F.lit(as_of), F.col("last_order_date"))
    return (per.select("customer_id", "dated_orders", "last_order_date",
                       since.alias("days_since_last"), mean_gap.alias("mean_gap_days"))
            .where(F.col("days_since_last") > F.lit(factor) * F.col("mean_gap_days")))


LAPSED_CUSTOMERS_SQL = """
WITH o AS (SELECT customer_id, order_date FROM purchases
           WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shoppers)),
c AS (SELECT customer_id, COUNT(*) AS dated_orders, MIN(order_date) AS first_d, MAX(order_date) AS last_order_date
      FROM o GROUP BY customer_id HAVING COUNT(*) >= 2),
a AS (SELECT MAX(order_date) AS as_of FROM purchases),
r AS (SELECT customer_id, dated_orders, last_order_date,
             CAST(date_diff('day', last_order_date, as_of) AS INTEGER) AS days_since_last,
             date_diff('day', first_d, last_order_date) / (dated_orders - 1) AS mean_gap_days
      FROM c, a)
SELECT * FROM r WHERE days_since_last > 2 * mean_gap_days
"""


def stock_cover_days(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Days of stock left per product at its recent rate of delivered sales, lowest first.

    Stock is what remains after the units on pending orders.  The rate is
    the units on delivered orders dated within the last ``days`` days up to
    the newest delivered order date, divided by ``days``; cover is stock
    over rate, NULL for a product with no recent sales.  Pending and recent
    units come from one pass over the de-duplicated lines (two conditional
    sums in one partial aggregate).  Products without a stock figure are
    left out.
    """
    purchases = _t(spark, data_dir, "purchases")
    delivered = F.col("status") == F.lit("Delivered")
    as_of = purchases.where(delivered).agg(F.max("order_date")).first()[0]
    o = purchases.select("order_id", "status", "order_date")
    recent = delivered & (F.col("order_date") > F.date_sub(F.lit(as_of), days)) \
        & (F.col("order_date") <= F.lit(as_of))
    units = (distinct_lines_of_orders(_t(spark, data_dir, "purchase_lines"), o)
             .groupBy("product_id").agg(
                 F.sum(F.when(F.col("status") == F.lit("Pending"), F.col("quantity")))
                 .alias("_pending"),
                 F.sum(F.when(recent, F.col("quantity"))).alias("_recent")))
    p = _t(spark, data_dir, "products").where(F.col("stock_qty").isNotNull())
    out = p.join(units, "product_id", "left").select(
        "product_id", "product_name",
        (F.col("stock_qty") - F.coalesce(F.col("_pending"), F.lit(0))).alias("stock_after"),
        (F.coalesce(F.col("_recent"), F.lit(0)) / F.lit(float(days))).alias("daily_units"))
    cover = F.when(F.col("daily_units") > 0, F.col("stock_after") / F.col("daily_units"))
    return (out.withColumn("cover_days", cover)
            .orderBy(F.asc_nulls_last("cover_days"), F.asc("product_id")))


STOCK_COVER_DAYS_SQL = """
WITH li AS (SELECT DISTINCT * FROM purchase_lines),
a AS (SELECT MAX(order_date) AS as_of FROM purchases WHERE status = 'Delivered'),
u AS (SELECT li.product_id,
             SUM(CASE WHEN o.status = 'Pending' THEN li.quantity END) AS pending,
             SUM(CASE WHEN o.status = 'Delivered' AND o.order_date > a.as_of - INTERVAL 90 DAY
                       AND o.order_date <= a.as_of THEN li.quantity END) AS recent
      FROM li JOIN purchases o ON li.order_id = o.order_id, a GROUP BY li.product_id),
r AS (SELECT p.product_id, p.product_name, p.stock_qty - COALESCE(u.pending, 0) AS stock_after,
             COALESCE(u.recent, 0) / 90.0 AS daily_units
      FROM products p LEFT JOIN u ON p.product_id = u.product_id WHERE p.stock_qty IS NOT NULL)
SELECT *, CASE WHEN daily_units > 0 THEN stock_after / daily_units END AS cover_days FROM r
"""


def reorder_suggestions(spark: SparkSession, data_dir: str, lead_days: int = 14,
                        target_days: int = 60, days: int = 90) -> DataFrame:
    """Products to reorder: stock cover below ``lead_days``, with units to reach ``target_days``.

    Builds on ``stock_cover_days``: a product with recent delivered sales
    whose stock after pending orders lasts fewer than ``lead_days`` days at
    its recent daily rate is listed with the whole units needed to bring
    the stock up to ``target_days`` of that rate.  Products without recent
    sales have no cover and are not listed.
    """
    cover = stock_cover_days(spark, data_dir, days)
    need = F.ceil(F.col("daily_units") * F.lit(float(target_days)) - F.col("stock_after"))
    return (cover.where(F.col("cover_days") < F.lit(float(lead_days)))
            .select("product_id", "product_name", "stock_after", "daily_units", "cover_days",
                    F.greatest(need, F.lit(0)).cast("bigint").alias("order_units"))
            .orderBy("cover_days", "product_id"))


REORDER_SUGGESTIONS_SQL = f"""
SELECT product_id, product_name, stock_after, daily_units, cover_days,
       CAST(GREATEST(CEIL(daily_units * 60.0 - stock_after), 0) AS BIGINT) AS order_units
FROM ({STOCK_COVER_DAYS_SQL}) WHERE cover_days < 14
"""


def weekday_order_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and delivered revenue per calendar month and ISO weekday (Monday is 1).

    Dated orders only.  ``orders`` counts every dated order, ``delivered``
    the delivered ones, and ``delivered_revenue`` sums their stored amounts
    exactly (as cents), NULL when none has an amount.  One partial
    aggregate over at most seven rows per month.
    """
    o = _t(spark, data_dir, "purchases").where(F.col("order_date").isNotNull())
    delivered = F.col("status") == F.lit("Delivered")
    weekday = ((F.dayofweek("order_date") + 5) % 7 + 1).cast("int")
    return o.groupBy(F.trunc("order_date", "month").alias("month"), weekday.alias("weekday")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(delivered).alias("delivered"),
        exact_money_sum(F.when(delivered, F.col("total_amount"))).alias("delivered_revenue"))


WEEKDAY_ORDER_PATTERN_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(isodow(order_date) AS INTEGER) AS weekday,
       COUNT(*) AS orders, COUNT(*) FILTER (WHERE status = 'Delivered') AS delivered,
       CAST(SUM(CASE WHEN status = 'Delivered' THEN CAST(total_amount AS DECIMAL(18, 2)) END) AS DOUBLE)
         AS delivered_revenue
FROM purchases WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def category_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state and product category: delivered line revenue and its share of the state.

    De-duplicated lines of delivered orders, priced at list price after
    discount, are attributed to the state of the ordering customer (known
    customers only; a missing state or category is a group of its own).
    ``share`` is the category's part of the state's revenue, NULL when the
    state has none.  One partial aggregate per (state, category); the state
    total is a window over those rows, one per category of a state, so the
    lines are scanned and joined once.
    """
    o = (_t(spark, data_dir, "purchases").where(F.col("status") == F.lit("Delivered"))
         .select("order_id", "customer_id"))
    c = _t(spark, data_dir, "shoppers").select("customer_id", "state")
    p = _t(spark, data_dir, "products").select("product_id", "category", "price")
    lines = (distinct_lines_of_orders(_t(spark, data_dir, "purchase_lines"), o)
             .join(c, "customer_id", "inner").join(p, "product_id", "inner"))
    per = lines.groupBy("state", "category").agg(
        F.sum(line_value()).alias("revenue"), F.sum("quantity").alias("units"))
    state_total = F.sum("revenue").over(Window.partitionBy("state"))
    return per.select("state", "category", "revenue", "units",
                      F.try_divide(F.col("revenue"), state_total).alias("share"))


CATEGORY_SHARE_BY_STATE_SQL = """
WITH li AS (SELECT DISTINCT * FROM purchase_lines),
r AS (SELECT c.state, p.category,
             SUM(li.quantity * p.price * (1 - COALESCE(li.discount_pct, 0) / 100.0)) AS revenue,
             CAST(SUM(li.quantity) AS BIGINT) AS units
      FROM li JOIN purchases o ON li.order_id = o.order_id
      JOIN shoppers c ON o.customer_id = c.customer_id
      JOIN products p ON li.product_id = p.product_id
      WHERE o.status = 'Delivered' GROUP BY c.state, p.category)
SELECT state, category, revenue, units,
       revenue / NULLIF(SUM(revenue) OVER (PARTITION BY state), 0) AS share
FROM r
"""


def first_order_category_retention(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Per category of a customer's first delivered order: how many ordered again within ``days``.

    A customer's first order is their earliest dated, delivered order (by
    date, then order id; known customers only), and counts under every
    category on its lines (a missing category is a group of its own).  The
    customer returned if another delivered order follows it, in the same
    order, within ``days`` days of the first.  The first order is a partial
    ``min`` per customer; the next order comes from joining each
    customer's orders to their one first-order row, an inner join that
    adaptive execution can split for a very large account.
    """
    o = (_known_customer_dated_orders(spark, data_dir)
         .where(F.col("status") == F.lit("Delivered"))
         .select("order_id", "customer_id", "order_date"))
    first = (o.groupBy("customer_id").agg(F.min(F.struct("order_date", "order_id")).alias("_f"))
             .select("customer_id", F.col("_f.order_date").alias("first_date"),
                     F.col("_f.order_id").alias("first_order")))
    after = F.struct("order_date", "order_id") > F.struct("first_date", "first_order")
    nxt = (o.join(first, "customer_id", "inner").where(after)
           .groupBy("customer_id").agg(F.min("order_date").alias("next_date")))
    p = _t(spark, data_dir, "products").select("product_id", "category")
    cats = (_t(spark, data_dir, "purchase_lines").select("order_id", "product_id")
            .join(p, "product_id", "inner")
            .join(first.select(F.col("first_order").alias("order_id"), "customer_id", "first_date"),
                  "order_id", "inner")
            .select("customer_id", "category", "first_date").distinct())
    back = F.coalesce(F.datediff("next_date", "first_date") <= days, F.lit(False))
    per = cats.join(nxt, "customer_id", "left").withColumn("_back", back)
    return per.groupBy("category").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("_back").alias("returned"),
        (F.count_if("_back") / F.count(F.lit(1))).alias("return_rate"))


FIRST_ORDER_CATEGORY_RETENTION_SQL = """
WITH o AS (SELECT order_id, customer_id, order_date FROM purchases
           WHERE status = 'Delivered' AND order_date IS NOT NULL
             AND customer_id IN (SELECT customer_id FROM shoppers)),
f AS (SELECT customer_id, order_id, order_date FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn FROM o)
      WHERE rn = 1),
a AS (SELECT f.customer_id, MIN(o.order_date) AS next_date FROM f JOIN o ON o.customer_id = f.customer_id
        AND (o.order_date > f.order_date OR (o.order_date = f.order_date AND o.order_id > f.order_id))
      GROUP BY f.customer_id),
c AS (SELECT DISTINCT f.customer_id, p.category, f.order_date AS first_date
      FROM f JOIN purchase_lines li ON li.order_id = f.order_id
      JOIN products p ON li.product_id = p.product_id),
r AS (SELECT c.category, COALESCE(date_diff('day', c.first_date, a.next_date) <= 90, FALSE) AS back
      FROM c LEFT JOIN a ON a.customer_id = c.customer_id)
SELECT category, COUNT(*) AS customers, COUNT(*) FILTER (WHERE back) AS returned,
       COUNT(*) FILTER (WHERE back) / COUNT(*) AS return_rate
FROM r GROUP BY category
"""
