"""Order analytics over the four shop tables: filters, aggregates, joins and rankings.

Every job takes ``(spark, data_dir, **parameters)`` and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same result in plain SQL
over tables registered under their own names; the test suite runs them
in DuckDB and compares.  Money sums go through ``decimal(18,2)`` so they
are exact to the cent whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions import exact_money_sum, line_value, price_tier
from kirana.operators import aggregates as agg
from kirana.operators import filters as flt
from kirana.operators import joins
from kirana.operators.common import global_position, null_safe_join, ranked
from kirana.operators.quantiles import exact_quantiles
from kirana.sources.tables import read_table

MONEY = "CAST(SUM(CAST({} AS DECIMAL(18,2))) AS DOUBLE)"


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- scans and projections

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the customer table, as stored."""
    return _t(spark, data_dir, "shoppers")


TABLE_SCAN_SQL = "SELECT * FROM shoppers"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's name and city."""
    return _t(spark, data_dir, "shoppers").select("customer_name", "city")


PROJECT_COLUMNS_SQL = "SELECT customer_name, city FROM shoppers"


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct product categories, compared exactly."""
    return agg.distinct_values(_t(spark, data_dir, "products"), ["category"])


DISTINCT_VALUES_SQL = "SELECT DISTINCT category FROM products"


# ---------------------------------------------------------------- filters

def filter_equals(spark: SparkSession, data_dir: str, value: str = "Delivered") -> DataFrame:
    """Orders whose status equals ``value`` exactly."""
    return flt.filter_equals(_t(spark, data_dir, "purchases"), "status", value)


FILTER_EQUALS_SQL = "SELECT * FROM purchases WHERE status = 'Delivered'"


def filter_category_price(spark: SparkSession, data_dir: str, category: str = "Electronics",
                          above: float = 2000) -> DataFrame:
    """Products of one category priced strictly above ``above``."""
    return flt.filter_category_price(_t(spark, data_dir, "products"), category, above)


FILTER_CATEGORY_PRICE_SQL = "SELECT * FROM products WHERE category = 'Electronics' AND price > 2000"


def filter_like_prefix(spark: SparkSession, data_dir: str, prefix: str = "2024",
                       state: str = "Varnadesh") -> DataFrame:
    """Customers whose ISO join date starts with ``prefix`` and who live in ``state``."""
    return flt.filter_like_prefix(_t(spark, data_dir, "shoppers"), "join_date", prefix, "state", state)


FILTER_LIKE_PREFIX_SQL = """
SELECT * FROM shoppers
WHERE strftime(join_date, '%Y-%m-%d') LIKE '2024%' AND state = 'Varnadesh'
"""


def filter_between_excluding(spark: SparkSession, data_dir: str, lo: str = "2024-08-10",
                             hi: str = "2024-08-25", status: str = "Cancelled") -> DataFrame:
    """Orders dated in [lo, hi] whose (non-null) status differs from ``status``."""
    return flt.filter_between_excluding(_t(spark, data_dir, "purchases"), "order_date", lo, hi,
                                        "status", status)


FILTER_BETWEEN_EXCLUDING_SQL = """
SELECT * FROM purchases
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status <> 'Cancelled'
"""


def filter_year_range(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Customers who joined in calendar ``year``."""
    return flt.filter_year_range(_t(spark, data_dir, "shoppers"), "join_date", year)


FILTER_YEAR_RANGE_SQL = """
SELECT * FROM shoppers WHERE join_date >= DATE '2024-01-01' AND join_date < DATE '2025-01-01'
"""


# ---------------------------------------------------------------- aggregates

def count_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """``total_orders``: all purchases rows."""
    return agg.count_rows(_t(spark, data_dir, "purchases"), "total_orders")


COUNT_ORDERS_SQL = "SELECT COUNT(*) AS total_orders FROM purchases"


def revenue_for_status(spark: SparkSession, data_dir: str, status: str = "Delivered") -> DataFrame:
    """Exact stored revenue of the orders with one status."""
    return agg.revenue_for_status(_t(spark, data_dir, "purchases"), status)


REVENUE_FOR_STATUS_SQL = f"""
SELECT {MONEY.format('total_amount')} AS total_revenue FROM purchases WHERE status = 'Delivered'
"""


def avg_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean non-null price per exact category (NULL its own group)."""
    return agg.avg_by(_t(spark, data_dir, "products"), "category", "price", "average_price")


AVG_PRICE_BY_CATEGORY_SQL = "SELECT category, AVG(price) AS average_price FROM products GROUP BY category"


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and exact stored revenue per status, highest revenue first."""
    return agg.revenue_by_status(_t(spark, data_dir, "purchases"))


REVENUE_BY_STATUS_SQL = f"""
SELECT status, COUNT(*) AS total_orders, {MONEY.format('total_amount')} AS total_revenue
FROM purchases GROUP BY status ORDER BY total_revenue DESC NULLS LAST, status NULLS FIRST
"""


def price_range_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest price per category."""
    return agg.price_range_by_category(_t(spark, data_dir, "products"))


PRICE_RANGE_BY_CATEGORY_SQL = """
SELECT category, MAX(price) AS highest_price, MIN(price) AS lowest_price FROM products GROUP BY category
"""


def extreme_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dearest and the cheapest product of each category, ties to the smaller id."""
    return agg.extreme_products(_t(spark, data_dir, "products"))


EXTREME_PRODUCTS_SQL = """
WITH c AS (SELECT DISTINCT category FROM products),
hi AS (SELECT category, product_id, product_name, price,
              ROW_NUMBER() OVER (PARTITION BY category ORDER BY price DESC, product_id) AS rn
       FROM products WHERE price IS NOT NULL),
lo AS (SELECT category, product_id, product_name, price,
              ROW_NUMBER() OVER (PARTITION BY category ORDER BY price ASC, product_id) AS rn
       FROM products WHERE price IS NOT NULL)
SELECT c.category, hi.product_id AS highest_product_id, hi.product_name AS highest_product_name,
       hi.price AS highest_price, lo.product_id AS lowest_product_id,
       lo.product_name AS lowest_product_name, lo.price AS lowest_price
FROM c LEFT JOIN hi ON c.category IS NOT DISTINCT FROM hi.category AND hi.rn = 1
       LEFT JOIN lo ON c.category IS NOT DISTINCT FROM lo.category AND lo.rn = 1
"""


def categories_above_avg(spark: SparkSession, data_dir: str, threshold: float = 2000) -> DataFrame:
    """Categories whose mean price is strictly above ``threshold``."""
    return agg.categories_above_avg(_t(spark, data_dir, "products"), threshold)


CATEGORIES_ABOVE_AVG_SQL = """
SELECT category, AVG(price) AS average_price FROM products GROUP BY category HAVING AVG(price) > 2000
"""


def conditional_counts(spark: SparkSession, data_dir: str, status: str = "Delivered") -> DataFrame:
    """Delivered and not-delivered orders in one pass; NULL status counts in neither."""
    return agg.conditional_counts(_t(spark, data_dir, "purchases"), status)


CONDITIONAL_COUNTS_SQL = """
SELECT COUNT(CASE WHEN status = 'Delivered' THEN 1 END) AS Delivered_Orders,
       COUNT(CASE WHEN status <> 'Delivered' THEN 1 END) AS Not_Delivered_Orders
FROM purchases
"""


def price_tier_products(spark: SparkSession, data_dir: str, low: float = 1000,
                        high: float = 3000) -> DataFrame:
    """Each product labelled Budget, Mid-Range or Premium by its price."""
    p = _t(spark, data_dir, "products")
    return p.select("product_id", "product_name", "price",
                    price_tier(F.col("price"), low, high).alias("price_tier"))


PRICE_TIER_SQL = """
SELECT product_id, product_name, price,
       CASE WHEN price < 1000 THEN 'Budget' WHEN price >= 1000 AND price <= 3000 THEN 'Mid-Range'
            WHEN price > 3000 THEN 'Premium' END AS price_tier
FROM products
"""


def median_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median price per category, however large the category.

    Counting is a plain grouped aggregate; the medians come from the
    range-partitioned exact quantile operator, so no category is ever
    gathered into one task.
    """
    p = _t(spark, data_dir, "products")
    counts = p.groupBy("category").agg(F.count("price").alias("priced_products"))
    med = exact_quantiles(p, "price", ["category"], [0.5], ["median_price"]).drop("n")
    return null_safe_join(counts, med, ["category"], "left")


MEDIAN_PRICE_BY_CATEGORY_SQL = """
SELECT category, COUNT(price) AS priced_products, MEDIAN(price) AS median_price
FROM products GROUP BY category
"""


# ---------------------------------------------------------------- sorting

def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order numbered by stored amount, largest first, missing amounts last."""
    o = _t(spark, data_dir, "purchases").select("order_id", "total_amount")
    return global_position(o, [F.desc_nulls_last("total_amount"), F.asc("order_id")], "position")


SORT_DESCENDING_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY total_amount DESC NULLS LAST, order_id) AS position,
       order_id, total_amount
FROM purchases
"""


# ---------------------------------------------------------------- joins

def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the name of the customer who placed them."""
    return joins.join_inner(_t(spark, data_dir, "purchases"), _t(spark, data_dir, "shoppers"))


JOIN_INNER_SQL = """
SELECT o.order_id, o.order_date, c.customer_name, o.total_amount
FROM purchases o JOIN shoppers c ON o.customer_id = c.customer_id
"""


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with each of their orders, customers without orders included."""
    return joins.join_left(_t(spark, data_dir, "shoppers"), _t(spark, data_dir, "purchases"))


JOIN_LEFT_SQL = """
SELECT c.customer_id, c.customer_name, o.order_id, o.order_date, o.total_amount
FROM shoppers c LEFT JOIN purchases o ON c.customer_id = o.customer_id
"""


def join_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order and product exist, with product name and list price."""
    return joins.join_order_details(_t(spark, data_dir, "purchases"),
                                    _t(spark, data_dir, "purchase_lines"),
                                    _t(spark, data_dir, "products"))


JOIN_ORDER_DETAILS_SQL = """
SELECT li.order_id, li.item_id, p.product_name, li.quantity, p.price AS unit_price, li.discount_pct
FROM purchase_lines li JOIN products p ON li.product_id = p.product_id
WHERE li.order_id IN (SELECT order_id FROM purchases)
"""


def join_left_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers left-joined to orders with all eleven columns; order key renamed."""
    return joins.join_left_all_columns(_t(spark, data_dir, "shoppers"),
                                       _t(spark, data_dir, "purchases"),
                                       "customer_id", "order_customer_id")


JOIN_LEFT_ALL_COLUMNS_SQL = """
SELECT c.*, o.order_id, o.customer_id AS order_customer_id, o.order_date, o.status, o.total_amount
FROM shoppers c LEFT JOIN purchases o ON c.customer_id = o.customer_id
"""


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its customer's name where known."""
    return joins.join_right(_t(spark, data_dir, "shoppers"), _t(spark, data_dir, "purchases"))


JOIN_RIGHT_SQL = """
SELECT o.order_id, o.customer_id, c.customer_name, o.order_date, o.total_amount
FROM shoppers c RIGHT JOIN purchases o ON c.customer_id = o.customer_id
"""


def join_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and orders on customer key, unmatched rows of both sides kept."""
    return joins.join_full_outer(_t(spark, data_dir, "shoppers"), _t(spark, data_dir, "purchases"))


JOIN_FULL_OUTER_SQL = """
SELECT c.customer_id AS shopper_customer_id, c.customer_name, o.order_id,
       o.customer_id AS order_customer_id, o.order_date, o.total_amount
FROM shoppers c FULL OUTER JOIN purchases o ON c.customer_id = o.customer_id
"""


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose id appears on no order (an anti join; NULL ids match nobody).

    The anti join runs against the distinct ordering customer ids, so the
    reseller's many orders collapse to one key before the shuffle.
    """
    c = _t(spark, data_dir, "shoppers")
    o = _t(spark, data_dir, "purchases").select("customer_id").where(F.col("customer_id").isNotNull())
    return c.join(o.distinct(), "customer_id", "left_anti").select("customer_id", "customer_name")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, customer_name FROM shoppers c
WHERE NOT EXISTS (SELECT 1 FROM purchases o WHERE o.customer_id = c.customer_id)
"""


# ---------------------------------------------------------------- revenue reports

def _delivered(spark, data_dir) -> DataFrame:
    return _t(spark, data_dir, "purchases").where(F.col("status") == F.lit("Delivered"))


def _distinct_lines(spark, data_dir) -> DataFrame:
    """Order lines with exact redeliveries removed (identical in every column)."""
    return joins.distinct_lines(_t(spark, data_dir, "purchase_lines"))


def revenue_by_category_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and orders per category from lines of delivered orders.

    Lines are de-duplicated, kept only for delivered orders (a semi join
    on order id), priced from the product table and aggregated per
    category; the count of distinct orders is Spark's two-level distinct
    aggregate, partial on every executor.
    """
    lines = joins.distinct_lines_of_orders(_t(spark, data_dir, "purchase_lines"),
                                           _delivered(spark, data_dir).select("order_id"), "left_semi")
    p = _t(spark, data_dir, "products").select("product_id", "category", "price")
    priced = lines.join(p, "product_id", "inner")
    return priced.groupBy("category").agg(
        F.sum(line_value()).alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("orders"))


REVENUE_BY_CATEGORY_FROM_LINES_SQL = """
WITH li AS (SELECT DISTINCT * FROM purchase_lines)
SELECT p.category,
       SUM(li.quantity * p.price * (1 - COALESCE(li.discount_pct, 0) / 100.0)) AS revenue,
       CAST(SUM(li.quantity) AS BIGINT) AS units, COUNT(DISTINCT li.order_id) AS orders
FROM li JOIN products p ON li.product_id = p.product_id
WHERE li.order_id IN (SELECT order_id FROM purchases WHERE status = 'Delivered')
GROUP BY p.category
"""


def customer_spend_ranking(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest stored spend on delivered orders."""
    spend = _delivered(spark, data_dir).groupBy("customer_id").agg(
        exact_money_sum("total_amount").alias("total_spend"), F.count(F.lit(1)).alias("orders"))
    c = _t(spark, data_dir, "shoppers").select("customer_id", "customer_name")
    joined = spend.join(c, "customer_id", "inner")
    order = [F.desc_nulls_last("total_spend"), F.asc("customer_id")]
    return ranked(joined, order, n).select("rank", "customer_id", "customer_name", "total_spend",
                                           "orders")


CUSTOMER_SPEND_RANKING_SQL = f"""
WITH s AS (SELECT o.customer_id, {MONEY.format('o.total_amount')} AS total_spend, COUNT(*) AS orders
           FROM purchases o JOIN shoppers c ON o.customer_id = c.customer_id
           WHERE o.status = 'Delivered' GROUP BY o.customer_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spend DESC NULLS LAST, s.customer_id) AS INTEGER) AS rank,
       s.customer_id, c.customer_name, total_spend, orders
FROM s JOIN shoppers c ON s.customer_id = c.customer_id
ORDER BY rank LIMIT 100
"""


def monthly_revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and exact stored revenue per calendar month and status."""
    o = _t(spark, data_dir, "purchases")
    return o.groupBy(F.trunc("order_date", "month").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders"), exact_money_sum("total_amount").alias("revenue"))


MONTHLY_REVENUE_BY_STATUS_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status, COUNT(*) AS orders,
       {MONEY.format('total_amount')} AS revenue
FROM purchases GROUP BY 1, 2
"""


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered revenue, orders and buying customers per customer state."""
    c = _t(spark, data_dir, "shoppers").select("customer_id", "state")
    joined = _delivered(spark, data_dir).join(c, "customer_id", "inner")
    return joined.groupBy("state").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("orders"),
        exact_money_sum("total_amount").alias("revenue"))


REVENUE_BY_STATE_SQL = f"""
SELECT c.state, COUNT(DISTINCT o.customer_id) AS customers, COUNT(*) AS orders,
       {MONEY.format('o.total_amount')} AS revenue
FROM purchases o JOIN shoppers c ON o.customer_id = c.customer_id
WHERE o.status = 'Delivered' GROUP BY c.state
"""


def order_total_reconciliation(spark: SparkSession, data_dir: str,
                               tolerance: float = 0.01) -> DataFrame:
    """Orders whose typed-in total is missing or differs from the total of their lines.

    Lines are de-duplicated, priced and summed per order (a partial
    aggregate), then joined to the orders by key.
    """
    p = _t(spark, data_dir, "products").where(F.col("price").isNotNull()).select("product_id", "price")
    lines = _distinct_lines(spark, data_dir).where(F.col("quantity").isNotNull())
    derived = (lines.join(p, "product_id", "inner").groupBy("order_id")
               .agg(F.sum(line_value()).alias("derived_total")))
    o = _t(spark, data_dir, "purchases").select("order_id", F.col("total_amount").alias("stored_total"))
    out = (o.join(derived, "order_id", "left")
           .withColumn("derived_total", F.coalesce(F.col("derived_total"), F.lit(0.0)))
           .withColumn("difference", F.col("stored_total") - F.col("derived_total")))
    return (out.where(F.col("stored_total").isNull() | (F.abs(F.col("difference")) > tolerance))
            .select("order_id", "stored_total", "derived_total", "difference"))


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH li AS (SELECT DISTINCT * FROM purchase_lines),
d AS (SELECT li.order_id,
             SUM(li.quantity * p.price * (1 - COALESCE(li.discount_pct, 0) / 100.0)) AS derived_total
      FROM li JOIN products p ON li.product_id = p.product_id
      WHERE li.quantity IS NOT NULL AND p.price IS NOT NULL GROUP BY li.order_id),
r AS (SELECT o.order_id, o.total_amount AS stored_total, COALESCE(d.derived_total, 0) AS derived_total
      FROM purchases o LEFT JOIN d ON o.order_id = d.order_id)
SELECT order_id, stored_total, derived_total, stored_total - derived_total AS difference
FROM r WHERE stored_total IS NULL OR abs(stored_total - derived_total) > 0.01
"""


def low_stock_report(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Products whose stock after pending orders would fall below ``threshold``."""
    pending = _t(spark, data_dir, "purchases").where(F.col("status") == F.lit("Pending"))
    units = (joins.distinct_lines_of_orders(_t(spark, data_dir, "purchase_lines"), pending.select("order_id"), "left_semi")
             .groupBy("product_id").agg(F.sum("quantity").alias("pending_units")))
    p = _t(spark, data_dir, "products").where(F.col("stock_qty").isNotNull())
    out = (p.join(units, "product_id", "left")
           .withColumn("pending_units", F.coalesce(F.col("pending_units"), F.lit(0)).cast("bigint"))
           .withColumn("stock_after", F.col("stock_qty") - F.col("pending_units")))
    return (out.where(F.col("stock_after") < threshold)
            .select("product_id", "product_name", "stock_qty", "pending_units", "stock_after"))


LOW_STOCK_REPORT_SQL = """
WITH li AS (SELECT DISTINCT * FROM purchase_lines),
u AS (SELECT product_id, SUM(quantity) AS pending_units FROM li
      WHERE order_id IN (SELECT order_id FROM purchases WHERE status = 'Pending') GROUP BY product_id)
SELECT p.product_id, p.product_name, p.stock_qty,
       CAST(COALESCE(u.pending_units, 0) AS BIGINT) AS pending_units,
       CAST(p.stock_qty - COALESCE(u.pending_units, 0) AS BIGINT) AS stock_after
FROM products p LEFT JOIN u ON p.product_id = u.product_id
WHERE p.stock_qty IS NOT NULL AND p.stock_qty - COALESCE(u.pending_units, 0) < 10
"""
