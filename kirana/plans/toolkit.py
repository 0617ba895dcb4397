"""The building blocks run on their own over the shop tables.

Profiling, filling, parsing, rule checks and single-table changes, each
as a job of ``(spark, data_dir)``, so they can be scheduled and checked
individually as well as inside the larger jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import changes as chg
from kirana.plans import catalog
from kirana.operators import cleaning, profiling
from kirana.operators import filters as flt
from kirana.operators import quality as q
from kirana.operators.joins import distinct_lines_of_orders
from kirana.session import fresh_dir
from kirana.sources.csv import csv_scan, csv_sink
from kirana.sources.tables import CATALOG_LISTINGS, SHOP_TABLES, read_table

NUMERIC = ["rating", "ratings_count", "discount"]


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _catalog(spark, data_dir):
    return _t(spark, data_dir, "catalog_listings")


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as a header CSV folder and scan it back with its declared schema."""
    path = fresh_dir(spark, "catalog_csv")
    csv_sink(_catalog(spark, data_dir), path)
    return csv_scan(spark, path, CATALOG_LISTINGS)


CSV_ROUND_TRIP_SQL = "SELECT * FROM catalog_listings"


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the catalog."""
    return profiling.profile_shape(_catalog(spark, data_dir))


PROFILE_SHAPE_SQL = "SELECT COUNT(*) AS row_count, CAST(12 AS INTEGER) AS column_count FROM catalog_listings"


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type, non-null, null and distinct counts of every catalog column."""
    return profiling.profile_columns(_catalog(spark, data_dir))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of the numeric catalog columns."""
    return profiling.profile_describe(_catalog(spark, data_dir), NUMERIC)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per catalog column (NaN counts as missing)."""
    return profiling.null_counts(_catalog(spark, data_dir))


def null_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per catalog column, largest first."""
    return profiling.null_percent(_catalog(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows repeating an earlier row in every column but the file position."""
    df = _catalog(spark, data_dir)
    return profiling.duplicate_count(df, [c for c in df.columns if c != "line_no"])


DUPLICATE_COUNT_SQL = """
SELECT COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT product_code, source, title, brand, category,
       rating, ratings_count, initial_price, final_price, discount, scraped_at FROM catalog_listings))
       AS duplicate_rows
FROM catalog_listings
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of the catalog's site, brand and category columns."""
    return profiling.distinct_counts(_catalog(spark, data_dir), ["source", "brand", "category"])


DISTINCT_COUNTS_SQL = """
SELECT 'source' AS column_name, COUNT(DISTINCT source) AS distinct_count FROM catalog_listings
UNION ALL SELECT 'brand', COUNT(DISTINCT brand) FROM catalog_listings
UNION ALL SELECT 'category', COUNT(DISTINCT category) FROM catalog_listings
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the four shop tables."""
    return profiling.table_row_counts({n: _t(spark, data_dir, n) for n in SHOP_TABLES})


TABLE_ROW_COUNTS_SQL = """
SELECT 'shoppers' AS table_name, COUNT(*) AS row_count FROM shoppers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'purchases', COUNT(*) FROM purchases
UNION ALL SELECT 'purchase_lines', COUNT(*) FROM purchase_lines
"""


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of the catalog."""
    return profiling.select_by_type(_catalog(spark, data_dir), "number")


SELECT_BY_TYPE_SQL = "SELECT line_no, rating, ratings_count, discount FROM catalog_listings"


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with each numeric gap filled by its column's exact median."""
    return cleaning.fill_median(_catalog(spark, data_dir), NUMERIC)


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with every text gap filled with ``Unknown``."""
    return cleaning.fill_unknown(_catalog(spark, data_dir))


def parse_final_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped final prices with currency marks stripped and parsed to numbers."""
    df = cleaning.strip_currency(_catalog(spark, data_dir).select("line_no", "final_price"), "final_price")
    return cleaning.to_numeric(df, "final_price")


PARSE_FINAL_PRICE_SQL = r"""
SELECT line_no,
       CASE WHEN regexp_full_match(trim(replace(replace(replace(final_price, '₹', ''), ',', ''), '"', '')),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(replace(replace(replace(final_price, '₹', ''), ',', ''), '"', '')) AS DOUBLE)
       END AS final_price
FROM catalog_listings
"""


def strip_price_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped final prices as text with every rupee sign, comma and double quote removed."""
    return cleaning.strip_currency(_catalog(spark, data_dir).select("line_no", "final_price"),
                                   "final_price")


STRIP_PRICE_MARKS_SQL = """
SELECT line_no, replace(replace(replace(final_price, '₹', ''), ',', ''), '"', '') AS final_price
FROM catalog_listings
"""


def parse_scraped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both scraped prices, initial and final, stripped of currency marks and read as numbers.

    Text that is not a plain decimal number after stripping (``on request``,
    ``12d``, ``1.2.3``, ``Rs. 2499``, empty) becomes NULL.
    """
    df = _catalog(spark, data_dir).select("line_no", "initial_price", "final_price")
    for col in ("initial_price", "final_price"):
        df = cleaning.to_numeric(cleaning.strip_currency(df, col), col)
    return df


PARSE_SCRAPED_PRICES_SQL = f"""
SELECT line_no, {catalog._parsed_sql('initial_price')} AS initial_price,
       {catalog._parsed_sql('final_price')} AS final_price
FROM catalog_listings
"""


def add_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog listing with a quantity of 1, the unit the cleaned catalog prices."""
    return cleaning.add_constant(_catalog(spark, data_dir).select("line_no", "product_code"),
                                 "quantity", 1, "bigint")


ADD_QUANTITY_SQL = "SELECT line_no, product_code, CAST(1 AS BIGINT) AS quantity FROM catalog_listings"


def listing_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed final price times quantity per listing; a missing price gives a missing total."""
    df = cleaning.strip_currency(_catalog(spark, data_dir).select("line_no", "final_price"),
                                 "final_price")
    df = cleaning.add_constant(cleaning.to_numeric(df, "final_price"), "quantity", 1, "bigint")
    return cleaning.derive_total_amount(df, "final_price", "quantity")


LISTING_TOTAL_AMOUNT_SQL = f"""
SELECT line_no, {catalog._parsed_sql('final_price')} AS final_price, CAST(1 AS BIGINT) AS quantity,
       {catalog._parsed_sql('final_price')} * 1 AS total_amount
FROM catalog_listings
"""


def listing_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating times number of ratings per listing, as scraped (NaN rating counts as missing)."""
    df = profiling.missing_as_null(
        _catalog(spark, data_dir).select("line_no", "rating", "ratings_count"), ["rating"])
    return cleaning.derive_popularity(df)


LISTING_POPULARITY_SQL = """
SELECT line_no, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, ratings_count,
       CASE WHEN isnan(rating) THEN NULL ELSE rating END * ratings_count AS popularity_score
FROM catalog_listings
"""


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalog clean-up without the CSV round trip."""
    return cleaning.clean_catalog(_catalog(spark, data_dir))


def stamp_batch_dates(spark: SparkSession, data_dir: str, as_of: str = "2027-01-09") -> DataFrame:
    """Incoming orders with a missing order date stamped with ``as_of``."""
    return cleaning.stamp_current_date(_t(spark, data_dir, "order_batches"), "order_date", as_of)


STAMP_BATCH_DATES_SQL = """
SELECT batch_id, order_id, customer_id, COALESCE(order_date, DATE '2027-01-09') AS order_date, status,
       total_amount, submitted_at FROM order_batches
"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line ids held by more than one row (and a NULL id, if any)."""
    return q.check_primary_key(_t(spark, data_dir, "purchase_lines"), "item_id")


CHECK_PRIMARY_KEY_SQL = """
SELECT item_id, COUNT(*) AS rows FROM purchase_lines GROUP BY item_id HAVING COUNT(*) > 1 OR item_id IS NULL
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders missing their date or status."""
    return q.check_not_null(_t(spark, data_dir, "purchases"), ["order_date", "status"])


CHECK_NOT_NULL_SQL = "SELECT * FROM purchases WHERE order_date IS NULL OR status IS NULL"


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose email (compared exactly) is shared with another customer."""
    return q.check_unique(_t(spark, data_dir, "shoppers"), ["email"])


CHECK_UNIQUE_SQL = """
SELECT * FROM shoppers WHERE email IN
  (SELECT email FROM shoppers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
"""


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products breaking the non-negative price rule (a NULL price passes)."""
    return q.check_expression(_t(spark, data_dir, "products"), F.col("price") >= 0)


CHECK_EXPRESSION_SQL = "SELECT * FROM products WHERE price < 0"


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines naming a product that does not exist (a NULL product passes)."""
    return q.check_foreign_key(_t(spark, data_dir, "purchase_lines"), "product_id",
                               _t(spark, data_dir, "products"), "product_id")


CHECK_FOREIGN_KEY_SQL = """
SELECT * FROM purchase_lines li WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = li.product_id)
"""


def insert_or_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted products an idempotent insert would add: named, first per id, not yet stored."""
    products = _t(spark, data_dir, "products")
    subs = _t(spark, data_dir, "product_submissions")
    return chg.insert_or_ignore(products, subs, "product_id", ["submission_id"], ["product_name"])


INSERT_OR_IGNORE_SQL = """
WITH f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY submission_id) AS rn
           FROM product_submissions WHERE product_id IS NOT NULL AND product_name IS NOT NULL)
SELECT product_id, product_name, category, price, stock_qty FROM f
WHERE rn = 1 AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
"""


def decrement_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product stock after the units on pending orders are taken out (NULL stock stays NULL)."""
    pending = _t(spark, data_dir, "purchases").where(F.col("status") == "Pending").select("order_id")
    lines = distinct_lines_of_orders(_t(spark, data_dir, "purchase_lines"), pending, "left_semi")
    return chg.decrement_stock(_t(spark, data_dir, "products"), lines)


DECREMENT_STOCK_SQL = """
WITH u AS (SELECT product_id, SUM(quantity) AS sold FROM (SELECT DISTINCT * FROM purchase_lines)
           WHERE order_id IN (SELECT order_id FROM purchases WHERE status = 'Pending') GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.price,
       CAST(p.stock_qty - COALESCE(u.sold, 0) AS BIGINT) AS stock_qty
FROM products p LEFT JOIN u ON p.product_id = u.product_id
"""


def update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with each listed order's amount replaced by its newest logged amount."""
    latest = chg.latest_values(_t(spark, data_dir, "order_updates"), "order_id", ["total_amount"])
    changes = latest.where(F.col("total_amount").isNotNull()).select("order_id", "total_amount")
    return chg.update_by_key(_t(spark, data_dir, "purchases"), changes, "order_id")


UPDATE_BY_KEY_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, o.status,
       COALESCE((SELECT u.total_amount FROM order_updates u WHERE u.order_id = o.order_id
                 AND u.total_amount IS NOT NULL ORDER BY u.updated_at DESC, u.update_id DESC LIMIT 1),
                o.total_amount) AS total_amount
FROM purchases o
"""


def filter_in_list(spark: SparkSession, data_dir: str,
                   statuses: tuple[str, ...] = ("Pending", "Cancelled")) -> DataFrame:
    """Orders whose status is one of ``statuses`` (exact match), as used to target updates."""
    return flt.filter_in_list(_t(spark, data_dir, "purchases"), "status", statuses)


FILTER_IN_LIST_SQL = "SELECT * FROM purchases WHERE status IN ('Pending', 'Cancelled')"


def insert_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product submissions tried as one all-or-nothing insert: the rows and rules that block it.

    Returns the violations (empty when the whole statement would be
    accepted); the products table is unchanged unless it is empty.
    """
    products = _t(spark, data_dir, "products")
    subs = _t(spark, data_dir, "product_submissions")
    _, violations = chg.insert_checked(products, subs, "product_id", ["product_name"],
                                       [F.col("price") >= 0])
    return violations


PROFILE_COLUMNS_SQL = ("SELECT position, column_name, data_type, non_null, distinct_count, row_count, "
                       "null_count, null_percent, column_count FROM ("
                       + catalog.CATALOG_PROFILE_REPORT_SQL + ")")
NULL_COUNTS_SQL = "SELECT column_name, null_count FROM (" + catalog.CATALOG_PROFILE_REPORT_SQL + ")"
NULL_PERCENT_SQL = "SELECT column_name, null_percent FROM (" + catalog.CATALOG_PROFILE_REPORT_SQL + ")"
PROFILE_DESCRIBE_SQL = ("SELECT column_name, non_null AS count, mean, std, min, q25, q50, q75, max FROM ("
                        + catalog.CATALOG_PROFILE_REPORT_SQL
                        + ") WHERE column_name IN ('rating', 'ratings_count', 'discount')")
FILL_MEDIAN_SQL = f"""
SELECT line_no, product_code, source, title, brand, category, {catalog.filled_sql('rating')} AS rating,
       CAST({catalog.filled_sql('ratings_count')} AS DOUBLE) AS ratings_count, initial_price, final_price,
       {catalog.filled_sql('discount')} AS discount, scraped_at
FROM catalog_listings
"""
FILL_UNKNOWN_SQL = """
SELECT line_no, COALESCE(product_code, 'Unknown') AS product_code, COALESCE(source, 'Unknown') AS source,
       COALESCE(title, 'Unknown') AS title, COALESCE(brand, 'Unknown') AS brand,
       COALESCE(category, 'Unknown') AS category, rating, ratings_count,
       COALESCE(initial_price, 'Unknown') AS initial_price, COALESCE(final_price, 'Unknown') AS final_price,
       discount, scraped_at
FROM catalog_listings
"""
CLEAN_CATALOG_SQL = catalog.CLEAN_CATALOG_EXPORT_SQL
