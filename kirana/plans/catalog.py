"""Scraped product catalog: profiling, cleaning, export and listing reports.

Medians used for filling are exact and come from the range-partitioned
quantile operator (one job for all filled columns); only one number per
column reaches the Spark driver.  NaN counts as missing wherever a value
is filled, averaged or profiled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions import nan_to_null, parse_price, price_tier
from kirana.operators.aggregates import rounded_means as _rounded_means
from kirana.operators.cleaning import clean_catalog, column_medians, fill_median
from kirana.operators.common import previous_in_key, ranked
from kirana.operators.profiling import (duplicate_count, missing_as_null, profile_columns,
                                        profile_describe)
from kirana.session import fresh_dir
from kirana.sources.csv import csv_scan, csv_sink
from kirana.sources.tables import CATALOG_LISTINGS, read_table

#: Text with the rupee sign, thousands separator and quotes removed, blanks trimmed.
PRICE_TEXT_SQL = "trim(replace(replace(replace({c}, '₹', ''), ',', ''), '\"', ''))"
#: The same parse rule as ``kirana.functions.parse_price``, in DuckDB SQL.
PARSED_SQL = ("CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
              "THEN TRY_CAST({t} AS DOUBLE) END")


def _parsed_sql(col: str) -> str:
    return PARSED_SQL.format(t=PRICE_TEXT_SQL.format(c=col))


def _catalog(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "catalog_listings")


#: Exact median (mean of the middle two for an even count) of non-NaN values, in DuckDB.
def _median_sql(col: str) -> str:
    return f"(SELECT MEDIAN({col}) FROM catalog_listings WHERE NOT isnan({col}))"


def filled_sql(col: str) -> str:
    return f"COALESCE(CASE WHEN isnan({col}) THEN NULL ELSE {col} END, {_median_sql(col)})"


# ---------------------------------------------------------------- profiling

def catalog_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column profile of the raw catalog.

    Counts, distinct counts and null shares for every column come from a
    single aggregate; mean, sample deviation, extremes and exact quartiles
    for the numeric catalog columns from one grouped job; the duplicate
    count (rows equal to an earlier row in every column but ``line_no``)
    from one grouped count.  The small pieces are joined by column name.
    """
    df = _catalog(spark, data_dir)
    cols = profile_columns(df)
    desc = profile_describe(df, ["rating", "ratings_count", "discount"]).drop("count")
    # The duplicate count is one number, repeated on every column row; NaN
    # counts as NULL here too, so a NaN and a NULL in one column are equal.
    dups = duplicate_count(missing_as_null(df), [c for c in df.columns if c != "line_no"]).first()[0]
    out = (cols.join(desc, "column_name", "left")
           .withColumn("duplicate_rows", F.lit(dups).cast("bigint")))
    return out.select("position", "column_name", "data_type", "non_null", "null_count",
                      "null_percent", "distinct_count", "mean", "std", "min", "q25", "q50", "q75",
                      "max", "row_count", "column_count", "duplicate_rows").orderBy("position")


# ---------------------------------------------------------------- cleaning and export

CLEANED_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DoubleType() if f.name in ("ratings_count", "final_price")
                   else f.dataType, True) for f in CATALOG_LISTINGS.fields]
    + [T.StructField("quantity", T.LongType(), True),
       T.StructField("total_amount", T.DoubleType(), True),
       T.StructField("popularity_score", T.DoubleType(), True)])


def clean_catalog_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """CSV in, cleaned CSV out, read back.

    The catalog is written as a header CSV (quotes doubled), read back
    with its declared schema, cleaned (median fill, ``Unknown`` text fill,
    price parse, quantity, total and popularity) and written as a header
    CSV folder; the returned frame is that folder read back with the
    cleaned schema.  No row is dropped.
    """
    base = out_dir or fresh_dir(spark, "catalog_export")
    raw_path, clean_path = f"{base}/raw_csv", f"{base}/clean_csv"
    csv_sink(_catalog(spark, data_dir), raw_path)
    raw = csv_scan(spark, raw_path, CATALOG_LISTINGS)
    csv_sink(clean_catalog(raw), clean_path)
    return csv_scan(spark, clean_path, CLEANED_SCHEMA)


def _filled(spark, data_dir, cols) -> DataFrame:
    df = _catalog(spark, data_dir)
    return fill_median(df, cols, column_medians(df, cols))


def rounded_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and mean discount after median filling, rounded half-even to 2 places."""
    df = _filled(spark, data_dir, ["rating", "discount"])
    return _rounded_means(df, ["rating", "discount"], 2, ["avg_rating", "avg_discount"])


ROUNDED_MEANS_SQL = f"""
SELECT round_even(AVG({filled_sql('rating')}) * 100, 0) / 100 AS avg_rating,
       round_even(AVG({filled_sql('discount')}) * 100, 0) / 100 AS avg_discount
FROM catalog_listings
"""


def filter_greater(spark: SparkSession, data_dir: str, threshold: float = 4) -> DataFrame:
    """Listings rated strictly above ``threshold`` after median filling of ratings."""
    df = _filled(spark, data_dir, ["rating"])
    return df.where(F.col("rating") > F.lit(float(threshold))).select(
        "line_no", "title", "category", "rating")


FILTER_GREATER_SQL = f"""
SELECT * FROM (SELECT line_no, title, category, {filled_sql('rating')} AS rating FROM catalog_listings)
WHERE rating > 4
"""


def top_popular_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` listings with the highest rating x ratings count after median filling."""
    df = _filled(spark, data_dir, ["rating", "ratings_count"])
    df = df.withColumn("popularity_score", F.col("rating") * F.col("ratings_count"))
    top = ranked(df, [F.desc_nulls_last("popularity_score"), F.asc("line_no")], n)
    return top.select("rank", "line_no", "title", "rating", "ratings_count", "popularity_score")


TOP_POPULAR_PRODUCTS_SQL = f"""
WITH f AS (SELECT line_no, title, {filled_sql('rating')} AS rating,
                  CAST({filled_sql('ratings_count')} AS DOUBLE) AS ratings_count FROM catalog_listings)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rating * ratings_count DESC NULLS LAST, line_no) AS INTEGER) AS rank,
       line_no, title, rating, ratings_count, rating * ratings_count AS popularity_score
FROM f ORDER BY rank LIMIT 10
"""


def top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent categories, missing ones counted as ``Unknown``."""
    counts = (_catalog(spark, data_dir)
              .groupBy(F.coalesce(F.col("category"), F.lit("Unknown")).alias("category"))
              .agg(F.count(F.lit(1)).alias("count")))
    return ranked(counts, [F.desc("count"), F.asc("category")], n).select("rank", "category", "count")


TOP_CATEGORIES_SQL = """
WITH c AS (SELECT COALESCE(category, 'Unknown') AS category, COUNT(*) AS count
           FROM catalog_listings GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, category) AS INTEGER) AS rank, category, count
FROM c ORDER BY rank LIMIT 10
"""


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of listings equal in every column but ``line_no``, the earliest.

    A grouped ``min(line_no)`` (partial on every executor) instead of a
    window: repeated content collapses before the shuffle.
    """
    df = _catalog(spark, data_dir)
    rest = [c for c in df.columns if c != "line_no"]
    return df.groupBy(*rest).agg(F.min("line_no").alias("line_no")).select("line_no", *rest)


DROP_DUPLICATES_SQL = """
SELECT MIN(line_no) AS line_no, product_code, source, title, brand, category, rating, ratings_count,
       initial_price, final_price, discount, scraped_at
FROM catalog_listings
GROUP BY product_code, source, title, brand, category, rating, ratings_count, initial_price,
         final_price, discount, scraped_at
"""


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` listings in file order (smallest ``line_no``)."""
    return _catalog(spark, data_dir).orderBy("line_no").limit(n)


HEAD_ROWS_SQL = "SELECT * FROM catalog_listings ORDER BY line_no LIMIT 5"


def tail_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` listings in file order, returned in ascending ``line_no``."""
    return _catalog(spark, data_dir).orderBy(F.desc("line_no")).limit(n).orderBy("line_no")


TAIL_ROWS_SQL = """
SELECT * FROM (SELECT * FROM catalog_listings ORDER BY line_no DESC LIMIT 5) ORDER BY line_no
"""


# ---------------------------------------------------------------- listing reports

def catalog_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest scrape of each product code on each site (ties to the larger line)."""
    df = _catalog(spark, data_dir).where(F.col("product_code").isNotNull())
    row = F.struct("line_no", "final_price", "scraped_at")
    latest = df.groupBy("product_code", "source").agg(
        F.max_by(row, F.struct("scraped_at", "line_no")).alias("_r"))
    return latest.select("product_code", "source", "_r.line_no", "_r.final_price", "_r.scraped_at")


CATALOG_LATEST_LISTING_SQL = """
SELECT product_code, source, line_no, final_price, scraped_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_code, source
                               ORDER BY scraped_at DESC NULLS LAST, line_no DESC) AS rn
  FROM catalog_listings WHERE product_code IS NOT NULL) WHERE rn = 1
"""


def catalog_price_tiers_by_category(spark: SparkSession, data_dir: str, low: float = 1000,
                                    high: float = 3000) -> DataFrame:
    """Listings per (category, price tier) from parsed final prices."""
    df = _catalog(spark, data_dir)
    return df.groupBy(F.coalesce(F.col("category"), F.lit("Unknown")).alias("category"),
                      price_tier(parse_price(F.col("final_price")), low, high).alias("price_tier")
                      ).agg(F.count(F.lit(1)).alias("listings"))


CATALOG_PRICE_TIERS_BY_CATEGORY_SQL = f"""
WITH p AS (SELECT COALESCE(category, 'Unknown') AS category, {_parsed_sql('final_price')} AS price
           FROM catalog_listings)
SELECT category, CASE WHEN price < 1000 THEN 'Budget' WHEN price >= 1000 AND price <= 3000 THEN 'Mid-Range'
                      WHEN price > 3000 THEN 'Premium' END AS price_tier, COUNT(*) AS listings
FROM p GROUP BY 1, 2
"""


def catalog_discount_check(spark: SparkSession, data_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Listings whose stated discount is more than ``tolerance`` points off the price-implied one."""
    df = _catalog(spark, data_dir).select(
        "line_no", parse_price(F.col("initial_price")).alias("initial_value"),
        parse_price(F.col("final_price")).alias("final_value"), "discount")
    implied = 100.0 * (1.0 - F.try_divide(F.col("final_value"), F.col("initial_value")))
    df = df.withColumn("implied_discount", implied)
    return df.where(F.col("initial_value").isNotNull() & F.col("final_value").isNotNull()
                    & (F.col("initial_value") > 0) & nan_to_null(F.col("discount")).isNotNull()
                    & (F.abs(F.col("discount") - F.col("implied_discount")) > tolerance))


CATALOG_DISCOUNT_CHECK_SQL = f"""
WITH p AS (SELECT line_no, {_parsed_sql('initial_price')} AS initial_value,
                  {_parsed_sql('final_price')} AS final_value, discount FROM catalog_listings)
SELECT line_no, initial_value, final_value, discount,
       100 * (1 - final_value / initial_value) AS implied_discount
FROM p WHERE initial_value IS NOT NULL AND final_value IS NOT NULL AND initial_value > 0
  AND discount IS NOT NULL AND NOT isnan(discount)
  AND abs(discount - 100 * (1 - final_value / initial_value)) > 1
"""


def catalog_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product code: listings, distinct sites, lowest and highest parsed final price."""
    df = _catalog(spark, data_dir).where(F.col("product_code").isNotNull())
    price = parse_price(F.col("final_price"))
    return df.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("source").alias("sites"),
        F.min(price).alias("min_price"), F.max(price).alias("max_price"))


CATALOG_PRICE_SPREAD_SQL = f"""
SELECT product_code, COUNT(*) AS listings, COUNT(DISTINCT source) AS sites,
       MIN({_parsed_sql('final_price')}) AS min_price, MAX({_parsed_sql('final_price')}) AS max_price
FROM catalog_listings WHERE product_code IS NOT NULL GROUP BY product_code
"""


def _text_sql(col: str) -> str:
    return f"COALESCE({col}, 'Unknown')"


CLEAN_CATALOG_EXPORT_SQL = f"""
WITH f AS (
  SELECT line_no, {_text_sql('product_code')} AS product_code, {_text_sql('source')} AS source,
         {_text_sql('title')} AS title, {_text_sql('brand')} AS brand,
         {_text_sql('category')} AS category, {filled_sql('rating')} AS rating,
         CAST({filled_sql('ratings_count')} AS DOUBLE) AS ratings_count,
         {_text_sql('initial_price')} AS initial_price,
         {_parsed_sql(_text_sql('final_price'))} AS final_price,
         {filled_sql('discount')} AS discount, scraped_at
  FROM catalog_listings)
SELECT *, CAST(1 AS BIGINT) AS quantity, final_price * 1 AS total_amount,
       rating * ratings_count AS popularity_score
FROM f
"""


def _profile_sql() -> str:
    """The profile report in plain SQL, one SELECT per catalog column."""
    numeric = {"rating", "ratings_count", "discount"}
    fields = CATALOG_LISTINGS.fields

    def clean(f):
        return (f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END"
                if isinstance(f.dataType, T.DoubleType) else f.name)

    content = ", ".join(clean(f) for f in fields if f.name != "line_no")
    dups = (f"(SELECT COUNT(*) FROM catalog_listings) - "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT {content} FROM catalog_listings))")
    parts = []
    for i, f in enumerate(fields, start=1):
        c = clean(f)
        if f.name in numeric:
            stats = (f"AVG({c}), STDDEV_SAMP({c}), CAST(MIN({c}) AS DOUBLE), "
                     f"quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), quantile_cont({c}, 0.75), "
                     f"CAST(MAX({c}) AS DOUBLE)")
        else:
            stats = ", ".join(["CAST(NULL AS DOUBLE)"] * 7)
        parts.append(
            f"SELECT CAST({i} AS INTEGER), '{f.name}', '{f.dataType.simpleString()}', COUNT({c}), "
            f"COUNT(*) - COUNT({c}), 100.0 * (COUNT(*) - COUNT({c})) / COUNT(*), COUNT(DISTINCT {c}), "
            f"{stats}, COUNT(*), CAST({len(fields)} AS INTEGER), {dups} FROM catalog_listings")
    names = ("position, column_name, data_type, non_null, null_count, null_percent, distinct_count, "
             "mean, std, min, q25, q50, q75, max, row_count, column_count, duplicate_rows")
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) AS t({names})"


CATALOG_PROFILE_REPORT_SQL = _profile_sql()


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of parsed final price between consecutive scrapes of a listing.

    A listing is a product code on one site.  Its priced scrapes (rows with
    a code, a scrape time and a final price that parses) are ordered by
    scrape time, then file position; every scrape whose price differs from
    the scrape before it gives one row with both prices, the change and the
    change as a percentage of the old price (NULL when the old price is 0).
    Repeated rows and unchanged prices give nothing.  A listing may hold a
    large share of the catalog, so the previous scrape is found with the
    range-sorted, position-joined lookup instead of a window per listing.
    """
    df = (_catalog(spark, data_dir)
          .select("product_code", "source", "scraped_at", "line_no",
                  parse_price(F.col("final_price")).alias("price"))
          .where(F.col("product_code").isNotNull() & F.col("scraped_at").isNotNull()
                 & F.col("price").isNotNull()))
    paired = previous_in_key(df, ["product_code", "source"],
                             [F.asc("scraped_at"), F.asc("line_no")], ["price", "scraped_at"])
    change = F.col("price") - F.col("previous_price")
    return (paired.where(F.col("previous_price").isNotNull()
                         & (F.col("price") != F.col("previous_price")))
            .select("product_code", "source", "previous_scraped_at", "scraped_at", "line_no",
                    "previous_price", "price", change.alias("change"),
                    F.when(F.col("previous_price") != 0,
                           change / F.col("previous_price") * 100).alias("change_pct")))


PRICE_CHANGE_HISTORY_SQL = f"""
WITH s AS (
  SELECT product_code, source, scraped_at, line_no, {_parsed_sql('final_price')} AS price
  FROM catalog_listings),
p AS (
  SELECT *, LAG(price) OVER w AS previous_price, LAG(scraped_at) OVER w AS previous_scraped_at
  FROM s WHERE product_code IS NOT NULL AND scraped_at IS NOT NULL AND price IS NOT NULL
  WINDOW w AS (PARTITION BY product_code, source ORDER BY scraped_at, line_no))
SELECT product_code, source, previous_scraped_at, scraped_at, line_no, previous_price, price,
       price - previous_price AS change,
       CASE WHEN previous_price <> 0 THEN (price - previous_price) / previous_price * 100 END AS change_pct
FROM p WHERE previous_price IS NOT NULL AND price <> previous_price
"""


def cheapest_site_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product code, the site whose latest scraped final price is lowest.

    Each site's latest listing of a code (by scrape time, then file
    position, as in ``catalog_latest_listing``) gives its current price;
    sites whose latest price does not parse, and listings without a code or
    site, are left out.  Reports the number of priced sites, the cheapest
    site (ties to the first site name) with its price, and the next
    cheapest price with the gap.  The latest listing is a partial
    ``max_by`` aggregate, so the ranking window sees one row per site of a
    code however many times it was scraped.
    """
    df = _catalog(spark, data_dir).where(F.col("product_code").isNotNull()
                                         & F.col("source").isNotNull())
    latest = df.groupBy("product_code", "source").agg(
        F.max_by("final_price", F.struct("scraped_at", "line_no")).alias("_text"))
    priced = (latest.select("product_code", "source", parse_price(F.col("_text")).alias("price"))
              .where(F.col("price").isNotNull()))
    w = Window.partitionBy("product_code").orderBy("price", "source")
    ranked_sites = (priced.withColumn("_k", F.row_number().over(w))
                    .withColumn("_next", F.lead("price").over(w))
                    .withColumn("sites_priced", F.count(F.lit(1)).over(Window.partitionBy("product_code"))))
    return (ranked_sites.where(F.col("_k") == 1)
            .select("product_code", "sites_priced", F.col("source").alias("cheapest_site"),
                    F.col("price").alias("cheapest_price"), F.col("_next").alias("next_price"),
                    (F.col("_next") - F.col("price")).alias("gap")))


CHEAPEST_SITE_BY_CODE_SQL = f"""
WITH l AS (SELECT product_code, source, final_price,
                  ROW_NUMBER() OVER (PARTITION BY product_code, source
                                     ORDER BY scraped_at DESC NULLS LAST, line_no DESC) AS rn
           FROM catalog_listings WHERE product_code IS NOT NULL AND source IS NOT NULL),
p AS (SELECT product_code, source, {_parsed_sql('final_price')} AS price FROM l WHERE rn = 1),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_code ORDER BY price, source) AS k,
             COUNT(*) OVER (PARTITION BY product_code) AS n FROM p WHERE price IS NOT NULL)
SELECT a.product_code, a.n AS sites_priced, a.source AS cheapest_site, a.price AS cheapest_price,
       b.price AS next_price, b.price - a.price AS gap
FROM r a LEFT JOIN r b ON a.product_code = b.product_code AND b.k = 2 WHERE a.k = 1
"""
