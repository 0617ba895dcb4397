"""Jobs that bring the scraped listings of several shop sites together and set them against own products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.columns import nan_to_null, normalized_key, parse_price
from kirana.operators.quantiles import exact_quantiles, running_counts
from kirana.plans.catalog import PARSED_SQL, PRICE_TEXT_SQL
from kirana.session import fresh_dir
from kirana.sources.csv import csv_scan_by_name
from kirana.sources.tables import CATALOG_LISTINGS, read_table


def combine_site_catalogs(spark: SparkSession, site_dir: str, out_dir: str | None = None) -> DataFrame:
    """Combine the scraped CSV files of all shop sites under ``site_dir`` into one catalog table.

    The files may order their columns differently and hold line breaks in quoted values.  The table is
    written to ``out_dir`` (a new folder by default) and returned read back.
    """
    out_dir = out_dir or fresh_dir(spark, "combined_catalog")
    csv_scan_by_name(spark, site_dir, CATALOG_LISTINGS).write.parquet(out_dir)
    return spark.read.schema(CATALOG_LISTINGS).parquet(out_dir)


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Listings that differ in more than their line number, each with the last of its line numbers."""
    cols = [c for c in listings.columns if c != "line_no"]
    return listings.groupBy(*cols).agg(F.max("line_no").alias("line_no"))


def _most_frequent(listings: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key the most frequent value of each column, the smallest of several; missing ones do not count."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in cols])).alias("held")
    counts = (listings.select(key, values).select(key, "held.*").where("value IS NOT NULL")
              .groupBy(key, "name", "value").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy(key).agg(*[
        F.min(F.when(F.col("name") == c, F.struct(-F.col("n"), "value")))["value"].alias(c) for c in cols])


def build_products_from_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One product record per product code, from all its listings on all sites.

    Title, brand and category are the most frequent ones, the price is the newest readable one, and the
    rating is the mean over listings, weighted by their number of ratings.  Repeated listings count once
    and listings without a code are left out.  The records are written to ``out_dir`` (a new folder by
    default) and returned read back.
    """
    out_dir = out_dir or fresh_dir(spark, "catalog_products")
    listings = distinct_listings(read_table(spark, data_dir, "catalog_listings").where("product_code IS NOT NULL"))
    price, rating = parse_price("final_price"), nan_to_null("rating")
    weight = F.when(rating.isNotNull(), F.col("ratings_count"))
    numbers = listings.groupBy("product_code").agg(
        F.max_by(price, F.when(price.isNotNull(), F.struct("scraped_at", "line_no"))).alias("price"),
        F.try_divide(F.sum(rating * weight), F.sum(weight)).alias("rating"),
        F.count(F.lit(1)).alias("listings"), F.count_distinct("source").alias("sites"))
    products = numbers.join(_most_frequent(listings, "product_code", ["title", "brand", "category"]), "product_code", "left").select(
        "product_code", "title", "brand", "category", "price", "rating", "listings", "sites")
    products.write.parquet(out_dir)
    return spark.read.schema(products.schema).parquet(out_dir)


_PRICE_SQL = PARSED_SQL.format(t=PRICE_TEXT_SQL.format(c="final_price"))
_LISTINGS_SQL = f"""listed AS (SELECT *, {_PRICE_SQL} AS price FROM (
    SELECT * EXCLUDE line_no, max(line_no) AS line_no FROM catalog_listings GROUP BY ALL))"""


def _mode_sql(col: str) -> str:
    return f"""(SELECT {col} FROM listed l WHERE l.product_code = k.product_code AND {col} IS NOT NULL
                GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1) AS {col}"""


BUILD_PRODUCTS_FROM_CATALOG_SQL = f"""
WITH {_LISTINGS_SQL},
k AS (SELECT product_code, arg_max(price, (coalesce(scraped_at, TIMESTAMP '0001-01-01'), line_no)) FILTER (WHERE price IS NOT NULL) AS price,
             sum(rating * ratings_count) FILTER (WHERE NOT isnan(rating)) AS points,
             sum(ratings_count) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS votes,
             count(*) AS listings, count(DISTINCT source) AS sites
      FROM listed WHERE product_code IS NOT NULL GROUP BY product_code)
SELECT product_code, {_mode_sql('title')}, {_mode_sql('brand')}, {_mode_sql('category')}, price,
       CASE WHEN votes <> 0 THEN points / votes END AS rating, listings, sites
FROM k
"""


def price_position_in_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many scraped listings of its category are cheaper and dearer than each own product.

    Categories match whatever their case and surrounding blanks.  Own prices are merged into the sorted
    market prices, and running counts tell where each one stands, so no product is compared with the
    listings one by one and a large category is spread over many tasks.
    """
    listings = distinct_listings(read_table(spark, data_dir, "catalog_listings"))
    market = listings.select(normalized_key("category").alias("category_key"), parse_price("final_price").alias("price")).where(
        "category_key IS NOT NULL AND price IS NOT NULL")
    own = read_table(spark, data_dir, "products").where("price IS NOT NULL AND NOT isnan(price)").select(
        "product_id", normalized_key("category").alias("category_key"), "price").where("category_key IS NOT NULL")
    counted = (market.withColumn("listed", F.lit(1)).unionByName(own.select("category_key", "price", F.lit(0).alias("listed")))
               .groupBy("category_key", "price").agg(F.sum("listed").alias("equal")))
    placed = running_counts(counted, "price", ["category_key"], "equal")
    medians = exact_quantiles(market, "price", ["category_key"], [0.5], ["market_median"]).drop("n")
    return own.join(placed, ["category_key", "price"]).join(medians, "category_key", "left").select(
        "product_id", "category_key", "price", F.col("_n").alias("market_listings"), F.col("_below").alias("cheaper"),
        (F.col("_n") - F.col("_below") - F.col("equal")).alias("dearer"), "market_median")


_KEY_SQL = r"lower(regexp_replace(category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS category_key"
PRICE_POSITION_IN_MARKET_SQL = f"""
WITH {_LISTINGS_SQL},
market AS (SELECT {_KEY_SQL}, price FROM listed WHERE price IS NOT NULL),
own AS (SELECT product_id, {_KEY_SQL}, price FROM products
        WHERE category IS NOT NULL AND price IS NOT NULL AND NOT isnan(price))
SELECT product_id, o.category_key, o.price, count(m.price) AS market_listings,
       count(*) FILTER (WHERE m.price < o.price) AS cheaper, count(*) FILTER (WHERE m.price > o.price) AS dearer,
       median(m.price) AS market_median
FROM own o LEFT JOIN market m ON m.category_key = o.category_key GROUP BY ALL
"""
