"""Catalog files of several sites, product records and market positions on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from kirana.functions import parse_price
from kirana.operators.quantiles import running_counts
from kirana.plans import market
from kirana.sources.csv import csv_scan_by_name, csv_sink
from kirana.sources.tables import CATALOG_LISTINGS, PRODUCTS

AT = dt.datetime(2026, 5, 1, 12, 30, 15, 123456, dt.timezone.utc)


def _listing(line_no, code="A1", source="north", title="Lamp", brand="Lumo", category="Home", rating=4.0, votes=10,
             price="₹100", at=AT):
    return line_no, code, source, title, brand, category, rating, votes, "₹200", price, 5.0, at


def _save(spark, scratch, listings, products=()):
    spark.createDataFrame(listings, CATALOG_LISTINGS).write.parquet(f"{scratch}/catalog_listings.parquet")
    spark.createDataFrame(list(products), PRODUCTS).write.parquet(f"{scratch}/products.parquet")


def test_files_with_other_column_orders_and_line_breaks(spark, scratch):
    rows = [_listing(1, title='two\nlines, "quoted"\n\n'), _listing(2, title="", brand=None), _listing(3, title=" pad \\ "),
            _listing(4, rating=float("nan"), title="title"), _listing(4, rating=float("nan"), title="title"), _listing(5, code=None)]
    df = spark.createDataFrame(rows, CATALOG_LISTINGS)
    csv_sink(df.where("line_no < 3"), f"{scratch}/in/first site")
    csv_sink(df.where("line_no >= 3").select(*reversed(df.columns)).repartition(3), f"{scratch}/in/b%20/nested")
    got = market.combine_site_catalogs(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(map(str, got.collect())) == sorted(map(str, df.collect()))
    assert spark.read.parquet(f"{scratch}/out").count() == len(rows)


def test_missing_and_unknown_columns_of_a_file(spark, scratch):
    csv_sink(spark.createDataFrame([("x", 7)], "colour string, line_no long"), f"{scratch}/in")
    got = csv_scan_by_name(spark, f"{scratch}/in", CATALOG_LISTINGS).first()
    assert got.line_no == 7 and got.title is None and len(got) == len(CATALOG_LISTINGS)


def test_product_record_is_filled_from_all_sites(spark, scratch):
    later = AT + dt.timedelta(days=1)
    _save(spark, scratch, [
        _listing(1, title="Lamp"), _listing(2, title="Lamp"), _listing(3, source="south", title="lamp", brand=None, votes=30, rating=2.0),
        _listing(4, source="south", title="lamp", brand="Zed", price="on request", at=later),
        _listing(5, source=None, title=None, brand="Abe", price="₹1,50\n", at=later, rating=float("nan")),
        _listing(6, source=None, title=None, brand=None, price=' "₹120" ', rating=None), _listing(7, code=None),
        _listing(8, code="B", votes=0, price=None)])
    got = {r.product_code: tuple(r)[1:] for r in market.build_products_from_catalog(spark, scratch).collect()}
    # Lines 1 and 2 are one listing; "lamp" is the more frequent title, and all brands occur once.
    assert got == {"A1": ("lamp", "Abe", "Home", 120.0, (4 * 10 + 2 * 30 + 4 * 10) / 50, 5, 2),
                   "B": ("Lamp", "Lumo", "Home", None, None, 1, 1)}


def test_positions_with_ties_and_categories_without_a_market(spark, scratch):
    prices = [10, 20, 20, 30, 40]
    _save(spark, scratch, [_listing(i, code=str(i), category=" HOME" if i % 2 else "home\t", price=str(p)) for i, p in enumerate(prices)],
          [(1, "a", "Home ", 20.0, 1), (2, "b", "home", 5.0, 1), (3, "c", "home", 99.0, 1), (4, "d", "Toys", 9.0, 1),
           (5, "e", None, 9.0, 1), (6, "f", "home", None, 1), (7, "g", "home", float("nan"), 1), (8, "h", "home", 20.0, 1)])
    got = {r.product_id: tuple(r)[3:] for r in market.price_position_in_market(spark, scratch).collect()}
    assert got == {1: (5, 1, 2, 20.0), 8: (5, 1, 2, 20.0), 2: (5, 0, 5, 20.0), 3: (5, 5, 0, 20.0), 4: (0, 0, 0, None)}


def test_running_counts_of_one_large_group(spark):
    values = spark.range(5000).select(F.lit("g").alias("g"), (F.col("id") % 701).cast("double").alias("v"))
    counted = values.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    got = {r.v: (r._below, r.w, r._n) for r in running_counts(counted, "v", ["g"], "w", partitions=16).collect()}
    sizes = [len(range(v, 5000, 701)) for v in range(701)]
    assert got == {float(v): (sum(sizes[:v]), sizes[v], 5000) for v in range(701)}


def test_text_with_a_last_line_break_is_no_price(spark):
    texts = ["12", "12\n", "12\n\n", "\n12", "1e2\n", " 12 "]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "p string").select(parse_price("p")).collect()]
    assert got == [12.0, None, None, None, None, 12.0]
