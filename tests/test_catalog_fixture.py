"""Catalog cleaning on a hand-made eight-row catalog with worked-out results.

The rows are made up for the test.  Row 0 carries quotes inside its price
text; rows 5 and 6 are exact repeats; rows 2 and 1 become repeats once
their gaps are filled.
"""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators import cleaning, profiling
from kirana.operators.aggregates import rounded_means
from kirana.operators.quantiles import exact_medians_of_columns

SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("rating", T.DoubleType()),
    T.StructField("ratings_count", T.LongType()), T.StructField("discount", T.DoubleType()),
    T.StructField("final_price", T.StringType())])

ROWS = [
    (0, "Lamp", "home", 4.5, 10, 20.0, '"₹1,299.00"'),
    (1, "Mug", "home", 4.0, 5, None, "₹250"),
    (2, "Mug", "home", None, 5, 30.0, "₹250"),
    (3, None, "toys", 3.0, None, 10.0, None),
    (4, "Kite", None, 5.0, 9, 50.0, "on request"),
    (5, "Ball", "toys", 2.0, 20, 30.0, "₹1,00,000"),
    (6, "Ball", "toys", 2.0, 20, 30.0, "₹1,00,000"),
    (7, "Pen", "office", 4.0, None, 40.0, "12d"),
]
DATA = ["title", "category", "rating", "ratings_count", "discount", "final_price"]


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_null_counts(catalog):
    got = {r["column_name"]: r["null_count"] for r in profiling.null_counts(catalog).collect()}
    assert got == {"row_id": 0, "title": 1, "category": 1, "rating": 1, "ratings_count": 2,
                   "discount": 1, "final_price": 1}


def test_exact_medians(catalog):
    got = {r["column_name"]: r["median"]
           for r in exact_medians_of_columns(catalog, ["rating", "ratings_count", "discount"]).collect()}
    assert got == {"rating": 4.0, "ratings_count": 9.5, "discount": 30.0}


def test_duplicates_before_and_after_filling(catalog):
    before = profiling.duplicate_count(catalog, DATA).first()[0]
    filled = cleaning.fill_unknown(cleaning.fill_median(catalog, ["rating", "ratings_count", "discount"]))
    after = profiling.duplicate_count(filled, DATA).first()[0]
    assert (before, after) == (1, 2)


def test_clean_catalog_rows(catalog):
    out = {r["row_id"]: r for r in cleaning.clean_catalog(catalog).collect()}
    prices = [out[i]["final_price"] for i in range(8)]
    assert prices == [1299.0, 250.0, 250.0, None, None, 100000.0, 100000.0, None]
    assert [out[i]["total_amount"] for i in range(8)] == prices
    assert [out[i]["popularity_score"] for i in range(8)] == [45, 20, 20, 28.5, 45, 40, 40, 38]
    assert out[3]["title"] == "Unknown" and out[4]["category"] == "Unknown"
    assert isinstance(out[0]["ratings_count"], float)
    assert all(out[i]["quantity"] == 1 for i in range(8))


def test_rounded_means_after_filling(catalog):
    filled = cleaning.fill_median(catalog, ["rating", "discount"])
    row = rounded_means(filled, ["rating", "discount"]).first()
    assert (row[0], row[1]) == (3.56, 30.0)


def test_category_counts_after_filling(catalog):
    filled = cleaning.fill_unknown(catalog)
    got = {r["category"]: r["count"] for r in filled.groupBy("category").count().collect()}
    assert got == {"home": 3, "toys": 3, "Unknown": 1, "office": 1}


def test_rows_by_popularity(catalog):
    out = cleaning.clean_catalog(catalog).orderBy(F.desc("popularity_score"), "row_id")
    assert [r["row_id"] for r in out.collect()] == [0, 4, 5, 6, 7, 3, 1, 2]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,), (None,)], "v double")
    filled = cleaning.fill_median(df, ["v"]).collect()
    assert [r[0] for r in filled] == [1.0, 2.0, 3.0, 2.0]


def test_all_missing_column_stays_null(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    out = cleaning.fill_median(df, ["a", "b"]).collect()
    assert [r["a"] for r in out] == [None, None]


def test_empty_and_single_row(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cleaning.clean_catalog(empty).count() == 0
    one = spark.createDataFrame([ROWS[0]], SCHEMA)
    assert cleaning.clean_catalog(one).first()["final_price"] == 1299.0


def test_odd_column_names(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, None), (3.0, "c")], "`unit price` double, `x.y` string")
    out = cleaning.fill_unknown(cleaning.fill_median(df)).collect()
    assert [tuple(r) for r in out] == [(1.0, "a"), (2.0, "Unknown"), (3.0, "c")]
    assert not math.isnan(out[1][0])


def test_price_parsing_rules(spark):
    texts = ["₹1,299.00", '"₹1,299.00"', "₹1,00,000", "1299", " ₹ 499 ", "Rs. 2,499", "on request",
             "N/A", "12d", "1.2.3", "", None, "-5", "1e3", "0x1p3", "nan"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    from kirana.functions import parse_price
    got = [r[0] for r in df.select(parse_price(F.col("p"))).collect()]
    assert got == [1299.0, 1299.0, 100000.0, 1299.0, 499.0, None, None, None, None, None, None, None,
                   -5.0, 1000.0, None, None]
