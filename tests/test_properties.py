"""Properties: idempotent filling and loading, duplicate arithmetic, join symmetry,
and results that do not depend on the number of partitions."""

import pytest
from pyspark.sql import functions as F

from kirana.checking import compare, spark_rows
from kirana.operators import cleaning, profiling
from kirana.operators.joins import join_left, join_right
from kirana.plans import insights, orders
from kirana.sources.tables import read_table


def test_filling_is_idempotent(spark, odd_dir):
    df = read_table(spark, odd_dir, "catalog_listings")
    cols = ["rating", "ratings_count", "discount"]
    once = cleaning.fill_unknown(cleaning.fill_median(df, cols))
    twice = cleaning.fill_unknown(cleaning.fill_median(once, cols))
    assert compare(*spark_rows(once), *spark_rows(twice)) == []


def test_rows_are_distinct_rows_plus_duplicates(spark, odd_dir):
    df = read_table(spark, odd_dir, "purchase_lines")
    dups = profiling.duplicate_count(df).first()[0]
    assert df.count() == df.distinct().count() + dups


def test_right_join_is_the_swapped_left_join(spark, odd_dir):
    c = read_table(spark, odd_dir, "shoppers")
    o = read_table(spark, odd_dir, "purchases")
    right = join_right(c, o).select("order_id", "customer_name")
    c2, o2 = c.alias("c"), o.alias("o")
    swapped = o2.join(c2, F.col("o.customer_id") == F.col("c.customer_id"), "left").select(
        "o.order_id", "c.customer_name")
    assert compare(*spark_rows(right), *spark_rows(swapped)) == []
    left = join_left(c, o)
    assert left.count() >= c.count()


@pytest.mark.parametrize("job", [orders.revenue_by_status, orders.median_price_by_category,
                                 insights.daily_orders_running_total, insights.customer_order_gaps,
                                 orders.sort_descending])
def test_results_do_not_depend_on_partitions(spark, odd_dir, job):
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(spark_rows(job(spark, odd_dir)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    # Money sums are decimal, so they are equal to the cent, not just close.
    assert compare(*results[0], *results[1], rel=0, abs_tol=0) == []
