"""Physical plan checks: pushdown, pruning, shuffle-free bucket joins, no Python UDFs."""

import pytest
from pyspark.sql import functions as F

from kirana.plans import catalog, changes, insights, orders
from kirana.sources.layouts import read_partitioned, write_bucketed, write_date_sorted, write_partitioned
from kirana.sources.tables import SCHEMAS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_parquet_scan(spark, small_dir):
    plan = _plan(orders.filter_category_price(spark, small_dir))
    assert "PushedFilters: [IsNotNull(category), IsNotNull(price), EqualTo(category,Electronics)" in plan
    plan = _plan(orders.filter_year_range(spark, small_dir))
    assert "GreaterThanOrEqual(join_date" in plan and "LessThan(join_date" in plan


def test_projection_is_pruned(spark, small_dir):
    plan = _plan(orders.project_columns(spark, small_dir))
    assert "ReadSchema: struct<customer_name:string,city:string>" in plan


def test_partitioned_layout_prunes_on_city(spark, small_dir):
    df = changes.layout_partitioned(spark, small_dir)
    city = df.where(F.col("city").isNotNull()).first()["city"]
    plan = _plan(df.where(F.col("city") == city))
    assert "PartitionFilters: [isnotnull(city" in plan


def test_bucketed_join_needs_no_shuffle(spark, small_dir):
    purchases = changes.layout_bucketed(spark, small_dir, names=("orders_bk", "customers_bk"))
    shoppers = spark.table("customers_bk")
    joined = purchases.join(shoppers, "customer_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_date_sorted_layout_files_do_not_overlap(spark, small_dir):
    df = changes.layout_date_sorted(spark, small_dir, files=4)
    ranges = (df.where(F.col("order_date").isNotNull())
              .groupBy(F.input_file_name().alias("f"))
              .agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
              .orderBy("lo").collect())
    assert len(ranges) > 1
    for a, b in zip(ranges, ranges[1:]):
        assert a["hi"] < b["lo"] or a["lo"] == a["hi"] == b["lo"] == b["hi"]
    plan = _plan(df.where(F.col("order_date") >= "2025-01-01"))
    assert "GreaterThanOrEqual(order_date" in plan


def test_busy_date_gets_files_of_its_own(spark, scratch):
    days = [f"2025-01-{d:02d}" for d in range(1, 21)] + ["2025-01-10"] * 300 + [None] * 3
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id long, day string").repartition(3)
    write_date_sorted(df, f"{scratch}/days", "day", 6, "id")
    back = spark.read.parquet(f"{scratch}/days")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    files = [{r.day for r in rows} for rows in _rows_by_file(back)]
    assert sum("2025-01-10" in days for days in files) > 1
    assert all(days == {"2025-01-10"} for days in files if "2025-01-10" in days)


def _rows_by_file(df):
    files = {}
    for r in df.withColumn("f", F.input_file_name()).collect():
        files.setdefault(r.f, []).append(r)
    return files.values()


def test_bucket_files_do_not_multiply_with_input_tasks(spark, scratch):
    df = spark.range(20_000).selectExpr("id", "id % 500 AS k").repartition(40)
    write_bucketed(df, "few_bucket_files", "k", 8, f"{scratch}/buckets")
    assert len(_rows_by_file(spark.table("few_bucket_files"))) <= 24


def test_empty_and_missing_partition_values_stay_apart(spark, scratch):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "a/b ="), (4, "")], "id long, city string")
    write_partitioned(df, f"{scratch}/cities", "city")
    assert sorted(map(repr, read_partitioned(spark, f"{scratch}/cities", df.schema, "city").collect())) == sorted(
        map(repr, df.collect()))


@pytest.mark.parametrize("job", [orders.revenue_by_category_from_lines, insights.customer_order_gaps,
                                 orders.order_total_reconciliation, orders.median_price_by_category,
                                 insights.basket_size_distribution, insights.category_revenue_trend,
                                 insights.city_state_conflicts, insights.repeat_interval_by_category,
                                 changes.shopper_change_audit, changes.order_status_transitions,
                                 catalog.price_change_history, catalog.cheapest_site_by_code,
                                 insights.late_order_arrivals, insights.co_purchase_lift,
                                 insights.lapsed_customers, insights.stock_cover_days,
                                 insights.weekday_order_pattern, insights.category_share_by_state,
                                 insights.first_order_category_retention,
                                 changes.order_change_audit, changes.submission_outcome_summary])
def test_no_python_in_the_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_declared_schemas_are_used(spark, small_dir):
    assert orders.table_scan(spark, small_dir).schema == SCHEMAS["shoppers"]


def test_outer_joins_keep_the_hot_side_splittable(spark, small_dir):
    # The orders side carries the hot customer; it must never sit on the
    # non-preserved side of an outer join, where skew splitting cannot apply.
    assert "LeftOuter" not in _plan(orders.join_left(spark, small_dir))
    assert "LeftOuter" not in _plan(orders.join_left_all_columns(spark, small_dir))
    assert "FullOuter" not in _plan(orders.join_full_outer(spark, small_dir))


def test_predecessor_lookups_use_no_window_per_key(spark, small_dir):
    # A window partitioned by listing or order would put a key holding a
    # large share of the rows into one task; the lookup joins on position.
    assert "windowspecdefinition(product_code" not in _plan(catalog.price_change_history(spark, small_dir))
    assert "windowspecdefinition(order_id" not in _plan(changes.order_status_transitions(spark, small_dir))
    # The running maximum in key order must not be one window over the whole table.
    assert "windowspecdefinition(order_id" not in _plan(insights.late_order_arrivals(spark, small_dir))


def test_line_reports_read_only_the_columns_they_use(spark, small_dir):
    plan = _plan(insights.basket_size_distribution(spark, small_dir))
    assert "ReadSchema: struct<product_id:bigint,price:double>" in plan
    assert "ReadSchema: struct<order_id:bigint>" in plan
    plan = _plan(insights.category_revenue_trend(spark, small_dir))
    assert "ReadSchema: struct<product_id:bigint,category:string,price:double>" in plan
    assert "EqualTo(status,Delivered)" in plan
