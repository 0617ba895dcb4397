"""Order lines are dealt out to more tasks as they grow, and reports stay the same."""

import pytest

from kirana.checking import compare, duckdb_result, spark_rows
from kirana.operators import common
from kirana.operators.joins import distinct_lines_of_orders
from kirana.operators.pairs import distinct_items
from kirana.plans import insights, orders
from kirana.sources.tables import PURCHASE_LINES


def _largest_task(df):
    return max(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())


def test_a_task_gets_no_more_lines_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    rows = [(i, i // 2, i % 7, 1, None) for i in range(6000)]
    lines = spark.createDataFrame(rows + rows[:500] + [(9999, None, 1, 1, None)], PURCHASE_LINES)
    known = spark.range(2500).withColumnRenamed("id", "order_id")
    for how in ("inner", "left_semi"):
        got = distinct_lines_of_orders(lines, known, how)
        assert got.count() == 5000 and _largest_task(got) < 300
    baskets = distinct_items(lines, "order_id", "product_id")
    assert baskets.count() == 6000 and _largest_task(baskets) < 300


@pytest.mark.parametrize("job, sql", [
    (insights.basket_size_distribution, insights.BASKET_SIZE_DISTRIBUTION_SQL),
    (insights.category_revenue_trend, insights.CATEGORY_REVENUE_TREND_SQL),
    (insights.repeat_interval_by_category, insights.REPEAT_INTERVAL_BY_CATEGORY_SQL),
    (insights.co_purchase_pairs, insights.CO_PURCHASE_PAIRS_SQL),
    (orders.revenue_by_category_from_lines, orders.REVENUE_BY_CATEGORY_FROM_LINES_SQL)])
def test_reports_are_the_same_over_many_tasks(spark, small_dir, monkeypatch, job, sql):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 200)
    assert compare(*spark_rows(job(spark, small_dir)), *duckdb_result(sql, small_dir)) == []
