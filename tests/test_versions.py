"""Laws of the jobs that write corrected, reduced or masked versions of the shop tables."""

import datetime as dt
import glob

import pandas as pd
import pytest

from kirana.functions.columns import normalized_key
from kirana.plans import privacy, repair, restatement, stock
from kirana.sources.tables import PRODUCTS, SCHEMAS, SHOP_TABLES, read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_repairing_repaired_tables_changes_nothing(spark, odd_dir, scratch):
    repair.repair_shop_orders(spark, odd_dir, f"{scratch}/once")
    repair.repair_shop_orders(spark, f"{scratch}/once", f"{scratch}/twice")
    for name in SHOP_TABLES:
        once, twice = [read_table(spark, f"{scratch}/{run}", name) for run in ("once", "twice")]
        assert _rows(once) == _rows(twice)


@pytest.mark.parametrize("customer,product,aside", [(1, 1, 0), (1, 8, 2), (9, 1, 3)])
def test_rows_are_set_aside_in_one_pass(spark, scratch, customer, product, aside):
    shop, version = f"{scratch}/shop", f"{scratch}/version"
    day = dt.date(2025, 1, 1)
    tables = {"shoppers": [(1, "A", None, None, day, None)], "products": [(1, "Pen", "Toys", 2.0, 5)],
              "purchases": [(1, customer, day, "Pending", 1.0), (2, customer, day, None, 7.0)],
              "purchase_lines": [(1, 1, product, 3, None), (1, 1, product, 3, None), (2, 1, product, 1, 50.0), (3, 2, None, 1, 0.0)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{shop}/{name}.parquet")
    got = repair.repair_shop_orders(spark, shop, version)
    expected = {0: [(1, 7.0, 2), (2, 7.0, 1)], 2: [(1, 1.0, 0), (2, 7.0, 1)], 3: []}[aside]
    assert sorted(map(tuple, got.select("order_id", "total_amount", "lines").collect())) == expected
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()
    lines = read_table(spark, version, "purchase_lines")
    assert lines.count() == 3 - aside and lines.columns == SCHEMAS["purchase_lines"].fieldNames()
    reasons = {r.reason for r in spark.read.parquet(f"{version}/lines_set_aside-*").collect()}
    assert reasons == {0: set(), 2: {"unknown_product"}, 3: {"unknown_order"}}[aside]
    assert spark.read.parquet(f"{version}/orders_set_aside-*").count() == (2 if aside == 3 else 0)
    stored = [pd.read_parquet(f) for f in glob.glob(f"{version}/*lines*/**/*.parquet", recursive=True)]
    assert sum(map(len, stored)) == 3 + aside  # what is kept is written once


def test_spellings_follow_the_most_frequent_one(spark):
    rows = [(1, "Toys"), (2, " toys\n"), (3, "Toys "), (4, None), (5, " "), (6, "b"), (7, "B")]
    got = repair.uniform_spelling(spark.createDataFrame(rows, "id int, kind string"), "kind").collect()
    assert {r.id: r.kind for r in got} == {1: "Toys", 2: "Toys", 3: "Toys", 4: "Unknown", 5: "Unknown", 6: "B", 7: "B"}


def test_erased_customers_are_named_nowhere_and_no_order_is_lost(spark, odd_dir, scratch):
    version = f"{scratch}/version"
    gone = {r.customer_id for r in privacy.erase_inactive_customers(spark, odd_dir, version).collect()}
    assert gone
    for name in ("shoppers", "purchases", "shopper_updates", "order_batches"):
        assert not gone & {r[0] for r in read_table(spark, version, name).select("customer_id").collect()}
    before, after = [read_table(spark, d, "purchases").drop("customer_id") for d in (odd_dir, version)]
    assert _rows(before) == _rows(after)
    assert privacy.erase_inactive_customers(spark, version).collect() == []


def test_masked_extract_is_closed_and_hides_who_is_in_it(spark, odd_dir, scratch):
    got = privacy.make_masked_extract(spark, odd_dir, f"{scratch}/a", share=0.3, secret="one").toPandas()
    full = {name: read_table(spark, odd_dir, name).toPandas() for name in SHOP_TABLES}
    part = {name: read_table(spark, f"{scratch}/a", name).toPandas() for name in SHOP_TABLES}
    drawn = set(part["shoppers"].customer_id)
    assert abs(len(drawn) - 0.3 * len(full["shoppers"])) <= 2 * len(full["shoppers"]) ** 0.5
    orders = full["purchases"][full["purchases"].customer_id.isin(drawn)]
    lines = full["purchase_lines"][full["purchase_lines"].order_id.isin(orders.order_id)]
    assert len(part["purchases"]) == len(orders) == got.orders.sum()
    assert len(part["purchase_lines"]) == len(lines) == got.lines.sum()
    assert set(part["products"].product_id) == set(full["products"].product_id) & set(lines.product_id)
    known = set(full["shoppers"].customer_name) | set(full["shoppers"].email)
    assert not (set(got.customer_name.dropna()) | set(got.email.dropna())) & known
    real = read_table(spark, odd_dir, "shoppers").select("customer_id", normalized_key("email").alias("key")).toPandas()
    both = got.merge(real, on="customer_id")
    assert (both.email.isna() == both.key.isna()).all()
    pairs = both.dropna(subset=["key"])[["email", "key"]].drop_duplicates()
    assert pairs.email.is_unique and pairs.key.is_unique
    other = privacy.make_masked_extract(spark, odd_dir, f"{scratch}/b", share=0.3, secret="two").toPandas()
    assert set(other.customer_id) == drawn and not set(other.email.dropna()) & set(got.email.dropna())


def test_restated_summary_equals_a_new_one_and_stays(spark, odd_dir, scratch):
    from kirana.operators.changes import merge_latest

    assert restatement.restate_daily_sales(spark, odd_dir, scratch).count() > 0
    updated = merge_latest(read_table(spark, odd_dir, "purchases"), read_table(spark, odd_dir, "order_updates"),
                           "order_id", ["status", "total_amount"])
    kept, anew = [d.toPandas().sort_values("order_date", ignore_index=True) for d in (
        restatement.daily_sales_summary(spark, scratch).current(), restatement.daily_sales(updated))]
    pd.testing.assert_frame_equal(kept, anew)
    assert restatement.restate_daily_sales(spark, odd_dir, scratch).collect() == []


def test_month_ends_take_changes_only_once_they_were_logged(spark):
    day = dt.date
    orders = spark.createDataFrame([(1, day(2025, 1, 31), "New", 5.0), (2, None, "New", 1.0)],
                                   "order_id long, order_date date, status string, total_amount double")
    log = spark.createDataFrame([
        (1, 1, "Early", None, dt.datetime(2024, 12, 1)), (2, 1, "Sent", None, dt.datetime(2025, 2, 28, 23, 59)),
        (3, 1, None, 7.0, dt.datetime(2025, 3, 1)), (4, 9, "Sent", 1.0, dt.datetime(2025, 3, 1))],
        "update_id long, order_id long, status string, total_amount double, updated_at timestamp")
    got = restatement.month_end_states(orders, log).orderBy("month_end").collect()
    assert [tuple(r) for r in got] == [(1, day(2025, 1, 31), "Early", 5.0), (1, day(2025, 2, 28), "Sent", 5.0),
                                       (1, day(2025, 3, 31), "Sent", 7.0)]


@pytest.mark.parametrize("stocked, shares", [(7, [3, 4, 0]), (None, [0, 0, 0]), (-2, [0, 0, 0]), (99, [3, 5, 1])])
def test_stock_goes_to_the_first_orders(spark, stocked, shares):
    wanted = spark.createDataFrame([(30, 1, 1), (10, 1, 3), (20, 1, 5)], "order_id long, product_id long, wanted long")
    products = spark.createDataFrame([(1, "tea", None, 1.0, stocked)], PRODUCTS)
    got = stock.allocate(wanted, products).orderBy("order_id").collect()
    assert [r.allocated for r in got] == shares
    assert [r.order_complete for r in got] == [r.allocated == r.wanted for r in got]
