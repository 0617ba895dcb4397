"""A small garden and book shop, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kirana.functions import price_tier
from kirana.operators import aggregates as agg
from kirana.operators import changes as chg
from kirana.operators import quality as q
from kirana.operators.batches import apply_order_batches
from kirana.sources.tables import ORDER_BATCHES, BATCH_LINES, PRODUCTS, PURCHASE_LINES, PURCHASES, SHOPPERS

D = dt.date


@pytest.fixture()
def shop(spark):
    customers = spark.createDataFrame([
        (11, "Asha", "asha@shop.test", "Jaipur", D(2022, 11, 3), "Rajasthan"),
        (12, "Binu", "binu@shop.test", "Kochi", D(2023, 2, 17), "Kerala"),
        (13, "Chand", None, "Surat", None, "Gujarat"),
        (14, "Devi", "devi@shop.test", None, D(2023, 6, 1), None),
        (15, "Esha", "esha@shop.test", "Kochi", D(2024, 1, 30), "Kerala")], SHOPPERS)
    products = spark.createDataFrame([
        (21, "Trowel", "Garden", 349.5, 40), (22, "Hose", "Garden", 1250.0, 12), (23, "Atlas", "Books", 2999.0, 5),
        (24, "Novel", "Books", 275.25, 60), (25, "Lamp", None, 4100.0, 3)], PRODUCTS)
    orders = spark.createDataFrame([
        (31, 12, D(2025, 3, 4), "Delivered", 1599.5), (32, 11, D(2025, 3, 4), "Pending", 2699.1),
        (33, 14, D(2025, 5, 20), "Cancelled", 275.25), (34, 12, D(2025, 7, 9), "Delivered", 8200.0),
        (35, 13, D(2025, 8, 1), "Cancelled", 332.0)], PURCHASES)
    items = spark.createDataFrame([
        (41, 31, 21, 1, 0.0), (42, 31, 22, 1, 0.0), (43, 32, 23, 1, 10.0), (44, 33, 24, 1, None),
        (45, 34, 25, 2, 0.0), (46, 35, 21, 1, 5.0)], PURCHASE_LINES)
    return customers, products, orders, items


def test_revenue_by_status(shop):
    _, _, orders, _ = shop
    rows = [tuple(r) for r in agg.revenue_by_status(orders).collect()]
    assert rows == [("Delivered", 2, 9799.5), ("Pending", 1, 2699.1), ("Cancelled", 2, 607.25)]


def test_conditional_counts_and_tiers(shop):
    _, products, orders, _ = shop
    assert tuple(agg.conditional_counts(orders).first()) == (2, 3)
    tiers = [r[0] for r in products.orderBy("product_id").select(price_tier(F.col("price"))).collect()]
    assert tiers == ["Budget", "Mid-Range", "Mid-Range", "Budget", "Premium"]


def test_tier_edges(spark):
    df = spark.createDataFrame([(p,) for p in [0.0, -50.0, 999.99, 1000.0, 3000.0, 3000.01, None]], "p double")
    got = [r[0] for r in df.select(price_tier(F.col("p"))).collect()]
    assert got == ["Budget", "Budget", "Budget", "Mid-Range", "Mid-Range", "Premium", None]


def test_constraint_checks(spark, shop):
    customers, products, orders, _ = shop
    assert q.check_primary_key(customers, "customer_id").count() == 0
    bad_order = spark.createDataFrame([(51, 70, D(2025, 9, 2), "Pending", 5.0),
                                       (52, None, D(2025, 9, 2), "Pending", 5.0)], PURCHASES)
    orphans = q.check_foreign_key(orders.unionByName(bad_order), "customer_id", customers, "customer_id")
    assert [r["order_id"] for r in orphans.collect()] == [51]
    neg = spark.createDataFrame([(26, "Rake", "Garden", -1.0, 1), (27, "Spade", "Garden", None, 1)], PRODUCTS)
    assert [r["product_id"] for r in q.check_expression(neg, F.col("price") >= 0).collect()] == [26]
    dup = spark.createDataFrame([(16, "Farid", "binu@shop.test", None, None, None),
                                 (17, "Gita", None, None, None, None)], SHOPPERS)
    assert sorted(r["customer_id"] for r in q.check_unique(customers.unionByName(dup), ["email"]).collect()) == [12, 16]


def test_update_sees_old_row(spark):
    df = spark.createDataFrame([(1, 10.0, 20.0), (2, None, 5.0)], "id long, a double, b double")
    out = chg.update_where(df, F.col("a") > 1, {"a": F.col("b"), "b": F.col("a")}).collect()
    assert [tuple(r) for r in out] == [(1, 20.0, 10.0), (2, None, 5.0)]


def test_update_by_key_can_set_null(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0)], "id long, amount double")
    ch = spark.createDataFrame([(2, None)], "id long, amount double")
    assert [tuple(r) for r in chg.update_by_key(df, ch, "id").orderBy("id").collect()] == [(1, 10.0), (2, None)]


def test_insert_or_ignore(spark, shop):
    customers = shop[0]
    batch = spark.createDataFrame([
        (14, "Devi again", None, None, None, None), (18, "Hari", None, None, None, None),
        (18, "Harish", None, None, None, None), (None, "Nobody", None, None, None, None),
        (19, None, None, None, None, None)], SHOPPERS)
    add = chg.insert_or_ignore(customers, batch, "customer_id", ["customer_name"], ["customer_name"])
    assert [tuple(r)[:2] for r in add.collect()] == [(18, "Hari")]


def test_order_batch_commit_and_rejection(spark, shop):
    customers, products, orders, items = shop
    batches = spark.createDataFrame([
        (1, 61, 15, None, "Pending", 624.75, dt.datetime(2025, 9, 1)),
        (2, 62, 70, D(2025, 9, 2), "Pending", 10.0, dt.datetime(2025, 9, 2)),
        (3, 61, 12, D(2025, 9, 3), "Pending", 10.0, dt.datetime(2025, 9, 3))], ORDER_BATCHES)
    lines = spark.createDataFrame([
        (1, 71, 61, 21, 1, 0.0), (1, 72, 61, 24, 3, 0.0), (2, 73, 62, 21, 1, 0.0), (3, 74, 61, 22, 1, 0.0)], BATCH_LINES)
    outcome, new_o, new_l, new_p, rej = apply_order_batches(
        batches, lines, orders, items, customers, products, "2025-09-09")
    got = {r["batch_id"]: tuple(r)[1:] for r in outcome.collect()}
    assert got == {1: (True, 0, 1, 2), 2: (False, 1, 0, 0), 3: (False, 1, 0, 0)}
    assert orders.unionByName(new_o).count() == 6 and items.unionByName(new_l).count() == 8
    stock = {r["product_id"]: r["stock_qty"] for r in new_p.collect()}
    assert stock == {21: 39, 22: 12, 23: 5, 24: 57, 25: 3}
    assert [tuple(r)[:3] for r in new_o.collect()] == [(61, 15, D(2025, 9, 9))]
    assert {r["batch_id"] for r in rej.collect()} == {2, 3}


def test_insert_checked_is_all_or_nothing(spark, shop):
    customers, products, orders, _ = shop
    good = spark.createDataFrame([(36, 15, D(2025, 9, 2), "Pending", 10.0)], PURCHASES)
    table, bad = chg.insert_checked(orders, good, "order_id", parents=[("customer_id", customers, "customer_id")])
    assert table.count() == 6 and bad.count() == 0
    wrong = spark.createDataFrame([(37, 70, D(2025, 9, 2), "Pending", 10.0),
                                   (38, 11, D(2025, 9, 2), "Pending", 10.0)], PURCHASES)
    table, bad = chg.insert_checked(orders, wrong, "order_id", parents=[("customer_id", customers, "customer_id")])
    assert table.count() == 5
    assert [(r["order_id"], r["rule"]) for r in bad.collect()] == [(37, "foreign_key_customer_id")]
    neg = spark.createDataFrame([(26, "Rake", "Garden", -1.0, 1)], PRODUCTS)
    table, bad = chg.insert_checked(products, neg, "product_id", ["product_name"], [F.col("price") >= 0])
    assert table.count() == 5 and [r["rule"] for r in bad.collect()] == ["check_0"]
