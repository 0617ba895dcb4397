"""Approximate reports within their stated bounds; models meet their acceptance bar."""

import numpy as np
import pandas as pd
import pytest

from kirana.operators.sketches import heavy_hitters
from kirana.plans import models, sketches


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_buyers_within_bound(spark, mid_dir):
    got = sketches.approx_distinct_buyers_by_product(spark, mid_dir).toPandas().set_index("product_id")
    lines = pd.read_parquet(f"{mid_dir}/purchase_lines.parquet").dropna(subset=["product_id"])
    orders = pd.read_parquet(f"{mid_dir}/purchases.parquet")[["order_id", "customer_id"]]
    exact = lines.merge(orders, on="order_id").groupby("product_id").customer_id.nunique()
    assert set(got.index) == set(exact.index)
    err = (got.approx_buyers - exact.reindex(got.index)).abs()
    allowed = np.where(exact.reindex(got.index) < 40, 2, 0.05 * exact.reindex(got.index))
    assert (err <= allowed).all()


def test_price_quantiles_within_rank_bound(spark, mid_dir):
    got = sketches.approx_price_quantiles_by_category(spark, mid_dir).toPandas()
    products = pd.read_parquet(f"{mid_dir}/products.parquet")
    for _, r in got.iterrows():
        mask = products.category.isna() if r.category is None else products.category == r.category
        prices = products[mask].price.dropna().values
        n = len(prices)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in prices
            assert abs((prices <= v).sum() - p * n) <= 0.01 * n + 1


def test_top_products_bounds(spark, mid_dir):
    got = sketches.approx_top_products(spark, mid_dir).toPandas().set_index("product_id")
    counts = pd.read_parquet(f"{mid_dir}/purchase_lines.parquet").product_id.dropna().value_counts()
    n = counts.sum()
    assert set(counts[counts >= 0.01 * n].index) <= set(got.index)
    assert all(counts[p] >= 0.005 * n for p in got.index)
    assert ((got.approx_lines - counts.reindex(got.index)).abs() <= 0.001 * n).all()


def test_heavy_hitters_against_brute_force(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([np.full(3000, 7), rng.integers(0, 5000, 20000), np.full(800, 11)])
    rng.shuffle(values)
    df = spark.createDataFrame(pd.DataFrame({"v": values.astype("int64")})).repartition(5)
    got = heavy_hitters(df, "v", 0.02, 1000).toPandas().set_index("item")
    exact = pd.Series(values).value_counts()
    n = len(values)
    assert got.total.iloc[0] == n
    assert (abs(got.estimate - exact.reindex(got.index)) <= 3.5 * n / 1000).all()
    assert set(exact[exact >= 0.02 * n].index) == {7, 11} == set(got.index)


def test_cancellation_model_heldout_auc(spark, mid_dir):
    scores = models.cancellation_model(spark, mid_dir).toPandas()
    assert scores.p_cancel.between(0, 1).all()
    orders = pd.read_parquet(f"{mid_dir}/purchases.parquet").set_index("order_id")
    held = scores.join(orders, on="order_id")
    held = held[held.status.isin(["Cancelled", "Delivered"])]
    y = (held.status == "Cancelled").values
    r = held.p_cancel.rank().values
    n1, n0 = y.sum(), len(y) - y.sum()
    auc = (r[y].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.58
    expected = orders[(orders.status == "Pending")
                      | (orders.status.isin(["Cancelled", "Delivered"]) & (orders.index % 5 == 0))]
    assert sorted(scores.order_id) == sorted(expected.index)
    again = models.cancellation_model(spark, mid_dir).toPandas()
    assert np.allclose(scores.sort_values("order_id").p_cancel, again.sort_values("order_id").p_cancel)


def test_segments_cover_buying_customers(spark, small_dir):
    seg = models.customer_segments(spark, small_dir).toPandas()
    orders = pd.read_parquet(f"{small_dir}/purchases.parquet").dropna(subset=["order_date"])
    shoppers = pd.read_parquet(f"{small_dir}/shoppers.parquet")
    buyers = set(orders.customer_id.dropna()) & set(shoppers.customer_id)
    assert set(seg.customer_id) == buyers
    assert set(seg.segment) <= {0, 1, 2, 3}
