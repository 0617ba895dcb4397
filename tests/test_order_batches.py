"""Batch commit against a sequential replay, and restart behaviour."""

import pandas as pd
import pytest

from kirana.operators.batches import resolve_batches
from kirana.plans import changes, orders
from kirana.sources.tables import read_table


def _replay(data_dir):
    def rp(name):
        return pd.read_parquet(f"{data_dir}/{name}.parquet")

    p, li, s, pr = rp("purchases"), rp("purchase_lines"), rp("shoppers"), rp("products")
    b, bl = rp("order_batches"), rp("batch_lines")
    orders, items = set(p.order_id.dropna()), set(li.item_id.dropna())
    custs, prods = set(s.customer_id.dropna()), set(pr.product_id.dropna())
    out = {}
    for bid in sorted(set(b.batch_id) | set(bl.batch_id)):
        ob, lb = b[b.batch_id == bid], bl[bl.batch_id == bid]
        own = list(ob.order_id)
        bad = sum(1 for _, r in ob.iterrows()
                  if r.order_id in orders or own.count(r.order_id) > 1
                  or (pd.notna(r.customer_id) and r.customer_id not in custs))
        ids = list(lb.item_id)
        bad += sum(1 for _, r in lb.iterrows()
                   if r.item_id in items or ids.count(r.item_id) > 1 or r.order_id not in set(own)
                   or (pd.notna(r.product_id) and r.product_id not in prods))
        ok = bad == 0
        if ok:
            orders |= set(own)
            items |= set(ids)
        out[bid] = (ok, bad, len(ob) if ok else 0, len(lb) if ok else 0)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sequential_replay(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r["batch_id"]: tuple(r)[1:] for r in changes.commit_order_batches(spark, data_dir).collect()}
    assert got == _replay(data_dir)


def test_rerun_in_same_folder_applies_nothing_twice(spark, small_dir, scratch):
    run = f"{scratch}/batches"
    first = sorted(tuple(r) for r in changes.commit_order_batches(spark, small_dir, run_dir=run).collect())
    again = sorted(tuple(r) for r in changes.commit_order_batches(spark, small_dir, run_dir=run).collect())
    assert first == again


def test_committed_tables_grow_by_the_committed_rows(spark, small_dir, scratch):
    run = f"{scratch}/versions"
    outcome = changes.commit_order_batches(spark, small_dir, run_dir=run)
    added = outcome.agg({"orders_added": "sum", "lines_added": "sum"}).first()
    purchases = read_table(spark, run, "purchases")
    lines = read_table(spark, run, "purchase_lines")
    before_o = pd.read_parquet(f"{small_dir}/purchases.parquet")
    before_l = pd.read_parquet(f"{small_dir}/purchase_lines.parquet")
    assert purchases.count() == len(before_o) + added["sum(orders_added)"]
    assert lines.count() == len(before_l) + added["sum(lines_added)"]
    assert purchases.where("order_date IS NULL").count() == before_o.order_date.isna().sum()


def test_unfinished_manifest_does_not_count_as_committed(spark, small_dir, scratch):
    import os
    run = f"{scratch}/stopped"
    os.makedirs(f"{run}/manifest-0000/_temporary")
    got = changes.commit_order_batches(spark, small_dir, run_dir=run)
    assert {r["batch_id"]: tuple(r)[1:] for r in got.collect()} == _replay(small_dir)


def test_long_chain_of_batches_that_share_keys(spark):
    n = 14
    orders = spark.createDataFrame([(b, o, []) for b in range(n) for o in (b, b + 1)],
                                   "batch_id long, order_id long, reasons array<string>")
    lines = spark.createDataFrame([], "batch_id long, item_id long, reasons array<string>")
    got = {r.batch_id: r.committed for r in resolve_batches(orders, lines, lambda df: df.checkpoint()).collect()}
    assert got == {b: b % 2 == 0 for b in range(n)}


def test_later_jobs_and_runs_see_what_was_committed(spark, small_dir, scratch):
    first, second = f"{scratch}/first", f"{scratch}/second"
    added = changes.commit_order_batches(spark, small_dir, run_dir=first).agg({"orders_added": "sum"}).first()[0]
    before, after = (orders.count_orders(spark, d).first()[0] for d in (small_dir, first))
    assert added > 0 and after == before + added
    again = changes.commit_order_batches(spark, first, run_dir=second)
    assert again.where("orders_added > 0").count() == 0
    assert orders.count_orders(spark, second).first()[0] == after
