"""Refreshed shop tables against applying every row one after another, reruns and stops."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from kirana.plans import orders, refresh
from kirana.sources.tables import SHOP_TABLES, read_table


def _one_by_one(folder):
    """The report after a plain loop over submissions, batches and updates."""
    def rows(name):
        return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

    products = {r["product_id"] for r in rows("products")}
    for r in sorted(rows("product_submissions"), key=lambda r: r["submission_id"]):
        bad_price = r["price"] is not None and r["price"] < 0
        if r["product_id"] is not None and r["product_name"] is not None and not bad_price:
            products.add(r["product_id"])

    shoppers = {r["customer_id"]: r for r in rows("shoppers")}
    stored, items = {r["order_id"]: r for r in rows("purchases")}, {r["item_id"] for r in rows("purchase_lines")}
    batches = defaultdict(lambda: ([], []))
    for place, name in enumerate(["order_batches", "batch_lines"]):
        for r in rows(name):
            batches[r["batch_id"]][place].append(r)
    for _, (new, lines) in sorted(batches.items()):
        ids, item_ids = [r["order_id"] for r in new], [r["item_id"] for r in lines]
        if (len({*ids}) == len(ids) and len({*item_ids}) == len(item_ids) and not {*ids} & {*stored} and not {*item_ids} & items
                and all(r["order_id"] in ids and r["product_id"] in products | {None} for r in lines)
                and all(r["customer_id"] in {*shoppers, None} for r in new)):
            stored |= {r["order_id"]: r for r in new}
            items |= {*item_ids}

    for name, key, table in [("order_updates", "order_id", stored), ("shopper_updates", "customer_id", shoppers)]:
        for r in sorted(rows(name), key=lambda r: (r["updated_at"], r["update_id"])):
            if r[key] in table:
                table[r[key]].update({c: v for c, v in r.items() if v is not None and c in table[r[key]]})

    report = defaultdict(lambda: [0, None])
    for r in stored.values():
        entry = report[shoppers.get(r["customer_id"], {}).get("state"), r["status"]]
        entry[0] += 1
        if r["total_amount"] is not None:
            entry[1] = (entry[1] or 0) + r["total_amount"]
    return report


def _same(report, expected):
    got = {(r["state"], r["status"]): (r["orders"], r["revenue"]) for r in report.collect()}
    assert got.keys() == expected.keys()
    for key, (n, revenue) in expected.items():
        assert got[key][0] == n
        assert got[key][1] == revenue or math.isclose(got[key][1], revenue, abs_tol=0.005)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_as_one_by_one(spark, data_root, folder):
    _same(refresh.refresh_shop_tables(spark, f"{data_root}/{folder}"), _one_by_one(f"{data_root}/{folder}"))


def test_applying_the_same_inputs_again_changes_nothing(spark, small_dir, scratch):
    refresh.refresh_version(spark, small_dir, f"{scratch}/one", "2027-01-09")
    refresh.refresh_version(spark, f"{scratch}/one", f"{scratch}/two", "2027-02-01")
    for name in SHOP_TABLES:
        one, two = (read_table(spark, f"{scratch}/{version}", name) for version in ("one", "two"))
        assert one.count() == two.count() and one.exceptAll(two).isEmpty()
    assert read_table(spark, f"{scratch}/one", "products").count() > read_table(spark, small_dir, "products").count()


def test_a_stop_leaves_the_last_version_and_a_restart_completes(spark, small_dir, scratch, monkeypatch):
    version = f"{scratch}/version"
    merge, calls = refresh.merge_latest, []

    def stops(*args):
        calls.append(args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "merge_latest", stops)
    with pytest.raises(RuntimeError):
        refresh.refresh_shop_tables(spark, small_dir, version)
    assert calls and refresh.committed_paths(spark, version, "purchases") == []
    assert orders.count_orders(spark, small_dir).first()[0] == read_table(spark, small_dir, "purchases").count()
    monkeypatch.setattr(refresh, "merge_latest", merge)
    _same(refresh.refresh_shop_tables(spark, small_dir, version), _one_by_one(small_dir))
    # A finished version is not built again.
    monkeypatch.setattr(refresh, "merge_latest", stops)
    _same(refresh.refresh_shop_tables(spark, small_dir, version), _one_by_one(small_dir))


def test_rejected_rows_are_kept_with_reasons(spark, small_dir, scratch):
    refresh.refresh_version(spark, small_dir, f"{scratch}/kept", "2027-01-09")
    for name in ("rejected_submissions", "rejected_batches"):
        rows = spark.read.parquet(*refresh.committed_paths(spark, f"{scratch}/kept", name))
        reasons = "reason IS NOT NULL" if name == "rejected_submissions" else "size(reasons) > 0"
        assert rows.where(reasons).count() > 0
