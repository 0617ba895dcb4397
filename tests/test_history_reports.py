"""Reports over order history and the catalog on small hand-made tables, answers worked out by hand."""

import datetime as dt

from kirana.plans import catalog, changes, insights
from kirana.sources.tables import (CATALOG_LISTINGS, ORDER_UPDATES, PRODUCTS, PURCHASE_LINES,
                                   PURCHASES, SHOPPERS, table_path)

T = dt.datetime
D = dt.date


def _listing(line_no, code, site, price, at):
    return (line_no, code, site, "t", "b", "c", 4.0, 10, None, price, None, at)


def test_price_change_history_by_hand(spark, scratch):
    rows = [
        _listing(1, "A", "s1", "₹1,000", T(2026, 1, 1)),
        _listing(2, "A", "s1", "on request", T(2026, 1, 2)),   # does not parse: skipped
        _listing(3, "A", "s1", "1000", T(2026, 1, 3)),         # same price: no change
        _listing(4, "A", "s1", '"₹1,200.00"', T(2026, 1, 4)),  # +200
        _listing(5, "A", "s1", '"₹1,200.00"', T(2026, 1, 4)),  # repeated row: no change
        _listing(6, "A", "s1", "0", T(2026, 1, 5)),            # -1200
        _listing(7, "A", "s1", "500", T(2026, 1, 6)),          # +500, old price 0: no percent
        _listing(8, "A", "s2", "900", T(2026, 1, 1)),          # other site, single scrape
        _listing(9, None, "s1", "100", T(2026, 1, 1)),         # no code: skipped
        _listing(10, "A", "s1", "700", None),                  # no scrape time: skipped
        _listing(20, "B", None, "100", T(2026, 2, 1)),         # same time, file order decides
        _listing(21, "B", None, "150", T(2026, 2, 1)),         # +50
    ]
    spark.createDataFrame(rows, CATALOG_LISTINGS).write.parquet(
        table_path(scratch, "catalog_listings"))
    got = sorted((r["product_code"], r["source"], r["line_no"], r["previous_price"], r["price"],
                  r["change"], None if r["change_pct"] is None else round(r["change_pct"], 6))
                 for r in catalog.price_change_history(spark, scratch).collect())
    assert got == [
        ("A", "s1", 4, 1000.0, 1200.0, 200.0, 20.0),
        ("A", "s1", 6, 1200.0, 0.0, -1200.0, -100.0),
        ("A", "s1", 7, 0.0, 500.0, 500.0, None),
        ("B", None, 21, 100.0, 150.0, 50.0, 50.0),
    ]


def test_late_order_arrivals_by_hand(spark, scratch):
    rows = [
        (1, 1, D(2026, 1, 1), "Delivered", 1.0),
        (2, 1, D(2026, 3, 1), "Delivered", 1.0),
        (3, 1, D(2026, 1, 15), "Pending", 1.0),   # 45 days before order 2: late
        (4, 1, None, "Pending", 1.0),             # no date: not judged
        (5, 2, D(2026, 1, 30), None, None),       # exactly 30 days: not late
        (6, None, D(2025, 12, 1), "Cancelled", 1.0),  # 90 days late
        (7, 2, D(2026, 3, 2), "Delivered", 1.0),
    ]
    spark.createDataFrame(rows, PURCHASES).write.parquet(table_path(scratch, "purchases"))
    got = sorted(tuple(r) for r in insights.late_order_arrivals(spark, scratch).collect())
    assert got == [(3, D(2026, 1, 15), D(2026, 3, 1), 45), (6, D(2025, 12, 1), D(2026, 3, 1), 90)]


def test_order_status_transitions_by_hand(spark, scratch):
    def h(hours):
        return T(2026, 1, 1) + dt.timedelta(hours=hours)


    orders = [(1, 1, D(2026, 1, 1), "Pending", 1.0), (2, 1, D(2026, 1, 1), "Pending", 1.0)]
    log = [
        (1, 1, "Pending", None, h(0)),
        (2, 1, None, 5.0, h(1)),             # amount only: no status to compare
        (3, 1, " delivered ", None, h(5)),   # padded, lower case
        (3, 1, " delivered ", None, h(5)),   # redelivered copy
        (4, 1, "Delivered", None, h(6)),     # same status again: no move
        (9, 1, "Pending", None, h(3)),       # arrived late; sits between 0h and 5h
        (5, 2, "Pending", None, h(0)),
        (7, 2, "Cancelled", None, h(4)),     # same time as 6; the higher id comes second
        (6, 2, "Delivered", None, h(4)),
        (8, 99, "Pending", None, h(0)),      # unknown order
        (10, 99, "Delivered", None, h(1)),
    ]
    spark.createDataFrame(orders, PURCHASES).write.parquet(table_path(scratch, "purchases"))
    spark.createDataFrame(log, ORDER_UPDATES).write.parquet(table_path(scratch, "order_updates"))
    got = sorted(tuple(r) for r in changes.order_status_transitions(spark, scratch).collect())
    assert got == [("delivered", "cancelled", 1, 1, 0.0, 0.0),
                   ("pending", "delivered", 2, 2, 3.0, 3.0)]


def test_stock_cover_days_by_hand(spark, scratch):
    products = [(1, "P1", "c", 10.0, 100), (2, "P2", "c", 10.0, 5), (3, "P3", "c", 10.0, None),
                (4, "P4", "c", 10.0, 50)]
    orders = [(1, 1, D(2026, 3, 31), "Delivered", 1.0),   # newest delivered date
              (2, 1, D(2026, 1, 1), "Delivered", 1.0),    # 89 days back: inside 90 days
              (3, 1, D(2025, 12, 31), "Delivered", 1.0),  # 90 days back: outside
              (4, 1, D(2026, 3, 1), "Pending", 1.0)]
    lines = [(1, 1, 1, 45, 0.0), (1, 1, 1, 45, 0.0),      # redelivered copy
             (2, 1, 2, 9, None), (3, 2, 1, 45, 10.0), (4, 3, 1, 1000, 0.0),
             (5, 4, 1, 10, 0.0), (6, 4, 2, 2, 0.0), (7, 4, 3, 1, 0.0)]
    spark.createDataFrame(products, PRODUCTS).write.parquet(table_path(scratch, "products"))
    spark.createDataFrame(orders, PURCHASES).write.parquet(table_path(scratch, "purchases"))
    spark.createDataFrame(lines, PURCHASE_LINES).write.parquet(table_path(scratch, "purchase_lines"))
    got = [(r["product_id"], r["stock_after"], r["daily_units"], r["cover_days"])
           for r in insights.stock_cover_days(spark, scratch).collect()]
    assert got == [(2, 3, 0.1, 30.0), (1, 90, 1.0, 90.0), (4, 50, 0.0, None)]
    # A 40-day lead time catches product 2 only; 60 days at 0.1 a day is 6 units, 3 in stock.
    again = [(r["product_id"], r["order_units"])
             for r in insights.reorder_suggestions(spark, scratch, lead_days=40).collect()]
    assert again == [(2, 3)]


def test_lapsed_customers_by_hand(spark, scratch):
    shoppers = [(c, f"C{c}", None, None, None, None) for c in (1, 2, 3)]
    orders = [(1, 1, D(2026, 1, 1), "Delivered", 1.0), (2, 1, D(2026, 1, 11), "Pending", 1.0),
              (3, 1, None, "Delivered", 1.0),                      # undated: ignored
              (4, 2, D(2026, 2, 1), "Delivered", 1.0), (5, 2, D(2026, 2, 21), None, None),
              (6, 2, D(2026, 2, 26), "Cancelled", 1.0),
              (7, 3, D(2026, 1, 5), "Delivered", 1.0),             # one order: no gap
              (8, 9, D(2026, 3, 1), "Delivered", 1.0),             # unknown customer sets the date
              (9, 9, D(2025, 1, 1), "Delivered", 1.0)]
    spark.createDataFrame(shoppers, SHOPPERS).write.parquet(table_path(scratch, "shoppers"))
    spark.createDataFrame(orders, PURCHASES).write.parquet(table_path(scratch, "purchases"))
    got = [tuple(r) for r in insights.lapsed_customers(spark, scratch).collect()]
    assert got == [(1, 2, D(2026, 1, 11), 49, 10.0)]


def test_weekday_order_pattern_by_hand(spark, scratch):
    orders = [(1, 1, D(2026, 1, 5), "Delivered", 10.10),   # a Monday
              (2, 1, D(2026, 1, 5), "Delivered", 0.20),
              (3, 1, D(2026, 1, 11), "Pending", 5.0),      # a Sunday
              (4, 1, D(2026, 1, 11), "Delivered", None),
              (5, 1, None, "Delivered", 7.0)]              # undated: left out
    spark.createDataFrame(orders, PURCHASES).write.parquet(table_path(scratch, "purchases"))
    got = sorted(tuple(r) for r in insights.weekday_order_pattern(spark, scratch).collect())
    assert got == [(D(2026, 1, 1), 1, 2, 2, 10.3), (D(2026, 1, 1), 7, 2, 1, None)]


def test_first_order_category_retention_by_hand(spark, scratch):
    shoppers = [(c, f"C{c}", None, None, None, None) for c in (1, 2, 3)]
    products = [(1, "P1", "A", 1.0, 1), (2, "P2", "B", 1.0, 1), (3, "P3", None, 1.0, 1)]
    orders = [(1, 1, D(2026, 1, 1), "Delivered", 1.0),   # first of customer 1
              (2, 1, D(2026, 3, 1), "Delivered", 1.0),   # 59 days later: returned
              (3, 2, D(2026, 1, 1), "Delivered", 1.0),   # first of customer 2 (lower id)
              (4, 2, D(2026, 1, 1), "Delivered", 1.0),   # same day, after it: returned
              (5, 3, D(2026, 1, 1), "Delivered", 1.0),   # first of customer 3
              (6, 3, D(2026, 5, 1), "Delivered", 1.0),   # 120 days later: too late
              (7, 3, D(2026, 2, 1), "Cancelled", 1.0),   # not delivered: ignored
              (8, 9, D(2026, 1, 1), "Delivered", 1.0)]   # unknown customer
    lines = [(1, 1, 1, 1, 0.0), (2, 1, 2, 1, 0.0), (3, 2, 1, 1, 0.0), (4, 3, 1, 1, 0.0),
             (5, 3, 3, 1, 0.0), (6, 5, 2, 1, 0.0), (7, 8, 1, 1, 0.0), (8, 7, 1, 1, 0.0)]
    spark.createDataFrame(shoppers, SHOPPERS).write.parquet(table_path(scratch, "shoppers"))
    spark.createDataFrame(products, PRODUCTS).write.parquet(table_path(scratch, "products"))
    spark.createDataFrame(orders, PURCHASES).write.parquet(table_path(scratch, "purchases"))
    spark.createDataFrame(lines, PURCHASE_LINES).write.parquet(table_path(scratch, "purchase_lines"))
    got = sorted((tuple(r) for r in insights.first_order_category_retention(spark, scratch).collect()),
                 key=lambda r: (r[0] is None, r[0] or ""))
    assert got == [("A", 2, 2, 1.0), ("B", 2, 1, 0.5), (None, 1, 1, 1.0)]
