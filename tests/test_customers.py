"""Customer history on made-up logs: late, repeated and same-day updates, and a customer with very many."""

import datetime as dt

from kirana.operators.history import value_periods, values_on_dates
from kirana.plans import customers


def _day(n):
    return dt.date(2026, 3, 1) + dt.timedelta(n)


def _at(day, hour=0):
    return dt.datetime.combine(_day(day), dt.time(hour), dt.timezone.utc)


def _periods(spark, base, log):
    base = spark.createDataFrame(base, "customer_id long, city string, state string")
    log = spark.createDataFrame(log, "update_id long, customer_id long, city string, state string, updated_at timestamp")
    return value_periods(base, log, "customer_id", ["city", "state"])


def test_periods(spark):
    log = [(3, 1, "Pune", None, _at(4, 9)), (1, 1, "Delhi", "DL", _at(2, 23)), (2, 1, None, "MH", _at(4, 9)),
           (3, 1, "Pune", None, _at(4, 9)), (4, 1, "Pune", "MH", _at(6)), (5, 9, "Goa", "GA", _at(1))]
    got = _periods(spark, [(1, "Agra", None), (2, None, "KL")], log).orderBy("customer_id", "start_date").collect()
    assert [tuple(r) for r in got] == [(1, None, _day(3), "Agra", None), (1, _day(3), _day(5), "Delhi", "DL"),
                                       (1, _day(5), None, "Pune", "MH"), (2, None, None, None, "KL")]


def test_dates_of_busy_and_unknown_customers(spark):
    log = [(i, 1, f"city {i}", None, _at(i // 50, i % 24)) for i in range(1000)]
    periods = _periods(spark, [(1, "first", "S")], log)
    rows = [(i, 1, _day(i % 25)) for i in range(500)] + [(900, 1, None), (901, 7, _day(3)), (902, None, _day(3)), (903, 1, _day(0))]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date")
    got = {r.order_id: r for r in values_on_dates(orders, periods, "customer_id", "order_date", ["city", "state"]).collect()}
    assert len(got) == len(rows)
    last = {}
    for update, _, city, _, at in sorted(log, key=lambda r: (r[4], r[0])):
        last[at.date()] = city
    for order, customer, date in rows:
        before = [last[day] for day in sorted(last) if date and day < date]
        then = (before[-1] if before else "first") if customer == 1 and date else None
        assert got[order].city_then == then
        assert got[order].city_now == (last[max(last)] if customer == 1 else None)


def test_merged_customers_keep_every_account_and_order(spark, data_root, scratch):
    for folder in ("sf0.001", "odd"):
        out, data = f"{scratch}/{folder}", f"{data_root}/{folder}"
        merged = customers.merge_duplicate_customers(spark, data, out)
        accounts, before = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("shoppers", "purchases"))
        after, mapping = spark.read.parquet(f"{out}/purchases"), spark.read.parquet(f"{out}/account_map")
        assert merged.agg({"accounts": "sum"}).first()[0] == accounts.count() == mapping.count()
        assert after.count() == before.count()
        assert before.drop("customer_id").exceptAll(after.drop("customer_id")).isEmpty()
        dropped = mapping.where("customer_id <> survivor_id").select("customer_id")
        assert dropped.count() > 0 and after.join(dropped, "customer_id", "left_semi").isEmpty()
