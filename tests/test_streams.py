"""Streaming jobs: final results, and a stop-and-restart over a growing folder."""

import os

import pandas as pd
import pyarrow.parquet as pq

from kirana.checking import compare, duckdb_result, spark_rows
from kirana.plans import streams
from kirana.sources.tables import ORDER_UPDATES, PURCHASE_LINES, PURCHASES, read_table
from kirana.streaming import jobs
from kirana.streaming.core import read_stream


def _split(src, folder, parts):
    """Write a table as several files so a stream sees several micro-batches."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return files


def test_daily_counts_survive_restart(spark, small_dir, scratch):
    staging, live = f"{scratch}/staging", f"{scratch}/live"
    files = _split(f"{small_dir}/purchases.parquet", staging, 4)
    os.makedirs(live)
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    for f in files[:2]:
        os.link(f, f"{live}/{os.path.basename(f)}")
    jobs.daily_status_counts(spark, read_stream(spark, live, PURCHASES, 1), out, cp)
    for f in files[2:]:
        os.link(f, f"{live}/{os.path.basename(f)}")
    result = jobs.daily_status_counts(spark, read_stream(spark, live, PURCHASES, 1), out, cp)
    cols, rows = spark_rows(result)
    ref = duckdb_result(streams.STREAM_DAILY_STATUS_COUNTS_SQL, small_dir)
    assert compare(cols, rows, *ref) == []


def test_product_units_survive_restart(spark, small_dir, scratch):
    staging, live = f"{scratch}/staging", f"{scratch}/live"
    files = _split(f"{small_dir}/purchase_lines.parquet", staging, 3)
    os.makedirs(live)
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    os.link(files[0], f"{live}/a.parquet")
    jobs.product_units(spark, read_stream(spark, live, PURCHASE_LINES, 1), out, cp)
    os.link(files[1], f"{live}/b.parquet")
    os.link(files[2], f"{live}/c.parquet")
    result = jobs.product_units(spark, read_stream(spark, live, PURCHASE_LINES, 1), out, cp)
    ref = duckdb_result(streams.STREAM_PRODUCT_UNITS_SQL, small_dir)
    assert compare(*spark_rows(result), *ref) == []


def test_catalog_dedupe_emits_each_content_once(spark, odd_dir):
    got = streams.stream_catalog_dedupe(spark, odd_dir).toPandas()
    raw = pd.read_parquet(f"{odd_dir}/catalog_listings.parquet")
    content = [c for c in raw.columns if c != "line_no"]
    assert len(got) == len(raw.drop_duplicates(content))
    assert not got.duplicated(content).any()
    assert set(got.line_no) <= set(raw.line_no)


def test_ingest_lines_keeps_one_row_per_accepted_item(spark, odd_dir):
    got = streams.ingest_order_lines_stream(spark, odd_dir).toPandas()
    lines = pd.read_parquet(f"{odd_dir}/purchase_lines.parquet")
    orders = pd.read_parquet(f"{odd_dir}/purchases.parquet")
    products = pd.read_parquet(f"{odd_dir}/products.parquet")
    ok = ((lines.order_id.isna() | lines.order_id.isin(orders.order_id))
          & (lines.product_id.isna() | lines.product_id.isin(products.product_id)))
    assert sorted(got.item_id) == sorted(lines[ok].item_id.unique())
    assert got.discount_pct.notna().all()


def test_keyed_table_keeps_the_newest_row_and_replays_change_nothing(spark, scratch):
    from pyspark.sql import types as T

    from kirana.streaming.core import KeyedTable

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = KeyedTable(spark, f"{scratch}/state", schema, ["k"])
    assert table.current().collect() == []
    batches = [[("a", 1), ("b", 1)], [("a", 2), (None, 5)], [("c", 3)], [("b", None), (None, 6)], [("a", 9)]]
    expected = {}
    for batch_id, rows in enumerate(batches):
        for _ in range(2):  # the second time as after a crash before the offsets were saved
            table.append(spark.createDataFrame(rows, schema), batch_id)
        expected.update(dict(rows))
        got = table.current().collect()
        assert len(got) == len(expected) and {r["k"]: r["v"] for r in got} == expected


def test_catalog_dedupe_sees_microseconds_and_survives_restart(spark, scratch):
    import datetime as dt

    from kirana.sources.tables import CATALOG_LISTINGS
    when = dt.datetime(2025, 1, 1, 12, 0, 0, 5)
    row = lambda n, at, zero: (n, "c", "s", "t", None, None, zero, 1, "1", "1", None, at)
    batches = [[row(1, when, 0.0), row(2, when, -0.0)], [row(3, when + dt.timedelta(microseconds=1), 0.0), row(4, when, 0.0)]]
    live = f"{scratch}/live"
    for rows in batches:  # the second run goes on from the first one's state
        spark.createDataFrame(rows, CATALOG_LISTINGS).coalesce(1).write.mode("append").parquet(live)
        result = jobs.catalog_dedupe(spark, read_stream(spark, live, CATALOG_LISTINGS, 1), f"{scratch}/out", f"{scratch}/cp")
    assert sorted(r.scraped_at.microsecond for r in result.collect()) == [5, 6]


def _run_in_two_parts(spark, small_dir, scratch, table, schema, job):
    """Stop a job after half of the table's files and start it again with all of them."""
    files = _split(f"{small_dir}/{table}.parquet", f"{scratch}/staging", 2)
    os.makedirs(f"{scratch}/live")
    for f in files:
        os.link(f, f"{scratch}/live/{os.path.basename(f)}")
        result = job(read_stream(spark, f"{scratch}/live", schema, 1), f"{scratch}/out", f"{scratch}/cp")
    return result


def test_order_updates_survive_restart(spark, small_dir, scratch):
    purchases = read_table(spark, small_dir, "purchases")
    result = _run_in_two_parts(spark, small_dir, scratch, "order_updates", ORDER_UPDATES,
                               lambda s, out, cp: jobs.ingest_order_updates(spark, s, purchases, out, cp))
    assert compare(*spark_rows(result), *duckdb_result(streams.INGEST_ORDER_UPDATES_STREAM_SQL, small_dir)) == []


def test_order_lines_survive_restart(spark, small_dir, scratch):
    purchases, products = read_table(spark, small_dir, "purchases"), read_table(spark, small_dir, "products")
    result = _run_in_two_parts(spark, small_dir, scratch, "purchase_lines", PURCHASE_LINES,
                               lambda s, out, cp: jobs.ingest_order_lines(spark, s, purchases, products, out, cp))
    lines = pd.read_parquet(f"{small_dir}/purchase_lines.parquet")
    known = pd.read_parquet(f"{small_dir}/purchases.parquet").order_id, pd.read_parquet(f"{small_dir}/products.parquet").product_id
    good = lines[(lines.order_id.isna() | lines.order_id.isin(known[0]))
                 & (lines.product_id.isna() | lines.product_id.isin(known[1]))]
    assert sorted(r.item_id for r in result.collect()) == sorted(set(good.item_id))


def test_ingest_remembers_stored_lines_without_state(spark, scratch):
    live, out, cp = f"{scratch}/live", f"{scratch}/out", f"{scratch}/cp"
    orders, products = spark.createDataFrame([(1,)], "order_id long"), spark.createDataFrame([(1,)], "product_id long")
    batches = [[(1, 1, 1, 5, None), (1, 1, 1, 5, None), (2, 9, 1, 1, 1.0)], [(1, 1, 1, 7, None), (2, 9, 1, 1, 1.0), (3, None, None, 1, 2.0)]]
    for rows in batches:
        spark.createDataFrame(rows, PURCHASE_LINES).coalesce(1).write.mode("append").parquet(live)
        got = jobs.ingest_order_lines(spark, read_stream(spark, live, PURCHASE_LINES, 1), orders, products, out, cp)
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 1, 1, 5, 0.0), (3, None, None, 1, 2.0)]
    assert spark.read.parquet(f"{out}/lines").count() == 2 and spark.read.parquet(f"{out}/quarantine").count() == 1
    assert not os.path.exists(f"{cp}/state")


def test_a_replayed_batch_of_order_lines_stores_nothing_twice(spark, scratch):
    live, out, cp = f"{scratch}/live", f"{scratch}/out", f"{scratch}/cp"
    orders, products = spark.createDataFrame([(1,)], "order_id long"), spark.createDataFrame([(1,)], "product_id long")
    batches = [[(1, 1, 1, 5, None), (None, 1, 1, 2, 0.0), (2, 9, 1, 1, 1.0), (None, 9, 1, 1, 0.0)],
               [(1, 9, 1, 5, None), (None, 1, 1, 3, 0.0), (3, 1, None, 1, 2.0), (4, 1, 8, 1, 2.0), (None, 9, 1, 1, 0.0)]]
    run = lambda: jobs.ingest_order_lines(spark, read_stream(spark, live, PURCHASE_LINES, 1), orders, products, out, cp)
    for rows in batches:
        spark.createDataFrame(rows, PURCHASE_LINES).coalesce(1).write.mode("append").parquet(live)
        run()
    for name in ("1", ".1.crc"):  # as if the run had crashed before it noted that the second batch was done
        os.remove(f"{cp}/commits/{name}")
    got = run()
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 1, 1, 5, 0.0), (3, 1, None, 1, 2.0), (None, 1, 1, 2, 0.0)]
    quarantined = spark.read.parquet(f"{out}/quarantine").select("item_id", "reason").collect()
    assert sorted(map(tuple, quarantined), key=str) == [
        (1, "unknown_order"), (2, "unknown_order"), (4, "unknown_product"), (None, "unknown_order")]
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()  # the stored lines are read as they are
