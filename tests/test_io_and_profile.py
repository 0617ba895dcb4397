"""CSV round trip, idempotent loads and the catalog profile against pandas."""

import numpy as np
import pandas as pd

from kirana.checking import compare, spark_rows
from kirana.plans import catalog, changes
from kirana.sources.csv import csv_scan, csv_sink
from kirana.sources.tables import CATALOG_LISTINGS, read_table


def test_csv_round_trip_is_exact(spark, odd_dir, scratch):
    df = read_table(spark, odd_dir, "catalog_listings")
    csv_sink(df, f"{scratch}/csv")
    back = csv_scan(spark, f"{scratch}/csv", CATALOG_LISTINGS)
    assert compare(*spark_rows(back), *spark_rows(df)) == []


def test_line_breaks_inside_values_survive(spark, scratch):
    rows = [(1, 'two\nlines, "quoted"'), (2, "a\r\nb"), (3, ""), (4, None), (5, "back\\slash\n")]
    df = spark.createDataFrame(rows, "id long, title string")
    csv_sink(df, f"{scratch}/csv")
    assert sorted(map(tuple, csv_scan(spark, f"{scratch}/csv", df.schema).collect())) == rows


def test_loading_twice_adds_nothing(spark, odd_dir):
    first = dict(changes.load_shop_tables(spark, odd_dir, database="shop_twice").collect())
    again = dict(changes.load_tables(spark, odd_dir, "shop_twice", "unused").collect())
    assert first == again


def test_profile_report_against_pandas(spark, odd_dir):
    got = catalog.catalog_profile_report(spark, odd_dir).toPandas().set_index("column_name")
    raw = pd.read_parquet(f"{odd_dir}/catalog_listings.parquet")
    clean = raw.copy()
    for c in ("rating", "discount"):
        clean[c] = clean[c].where(~np.isnan(clean[c].astype(float)))
    assert list(got.position) == list(range(1, len(raw.columns) + 1))
    for c in raw.columns:
        nn = clean[c].notna().sum()
        assert got.loc[c, "non_null"] == nn
        assert got.loc[c, "null_count"] == len(raw) - nn
        assert got.loc[c, "distinct_count"] == clean[c].dropna().nunique()
    for c in ("rating", "ratings_count", "discount"):
        v = clean[c].dropna().astype(float)
        assert np.isclose(got.loc[c, "mean"], v.mean())
        assert np.isclose(got.loc[c, "std"], v.std(ddof=1))
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert np.isclose(got.loc[c, name], np.quantile(v, p))
    content = [c for c in raw.columns if c != "line_no"]
    assert (got.duplicate_rows == raw.duplicated(content).sum()).all()
    assert (got.row_count == len(raw)).all() and (got.column_count == len(raw.columns)).all()
