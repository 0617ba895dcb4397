"""Result comparison used to check jobs against reference SQL run in DuckDB.

Rows are compared as multisets (order ignored), floats with a small
relative tolerance, NULL equal to NULL and NaN equal to NaN.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame

SQL_TABLES = ("shoppers", "products", "purchases", "purchase_lines", "catalog_listings",
              "shopper_updates", "order_updates", "order_batches", "batch_lines",
              "product_submissions")


def duckdb_result(sql: str, data_dir: str, tables=SQL_TABLES):
    """Run ``sql`` in an in-process DuckDB with each table registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if v is not None and not isinstance(v, (int, bool, float, str, _dt.date)) and hasattr(v, "__float__"):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "NaN" if math.isnan(v) else f"{v:.5g}"))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df: DataFrame):
    return df.columns, [tuple(r) for r in df.collect()]


def compare(cols_a, rows_a, cols_b, rows_b, rel: float = 1e-9, abs_tol: float = 1e-6) -> list[str]:
    """Differences between two results, as messages (empty when equal)."""
    if [c.lower() for c in cols_a] != [c.lower() for c in cols_b]:
        return [f"columns differ: {cols_a} vs {cols_b}"]
    if len(rows_a) != len(rows_b):
        return [f"row counts differ: {len(rows_a)} vs {len(rows_b)}"]
    a = sorted((tuple(_norm(v) for v in r) for r in rows_a), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in rows_b), key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b)
           if len(x) != len(y) or not all(_same(p, q, rel, abs_tol) for p, q in zip(x, y))]
    if bad:
        return [f"{len(bad)} rows differ, e.g. {bad[:3]}"]
    return []
