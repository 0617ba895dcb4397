"""Constraints as data-quality jobs.

Parquet tables do not enforce keys, CHECK clauses or foreign keys, so each
rule is a Spark job that returns the offending rows or keys; an empty
result means the rule holds.  Key checks are grouped counts; foreign keys
are anti joins against the parent's key column only, so only keys move.
NULL handling follows SQL: a NULL foreign key passes, NULL never clashes
in a uniqueness rule, and a CHECK that evaluates to NULL passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators.common import qcol


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, plus the NULL key if present: ``key, rows``."""
    counts = df.groupBy(qcol(key)).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where((F.col("rows") > 1) | qcol(key).isNull())


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows missing any of the required ``cols``."""
    cond = None
    for c in cols:
        cond = qcol(c).isNull() if cond is None else cond | qcol(c).isNull()
    return df.where(cond)


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose non-null ``cols`` combination is shared with another row."""
    present = df.dropna(subset=list(cols))
    shared = (present.groupBy(*[qcol(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    return present.join(shared, list(cols), "left_semi").select(*[qcol(c) for c in df.columns])


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which a CHECK predicate is false (NULL passes)."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def check_foreign_key(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows with a non-null ``fk`` absent from ``parent.pk``."""
    keys = parent.select(qcol(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(qcol(fk).isNotNull()).join(keys, qcol(fk) == F.col("_pk"), "left_anti")


def violation_rows(table: str, rule: str, offending: DataFrame, key: str) -> DataFrame:
    """``table_name, rule, key_value, rows``: offending rows counted per own key value."""
    return (offending.groupBy(qcol(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.col("key_value").cast("bigint"), F.col("rows").cast("bigint")))


def primary_key_rows(table: str, df: DataFrame, key: str) -> DataFrame:
    pk = check_primary_key(df, key)
    return pk.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                     qcol(key).cast("bigint").alias("key_value"), F.col("rows").cast("bigint"))
