"""Profiling: shape, column listing, null and distinct counts, numeric summary, duplicates.

Each profile is one aggregate over the table (all columns in the same
pass), unpivoted into one row per column, so the table is scanned once
per statistic family however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions import nan_to_null
from kirana.operators.common import is_numeric, qcol
from kirana.operators.quantiles import exact_quantiles, unpivot_values


def missing_as_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating columns (all of them by default)."""
    cols = set(cols or df.columns)
    out = []
    for f in df.schema.fields:
        c = qcol(f.name)
        if f.name in cols and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def profile_shape(df: DataFrame) -> DataFrame:
    """Row and column counts: ``row_count, column_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.lit(len(df.columns)).cast("int").alias("column_count"))


def profile_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """One row per column: position, name, type, non-null, null and distinct counts.

    NaN counts as missing; distinct counts are over non-null values and
    compare text exactly.
    """
    fields = [f for f in df.schema.fields if f.name not in exclude]
    clean = missing_as_null(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(qcol(f.name)).alias(f"_nn{i}"))
        aggs.append(F.count_distinct(qcol(f.name)).alias(f"_nd{i}"))
    one = clean.agg(*aggs)
    entries = F.explode(F.array(*[
        F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"), F.col(f"_nd{i}").alias("distinct_count"))
        for i, f in enumerate(fields)]))
    rows = one.select(F.col("_rows").alias("row_count"), entries.alias("_e")).select("_e.*", "row_count")
    return (rows.withColumn("null_count", F.col("row_count") - F.col("non_null"))
            .withColumn("null_percent", F.try_divide(F.col("null_count") * 100.0, F.col("row_count")))
            .withColumn("column_count", F.lit(len(fields)).cast("int")))


def _missing(df: DataFrame) -> DataFrame:
    """``position, column_name, null_count, row_count`` from one plain aggregate."""
    clean = missing_as_null(df)
    one = clean.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(qcol(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    entries = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count")) for i, c in enumerate(df.columns)]))
    return one.select(F.col("_rows").alias("row_count"), entries.alias("_e")).select("_e.*", "row_count")


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, null_count`` for every column, NaN counted as missing."""
    return _missing(df).select("column_name", "null_count")


def null_percent(df: DataFrame) -> DataFrame:
    """``column_name, null_percent`` (0 to 100), largest share first."""
    return (_missing(df).select("column_name", "position", F.try_divide(
        F.col("null_count") * 100.0, F.col("row_count")).alias("null_percent"))
        .orderBy(F.desc("null_percent"), "position").select("column_name", "null_percent"))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, distinct_count``: distinct non-null values per column."""
    return profile_columns(df.select(*[qcol(c) for c in cols])).select("column_name", "distinct_count")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """The numeric (``kind='number'``) or the text (``kind='text'``) columns."""
    cols = numeric_columns(df) if kind == "number" else text_columns(df)
    return df.select(*[qcol(c) for c in cols])


def profile_describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of numeric columns.

    One row per column: ``column_name, count, mean, std, min, q25, q50, q75, max``.
    Quartiles interpolate linearly between neighbours of the sorted values.
    """
    cols = list(cols or numeric_columns(df))
    long = unpivot_values(missing_as_null(df, cols), cols)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_quantiles(long, "value", ["column_name"], [0.25, 0.5, 0.75],
                            ["q25", "q50", "q75"]).drop("n")
    return (basic.join(quart, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def duplicate_count(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """``duplicate_rows``: rows equal to an earlier row beyond the first of each group.

    NULL equals NULL and NaN equals NaN, as in grouping.  The count is
    rows minus groups, computed with a partial aggregate per group.
    """
    cols = list(subset or df.columns)
    groups = df.groupBy(*[qcol(c) for c in cols]).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
