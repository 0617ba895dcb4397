"""Exact quantiles at any scale, per group, without funnelling a group into one task.

``percentile``/``median`` keep every distinct value of a group in one
aggregation buffer that is merged in a single task, so a hot group (a
category holding a third of the table) or a continuous column makes
that task the bottleneck.  This operator computes the same exact,
linearly interpolated quantiles with ordinary shuffles:

1. count each distinct ``(group, value)`` pair (map-side combine, so
   repeated values collapse before any shuffle);
2. cut each group into blocks of neighbouring values at approximate
   quantiles, which are stored first: a large group is spread over many
   tasks;
3. a running sum inside each block, plus one small table of block totals,
   gives the rank interval of every distinct value within its group;
4. the rows whose rank interval holds a wanted rank ``floor/ceil((n-1)p)``
   are kept and interpolated.

The quantile of ``p`` is the value at 0-based position ``(n - 1) * p`` of
the sorted non-null values, interpolated linearly between neighbours;
``p = 0.5`` is the median (mean of the two middle values when ``n`` is
even).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.common import null_safe_join
from kirana.session import checkpoint_root


def running_counts(counted: DataFrame, value: str, groups: Sequence[str] = (), weight: str = "_w",
                   partitions: int | None = None) -> DataFrame:
    """Where each distinct value stands among the values of its group.

    ``counted`` has one row per ``(groups..., value)`` with its number of occurrences in ``weight``, which
    may be 0 for values that are only looked up.  Adds ``_below``, the occurrences of smaller values in
    the group, and ``_n``, those of all.
    """
    groups = list(groups)
    spark = counted.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value)
    # Cut points that are computed once and stored say which block a value belongs to, so every
    # branch of the plan agrees on the blocks.  Any cut points give the exact answer.
    checkpoint_root(spark)
    shares = [i / partitions for i in range(1, partitions)] or [0.5]
    cuts = (counted.groupBy(*groups).agg(F.percentile_approx(v, shares).alias("_cuts"))
            .checkpoint(eager=True))
    if groups:
        cut = null_safe_join(counted, cuts, groups)
    else:  # one row of as many values as there are blocks
        cut = counted.withColumn("_cuts", F.array(*map(F.lit, cuts.first()["_cuts"] or [])))
    ranged = cut.select(*groups, value, F.col(weight).alias("_w"), F.size(F.filter("_cuts", lambda c: c < v)).alias("_pid"))
    block_keys = ["_pid", *groups]
    running = Window.partitionBy(*block_keys).orderBy(v).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_upto", F.sum("_w").over(running))

    blocks = ranged.groupBy(*block_keys).agg(F.sum("_w").alias("_block"))
    in_group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    before = in_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks
              .withColumn("_before", F.coalesce(F.sum("_block").over(before), F.lit(0)))
              .withColumn("_n", F.sum("_block").over(in_group))
              .drop("_block"))

    located = null_safe_join(ranged, blocks, block_keys)
    return located.select(*groups, v, F.col("_w").alias(weight),
                          (F.col("_before") + F.col("_upto") - F.col("_w")).alias("_below"), "_n")


def exact_quantiles_long(df: DataFrame, value: str, groups: Sequence[str] = (),
                         probs: Sequence[float] = (0.5,), partitions: int | None = None
                         ) -> DataFrame:
    """Exact quantiles of ``value`` per group, one row per (group, p).

    Returns ``groups..., p, n, quantile``; groups without a non-null value
    are absent.  Callers turn NaN into NULL first when NaN means missing.
    """
    groups = list(groups)
    v = F.col(value)
    counted = (df.select(*groups, value).where(v.isNotNull())
               .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_w")))
    located = running_counts(counted, value, groups, partitions=partitions)
    first, last = F.col("_below"), F.col("_below") + F.col("_w") - 1
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    pos = (F.col("_n") - 1) * F.col("p")
    lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
    hits = (located.select(*groups, v, first.alias("_first"), last.alias("_last"), "_n",
                           F.explode(probs_col).alias("p"))
            .where(lo_rank.between(F.col("_first"), F.col("_last"))
                   | hi_rank.between(F.col("_first"), F.col("_last"))))
    picked = hits.groupBy(*groups, "p").agg(
        F.max("_n").alias("n"),
        F.max(F.when(lo_rank.between(F.col("_first"), F.col("_last")), v)).alias("_lo"),
        F.max(F.when(hi_rank.between(F.col("_first"), F.col("_last")), v)).alias("_hi"))
    frac = (F.col("n") - 1) * F.col("p") - F.floor((F.col("n") - 1) * F.col("p"))
    quantile = F.when(frac == 0, F.col("_lo")).otherwise(
        F.col("_lo") + frac * (F.col("_hi") - F.col("_lo")))
    return picked.select(*groups, "p", "n", quantile.alias("quantile"))


def exact_quantiles(df: DataFrame, value: str, groups: Sequence[str] = (),
                    probs: Sequence[float] = (0.5,), names: Sequence[str] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Wide form: one row per group with ``n`` and one column per quantile."""
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    long = exact_quantiles_long(df, value, groups, probs, partitions)
    aggs: list[Column] = [F.max("n").alias("n")]
    aggs += [F.max(F.when(F.col("p") == float(p), F.col("quantile"))).alias(name)
             for p, name in zip(probs, names)]
    return long.groupBy(*groups).agg(*aggs)


def exact_medians_of_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact median of several numeric columns in one job.

    Returns one row per column: ``column_name, n, median``.  The columns
    are unpivoted to ``(column_name, value)`` so a single range shuffle
    serves all of them.
    """
    long = unpivot_values(df, cols)
    return exact_quantiles(long, "value", ["column_name"], [0.5], ["median"])


def unpivot_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` rows for the given columns, values as double."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols]))
    return df.select(pairs.alias("_kv")).select("_kv.column_name", "_kv.value")
