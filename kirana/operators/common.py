"""Small helpers shared by the operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows that a task gets on average when rows are dealt out by key.
ROWS_PER_TASK = 500_000


def qcol(name: str) -> Column:
    """Column by its exact name, even when it holds dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dtype: T.DataType) -> bool:
    """Numeric in the catalog sense: integers, decimals and floats, not booleans."""
    return isinstance(dtype, T.NumericType)


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL; keeps one copy of each key.

    Key values are taken from the left side (the right side for a right
    join, either for a full join), so grouping columns with a NULL group
    join back to their own group.  Both sides may derive from one frame.
    """
    def lc(c: str) -> Column:
        return F.col("_l.`" + c.replace("`", "``") + "`")

    def rc(c: str) -> Column:
        return F.col("_r.`" + c.replace("`", "``") + "`")

    joined = left.alias("_l").join(right.alias("_r"), [lc(c).eqNullSafe(rc(c)) for c in cols], how)
    if how == "full":
        keys = [F.coalesce(lc(c), rc(c)).alias(c) for c in cols]
    else:
        keys = [(rc(c) if how == "right" else lc(c)).alias(c) for c in cols]
    return joined.select(*keys, *[lc(c) for c in left.columns if c not in cols],
                         *[rc(c) for c in right.columns if c not in cols])


def task_count(df: DataFrame) -> int:
    """How many tasks the rows of a stored table are dealt out to, so that a task's share does not grow with it.

    Parquet files state their row counts, so counting reads no column.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))


def checkpoint_by_key(df: DataFrame, tasks: int, key: str) -> DataFrame:
    """Checkpoint a frame that was dealt out by ``key`` to ``tasks`` tasks, so that joins by that key don't shuffle it.

    Spark only remembers how a stored frame is dealt out if its plan was fixed beforehand, so adaptive
    execution is off while the frame is stored.
    """
    from kirana.session import setting

    dealt = df.repartition(tasks, key)  # no second shuffle if it is dealt out like this already
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return dealt.checkpoint(eager=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under a total ``order``.

    ``row_number`` over a key window; Spark trims each partition with a
    group limit before the shuffle, so only candidate rows move.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def ranked(df: DataFrame, order: Sequence[Column], n: int | None = None,
           name: str = "rank") -> DataFrame:
    """Global top ``n`` under a total order with a 1-based ``rank`` column.

    The limit is applied before numbering, so Spark plans a
    take-ordered (partial top-n per partition, one small final merge)
    and the numbering window sees at most ``n`` rows.
    """
    top = df.orderBy(*order)
    if n is not None:
        top = top.limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(name, F.row_number().over(w).cast("int"))


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number every row 1..N under a total ``order`` without a single-task window.

    The rows are range-sorted across partitions, the sorted frame is
    checkpointed to the shared folder (so partition ids and in-partition
    ids are fixed), and a table of per-partition row counts -- at most one
    row per partition, so safe to broadcast -- turns the local index into
    a global one.
    """
    from kirana.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    cols = df.columns
    placed = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    out = placed.join(F.broadcast(counts), "_pid")
    pos = (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("bigint").alias(name)
    return out.select(pos, *cols)


def previous_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    cols: Sequence[str], prefix: str = "previous_") -> DataFrame:
    """Attach to each row the ``cols`` of the row just before it in its key.

    ``order`` must be total within a key (end it with a unique column).
    A window partitioned by the key would hand a key that holds a large
    share of the rows to a single task.  Instead every row gets its
    position under ``(keys, order)`` from :func:`global_position` (a range
    sort, which splits a large key over many partitions) and is joined to
    the row one position earlier.  The join key is unique, so that shuffle
    is even whatever the key distribution.  The earlier row counts only
    when it has the same key; NULL keys match each other, as in a window.
    The first row of a key gets NULLs.
    """
    sort = [qcol(k).asc_nulls_first() for k in keys] + list(order)
    placed = global_position(df, sort, "_pos")
    earlier = placed.select((F.col("_pos") + 1).alias("_pos"),
                            *[qcol(k).alias(f"_pk{i}") for i, k in enumerate(keys)],
                            *[qcol(c).alias(f"_pv{i}") for i, c in enumerate(cols)])
    joined = placed.join(earlier, "_pos", "left")
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & qcol(k).eqNullSafe(F.col(f"_pk{i}"))
    return joined.select(*[qcol(c) for c in df.columns],
                         *[F.when(same, F.col(f"_pv{i}")).alias(prefix + c)
                           for i, c in enumerate(cols)])


def running_max_before(df: DataFrame, order: Sequence[Column], value: str,
                       name: str = "max_before") -> DataFrame:
    """Attach the largest ``value`` over all rows that come before each row.

    ``order`` must be total.  A window ordered over the whole table would
    run in a single task.  Instead the rows are range-sorted into many
    partitions and checkpointed (fixing which row sits in which
    partition); each partition takes its own running maximum, and a table
    of partition maxima -- one row per partition, so safe to broadcast --
    carries the maximum of every earlier partition in.  NULL values are
    skipped; the first row gets NULL.
    """
    from kirana.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    cols = df.columns
    placed = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.max(qcol(value)).over(inside))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = (placed.groupBy("_pid").agg(F.max(qcol(value)).alias("_pmax"))
             .select("_pid", F.max("_pmax").over(earlier).alias("_carry")))
    out = local.join(F.broadcast(carry), "_pid")
    return out.select(*[qcol(c) for c in cols], F.greatest("_local", "_carry").alias(name))


def running_sum_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                       name: str = "sum_before") -> DataFrame:
    """Attach the sum of ``value`` over the rows that come before each row in its key; 0 for the first.

    ``order`` must be total within a key.  Like :func:`running_max_before` this sorts rows into ranges,
    so a key with very many rows is spread over partitions.  The sums of a key's earlier partitions, one
    row per key and partition, are carried in by a join.
    """
    from kirana.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    placed = df.orderBy(*map(qcol, keys), *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    part = ["_pid", *keys]
    earlier_rows = Window.partitionBy(*map(qcol, part)).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_parts = Window.partitionBy(*map(qcol, keys)).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = (placed.groupBy(*map(qcol, part)).agg(F.sum(qcol(value)).alias("_part"))
             .withColumn("_carry", F.sum("_part").over(earlier_parts)).drop("_part"))
    local = placed.withColumn("_local", F.sum(qcol(value)).over(earlier_rows))
    zero = F.lit(0)
    return null_safe_join(local, carry, part).select(
        *[qcol(c) for c in df.columns],
        (F.coalesce("_local", zero) + F.coalesce("_carry", zero)).alias(name))
