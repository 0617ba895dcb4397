"""Table changes as DataFrame transforms that return the table's next state.

Parquet files are immutable and a path cannot be overwritten while it is
being read, so every change produces a new table state that the caller
writes to a fresh location.  All assignments of one update are a single
projection, so each sees the row as it was before the update.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators import quality as q
from kirana.operators.common import first_per_key, qcol
from kirana.session import checkpoint_root


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Append a nullable column; existing rows read NULL.  An existing name is an error."""
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(dtype))


def add_column_default(df: DataFrame, name: str, dtype: str, default) -> DataFrame:
    """Give a column its default on rows that predate it (NULL), adding it if absent."""
    value = F.lit(default).cast(dtype)
    if name in df.columns:
        return df.withColumn(name, F.coalesce(qcol(name).cast(dtype), value))
    return df.withColumn(name, value)


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``condition`` is true, in one projection.

    A NULL condition does not match.  Every assignment is evaluated
    against the old row.
    """
    hit = F.coalesce(condition, F.lit(False))
    return df.select(*[
        (F.when(hit, assignments[c].cast(f.dataType)).otherwise(qcol(c)) if c in assignments
         else qcol(c)).alias(c)
        for c, f in ((f.name, f) for f in df.schema.fields)])


def update_by_key(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace the columns present in ``changes`` on rows whose key appears there.

    ``changes`` must hold one row per key.  A match flag decides, so a
    change can set a value to NULL.
    """
    cols = [c for c in changes.columns if c != key]
    ch = changes.select(qcol(key), F.lit(True).alias("_hit"),
                        *[qcol(c).alias(f"_new_{c}") for c in cols])
    joined = df.join(ch, key, "left")
    return joined.select(*[
        (F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(qcol(c)) if c in cols else qcol(c)).alias(c)
        for c in df.columns])


def latest_values(log: DataFrame, key: str, cols: Sequence[str],
                  order: Sequence[str] = ("updated_at", "update_id")) -> DataFrame:
    """Per key and column, the value of the newest change that sets it.

    ``max_by`` over ``(updated_at, update_id)`` restricted to rows where
    the column is not NULL (a NULL ordering is skipped), so a missing
    value means "unchanged" and a late row never beats a newer one.
    Exact redeliveries change nothing.  One partial aggregate per key,
    so a key with many changes is combined on every executor.
    """
    rank = F.struct(*[qcol(c) for c in order])
    aggs = [F.max_by(qcol(c), F.when(qcol(c).isNotNull(), rank)).alias(c) for c in cols]
    aggs.append(F.max(rank).alias("_last"))
    return log.groupBy(qcol(key)).agg(*aggs)


def merge_latest(target: DataFrame, log: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Apply a change log to ``target``: per column the newest non-null change wins."""
    latest = latest_values(log, key, cols).drop("_last")
    renamed = latest.select(qcol(key), *[qcol(c).alias(f"_new_{c}") for c in cols])
    joined = target.join(renamed, key, "left")
    return joined.select(*[
        (F.coalesce(F.col(f"_new_{c}"), qcol(c)) if c in cols else qcol(c)).alias(c)
        for c in target.columns])


def change_log_audit(target: DataFrame, log: DataFrame, key: str, cols: Sequence[str],
                     change_id: str = "update_id",
                     order: Sequence[str] = ("updated_at", "update_id")) -> DataFrame:
    """What merging a change log does with each key's changes.

    One row per key named in the log: ``deliveries`` (log rows),
    ``changes`` (distinct change ids), ``repeated`` (redelivered copies),
    and how :func:`merge_latest` treats the distinct changes: ``applied``
    (the newest change for at least one column it sets), ``superseded``
    (every value it carries is beaten by a newer change, so it changes
    nothing -- late arrivals end up here) and ``set_aside`` (the key is not
    in ``target``).  applied + superseded + set_aside = changes.

    Everything is one partial aggregate per key (``max_by`` per column for
    the winning change id) plus a join with the distinct target keys, so a
    key with a huge log is combined on every executor.
    """
    rank = F.struct(*[qcol(c) for c in order])
    winners = [F.max_by(qcol(change_id), F.when(qcol(c).isNotNull(), rank)) for c in cols]
    per_key = log.groupBy(qcol(key)).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(qcol(change_id)).alias("changes"),
        F.size(F.array_compact(F.array_distinct(F.array(*winners)))).alias("_won"))
    known = target.select(qcol(key)).distinct().withColumn("_known", F.lit(True))
    joined = per_key.join(known, key, "left")
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    zero = F.lit(0).cast("bigint")
    return joined.select(
        qcol(key), is_known.alias("known"), "deliveries", "changes",
        (F.col("deliveries") - F.col("changes")).alias("repeated"),
        F.when(is_known, F.col("_won").cast("bigint")).otherwise(zero).alias("applied"),
        F.when(is_known, F.col("changes") - F.col("_won")).otherwise(zero).alias("superseded"),
        F.when(is_known, zero).otherwise(F.col("changes")).alias("set_aside"))


def insert_or_ignore(target: DataFrame, batch: DataFrame, key: str,
                     order_by: Sequence[str] = (), required: Sequence[str] = ()) -> DataFrame:
    """Rows of ``batch`` that an idempotent insert would add to ``target``.

    Rows with a NULL key or a NULL required value are skipped, one row is
    kept per key (the first under ``order_by``, ascending, nulls first),
    and keys already stored win.
    """
    valid = batch.where(qcol(key).isNotNull())
    for c in required:
        valid = valid.where(qcol(c).isNotNull())
    order = [qcol(c).asc_nulls_first() for c in order_by] or [qcol(key)]
    one = first_per_key(valid, [key], order)
    stored = target.select(qcol(key)).where(qcol(key).isNotNull())
    return one.join(stored, key, "left_anti").select(*target.columns)


def decrement_stock(products: DataFrame, items: DataFrame, product_key: str = "product_id",
                    stock: str = "stock_qty", quantity: str = "quantity") -> DataFrame:
    """Lower each product's stock by the units in ``items`` (NULL stock stays NULL)."""
    sold = items.groupBy(qcol(product_key)).agg(F.sum(qcol(quantity)).alias("_sold"))
    joined = products.join(sold, product_key, "left")
    return joined.select(*[
        ((qcol(c) - F.coalesce(F.col("_sold"), F.lit(0))).cast("bigint") if c == stock
         else qcol(c)).alias(c) for c in products.columns])


def insert_checked(target: DataFrame, batch: DataFrame, key: str,
                   required: Sequence[str] = (), checks: Sequence[Column] = (),
                   parents: Sequence[tuple[str, DataFrame, str]] = ()):
    """One ``INSERT`` statement under the target's rules: all rows or none.

    The batch is checked as a whole: a NULL or repeated key (within the
    batch or against ``target``), a NULL required value, a CHECK that is
    false (NULL passes) or a non-null foreign key without a parent
    (``parents`` holds ``(column, parent_table, parent_key)``) rejects the
    statement.  Returns ``(next_table, violations)``: the target with the
    batch appended when ``violations`` is empty, else the target
    unchanged.  ``violations`` has the offending rows with a ``rule``
    column.  Only the verdict (one count) reaches the Spark driver.
    """
    rows = batch.select(*target.columns)
    found = [
        rows.where(qcol(key).isNull()).withColumn("rule", F.lit("missing_key")),
        rows.join(target.select(qcol(key)).where(qcol(key).isNotNull()), key, "left_semi")
        .withColumn("rule", F.lit("duplicate_key")),
        rows.join(q.check_primary_key(rows.where(qcol(key).isNotNull()), key).select(key), key,
                  "left_semi").withColumn("rule", F.lit("repeated_in_statement")),
    ]
    if required:
        found.append(q.check_not_null(rows, required).withColumn("rule", F.lit("missing_value")))
    for i, check in enumerate(checks):
        found.append(q.check_expression(rows, check).withColumn("rule", F.lit(f"check_{i}")))
    for col, parent, pk in parents:
        found.append(q.check_foreign_key(rows, col, parent, pk).select(*target.columns)
                     .withColumn("rule", F.lit(f"foreign_key_{col}")))
    violations = found[0]
    for part in found[1:]:
        violations = violations.unionByName(part)
    checkpoint_root(rows.sparkSession)
    violations = violations.checkpoint(eager=True)
    if violations.limit(1).count() == 0:
        return target.unionByName(rows), violations
    return target, violations
