"""What was known about a customer on a day: periods of a change log and the lookup of dates in them.

Dates are looked up at their start, so of all changes of a day only the last value of each column can
matter.  Changes are first reduced to one row per key and day, which also bounds the rows that a window
over one key sees by the number of days, however many changes or lookups that key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.common import qcol


def _daily_changes(log: DataFrame, key: str, cols: Sequence[str], at: str, change_id: str) -> DataFrame:
    """Per key and day the last non-null value of each column, effective from the next day on."""
    rank = F.struct(at, change_id)
    return log.groupBy(key, F.date_add(F.to_date(at), 1).alias("start")).agg(
        *[F.max_by(qcol(c), F.when(qcol(c).isNotNull(), rank)).alias(c) for c in cols])


def value_periods(base: DataFrame, log: DataFrame, key: str, cols: Sequence[str], at: str = "updated_at",
                  change_id: str = "update_id") -> DataFrame:
    """``(key, start_date, end_date, cols...)``: the values that each key had at the start of each day.

    A period runs from ``start_date`` to the day before ``end_date``.  The first one, with the values of
    ``base`` where no change had set any, has no start; the one in force has no end.  Changes of keys that
    ``base`` does not hold are left out, and changes that repeat the values in force start no period.
    """
    first = base.select(key, F.lit(None).cast("date").alias("start"), *[qcol(c) for c in cols])
    changes = _daily_changes(log, key, cols, at, change_id).join(base.select(key), key, "left_semi")
    by_day = Window.partitionBy(key).orderBy(F.asc_nulls_first("start"))
    filled = first.unionByName(changes).select(
        key, "start", *[F.last(qcol(c), ignorenulls=True).over(by_day).alias(c) for c in cols])
    values, before = F.struct(*[qcol(c) for c in cols]), F.lag("values").over(by_day)
    changed = (filled.withColumn("values", values)
               .withColumn("same", F.col("start").isNotNull() & before.eqNullSafe(F.col("values"))).where("NOT same"))
    return changed.select(key, F.col("start").alias("start_date"), F.lead("start").over(by_day).alias("end_date"),
                          *[qcol(c) for c in cols])


def values_on_dates(rows: DataFrame, periods: DataFrame, key: str, date: str, cols: Sequence[str]) -> DataFrame:
    """Adds ``<col>_then``, the value at the start of the row's date, and ``<col>_now`` to each row.

    Distinct dates of a key are merged with its periods in date order, and each takes the values of the
    period before it.  The rows then meet their date in a plain join, so the rows of one key are spread
    by date.  A missing date has no values then; an unknown or missing key has none at all.
    """
    dates = rows.select(key, qcol(date).alias("date")).where(qcol(key).isNotNull()).distinct()
    merged = (periods.select(key, F.col("start_date").alias("date"), F.lit(0).alias("asks"),
                             F.struct(*[qcol(c) for c in cols]).alias("values"), F.lit(True).alias("known"))
              .unionByName(dates.withColumn("asks", F.lit(1)), allowMissingColumns=True))
    in_order = Window.partitionBy(key).orderBy(F.asc_nulls_first("date"), "asks")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = merged.select(key, "date", "asks", F.last("values", ignorenulls=True).over(in_order).alias("then"),
                          F.last("values", ignorenulls=True).over(whole).alias("now")).where("asks = 1")
    found = found.select(qcol(key).alias("_key"), F.col("date").alias("_date"), "then", "now")
    joined = rows.join(found, (qcol(key) == F.col("_key")) & qcol(date).eqNullSafe(F.col("_date")), "left")
    return joined.select(*[qcol(c) for c in rows.columns],
                         *[F.when(F.col("_date").isNotNull(), F.col("then")[c]).alias(f"{c}_then") for c in cols],
                         *[F.col("now")[c].alias(f"{c}_now") for c in cols])
