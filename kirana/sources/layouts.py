"""Physical layouts that let Spark skip data instead of scanning it.

* ``write_partitioned``: one folder per value of a low-cardinality column;
  an equality filter on it becomes a ``PartitionFilters`` entry and only
  that folder is listed and read.
* ``write_bucketed``: a catalog table hashed into a fixed number of
  buckets and sorted within them; two tables bucketed the same way on the
  join key join without an ``Exchange`` on either side.
* ``write_date_sorted``: files range-partitioned on a date and sorted
  within, so every file covers a narrow, non-overlapping date range and
  Parquet min/max statistics let a range read skip the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators.common import qcol


#: Put before each text that names a partition folder, so that an empty text and NULL stay apart.
_MARK = "="


def write_partitioned(df: DataFrame, path: str, col: str) -> None:
    """Write one partition folder per distinct value of the text column ``col`` (NULL has its own).

    A rebalance on the column lets adaptive execution split a hot value
    over several writer tasks instead of one.
    """
    marked = df.withColumn(col, F.concat(F.lit(_MARK), qcol(col)))
    marked.hint("rebalance", col).write.partitionBy(col).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, col: str) -> DataFrame:
    """Read a folder partitioned by ``col`` with the declared schema (no type guessing of folder names)."""
    stored = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return stored.withColumn(col, F.substring(qcol(col), len(_MARK) + 1, 2**31 - 1))


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str | None = None) -> None:
    """Save ``df`` as a catalog table bucketed and sorted by ``key``.

    Rows are first dealt out by bucket, so that each bucket is written by
    few tasks; a bucket with a very frequent key is spread over several.
    """
    bucket = F.pmod(F.hash(qcol(key)), F.lit(buckets))
    dealt = df.repartitionByRange(buckets, bucket, F.xxhash64(*map(qcol, df.columns)))
    writer = dealt.write.bucketBy(buckets, key).sortBy(key).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def write_date_sorted(df: DataFrame, path: str, col: str, files: int | None = None,
                      tiebreak: str | None = None) -> None:
    """Write files that each hold a ``col`` range of their own, sorted within.

    Ranges are cut between dates: files of different ranges share no date.
    A date with more rows than a range should have gets a range of its own,
    which is then written as several files.  ``tiebreak`` sorts rows of a date.
    """
    files = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One row per date from here on, so windows over all of them stay small.
    days = df.groupBy(qcol(col).alias("_day")).agg(F.count(F.lit(1)).alias("_rows"))
    in_order = Window.orderBy("_day")
    size = F.greatest(F.ceil(F.sum("_rows").over(Window.partitionBy()) / files), F.lit(1))
    days = (days.withColumn("_parts", F.ceil(F.col("_rows") / size))
            .withColumn("_range", F.floor((F.sum("_rows").over(in_order) - F.col("_rows")) / size)))
    alone = (F.col("_parts") > 1) | (F.lag("_parts", 1, 2).over(in_order) > 1)
    starts = alone | (F.col("_range") != F.lag("_range").over(in_order))
    days = days.withColumn("_new", F.when(starts, F.col("_parts")).otherwise(0))
    days = days.select("_day", "_parts", (F.sum("_new").over(in_order) - F.col("_parts")).alias("_first")).checkpoint()
    count = days.agg(F.max(F.col("_first") + F.col("_parts"))).first()[0] or 1
    part = F.col("_first") + F.pmod(F.xxhash64(*map(qcol, df.columns)), F.col("_parts"))
    keys = [qcol(col)] + ([qcol(tiebreak)] if tiebreak else [])
    (df.join(days, qcol(col).eqNullSafe(F.col("_day"))).repartitionById(count, part.cast("int"))
     .sortWithinPartitions(*keys).select(*map(qcol, df.columns)).write.parquet(path))
