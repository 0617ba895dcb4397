"""Building blocks for restartable streaming jobs.

* ``read_stream`` reads a Parquet table folder (or file) as a stream with
  the table's declared schema.
* ``KeyedTable`` is a Parquet table with one current row per key, fed by
  the micro-batches of a stream.
* ``run_to_completion`` drives a query over everything currently
  available (``availableNow``) and waits for it, so restarts resume from
  the checkpoint's saved offsets.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from kirana.operators.common import task_count
from kirana.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Stream the Parquet files under folder ``source`` with a declared schema.

    ``file_glob`` limits the stream to matching file names in the folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name``: its folder, or its single file within ``data_dir``."""
    path = table_path(data_dir, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return read_stream(spark, data_dir, SCHEMAS[name], max_files_per_trigger, f"{name}.parquet")
    return read_stream(spark, path, SCHEMAS[name], max_files_per_trigger)


def run_to_completion(writer: DataStreamWriter, checkpoint: str, timeout_s: int | None = None) -> None:
    """Start the query on everything available now, wait for the end, surface errors."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("streaming query did not finish in time")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class KeyedTable:
    """A Parquet table with one current row per key, fed in batches, as by ``foreachBatch``.

    Each micro-batch appends its rows, marked with its batch id, and a
    reader takes every key's row of the latest batch (``max_by``), dealt out
    by key to as many tasks as there are rows for.  A batch that is replayed after a crash
    has the same id and appends the same rows again, so it changes nothing.

    With ``write_once`` the writer leaves out every key that is already stored, also by a
    batch that is being replayed.  All stored rows are then current and are read as they are.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 write_once: bool = False):
        self.spark, self.path, self.schema, self.keys = spark, path, schema, list(keys)
        self.write_once = write_once

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the changed rows of a micro-batch, one per key."""
        (rows.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias("_batch"))
         .write.mode("append").parquet(self.path))

    def _stored(self) -> DataFrame | None:
        """Every row of every batch; nothing before the first batch."""
        stored = T.StructType([*self.schema.fields, T.StructField("_batch", T.LongType())])
        try:
            return self.spark.read.schema(stored).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest_batch(self) -> int | None:
        """The id of the latest batch with rows, if any."""
        rows = self._stored()
        return None if rows is None else rows.agg(F.max("_batch")).first()[0]

    def keys_before(self, batch_id: int) -> DataFrame:
        """The keys that batches before this one stored; none before the first."""
        rows = self._stored()
        if rows is None:
            return self.spark.createDataFrame([], self.schema).select(*self.keys)
        return rows.where(F.col("_batch") < batch_id).select(*self.keys)

    def current(self) -> DataFrame:
        """The newest row of every key; empty before the first batch."""
        rows = self._stored()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        if self.write_once:
            return rows.select(*self.schema.fieldNames())
        newest = F.max_by(F.struct(*self.schema.fieldNames()), "_batch").alias("_row")
        rows = rows.repartition(task_count(rows), *self.keys)  # one row per key and batch: nothing to combine before
        return rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in self.keys]).agg(newest).select("_row.*")
