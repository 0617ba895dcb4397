"""How the operators store intermediate tables and hand texts to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kirana.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read again.

    They are computed once, survive lost executors, and Spark knows their size when it plans joins.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


#: Texts that are handed to Python at once; Spark's default of 10,000 is meant for short rows.
TEXTS_PER_BATCH = 2000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same rows; from now on the session hands at most ``TEXTS_PER_BATCH`` rows to Python at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(name)) <= TEXTS_PER_BATCH:
        conf.set(name, str(TEXTS_PER_BATCH))
    return docs
