"""Heavy hitters within a stated error, in bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Values that may make up at least ``share`` of the non-null values of a column.

    Returns ``item, estimate, total``, where ``total`` is the number of
    non-null values.  Spark's frequent-items sketch holds about ``tracked``
    values per task, and its estimates are off by at most ``3.5 / tracked`` of
    the total.
    """
    most = 2 * math.ceil(1 / share)  # no more values than that can reach half the share
    found = df.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {most}, {max(tracked, most)})").alias("_top"), F.count(F.lit(1)).alias("total"))
    return (found.select(F.explode("_top").alias("_one"), "total")
            .select("_one.item", F.col("_one.count").alias("estimate"), "total")
            .where(F.col("estimate") >= F.col("total") * (share - 3.5 / tracked)))
