"""Run caller SQL over the shop tables, registered under their own names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kirana.sources.tables import SHOP_TABLES, register_views


def sql_query(spark: SparkSession, data_dir: str, sql: str,
              args: Mapping[str, object] | None = None, tables=SHOP_TABLES) -> DataFrame:
    """Register ``tables`` as temporary views and run ``sql`` with bound parameters.

    Parameters are bound by name (``:name`` markers), never pasted into
    the text, so values cannot change the statement.  The result is an
    ordinary lazy DataFrame planned by Catalyst.
    """
    register_views(spark, data_dir, tables)
    return spark.sql(sql, args=dict(args or {}))
