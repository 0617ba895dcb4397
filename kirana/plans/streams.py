"""Streaming jobs run to completion over a data folder, returning their result tables.

Each call gets a fresh output and checkpoint folder under the shared
checkpoint folder; pass ``out``/``checkpoint`` explicitly to resume a
stopped run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.session import fresh_dir
from kirana.sources.tables import read_table
from kirana.streaming import jobs
from kirana.streaming.core import read_table_stream


def _dirs(spark, name, out, checkpoint):
    base = fresh_dir(spark, name) if out is None or checkpoint is None else None
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def stream_daily_status_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Running orders and stored revenue per order date and status from a stream of orders."""
    out, checkpoint = _dirs(spark, "daily_status", out, checkpoint)
    return jobs.daily_status_counts(spark, read_table_stream(spark, data_dir, "purchases"), out, checkpoint)


STREAM_DAILY_STATUS_COUNTS_SQL = """
SELECT order_date, status, COUNT(*) AS orders,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM purchases GROUP BY order_date, status
"""


def stream_catalog_dedupe(spark: SparkSession, data_dir: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Each distinct listing content once, from a stream of scraped rows."""
    out, checkpoint = _dirs(spark, "catalog_dedupe", out, checkpoint)
    return jobs.catalog_dedupe(spark, read_table_stream(spark, data_dir, "catalog_listings"), out,
                               checkpoint)


def stream_product_units(spark: SparkSession, data_dir: str, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Units and distinct lines per product from a stream of order lines with redeliveries."""
    out, checkpoint = _dirs(spark, "product_units", out, checkpoint)
    return jobs.product_units(spark, read_table_stream(spark, data_dir, "purchase_lines"), out,
                              checkpoint)


STREAM_PRODUCT_UNITS_SQL = """
SELECT product_id, COUNT(*) AS lines, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM purchase_lines) WHERE product_id IS NOT NULL GROUP BY product_id
"""


def ingest_order_lines_stream(spark: SparkSession, data_dir: str, out: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Stream order lines into a lines table, quarantining unknown orders and products."""
    out, checkpoint = _dirs(spark, "ingest_lines", out, checkpoint)
    return jobs.ingest_order_lines(spark, read_table_stream(spark, data_dir, "purchase_lines"),
                                   read_table(spark, data_dir, "purchases"),
                                   read_table(spark, data_dir, "products"), out, checkpoint)


def ingest_order_updates_stream(spark: SparkSession, data_dir: str, out: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Stream the order change log into a current-state table per known order."""
    out, checkpoint = _dirs(spark, "ingest_updates", out, checkpoint)
    return jobs.ingest_order_updates(spark, read_table_stream(spark, data_dir, "order_updates"),
                                     read_table(spark, data_dir, "purchases"), out, checkpoint)


INGEST_ORDER_UPDATES_STREAM_SQL = """
WITH u AS (SELECT * FROM order_updates WHERE order_id IN (SELECT order_id FROM purchases))
SELECT k.order_id,
       (SELECT status FROM u x WHERE x.order_id = k.order_id AND status IS NOT NULL
        ORDER BY updated_at DESC, update_id DESC LIMIT 1) AS status,
       (SELECT total_amount FROM u x WHERE x.order_id = k.order_id AND total_amount IS NOT NULL
        ORDER BY updated_at DESC, update_id DESC LIMIT 1) AS total_amount,
       k.last_updated_at
FROM (SELECT order_id, MAX(updated_at) AS last_updated_at FROM u GROUP BY order_id) k
"""
