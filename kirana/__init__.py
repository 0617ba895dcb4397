"""kirana: retail data preparation and shop analytics on Apache Spark.

The package cleans scraped product catalogs, answers questions about
shoppers, products, orders and order lines, audits key and value rules,
applies validated batches of table changes and keeps streaming
aggregates current.  Every job is a DataFrame plan: rows stay on the
executors and only schemas, small summaries and pass/fail verdicts ever
reach the Spark driver.

Layout
------
``sources``    typed table readers, CSV reader/writer, table layouts, SQL entry
``functions``  column expressions (money sums, price parsing, tiers, rounding)
``operators``  reusable DataFrame -> DataFrame building blocks
``plans``      the named jobs, each ``(spark, data_dir, **params) -> DataFrame``
``streaming``  Structured Streaming jobs with restartable checkpoints
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
