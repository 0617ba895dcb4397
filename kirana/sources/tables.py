"""Declared schemas of the shop tables and a typed Parquet reader.

Every table is read with its declared ``StructType`` so a scan never
infers types, Catalyst can prune columns and push filters into the
Parquet reader, and a file with a drifted schema fails loudly instead of
silently changing a query.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, D, DT, TS, I = T.LongType(), T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOPPERS = _schema(("customer_id", L), ("customer_name", S), ("email", S), ("city", S),
                   ("join_date", DT), ("state", S))
PRODUCTS = _schema(("product_id", L), ("product_name", S), ("category", S), ("price", D),
                   ("stock_qty", L))
PURCHASES = _schema(("order_id", L), ("customer_id", L), ("order_date", DT), ("status", S),
                    ("total_amount", D))
PURCHASE_LINES = _schema(("item_id", L), ("order_id", L), ("product_id", L), ("quantity", L),
                         ("discount_pct", D))
CATALOG_LISTINGS = _schema(("line_no", L), ("product_code", S), ("source", S), ("title", S),
                           ("brand", S), ("category", S), ("rating", D), ("ratings_count", L),
                           ("initial_price", S), ("final_price", S), ("discount", D),
                           ("scraped_at", TS))
SHOPPER_UPDATES = _schema(("update_id", L), ("customer_id", L), ("join_date", DT), ("state", S),
                          ("city", S), ("updated_at", TS))
ORDER_UPDATES = _schema(("update_id", L), ("order_id", L), ("status", S), ("total_amount", D),
                        ("updated_at", TS))
ORDER_BATCHES = _schema(("batch_id", L), ("order_id", L), ("customer_id", L), ("order_date", DT),
                        ("status", S), ("total_amount", D), ("submitted_at", TS))
BATCH_LINES = _schema(("batch_id", L), ("item_id", L), ("order_id", L), ("product_id", L),
                      ("quantity", L), ("discount_pct", D))
PRODUCT_SUBMISSIONS = _schema(("submission_id", L), ("product_id", L), ("product_name", S),
                              ("category", S), ("price", D), ("stock_qty", L), ("submitted_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "catalog_listings": CATALOG_LISTINGS,
    "shopper_updates": SHOPPER_UPDATES,
    "order_updates": ORDER_UPDATES,
    "order_batches": ORDER_BATCHES,
    "batch_lines": BATCH_LINES,
    "product_submissions": PRODUCT_SUBMISSIONS,
}

#: The key column of each shop table.
KEYS = {"shoppers": "customer_id", "products": "product_id", "purchases": "order_id",
        "purchase_lines": "item_id", "catalog_listings": "line_no"}

#: The four core shop tables, in load order (parents before children).
SHOP_TABLES = ("shoppers", "products", "purchases", "purchase_lines")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def committed_paths(spark: SparkSession, run_dir: str, name: str) -> list[str]:
    """Folders of a table as a committed change run left it; none if no attempt finished its manifest."""
    try:
        manifests = spark.read.schema("table_name string, paths array<string>").json(f"{run_dir}/manifest-*")
    except AnalysisException:  # no attempt came as far as a manifest
        return []
    row = manifests.where(F.col("table_name") == name).orderBy("paths").select("paths").first()
    return list(row["paths"]) if row else []


def paths_in_force(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Where every shop table lies: in a folder of tables, or as a committed change run left it."""
    return {name: committed_paths(spark, data_dir, name) or [table_path(data_dir, name)] for name in SCHEMAS}


def commit_paths(spark: SparkSession, run_dir: str, attempt: str, tables: dict[str, list[str]]) -> None:
    """Publish the tables of a change run, all at once.  Whoever reads ``run_dir`` sees none of them before."""
    (spark.createDataFrame([(name, paths) for name, paths in tables.items()],
                           "table_name string, paths array<string>")
     .coalesce(1).write.json(f"{run_dir}/manifest-{attempt}"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema.

    ``data_dir`` is a folder of tables, or the folder of a committed change
    run, whose tables are read as that run left them.
    """
    reader = spark.read.schema(SCHEMAS[name])
    try:
        return reader.parquet(table_path(data_dir, name))
    except AnalysisException:
        paths = committed_paths(spark, data_dir, name)
        if not paths:
            raise
        return reader.parquet(*paths)


def register_views(spark: SparkSession, data_dir: str, names=SHOP_TABLES) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
