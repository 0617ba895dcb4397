"""CSV reader and writer that round-trip values exactly.

* Quotes inside values are doubled (``escape='"'``), so a price written
  as ``"₹1,299.00"`` with its own quotes survives a write and a read.
* Leading and trailing blanks are kept on both sides.
* Timestamps carry microseconds and an explicit UTC offset.
* A NULL is written as an empty field and an empty string as ``""``, and
  read back the same way.
* Reads take a declared schema; inference would cost an extra pass over
  the data and could type a column differently from file to file.
* A quoted value may hold line breaks.  Such a file is read by one task, so
  the writer starts a new file after ``ROWS_PER_FILE`` rows.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ROWS_PER_FILE = 250_000

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def csv_scan(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
             infer: bool = False) -> DataFrame:
    """Read a header CSV file or folder.

    With ``schema`` the columns are typed as declared (the normal case).
    Without it every column is text unless ``infer`` asks for an
    inference pass.
    """
    # An unquoted empty field is NULL and a quoted one ("") the empty string: no
    # text value is treated as the NULL marker, and quoted empties stay text.
    reader = (spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE").option("multiLine", "true")
              .option("nullValue", "\u0000").option("emptyValue", ""))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_scan_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read all header CSV files under a folder into the columns of ``schema``, whatever their order there.

    Spark matches the columns of a CSV file by position.  So the first line of each file is looked up in
    a pass over plain text, and files with the same header are read together under a schema in their order.
    Only headers and file names reach the Spark driver.  Columns that a file lacks are NULL there; columns
    that ``schema`` does not name are left out.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select("value", "_metadata.file_path", "_metadata.file_block_start")
             .where("file_block_start = 0").withColumn("at", F.monotonically_increasing_id()))
    headers = lines.groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    layouts = headers.groupBy("header").agg(F.collect_list("file_path").alias("files")).orderBy("header").collect()

    parts = [spark.createDataFrame([], schema)]
    for header, files in layouts:
        names = next(csv.reader([header.lstrip("\ufeff")]))
        fields = [schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in names]
        # File names are reported in the form of a URL.
        found = csv_scan(spark, [unquote(file) for file in files], T.StructType(fields))
        parts.append(found.select(*[F.col(f"`{f.name}`") if f.name in names else F.lit(None).cast(f.dataType).alias(f.name)
                                    for f in schema.fields]))
    return reduce(DataFrame.union, parts)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists",
             drop: tuple[str, ...] = ("row_id",)) -> None:
    """Write ``df`` as a header CSV folder (one part file per task).

    Helper columns named in ``drop`` (a synthetic row id) are left out.
    """
    cols = [c for c in df.columns if c not in drop]
    (df.select(*cols).write.mode(mode).options(**CSV_OPTIONS)
     .option("quoteAll", "false").option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))
