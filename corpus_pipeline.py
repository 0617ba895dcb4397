"""Cleans a document table step by step until it is ready for training.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step before
kept, and the folder with the tables that go with them; each result is written and read again as the
next step's documents.  All steps but the last return the columns of ``documents``.

Rows without a text, with repeated ids or without an id are handled like any other: decisions are
taken by text, so equal texts share them.  Columns beyond the usual ones are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import decontamination, exact_dedup, near_dedup, piece_codec, toxicity
from kirana.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.fitted_model(spark, docs, data_dir)
    return docs.where(toxicity.toxicity_score(model) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, lower and upper case A-Z being equal: the one with the largest id."""
    return exact_dedup.drop_copies(docs)


def _by_text(docs: DataFrame) -> DataFrame:
    """The rows as one column, with the text and its digest; a missing text has no digest."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text",
                       F.substring(F.unhex(F.sha2("text", 256)), 1, 16).alias("digest"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of nearly equal or equal ones."""
    keyed = _by_text(docs)
    labels = near_dedup.label_near_copies(keyed.select("digest", "text"), id_column="digest")
    dropped = labels.where("NOT kept").select("digest").distinct()
    return keyed.join(dropped, "digest", "left_anti").dropDuplicates(["digest"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    keyed = _by_text(docs)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_contamination(keyed.select("digest", "text"), benchmark, id_column="digest")
    return keyed.join(found.select("digest").distinct(), "digest", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, pieces)``: the documents as ids of the vocabulary in the folder ``TOKENIZER_DIR``."""
    return piece_codec.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the encoded documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
