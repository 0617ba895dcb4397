"""Finds the categories of catalog listings that were scraped without one."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.columns import normalized_key
from kirana.session import fresh_dir
from kirana.sources.tables import read_table

#: Hashed title words that the model tells apart; it holds one number for each of them and category.
TITLE_FEATURES = 1 << 16
#: Occurrences that every word is taken to have in every category.  Together they must stay few beside the real
#: ones, or common words decide for the largest category.
SMOOTHING = 0.001


def predict_categories(known: DataFrame, asked: DataFrame) -> DataFrame:
    """``(line_no, predicted_category)`` for the rows of ``asked``, learned from ``known`` with its ``category_key``.

    A product code that is known gives its most frequent category (of equally frequent ones the last in
    order).  Other listings are classified by the words of their title and brand with naive Bayes.  Sites add
    search words for other products behind a bar in the title, so only what stands before it counts.
    Without known rows there are no predictions.
    """
    if known.isEmpty():
        return asked.select("line_no", F.lit(None).cast("string").alias("predicted_category"))
    by_code = (known.where("product_code IS NOT NULL").groupBy("product_code", "category_key").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("product_code").agg(F.max_by("category_key", F.struct("n", "category_key")).alias("code_category")))
    words = F.split(F.lower(F.concat_ws(" ", F.split("title", r"\|")[0], "brand")), r"[^\p{L}\p{N}]+")
    hashed = HashingTF(numFeatures=TITLE_FEATURES, binary=True, inputCol="words", outputCol="features")
    labels = StringIndexer(inputCol="category_key", outputCol="label").fit(known)
    model = NaiveBayes(smoothing=SMOOTHING).fit(labels.transform(hashed.transform(known.withColumn("words", words))).select("features", "label"))
    classified = IndexToString(inputCol="prediction", outputCol="title_category", labels=labels.labels).transform(
        model.transform(hashed.transform(asked.withColumn("words", words))))
    return classified.join(by_code, "product_code", "left").select(
        "line_no", F.coalesce("code_category", "title_category").alias("predicted_category"))


def predict_missing_categories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict the category of every listing without one, and of a held-out fifth to show how good that is.

    Listings whose ``line_no`` is divisible by 5 are never learned from.  Writes ``predictions``, which are
    returned, and ``catalog_listings`` with missing categories filled in, under ``out_dir`` (a new folder by
    default).  Categories are compared without surrounding white space and in lower case.
    """
    out_dir = out_dir or fresh_dir(spark, "filled_categories")
    listings = read_table(spark, data_dir, "catalog_listings")
    keyed = listings.withColumn("category_key", F.nullif(normalized_key("category"), F.lit("")))
    predictions = predict_categories(keyed.where("category_key IS NOT NULL AND line_no % 5 <> 0"),
                                     keyed.where("category_key IS NULL OR line_no % 5 = 0"))
    predictions.write.parquet(f"{out_dir}/predictions")
    predictions = spark.read.schema(predictions.schema).parquet(f"{out_dir}/predictions")
    (keyed.join(predictions, "line_no", "left")
     .withColumn("category", F.when(F.col("category_key").isNull(), F.col("predicted_category")).otherwise(F.col("category")))
     .select(*listings.columns).write.parquet(f"{out_dir}/catalog_listings.parquet"))
    return predictions
