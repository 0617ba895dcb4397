"""Models over the shop tables, trained and applied with Spark MLlib.

Features are built with grouped aggregates and joins (one row per
customer or per order), assembled into vectors and fitted by MLlib's
distributed estimators; nothing is collected to the Spark driver except
the fitted model's coefficients or centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.operators.joins import distinct_lines
from kirana.session import checkpoint_root
from kirana.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- customer segments

def rfm_features(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer with at least one dated order.

    Recency is counted in days back from the newest order date in the data,
    so the result does not depend on the day the job runs.
    """
    dated = orders.where(F.col("order_date").isNotNull()).join(
        customers.select("customer_id"), "customer_id", "left_semi")
    per = dated.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("monetary"))
    # One scalar: the reference day for recency.
    asof = dated.agg(F.max("order_date")).first()[0]
    return per.withColumn("recency_days", F.datediff(F.lit(asof), F.col("last_order")))


def customer_segments(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7,
                      max_iter: int = 30) -> DataFrame:
    """Segment customers by recency, frequency and value with k-means.

    Frequency and value are log-scaled and all three features standardised
    before clustering.  Segments are numbered by the mean value of their
    members, 0 for the lowest, so the numbering is stable across runs.
    Returns ``customer_id, segment, recency_days, frequency, monetary``.
    """
    checkpoint_root(spark)
    rfm = rfm_features(_t(spark, data_dir, "purchases"), _t(spark, data_dir, "shoppers"))
    feats = rfm.select("customer_id", "recency_days", "frequency", "monetary",
                       F.col("recency_days").cast("double").alias("_r"),
                       F.log1p("frequency").alias("_f"),
                       F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_m")
                       ).checkpoint(eager=True)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter)])
    scored = pipe.fit(feats).transform(feats)
    order = scored.groupBy("_cluster").agg(F.avg("monetary").alias("_value"))
    order = order.withColumn("segment", F.row_number().over(Window.orderBy("_value", "_cluster")) - 1)
    return (scored.join(F.broadcast(order.select("_cluster", "segment")), "_cluster")
            .select("customer_id", F.col("segment").cast("int"), "recency_days", "frequency", "monetary"))


# ---------------------------------------------------------------- cancellation model

def order_features(orders: DataFrame, lines: DataFrame, products: DataFrame,
                   customers: DataFrame) -> DataFrame:
    """One feature row per order from its amount, date, customer and lines (never its status)."""
    p = products.select("product_id", "price")
    li = distinct_lines(lines).join(p, "product_id", "left")
    value = F.col("quantity") * F.col("price") * (1 - F.coalesce(F.col("discount_pct"), F.lit(0.0)) / 100)
    per_order = li.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        F.max("quantity").alias("max_qty"), F.avg("discount_pct").alias("avg_disc"),
        F.sum(value).alias("line_value"), F.max("price").alias("max_price"))
    cust = customers.select("customer_id", F.lit(1.0).alias("_known"))
    o = orders.join(per_order, "order_id", "left").join(cust, "customer_id", "left")
    amount = F.coalesce(F.col("total_amount"), F.col("line_value"), F.lit(0.0))
    return o.select(
        "order_id", "status",
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("f_amount"),
        F.col("total_amount").isNull().cast("double").alias("f_amount_missing"),
        F.log1p(F.coalesce(F.col("n_lines"), F.lit(0))).alias("f_lines"),
        F.log1p(F.greatest(F.coalesce(F.col("units"), F.lit(0)), F.lit(0))).alias("f_units"),
        F.log1p(F.greatest(F.coalesce(F.col("max_qty"), F.lit(0)), F.lit(0))).alias("f_max_qty"),
        F.coalesce(F.col("avg_disc"), F.lit(0.0)).alias("f_disc"),
        F.log1p(F.greatest(F.coalesce(F.col("line_value"), F.lit(0.0)), F.lit(0.0))).alias("f_value"),
        F.log1p(F.greatest(F.coalesce(F.col("max_price"), F.lit(0.0)), F.lit(0.0))).alias("f_max_price"),
        (F.log1p(F.greatest(amount, F.lit(0.0)))
         - F.log1p(F.greatest(F.coalesce(F.col("line_value"), F.lit(0.0)), F.lit(0.0)))).alias("f_gap"),
        F.coalesce(F.col("_known"), F.lit(0.0)).alias("f_known_customer"),
        F.coalesce(F.month("order_date"), F.lit(0)).cast("double").alias("f_month"),
        F.coalesce(F.year("order_date") - 2023, F.lit(-1)).cast("double").alias("f_year"))


FEATURES = ["f_amount", "f_amount_missing", "f_lines", "f_units", "f_max_qty", "f_disc", "f_value",
            "f_max_price", "f_gap", "f_known_customer", "f_month", "f_year"]


def cancellation_model(spark: SparkSession, data_dir: str, seed: int = 42,
                       holdout_mod: int = 5) -> DataFrame:
    """Score each order's chance of cancellation with a logistic model.

    Trained on delivered (0) and cancelled (1) orders whose id is not a
    multiple of ``holdout_mod``; scores the pending orders and the held-out
    labelled ones.  Returns ``order_id, p_cancel``.  The fit (L-BFGS on
    the full training set) is deterministic, so a fixed ``seed`` -- kept
    for callers that pass one -- always gives the same scores.
    """
    feats = order_features(_t(spark, data_dir, "purchases"), _t(spark, data_dir, "purchase_lines"),
                           _t(spark, data_dir, "products"), _t(spark, data_dir, "shoppers"))
    label = (F.when(F.col("status") == "Cancelled", 1.0)
             .when(F.col("status") == "Delivered", 0.0))
    # Materialize the feature table once: the fit makes several passes and
    # the scoring reads it again.
    checkpoint_root(spark)
    feats = feats.withColumn("label", label).checkpoint(eager=True)
    train = feats.where(F.col("label").isNotNull() & (F.col("order_id") % holdout_mod != 0))
    score = feats.where((F.col("status") == "Pending")
                        | (F.col("label").isNotNull() & (F.col("order_id") % holdout_mod == 0)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_x"),
        LogisticRegression(featuresCol="_x", labelCol="label", maxIter=50, regParam=0.001,
                           standardization=True, probabilityCol="_prob")])
    model = pipe.fit(train)
    out = model.transform(score)
    return out.select("order_id", vector_to_array("_prob")[1].alias("p_cancel"))
