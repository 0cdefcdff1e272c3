"""Predictive models on the order rollup, trained on earlier orders and tested on later ones.

* ``predict_review_score``: a random forest classifying an order's review score from its
  delivery days, delay, revenue, freight and units; trees capture the step from on-time to late
  deliveries that a linear model smooths over.
* ``predict_delivery_delay``: linear regression of the delivery delay from what is known at
  purchase: promised days, customer state, the state of the order's main seller, purchase
  month, freight and units. Delivery, carrier and review data are not used.

Both fit a ``pyspark.ml`` pipeline on the training orders only, so training is distributed, and
both report the test score of the model next to a constant baseline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators import lines as L
from emporium.sources.sinks import stored
from emporium.sources.tables import RawTables, reviews_once

# Orders purchased before this date train the models; the rest test them.
SPLIT_DATE = "2018-04-01"

REVIEW_FEATURES = ("delivery_days", "delivery_delay", "revenue", "freight", "units")


def latest_review_score(reviews: DataFrame) -> DataFrame:
    """(order_id, label): score of each order's latest scored review, ties by review_id."""
    scored = reviews_once(reviews.select("order_id", "review_id", "review_score", "review_creation_date")) \
        .where(F.col("review_score").isNotNull())
    w = Window.partitionBy("order_id").orderBy(F.col("review_creation_date").desc(), F.col("review_id").asc())
    return scored.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1) \
        .select("order_id", F.col("review_score").cast("int").alias("label"))


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    cut = F.to_date(F.lit(SPLIT_DATE))
    return df.where(F.col("order_date") < cut), df.where(F.col("order_date") >= cut)


def review_score_data(rollup: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered sales orders with their label and the five numeric features."""
    return rollup.where(F.col("delivery_date").isNotNull()).join(latest_review_score(reviews), "order_id") \
        .select("order_id", "order_date", "label", *[F.col(c).cast("double").alias(c) for c in REVIEW_FEATURES])


def fit_review_score(train: DataFrame):
    """Fit the review-score pipeline on training orders."""
    stages = [
        VectorAssembler(inputCols=list(REVIEW_FEATURES), outputCol="features", handleInvalid="error"),
        RandomForestClassifier(featuresCol="features", labelCol="label_d", numTrees=60, maxDepth=4, seed=7),
    ]
    return Pipeline(stages=stages).fit(train.withColumn("label_d", F.col("label").cast("double")))


def predict_review_score(rollup: DataFrame, reviews: DataFrame, report: dict | None = None) -> DataFrame:
    """One row per test order: predicted_score (1 to 5) and actual_score."""
    # Fitting, scoring and reporting each pass over the data; store them once.
    data = stored(review_score_data(rollup, reviews), "review-score-data")
    train, test = _split(data)
    model = fit_review_score(train)
    predicted = model.transform(test).select(
        "order_id", F.col("prediction").cast("int").alias("predicted_score"), F.col("label").alias("actual_score"))
    if report is not None:
        report.update(review_score_report(train, predicted))
    return predicted


def review_score_report(train: DataFrame, predicted: DataFrame) -> dict:
    """Test accuracy of the model and of always predicting the most common training label."""
    mode_row = train.groupBy("label").count().orderBy(F.col("count").desc(), F.col("label").asc()).first()
    mode = mode_row["label"] if mode_row else None
    row = predicted.agg(
        F.avg((F.col("predicted_score") == F.col("actual_score")).cast("double")).alias("model"),
        F.avg((F.col("actual_score") == F.lit(mode)).cast("double")).alias("baseline"),
    ).first()
    return {"model_accuracy": row["model"], "baseline_accuracy": row["baseline"], "baseline_label": mode}


def main_seller_state(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """(order_id, seller_state) of the seller with the highest line revenue in each order, ties by seller_id."""
    per = sales.groupBy("order_id", "seller_id").agg(F.sum("revenue").alias("r"))
    w = Window.partitionBy("order_id").orderBy(F.col("r").desc(), F.col("seller_id").asc())
    top = per.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).select("order_id", "seller_id")
    return top.join(merchants.dropDuplicates(["seller_id"]).select("seller_id", "seller_state"), "seller_id", "left") \
        .select("order_id", "seller_state")


def delivery_delay_data(rollup: DataFrame, sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Delivered sales orders with the delay label and purchase-time features only."""
    return rollup.where(F.col("delivery_date").isNotNull()).join(main_seller_state(sales, merchants), "order_id", "left") \
        .select(
            "order_id", "order_date",
            F.col("delivery_delay").cast("int").alias("label"),
            F.col("promised_days").cast("double").alias("promised_days"),
            F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
            F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
            F.month("order_date").cast("string").alias("purchase_month"),
            F.col("freight").cast("double").alias("freight"),
            F.col("units").cast("double").alias("units"),
        )


def fit_delivery_delay(train: DataFrame):
    """Fit the delay pipeline: one-hot states and month, scaled numerics, ridge-regularised least squares."""
    cats = ["customer_state", "seller_state", "purchase_month"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=["promised_days", "freight", "units", *[f"{c}_v" for c in cats]],
                              outputCol="features", handleInvalid="keep"),
              LinearRegression(featuresCol="features", labelCol="label_d", regParam=0.01, elasticNetParam=0.0)]
    return Pipeline(stages=stages).fit(train.withColumn("label_d", F.col("label").cast("double")))


def predict_delivery_delay(rollup: DataFrame, sales: DataFrame, merchants: DataFrame,
                           report: dict | None = None) -> DataFrame:
    """One row per test order: predicted_delay in days and actual_delay."""
    data = stored(delivery_delay_data(rollup, sales, merchants), "delivery-delay-data")
    train, test = _split(data)
    model = fit_delivery_delay(train)
    predicted = model.transform(test).select(
        "order_id", F.col("prediction").cast("double").alias("predicted_delay"), F.col("label").alias("actual_delay"))
    if report is not None:
        report.update(delivery_delay_report(train, predicted))
    return predicted


def delivery_delay_report(train: DataFrame, predicted: DataFrame) -> dict:
    """Test root-mean-square error of the model and of predicting the training mean delay."""
    mean = train.agg(F.avg(F.col("label").cast("double")).alias("m")).first()["m"]
    row = predicted.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_delay") - F.col("actual_delay"), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("actual_delay"), 2))).alias("baseline"),
    ).first()
    return {"model_rmse": row["model"], "baseline_rmse": row["baseline"], "baseline_mean": mean}


# Runners over the raw extracts under ``root``.

def predict_review_score_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    rollup = L.order_rollup(raw.order_units, raw.order_headers, raw.buyers)
    report: dict = {}
    predicted = predict_review_score(rollup, raw.reviews, report)
    print(f"review score, accuracy on test orders: {report}")
    return predicted


def predict_delivery_delay_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    rollup = L.order_rollup(raw.order_units, raw.order_headers, raw.buyers)
    sales = L.sales_lines_of(raw.order_units, raw.order_headers)
    report: dict = {}
    predicted = predict_delivery_delay(rollup, sales, raw.merchants, report)
    print(f"delivery delay, error on test orders in days: {report}")
    return predicted
