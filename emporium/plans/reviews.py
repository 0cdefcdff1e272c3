"""Review questions: score distribution, delivery against score, telling words, and campaign outcomes.

An order's score is the mean ``review_score`` of its distinct reviews (a repeated row counts once,
null scores are ignored, and a review filed for two orders counts for both). Reviews are reduced
to one row per order before any join, so joins never multiply order rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.text import clean_code, ratio
from emporium.operators import lines as L
from emporium.sources.tables import RawTables, reviews_once


def order_scores(reviews: DataFrame) -> DataFrame:
    """(order_id, score): mean score of each order's distinct, non-null reviews."""
    return reviews_once(reviews.select("order_id", "review_id", "review_score")) \
        .where(F.col("review_score").isNotNull()) \
        .groupBy("order_id").agg(F.avg(F.col("review_score").cast("double")).alias("score"))


def guarded_corr(x: str, y: str):
    """Pearson correlation that is null, never an error, for fewer than two rows or a constant side."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return F.try_divide(F.covar_samp(xd, yd), F.stddev_samp(xd) * F.stddev_samp(yd))


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """Number and share of distinct (review, order) rows per review score."""
    per = reviews_once(reviews.select("order_id", "review_id", "review_score")) \
        .where(F.col("review_score").isNotNull()) \
        .groupBy("review_score").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))
    return per.withColumn("share", ratio(F.col("reviews"), F.sum("reviews").over(Window.partitionBy())))


def _delivered_scored(rollup: DataFrame, reviews: DataFrame) -> DataFrame:
    return rollup.where(F.col("delivery_date").isNotNull()).join(order_scores(reviews), "order_id")


def delivery_vs_review(rollup: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean order score by weekly delivery-time bucket and lateness."""
    scored = _delivered_scored(rollup, reviews)
    return scored.groupBy(
        F.floor(F.col("delivery_days") / 7).cast("int").alias("bucket"),
        (F.col("delivery_delay") > 0).alias("late"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg("score").alias("avg_score"),
        F.avg(F.when(F.col("score") <= 2, 1.0).otherwise(0.0)).alias("low_share"),
    )


def delivery_review_correlation(rollup: DataFrame, reviews: DataFrame) -> DataFrame:
    """Correlation of delivery days and of delay with the order score over delivered orders."""
    return _delivered_scored(rollup, reviews).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        guarded_corr("delivery_days", "score").alias("corr_days_score"),
        guarded_corr("delivery_delay", "score").alias("corr_delay_score"),
    )


def review_words(reviews: DataFrame) -> DataFrame:
    """Every word that customers write: how many reviews use it, and how many of those score two or less.

    A word is a run of letters of any script with their combining marks, in lower case. A review counts
    once for a word in its title or message. ``lift`` compares a word's share of low scores with that
    of all reviews with a score, with or without text; it is null if none is low.
    """
    scored = reviews.where(F.col("review_score").isNotNull())
    low = F.count_if(F.col("review_score") <= 2)
    overall = reviews_once(scored.select("review_id", "order_id", "review_score")).agg(ratio(low, F.count("*"))).first()[0]

    def words(text: str) -> Column:
        found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
        return F.transform(found, F.lower)

    used = reviews_once(scored).select("review_score", F.explode(F.array_union(words("review_comment_title"), words("review_comment_message"))).alias("word"))
    return used.groupBy("word").agg(F.count("*").cast("bigint").alias("reviews"), low.cast("bigint").alias("low_reviews")) \
        .withColumn("low_share", ratio(F.col("low_reviews"), F.col("reviews"))) \
        .withColumn("lift", ratio(F.col("low_share"), F.lit(overall).cast("double")))


def campaign_effectiveness(rollup: DataFrame, reviews: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: touched sales orders, scored ones, mean score and share followed by another order.

    A touched order is followed when its person has a sales order with a strictly later purchase
    time; each person's latest purchase time is a grouped aggregate joined back, so a person
    with very many orders is combined map-side. Orders without a person take no part in that join.
    Descriptive, not causal.
    """
    touches = campaigns.select("order_id", clean_code(F.col("campaign")).alias("campaign")) \
        .where(F.col("campaign").isNotNull()).distinct()
    orders = rollup.select("order_id", "customer_unique_id", "order_purchase_timestamp")
    known = orders.where(F.col("customer_unique_id").isNotNull())
    latest = known.groupBy("customer_unique_id").agg(F.max("order_purchase_timestamp").alias("_latest"))
    followed = known.join(latest, "customer_unique_id").where(F.col("order_purchase_timestamp") < F.col("_latest")) \
        .select("order_id", F.lit(True).alias("followed"))
    touched = touches.join(orders.select("order_id"), "order_id").join(followed, "order_id", "left") \
        .join(order_scores(reviews), "order_id", "left")
    return touched.groupBy("campaign").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count("score").cast("bigint").alias("scored_orders"),
        F.avg("score").alias("avg_score"),
        F.avg(F.when(F.col("followed"), 1.0).otherwise(0.0)).alias("repeat_share"),
    )


# Runners over the raw extracts under ``root``.

def _rollup(spark: SparkSession, root: str, ts: bool = False) -> DataFrame:
    raw = RawTables(spark, root)
    return L.order_rollup(raw.order_units, raw.order_headers, raw.buyers, keep_purchase_timestamp=ts)


def review_score_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return review_score_distribution(RawTables(spark, root).reviews)


def delivery_vs_review_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_vs_review(_rollup(spark, root), RawTables(spark, root).reviews)


def delivery_review_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_review_correlation(_rollup(spark, root), RawTables(spark, root).reviews)


def campaign_effectiveness_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return campaign_effectiveness(_rollup(spark, root, ts=True), raw.reviews, raw.campaign_orders)


def review_words_job(spark: SparkSession, root: str) -> DataFrame:
    return review_words(RawTables(spark, root).reviews)
