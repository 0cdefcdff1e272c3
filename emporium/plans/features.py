"""What was known about an order's buyer and seller at the moment of purchase, for the prediction jobs.

A feature may only use what had happened before the purchase. ``totals_before`` adds up events of the same
person or seller that came strictly earlier. It first adds up whole months, and compares single times
only within a month, so a seller with a large share of all orders is dealt over as many tasks as months.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.text import ratio
from emporium.operators import lines as L
from emporium.sources.sinks import stored
from emporium.sources.tables import RawTables, buyers_once, headers_once, reviews_once


def totals_before(questions: DataFrame, events: DataFrame, key: str, measures: Mapping[str, str]) -> DataFrame:
    """For each row of ``questions``, measures over the events of the same ``key`` with an earlier ``time``.

    ``questions`` has ``order_id``, ``key`` and ``time``; ``events`` has ``key``, ``time`` and the columns
    in ``measures``, which are added up (``sum``) or of which the largest is taken (``max``). Events at the
    same time don't count. Returns ``order_id`` and the measures, null without an earlier event.
    """
    how = {name: getattr(F, function) for name, function in measures.items()}
    asked = questions.select("order_id", key, "time", *[F.lit(None).cast(events.schema[name].dataType).alias(name) for name in measures])
    rows = events.select(F.lit(None).cast("string").alias("order_id"), key, "time", *measures).unionAll(asked) \
        .withColumn("month", F.date_trunc("month", "time"))
    by_month = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy(key, "month").agg(*[f(name).alias(name) for name, f in how.items()]) \
        .select(key, "month", *[f(name).over(by_month).alias(f"{name}_until") for name, f in how.items()])
    second = F.unix_seconds(F.col("time").cast("timestamp"))
    in_month = Window.partitionBy(key, "month").orderBy(second).rangeBetween(Window.unboundedPreceding, -1)
    found = rows.select("*", *[f(name).over(in_month).alias(f"{name}_since") for name, f in how.items()]) \
        .where("order_id is not null").join(months, [key, "month"])

    def combined(name: str) -> Column:
        until, since = F.col(f"{name}_until"), F.col(f"{name}_since")
        return F.greatest(until, since) if measures[name] == "max" else F.coalesce(until + since, until, since)

    return found.select("order_id", *[combined(name).alias(name) for name in measures])


def order_history_features(sales: DataFrame, headers: DataFrame, buyers: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per sales order: earlier orders of its person, and earlier deliveries and reviews of its seller.

    An order's seller is the one with the highest revenue in it (the smallest id if several are). Only
    other orders count, and only purchases, deliveries and review answers before the purchase.
    """
    times = headers_once(headers).select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("time"), F.col("order_delivered_customer_date").alias("delivered"),
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).cast("long").alias("late"))
    shares = stored(sales.groupBy("order_id", "seller_id").agg(F.sum("revenue").alias("revenue")).join(times, "order_id"), "order-sellers")
    main = F.min(F.struct((-F.col("revenue")).alias("order"), "seller_id"))
    orders = stored(shares.groupBy("order_id").agg(main.alias("main"), *[F.first(name).alias(name) for name in times.columns[1:]])
                    .select("order_id", "main.seller_id", *times.columns[1:]), "orders")

    people = buyers_once(buyers).select("customer_id", "customer_unique_id").where("customer_unique_id is not null")
    bought = orders.join(people, "customer_id").select("order_id", "customer_unique_id", "time", F.lit(1).cast("long").alias("person_orders"), F.col("time").alias("last"))
    person = totals_before(bought, bought, "customer_unique_id", {"person_orders": "sum", "last": "max"})

    deliveries = shares.where("delivered is not null").select("seller_id", F.col("delivered").alias("time"), F.lit(1).cast("long").alias("deliveries"), "late")
    scored = reviews_once(reviews.select("review_id", "order_id", "review_score", "review_answer_timestamp")).where("review_score is not null")
    answers = scored.join(shares.select("order_id", "seller_id", F.col("time").alias("bought")), "order_id").select(
        "order_id", "seller_id", "bought", F.col("review_answer_timestamp").alias("time"), F.lit(1).cast("long").alias("reviews"), F.col("review_score").cast("long").alias("scores"))
    seller = totals_before(orders, deliveries, "seller_id", {"deliveries": "sum", "late": "sum"}).withColumnRenamed("late", "late_before") \
        .join(totals_before(orders, answers, "seller_id", {"reviews": "sum", "scores": "sum"}), "order_id")
    # An order's own delivery or review can only come before its purchase by a wrong date; it doesn't count.
    own = answers.where(F.col("time") < F.col("bought")).groupBy("order_id", "seller_id").agg(F.sum("reviews").alias("own_reviews"), F.sum("scores").alias("own_scores"))

    def others(total: str, mine: Column) -> Column:
        return F.coalesce(F.col(total), F.lit(0)) - F.coalesce(mine, F.lit(0))

    early = F.when(F.col("delivered") < F.col("time"), 1)
    return (orders.join(seller, "order_id").join(own, ["order_id", "seller_id"], "left")
            .join(person.withColumn("known", F.lit(True)), "order_id", "left").select(
        "order_id", "seller_id", F.when(F.col("known"), F.coalesce("person_orders", F.lit(0))).cast("bigint").alias("person_orders"),
        F.datediff(F.to_date("time"), F.to_date("last")).cast("int").alias("days_since_last"),
        others("deliveries", early).cast("bigint").alias("seller_deliveries"),
        ratio(others("late_before", early * F.col("late")), others("deliveries", early)).alias("seller_late_share"),
        others("reviews", F.col("own_reviews")).cast("bigint").alias("seller_reviews"),
        ratio(others("scores", F.col("own_scores")), others("reviews", F.col("own_reviews"))).alias("seller_avg_score")))


def order_history_features_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return order_history_features(L.sales_lines_of(raw.order_units, raw.order_headers), raw.order_headers, raw.buyers, raw.reviews)
