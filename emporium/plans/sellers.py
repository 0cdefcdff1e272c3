"""Seller questions: leaders, review scores, activity, returns, scorecards, risk and city leaders.

One seller may hold a large share of all lines. Every per-seller measure is therefore a grouped
aggregate (combined map-side) rather than a window partitioned by seller, and distinct
(order, seller) pairs are taken on lines that are already clustered by ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.text import normalize_city, ratio
from emporium.operators import lines as L
from emporium.operators.quantiles import exact_cuts
from emporium.operators.ranking import best_per_group, top_k
from emporium.plans.products import returned_triples
from emporium.plans.reviews import order_scores
from emporium.sources.sinks import stored
from emporium.sources.tables import RawTables, buyers_once

_DEC = "decimal(18,2)"


def seller_totals(sales: DataFrame) -> DataFrame:
    """Per seller: revenue, units and distinct orders of its sales lines."""
    return sales.groupBy("seller_id").agg(
        F.sum("revenue").cast(_DEC).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.countDistinct("order_id").cast("bigint").alias("orders"),
    )


def top_sellers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest sales revenue, ties by seller_id; sellers unknown to the catalogue included."""
    ranked = top_k(seller_totals(sales), [F.col("revenue").desc(), F.col("seller_id").asc()], k)
    return ranked.select("position", "seller_id", "revenue", "units", "orders")


def seller_review_scores(sales: DataFrame, reviews: DataFrame, min_orders: int = 5, k: int = 10) -> DataFrame:
    """Best and worst ``k`` sellers by mean order score among sellers with ``min_orders`` scored orders."""
    pairs = sales.select("order_id", "seller_id").dropDuplicates(["order_id", "seller_id"]) \
        .join(order_scores(reviews), "order_id")
    per = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.avg("score").alias("avg_score")) \
        .where(F.col("orders") >= min_orders)
    best = top_k(per, [F.col("avg_score").desc(), F.col("orders").desc(), F.col("seller_id").asc()], k)
    worst = top_k(per, [F.col("avg_score").asc(), F.col("orders").desc(), F.col("seller_id").asc()], k)
    cols = ["position", "seller_id", "orders", "avg_score"]
    return best.select(F.lit("best").alias("list"), *cols).unionByName(worst.select(F.lit("worst").alias("list"), *cols))


def active_sellers_monthly(sales: DataFrame) -> DataFrame:
    """Distinct sellers with a sales line in each purchase month."""
    return sales.groupBy(
        F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month")
    ).agg(F.countDistinct("seller_id").cast("bigint").alias("active_sellers"))


def seller_return_rate(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Per seller: delivered (order, product, seller) triples, returned ones and the return rate."""
    return returned_triples(sales, returns).groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_lines"),
        F.count_if("returned").cast("bigint").alias("returned_lines"),
    ).withColumn("return_rate", ratio(F.col("returned_lines"), F.col("delivered_lines")))


def seller_scorecard(sales: DataFrame) -> DataFrame:
    """Per seller: revenue, orders, units, units per order and revenue per order of its own lines."""
    t = seller_totals(sales)
    return t.select(
        "seller_id", "revenue", "orders", "units",
        ratio(F.col("units"), F.col("orders")).alias("units_per_order"),
        ratio(F.col("revenue"), F.col("orders")).alias("avg_order_revenue"),
    )


def seller_state_risk(sales: DataFrame, buyers: DataFrame, quantile: float = 0.75) -> DataFrame:
    """(Seller, customer state) pairs at or above the ``quantile`` cut of both revenue and mean delay.

    Lines are first reduced to (order, seller) with the order's delay, without a shuffle; only
    those rows are joined to the buyer's state.
    """
    per_order_seller = sales.where(F.col("delivery_date").isNotNull()).groupBy("order_id", "seller_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.first("delivery_delay").alias("delivery_delay"),
        F.sum("revenue").alias("revenue"),
    )
    states = buyers_once(buyers).select("customer_id", "customer_state")
    pairs = per_order_seller.join(states, "customer_id").groupBy("seller_id", "customer_state").agg(
        F.sum("revenue").cast(_DEC).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg(F.col("delivery_delay").cast("double")).alias("avg_delay"),
    )
    cuts = exact_cuts(pairs, ["revenue", "avg_delay"], (quantile,))
    if not cuts["revenue"]:
        return pairs.limit(0)
    return pairs.where((F.col("revenue").cast("double") >= F.lit(cuts["revenue"][0]))
                       & (F.col("avg_delay") >= F.lit(cuts["avg_delay"][0])))


def top_sellers_by_city(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """In each seller city (state, normalised city), every seller with the city's top sales revenue."""
    per_seller = sales.groupBy("seller_id").agg(F.sum("revenue").cast(_DEC).alias("revenue"))
    located = per_seller.join(
        merchants.dropDuplicates(["seller_id"]).select(
            "seller_id", "seller_state", normalize_city(F.col("seller_city")).alias("seller_city")),
        "seller_id")
    return best_per_group(located, ["seller_state", "seller_city"], "revenue").select(
        "seller_state", "seller_city", "seller_id", "revenue")


def seller_review_trend(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller and purchase month: scored orders, mean order score and share scoring 2 or less.

    Pairs are distinct (order, seller) of sales lines whose order has a score, so an order weighs
    once per seller; a falling monthly mean flags a seller whose service gets worse.
    """
    pairs = sales.groupBy("order_id", "seller_id").agg(F.first("order_date").alias("order_date")) \
        .join(order_scores(reviews), "order_id")
    return pairs.groupBy(
        "seller_id", F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg("score").alias("avg_score"),
        F.avg(F.when(F.col("score") <= 2, 1.0).otherwise(0.0)).alias("low_share"),
    )


def seller_statements(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Monthly account of every seller: delivered sales credited, returned lines deducted, balance carried on.

    A sale counts in the month of its delivery. A returned (order, product, seller) is deducted once, in the
    month of its first request, with all that was credited for it. Each seller has a row for every month
    from the first with an entry up to the last of any seller.
    """
    keys = ["order_id", "product_id", "seller_id"]
    money = "decimal(18,2)"
    delivered = sales.where(F.col("delivery_date").isNotNull())
    asked = returns.groupBy(*keys).agg(F.min("requested_at").alias("requested_at"))
    zero = F.lit(0).cast(money)
    credits = delivered.select("seller_id", F.trunc("delivery_date", "month").alias("month"), F.col("revenue").alias("credited"), zero.alias("returned"))
    debits = delivered.select(*keys, "revenue").join(asked, keys).select(
        "seller_id", F.trunc("requested_at", "month").alias("month"), zero.alias("credited"), F.col("revenue").alias("returned"))
    entries = stored(credits.unionAll(debits).groupBy("seller_id", "month").agg(
        F.sum("credited").cast(money).alias("credited"), F.sum("returned").cast(money).alias("returned")), "statements")
    latest = entries.agg(F.max("month")).first()[0]
    months = entries.groupBy("seller_id").agg(F.min("month").alias("first")).select(
        "seller_id", F.explode(F.sequence("first", F.lit(latest).cast("date"), F.expr("interval 1 month"))).alias("month"))
    upto = Window.partitionBy("seller_id").orderBy("month")  # one row for each month
    return months.join(entries, ["seller_id", "month"], "left").fillna(0, ["credited", "returned"]).withColumn(
        "balance", F.sum(F.col("credited") - F.col("returned")).over(upto).cast(money))


# Runners over the raw extracts under ``root``.

def _sales(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return L.sales_lines_of(raw.order_units, raw.order_headers)


def seller_review_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_review_trend(_sales(spark, root), RawTables(spark, root).reviews)


def top_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_sellers(_sales(spark, root))


def seller_review_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_review_scores(_sales(spark, root), RawTables(spark, root).reviews)


def active_sellers_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return active_sellers_monthly(_sales(spark, root))


def seller_return_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_return_rate(_sales(spark, root), RawTables(spark, root).return_requests)


def seller_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_scorecard(_sales(spark, root))


def seller_state_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_state_risk(_sales(spark, root), RawTables(spark, root).buyers)


def top_sellers_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    return top_sellers_by_city(_sales(spark, root), RawTables(spark, root).merchants)


def seller_statements_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return seller_statements(L.sales_lines_of(raw.order_units, raw.order_headers), raw.return_requests)
