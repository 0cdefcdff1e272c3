"""Delivery, order-size and order-status questions.

Order-level measures use the order rollup so that an order weighs once whatever its lines.
Status mixes read the order headers directly, so orders without units count too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.text import NON_SALES_STATUSES, is_sale, ratio
from emporium.operators import lines as L
from emporium.operators.categories import with_category
from emporium.operators.quantiles import count_below, exact_cuts
from emporium.operators.ranking import rank_bounded, rank_distributed
from emporium.sources.tables import RawTables, headers_once


def delivered(rollup: DataFrame) -> DataFrame:
    """Orders of the rollup with a delivery date."""
    return rollup.where(F.col("delivery_date").isNotNull())


def _late(col: str = "delivery_delay"):
    return F.col(col) > 0


def delivery_vs_estimate(rollup: DataFrame) -> DataFrame:
    """Mean actual delivery days, promised days and their gap over delivered sales orders."""
    return delivered(rollup).agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
        F.avg(F.col("promised_days").cast("double")).alias("avg_promised_days"),
        F.avg(F.col("delivery_delay").cast("double")).alias("avg_gap_days"),
    )


def delay_by_state(rollup: DataFrame) -> DataFrame:
    """Per customer state: mean signed delay, late orders, mean delay when late, worst delay, rank."""
    per_state = delivered(rollup).where(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.avg(F.col("delivery_delay").cast("double")).alias("avg_delay"),
        F.count_if(_late()).cast("bigint").alias("late_orders"),
        F.avg(F.when(_late(), F.col("delivery_delay").cast("double"))).alias("avg_delay_when_late"),
        F.max("delivery_delay").cast("int").alias("max_delay"),
    )
    return per_state.withColumn("delay_rank", rank_bounded("avg_delay"))


def late_orders(rollup: DataFrame) -> DataFrame:
    """Count and share of delivered sales orders delivered after their estimated date."""
    return delivered(rollup).agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.count_if(_late()).cast("bigint").alias("late_orders"),
    ).withColumn("late_share", ratio(F.col("late_orders"), F.col("delivered_orders")))


def items_per_order(rollup: DataFrame) -> DataFrame:
    """Sales orders, their units, mean units per order and the largest order."""
    return rollup.agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.max("units").cast("bigint").alias("max_units"),
    ).select("orders", "units", ratio(F.col("units"), F.col("orders")).alias("avg_units_per_order"), "max_units")


def cancellation_rate(headers: DataFrame) -> DataFrame:
    """Share of all distinct orders, with or without units, whose status is exactly canceled."""
    return headers_once(headers).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(F.col("order_status") == "canceled").cast("bigint").alias("canceled_orders"),
    ).withColumn("cancellation_rate", ratio(F.col("canceled_orders"), F.col("orders")))


def late_delivery_causes(units: DataFrame, headers: DataFrame) -> DataFrame:
    """Per seller, late deliveries split into those handed over too late and those lost in transport.

    Each delivered sales order counts once for every seller in it, against the latest shipping limit of
    that seller's units. A late order whose seller kept the limit is put down to transport.
    """
    limits = units.groupBy("order_id", "seller_id").agg(F.max("shipping_limit_date").alias("limit"))
    sent = headers_once(headers.where(is_sale(F.col("order_status")) & F.col("order_delivered_customer_date").isNotNull()
                                      & F.col("order_delivered_carrier_date").isNotNull())).select(
        "order_id", F.col("order_delivered_carrier_date").alias("handed_over"),
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late"))
    missed = F.col("handed_over") > F.col("limit")
    return limits.join(sent, "order_id").groupBy("seller_id").agg(
        F.count("*").cast("bigint").alias("orders"), F.count_if(missed).cast("bigint").alias("missed_limit"),
        F.count_if("late").cast("bigint").alias("late_orders"),
        F.count_if(F.col("late") & missed).cast("bigint").alias("late_by_seller"),
        F.count_if(F.col("late") & ~missed).cast("bigint").alias("late_by_transport"),
    ).withColumn("seller_share", ratio(F.col("late_by_seller"), F.col("late_orders")))


def order_backlog_daily(headers: DataFrame) -> DataFrame:
    """Open orders at the end of each day by stage, and how many of them are overdue.

    An order is open from its purchase until the day it is delivered, in transit once the carrier has it,
    before that approved or placed. Orders without a known end (canceled, unavailable, or delivered without
    a date) are left out. Each order adds one where it enters a stage and takes one away where it leaves
    it, so the work doesn't depend on how long orders stay open.
    """
    never = F.to_date(F.lit("9999-12-31"))
    orders = headers_once(headers.where(is_sale(F.col("order_status")) & (
        (F.col("order_status") != "delivered") | F.col("order_delivered_customer_date").isNotNull()))).select(
        F.to_date("order_purchase_timestamp").alias("bought"), F.date_add(F.to_date("order_estimated_delivery_date"), 1).alias("overdue"),
        *[F.coalesce(F.to_date(name), never).alias(alias) for name, alias in (
            ("order_approved_at", "approved"), ("order_delivered_carrier_date", "sent"), ("order_delivered_customer_date", "received"))])
    stays = {"placed": (F.col("bought"), F.least("approved", "sent", "received")),
             "approved": (F.greatest("bought", "approved"), F.least("sent", "received")),
             "in_transit": (F.greatest("bought", "sent"), F.col("received"))}

    def steps(stage: str, start: Column, stop: Column) -> list[Column]:
        late = F.greatest(start, F.col("overdue"))
        changes = [(start, start < stop, 1, 0), (stop, start < stop, -1, 0), (late, late < stop, 0, 1), (stop, late < stop, 0, -1)]
        return [F.when(counts, F.struct(day.alias("day"), F.lit(stage).alias("stage"), F.lit(a).alias("opened"), F.lit(b).alias("delayed")))
                for day, counts, a, b in changes]

    every = [step for stage, (start, stop) in stays.items() for step in steps(stage, start, stop)]
    changes = orders.select(F.explode(F.array_compact(F.array(*every))).alias("step")).select("step.*") \
        .groupBy("day", "stage").agg(F.sum("opened").alias("opened"), F.sum("delayed").alias("delayed"))
    span = orders.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")) \
        .select("day", F.explode(F.array(*map(F.lit, stays))).alias("stage"))
    upto = Window.partitionBy("stage").orderBy("day")  # one row for each day
    return days.join(changes, ["day", "stage"], "left").select(
        "day", "stage", F.coalesce(F.sum("opened").over(upto), F.lit(0)).cast("bigint").alias("open_orders"),
        F.coalesce(F.sum("delayed").over(upto), F.lit(0)).cast("bigint").alias("overdue_orders"))


def seller_delivery(lines: DataFrame) -> DataFrame:
    """Per seller, mean delay and delivery days over delivered sales orders it took part in.

    Lines are clustered by ``order_id``, so reducing them to distinct (order, seller) pairs needs
    no shuffle; the per-seller aggregate is partial, so a dominant seller is not one big task.
    """
    pairs = L.sales_lines(lines).where(F.col("delivery_date").isNotNull()) \
        .dropDuplicates(["order_id", "seller_id"])
    per_seller = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg(F.col("delivery_delay").cast("double")).alias("avg_delay"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
        F.avg(F.when(_late(), 1.0).otherwise(0.0)).alias("late_share"),
    )
    return rank_distributed(per_seller, "avg_delay", "delay_rank").select(
        "seller_id", "orders", "avg_delay", "avg_delivery_days", "late_share", "delay_rank")


def state_late_share(rollup: DataFrame) -> DataFrame:
    """Per customer state, mean delivery days and share of delivered orders that were late."""
    return delivered(rollup).where(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
        F.avg(F.when(_late(), 1.0).otherwise(0.0)).alias("late_share"),
    )


def order_status_mix_monthly(headers: DataFrame) -> DataFrame:
    """Percent of all distinct orders in each status, per purchase month."""
    per = headers_once(headers).groupBy(
        F.year("order_purchase_timestamp").cast("int").alias("year"),
        F.month("order_purchase_timestamp").cast("int").alias("month"),
        "order_status",
    ).agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    month_total = F.sum("orders").over(Window.partitionBy("year", "month"))
    return per.withColumn("pct", ratio(F.col("orders"), month_total) * 100)


def order_status_mix_by_category(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Percent of orders in each status per product category, over order lines of every status."""
    labelled = with_category(lines.select("order_id", "product_id", "order_status"), products, categories)
    per = labelled.select("category", "order_id", "order_status").distinct() \
        .groupBy("category", "order_status").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("category"))
    return per.withColumn("pct", ratio(F.col("orders"), total) * 100)


def lost_revenue(lines: DataFrame) -> DataFrame:
    """Orders, units and revenue of canceled and unavailable lines, per status and in total."""
    lost = lines.where(F.col("order_status").isin(*NON_SALES_STATUSES))
    rolled = lost.rollup("order_status").agg(
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(18,2)").alias("lost_revenue"),
        F.grouping("order_status").alias("_g"),
    )
    # The grand total exists even with no lost lines; report it only when there is something to total.
    rolled = rolled.where((F.col("_g") == 0) | (F.col("orders") > 0))
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.col("order_status")).alias("order_status"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("lost_revenue", F.lit(0)).cast("decimal(18,2)").alias("lost_revenue"),
    )


def delivery_by_order_size(rollup: DataFrame, by: str = "revenue") -> DataFrame:
    """Delivery days, delay and late share per quartile of order size (exact cuts).

    ``by`` is ``revenue`` (order revenue) or ``units`` (units in the order); equal sizes share a
    quartile. ``min_revenue`` and ``max_revenue`` always describe the orders' revenue.
    """
    if by not in ("revenue", "units"):
        raise ValueError(f"order size is measured by revenue or units, not {by!r}")
    orders = delivered(rollup)
    cuts = exact_cuts(orders, [by], (0.25, 0.5, 0.75))[by]
    sized = orders.withColumn("size_quartile", (1 + count_below(F.col(by), cuts)).cast("int"))
    return sized.groupBy("size_quartile").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.min("revenue").cast("decimal(18,2)").alias("min_revenue"),
        F.max("revenue").cast("decimal(18,2)").alias("max_revenue"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
        F.avg(F.col("delivery_delay").cast("double")).alias("avg_delay"),
        F.avg(F.when(_late(), 1.0).otherwise(0.0)).alias("late_share"),
    )


def freight_by_state(rollup: DataFrame) -> DataFrame:
    """Per customer state: freight, freight per order, freight share of revenue, and rank."""
    per_state = rollup.where(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("freight").cast("decimal(18,2)").alias("freight"),
        F.sum("revenue").alias("_revenue"),
    )
    return per_state.select(
        "customer_state", "orders", "freight",
        ratio(F.col("freight"), F.col("orders")).alias("freight_per_order"),
        ratio(F.col("freight"), F.col("_revenue")).alias("freight_share"),
    ).withColumn("freight_rank", rank_bounded("freight_per_order"))


# Runners over the raw extracts under ``root``.

def _rollup(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return L.order_rollup(raw.order_units, raw.order_headers, raw.buyers)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return L.order_lines(raw.order_units, raw.order_headers)


def delivery_vs_estimate_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_vs_estimate(_rollup(spark, root))


def delay_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return delay_by_state(_rollup(spark, root))


def late_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return late_orders(_rollup(spark, root))


def items_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    return items_per_order(_rollup(spark, root))


def cancellation_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_rate(RawTables(spark, root).order_headers)


def seller_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return seller_delivery(L.sales_lines_of(raw.order_units, raw.order_headers))


def state_late_share_job(spark: SparkSession, root: str) -> DataFrame:
    return state_late_share(_rollup(spark, root))


def order_status_mix_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return order_status_mix_monthly(RawTables(spark, root).order_headers)


def order_status_mix_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return order_status_mix_by_category(_lines(spark, root), raw.products, raw.category_names)


def lost_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    # Copies of a header are equal, so the status can be filtered before they are dropped, at the scan.
    headers = raw.order_headers.where(F.col("order_status").isin(*NON_SALES_STATUSES))
    return lost_revenue(L.order_lines(raw.order_units, headers))


def delivery_by_order_size_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_by_order_size(_rollup(spark, root))


def freight_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return freight_by_state(_rollup(spark, root))


def late_delivery_causes_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return late_delivery_causes(raw.order_units, raw.order_headers)


def order_backlog_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return order_backlog_daily(RawTables(spark, root).order_headers)
