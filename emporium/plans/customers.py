"""Customer questions: locations, repeat buying, lifetime value, churn, cohorts and RFM.

All start from the order rollup (one row per sales order). A person is ``customer_unique_id``:
every order gets a fresh ``customer_id``, so repeat behaviour is only visible through the person.
Per-person first and second orders come from a ``row_number`` window capped at 2, which Spark
turns into a partial group limit before the shuffle, so a person with very many orders sends at
most two rows per map task. Scalars such as ``as_of`` and quantile cuts are single values
collected to the driver and put back as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.text import normalize_city, ratio
from emporium.operators import lines as L
from emporium.operators.quantiles import exact_cuts, approx_cuts, count_below
from emporium.operators.ranking import rank_bounded, rank_distributed
from emporium.sources.sinks import stored
from emporium.sources.tables import RawTables, buyers_once, headers_once

# Default identity of a person: buyer records get a fresh customer_id per order, so repeat buying
# is only visible through this column. Every function takes ``person`` to use another identity.
PERSON = "customer_unique_id"


def with_person(rollup: DataFrame, person: str = PERSON) -> DataFrame:
    """Sales orders of the rollup that have a person."""
    return rollup.where(F.col(person).isNotNull())


def first_two_orders(rollup: DataFrame, person: str = PERSON) -> DataFrame:
    """Each person's first and second sales order by purchase time, then order_id.

    Columns: person, first_date, second_date (null without a second order).
    """
    w = Window.partitionBy(person).orderBy("order_purchase_timestamp", "order_id")
    top2 = with_person(rollup, person=person).select(person, "order_id", "order_purchase_timestamp", "order_date") \
        .withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 2)
    return top2.groupBy(person).agg(
        F.max(F.when(F.col("_n") == 1, F.col("order_date"))).alias("first_date"),
        F.max(F.when(F.col("_n") == 2, F.col("order_date"))).alias("second_date"),
    )


def _as_of(rollup: DataFrame, person: str = PERSON):
    row = with_person(rollup, person=person).agg(F.date_add(F.max("order_date"), 1).alias("d")).first()
    return row["d"] if row else None


def orders_by_location(headers: DataFrame, buyers: DataFrame) -> DataFrame:
    """Placed orders (any status, with or without units) per customer state and per city, ranked."""
    people = buyers_once(buyers).select(
        "customer_id", "customer_state", normalize_city(F.col("customer_city")).alias("customer_city"))
    orders = headers_once(headers).select("order_id", "customer_id").join(people, "customer_id")
    state = orders.groupBy("customer_state").agg(F.count(F.lit(1)).cast("bigint").alias("orders")) \
        .withColumn("rank", rank_bounded("orders"))
    city = rank_distributed(
        orders.groupBy("customer_state", "customer_city").agg(F.count(F.lit(1)).cast("bigint").alias("orders")),
        "orders", "rank")
    cols = ["level", "customer_state", "customer_city", "orders", "rank"]
    return (
        state.select(F.lit("state").alias("level"), "customer_state",
                     F.lit(None).cast("string").alias("customer_city"), "orders", "rank")
        .unionByName(city.select(F.lit("city").alias("level"), "customer_state", "customer_city", "orders", "rank"))
        .select(*cols)
    )


def repeat_purchase_rate(rollup: DataFrame, person: str = PERSON) -> DataFrame:
    """Persons with a sales order, those with two or more, and the repeat rate in percent."""
    per_person = with_person(rollup, person=person).groupBy(person).agg(F.count(F.lit(1)).alias("n"))
    return per_person.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("repeat_customers"),
    ).withColumn("repeat_rate_pct", ratio(F.col("repeat_customers"), F.col("customers")) * 100)


def days_to_second_purchase(rollup: DataFrame, person: str = PERSON) -> DataFrame:
    """Mean and median whole days from a person's first to second sales order."""
    gaps = first_two_orders(rollup, person=person).where(F.col("second_date").isNotNull()) \
        .select(F.datediff("second_date", "first_date").alias("gap"))
    median = exact_cuts(gaps, ["gap"], (0.5,))["gap"]
    return gaps.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers_with_second"),
        F.avg(F.col("gap").cast("double")).alias("avg_days"),
    ).withColumn("median_days", F.lit(median[0] if median else None).cast("double"))


def customer_lifetime_value(rollup: DataFrame, person: str = PERSON) -> DataFrame:
    """Per person: orders, revenue, mean order value, first and last order dates and tenure."""
    return with_person(rollup, person=person).groupBy(person).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).select(
        person, "orders", "revenue",
        ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").cast("int").alias("tenure_days"),
    )


def first_order_churn(rollup: DataFrame, days: int = 180, as_of=None, person: str = PERSON) -> DataFrame:
    """Percent of persons observed ``days`` since their first order who did not order again in time."""
    as_of = as_of or _as_of(rollup, person=person)
    pairs = first_two_orders(rollup, person=person)
    eligible = pairs.where(F.col("first_date") <= F.date_sub(F.lit(as_of), days)) if as_of else pairs.limit(0)
    churned = F.col("second_date").isNull() | (F.datediff("second_date", "first_date") > days)
    return eligible.agg(
        F.count(F.lit(1)).cast("bigint").alias("eligible_customers"),
        F.count_if(churned).cast("bigint").alias("churned_customers"),
    ).withColumn("churn_pct", ratio(F.col("churned_customers"), F.col("eligible_customers")) * 100)


def new_vs_repeat_customers(rollup: DataFrame, person: str = PERSON) -> DataFrame:
    """Distinct ordering persons per month, split into new ones and those who ordered before."""
    # A grouped distinct combines a prolific person's orders map-side; the window below then sees
    # at most one row per month of each person.
    months = with_person(rollup, person=person).select(
        person, F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month")
    ).distinct()
    ym = F.col("year") * 100 + F.col("month")
    flagged = months.withColumn("_first", F.min(ym).over(Window.partitionBy(person)))
    return flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(ym == F.col("_first")).cast("bigint").alias("new_customers"),
    ).select(
        "year", "month", "customers", "new_customers",
        (F.col("customers") - F.col("new_customers")).cast("bigint").alias("repeat_customers"),
        ratio(F.col("new_customers"), F.col("customers")).alias("new_share"),
    )


def order_value_by_location(rollup: DataFrame, person: str = PERSON) -> DataFrame:
    """Each person's mean order value per location, averaged per state and per city."""
    orders = with_person(rollup, person=person).where(F.col("customer_state").isNotNull())

    def level(keys: list[str]) -> DataFrame:
        per_person = orders.groupBy(*keys, person).agg(
            F.avg(F.col("revenue").cast("double")).alias("pv"), F.count(F.lit(1)).alias("n"))
        return per_person.groupBy(*keys).agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.sum("n").cast("bigint").alias("orders"),
            F.avg("pv").alias("avg_order_value"),
        )

    state = level(["customer_state"]).select(
        F.lit("state").alias("level"), "customer_state", F.lit(None).cast("string").alias("customer_city"),
        "customers", "orders", "avg_order_value")
    city = level(["customer_state", "customer_city"]).select(
        F.lit("city").alias("level"), "customer_state", "customer_city", "customers", "orders", "avg_order_value")
    return state.unionByName(city)


def location_revenue(rollup: DataFrame) -> DataFrame:
    """Sales orders and revenue per customer state and per city, ranked by revenue within level."""
    orders = rollup.where(F.col("customer_state").isNotNull())
    aggs = [F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("revenue").cast("decimal(18,2)").alias("revenue")]
    state = orders.groupBy("customer_state").agg(*aggs).withColumn("revenue_rank", rank_bounded("revenue"))
    city = rank_distributed(orders.groupBy("customer_state", "customer_city").agg(*aggs), "revenue", "revenue_rank")
    cols = ["level", "customer_state", "customer_city", "orders", "revenue", "revenue_rank"]
    return state.select(F.lit("state").alias("level"), "customer_state",
                        F.lit(None).cast("string").alias("customer_city"), "orders", "revenue", "revenue_rank") \
        .unionByName(city.select(F.lit("city").alias("level"), *cols[1:]))


def rfm_measures(rollup: DataFrame, as_of=None, person: str = PERSON) -> DataFrame:
    """Per person: recency (days from the last order to ``as_of``), frequency and monetary.

    ``as_of`` defaults to the day after the latest sales order.
    """
    as_of = as_of or _as_of(rollup, person=person)
    return with_person(rollup, person=person).groupBy(person).agg(
        F.max("order_date").alias("_last"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("revenue").cast("decimal(18,2)").alias("monetary"),
    ).select(
        person,
        F.datediff(F.lit(as_of), "_last").cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


RFM_QUANTILES = (0.2, 0.4, 0.6, 0.8)


def rfm_segments(rollup: DataFrame, as_of=None, person: str = PERSON) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 from exact quintile cuts, and a segment.

    Score = 1 + number of cuts strictly below the value (recency: 6 minus that), so equal values
    score alike and tied cuts skip scores. Segments, first match wins: champion, at_risk, recent,
    lapsed, regular.
    """
    m = stored(rfm_measures(rollup, as_of, person=person), "rfm")  # read for the cuts, then for the scores
    cuts = exact_cuts(m, ["recency", "frequency", "monetary"], RFM_QUANTILES)
    r = (5 - count_below(F.col("recency"), cuts["recency"])).cast("int")
    f = (1 + count_below(F.col("frequency"), cuts["frequency"])).cast("int")
    mm = (1 + count_below(F.col("monetary"), cuts["monetary"])).cast("int")
    scored = m.select(person, "recency", "frequency", "monetary", r.alias("r"), f.alias("f"), mm.alias("m"))
    segment = (
        F.when((F.col("r") >= 4) & (F.col("f") >= 4), "champion")
        .when((F.col("r") <= 2) & (F.col("f") >= 4), "at_risk")
        .when(F.col("r") >= 4, "recent")
        .when(F.col("r") <= 2, "lapsed")
        .otherwise("regular")
    )
    return scored.withColumn("segment", segment)


def rfm_cuts_approx(rollup: DataFrame, accuracy: int = 10000, person: str = PERSON) -> DataFrame:
    """Approximate quintile cuts of recency, frequency and monetary over persons (rank error 1/accuracy)."""
    m = rfm_measures(rollup, person=person)
    return approx_cuts(m, ["recency", "frequency", "monetary"], RFM_QUANTILES, accuracy)


def distinct_buyers_monthly_approx(rollup: DataFrame, rsd: float = 0.01, person: str = PERSON) -> DataFrame:
    """HyperLogLog estimate of distinct ordering persons per month (relative error about ``rsd``)."""
    return with_person(rollup, person=person).groupBy(
        F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month")
    ).agg(F.approx_count_distinct(person, rsd).cast("bigint").alias("approx_customers"))


# Runners over the raw extracts under ``root``.

def _rollup(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return L.order_rollup(raw.order_units, raw.order_headers, raw.buyers, keep_purchase_timestamp=True)


def orders_by_location_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return orders_by_location(raw.order_headers, raw.buyers)


def repeat_purchase_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_purchase_rate(_rollup(spark, root))


def days_to_second_purchase_job(spark: SparkSession, root: str) -> DataFrame:
    return days_to_second_purchase(_rollup(spark, root))


def customer_lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_lifetime_value(_rollup(spark, root))


def first_order_churn_job(spark: SparkSession, root: str) -> DataFrame:
    return first_order_churn(_rollup(spark, root))


def new_vs_repeat_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return new_vs_repeat_customers(_rollup(spark, root))


def order_value_by_location_job(spark: SparkSession, root: str) -> DataFrame:
    return order_value_by_location(_rollup(spark, root))


def location_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return location_revenue(_rollup(spark, root))


def rfm_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm_segments(_rollup(spark, root))


def rfm_cuts_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm_cuts_approx(_rollup(spark, root))


def distinct_buyers_monthly_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_buyers_monthly_approx(_rollup(spark, root))
