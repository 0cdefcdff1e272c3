"""How persons change over time: addresses, retention by cohort, and the way to a next order.

A person with very many orders must not become one long task. Orders are therefore reduced to months
before anything is compared along a person's history, so a history has no more rows than months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.dates import days_between
from emporium.functions.text import normalize_city, ratio
from emporium.operators import lines as L
from emporium.operators.categories import with_category
from emporium.sources.tables import RawTables, buyers_once, headers_once

PERSON = "customer_unique_id"
ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def customer_address_history(headers: DataFrame, buyers: DataFrame) -> DataFrame:
    """Addresses of each person and from when to when each applied, by the buyer records of their orders.

    Consecutive orders with the same zip prefix, city and state form one stretch, and a return to an
    earlier address opens a new one. City names are compared without case and extra spaces. ``valid_to``
    is the start of the next stretch, and null for the current one. Orders without a buyer record, and
    buyers without an order, add nothing.
    """
    people = buyers_once(buyers).select(
        "customer_id", PERSON, "customer_zip_code_prefix", normalize_city(F.col("customer_city")).alias("customer_city"), "customer_state")
    orders = headers_once(headers.select("order_id", "customer_id", "order_purchase_timestamp")).join(people, "customer_id").select(
        PERSON, F.date_trunc("month", "order_purchase_timestamp").alias("month"),
        F.struct("order_purchase_timestamp", "order_id").alias("place"), F.struct(*ADDRESS).alias("address"))

    # Within a month each order is compared with the one before it. The first of a month is compared with
    # the last of the person's month before, which one row for each month tells.
    in_month = Window.partitionBy(PERSON, "month").orderBy("place")
    marked = orders.withColumn("number", F.row_number().over(in_month)) \
        .withColumn("moved", (F.lag("address").over(in_month) != F.col("address")).cast("int"))
    months = marked.groupBy(PERSON, "month").agg(
        F.min_by("address", "place").alias("first"), F.max_by("address", "place").alias("last"), F.coalesce(F.sum("moved"), F.lit(0)).alias("moves"))
    by_month = Window.partitionBy(PERSON).orderBy("month")
    opens = F.coalesce(F.lag("last").over(by_month) != F.col("first"), F.lit(True)).cast("int")
    months = months.withColumn("opens", opens).withColumn("versions", F.sum(F.col("opens") + F.col("moves")).over(by_month)) \
        .select(PERSON, "month", (F.col("versions") - F.col("moves")).alias("first_version"))
    version = F.col("first_version") + F.coalesce(F.sum("moved").over(in_month), F.lit(0))
    stretches = marked.join(months, [PERSON, "month"]).withColumn("version", version.cast("int")) \
        .groupBy(PERSON, "version").agg(F.first("address").alias("address"), F.min("place.order_purchase_timestamp").alias("valid_from"),
                                        F.count("*").cast("bigint").alias("orders"))
    following = stretches.select(PERSON, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return stretches.join(following, [PERSON, "version"], "left").select(
        PERSON, "version", "address.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "orders")


def cohort_retention(rollup: DataFrame) -> DataFrame:
    """For persons who first ordered in the same month: how many order again in each later month, and for how much.

    Every cohort has a row for each month up to the last one with an order, also where nobody ordered.
    """
    month = F.trunc("order_date", "month").cast("date")
    monthly = rollup.where(F.col(PERSON).isNotNull()).groupBy(PERSON, month.alias("month")).agg(F.sum("revenue").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy(PERSON))
    cells = monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", "month").agg(
        F.count("*").cast("bigint").alias("active"), F.sum("revenue").alias("revenue"))
    since = F.months_between("month", "cohort_month").cast("int")
    # From here on there is one row for each pair of months.
    last = F.max("month").over(Window.partitionBy())
    cells = cells.withColumn("last", last).withColumn("months_since", since)
    cohorts = cells.where("months_since = 0").select(
        "cohort_month", F.col("active").alias("customers"),
        F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since"))
    return cohorts.join(cells, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "customers", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        ratio(F.coalesce("active", F.lit(0)), F.col("customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def repeat_interval_by_category(lines: DataFrame, buyers: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Days until a person's next order, by the categories of the person's first order.

    ``lines`` are sales lines with their purchase time. A first order with several categories counts in
    each. The median is exact: days are whole, so counting persons by days gives a short histogram for
    each category, however many persons it has.
    """
    people = buyers_once(buyers).select("customer_id", PERSON).where(F.col(PERSON).isNotNull())
    orders = lines.select("order_id", "customer_id", "order_purchase_timestamp", "order_date").distinct().join(people, "customer_id")
    by_time = Window.partitionBy(PERSON).orderBy("order_purchase_timestamp", "order_id")
    two = orders.select(PERSON, "order_id", "order_purchase_timestamp", "order_date").withColumn("number", F.row_number().over(by_time)).where("number <= 2")
    firsts = two.groupBy(PERSON).agg(
        F.min_by("order_id", "number").alias("order_id"), days_between(F.max(F.when(F.col("number") == 2, F.col("order_date"))), F.min_by("order_date", "number")).alias("gap"))
    bought = lines.select("order_id", "product_id").distinct().join(firsts.select("order_id", "gap"), "order_id")
    histogram = with_category(bought, products, categories).select("order_id", "category", "gap").distinct() \
        .groupBy("category", "gap").agg(F.count("*").alias("persons"))
    upto = F.sum("persons").over(Window.partitionBy("category").orderBy("gap"))
    repeats = F.sum(F.when(F.col("gap").isNotNull(), F.col("persons"))).over(Window.partitionBy("category"))
    ranked = histogram.withColumn("repeats", repeats).withColumn("upto", upto - F.coalesce(
        F.sum(F.when(F.col("gap").isNull(), F.col("persons"))).over(Window.partitionBy("category")), F.lit(0)))
    # The middle person, or the two middle ones, stand at these places of the sorted gaps.
    lower, upper = F.floor((F.col("repeats") + 1) / 2), F.floor(F.col("repeats") / 2) + 1
    at = [F.min(F.when(F.col("gap").isNotNull() & (F.col("upto") >= place), F.col("gap"))) for place in (lower, upper)]
    return ranked.groupBy("category").agg(
        F.sum("persons").cast("bigint").alias("customers"),
        F.coalesce(F.max("repeats"), F.lit(0)).cast("bigint").alias("repeat_customers"),
        F.try_divide(F.sum(F.col("gap") * F.col("persons")).cast("double"), F.max("repeats")).alias("avg_days"),
        ((at[0] + at[1]) / 2).cast("double").alias("median_days"))


def customer_address_history_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return customer_address_history(raw.order_headers, raw.buyers)


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return cohort_retention(L.order_rollup(raw.order_units, raw.order_headers, raw.buyers))


def repeat_interval_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    lines = L.order_lines(raw.order_units, raw.order_headers, keep_purchase_timestamp=True, sales_only=True)
    return repeat_interval_by_category(lines, raw.buyers, raw.products, raw.category_names)
