"""Revenue over time: monthly totals, seasonality, order value, rollups, growth and a weekly forecast.

A sales order has one purchase date and one buyer, so time and state rollups aggregate the order
rollup and count orders without a distinct aggregate. Period spines (months, quarters, weeks) are
generated from the data's first and last period with ``sequence``; they are bounded by the
calendar, so the windows over them may be global.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.dates import week_start
from emporium.functions.text import ratio
from emporium.operators import lines as L
from emporium.operators.quantiles import exact_cuts
from emporium.operators.ranking import rank_bounded
from emporium.sources.tables import RawTables

_DEC = "decimal(18,2)"


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Sales revenue, distinct orders and units per purchase (year, month)."""
    return sales.groupBy(
        F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month")
    ).agg(
        F.sum("revenue").cast(_DEC).alias("revenue"),
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def revenue_seasonality(sales: DataFrame) -> DataFrame:
    """Per month of year: months observed, mean monthly revenue, index against the overall mean, rank."""
    totals = sales.groupBy(F.year("order_date").alias("y"), F.month("order_date").cast("int").alias("month")) \
        .agg(F.sum("revenue").cast("double").alias("total"))
    per_month = totals.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("months_observed"),
        F.avg("total").alias("avg_monthly_revenue"),
        F.sum("total").alias("_sum"),
    )
    everything = Window.partitionBy()
    overall = F.sum("_sum").over(everything) / F.sum("months_observed").over(everything)
    return per_month.select(
        "month", "months_observed", "avg_monthly_revenue",
        F.try_divide(F.col("avg_monthly_revenue"), overall).alias("seasonal_index"),
        rank_bounded("avg_monthly_revenue").alias("season_rank"),
    )


def average_order_value(rollup: DataFrame) -> DataFrame:
    """Sales orders, their revenue, mean and median order value."""
    median = exact_cuts(rollup, ["revenue"], (0.5,))["revenue"]
    return rollup.agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("revenue").cast(_DEC).alias("revenue"),
    ).select("orders", "revenue", ratio(F.col("revenue"), F.col("orders")).alias("aov"),
             F.lit(median[0] if median else None).cast("double").alias("median_order_value"))


def revenue_rollup(rollup: DataFrame) -> DataFrame:
    """Revenue and orders per year and per month, overall and per customer state, in one result.

    One grouping-sets aggregate over the order rollup; state levels keep only orders with a buyer.
    """
    orders = rollup.select(
        "customer_state", "revenue",
        F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month"))
    sets = [["year"], ["year", "month"], ["customer_state", "year"], ["customer_state", "year", "month"]]
    agg = orders.groupingSets(sets, "customer_state", "year", "month").agg(
        F.sum("revenue").cast(_DEC).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 5, "year").when(F.col("_gid") == 4, "month")
             .when(F.col("_gid") == 1, "state_year").otherwise("state_month"))
    kept = agg.where((F.col("_gid") >= 4) | F.col("customer_state").isNotNull())
    return kept.select(level.alias("level"), "customer_state", "year", "month", "revenue", "orders")


def _period_growth(sales: DataFrame, grain: str) -> DataFrame:
    months_per_period = 1 if grain == "month" else 3
    lag_year = 12 if grain == "month" else 4
    start = F.date_trunc(grain, F.col("order_date")).cast("date")
    totals = sales.groupBy(start.alias("p")).agg(F.sum("revenue").alias("revenue"))
    spine = totals.agg(F.min("p").alias("a"), F.max("p").alias("b")).where(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b", F.expr(f"interval {months_per_period} month"))).alias("p"))
    filled = spine.join(totals, "p", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(_DEC))
    order = Window.orderBy("p")
    prev = F.lag("revenue", 1).over(order)
    yoy = F.lag("revenue", lag_year).over(order)
    period = F.month("p") if grain == "month" else F.quarter("p")
    return filled.select(
        F.lit(grain).alias("grain"),
        F.year("p").cast("int").alias("year"),
        period.cast("int").alias("period"),
        "revenue",
        F.try_divide((F.col("revenue") - prev).cast("double"), prev.cast("double")).alias("growth_prev"),
        F.try_divide((F.col("revenue") - yoy).cast("double"), yoy.cast("double")).alias("growth_yoy"),
    )


def revenue_growth(sales: DataFrame, grains: tuple[str, ...] = ("month", "quarter")) -> DataFrame:
    """Revenue per month and/or quarter with growth on the prior period and the same period a year before."""
    parts = [_period_growth(sales, g) for g in grains]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekly_revenue_forecast(sales: DataFrame, horizon: int = 8, holdout: int = 8,
                            by: tuple[str, ...] = ()) -> DataFrame:
    """Least-squares linear trend of weekly revenue over full Monday weeks, per series of ``by``.

    Full weeks lie entirely between the first and last order date of all sales lines. Each series
    gets every full week (0 where it sold nothing); its last ``holdout`` full weeks are held out
    and compared with the forecast, the earlier ones fit ``revenue = a + b * t``, and ``horizon``
    future weeks follow. The fits are one grouped aggregate joined back by series; with no ``by``
    there is a single series and its two coefficients are read back as literals.
    """
    spark = sales.sparkSession
    by = tuple(by)
    bounds = sales.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).first()
    schema = ", ".join([f"{c} string" for c in by] + [
        "week_start date", "kind string", "t int", "actual decimal(18,2)", "forecast double", "abs_error double"])
    if bounds is None or bounds["a"] is None:
        return spark.createDataFrame([], schema)
    first: dt.date = bounds["a"]
    last: dt.date = bounds["b"]
    first_week = first + dt.timedelta(days=(7 - first.weekday()) % 7)
    last_week = last - dt.timedelta(days=last.weekday())
    if last_week + dt.timedelta(days=6) > last:
        last_week -= dt.timedelta(days=7)
    n_full = (last_week - first_week).days // 7 + 1 if last_week >= first_week else 0
    if n_full <= 0:
        return spark.createDataFrame([], schema)
    if by:
        series = sales.select(*by).distinct()
        weeks = series.select(*by, F.explode(F.sequence(F.lit(0), F.lit(n_full + horizon - 1))).alias("t"))
    else:
        weeks = spark.range(n_full + horizon).select(F.col("id").cast("int").alias("t"))
    weeks = weeks.withColumn("week_start", F.date_add(F.lit(first_week), (F.col("t") * 7).cast("int")))
    weekly = sales.groupBy(*by, week_start(F.col("order_date")).alias("week_start")) \
        .agg(F.sum("revenue").alias("revenue"))
    data = weeks.join(weekly, [*by, "week_start"], "left").withColumn(
        "actual", F.when(F.col("t") < n_full, F.coalesce("revenue", F.lit(0))).cast(_DEC))
    train_end = n_full - holdout
    fits = data.where(F.col("t") < train_end).groupBy(*by).agg(
        F.regr_slope(F.col("actual").cast("double"), F.col("t").cast("double")).alias("_b"),
        F.regr_intercept(F.col("actual").cast("double"), F.col("t").cast("double")).alias("_a"),
    )
    scored = data.where(F.col("t") >= max(train_end, 0))
    if by:
        scored = scored.join(fits, list(by), "left")
    else:
        # A single series has one fit: two numbers, put back as literals.
        fit = fits.first()
        scored = scored.withColumn("_a", F.lit(fit["_a"] if fit else None).cast("double")) \
            .withColumn("_b", F.lit(fit["_b"] if fit else None).cast("double"))
    out = scored.select(
        *by,
        "week_start",
        F.when(F.col("t") < n_full, "holdout").otherwise("future").alias("kind"),
        F.col("t").cast("int").alias("t"),
        "actual",
        (F.col("_a") + F.col("_b") * F.col("t")).alias("forecast"),
    )
    return out.withColumn("abs_error", F.abs(F.col("actual").cast("double") - F.col("forecast")))


# Runners over the raw extracts under ``root``.

def _sales(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return L.sales_lines_of(raw.order_units, raw.order_headers)


def _rollup(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return L.order_rollup(raw.order_units, raw.order_headers, raw.buyers)


def monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue(_sales(spark, root))


def revenue_seasonality_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_seasonality(_sales(spark, root))


def average_order_value_job(spark: SparkSession, root: str) -> DataFrame:
    return average_order_value(_rollup(spark, root))


def revenue_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_rollup(_rollup(spark, root))


def revenue_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_growth(_sales(spark, root))


def weekly_revenue_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_revenue_forecast(_sales(spark, root))
