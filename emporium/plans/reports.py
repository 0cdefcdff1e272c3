"""Report views over the stored Q1 answer (state, year, month_name, total_revenue).

The answer is read from every part file. Views: a month-by-year pivot, the mean of state-year
cells per month, a filtered monthly sum, the filter facets, header figures and a JSON payload of
the views. The answer holds at most one row per state, year and month, so these views are small;
they still run as Spark jobs next to the data instead of in a web process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.dates import month_number
from emporium.functions.text import format_currency, money_to_double, strip_text
from emporium.plans.answers import read_q1_answer, store_q1_answer
from emporium.sources import sinks


def filter_answer(answer: DataFrame, year: int | None = None, state: str | None = None) -> DataFrame:
    """Optional exact filters, combined with AND; ``None``, 0 and ``""`` mean no filter."""
    if year:
        answer = answer.where(F.col("year") == year)
    if state:
        answer = answer.where(F.col("state") == state)
    return answer


def answer_years(answer: DataFrame) -> list[int]:
    """Distinct non-null years of an answer, ascending (a handful of values)."""
    return sorted(r["year"] for r in answer.where(F.col("year").isNotNull()).select("year").distinct().collect())


def revenue_year_pivot(answer: DataFrame, years: list[int] | None = None,
                       year: int | None = None, state: str | None = None) -> DataFrame:
    """Months as rows, one column per year, revenue summed over states; gaps are 0.

    Months absent from every year are omitted. Values are rounded half up to 2 places.
    """
    rows = filter_answer(answer, year, state).where(F.col("month_name").isNotNull() & F.col("year").isNotNull())
    years = answer_years(rows) if years is None else years
    pivoted = rows.groupBy("month_name").pivot("year", years).agg(F.sum("total_revenue"))
    year_cols = [F.coalesce(money_to_double(F.col(str(y))), F.lit(0.0)).alias(str(y)) for y in years]
    return pivoted.select(
        F.col("month_name").alias("month"),
        month_number(F.col("month_name")).alias("month_number"),
        *year_cols,
    )


def _month_view(per_month: DataFrame) -> DataFrame:
    return per_month.select(
        F.col("month_name").alias("month"),
        month_number(F.col("month_name")).alias("month_number"),
        money_to_double(F.col("value")).alias("revenue"),
        format_currency(F.col("value")).alias("formatted_revenue"),
    )


def revenue_month_mean(answer: DataFrame) -> DataFrame:
    """Per month, the mean of the answer's (state, year) cells; the view with no filter set."""
    rows = answer.where(F.col("state").isNotNull() & F.col("month_name").isNotNull())
    return _month_view(rows.groupBy("month_name").agg(F.avg("total_revenue").alias("value")))


def revenue_month_sum(answer: DataFrame, year: int | None = None, state: str | None = None) -> DataFrame:
    """Per month, the answer's revenue summed after filtering; a state alone sums across years."""
    rows = filter_answer(answer, year, state).where(F.col("month_name").isNotNull())
    return _month_view(rows.groupBy("month_name").agg(F.sum("total_revenue").alias("value")))


def filter_facets(answer: DataFrame) -> DataFrame:
    """Distinct years, states and months as (facet, value, position), sorted as text per facet.

    Values are stripped before de-duplication; null and blank values are dropped. Months sort
    alphabetically.
    """
    facets = answer.select(
        F.explode(F.array(
            F.struct(F.lit("year").alias("facet"), strip_text(F.col("year")).alias("value")),
            F.struct(F.lit("state").alias("facet"), strip_text(F.col("state")).alias("value")),
            F.struct(F.lit("month").alias("facet"), strip_text(F.col("month_name")).alias("value")),
        )).alias("f")
    ).select("f.facet", "f.value")
    distinct = facets.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    w = Window.partitionBy("facet").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w).cast("int"))


def answer_summary(answer: DataFrame) -> DataFrame:
    """One row of header figures: year range as text, row count, revenue, distinct years and states."""
    return answer.agg(
        F.min("year").cast("string").alias("min_year"),
        F.max("year").cast("string").alias("max_year"),
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        F.coalesce(money_to_double(F.sum("total_revenue")), F.lit(0.0)).alias("total_revenue"),
        F.countDistinct("year").cast("bigint").alias("unique_years_count"),
        F.countDistinct("state").cast("bigint").alias("unique_states_count"),
    )


def report_payload_json(answer: DataFrame, year: int | None = None, state: str | None = None) -> DataFrame:
    """The monthly views serialised as JSON records tagged with their view type and filters.

    One row per view: ``view`` and ``payload``, a JSON object with ``type``, the filters used
    (``year``, ``state``, or the compared ``years``) and ``data``, the view's rows in month order.
    """
    years = answer_years(filter_answer(answer, year, state))
    pivot = revenue_year_pivot(answer, years, year, state)
    single = revenue_month_sum(answer, year, state) if (year or state) else revenue_month_mean(answer)

    def records(view: DataFrame, type_name: str, filters: list) -> DataFrame:
        data_cols = [c for c in view.columns if c != "month_number"]
        rows = F.sort_array(F.collect_list(F.struct(F.col("month_number"), F.struct(*data_cols).alias("r"))))
        payload = F.struct(F.lit(type_name).alias("type"), *filters, F.transform(rows, lambda x: x["r"]).alias("data"))
        return view.agg(F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload")).select(F.lit(type_name).alias("view"), "payload")

    comparison = records(pivot, "year_comparison",
                         [F.array(*[F.lit(str(y)) for y in years]).cast("array<string>").alias("years")])
    single_view = records(single, "single_view",
                          [F.lit(year).cast("int").alias("year"), F.lit(state).cast("string").alias("state")])
    return comparison.unionByName(single_view)


def store_report_payload(spark: SparkSession, answer: DataFrame, out_root: str,
                         year: int | None = None, state: str | None = None) -> str:
    """Publish the report payload as JSON lines (one record per view) under ``out_root``; return the run id."""
    payload = report_payload_json(answer, year, state).select(F.col("payload").alias("value"))
    run_id, _ = sinks.publish(spark, out_root, {"report_payload": payload}, fmt="text")
    return run_id


# Runners: compute Q1 from the raw extracts, store it as a CSV answer, read it back, build the view.

def revenue_year_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_year_pivot(read_q1_answer(spark, store_q1_answer(spark, root)), years=[2016, 2017, 2018])


def revenue_month_mean_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_month_mean(read_q1_answer(spark, store_q1_answer(spark, root)))


def revenue_month_sum_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_month_sum(read_q1_answer(spark, store_q1_answer(spark, root)), state="AV")


def filter_facets_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_facets(read_q1_answer(spark, store_q1_answer(spark, root)))


def answer_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return answer_summary(read_q1_answer(spark, store_q1_answer(spark, root)))


def report_payload_json_job(spark: SparkSession, root: str) -> DataFrame:
    return report_payload_json(read_q1_answer(spark, store_q1_answer(spark, root)))
