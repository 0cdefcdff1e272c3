"""Date helpers: calendar keys, labels and the calendar generator."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# English month names in calendar order, January first; the report views sort by this list.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# The warehouse calendar covers these days, both ends included; fact rows outside it are dropped.
CALENDAR_START = "2016-01-01"
CALENDAR_END = "2018-12-31"


def date_key(col: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def month_name(col: Column) -> Column:
    """Full English month name of a date, e.g. ``January``."""
    return F.date_format(col, "MMMM")


def month_number(name: Column) -> Column:
    """Ordinal 1 to 12 of a full English month name; null for anything else."""
    return F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), name).cast("int")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole calendar days from ``earlier`` to ``later``; negative when ``later`` comes first."""
    return F.datediff(later, earlier).cast("int")


def week_start(col: Column) -> Column:
    """Monday of the week holding a date."""
    return F.date_trunc("week", col).cast("date")


def date_series(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when ``end`` is earlier."""
    start_c, end_c = F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))
    bounds = spark.range(1).select(start_c.alias("s"), end_c.alias("e"))
    return bounds.select(
        F.explode(
            F.when(F.col("e") >= F.col("s"), F.sequence("s", "e", F.expr("interval 1 day")))
            .otherwise(F.array().cast("array<date>"))
        ).alias("date")
    )


def dim_date(spark: SparkSession, start: str | dt.date = CALENDAR_START,
             end: str | dt.date = CALENDAR_END, fiscal_start_month: int = 1,
             holidays: tuple[str, ...] = ()) -> DataFrame:
    """Daily calendar with keys, parts, labels, weekend, weekday, fiscal and holiday columns.

    ``day_of_week`` counts Sunday as 1. ``week_number`` is the ISO week, while ``year`` is the
    calendar year, so the first days of January may belong to week 52 or 53. The fiscal year is
    named after the calendar year in which it ends; with ``fiscal_start_month`` 1 both equal the
    calendar year and quarter.
    """
    d = F.col("date")
    weekend = F.dayofweek(d).isin(1, 7)
    shift = (13 - fiscal_start_month) % 12
    fiscal = F.add_months(d, shift)
    holiday_dates = [F.to_date(F.lit(h)) for h in holidays]
    is_holiday = d.isin(*holiday_dates) if holiday_dates else F.lit(False)
    return date_series(spark, start, end).select(
        d,
        date_key(d).alias("date_key"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        month_name(d).alias("month_name"),
        weekend.alias("weekend_flag"),
        F.weekofyear(d).alias("week_number"),
        F.date_format(d, "yyyy-MM").alias("month_year"),
        F.year(fiscal).alias("fiscal_year"),
        F.quarter(fiscal).alias("fiscal_quarter"),
        (~weekend).alias("is_weekday"),
        is_holiday.alias("is_holiday"),
    )
