"""Text and money helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that do not count as sales.
NON_SALES_STATUSES = ("canceled", "unavailable")

# Category label used when a product is unknown or has no category.
UNKNOWN_CATEGORY = "unknown"


def normalize_city(col: Column) -> Column:
    """Trimmed, lower-cased city name with inner runs of white space made one space."""
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def clean_code(col: Column) -> Column:
    """Campaign-style code: trimmed and lower-cased; blank becomes null."""
    cleaned = F.lower(F.trim(F.regexp_replace(col, r"^\s+|\s+$", "")))
    return F.when(cleaned != "", cleaned)


def strip_text(col: Column) -> Column:
    """Strip surrounding white space of any kind (``trim`` alone strips only spaces)."""
    return F.regexp_replace(col.cast("string"), r"^\s+|\s+$", "")


def round_money(col: Column, places: int = 2) -> Column:
    """Round half up; decimals round exactly, so 0.125 gives 0.13."""
    return F.round(col, places)


def money_to_double(col: Column, places: int = 2) -> Column:
    """Round a money amount half up and return it as a double for reports."""
    return F.round(col.cast("decimal(38,6)"), places).cast("double")


def format_currency(col: Column) -> Column:
    """``$`` then the amount with comma thousands separators and two decimals; ``$-5.00`` if negative."""
    return F.concat(F.lit("$"), F.format_number(F.round(col.cast("decimal(38,6)"), 2), 2))


def category_label(english: Column, native: Column) -> Column:
    """English category name, else the native name, else ``unknown``."""
    return F.coalesce(english, native, F.lit(UNKNOWN_CATEGORY))


def is_sale(status: Column) -> Column:
    """True for orders whose status is neither canceled nor unavailable."""
    return ~status.isin(*NON_SALES_STATUSES)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is null or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
