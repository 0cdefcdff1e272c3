"""Order lines and the order rollup: the grains every analytic query starts from.

Units are de-duplicated and grouped into lines with partial aggregation before each shuffle:
repeated unit rows collapse inside the map tasks, and the line grouping spreads by the full line
key, so neither a large group of copies nor one order with very many units is sent whole to a
single task. Only the collapsed lines are shuffled by ``order_id`` to meet their order header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.dates import CALENDAR_END, CALENDAR_START, date_key, days_between
from emporium.functions.text import is_sale, normalize_city
from emporium.sources.tables import buyers_once, headers_once, units_once

LINE_KEY = ("order_id", "product_id", "seller_id", "price", "freight_value")

_REVENUE = "decimal(18,2)"


def _collapse_units(units: DataFrame) -> DataFrame:
    """Distinct units grouped to one row per line key with their unit count as ``quantity``."""
    distinct_units = units_once(units.select("order_id", "order_item_id", *LINE_KEY[1:]))
    return distinct_units.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("quantity"))


def _order_header_columns(headers: DataFrame, sales_only: bool = False) -> DataFrame:
    if sales_only:
        # Repeated header rows are copies, so filtering before de-duplication keeps the same orders
        # and lets the status predicate reach the Parquet scan.
        headers = headers.where(is_sale(F.col("order_status")))
    return headers_once(headers).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        F.to_date("order_purchase_timestamp").alias("order_date"),
        F.to_date("order_delivered_customer_date").alias("delivery_date"),
        F.to_date("order_estimated_delivery_date").alias("estimated_date"),
    )


def order_lines(units: DataFrame, headers: DataFrame, keep_purchase_timestamp: bool = False,
                sales_only: bool = False) -> DataFrame:
    """Every sold unit counted once, grouped into order lines with the order's attributes.

    One row per distinct (order_id, product_id, seller_id, price, freight_value) of units whose
    order exists; ``quantity`` is its number of distinct units and ``revenue`` is
    ``(price + freight_value) * quantity``. Delivery measures are whole days and null while
    undelivered; a negative delay means early. There is no calendar bound and every status is kept,
    unless ``sales_only`` keeps only sales orders (neither canceled nor unavailable).
    """
    lines = _collapse_units(units).join(_order_header_columns(headers, sales_only), "order_id")
    cols = [
        *LINE_KEY,
        F.col("quantity").cast("bigint").alias("quantity"),
        ((F.col("price") + F.col("freight_value")) * F.col("quantity")).cast(_REVENUE).alias("revenue"),
        "customer_id",
        "order_status",
        "order_date",
        "delivery_date",
        "estimated_date",
        days_between(F.col("delivery_date"), F.col("order_date")).alias("delivery_days"),
        days_between(F.col("delivery_date"), F.col("estimated_date")).alias("delivery_delay"),
    ]
    if keep_purchase_timestamp:
        cols.append("order_purchase_timestamp")
    return lines.select(*cols)


def sales_lines(lines: DataFrame) -> DataFrame:
    """Order lines whose order status is neither canceled nor unavailable."""
    return lines.where(is_sale(F.col("order_status")))


def sales_lines_of(units: DataFrame, headers: DataFrame) -> DataFrame:
    """Sales lines straight from the raw extracts, with the status filter applied at the scan."""
    return order_lines(units, headers, sales_only=True)


def order_rollup(units: DataFrame, headers: DataFrame, buyers: DataFrame,
                 keep_purchase_timestamp: bool = False) -> DataFrame:
    """One row per sales order with its units, value, freight, delivery measures and buyer.

    The lines leave the header join clustered by ``order_id``, so summing them per order needs no
    further shuffle; the buyer lookup shuffles by ``customer_id``. ``late`` is null while
    undelivered.
    """
    lines = order_lines(units, headers, keep_purchase_timestamp=True, sales_only=True)
    per_order = lines.groupBy("order_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.first("order_purchase_timestamp").alias("order_purchase_timestamp"),
        F.first("order_date").alias("order_date"),
        F.first("delivery_date").alias("delivery_date"),
        F.first("estimated_date").alias("estimated_date"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).cast(_REVENUE).alias("items_value"),
        F.sum(F.col("freight_value") * F.col("quantity")).cast(_REVENUE).alias("freight"),
        F.sum("revenue").cast(_REVENUE).alias("revenue"),
    )
    people = buyers_once(buyers).select(
        "customer_id",
        "customer_unique_id",
        "customer_state",
        normalize_city(F.col("customer_city")).alias("customer_city"),
    )
    rolled = per_order.join(people, "customer_id", "left")
    delay = days_between(F.col("delivery_date"), F.col("estimated_date"))
    cols = [
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "customer_city",
        "order_date",
        "delivery_date",
        "estimated_date",
        "units",
        "items_value",
        "freight",
        "revenue",
        days_between(F.col("delivery_date"), F.col("order_date")).alias("delivery_days"),
        delay.alias("delivery_delay"),
        days_between(F.col("estimated_date"), F.col("order_date")).alias("promised_days"),
        (delay > 0).alias("late"),
    ]
    if keep_purchase_timestamp:
        cols.append("order_purchase_timestamp")
    return rolled.select(*cols)


def fact_order_items(units: DataFrame, headers: DataFrame,
                     start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The warehouse fact with its original counting and calendar rules.

    ``count`` is the number of distinct units sharing (order_id, product_id, seller_id), repeated
    on each price row of that triple, and revenue is ``(price + freight_value) * count``. Only
    orders purchased and delivered inside the calendar are kept, so undelivered orders drop. The
    window runs on lines already clustered by ``order_id``; a triple holds one row per price.
    ``order_item_key`` is an MD5 of the row's key, equal on every rebuild of the same input.
    """
    # Header copies are identical, so the calendar bounds can filter the raw headers before
    # de-duplication, where they reach the Parquet scan as timestamp ranges.
    lo = F.to_timestamp(F.lit(start)).cast("timestamp_ntz")
    hi = F.date_add(F.to_date(F.lit(end)), 1).cast("timestamp_ntz")
    bounded = headers.where(
        (F.col("order_purchase_timestamp") >= lo) & (F.col("order_purchase_timestamp") < hi)
        & (F.col("order_delivered_customer_date") >= lo) & (F.col("order_delivered_customer_date") < hi))
    lines = order_lines(units, bounded)
    in_calendar = (
        F.col("order_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
        & F.col("delivery_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    )
    triple = Window.partitionBy("order_id", "product_id", "seller_id")
    counted = lines.where(in_calendar).withColumn("count", F.sum("quantity").over(triple).cast("bigint"))
    key = F.md5(F.concat_ws(
        "\u001f", "order_id", "product_id", "seller_id",
        F.col("price").cast("string"), F.col("freight_value").cast("string"),
    ))
    return counted.select(
        key.alias("order_item_key"),
        *LINE_KEY,
        "count",
        ((F.col("price") + F.col("freight_value")) * F.col("count")).cast(_REVENUE).alias("revenue"),
        "customer_id",
        "order_status",
        "delivery_days",
        "delivery_delay",
        "order_date",
        "delivery_date",
        date_key(F.col("order_date")).alias("order_date_key"),
        date_key(F.col("delivery_date")).alias("delivery_date_key"),
    )
