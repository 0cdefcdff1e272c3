"""Daily sales kept up to date while order units arrive as a stream.

Design, for a stream that replays, repeats and delivers late rows:

* Each micro-batch joins its units to the static order headers (units of unknown orders drop,
  non-sales statuses drop) and de-duplicates them by (order_id, order_item_id).
* A *unit ledger* (Parquet, partitioned by purchase month) holds the keys of every unit counted so
  far. New units are those that earlier batches did not put in the ledger partitions of the batch's
  months (Spark opens no other partitions).
* What the new units add to each day's orders, units and revenue is appended to a result log. The
  current result is the sum of all additions, so a batch costs no more as the history grows, but
  for the lookup of its keys.

The stream checkpoint records which files were processed. Ledger and log are tagged with the batch
id. If a batch is replayed after a stop, it is compared with earlier batches only and writes just
what it had not written yet, so nothing is lost or counted twice, and no file is ever rewritten or
deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.text import is_sale
from emporium.sources.sinks import read_if_written, stored
from emporium.sources.tables import headers_once, units_once

#: Columns of the unit ledger.
LEDGER = "order_id string, order_item_id int, batch_id bigint, order_month string"
#: Columns of the log of what each batch adds to a day.
ADDITIONS = "order_date date, orders bigint, units bigint, revenue decimal(18,2), batch_id bigint"


def sales_orders(headers: DataFrame) -> DataFrame:
    """(order_id, order_date) of every sales order, one row per order."""
    return headers.where(is_sale(F.col("order_status"))).transform(headers_once).select(
        "order_id", F.to_date("order_purchase_timestamp").alias("order_date"))


def sales_units(units: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct units of known sales orders with their value and the order's purchase date."""
    return units_once(units).select("order_id", "order_item_id", (F.col("price") + F.col("freight_value")).alias("revenue")) \
        .join(orders, "order_id")


def with_counted(fresh: DataFrame, counted: DataFrame) -> DataFrame:
    """Units of a batch and those counted before, one row per unit; ``counted`` tells which were.

    All units of an order end up in one partition, so what follows per unit or order moves no rows.
    """
    both = fresh.withColumn("counted", F.lit(False)).unionByName(
        counted.select("order_id", "order_item_id", F.lit(True).alias("counted")), allowMissingColumns=True)
    return both.repartition("order_id").groupBy("order_id", "order_item_id").agg(
        F.max("order_date").alias("order_date"), F.max("revenue").alias("revenue"), F.max("counted").alias("counted"))


def day_additions(units: DataFrame) -> DataFrame:
    """What the new ones of ``with_counted`` add to the orders, units and revenue of each day; orders counted before count no more."""
    new = ~F.col("counted")
    per_order = units.groupBy("order_id").agg(
        F.max(F.when(new, F.col("order_date"))).alias("order_date"), F.count_if(new).alias("units"),
        F.sum(F.when(new, F.col("revenue"))).alias("revenue"), F.max("counted").alias("known"))
    return per_order.where("units > 0").groupBy("order_date").agg(
        F.count_if(~F.col("known")).cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
    )


def counted_before(ledger: DataFrame, months: list[str], batch_id: int) -> DataFrame:
    """Units of ``months`` that earlier batches counted; no other partition of the ledger is read."""
    return ledger.where(F.col("order_month").isin(months) & (F.col("batch_id") < batch_id))


def _append_once(rows: DataFrame, batch_id: int, path: str, schema: str, partition: list[str]) -> None:
    """Append a batch's rows unless an earlier try of the same batch has done so."""
    written = read_if_written(rows.sparkSession.read.schema(schema).parquet, path)
    if written is None or written.where(F.col("batch_id") == batch_id).isEmpty():
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(*partition).parquet(path)


def process_batch(batch: DataFrame, batch_id: int, orders: DataFrame, ledger_path: str, result_path: str) -> None:
    """Add one micro-batch of units to the ledger and what they change to the result log.

    ``orders`` is the sales-order lookup of ``sales_orders``.
    """
    spark = batch.sparkSession
    month = F.date_format("order_date", "yyyy-MM").alias("order_month")
    fresh = sales_units(batch, orders).persist()
    try:
        ledger = read_if_written(spark.read.schema(LEDGER).parquet, ledger_path)
        if ledger is None:
            ledger = spark.createDataFrame([], LEDGER)
        months = [row.order_month for row in fresh.select(month).distinct().collect()]
        units = with_counted(fresh, counted_before(ledger, months, batch_id)).persist()
        try:
            # The additions come first: they are computed from earlier batches, whatever this one has stored.
            _append_once(day_additions(units), batch_id, result_path, ADDITIONS, [])
            new_units = units.where(~F.col("counted")).select("order_id", "order_item_id", month)
            _append_once(new_units, batch_id, ledger_path, LEDGER, ["order_month"])
        finally:
            units.unpersist()
    finally:
        fresh.unpersist()


def start_daily_revenue(units_stream: DataFrame, headers: DataFrame, state_root: str,
                        trigger_available_now: bool = True):
    """Start the streaming job; state (checkpoint, ledger, result log) lives under ``state_root``."""
    ledger_path = f"{state_root}/unit_ledger"
    result_path = f"{state_root}/daily_result"
    # The order headers are static: the sales-order lookup is built and stored once per start
    # instead of being read, de-duplicated and shuffled again for every micro-batch.
    orders = stored(sales_orders(headers), "sales-orders")
    writer = units_stream.writeStream.option("checkpointLocation", f"{state_root}/checkpoint") \
        .foreachBatch(lambda df, bid: process_batch(df, bid, orders, ledger_path, result_path))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_revenue_result(spark: SparkSession, state_root: str) -> DataFrame:
    """Current daily result: the sum of all additions to each order_date."""
    return spark.read.schema(ADDITIONS).parquet(f"{state_root}/daily_result").groupBy("order_date").agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
