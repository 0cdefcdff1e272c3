"""Ingest order header CSV files as they land into a de-duplicated Parquet order table.

The stream delivers the names of landed files; each micro-batch reads its files like any other raw
CSV (see ``emporium.sources.csv_files``), every file bound by its own header. Malformed rows and
rows without an order id go to a quarantine with their source file. Good rows are reduced
to one per order_id and appended to the order table only when the order is not there yet; the
table is partitioned by purchase month, and the lookup names the months that the batch touches, so
Spark opens only those. The stream checkpoint records processed files, so a restart
resumes where it stopped and each file is processed once; a replayed batch finds its orders
and its malformed rows already stored and appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.csv_files import read_text_csv, split_typed
from emporium.sources.schemas import ORDER_HEADERS
from emporium.sources.sinks import read_if_written


def landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the paths of files landing in ``landing``; their contents are not read here."""
    files = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary")
    if files_per_batch is not None:
        files = files.option("maxFilesPerTrigger", files_per_batch)
    return files.load(landing).select("path")


def process_files(files: DataFrame, batch_id: int, table_path: str, quarantine_path: str) -> None:
    """Read the CSV files that one batch names and store their orders."""
    paths = [row.path for row in files.collect()]
    if paths:
        process_batch(read_text_csv(files.sparkSession, paths, multi_line=False), batch_id, table_path, quarantine_path)


def process_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str) -> None:
    """Type one batch, quarantine malformed rows and append orders not stored yet."""
    spark = batch.sparkSession
    good, bad = split_typed(batch, ORDER_HEADERS, required=("order_id",))
    bad = bad.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    set_aside = read_if_written(spark.read.schema(bad.schema).parquet, quarantine_path)
    if set_aside is None or set_aside.where(F.col("batch_id") == batch_id).isEmpty():
        bad.write.mode("append").parquet(quarantine_path)
    rows = good.dropDuplicates(["order_id"]) \
        .withColumn("purchase_month", F.date_format("order_purchase_timestamp", "yyyy-MM")).persist()
    try:
        stored = read_if_written(spark.read.schema(rows.schema).parquet, table_path)
        if stored is not None:
            months = [row.purchase_month for row in rows.select("purchase_month").distinct().collect()]
            seen = stored.where(F.col("purchase_month").isin([m for m in months if m])
                                | (F.col("purchase_month").isNull() if None in months else F.lit(False))).select("order_id")
            rows_new = rows.join(seen, "order_id", "left_anti")
        else:
            rows_new = rows
        rows_new.write.mode("append").partitionBy("purchase_month").parquet(table_path)
    finally:
        rows.unpersist()


def start_landing_ingest(spark: SparkSession, landing: str, state_root: str, files_per_batch: int | None = None,
                         trigger_available_now: bool = True):
    """Start the ingest stream; checkpoint, order table and quarantine live under ``state_root``."""
    table_path = f"{state_root}/orders"
    quarantine_path = f"{state_root}/quarantine"
    writer = landing_stream(spark, landing, files_per_batch).writeStream \
        .option("checkpointLocation", f"{state_root}/checkpoint") \
        .foreachBatch(lambda df, bid: process_files(df, bid, table_path, quarantine_path))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_orders(spark: SparkSession, state_root: str) -> DataFrame:
    """The order table as typed by the declared schema, one row per order_id."""
    return spark.read.parquet(f"{state_root}/orders").dropDuplicates(["order_id"]) \
        .select(*[f.name for f in ORDER_HEADERS.fields])


def quarantined_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """Rows set aside as malformed, as text with their source file and batch."""
    return spark.read.parquet(f"{state_root}/quarantine")
