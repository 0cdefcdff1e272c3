"""Loads the raw extracts that landed as CSV files into typed tables, published as one load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.warehouse import read_landing
from emporium.sources import sinks
from emporium.sources.schemas import RAW_SCHEMAS, WAREHOUSE_INPUTS

#: The extracts that arrive every day.
LANDED_TABLES = (*WAREHOUSE_INPUTS, "payments", "reviews")

#: Malformed records, as text with their table and file.
QUARANTINE = "quarantine"


def load_landed_tables(spark: SparkSession, landing: str, out: str, tables: tuple[str, ...] = LANDED_TABLES) -> DataFrame:
    """Load ``tables`` from the CSV files under ``landing`` and publish them below ``out``.

    Files are routed by the token in their names, and a table without a file stops the load. All tables
    become current together, in place of the load before; read them with ``read_loaded``. Returns for each
    table its rows, the distinct values of its first column and its malformed records, which are published
    as ``quarantine``.
    """
    frames, malformed = read_landing(spark, landing, tables)
    run_id, _ = sinks.publish(spark, out, {**frames, QUARANTINE: malformed})
    figures = [read_loaded(spark, out, name, run_id).agg(
        F.lit(name).alias("table_name"), F.count("*").alias("loaded_rows"),
        F.count_distinct(RAW_SCHEMAS[name].names[0]).alias("distinct_ids")) for name in tables]
    rejected = read_loaded(spark, out, QUARANTINE, run_id).groupBy("table_name").agg(F.count("*").alias("rejected_rows"))
    return reduce(DataFrame.unionAll, figures).join(rejected, "table_name", "left").select(
        "table_name", "loaded_rows", "distinct_ids", F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"))


def read_loaded(spark: SparkSession, out: str, table: str, run_id: str | None = None) -> DataFrame:
    """One table of the current load."""
    return sinks.read_published(spark, out, table, run_id=run_id)
