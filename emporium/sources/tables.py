"""Reading the raw marketplace extracts.

Each extract is one Parquet dataset named after its table under a root folder (any Hadoop URI).
The readers select the declared columns only, so Catalyst prunes what a query does not use and
pushes its filters into the scan. The ``*_once`` helpers drop repeated rows by the columns the
extract promises to identify a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one raw extract under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw extract with its declared column names and types."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class RawTables:
    """Lazy accessors for the raw extracts under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def headers_once(headers: DataFrame) -> DataFrame:
    """Order headers, one row per order_id (repeated rows are copies)."""
    return headers.dropDuplicates(["order_id"])


def units_once(units: DataFrame) -> DataFrame:
    """Units sold, one row per (order_id, order_item_id) (repeated rows are copies)."""
    return units.dropDuplicates(["order_id", "order_item_id"])


def buyers_once(buyers: DataFrame) -> DataFrame:
    """Buyer records, one row per customer_id (repeated rows are copies)."""
    return buyers.dropDuplicates(["customer_id"])


def payments_once(payments: DataFrame) -> DataFrame:
    """Payments, one row per (order_id, payment_sequential) (repeated rows are copies)."""
    return payments.dropDuplicates(["order_id", "payment_sequential"])


def reviews_once(reviews: DataFrame) -> DataFrame:
    """Reviews, one row per (order_id, review_id) (repeated rows are copies)."""
    return reviews.dropDuplicates(["order_id", "review_id"])
