"""Checks of the raw extracts against each other, to be read before a rebuild.

Extracts that name each other by the same id are laid one under the other and grouped by it, once for
each kind of id: that shuffle tells for every id which extracts have it. The ids that one extract lacks
are few in good data, and only the records that hold one of them are looked up again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.text import ratio
from emporium.sources.sinks import shared_dir, write_parquet
from emporium.sources.tables import RawTables

#: Check, and the records it looks at.
CHECKS = (
    ("unit_without_order", "units"), ("unit_without_product", "units"), ("unit_without_seller", "units"),
    ("order_without_buyer", "headers"), ("order_without_units", "headers"), ("delivered_without_date", "headers"),
    ("delivered_before_carrier", "headers"), ("product_without_english", "products"),
    ("payment_without_order", "payments"), ("review_without_order", "reviews"))

#: What tells a record from others; the first and second column of the stored keys.
RECORD_KEYS = {"units": ("order_id", "order_item_id"), "headers": ("order_id",), "products": ("product_id",),
               "payments": ("order_id", "payment_sequential"), "reviews": ("review_id", "order_id")}


def unmatched(column: str, **frames: DataFrame) -> DataFrame:
    """Ids in ``column`` that not all ``frames`` have, with a flag named after each frame that has it."""
    tagged = [df.select(column, F.lit(name).alias("frame")) for name, df in frames.items()]
    flags = [F.max(F.col("frame") == name).alias(name) for name in frames]
    return reduce(DataFrame.unionAll, tagged).groupBy(column).agg(*flags).where(~reduce(Column.__and__, map(F.col, frames)))


def failing_records(raw: RawTables) -> DataFrame:
    """``check_name``, ``key`` and ``second_key`` of every record that fails a check, each once."""
    headers, units, products = raw.order_headers, raw.order_units, raw.products

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = shared_dir(df.sparkSession, f"unmatched-{name}")
        write_parquet(df, path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    orders = stored(unmatched("order_id", headers=headers, units=units, payments=raw.payments, reviews=raw.reviews), "orders")
    sold = stored(unmatched("product_id", units=units, products=products), "products")
    sellers = stored(unmatched("seller_id", units=units, merchants=raw.merchants), "sellers")
    buyers = stored(unmatched("customer_id", headers=headers, buyers=raw.buyers), "buyers")
    translated = raw.category_names.select("product_category_name").distinct()
    late = F.col("order_delivered_customer_date") < F.col("order_delivered_carrier_date")

    def lacking(records: DataFrame, ids: DataFrame, frame: str, key: str) -> DataFrame:
        return records.join(ids.where(~F.col(frame)).select(key), key, "left_semi")

    found = {
        "unit_without_order": lacking(units, orders, "headers", "order_id"),
        "unit_without_product": lacking(units, sold, "products", "product_id"),
        "unit_without_seller": lacking(units, sellers, "merchants", "seller_id"),
        "order_without_buyer": lacking(headers, buyers, "buyers", "customer_id"),
        "order_without_units": orders.where("headers and not units"),
        "delivered_without_date": headers.where("order_status = 'delivered' and order_delivered_customer_date is null"),
        "delivered_before_carrier": headers.where(late),
        "product_without_english": products.join(translated, "product_category_name", "left_anti"),
        "payment_without_order": lacking(raw.payments, orders, "headers", "order_id"),
        "review_without_order": lacking(raw.reviews, orders, "headers", "order_id")}
    keyed = []
    for check, records in CHECKS:
        first, *second = RECORD_KEYS[records]
        other = F.col(second[0]).cast("string") if second else F.lit(None).cast("string")
        keyed.append(found[check].select(F.lit(check).alias("check_name"), F.col(first).alias("key"), other.alias("second_key")))
    return reduce(DataFrame.unionAll, keyed).distinct()


def raw_quality_report(raw: RawTables, failures_path: str) -> DataFrame:
    """One row for each check: records looked at, records failing and their share.

    Repeated rows count once. The keys of failing records are written to ``failures_path``, which must not exist.
    """
    spark = raw.spark
    write_parquet(failing_records(raw), failures_path)
    failed = spark.read.parquet(failures_path).groupBy("check_name").agg(F.count("*").alias("failed"))
    tables = {"units": raw.order_units, "headers": raw.order_headers, "products": raw.products, "payments": raw.payments, "reviews": raw.reviews}
    checked = reduce(DataFrame.unionAll, [
        df.select(*RECORD_KEYS[name]).distinct().agg(F.count("*").alias("checked")).select(F.lit(name).alias("records"), "checked")
        for name, df in tables.items()])
    return (spark.createDataFrame(CHECKS, "check_name string, records string").join(checked, "records").join(failed, "check_name", "left")
            .select("check_name", F.col("checked").cast("bigint").alias("checked"), F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"))
            .withColumn("failed_share", ratio(F.col("failed"), F.col("checked"))))


def raw_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Check the extracts under ``root``; failing keys go to a fresh shared folder."""
    return raw_quality_report(RawTables(spark, root), shared_dir(spark, "failing-records"))
