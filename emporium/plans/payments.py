"""Payment questions: method mix, payment per order, and payments against what was sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.text import ratio
from emporium.sources.tables import RawTables, payments_once, units_once


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Per payment type: distinct orders, payments, value and share of all value."""
    per = payments_once(payments).groupBy("payment_type").agg(
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("payment_value").cast("decimal(18,2)").alias("value"),
    )
    return per.withColumn("value_share", ratio(F.col("value"), F.sum("value").over(Window.partitionBy())))


def payment_per_order(payments: DataFrame) -> DataFrame:
    """Orders with a payment, their total, mean paid and mean number of payments, largest total."""
    per_order = payments_once(payments).groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"), F.count(F.lit(1)).alias("n"))
    return per_order.agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("paid").cast("decimal(18,2)").alias("total_value"),
        F.avg(F.col("n").cast("double")).alias("avg_payments_per_order"),
        F.max("paid").cast("decimal(18,2)").alias("max_paid"),
    ).select("orders", "total_value", ratio(F.col("total_value"), F.col("orders")).alias("avg_paid_per_order"),
             "avg_payments_per_order", "max_paid")


def payment_reconciliation(headers: DataFrame, units: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order was paid against what its units cost, for every order that any of the tables names.

    The tables are laid one under the other and added up in one aggregation, so an order with several
    units and several payments counts each once, and an order with very many is added up before it is moved.
    """
    money = "decimal(18,2)"
    zero = F.lit(0).cast(money)
    status = F.lit(None).cast("string").alias("order_status")
    known = headers.select("order_id", "order_status", zero.alias("billed"), zero.alias("paid"), F.lit("header").alias("source"))
    sold = units_once(units.select("order_id", "order_item_id", "price", "freight_value")).select(
        "order_id", status, (F.col("price") + F.col("freight_value")).cast(money).alias("billed"), zero.alias("paid"), F.lit("unit").alias("source"))
    received = payments_once(payments.select("order_id", "payment_sequential", "payment_value")).select(
        "order_id", status, zero.alias("billed"), F.col("payment_value").cast(money).alias("paid"), F.lit("payment").alias("source"))

    def seen(source: str) -> Column:
        return F.max(F.col("source") == source).alias(f"has_{source}")

    orders = known.unionAll(sold).unionAll(received).groupBy("order_id").agg(
        F.max("order_status").alias("order_status"), F.sum("billed").cast(money).alias("billed"), F.sum("paid").cast(money).alias("paid"),
        seen("header"), seen("unit"), seen("payment")).withColumn("difference", (F.col("paid") - F.col("billed")).cast(money))
    outcome = (F.when(~F.col("has_header"), "unknown_order").when(~F.col("has_unit"), "no_units").when(~F.col("has_payment"), "unpaid")
               .when(F.col("difference") < 0, "short").when(F.col("difference") > 0, "over").otherwise("matched"))
    return orders.select("order_id", "order_status", "billed", "paid", "difference", outcome.alias("outcome"))


def payment_method_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_method_mix(RawTables(spark, root).payments)


def payment_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_per_order(RawTables(spark, root).payments)


def payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return payment_reconciliation(raw.order_headers, raw.order_units, raw.payments)
