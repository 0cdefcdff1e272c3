"""Keeps the order dimension and the warehouse fact current from daily deliveries.

A delivery brings new or changed order headers and units sold, in any order and with repeats. Only the
purchase months of the orders that it names are computed and written again. Of all other months no more
is read than which orders lie in them.

* An order's newest delivered header replaces the one before. It enters the fact once it has a delivery
  date, by the same rules as a full rebuild (``operators.lines.fact_order_items``).
* Units of orders that are not known yet wait in a table of their own until the order arrives.
* Tables and the list of applied deliveries are published together (``sources.versions``). A delivery
  that comes again, or whose first try stopped part-way, counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.dates import CALENDAR_END, CALENDAR_START
from emporium.operators.lines import fact_order_items
from emporium.sources.schemas import ORDER_HEADERS, ORDER_UNITS
from emporium.sources.sinks import remove_made, shared_dir, write_parquet
from emporium.sources.tables import units_once
from emporium.sources.versions import Version, VersionedTables

ORDERS, FACT, UNITS, WAITING = "orders_dim", "facttable", "order_units", "waiting_units"


def month_of(day: str) -> Column:
    """Month of a purchase, which an order keeps; it names the partition of all that belongs to the order."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


class DailyWarehouse:
    """The order dimension and the fact under ``root``, updated delivery by delivery."""

    def __init__(self, spark: SparkSession, root: str, start: str = CALENDAR_START, end: str = CALENDAR_END) -> None:
        self.spark, self.start, self.end = spark, start, end
        none = [spark.createDataFrame([], schema) for schema in (ORDER_UNITS, ORDER_HEADERS)]
        self.tables = VersionedTables(spark, root, {
            ORDERS: ORDER_HEADERS, UNITS: ORDER_UNITS, WAITING: ORDER_UNITS, FACT: fact_order_items(*none).schema})

    def apply(self, delivery: str, headers: DataFrame, units: DataFrame) -> bool:
        """Apply a delivery and publish the result; False if ``delivery`` was applied before.

        ``headers`` and ``units`` have the columns of the raw extracts. Of several headers of one order in
        the same delivery, the one that got furthest counts. Rows without an ``order_id`` are left out.
        """
        tables, spark = self.tables, self.spark
        before = tables.current()
        if delivery in before.deliveries:
            return False
        scratch = shared_dir(spark, "delivery")
        write_parquet(newest_headers(headers.where("order_id is not null")), f"{scratch}/headers")
        arrived = spark.read.schema(ORDER_HEADERS).parquet(f"{scratch}/headers")
        arrived_in = arrived.select("order_id", month_of("order_purchase_timestamp").alias("new_month"))
        known_in = tables.read(ORDERS, before).select("order_id", month_of("order_purchase_timestamp").alias("old_month"))

        # An order whose purchase date was corrected leaves its month and takes its earlier units along.
        moved = known_in.join(arrived_in, "order_id").where("old_month != new_month")
        left = {r[0] for r in moved.select("old_month").distinct().collect()}
        sold = units.where("order_id is not null").select(*ORDER_UNITS.names).unionByName(tables.read(WAITING, before))
        if left:
            sold = sold.unionByName(tables.read(UNITS, before, left).join(moved, "order_id", "left_semi"))

        # One pass puts every unit into the month of its order, or with those that wait.
        placed = units_once(sold).join(arrived_in, "order_id", "left").join(known_in, "order_id", "left")
        added = tables.write(UNITS, placed, F.coalesce("new_month", "old_month", F.lit(WAITING)))
        waiting = added.pop((UNITS, WAITING), ())
        renewed = left | {r[0] for r in arrived_in.select("new_month").distinct().collect()}
        months = renewed | {month for _, month in added}

        folders = {key: paths for key, paths in before.folders.items()
                   if key[0] == UNITS or (key[0] == ORDERS and key[1] not in renewed) or (key[0] == FACT and key[1] not in months)}
        folders |= {key: (*folders.get(key, ()), *paths) for key, paths in added.items()}
        if waiting:
            folders[WAITING, "all"] = waiting
        orders = tables.read(ORDERS, before, renewed).join(arrived, "order_id", "left_anti").unionByName(arrived)
        folders |= tables.write(ORDERS, orders, month_of("order_purchase_timestamp"))

        # Stored units hold few copies, so they can meet by order at once; all further steps of the fact find them in place.
        now = Version(folders=folders)
        sold_then = tables.read(UNITS, now, months).repartition("order_id")
        fact = fact_order_items(sold_then, tables.read(ORDERS, now, months), self.start, self.end)
        folders |= tables.write(FACT, fact, month_of("order_date"))
        tables.publish(before, folders, delivery)
        remove_made(spark, scratch)
        return True

    def fact(self) -> DataFrame:
        """The current fact."""
        return self.tables.read(FACT, self.tables.current())

    def star(self) -> dict[str, DataFrame]:
        """Fact and order dimension of one version."""
        version = self.tables.current()
        return {name: self.tables.read(name, version) for name in (ORDERS, FACT)}


def newest_headers(headers: DataFrame) -> DataFrame:
    """One header for each order: the one with the latest delivery, carrier and approval times."""
    names = ORDER_HEADERS.names
    furthest = ["order_delivered_customer_date", "order_delivered_carrier_date", "order_approved_at"]
    order = F.struct(*furthest, *[name for name in names if name not in furthest])
    return headers.groupBy("order_id").agg(F.max(order).alias("row")).select(*[F.col(f"row.{name}").alias(name) for name in names])
