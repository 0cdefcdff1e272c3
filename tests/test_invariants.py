"""Invariants that tie the grains and queries together on the test tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from emporium.operators import lines as L
from emporium.plans import customers, delivery, products, revenue, sellers
from emporium.sources.tables import RawTables


def _sum(df, col):
    return df.agg(F.sum(col).alias("s")).first()["s"] or Decimal(0)


def test_line_revenue_equals_distinct_units_of_known_orders(spark, sf001):
    raw = RawTables(spark, sf001)
    lines = L.order_lines(raw.order_units, raw.order_headers)
    units = raw.order_units.dropDuplicates(["order_id", "order_item_id"]) \
        .join(raw.order_headers.select("order_id").distinct(), "order_id")
    assert _sum(lines, "revenue") == _sum(units.select((F.col("price") + F.col("freight_value")).alias("r")), "r")
    assert _sum(lines, "quantity") == units.count()


def test_sales_totals_agree_across_queries(spark, sf001):
    raw = RawTables(spark, sf001)
    sales = L.sales_lines_of(raw.order_units, raw.order_headers)
    total = _sum(sales, "revenue")
    assert _sum(products.category_revenue(sales, raw.products, raw.category_names), "revenue") == total
    assert _sum(sellers.seller_scorecard(sales), "revenue") == total
    assert _sum(revenue.monthly_revenue(sales), "revenue") == total
    rollup = L.order_rollup(raw.order_units, raw.order_headers, raw.buyers)
    assert _sum(rollup, "revenue") == total
    by_state = customers.location_revenue(rollup)
    states = by_state.where("level = 'state'")
    cities = by_state.where("level = 'city'")
    assert _sum(states, "revenue") == _sum(cities, "revenue") == _sum(rollup.where("customer_state is not null"), "revenue")


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = RawTables(spark, sf001)

    def run():
        rollup = L.order_rollup(raw.order_units, raw.order_headers, raw.buyers)
        return (sorted(delivery.delay_by_state(rollup).collect()),
                sorted(revenue.monthly_revenue(L.sales_lines_of(raw.order_units, raw.order_headers)).collect()))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_repeat_buying_needs_the_person_identity(spark, sf001):
    rollup = customers._rollup(spark, sf001)
    by_person = customers.repeat_purchase_rate(rollup).first()
    by_record = customers.repeat_purchase_rate(rollup, person="customer_id").first()
    # Each order has its own buyer record, so only the person identity shows repeat buying.
    assert by_record.repeat_customers == 0 and by_person.repeat_customers > 0
    assert by_record.customers == rollup.where("customer_id is not null").count()
