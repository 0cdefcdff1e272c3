"""Histories, comparisons and checks on hand-made rows with ties, nulls, repeats and a dominant key."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from emporium.operators.lines import order_lines
from emporium.plans.checks import CHECKS, failing_records, raw_quality_report
from emporium.plans.delivery import late_delivery_causes, order_backlog_daily
from emporium.plans.payments import payment_reconciliation
from emporium.plans.persons import cohort_retention, customer_address_history, repeat_interval_by_category
from emporium.plans.reviews import review_words
from emporium.plans.sellers import seller_statements
from emporium.sources.schemas import BUYERS, ORDER_HEADERS, ORDER_UNITS, PAYMENTS, PRODUCTS, RAW_SCHEMAS, RETURN_REQUESTS, REVIEWS
from emporium.streaming.daily_revenue import LEDGER, counted_before


def day(month, number=1, hour=0, year=2018):
    return dt.datetime(year, month, number, hour)


def header(order, bought, delivered=None, status="delivered", carrier=None, approved=None, due=None):
    return order, f"c-{order}", status, bought, approved, carrier, delivered, due or bought + dt.timedelta(days=10)


def unit(order, number, seller="s", product="p", price="10.00", limit=None):
    return order, number, product, seller, limit or day(1, 5), Decimal(price), Decimal("0.00")


def test_address_history(spark):
    # One person with an order a day for half a year, moving twice, once at the turn of a month, and back again.
    headers, buyers = [], []
    for k in range(180):
        bought = day(1) + dt.timedelta(days=k)
        headers.append(header(f"o{k:03d}", bought))
        home = k < 31 or k >= 100
        buyers.append((f"c-o{k:03d}", "busy", "01000" if home else "02000", ("Vila  Serena", " vila serena ")[k % 2] if home else "Porto", "AA"))
    # Two orders at the same time follow their ids; a repeated header, a buyer without an order, an order without a buyer.
    headers += [header("t2", day(3)), header("t1", day(3)), header("t1", day(3)), header("lost", day(3))]
    buyers += [("c-t1", "tie", "1", "x", "AA"), ("c-t2", "tie", "2", "x", "AA"), ("c-none", "idle", "1", "x", "AA")]
    found = customer_address_history(spark.createDataFrame(headers, ORDER_HEADERS), spark.createDataFrame(buyers, BUYERS)).orderBy("customer_unique_id", "version")
    rows = [(r.customer_unique_id, r.version, r.customer_zip_code_prefix, r.customer_city, r.valid_from, r.valid_to, r.is_current, r.orders) for r in found.collect()]
    start = [day(1), day(2), day(1) + dt.timedelta(days=100)]
    assert rows == [
        ("busy", 1, "01000", "vila serena", start[0], start[1], False, 31), ("busy", 2, "02000", "porto", start[1], start[2], False, 69),
        ("busy", 3, "01000", "vila serena", start[2], None, True, 80),
        ("tie", 1, "1", "x", day(3), day(3), False, 1), ("tie", 2, "2", "x", day(3), None, True, 1)]


def test_cohorts_have_a_row_for_every_month(spark):
    orders = [("a", day(11, year=2017), 5), ("a", day(2), 7), ("a", day(2, 9), 1), ("b", day(11, 30, year=2017), 2), ("c", day(1), 3), (None, day(6), 50)]
    rollup = spark.createDataFrame([(p, d.date(), Decimal(r)) for p, d, r in orders], "customer_unique_id string, order_date date, revenue decimal(18,2)")
    found = {(r.cohort_month.month, r.months_since): (r.customers, r.active, r.retention, int(r.revenue)) for r in cohort_retention(rollup).collect()}
    assert found == {(11, 0): (2, 2, 1.0, 7), (11, 1): (2, 0, 0.0, 0), (11, 2): (2, 0, 0.0, 0), (11, 3): (2, 1, 0.5, 8), (1, 0): (1, 1, 1.0, 3), (1, 1): (1, 0, 0.0, 0)}
    assert cohort_retention(rollup.limit(0)).count() == 0


def test_repeat_intervals_by_category(spark):
    headers, units, buyers = [], [], []
    for k, gap in enumerate([0, 3, 4, 9, None, None] + [2] * 40):  # one dominant gap in one category
        category = "p" if k < 6 else "q"
        for n, bought in enumerate([day(1), day(1) + dt.timedelta(days=gap)] if gap is not None else [day(1)]):
            headers.append(header(f"{k}-{n}", bought, status="shipped"))
            units.append(unit(f"{k}-{n}", 1, product=category))
            buyers.append((f"c-{k}-{n}", f"person {k}", "1", "x", "AA"))
    units += [unit("0-0", 2, product="absent"), unit("0-0", 3, product="absent")]
    products = spark.createDataFrame([(p, c, *[None] * 7) for p, c in (("p", "casa"), ("q", None))], PRODUCTS)
    names = spark.createDataFrame([("casa", "home")], "product_category_name string, product_category_name_english string")
    lines = order_lines(spark.createDataFrame(units, ORDER_UNITS), spark.createDataFrame(headers, ORDER_HEADERS), True, True)
    found = {r[0]: tuple(r)[1:] for r in repeat_interval_by_category(lines, spark.createDataFrame(buyers, BUYERS), products, names).collect()}
    assert found == {"home": (6, 4, 4.0, 3.5), "unknown": (41, 41, pytest.approx(80 / 41), 2.0)}


def test_payments_against_units(spark):
    headers = [header(o, day(1)) for o in ("matched", "short", "over", "unpaid", "empty")] + [header("matched", day(1))]
    units = [unit(o, n) for o in ("matched", "short", "over", "unpaid", "stray") for n in (1, 2, 2)]
    paid = [("matched", 1, "12.00"), ("matched", 2, "8.00"), ("matched", 2, "8.00"), ("short", 1, "19.99"), ("over", 1, "20.01"), ("empty", 1, "5.00"), ("ghost", 1, "0.00")]
    found = payment_reconciliation(spark.createDataFrame(headers, ORDER_HEADERS), spark.createDataFrame(units, ORDER_UNITS),
                                   spark.createDataFrame([(o, n, "voucher", 1, Decimal(v)) for o, n, v in paid], PAYMENTS)).collect()
    assert {(r.order_id, r.outcome, str(r.difference), r.order_status is None) for r in found} == {
        ("matched", "matched", "0.00", False), ("short", "short", "-0.01", False), ("over", "over", "0.01", False), ("unpaid", "unpaid", "-20.00", False),
        ("empty", "no_units", "5.00", False), ("stray", "unknown_order", "-20.00", True), ("ghost", "unknown_order", "0.00", True)}
    assert len(found) == 7


def test_review_words_of_any_script(spark):
    texts = [("Bom! BOM", "bom-dia 2x", 5), ("bom", None, 1), (None, "не\nработает😀não", 2), ("", "été", 2), ("bom", "ignored", None)]
    rows = [(f"r{k}", "o", score, title, message, day(1), day(1)) for k, (title, message, score) in enumerate(texts)]
    found = {r.word: (r.reviews, r.low_reviews, r.lift) for r in review_words(spark.createDataFrame(rows + rows[:1], REVIEWS)).collect()}
    assert found == {"bom": (2, 1, pytest.approx(0.5 / 0.75)), "dia": (1, 0, 0.0), "x": (1, 0, 0.0), **{
        w: (1, 1, pytest.approx(1 / 0.75)) for w in ("не", "работает", "não", "été")}}


def test_seller_statements_carry_the_balance(spark):
    headers = [header("a", day(1), day(1, 20)), header("b", day(2), day(4, 2)), header("open", day(1), status="shipped")]
    units = [unit("a", 1), unit("a", 2), unit("a", 3, price="7.00"), unit("b", 1, "other"), unit("open", 1)]
    asked = [("a", "p", "s", day(3, 9), "late"), ("a", "p", "s", day(5), "again"), ("b", "none", "other", day(2), "unknown line")]
    sales = order_lines(spark.createDataFrame(units, ORDER_UNITS), spark.createDataFrame(headers, ORDER_HEADERS), sales_only=True)
    found = seller_statements(sales, spark.createDataFrame(asked, RETURN_REQUESTS)).orderBy("seller_id", "month").collect()
    assert [(r.seller_id, r.month.month, int(r.credited), int(r.returned), int(r.balance)) for r in found] == [
        ("other", 4, 10, 0, 10), ("s", 1, 27, 0, 27), ("s", 2, 0, 0, 27), ("s", 3, 0, 27, 0), ("s", 4, 0, 0, 0)]
    assert seller_statements(sales.limit(0), spark.createDataFrame(asked, RETURN_REQUESTS)).count() == 0


def test_late_deliveries_and_backlog(spark):
    headers = [header("a", day(1, 1), day(1, 9), carrier=day(1, 5), approved=day(1, 2), due=day(1, 6)),
               header("b", day(1, 3), day(1, 4), carrier=day(1, 3), due=day(1, 4)), header("c", day(1, 4), status="created", due=day(1, 4)),
               header("gone", day(1, 1), status="canceled"), header("undated", day(1, 1))]
    units = [unit("a", 1, "on time", limit=day(1, 5)), unit("a", 2, "too late", limit=day(1, 4)), unit("b", 1, "on time"), unit("c", 1)]
    frame = spark.createDataFrame(headers + headers[:1], ORDER_HEADERS)
    causes = {r.seller_id: tuple(r)[1:] for r in late_delivery_causes(spark.createDataFrame(units, ORDER_UNITS), frame).collect()}
    assert causes == {"on time": (2, 0, 1, 0, 1, 0.0), "too late": (1, 1, 1, 1, 0, 1.0)}
    backlog = {(r.day.day, r.stage): (r.open_orders, r.overdue_orders) for r in order_backlog_daily(frame).collect()}
    assert len(backlog) == 12 and {k: v for k, v in backlog.items() if v != (0, 0)} == {
        (1, "placed"): (1, 0), (2, "approved"): (1, 0), (3, "approved"): (1, 0), (3, "in_transit"): (1, 0), (4, "approved"): (1, 0), (4, "placed"): (1, 0)}
    assert order_backlog_daily(frame.limit(0)).count() == 0


class Extracts:
    """Hand-made extracts; those not given are empty."""

    def __init__(self, spark, **rows):
        self.spark = spark
        for name, schema in RAW_SCHEMAS.items():
            setattr(self, name, spark.createDataFrame(rows.get(name, []), schema))


def test_extract_checks(spark, tmp_path):
    empty = {r.check_name: tuple(r)[1:] for r in raw_quality_report(Extracts(spark), f"{tmp_path}/none").collect()}
    assert empty == {name: (0, 0, None) for name, _ in CHECKS}
    raw = Extracts(spark, order_headers=[header("a", day(1)), header("a", day(1)), header("b", day(1), day(2), carrier=day(3))],
                   order_units=[unit("a", 1), unit("x", 1), unit("x", 1), unit("x", 2, "nobody", "nothing")], merchants=[("s", "1", "x", "AA")],
                   buyers=[("c-a", "p", "1", "x", "AA")], products=[("p", None, *[None] * 7), ("q", "casa", *[None] * 7)], category_names=[("casa", "home")],
                   reviews=[("r", "a", 5, None, None, day(1), day(1)), ("r", "x", 5, None, None, day(1), day(1))])
    found = {r.check_name: (r.checked, r.failed) for r in raw_quality_report(raw, f"{tmp_path}/some").collect()}
    assert found == {"unit_without_order": (3, 2), "unit_without_product": (3, 1), "unit_without_seller": (3, 1), "order_without_buyer": (2, 1),
                     "order_without_units": (2, 1), "delivered_without_date": (2, 1), "delivered_before_carrier": (2, 1),
                     "product_without_english": (2, 1), "payment_without_order": (0, 0), "review_without_order": (2, 1)}
    assert ("unit_without_order", "x", "2") in map(tuple, failing_records(raw).collect())


def test_ledger_look_up_reads_the_batch_months_only(spark, tmp_path):
    spark.createDataFrame([("o", 1, 0, "2018-01"), ("q", 1, 0, "2018-02")], LEDGER).write.partitionBy("order_month").parquet(f"{tmp_path}/ledger")
    counted = counted_before(spark.read.schema(LEDGER).parquet(f"{tmp_path}/ledger"), ["2018-02"], 1)
    assert [r.order_id for r in counted.collect()] == ["q"]
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "order_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
