"""Operators on small hand-built inputs, including odd rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.functions.dates import dim_date
from emporium.functions.text import format_currency, normalize_city
from emporium.operators import lines as L
from emporium.operators.quantiles import count_below, exact_cuts
from emporium.operators.ranking import best_per_group, rank_distributed, top_k
from emporium.sources.schemas import BUYERS, ORDER_HEADERS, ORDER_UNITS

D = Decimal
T0 = dt.datetime(2017, 3, 1, 10, 0, 0)


def header(oid, status="delivered", purchase=T0, delivered=dt.datetime(2017, 3, 9, 12, 0), estimate=dt.datetime(2017, 3, 8)):
    return (oid, f"c-{oid}", status, purchase, purchase, purchase, delivered, estimate)


def unit(oid, item, product, seller, price, freight="1.00"):
    return (oid, item, product, seller, T0, D(price), D(freight))


@pytest.fixture()
def tiny(spark):
    headers = spark.createDataFrame([
        header("o1"),
        header("o1"),  # repeated header row: a copy
        header("o2", status="canceled", delivered=None),
        header("o3", delivered=None),  # undelivered: kept by order lines, dropped by the fact
        header("o4", purchase=dt.datetime(2019, 1, 5), delivered=dt.datetime(2019, 1, 9), estimate=dt.datetime(2019, 1, 20)),
    ], ORDER_HEADERS)
    units = spark.createDataFrame([
        unit("o1", 1, "p1", "s1", "10.00"),
        unit("o1", 2, "p1", "s1", "20.00"),  # same triple at another price
        unit("o1", 3, "p2", "s1", "5.00", "0.00"),
        unit("o1", 3, "p2", "s1", "5.00", "0.00"),  # repeated unit row: a copy
        unit("o2", 1, "p1", "s2", "7.00"),
        unit("o3", 1, "p3", "s2", "3.00"),
        unit("o4", 1, "p1", "s1", "9.00"),
        unit("ox", 1, "p1", "s1", "99.00"),  # order absent from the headers
    ], ORDER_UNITS)
    buyers = spark.createDataFrame([
        ("c-o1", "person-a", "01234", "  Vila  Serena ", "AA"),
        ("c-o1", "person-a", "01234", "  Vila  Serena ", "AA"),
        ("c-o3", "person-a", "01234", "vila serena", "AA"),
        ("c-o4", "person-b", "99999", "Outra", "BB"),
    ], BUYERS)
    return headers, units, buyers


def test_order_lines_count_each_unit_once(tiny):
    headers, units, _ = tiny
    rows = {(r.order_id, r.product_id, str(r.price)): r for r in L.order_lines(units, headers).collect()}
    assert set(rows) == {("o1", "p1", "10.00"), ("o1", "p1", "20.00"), ("o1", "p2", "5.00"),
                         ("o2", "p1", "7.00"), ("o3", "p3", "3.00"), ("o4", "p1", "9.00")}
    assert rows[("o1", "p2", "5.00")].quantity == 1
    assert rows[("o1", "p1", "10.00")].revenue == D("11.00")
    assert rows[("o3", "p3", "3.00")].delivery_days is None
    assert rows[("o1", "p1", "10.00")].delivery_delay == 1
    assert sum(r.quantity for r in rows.values()) == 6


def test_fact_repeats_triple_count_and_keeps_calendar(tiny):
    headers, units, _ = tiny
    fact = L.fact_order_items(units, headers).collect()
    got = {(r.order_id, r.product_id, str(r.price)): (r["count"], r.revenue) for r in fact}
    # A triple sold at two prices gives two rows, each with the triple's full count.
    assert got == {("o1", "p1", "10.00"): (2, D("22.00")), ("o1", "p1", "20.00"): (2, D("42.00")),
                   ("o1", "p2", "5.00"): (1, D("5.00"))}
    keys = [r.order_item_key for r in fact]
    assert len(set(keys)) == len(keys)
    again = {r.order_item_key for r in L.fact_order_items(units, headers).collect()}
    assert again == set(keys)
    r = fact[0]
    assert r.order_date_key == 20170301 and r.delivery_date_key == 20170309


def test_order_rollup_grain_and_city(tiny):
    headers, units, buyers = tiny
    rows = {r.order_id: r for r in L.order_rollup(units, headers, buyers).collect()}
    assert set(rows) == {"o1", "o3", "o4"}
    o1 = rows["o1"]
    assert (o1.units, o1.items_value, o1.freight, o1.revenue) == (3, D("35.00"), D("2.00"), D("37.00"))
    assert o1.customer_city == "vila serena" and o1.late is True and o1.promised_days == 7
    assert rows["o3"].late is None


def test_rank_distributed_matches_brute_force(spark):
    rnd = random.Random(7)
    values = [rnd.choice([None, 1.0, 2.0, 2.0, 3.5]) if i % 5 == 0 else float(rnd.randint(0, 40)) for i in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r.id: r.rk for r in rank_distributed(df, "v", "rk", buckets=7).collect()}
    for i, v in enumerate(values):
        expect = None if v is None else 1 + sum(1 for w in values if w is not None and w > v)
        assert got[i] == expect
    asc = {r.id: r.rk for r in rank_distributed(df, "v", "rk", descending=False, buckets=5).collect()}
    for i, v in enumerate(values):
        expect = None if v is None else 1 + sum(1 for w in values if w is not None and w < v)
        assert asc[i] == expect


def test_best_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("A", "s1", 5), ("A", "s2", 5), ("A", "s3", 1), ("B", "s4", 2)], "g string, s string, v int")
    got = sorted((r.g, r.s) for r in best_per_group(df, ["g"], "v").collect())
    assert got == [("A", "s1"), ("A", "s2"), ("B", "s4")]


def test_top_k_positions_and_tie_break(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "k string, v int")
    got = [(r.position, r.k) for r in top_k(df, [F.col("v").desc(), F.col("k").asc()], 2).orderBy("position").collect()]
    assert got == [(1, "a"), (2, "b")]


def test_exact_cuts_interpolate_and_score(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 1, 1, 2, 2, 3, 10]], "x double")
    cuts = exact_cuts(df, ["x"], (0.2, 0.4, 0.6, 0.8))["x"]
    assert cuts == pytest.approx([1.0, 1.4, 2.0, 2.8])
    scores = sorted(r.s for r in df.select((1 + count_below(F.col("x"), cuts)).alias("s")).collect())
    assert scores == [1, 1, 1, 3, 3, 5, 5]


def test_text_helpers(spark):
    df = spark.createDataFrame([("  Vila \t Serena  ", D("1234.5")), ("x", D("-5"))], "c string, m decimal(12,2)")
    rows = df.select(normalize_city(F.col("c")).alias("c"), format_currency(F.col("m")).alias("f")).collect()
    assert [r.c for r in rows] == ["vila serena", "x"]
    assert [r.f for r in rows] == ["$1,234.50", "$-5.00"]


def test_dim_date_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 1096
    first = cal.where(F.col("date") == F.lit(dt.date(2016, 1, 1))).first()
    assert (first.date_key, first.day_name, first.week_number, first.year, first.day_of_week) == (20160101, "Friday", 53, 2016, 6)
    assert first.weekend_flag is False and first.is_weekday is True and first.is_holiday is False
    assert dim_date(spark, "2018-01-02", "2018-01-01").count() == 0


def test_exact_cuts_narrow_recursively_and_match_numpy(spark):
    np = pytest.importorskip("numpy")
    rnd = random.Random(11)
    hot = [1.0] * 1500  # one value holding a third of the rows
    vals = hot + [rnd.random() * 100 for _ in range(1500)] + [rnd.gauss(0, 1) for _ in range(1500)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = [0.0, 0.2, 0.25, 0.4, 0.5, 0.75, 0.8, 1.0]
    got = exact_cuts(df, ["x"], probs, limit=31)["x"]
    assert got == pytest.approx(list(np.quantile(vals, probs)), abs=1e-12)


def test_basket_pairs_spread_large_baskets_without_losing_pairs(spark):
    from itertools import combinations

    from emporium.plans.products import basket_pairs

    # One basket far larger than the chunk, a small one, and a single-product basket.
    rows = [("big", f"p{i:03d}") for i in range(40)] + [("small", "p001"), ("small", "p002"), ("one", "p005")]
    baskets = spark.createDataFrame(rows, "order_id string, product_id string")
    got = sorted((r.order_id, r.a, r.b) for r in basket_pairs(baskets, chunk=7).collect())
    want = sorted([("big", a, b) for a, b in combinations(sorted(p for o, p in rows if o == "big"), 2)]
                  + [("small", "p001", "p002")])
    assert got == want


def test_weekly_forecast_per_series_matches_least_squares(spark):
    np = pytest.importorskip("numpy")
    from emporium.plans.revenue import weekly_revenue_forecast

    rnd = random.Random(5)
    start = dt.date(2018, 1, 1)  # a Monday
    rows = []
    for day in range(7 * 14):
        for region in ("north", "south"):
            if rnd.random() < 0.6:
                rows.append((region, start + dt.timedelta(days=day), D(f"{rnd.randint(1, 500)}.{rnd.randint(0, 99):02d}")))
    rows.append(("north", start, D("1.00")))  # the first day opens week 0
    rows.append(("north", start + dt.timedelta(days=7 * 14 - 1), D("1.00")))  # the last day closes week 13
    sales = spark.createDataFrame(rows, "region string, order_date date, revenue decimal(18,2)")
    got = weekly_revenue_forecast(sales, horizon=3, holdout=4, by=("region",)).collect()
    for region in ("north", "south"):
        weekly = [sum(float(r[2]) for r in rows if r[0] == region and (r[1] - start).days // 7 == w) for w in range(14)]
        b, a = np.polyfit(np.arange(10), weekly[:10], 1)
        mine = sorted((r.t, r.kind, r.forecast) for r in got if r.region == region)
        assert [m[0] for m in mine] == list(range(10, 17))
        assert [m[1] for m in mine] == ["holdout"] * 4 + ["future"] * 3
        assert [m[2] for m in mine] == pytest.approx([a + b * t for t in range(10, 17)])
