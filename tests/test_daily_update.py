"""Deliveries in any order against a full rebuild, on hand-made orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from emporium.operators.lines import fact_order_items
from emporium.plans.daily_update import FACT, ORDERS, UNITS, WAITING, DailyWarehouse
from emporium.sources import versions
from emporium.sources.schemas import ORDER_HEADERS, ORDER_UNITS


def header(order, month, delivered=True, status="delivered"):
    bought = dt.datetime(2018, month, 3, 10)
    later = bought + dt.timedelta(days=4)
    return (order, f"c-{order}", status, bought, bought if delivered else None, later if delivered else None,
            later if delivered else None, bought + dt.timedelta(days=20))


def unit(order, number, product="p", price="10.00"):
    return order, number, product, "s", dt.datetime(2018, 1, 9), Decimal(price), Decimal("1.50")


def frames(spark, headers, units):
    return spark.createDataFrame(headers, ORDER_HEADERS), spark.createDataFrame(units, ORDER_UNITS)


def rows(df):
    return sorted(map(tuple, df.collect()))


DELIVERIES = [
    ([header("a", 1, False, "created")], [unit("a", 1), unit("a", 1), unit("b", 1), unit("never", 1)]),
    ([header("a", 1), header("a", 1), header("c", 2, False, "created")], [unit("b", 2, price="12.00"), unit("c", 1)]),
    ([header("b", 2)], [unit("a", 2), unit("a", 1)]),
    ([header("c", 2, False, "canceled"), header("d", 3)], [unit("b", 3, "q")]),
]


def test_equals_a_rebuild_after_each_delivery(spark, tmp_path):
    warehouse = DailyWarehouse(spark, str(tmp_path))
    newest, sold = {}, []
    for day, (headers, units) in enumerate(DELIVERIES):
        assert warehouse.apply(f"day {day}", *frames(spark, headers, units))
        newest |= {h[0]: h for h in headers}
        sold += units
        whole = frames(spark, list(newest.values()), sold)
        assert rows(warehouse.fact()) == rows(fact_order_items(whole[1], whole[0]))
        assert rows(warehouse.star()[ORDERS].fillna("")) == rows(whole[0].fillna(""))
    version = warehouse.tables.current()
    assert [r.order_id for r in warehouse.tables.read(WAITING, version).collect()] == ["never"]
    # The same delivery again, from another process, changes nothing.
    assert not DailyWarehouse(spark, str(tmp_path)).apply("day 1", *frames(spark, *DELIVERIES[1]))
    assert warehouse.tables.current() == version


def test_only_touched_months_are_written_again(spark, tmp_path):
    warehouse = DailyWarehouse(spark, str(tmp_path))
    warehouse.apply("one", *frames(spark, [header("a", 1), header("b", 2)], [unit("a", 1), unit("b", 1)]))
    first = warehouse.tables.current()
    warehouse.apply("two", *frames(spark, [], [unit("b", 2)]))
    second = warehouse.tables.current()
    assert second.folders[FACT, "2018-01"] == first.folders[FACT, "2018-01"]
    assert second.folders[FACT, "2018-02"] != first.folders[FACT, "2018-02"]
    warehouse.apply("empty", *frames(spark, [], []))
    assert warehouse.fact().count() == 2


def test_a_stop_before_publishing_changes_nothing(spark, tmp_path, monkeypatch):
    warehouse = DailyWarehouse(spark, str(tmp_path))
    warehouse.apply("one", *frames(spark, [header("a", 1)], [unit("a", 1)]))
    before = rows(warehouse.fact())
    two = frames(spark, [header("b", 1)], [unit("b", 1), unit("a", 2)])
    with monkeypatch.context() as patched:
        patched.setattr(versions.VersionedTables, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.apply("two", *two)
    assert rows(warehouse.fact()) == before
    assert DailyWarehouse(spark, str(tmp_path)).apply("two", *two)
    assert warehouse.fact().count() == 2


def test_superseded_folders_are_removed(spark, tmp_path):
    warehouse = DailyWarehouse(spark, str(tmp_path))
    for day in range(4):
        warehouse.apply(f"day {day}", *frames(spark, [header("a", 1)], [unit("a", day)]))
    assert len([p for p in (tmp_path / ORDERS).iterdir() if p.is_dir()]) == 2  # the current version and the one before
    retired = {r.folder for r in warehouse.tables.retired_folders().collect()}
    assert retired and not retired & warehouse.tables.current().paths()


def test_a_corrected_purchase_month_takes_the_units_along(spark, tmp_path):
    warehouse = DailyWarehouse(spark, str(tmp_path))
    warehouse.apply("one", *frames(spark, [header("a", 1), header("b", 1)], [unit("a", 1), unit("b", 1)]))
    warehouse.apply("two", *frames(spark, [header("a", 2)], []))
    warehouse.apply("three", *frames(spark, [], [unit("a", 2)]))
    whole = frames(spark, [header("a", 2), header("b", 1)], [unit("a", 1), unit("a", 2), unit("b", 1)])
    assert rows(warehouse.fact()) == rows(fact_order_items(whole[1], whole[0]))
    assert warehouse.star()[ORDERS].count() == 2


def test_each_table_is_shuffled_once_to_meet_the_others(spark, tmp_path, monkeypatch):
    warehouse, shuffles, write = DailyWarehouse(spark, str(tmp_path)), {}, versions.VersionedTables.write
    warehouse.apply("one", *frames(spark, [header("a", 1)], [unit("a", 1), unit("b", 1)]))

    def counted(tables, table, rows, part):
        shuffles[table] = rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        return write(tables, table, rows, part)

    monkeypatch.setattr(versions.VersionedTables, "write", counted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        warehouse.apply("two", *frames(spark, [header("b", 1)], [unit("a", 2)]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Units are also shuffled by their own key first, which removes copies.
    assert shuffles == {UNITS: 4, ORDERS: 2, FACT: 2}
