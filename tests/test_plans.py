"""Physical plans: no Python UDFs or cartesian products, one shuffle for the line grain, pushdown."""

from __future__ import annotations

import importlib
import pkgutil
import re

import pytest

from emporium import plans
from emporium.operators import lines as L
from emporium.sources.tables import RawTables

# Runners that write output or fit models run eagerly; their plans are covered by the others.
_EAGER = {"refresh_warehouse_job", "kpi_answers_job", "predict_review_score_job", "predict_delivery_delay_job"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _runners():
    found = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"emporium.plans.{info.name}")
        for name in dir(module):
            if name.endswith("_job") and name not in _EAGER and not name.startswith("_"):
                fn = getattr(module, name)
                if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                    found.append((f"{info.name}.{name}", fn))
    return sorted(found)


@pytest.mark.parametrize("label,fn", _runners(), ids=lambda v: v if isinstance(v, str) else "")
def test_no_python_udf_or_cartesian(spark, sf0001, label, fn):
    plan = _plan(fn(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{label} plans {bad}"


def test_order_lines_pre_aggregate_before_every_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = RawTables(spark, sf0001)
        plan = _plan(L.order_lines(raw.order_units, raw.order_headers))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    units_exchanges = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning" in ln
                       and any("order_item_id" in later for later in lines[i + 1:i + 4])]
    assert "REPARTITION_BY_COL" not in plan
    # Each exchange over units sits on a partial aggregate that collapses copies map-side.
    for i in units_exchanges:
        assert "Aggregate" in lines[i + 1] or "Aggregate" in lines[i + 2], plan
    joins = [ln for ln in lines if "SortMergeJoin" in ln]
    assert joins and "order_id" in joins[0]


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    raw = RawTables(spark, sf0001)
    sales = L.sales_lines_of(raw.order_units, raw.order_headers).select("order_id", "revenue")
    plan = _plan(sales)
    assert re.search(r"PushedFilters: \[[^\]]*Not\(In\(order_status", plan), plan
    units_scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "order_item_id" in ln]
    assert units_scan and "shipping_limit_date" not in units_scan[0]


def test_lost_revenue_reads_lost_orders_only(spark, sf0001):
    from emporium.plans.delivery import lost_revenue_job

    plan = _plan(lost_revenue_job(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(order_status, \[canceled,\s*unavailable", plan), plan


def test_first_orders_limit_each_person_before_the_shuffle(spark, sf0001):
    from emporium.plans.customers import first_two_orders

    raw = RawTables(spark, sf0001)
    rollup = L.order_rollup(raw.order_units, raw.order_headers, raw.buyers, keep_purchase_timestamp=True)
    plan = _plan(first_two_orders(rollup))
    # A partial limit below the exchange keeps a prolific person to two rows per map task.
    assert plan.count("WindowGroupLimit") >= 2, plan
