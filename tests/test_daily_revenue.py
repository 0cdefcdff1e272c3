"""What a batch of units adds to the daily figures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from emporium.streaming.daily_revenue import LEDGER, day_additions, with_counted


def test_units_and_orders_counted_before_add_nothing(spark):
    one, two = dt.date(2018, 1, 1), dt.date(2018, 1, 2)
    fresh = spark.createDataFrame(
        [("a", 1, Decimal("5.00"), one), ("a", 2, Decimal("7.00"), one), ("b", 1, Decimal("2.00"), one), ("c", 1, Decimal("3.00"), two)],
        "order_id string, order_item_id int, revenue decimal(13,2), order_date date")
    counted = spark.createDataFrame([("a", 1, 0, "2018-01"), ("c", 1, 0, "2018-01"), ("d", 1, 0, "2018-01")], LEDGER)
    added = day_additions(with_counted(fresh, counted))
    assert sorted(map(tuple, added.collect())) == [(one, 1, 2, Decimal("9.00"))]
    # One shuffle brings the units of each order together, one more sums the days.
    assert added._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 2
