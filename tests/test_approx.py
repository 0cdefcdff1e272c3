"""Approximate queries stay within their stated error against exact computation."""

from __future__ import annotations

import bisect

from emporium.plans import customers


def test_distinct_buyers_within_five_percent(spark, sf001):
    approx = {(r.year, r.month): r.approx_customers for r in customers.distinct_buyers_monthly_approx_job(spark, sf001).collect()}
    exact = {(r.year, r.month): r.customers for r in customers.new_vs_repeat_customers_job(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, (month, approx[month], n)


def test_rfm_cuts_have_at_most_one_percent_rank_error(spark, sf001):
    rollup = customers._rollup(spark, sf001)
    measures = customers.rfm_measures(rollup).collect()
    cuts = customers.rfm_cuts_approx(rollup).collect()
    assert len(cuts) == 12
    n = len(measures)
    for row in cuts:
        values = sorted(float(getattr(m, row.measure)) for m in measures)
        lo = bisect.bisect_left(values, row.cut) + 1
        hi = bisect.bisect_right(values, row.cut)
        # Some position k holding the cut value is within 1% of the quantile.
        assert hi >= lo and any(abs(k / n - row.quantile) <= 0.01 for k in (lo, hi, min(max(round(row.quantile * n), lo), hi)))
