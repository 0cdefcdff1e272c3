"""Both models beat their constant baselines on later, held-out orders."""

from __future__ import annotations

from emporium.operators import lines as L
from emporium.plans import models
from emporium.sources.tables import RawTables


def test_review_score_beats_most_common_label(spark, sf001):
    raw = RawTables(spark, sf001)
    rollup = L.order_rollup(raw.order_units, raw.order_headers, raw.buyers)
    report: dict = {}
    predicted = models.predict_review_score(rollup, raw.reviews, report=report)
    assert predicted.columns == ["order_id", "predicted_score", "actual_score"]
    assert predicted.where("predicted_score < 1 or predicted_score > 5").count() == 0
    assert report["model_accuracy"] > report["baseline_accuracy"]


def test_delivery_delay_beats_training_mean(spark, sf001):
    raw = RawTables(spark, sf001)
    rollup = L.order_rollup(raw.order_units, raw.order_headers, raw.buyers)
    sales = L.sales_lines_of(raw.order_units, raw.order_headers)
    report: dict = {}
    predicted = models.predict_delivery_delay(rollup, sales, raw.merchants, report=report)
    assert predicted.columns == ["order_id", "predicted_delay", "actual_delay"]
    assert report["model_rmse"] < report["baseline_rmse"]


def test_features_do_not_include_delivery_or_reviews(spark, sf0001):
    raw = RawTables(spark, sf0001)
    rollup = L.order_rollup(raw.order_units, raw.order_headers, raw.buyers)
    data = models.delivery_delay_data(rollup, L.sales_lines_of(raw.order_units, raw.order_headers), raw.merchants)
    features = set(data.columns) - {"order_id", "order_date", "label"}
    assert features == {"promised_days", "customer_state", "seller_state", "purchase_month", "freight", "units"}
