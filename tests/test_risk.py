"""The cancellation-risk model: held-out accuracy, and one score in [0, 1] per open order."""

import math

from pyspark.sql import functions as F

from tidemark.plans import customers, order_reports, risk
from tidemark.sources.feeds import ORDER_COLUMNS, read_landed


def test_held_out_auc_beats_chance(spark, medium):
    current = order_reports.orders_current_from(read_landed(spark, medium, "order_feed", ORDER_COLUMNS))
    events_c = customers.customers_clean_from(customers.customer_lines(spark, medium), keep_lineage=True, check=False)
    feats = risk.order_features(current, events_c)
    ev = order_reports.status_events(spark, medium)
    snaps, _ = risk.labelled(feats, order_reports.order_latest_status_from(ev), ev)
    assert risk.held_out_auc(snaps) > 0.6


def test_scores_open_orders(spark, medium):
    scores = risk.run_cancellation_risk_scores(spark, medium)
    latest = order_reports.order_latest_status_from(order_reports.status_events(spark, medium))
    finished = {r.order_id for r in latest.where(F.col("order_status").isin(*risk.FINISHED)).collect()}
    known = {r.order_id for r in latest.select("order_id").union(read_landed(spark, medium, "order_feed", ["order_id"]).select("order_id")).collect()}
    assert sorted(r.order_id for r in scores.collect()) == sorted(known - finished)
    row = scores.agg(F.min("cancel_probability"), F.max("cancel_probability")).first()
    assert 0.0 <= row[0] <= row[1] <= 1.0


def test_features_use_only_what_was_known_at_order_time(spark):
    orders = spark.sql("""
        SELECT * FROM VALUES (1, 7, timestamp'2026-03-01 10:00:00'), (2, 7, timestamp'2026-03-02 10:00:00'),
                             (3, 7, timestamp'2026-03-02 11:00:00'), (4, 7, timestamp'2026-03-05 10:00:00'), (5, 8, null)
        AS t(order_id, customer_id, order_timestamp)""").selectExpr("*", "'north' store_region", "'Y' notifications", "null coupon_code")
    changes = spark.sql("SELECT 7 AS customer_id, timestamp'2026-03-02 10:30:00' AS timestamp_datetime")
    got = {r.order_id: (r.known_customer, round(math.expm1(r.earlier_orders_log))) for r in risk.order_features(orders, changes).collect()}
    assert got == {1: (0, 0), 2: (0, 1), 3: (1, 1), 4: (1, 3), 5: (0, 0)}


def test_binned_auc_on_known_ranking(spark):
    df = spark.createDataFrame([(0.1, 0.0), (0.2, 0.0), (0.8, 1.0), (0.9, 1.0), (0.5, 1.0), (0.6, 0.0)],
                               "cancel_probability double, label double")
    assert abs(risk.binned_auc(df) - 8 / 9) < 1e-9


def test_fitting_reads_stored_rows(spark, small, monkeypatch):
    trained, fit = [], risk.fit
    monkeypatch.setattr(risk, "fit", lambda train: trained.append(train) or fit(train))
    risk.run_cancellation_risk_scores(spark, small)
    assert "Exchange" not in trained[0]._jdf.queryExecution().executedPlan().toString()
