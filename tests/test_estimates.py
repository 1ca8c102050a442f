"""Estimates against exact answers, within their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.oracle import duck, duck_rows, spark_rows
from weekpulse import catalog
from weekpulse.operators.estimates import approx_weekly_active_users
from weekpulse.operators.model import registration_features, train_and_score
from weekpulse.plans import estimates as E
from weekpulse.plans import retention


def test_weekly_active_users_within_two_percent(spark, small):
    got = dict(spark_rows(E.approx_weekly_active_users(spark, small)))
    want = dict(duck_rows(duck(small), E.WEEKLY_ACTIVE_USERS_EXACT_SQL))
    assert got.keys() == want.keys()
    for week, exact in want.items():
        if exact < 100:
            assert got[week] == exact
        assert abs(got[week] - exact) <= 0.02 * exact


def test_quantiles_within_one_percent(spark, small):
    got = {r[0]: r[1:] for r in spark_rows(E.approx_time_to_first_load_quantiles(spark, small))}
    want = {r[0]: r[1:] for r in duck_rows(duck(small), E.TIME_TO_FIRST_LOAD_QUANTILES_EXACT_SQL)}
    assert got.keys() == want.keys()
    for month, (users, *exact) in want.items():
        assert got[month][0] == users
        for est, ex in zip(got[month][1:], exact):
            assert abs(est - ex) <= 0.01 * abs(ex) + 1e-9


def test_heavy_loaders_bounds(spark, small):
    got = dict(spark_rows(E.approx_heavy_loaders(spark, small)))
    rows = duck_rows(duck(small), E.LOADS_PER_ID_EXACT_SQL)
    total = rows[0][2]
    exact = {r[0]: r[1] for r in rows}
    for uid, n in exact.items():
        if n > 0.001 * total:
            assert uid in got
        if n < 0.0005 * total:
            assert uid not in got
    for uid, est in got.items():
        assert abs(est - exact[uid]) <= 0.0005 * total


def test_sampled_rate_follows_users(spark, small):
    row = E.sampled_next_week_rate(spark, small).first()
    full = retention.next_week_rate(spark, small).first()
    assert 0 < row.sampled_users < full.registered_users
    # a tenth of the users, within five standard deviations
    p, n = 0.1, full.registered_users
    assert abs(row.sampled_users - p * n) <= 5 * math.sqrt(n * p * (1 - p))
    assert row.estimate_pct == 100.0 * row.sampled_next_week_users / row.sampled_users


def test_classifier_scores_later_cohorts(spark, small):
    features = registration_features(catalog.registrations(spark, small), catalog.app_loads(spark, small))
    scores, auc = train_and_score(features)
    rows = scores.collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    cutoff = min(r.registered_week for r in rows)
    assert features.filter(features.registered_week < cutoff).count() > len(rows)
    assert auc is None or 0.0 <= auc <= 1.0


def test_classifier_no_worse_than_base_rate_on_held_out(spark, small):
    features = registration_features(catalog.registrations(spark, small), catalog.app_loads(spark, small))
    scores, _ = train_and_score(features)
    rows = scores.select("app_loaded_status", "probability").collect()
    cutoff = scores.agg({"registered_week": "min"}).first()[0]
    train = features.filter(features.registered_week < cutoff)
    base = train.agg({"label": "avg"}).first()[0]
    brier = sum((r.probability - r.app_loaded_status) ** 2 for r in rows) / len(rows)
    baseline = sum((base - r.app_loaded_status) ** 2 for r in rows) / len(rows)
    assert brier <= baseline + 0.01


def test_weekly_users_above_the_size_of_a_sketch(spark):
    rows = spark.range(60_000).select((F.col("id") % 20_000).alias("initiator_id"), F.timestamp_seconds(F.lit(1_900_000_000)).alias("time"))
    estimate = approx_weekly_active_users(rows, bits=12).first().active_users_estimate
    assert abs(estimate / 20_000 - 1) < 0.08 and estimate != 20_000
    assert approx_weekly_active_users(rows).first().active_users_estimate == 20_000
