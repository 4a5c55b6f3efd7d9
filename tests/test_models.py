"""Segments and forecasts, checked against brute-force computations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np

from tests.rows import spark_rows
from tillroll.operators.forecast import daily_demand_forecast
from tillroll.operators.segments import customer_segments
from tillroll.plans import analytics, sales


def test_segments_are_nearest_centres_and_reproducible(spark, sf0001):
    first = analytics.customer_segments_kmeans(spark, sf0001)
    rows = spark_rows(first)
    again = dict((r[0], r[4]) for r in spark_rows(analytics.customer_segments_kmeans(spark, sf0001)))
    assert {r[0]: r[4] for r in rows} == again
    feats = np.array([[r[1], np.log1p(r[2]), np.log1p(max(r[3], 0.0))] for r in rows])
    z = (feats - feats.mean(axis=0)) / feats.std(axis=0, ddof=1)
    labels = np.array([r[4] for r in rows])
    centres = np.array([z[labels == k].mean(axis=0) for k in sorted(set(labels))])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (np.array(sorted(set(labels)))[nearest] == labels).mean() > 0.99


def test_no_customers_make_no_segments(spark, sf0001):
    none = customer_segments(sales.silver(spark, sf0001).where("false"))
    assert none.columns == ["customer_id", "recency_days", "frequency", "monetary", "segment"] and none.isEmpty()


def test_forecast_equals_brute_force_weekday_means(spark, sf0001):
    silver = sales.silver(spark, sf0001)
    as_of = dt.date(2024, 11, 30)
    got = {(r[0], r[1], r[2]): r[3] for r in spark_rows(daily_demand_forecast(silver, as_of=as_of))}
    history = defaultdict(float)
    for product, branch, day, units in spark_rows(silver.select("product", "branch", "purchase_date", "units")):
        if as_of - dt.timedelta(days=55) <= day <= as_of:
            history[(product, branch, day.isoweekday())] += units
    days = [as_of + dt.timedelta(days=k) for k in range(1, 15)]
    expected = {(product, branch, day): history.get((product, branch, day.isoweekday()), 0) / 8
                for product, branch in {key[:2] for key in history} for day in days}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in expected)


def test_forecast_beats_zero_on_held_out_days(spark, sf001):
    """The forecast estimates mean demand, so it is scored by squared error,
    which a mean minimises (absolute error favours the median, 0 for sparse days)."""
    silver = sales.silver(spark, sf001)
    as_of = dt.date(2024, 11, 16)
    fc = {(r[0], r[1], r[2]): r[3] for r in spark_rows(daily_demand_forecast(silver, as_of=as_of))}
    actual = defaultdict(float)
    for product, branch, day, units in spark_rows(silver.select("product", "branch", "purchase_date", "units")):
        if as_of < day <= as_of + dt.timedelta(days=14):
            actual[(product, branch, day)] += units
    keys = set(fc) | set(actual)
    model_error = sum((fc.get(k, 0.0) - actual.get(k, 0.0)) ** 2 for k in keys)
    zero_error = sum(v ** 2 for v in actual.values())
    assert model_error < zero_error
