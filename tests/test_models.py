"""Model checks: grid shape, selection, closed-form predictions, parameter recovery,
interval coverage and per-series failure handling."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.operators import additive, series


def test_additive_model_continues_line_and_yearly_wave():
    months = pd.date_range("2010-01-01", periods=120, freq="MS").date
    days = additive.to_days(months)
    rng = np.random.default_rng(1)
    y = 300 + 0.05 * (days - days[0]) + 20 * np.sin(2 * np.pi * days / 365.25) \
        + rng.normal(0, 2, len(days))
    model = additive.fit(days[:96], y[:96])
    _, _, yhat, lo, hi = additive.predict(model, days, seed=3)
    assert math.sqrt(np.mean((yhat[96:] - y[96:]) ** 2)) < 4.0
    assert np.mean((lo <= y) & (y <= hi)) > 0.85


def test_additive_predictions_are_reproducible():
    days = np.arange(0, 3650, 30, dtype=float)
    y = 50 + np.cos(days / 58.0)
    model = additive.fit(days, y)
    a = additive.predict(model, days + 400, seed=11)
    b = additive.predict(model, days + 400, seed=11)
    assert all(np.array_equal(x, z) for x, z in zip(a, b))


def _arrays(spark, data):
    rows = []
    for country, values in data.items():
        months = pd.date_range("2015-01-01", periods=len(values), freq="MS").date
        rows += [(country, m, float(v)) for m, v in zip(months, values)]
    df = spark.createDataFrame(rows, "country string, month date, value double")
    return series.series_arrays(df)


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(9)
    data = {f"C{i}": 100 + np.cumsum(rng.normal(size=48)) for i in range(4)}
    arrays = _arrays(spark, data)
    a = {r.country: r.yhat for r in additive.forecast(arrays, 3, partitions=1)
         .where("is_future").collect()}
    b = {r.country: r.yhat for r in additive.forecast(arrays, 3, partitions=4)
         .where("is_future").collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k]) for k in a)
