"""Known-answer cases for dates, resampling, diagnostics and backtest windows."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

import builders as b
from panelspark.operators import diagnostics, series
from panelspark.plans import spreads


def _series_df(spark, values, start="2020-01-01", country="AAA"):
    months = pd.date_range(start, periods=len(values), freq="MS").date
    pdf = pd.DataFrame({"country": country, "month": months,
                        "value": np.asarray(values, dtype=float)})
    return spark.createDataFrame(pdf, "country string, month date, value double")


@pytest.fixture(scope="module")
def date_root():
    rows = [(1, "AAA", "XS0000000001", "index", "05/01/2020", 10.0, "2020-01-05 20:00:00"),
            (2, "AAA", "XS0000000001", "desk", "20/01/2020", 20.0, "2020-01-20 20:00:00"),
            (3, " aaa", "XS0000000001", "desk", "1/3/2020", 40.0, "2020-03-01 20:00:00"),
            (4, "AAA", "XS0000000001", "index", "31/02/2020", 50.0, "2020-03-01 20:00:00"),
            (5, "AAA", "XS0000000001", "index", "2020-03-04", 50.0, "2020-03-04 20:00:00"),
            # made up for the test: a correction of quote 2, received later
            (2, "AAA", "XS0000000001", "desk", "20/01/2020", 22.0, "2020-02-20 20:00:00"),
            (1, "AAA", "XS0000000001", "index", "05/01/2020", 10.0, "2020-01-05 20:00:00")]
    return b.write_tables(b.new_folder(), spread_quotes=b.quotes(rows))


def test_resample_to_month_starts_with_empty_months(spark, date_root):
    got = {r.month: r.mean_value for r in spreads.monthly_spread_means(spark, date_root).collect()}
    assert got == {dt.date(2020, 1, 1): 16.0, dt.date(2020, 2, 1): None, dt.date(2020, 3, 1): 40.0}


def test_invalid_dates_go_to_quarantine(spark, date_root):
    bad = sorted(r.quote_date for r in spreads.spread_quote_quarantine(spark, date_root).collect())
    assert bad == ["2020-03-04", "31/02/2020"]


def test_corrections_keep_first_and_final(spark, date_root):
    rows = spreads.spread_quote_corrections(spark, date_root).collect()
    assert [(r.quote_id, r.n_versions, r.first_value, r.final_value) for r in rows] == [
        (2, 2, 20.0, 22.0)]


def test_future_months(spark, date_root):
    fut = sorted(r.month for r in spreads.forecast_future_months(spark, date_root).collect()
                 if r.is_future)
    assert len(fut) == 36 and fut[0] == dt.date(2020, 4, 1) and fut[-1] == dt.date(2023, 3, 1)


def test_decomposition_recovers_trend_and_season(spark):
    s = [-6, -5, -4, -3, -2, -1, 1, 2, 3, 4, 5, 6]
    values = [100 + 2 * t + s[t % 12] for t in range(36)]
    rows = diagnostics.decompose(_series_df(spark, values)).orderBy("month").collect()
    for t, r in enumerate(rows):
        if 6 <= t <= 29:
            assert math.isclose(r.trend, 100 + 2 * t, abs_tol=1e-9)
            assert abs(r.residual) < 1e-9
        else:
            assert r.trend is None
        assert math.isclose(r.seasonal, s[t % 12], abs_tol=1e-9)
        if r.trend is not None:
            assert math.isclose(r.trend + r.seasonal + r.residual, r.value, abs_tol=1e-9)


DIGITS = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9, 3, 2, 3, 8, 4, 6, 2, 6, 4]


def test_acf_and_pacf_values(spark):
    df = _series_df(spark, DIGITS)
    acf = {r.lag: r.acf for r in diagnostics.acf(df).collect()}
    pacf = {r.lag: r.pacf for r in diagnostics.pacf(df).collect()}
    for k, v in zip((1, 2, 3), (0.103628, 0.074164, -0.073944)):
        assert math.isclose(acf[k], v, abs_tol=1e-6)
    for k, v in zip((1, 2, 3), (0.103628, 0.064114, -0.089100)):
        assert math.isclose(pacf[k], v, abs_tol=1e-6)
    assert acf[0] == 1.0 and pacf[0] == 1.0


def test_adf_fixed_lags():
    y = np.asarray(DIGITS, dtype=float)
    stat0, _, _, n0 = diagnostics.adf_test_values(y, fixed_lag=0)
    stat1, _, _, n1 = diagnostics.adf_test_values(y, fixed_lag=1)
    assert (n0, n1) == (23, 22)
    assert math.isclose(stat0, -4.167965, abs_tol=1e-5)
    assert math.isclose(stat1, -3.049880, abs_tol=1e-5)


def test_adf_p_value_bounds():
    assert diagnostics.adf_p_value(-20.0) == 0.0 and diagnostics.adf_p_value(3.0) == 1.0
    assert 0 < diagnostics.adf_p_value(-2.9) < 0.05


def test_fill_forward_never_crosses_countries(spark):
    pdf = pd.DataFrame({"country": ["A", "A", "B", "B"],
                        "month": [dt.date(2020, 1, 1), dt.date(2020, 2, 1)] * 2,
                        "mean_value": [1.0, None, None, 2.0], "n_values": [1, 0, 0, 1]})
    df = spark.createDataFrame(pdf, "country string, month date, mean_value double, "
                                    "n_values long")
    got = {(r.country, r.month.month): (r.filled_value, r.was_filled)
           for r in series.fill_forward(df).collect()}
    assert got == {("A", 1): (1.0, False), ("A", 2): (1.0, True), ("B", 1): (None, False),
                   ("B", 2): (2.0, False)}
