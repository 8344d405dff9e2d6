"""Cases with odd rows: zero values, white space, corrected quotes, short series, model optima."""

import datetime as dt

import numpy as np
import pytest

from panelspark.functions.scalars import country_code, parse_day_month_year
from panelspark.operators import additive
from panelspark.plans import jobs


def test_white_space_and_line_ends(spark):
    rows = [("\t ab \n", "01/02/2020"), ("cd", "01/02/2020\n")]
    found = spark.createDataFrame(rows, "c string, d string").select(country_code("c"), parse_day_month_year("d")).collect()
    assert [tuple(r) for r in found] == [("AB", dt.date(2020, 2, 1)), ("CD", None)]


def test_corrected_quote_leaves_the_quarantine(spark, tmp_path):
    # Quotes made up for the test.
    schema = ("quote_id long, country string, instrument string, source string, quote_date string, value double, "
              "received_at timestamp_ntz")
    for day, text in ((1, "n/a"), (2, "03/01/2020")):
        root = str(tmp_path / f"in{day}")
        rows = [(7, "AAA", "XS1", "desk", text, 5.0, dt.datetime(2020, 1, day))]
        rows += [(8, "AAA", "XS1", "desk", "03/01/2020", 6.0, dt.datetime(2020, 1, 1))] * (day == 1)
        spark.createDataFrame(rows, schema).write.parquet(root + "/spread_quotes.parquet")
        clean = jobs.ingest_quotes(spark, root, str(tmp_path / "store"))
        assert sorted(r.quote_id for r in clean.collect()) == ([8] if day == 1 else [7, 8])
    report = spark.read.parquet(str(tmp_path / "store/quotes/report")).first()
    assert (report.n_deduplicated, report.n_quarantined, report.n_written) == (2, 0, 2)


def test_additive_coefficients_are_at_the_optimum():
    rng = np.random.default_rng(1)
    t = np.linspace(0, 1, 150)
    x = np.column_stack([np.ones(150), t, *(np.maximum(t - s, 0) for s in np.linspace(0.03, 0.8, 25))])
    y = np.cumsum(rng.normal(0, 0.05, 150)) + 1
    l1 = np.arange(27) > 1
    gram, weight = x.T @ x + np.diag(np.where(l1, 0, 1e-4)), 0.05
    beta, exact = additive.lasso_mode(gram, x.T @ y, l1, weight, np.zeros(27))
    slope = x.T @ y - gram @ beta
    used = l1 & (beta != 0)
    assert exact and np.allclose(slope[~l1], 0, atol=1e-7)
    assert np.allclose(slope[used], weight * np.sign(beta[used]), atol=1e-6) and (np.abs(slope[l1]) <= weight + 1e-6).all()


def test_every_additive_fit_converges():
    rng = np.random.default_rng(3)
    for n in (2, 3, 30, 190):
        days = np.arange(n) * 30.4 + 14_000
        fit = additive.fit(days, 300 + np.cumsum(rng.normal(0, 20, n)) + 15 * np.sin(days / 58.1))
        assert fit["converged"]
