"""Model comparison, SARIMA diagnostics, moved quotes in the stream, and raw files from end to end."""

import datetime as dt
import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from panelspark.operators.series import series_arrays
from panelspark.plans import indicators, jobs, spreads
from panelspark.streaming import monthly
from panelspark.streaming import quotes as stream


def _series(spark, data):
    rows = [(country, month.date(), float(value)) for country, values in data.items()
            for month, value in zip(pd.date_range("2012-01-01", periods=len(values), freq="MS"), values)]
    return spark.createDataFrame(rows, "country string, month date, value double")


def test_country_that_loses_its_last_quote_loses_its_months(spark, tmp_path):
    # Quotes made up for the test.
    inbox, table, progress = (str(tmp_path / name) for name in ("inbox", "table", "progress"))
    for day, country in ((1, "AAA"), (2, "BBB")):
        rows = [(7, country, "XS1", "desk", "03/01/2020", 5.0, dt.datetime(2020, 1, day))]
        spark.createDataFrame(rows, stream.QUOTE_SCHEMA).write.mode("append").parquet(inbox)
        monthly.start_monthly_stream(spark, inbox, table, progress, available_now=True).awaitTermination(120)
        assert [(r.country, r.mean_value) for r in monthly.monthly_table(spark, table).collect()] == [(country, 5.0)]


def test_raw_files_reach_the_panel_and_the_monthly_means(spark, tmp_path):
    # Files made up for the test.
    root = str(tmp_path / "tables")
    for name, text in {"catalog.tsv": "category\tindicator_id\tweight\thigher_is_better\nE\tAB.CD\t1.0\ttrue\n",
                       "aliases.tsv": "country_code\tcountry_name\nAAA\tAlphaland\nBBB\tBetaland\n",
                       "ignored.tsv": "name\nNorthern region\n",
                       "spreads.csv": "country,date,value\nAAA,03/01/2020,10\nAAA,04/01/2020,20\n"}.items():
        (tmp_path / name).write_text(text)
    pull = tmp_path / "pages" / "first"
    pull.mkdir(parents=True)
    for page, (country, year) in enumerate([("Alphaland", "2019"), ("Betaland", "2020")]):
        record = {"indicator": {"id": "AB.CD", "value": "x"}, "country": {"id": "", "value": country}, "date": year,
                  "value": 1.5}
        (pull / f"{page}.json").write_text(json.dumps([{"page": page}, [record]]))
    os.utime(pull / "0.json", (1_600_000_000, 1_600_000_000))
    jobs.import_files(spark, root, catalog=str(tmp_path / "catalog.tsv"), aliases=str(tmp_path / "aliases.tsv"),
                      ignored=str(tmp_path / "ignored.tsv"), pages=str(tmp_path / "pages"),
                      spreads=str(tmp_path / "spreads.csv"))
    panel = jobs.load_indicator_pulls(spark, root, str(tmp_path / "store"))
    assert panel.count() == 2  # both pages of the pull
    assert indicators.latest_indicator_values(spark, root).count() == 2
    month = spreads.monthly_spread_means(spark, root).first()
    assert (month.country, month.month, month.mean_value) == ("AAA", dt.date(2020, 1, 1), 15.0)


def _quotes(spark, folder, values):
    """A table of quotes with one quote a month, made up for the test."""
    rows = [(1000 * i + at, country, "XS0000000000", "index", month.strftime("%d/%m/%Y"), None if value is None else float(value),
             dt.datetime(2024, 1, 1)) for i, (country, series) in enumerate(values.items())
            for at, (month, value) in enumerate(zip(pd.date_range("2012-01-15", periods=len(series), freq="30D"), series))]
    spark.createDataFrame(rows, "quote_id long, country string, instrument string, source string, quote_date string, "
                                "value double, received_at timestamp").write.parquet(f"{folder}/spread_quotes.parquet")
    return str(folder)
