"""Approximate queries against exact answers, streaming restarts, and file round trips."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import builders as b
from conftest import sf_dir
from panelspark.plans import spreads
from panelspark.sources import files, tables
from panelspark.streaming import monthly as monthly_stream
from panelspark.streaming import quotes as stream


def test_quantiles_are_within_one_percent_of_rank(spark):
    root = sf_dir("sf0.01")
    approx = {r.country: r for r in spreads.spread_quantiles_approx(spark, root).collect()}
    clean = spreads.spread_quote_ingest(spark, root).where(F.col("value").isNotNull())
    exact = clean.groupBy("country").agg(F.sort_array(F.collect_list("value")).alias("v"))
    for row in exact.collect():
        got = approx[row.country]
        values = np.asarray(row.v)
        n = len(values)
        assert got.n_values == n
        for q, est in ((0.05, got.p05), (0.5, got.p50), (0.95, got.p95)):
            target = math.ceil(q * n)
            lo = np.searchsorted(values, est, side="left") + 1
            hi = np.searchsorted(values, est, side="right")
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (row.country, q)
        assert got.p05 <= got.p50 <= got.p95


def test_distinct_instruments_within_five_percent(spark):
    root = sf_dir("sf0.01")
    approx = spreads.instrument_count_approx(spark, root)
    exact = (spreads.spread_quote_ingest(spark, root)
             .groupBy("country", F.year("quote_date").alias("year"))
             .agg(F.count_distinct("instrument").alias("exact")))
    for r in approx.join(exact, ["country", "year"]).collect():
        assert abs(r.approx_instruments - r.exact) <= round(0.05 * r.exact), r


def _quote_rows():
    # made up for the test: quotes with a repeat, a correction and a bad date
    return [
        (1, "AAA", "XS0000000001", "index", "05/01/2020", 10.0, "2020-01-05 20:00:00"),
        (2, "AAA", "XS0000000001", "desk", "6/1/2020", 20.0, "2020-01-06 20:00:00"),
        (3, "BBB", "XS0000000002", "index", "07/01/2020", 30.0, "2020-01-07 20:00:00"),
        (2, "AAA", "XS0000000001", "desk", "6/1/2020", 25.0, "2020-03-01 10:00:00"),
        (1, "AAA", "XS0000000001", "index", "05/01/2020", 10.0, "2020-01-05 20:00:00"),
        (4, "BBB", "XS0000000002", "index", "31/02/2020", 40.0, "2020-03-02 20:00:00"),
        (5, " bbb", "XS0000000002", "desk", "1/2/2020", 50.0, "2021-02-01 20:00:00"),
    ]


def test_stream_survives_a_restart_and_equals_the_batch_ingest(spark):
    root = b.new_folder()
    rows = _quote_rows()
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    table = os.path.join(root, "table")

    def run_both():
        for name, start in (("quotes", stream.start_quote_stream), ("months", monthly_stream.start_monthly_stream)):
            start(spark, inbox, table, os.path.join(root, name), available_now=True).awaitTermination(300)

    b.quotes(rows[:4]).to_parquet(os.path.join(inbox, "part-1.parquet"), index=False,
                                  coerce_timestamps="us", allow_truncated_timestamps=True)
    run_both()
    b.quotes(rows[4:]).to_parquet(os.path.join(inbox, "part-2.parquet"), index=False,
                                  coerce_timestamps="us", allow_truncated_timestamps=True)
    run_both()
    run_both()
    batch_root = b.write_tables(b.new_folder(), spread_quotes=b.quotes(rows))
    want = sorted(tuple(r) for r in spreads.spread_quote_ingest(spark, batch_root).collect())
    got = sorted(tuple(r) for r in stream.clean_table(spark, table).collect())
    assert got == want
    assert [r.quote_id for r in stream.quarantine_table(spark, table).collect()] == [4]
    monthly = sorted((r.country, r.month.isoformat(), r.mean_value, r.n_values)
                     for r in monthly_stream.monthly_table(spark, table).collect())
    expect = sorted((r.country, r.month.isoformat(), r.mean_value, r.n_values)
                    for r in spreads.monthly_spread_means(spark, batch_root).collect())
    assert monthly == expect


def test_monthly_stream_follows_corrections_over_batches_with_built_in_state(spark):
    root = b.new_folder()
    inbox, table = os.path.join(root, "inbox"), os.path.join(root, "table")
    os.makedirs(inbox)
    # made up for the test: a quote moves to another month, back again, and then loses its date
    dates = [("5/1/2020", 10.0), ("5/2/2020", 12.0), ("5/1/2020", float("nan")), ("31/2/2020", 9.0)]
    want = [{1: (15.0, 2)}, {1: (20.0, 1), 2: (12.0, 1)}, {1: (20.0, 1)}, {1: (20.0, 1)}]
    for day, ((date, value), months) in enumerate(zip(dates, want), 1):
        rows = [(1, "AAA", "XS0000000001", "index", date, value, f"2020-03-0{day} 10:00:00"),
                (2, "AAA", "XS0000000001", "desk", "6/1/2020", 20.0, "2020-01-06 20:00:00")]
        b.quotes(rows).to_parquet(os.path.join(inbox, f"part-{day}.parquet"), index=False,
                                  coerce_timestamps="us", allow_truncated_timestamps=True)
        query = monthly_stream.start_monthly_stream(spark, inbox, table, os.path.join(root, "state"), available_now=True)
        query.awaitTermination(300)
        assert {r.month.month: (r.mean_value, r.n_values) for r in monthly_stream.monthly_table(spark, table).collect()} == months
        assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["stateStoreSave"]


def test_lookup_and_indicator_files_round_trip(spark):
    root = sf_dir("sf0.001")
    out = b.new_folder()
    cat = tables.indicator_catalog(spark, root)
    cat.toPandas().to_csv(os.path.join(out, "catalog.tsv"), sep="\t", index=False)
    back = files.read_lookup(spark, os.path.join(out, "catalog.tsv"),
                             "category string, indicator_id string, weight double, "
                             "higher_is_better boolean")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cat.collect()))
    rows = tables.indicator_file_rows(spark, root).toPandas()
    tree = os.path.join(out, "Additional Sources")
    for name, part in rows.groupby("file_name"):
        path = os.path.join(out, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        part = part.sort_values("line_no")
        with open(path, "w", newline="") as fh:
            fh.write("country,date,value\r\n")
            for r in part.itertuples():
                value = "" if r.value != r.value else repr(float(r.value))
                fh.write(f"{r.country},{r.date},{value}\r\n")
    got = files.read_indicator_files(spark, tree).toPandas()
    key = ["file_name", "line_no"]
    merged = got.merge(rows, on=key, suffixes=("_got", "_want"))
    assert len(merged) == len(rows) == len(got)
    assert (merged["country_got"] == merged["country_want"]).all()
    assert (merged["date_got"] == merged["date_want"]).all()
    same = (merged["value_got"].isna() & merged["value_want"].isna()) | \
        np.isclose(merged["value_got"], merged["value_want"])
    assert same.all()


def test_indicator_pages_are_read_as_observations(spark):
    import json
    out = b.new_folder()
    records = [{"indicator": {"id": "AB.CD", "value": "x"},
                "country": {"id": "AA", "value": "Alphaland"}, "date": "2020", "value": 1.5},
               {"indicator": {"id": "AB.CD", "value": "x"},
                "country": {"id": "BB", "value": "Bêta"}, "date": "2019", "value": None}]
    with open(os.path.join(out, "page1.json"), "w", encoding="utf-8") as fh:
        json.dump([{"page": 1, "pages": 1}, records], fh, ensure_ascii=False)
    cat = spark.createDataFrame([("E", "AB.CD", 1.0, True)], tables.INDICATOR_CATALOG)
    got = files.read_indicator_pages(spark, out, cat).collect()
    assert sorted((r.country_name, r.date, r.value) for r in got) == [
        ("Alphaland", "2020", 1.5), ("Bêta", "2019", None)]


def test_panel_writer_replaces_only_loaded_indicators(spark):
    out = os.path.join(b.new_folder(), "panel")
    first = spark.createDataFrame([("a", "AAA", 2020, 1.0), ("b", "AAA", 2020, 2.0)],
                                  "indicator string, country string, year int, value double")
    files.write_indicators(first, out)
    files.write_indicators(spark.createDataFrame([("a", "BBB", 2021, 3.0)], first.schema), out)
    got = sorted(tuple(r) for r in spark.read.parquet(out)
                 .select("indicator", "country", "year", "value").collect())
    assert got == [("a", "BBB", 2021, 3.0), ("b", "AAA", 2020, 2.0)]


@pytest.mark.parametrize("name", ["spread_quotes", "indicator_obs"])
def test_readers_prune_columns(spark, name):
    df = tables.read_table(spark, sf_dir("sf0.001"), name).select(F.col("value"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:double>" in plan


def test_ingest_report_counts_match_brute_force(spark):
    from panelspark.plans import jobs

    # made-up quotes: a repeated delivery, a later correction, a bad date, a null value
    rows = [
        (1, "bra", "B1", "feedA", "02/01/2020", 100.0, "2020-01-02 10:00"),
        (1, "bra", "B1", "feedA", "02/01/2020", 100.0, "2020-01-02 10:00"),
        (2, "ARG ", "A1", "feedB", "03/01/2020", 500.0, "2020-01-03 10:00"),
        (2, "ARG ", "A1", "feedB", "03/01/2020", 510.0, "2020-01-05 10:00"),
        (3, "CHL", "C1", "feedA", "31/02/2020", 80.0, "2020-03-01 10:00"),
        (4, "CHL", "C1", "feedA", "15/03/2020", None, "2020-03-16 10:00"),
    ]
    raw = b.quotes(rows)
    folder = b.write_tables(b.new_folder(), spread_quotes=raw)
    store = b.new_folder()
    jobs.ingest_quotes(spark, folder, store)
    report = spark.read.parquet(os.path.join(store, "quotes", "report")).collect()[0]
    assert report.n_read == len(raw)
    assert report.n_deduplicated == raw["quote_id"].nunique()
    assert report.n_quarantined == 1
    assert report.n_written == 3
    assert report.n_deduplicated == report.n_quarantined + report.n_written
