"""Deliveries of quotes made up for the test, merged into a store in ranges of ids."""

import datetime as dt
import os

from panelspark.operators import quote_store
from panelspark.operators.quote_store import merge_delivery, stored_clean, stored_monthly_means, stored_quarantine


def delivery(spark, *rows):
    full = [(i, country, "XS0000000000", "desk", date, value, dt.datetime(2024, 1, day)) for i, country, date, value, day in rows]
    return spark.createDataFrame(full, "quote_id long, country string, instrument string, source string, quote_date string, "
                                       "value double, received_at timestamp_ntz")


def changed(frame):
    return {(r.country, str(r.month)[:7]): (r.old_mean, r.new_mean, r.old_n, r.new_n) for r in frame.collect()}


def test_a_delivery_touches_its_ranges_and_months_only(spark, tmp_path):
    store = str(tmp_path)
    first = delivery(spark, (1, "AAA", "3/1/2020", 10.0, 1), (2, "AAA", "4/1/2020", 20.0, 1), (15, "AAA", "5/3/2020", 7.0, 1),
                     (25, "BBB", "5/3/2020", 1.0, 1))
    assert changed(merge_delivery(first, store, 10)) == {("AAA", "2020-01"): (None, 15.0, 0, 2), ("AAA", "2020-03"): (None, 7.0, 0, 1),
                                                         ("BBB", "2020-03"): (None, 1.0, 0, 1)}
    untouched = {name: os.stat(f"{store}/quotes/range=2/{name}").st_mtime_ns for name in os.listdir(f"{store}/quotes/range=2")}
    second = delivery(spark, (2, "BBB", "4/1/2020", 20.0, 2), (15, "AAA", "31/2/2020", 7.0, 2), (1, "AAA", "3/1/2020", 99.0, 1),
                      (1, "AAA", "3/1/2020", None, 1))
    assert changed(merge_delivery(second, store, 10)) == {
        ("AAA", "2020-01"): (15.0, 99.0, 2, 1), ("BBB", "2020-01"): (None, 20.0, 0, 1), ("AAA", "2020-03"): (7.0, None, 1, 0)}
    assert changed(merge_delivery(second, store, 10)) == {}
    assert untouched == {name: os.stat(f"{store}/quotes/range=2/{name}").st_mtime_ns for name in os.listdir(f"{store}/quotes/range=2")}
    assert {r.quote_id for r in stored_clean(spark, store).collect()} == {1, 2, 25}
    assert [r.quote_id for r in stored_quarantine(spark, store).collect()] == [15]
    months = {(r.country, r.month.month): r.mean_value for r in stored_monthly_means(spark, store).collect()}
    assert months == {("AAA", 1): 99.0, ("BBB", 1): 20.0, ("BBB", 2): None, ("BBB", 3): 1.0}


def test_an_empty_delivery_changes_nothing(spark, tmp_path):
    assert merge_delivery(delivery(spark, (1, "AAA", "3/1/2020", 10.0, 1)).limit(0), str(tmp_path)).count() == 0


def test_quotes_are_shuffled_once_to_merge_and_compare_them(spark, tmp_path, monkeypatch):
    plans, keep = {}, quote_store.materialize

    def recorded(frame, name):
        plans[name] = frame._jdf.queryExecution().optimizedPlan().toString()
        return keep(frame, name)

    monkeypatch.setattr(quote_store, "materialize", recorded)
    merge_delivery(delivery(spark, (1, "AAA", "3/1/2020", 10.0, 1)), str(tmp_path))
    assert changed(merge_delivery(delivery(spark, (1, "AAA", "3/1/2020", 11.0, 2)), str(tmp_path))) == {("AAA", "2020-01"): (10.0, 11.0, 1, 1)}
    assert plans["merged-quotes"].count("RepartitionByExpression") == 1
    assert "Join FullOuter" not in plans["changed-months"]
