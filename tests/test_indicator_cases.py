"""Known-answer cases for label resolution, latest values, scaling and composite scores."""

import math

import pytest

import builders as b
from panelspark.plans import indicators as ind

NAMES = [("AAA", "Alphaland"), ("AAA", "Alphaland"), ("AAA", "Alpha, Rep."), ("BBB", "Bêta"),
         ("WLD", "World")]


@pytest.fixture(scope="module")
def cleaning_root():
    labels = ["Alphaland", "Alpha, Rep.", "Bêta", "World", "US", "Big City", "Abc", "ABCD"]
    rows = [("i1", lab, "2020", float(k)) for k, lab in enumerate(labels)]
    return b.write_tables(b.new_folder(), indicator_obs=b.obs(rows),
                          indicator_catalog=b.catalog([("E", "i1", 1.0, True)]),
                          country_alias=b.aliases(NAMES), ignore_names=b.ignore(["Big City"]))


def test_labels_resolve_exactly_and_non_iso_labels_drop(spark, cleaning_root):
    panel = ind.indicator_pull_ingest(spark, cleaning_root).toPandas()
    assert sorted(panel["country"]) == ["AAA", "AAA", "BBB", "US", "WLD"]
    assert len(panel) == 5  # the repeated alias row does not double Alphaland


def test_unmapped_report_skips_ignored_labels(spark, cleaning_root):
    rep = ind.unmapped_labels_report(spark, cleaning_root).toPandas()
    assert sorted(rep["label"]) == ["ABCD", "Abc"]


def test_load_report_counts(spark, cleaning_root):
    rep = ind.indicator_load_report(spark, cleaning_root).collect()[0]
    assert (rep.status, rep.rows_in, rep.rows_kept, rep.n_unmapped) == ("loaded", 8, 5, 2)


@pytest.fixture(scope="module")
def latest_root():
    rows = [("v", "A", "2019", 99.0), ("v", "A", "2020", 10.0), ("v", "A", "2021", None),
            ("v", "B", "1993", 20.0),
            ("v", "C", "2021", 30.0), ("v", "C", "2021", 25.0), ("v", "C", "2021", None),
            ("v", "D", "2021", None),
            ("k", "A", "2020", 7.0), ("k", "B", "2020", 7.0)]
    names = [("AAA", "A"), ("BBB", "B"), ("CCC", "C"), ("DDD", "D")]
    cat = b.catalog([("E", "v", 1.0, True), ("S", "k", 1.0, True)])
    return b.write_tables(b.new_folder(), indicator_obs=b.obs(rows), indicator_catalog=cat,
                          country_alias=b.aliases(names), ignore_names=b.ignore([]))


def test_latest_rows_and_scaling(spark, latest_root):
    got = ind.minmax_scores(spark, latest_root).where("indicator_id = 'v'").toPandas()
    pairs = sorted(((r.country, r.year, None if r.normalized_value != r.normalized_value
                     else round(r.normalized_value, 6)) for r in got.itertuples()),
                   key=lambda t: (t[0], t[1], -1.0 if t[2] is None else t[2]))
    assert pairs == [("AAA", 2020, 0.0), ("BBB", 1993, 50.0), ("CCC", 2021, None),
                     ("CCC", 2021, 75.0), ("CCC", 2021, 100.0)]


def test_constant_indicator_scales_to_null(spark, latest_root):
    got = ind.minmax_scores(spark, latest_root).where("indicator_id = 'k'").toPandas()
    assert len(got) == 2 and got["normalized_value"].isna().all()


@pytest.fixture(scope="module")
def score_root():
    values = {"AAA": (10, 5, 1, 0, 1000), "BBB": (20, 1, 3, 50, 10000),
              "CCC": (30, None, 2, 100, 100000), "DDD": (None, 3, None, 25, None)}
    ids = ["e1", "e2", "s1", "g1", "gdp"]
    rows = [(i, c, "2021", v) for c, vals in values.items() for i, v in zip(ids, vals)]
    cat = b.catalog([("E", "e1", 3.0, True), ("E", "e2", 1.0, False), ("S", "s1", 1.0, True),
                     ("G", "g1", 1.0, True), ("X", "gdp", 1.0, True)])
    names = [(c, c.lower() + "land") for c in values]
    rows = [(i, c.lower() + "land", d, v) for i, c, d, v in rows]
    return b.write_tables(b.new_folder(), indicator_obs=b.obs(rows), indicator_catalog=cat,
                          country_alias=b.aliases(names), ignore_names=b.ignore([]))


def test_scorecard_known_answers(spark, score_root):
    card = {r.country: r for r in ind.country_scorecard(spark, score_root).collect()}
    expect = {"AAA": (0, 0, 0, 0, -9.7222, 1), "BBB": (62.5, 100, 50, 70.8333, 19.4444, 1),
              "CCC": (100, 50, 100, 83.3333, -9.7222, 0.75),
              "DDD": (50, None, 25, 37.5, None, 0.5)}
    assert set(card) == set(expect)
    for country, values in expect.items():
        row = card[country]
        got = (row.score_e, row.score_s, row.score_g, row.overall_score, row.adjusted_score,
               row.coverage)
        for g, e in zip(got, values):
            assert (g is None) if e is None else math.isclose(g, e, abs_tol=1e-4), (country, got)


def test_adjusted_residuals_sum_to_zero(spark, score_root):
    rows = ind.gdp_adjusted_scores(spark, score_root).collect()
    assert abs(sum(r.adjusted_score for r in rows if r.adjusted_score is not None)) < 1e-9


def test_scores_stay_in_range(spark, score_root):
    for r in ind.indicator_scores(spark, score_root).collect():
        assert r.score is None or 0 <= r.score <= 100
