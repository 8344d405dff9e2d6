"""Every query with a reference SQL statement must return the same rows as DuckDB
running that statement over the same Parquet tables."""

import pytest

from conftest import sf_dir
from oracle import compare, duck
from panelspark.plans import diagnostics as dg
from panelspark.plans import diagnostics_sql as dgs
from panelspark.plans import indicator_sql as isq
from panelspark.plans import indicators as ind
from panelspark.plans import spread_sql as ssq
from panelspark.plans import spreads as sp

CASES = {
    "catalog_table_names": (ind.catalog_table_names, isq.CATALOG_TABLE_NAMES_SQL),
    "alias_lookup": (ind.alias_lookup, isq.ALIAS_LOOKUP_SQL),
    "alias_conflicts": (ind.alias_conflicts, isq.ALIAS_CONFLICTS_SQL),
    "label_resolution": (ind.label_resolution, isq.LABEL_RESOLUTION_SQL),
    "unmapped_labels_report": (ind.unmapped_labels_report, isq.UNMAPPED_LABELS_SQL),
    "indicator_pull_ingest": (ind.indicator_pull_ingest, isq.INDICATOR_PULL_INGEST_SQL),
    "indicator_load_report": (ind.indicator_load_report, isq.INDICATOR_LOAD_REPORT_SQL),
    "indicator_file_ingest": (ind.indicator_file_ingest, isq.INDICATOR_FILE_INGEST_SQL),
    "indicator_file_key_conflicts": (ind.indicator_file_key_conflicts,
                                     isq.INDICATOR_FILE_KEY_CONFLICTS_SQL),
    "indicator_file_shared_lines": (ind.indicator_file_shared_lines,
                                    isq.INDICATOR_FILE_SHARED_LINES_SQL),
    "indicator_promotion": (ind.indicator_promotion, isq.INDICATOR_PROMOTION_SQL),
    "production_scores": (ind.production_scores, isq.PRODUCTION_SCORES_SQL),
    "indicator_revision_changes": (ind.indicator_revision_changes,
                                   isq.INDICATOR_REVISION_CHANGES_SQL),
    "indicator_year_coverage": (ind.indicator_year_coverage, isq.INDICATOR_YEAR_COVERAGE_SQL),
    "latest_indicator_values": (ind.latest_indicator_values, isq.LATEST_INDICATOR_VALUES_SQL),
    "latest_year_by_country": (ind.latest_year_by_country, isq.LATEST_YEAR_BY_COUNTRY_SQL),
    "latest_value_bounds": (ind.latest_value_bounds, isq.LATEST_VALUE_BOUNDS_SQL),
    "minmax_scores": (ind.minmax_scores, isq.MINMAX_SCORES_SQL),
    "indicator_scores": (ind.indicator_scores, isq.INDICATOR_SCORES_SQL),
    "pillar_scores": (ind.pillar_scores, isq.PILLAR_SCORES_SQL),
    "overall_scores": (ind.overall_scores, isq.OVERALL_SCORES_SQL),
    "gdp_adjusted_scores": (ind.gdp_adjusted_scores, isq.GDP_ADJUSTED_SCORES_SQL),
    "score_coverage": (ind.score_coverage, isq.SCORE_COVERAGE_SQL),
    "country_scorecard": (ind.country_scorecard, isq.COUNTRY_SCORECARD_SQL),
    "pillar_rankings": (ind.pillar_rankings, isq.PILLAR_RANKINGS_SQL),
    "score_history": (ind.score_history, isq.SCORE_HISTORY_SQL),
    "overall_score_changes": (ind.overall_score_changes, isq.OVERALL_SCORE_CHANGES_SQL),
    "indicator_views": (ind.indicator_views, isq.INDICATOR_VIEWS_SQL),
    "spread_quote_ingest": (sp.spread_quote_ingest, ssq.SPREAD_QUOTE_INGEST_SQL),
    "spread_quote_quarantine": (sp.spread_quote_quarantine, ssq.SPREAD_QUOTE_QUARANTINE_SQL),
    "quote_date_parse": (sp.quote_date_parse, ssq.QUOTE_DATE_PARSE_SQL),
    "spread_quote_corrections": (sp.spread_quote_corrections, ssq.SPREAD_QUOTE_CORRECTIONS_SQL),
    "late_quote_report": (sp.late_quote_report, ssq.LATE_QUOTE_REPORT_SQL),
    "monthly_spread_means": (sp.monthly_spread_means, ssq.MONTHLY_SPREAD_MEANS_SQL),
    "spread_countries": (sp.spread_countries, ssq.SPREAD_COUNTRIES_SQL),
    "spread_differences": (sp.spread_differences, ssq.SPREAD_DIFFERENCES_SQL),
    "spread_tail_months": (sp.spread_tail_months, ssq.SPREAD_TAIL_MONTHS_SQL),
    "monthly_spread_filled": (sp.monthly_spread_filled, ssq.MONTHLY_SPREAD_FILLED_SQL),
    "forecast_future_months": (sp.forecast_future_months, ssq.FORECAST_FUTURE_MONTHS_SQL),
    "suspect_spread_quotes": (sp.suspect_spread_quotes, ssq.SUSPECT_SPREAD_QUOTES_SQL),
    "seasonal_decomposition": (dg.seasonal_decomposition, dgs.SEASONAL_DECOMPOSITION_SQL),
    "spread_acf": (dg.spread_acf, dgs.SPREAD_ACF_SQL),
    "spread_pacf": (dg.spread_pacf, dgs.SPREAD_PACF_SQL),
    "series_run_report": (dg.series_run_report, dgs.SERIES_RUN_REPORT_SQL),
    "backtest_cutoffs": (dg.backtest_cutoffs, dgs.BACKTEST_CUTOFFS_SQL),
    "backtest_folds": (dg.backtest_folds, dgs.BACKTEST_FOLDS_SQL),
    "linear_backtest_predictions": (dg.linear_backtest_predictions,
                                    dgs.LINEAR_BACKTEST_PREDICTIONS_SQL),
    "linear_horizon_metrics": (dg.linear_horizon_metrics, dgs.LINEAR_HORIZON_METRICS_SQL),
    "linear_horizon_mdape": (dg.linear_horizon_mdape, dgs.LINEAR_HORIZON_MDAPE_SQL),
    "linear_backtest_summary": (dg.linear_backtest_summary, dgs.LINEAR_BACKTEST_SUMMARY_SQL),
    "linear_trend_insample_rmse": (dg.linear_trend_insample_rmse,
                                   dgs.LINEAR_TREND_INSAMPLE_RMSE_SQL),
    "random_walk_one_step_error": (dg.random_walk_one_step_error,
                                   dgs.RANDOM_WALK_ONE_STEP_ERROR_SQL),
    "seasonal_naive_one_step_error": (dg.seasonal_naive_one_step_error,
                                      dgs.SEASONAL_NAIVE_ONE_STEP_ERROR_SQL),
    "naive_model_comparison": (dg.naive_model_comparison, dgs.NAIVE_MODEL_COMPARISON_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    fn, sql = CASES[name]
    root = sf_dir(folder)
    problem = compare(fn(spark, root), duck(root, sql))
    assert problem is None, f"{name} on {folder}: {problem}"
