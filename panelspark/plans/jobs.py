"""Jobs that store their results: load runs, promotion, the scorecard, backtest
reports and the quote merge. Each takes an output folder (``store``) on storage
every executor can reach, writes its tables there, and returns the main table
read back from storage, so later steps start from the written data rather than
recomputing its lineage.

Layout under ``store``:

    pull/                       annotated rows of each indicator's latest pull
    panel/indicator=<id>/       cleaned API panel, one partition per indicator
    file_panel/indicator=<id>/  extra-file panel
    file_quarantine/            file lines with unknown country codes
    staged/                     API and file panels of one promotion run
    production/indicator=<id>/  promoted indicators
    latest/                     latest rows per (indicator, country) of the stored panel
    scorecard/                  the latest scorecard (replaced each run)
    reports/...                 run reports and backtest metrics
    quotes/log/, quotes/kept/status=clean|quarantine/, quotes/report/
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import backtest, indicators, quotes
from panelspark.operators.panel import latest_rows
from panelspark.plans import diagnostics as dg
from panelspark.plans import forecasting as fc
from panelspark.plans import indicators as ind
from panelspark.session import store_dir
from panelspark.sources import files, tables
from panelspark.streaming import quotes as stream


def _path(store: str, *parts: str) -> str:
    return "/".join([store.rstrip("/"), *parts])


def import_files(spark: SparkSession, root: str, *, catalog: str | None = None, aliases: str | None = None,
                 ignored: str | None = None, pages: str | None = None, indicator_files: str | None = None,
                 spreads: str | None = None) -> None:
    """Store raw files as the tables in ``root`` that all other jobs and queries read.

    ``catalog``, ``aliases`` and ``ignored`` are tab-separated lookups, ``pages`` a folder of
    saved API pages (their indicators are looked up in the catalog), ``indicator_files`` a tree
    of CSV files and ``spreads`` CSV files of country, day and value. Tables whose files are
    not given stay as they are.
    """
    def store(table: DataFrame, name: str) -> None:
        table.write.mode("overwrite").parquet(tables.table_path(root, name))

    lookups = {"indicator_catalog": (catalog, "category string, indicator_id string, weight double, "
                                              "higher_is_better boolean"),
               "country_alias": (aliases, "country_code string, country_name string"),
               "ignore_names": (ignored, "name string")}
    for name, (path, schema) in lookups.items():
        if path:
            store(files.read_lookup(spark, path, schema), name)
    if pages:
        store(files.read_indicator_pages(spark, pages, tables.indicator_catalog(spark, root)), "indicator_obs")
    if indicator_files:
        store(files.read_indicator_files(spark, indicator_files), "indicator_file_rows")
    if spreads:
        store(files.read_spread_quotes(spark, spreads), "spread_quotes")


def load_indicator_pulls(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Store the cleaned panel of the current pulls, replacing only the indicators
    loaded in this run, plus the unmapped-label report and the per-indicator status.

    The raw observations are read once: the annotated rows of the latest pulls are
    written to ``pull/`` and the panel and both reports are derived from them.
    """
    ind.annotated_latest_pull(spark, root).write.mode("overwrite").parquet(_path(store, "pull"))
    annotated = spark.read.parquet(_path(store, "pull"))
    panel = indicators.panel_rows(annotated)
    files.write_indicators(panel, _path(store, "panel"), key="indicator_id")
    ind.unmapped_of_pull(annotated).write.mode("overwrite").parquet(
        _path(store, "reports", "unmapped_labels"))
    ind.load_report_of_pull(annotated, tables.indicator_catalog(spark, root)).write \
        .mode("overwrite").parquet(_path(store, "reports", "indicator_load"))
    return read_panel(_path(store, "panel"), panel)


def read_panel(path: str, like: DataFrame) -> DataFrame:
    """A stored panel with the columns and types of ``like``, so that a key of digits
    stays text and an empty panel can be read."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)


def load_indicator_files(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Store valid extra-file lines (each loaded indicator replaced whole), quarantine
    the lines with unknown codes, and report duplicate keys per indicator."""
    rows = tables.indicator_file_rows(spark, root)
    aliases = tables.country_alias(spark, root)
    panel = indicators.file_panel(rows, aliases)
    files.write_indicators(panel, _path(store, "file_panel"))
    indicators.file_quarantine(rows, aliases).write.mode("overwrite").parquet(
        _path(store, "file_quarantine"))
    loaded = read_panel(_path(store, "file_panel"), panel)
    dups = (loaded.groupBy("indicator", "country", "year").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("indicator").agg(F.count(F.lit(1)).alias("n_keys"),
                                      F.count_if(F.col("_n") > 1).alias("dup_keys")))
    dups.write.mode("overwrite").parquet(_path(store, "reports", "file_load"))
    return loaded


def promote_indicators(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Audit every staged indicator and publish the passing ones to ``production``;
    a failing indicator's production rows stay as they were."""
    ind.staged_indicators(spark, root).write.mode("overwrite").parquet(_path(store, "staged"))
    staged = spark.read.parquet(_path(store, "staged"))
    audit = ind.promotion_audit(staged, tables.country_alias(spark, root))
    audit_path = _path(store, "reports", "promotion")
    audit.write.mode("overwrite").parquet(audit_path)
    audit = spark.read.parquet(audit_path)
    passing = staged.join(audit.where("passed").select("indicator"), "indicator", "left_semi")
    files.write_indicators(passing, _path(store, "production"))
    return audit


def run_scorecard(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Store the cleaned panel, then write the scorecard, replacing the previous one."""
    return score_panel(spark, root, store, load_indicator_pulls(spark, root, store))


def score_panel(spark: SparkSession, root: str, store: str, stored: DataFrame) -> DataFrame:
    """Write the scorecard of a stored panel, replacing the previous one."""
    latest_rows(stored).write.mode("overwrite").parquet(_path(store, "latest"))
    latest = spark.read.parquet(_path(store, "latest"))
    card = ind.scorecard_from_latest(latest, tables.indicator_catalog(spark, root))
    card.write.mode("overwrite").parquet(_path(store, "scorecard"))
    return spark.read.parquet(_path(store, "scorecard"))


def write_backtest_reports(metrics: DataFrame, store: str, name: str, countries: DataFrame | None = None) -> DataFrame:
    """Horizon metrics as one CSV per country and the summary as one CSV with a header.

    All of ``countries`` have a row in the summary, with nulls where there are no metrics.
    """
    metrics_path = _path(store, "reports", name, "horizon_metrics")
    metrics.write.mode("overwrite").parquet(metrics_path + "_table")
    stored = metrics.sparkSession.read.parquet(metrics_path + "_table")
    files.write_horizon_metrics(stored, metrics_path)
    summary = backtest.backtest_summary(stored)
    if countries is not None:
        summary = countries.join(summary, "country", "left")
    files.write_summary(summary, _path(store, "reports", name, "summary"))
    return summary


def linear_backtest_job(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The straight-line backtest summary, with both report files written."""
    return write_backtest_reports(dg.linear_horizon_metrics(spark, root), store, "linear")


def additive_backtest_job(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Cutoffs, refits, horizon metrics with coverage and the summary, written as files."""
    return write_backtest_reports(fc.additive_horizon_metrics(spark, root), store, "additive")


def sarima_backtest_job(spark: SparkSession, root: str, store: str, grid: DataFrame | None = None) -> DataFrame:
    """The seasonal ARIMA backtest summary, a row for every country with a cutoff.

    Writes the horizon metrics and the summary like the other backtests, and the cutoffs whose
    refit failed to ``reports/sarima/failed_cutoffs``. A country where all failed has nulls.
    """
    preds, cuts = fc.sarima_backtest_predictions(spark, root, grid)
    failed = cuts.join(preds, ["country", "cutoff"], "left_anti").select("country", "cutoff", "n_train")
    failed.write.mode("overwrite").parquet(_path(store, "reports", "sarima", "failed_cutoffs"))
    return write_backtest_reports(backtest.horizon_metrics(preds), store, "sarima", cuts.select("country").distinct())


def ingest_quotes(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Merge raw quotes into the clean table by quote id and report the counts.

    The run's rows are appended to the quote log shared with the streaming ingest
    (``quotes/log/batch=<run>``); the kept version per quote id is decided over the
    whole log, so a stored row is replaced only by a later ``received_at`` and a
    repeated delivery changes nothing. The kept versions are written once under
    ``quotes/kept/status=clean|quarantine`` (the clean rows and the quarantine); the
    returned clean table is read from there. The counts (read, deduplicated,
    quarantined, written) are taken while the rows are written.
    """
    table = _path(store, "quotes")
    raw = tables.spread_quotes(spark, root)
    run = uuid.uuid4().hex[:12]
    read_counts, kept_counts = Observation(), Observation()
    (raw.observe(read_counts, F.count(F.lit(1)).alias("n_read"))
     .write.mode("overwrite").parquet(f"{stream.log_path(table)}/batch=run-{run}"))
    n_rows, status = F.count(F.lit(1)), F.col("status")
    checked = quotes.checked_versions(stream.read_log(spark, table)).observe(
        kept_counts, n_rows.alias("n_deduplicated"), F.count_if(status == "quarantine").alias("n_quarantined"),
        F.count_if(status == "clean").alias("n_written"))
    # Both statuses are replaced together: a corrected quote leaves the quarantine.
    (checked.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("status").parquet(_path(table, "kept")))
    kept = spark.read.schema(checked.schema).parquet(_path(table, "kept"))
    stored = quotes.clean_columns(kept.where(status == "clean"))
    report = spark.createDataFrame([read_counts.get | kept_counts.get], "n_read long, n_deduplicated long, "
                                   "n_quarantined long, n_written long")
    report.write.mode("overwrite").parquet(_path(table, "report"))
    return stored


# The same jobs as queries of (spark, table folder): each writes under a fresh folder
# of the session's shared store (see ``panelspark.session.store_dir``).

def indicator_pull_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return load_indicator_pulls(spark, root, store_dir(spark, "indicator-pulls"))


def indicator_file_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return load_indicator_files(spark, root, store_dir(spark, "indicator-files"))


def indicator_promotion_job(spark: SparkSession, root: str) -> DataFrame:
    return promote_indicators(spark, root, store_dir(spark, "promotion"))


def country_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return run_scorecard(spark, root, store_dir(spark, "scorecard"))


def linear_backtest_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return linear_backtest_job(spark, root, store_dir(spark, "linear-backtest"))


def additive_backtest_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return additive_backtest_job(spark, root, store_dir(spark, "additive-backtest"))


def spread_quote_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_quotes(spark, root, store_dir(spark, "quote-ingest"))


def sarima_backtest_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return sarima_backtest_job(spark, root, store_dir(spark, "sarima-backtest"))


def spread_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return fc.spread_forecast_run(spark, root, store_dir(spark, "spread-forecast"))
