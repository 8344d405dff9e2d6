"""The whole project in one run: load, promote, score and forecast.

Each stage stores its tables and reports how many rows every indicator, file or country got. A
stage that breaks is reported with its error, and the others still run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import indicators
from panelspark.operators.quote_store import merge_delivery, stored_monthly_means
from panelspark.plans import forecasting, jobs
from panelspark.session import materialize, store_dir
from panelspark.sources import files, tables

_COUNTS = "subject string, n_rows long, message string"


def _counts(rows: DataFrame, subject: str, n_rows=None, message=None) -> DataFrame:
    return (rows.groupBy(F.col(subject).alias("subject"))
            .agg((F.count(F.lit(1)) if n_rows is None else n_rows).cast("long").alias("n_rows"),
                 (F.lit(None).cast("string") if message is None else message).alias("message")))


def nightly_refresh(spark: SparkSession, root: str, store: str, grid: DataFrame | None = None) -> DataFrame:
    """Run every stage on the tables in ``root``, store the results under ``store`` and report.

    Returns stage, subject, status, n_rows and message, also written to ``reports/nightly``:

    * ``pull``: catalog indicators and their rows in the cleaned panel;
    * ``file``: extra indicator files and their valid lines;
    * ``promote``: staged indicators and the rows published, none for one that fails the audit;
    * ``score``: countries, 1 with an overall score;
    * ``series``: countries with quotes and their months with a mean spread;
    * ``forecast``: the same countries and the months forecast.

    Running it again on the same tables stores the same rows and reports the same. A stage that
    breaks before its subjects are known has one row, with the subject ``*``. ``grid`` limits the
    seasonal ARIMA orders tried.
    """
    lines = tables.indicator_file_rows(spark, root)
    wanted = {"pull": indicators.catalog_ids(tables.indicator_catalog(spark, root)).toDF("subject"),
              "file": lines.select(F.col("file_name").alias("subject"))}
    months = f"{store}/monthly_means"

    def pull() -> DataFrame:
        return _counts(jobs.load_indicator_pulls(spark, root, store).join(wanted["pull"], F.col("indicator_id") == F.col("subject"), "left_semi"),
                       "indicator_id")

    def file() -> DataFrame:
        jobs.load_indicator_files(spark, root, store)
        return _counts(indicators.file_lines(lines, tables.country_alias(spark, root)), "file_name", F.count_if("valid"),
                       F.lit("no line has a known country code"))

    def promote() -> DataFrame:
        reasons = F.concat_ws(", ", F.when(F.col("dup_keys") > 0, F.concat("dup_keys", F.lit(" repeated keys"))),
                              F.when(F.col("bad_codes") > 0, F.concat("bad_codes", F.lit(" rows with unknown codes"))),
                              F.when(F.col("with_value") == 0, F.lit("no value")))
        return jobs.promote_indicators(spark, root, store).select(
            F.col("indicator").alias("subject"), F.when(F.col("passed"), F.col("n_rows")).otherwise(0).alias("n_rows"), reasons.alias("message"))

    def score() -> DataFrame:
        stored = jobs.read_panel(f"{store}/panel", spark.createDataFrame([], "indicator_id string, country string, year int, value double"))
        return _counts(jobs.score_panel(spark, root, store, stored), "country", F.count("overall_score"), F.lit("no indicator of a pillar has a score"))

    def series() -> DataFrame:
        merge_delivery(tables.spread_quotes(spark, root), f"{store}/quote_store")
        stored_monthly_means(spark, f"{store}/quote_store").write.mode("overwrite").parquet(months)
        wanted["forecast"] = spark.read.parquet(months).select(F.col("country").alias("subject"))
        return _counts(spark.read.parquet(months), "country", F.count("mean_value"), F.lit("no quote has a value"))

    def forecast() -> DataFrame:
        return _counts(forecasting.spread_forecast_run(spark, root, f"{store}/forecasts", grid=grid), "country")

    path = f"{store}/reports/nightly"
    for stage in (pull, file, promote, score, series, forecast):
        name = stage.__name__
        _attempt(spark, stage, name, wanted).write.mode("overwrite").parquet(f"{path}/stage={name}")
    return spark.read.parquet(path).select("stage", "subject", "status", "n_rows", "message")


def _attempt(spark: SparkSession, stage: Callable[[], DataFrame], name: str, wanted: dict[str, DataFrame]) -> DataFrame:
    """The report of a stage, or of its failure. The stage's name is left to the report's folder."""
    try:
        counts = materialize(stage(), "stage-counts")  # errors of lazy plans show here
        return files.run_report(name, counts, wanted.get(name)).drop("stage")
    except Exception as error:  # whatever breaks a stage belongs in its report
        subjects = wanted.get(name, spark.createDataFrame([("*",)], "subject string"))
        return files.run_report(name, spark.createDataFrame([], _COUNTS), subjects, str(error)).drop("stage")


def nightly_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return nightly_refresh(spark, root, store_dir(spark, "nightly"))
