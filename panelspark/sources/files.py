"""Readers of raw files and writers of result tables.

Raw inputs, as a data team receives them:

* lookup files: tab-separated with a header (indicator catalog, aliases, ignore list);
* indicator API pages: JSON documents ``[paging, [records...]]`` where a record is
  ``{indicator: {id, value}, country: {id, value}, date, value}``, and may also carry the
  ``pull_id`` and ``fetched_at`` of its pull;
* extra indicator files: a folder tree of ``country,date,value`` CSV files, one
  indicator per file, named ``<topic>_<token>_<year>.csv``;
* spread panels: CSV with country, day-first date text and value.

Every reader states its schema, so nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from panelspark.functions.scalars import nan_to_null

PAGE_RECORD = StructType([
    StructField("indicator", StructType([StructField("id", StringType()),
                                         StructField("value", StringType())])),
    StructField("country", StructType([StructField("id", StringType()),
                                       StructField("value", StringType())])),
    StructField("date", StringType()),
    StructField("value", DoubleType()),
    StructField("pull_id", LongType()),
    StructField("fetched_at", StringType()),
])


def read_lookup(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A tab-separated lookup file with a header line."""
    return spark.read.csv(path, schema=schema, sep="\t", header=True, encoding="UTF-8")


def read_indicator_pages(spark: SparkSession, location: str, catalog: DataFrame) -> DataFrame:
    """Saved API pages under ``location`` as observation rows of catalog indicators.

    Each file is one JSON page. Where records carry the ``pull_id`` and ``fetched_at`` of
    their pull, neither the folders nor the files' times matter. For records without them, the
    pages of one pull share a folder, so a re-fetch belongs in a folder of its own: ``pull_id``
    is then a hash of the indicator and the folder, ``fetched_at`` the time at which the
    folder's last page was saved.
    """
    pages = (spark.read.option("recursiveFileLookup", "true")
             .text(location, wholetext=True)
             .select("value", F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")))
    saved = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
             .groupBy(F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder"))
             .agg(F.max("modificationTime").alias("fetched_at")))
    pages = pages.join(saved, "folder")
    body = F.from_json(F.col("value"), "array<string>")
    records = F.from_json(F.element_at(body, 2), f"array<{PAGE_RECORD.simpleString()}>")
    rows = pages.select("folder", "fetched_at", F.explode(records).alias("r"))
    obs = rows.select(
        F.col("r.indicator.id").alias("indicator_id"),
        F.col("r.country.value").alias("country_name"),
        F.col("r.date").alias("date"), nan_to_null("r.value").alias("value"),
        F.coalesce(F.col("r.fetched_at").cast("timestamp_ntz"), F.col("fetched_at").cast("timestamp_ntz")).alias("fetched_at"),
        F.coalesce("r.pull_id", F.xxhash64("r.indicator.id", "folder")).alias("pull_id"))
    ids = catalog.select("indicator_id").distinct()
    return obs.join(ids, "indicator_id", "left_semi").select(
        "pull_id", "indicator_id", "country_name", "date", "value", "fetched_at")


INDICATOR_FILE_SCHEMA = "country string, date int, value double"


def read_indicator_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.csv`` under ``root`` as (file_name, line_no, country, date, value).

    ``file_name`` is the path relative to ``root``'s parent, as the files are named
    in the extra-source tree; ``line_no`` counts the header as line 1. Each file is
    one indicator of a few hundred lines, read whole so line numbers are exact.
    """
    files = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").text(root, wholetext=True)
             .select("value", F.col("_metadata.file_path").alias("_path")))
    lines = files.select("_path", F.posexplode(F.split("value", "\r?\n")).alias("_i", "_line"))
    data = lines.where((F.col("_i") > 0) & (F.length("_line") > 0))
    parts = F.split("_line", ",")
    value_text = F.element_at(parts, 3)
    parent = root.rstrip("/").rsplit("/", 1)[0] + "/"
    path = F.url_decode(F.regexp_replace("_path", "^file:(//)?", ""))
    rel = F.when(path.startswith(parent), F.expr(f"substring(url_decode(regexp_replace("
                                                 f"_path, '^file:(//)?', '')), {len(parent) + 1})")
                 ).otherwise(path)
    return data.select(
        rel.alias("file_name"), (F.col("_i") + 1).cast("int").alias("line_no"),
        F.element_at(parts, 1).alias("country"),
        F.element_at(parts, 2).try_cast("int").alias("date"),
        F.when(F.length(value_text) > 0, value_text.try_cast("double")).alias("value"))


SERIES_SCHEMA = "country string, date string, value double"


def read_series_csv(spark: SparkSession, path: str, schema: str = SERIES_SCHEMA) -> DataFrame:
    """A spread panel CSV keyed by its first two columns (country, day-first date)."""
    return spark.read.csv(path, schema=schema, header=True)


def read_spread_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Spread panel CSVs as rows of ``spread_quotes``.

    A country has one quote a day. Its id is a hash of the two, and it was received when its
    file was saved, so a value in a newer file corrects that of an older one.
    """
    panel = read_series_csv(spark, path)
    return panel.select(
        F.xxhash64("country", "date").alias("quote_id"), "country", F.lit(None).cast("string").alias("instrument"),
        F.lit("file").alias("source"), F.col("date").alias("quote_date"), "value",
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"))


def write_indicators(panel: DataFrame, path: str, key: str = "indicator",
                     files_per_key: int = 16) -> None:
    """Write the panel partitioned by indicator, replacing only the indicators present
    in ``panel`` and leaving the others (dynamic partition overwrite).

    Rows are shuffled on the indicator plus a hash bucket of the country, so one
    very large indicator is written by up to ``files_per_key`` tasks instead of one,
    while each indicator folder still gets a bounded number of files.
    """
    bucket = F.pmod(F.xxhash64("country"), F.lit(files_per_key))
    (panel.repartition(key, bucket).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path))


def write_horizon_metrics(metrics: DataFrame, path: str) -> None:
    """One CSV per country (``country=<code>`` folders), integer horizon days, a header
    and no index column. Files of countries that are no longer present are replaced too."""
    (metrics.withColumn("horizon_days", F.col("horizon_days").cast("int"))
     .repartition("country").write.mode("overwrite").partitionBy("country")
     .option("partitionOverwriteMode", "static").option("header", True).csv(path))


def write_summary(summary: DataFrame, path: str) -> None:
    """One CSV file with a header for all countries (the summary is one row each)."""
    summary.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def run_report(stage: str, counts: DataFrame, expected: DataFrame | None = None,
               reason: str = "nothing stored") -> DataFrame:
    """(stage, subject, status, n_rows, message) for every subject of a stage.

    ``counts`` holds subject, n_rows and message. A subject is ``ok`` with at least one row and
    ``failed`` otherwise, then with its own message or else ``reason``. Subjects that are
    ``expected`` (one column, subject) but have no counts failed as well.
    """
    if expected is not None:
        counts = expected.distinct().join(counts, "subject", "left")
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("long")
    return counts.select(F.lit(stage).alias("stage"), "subject", F.when(n_rows > 0, "ok").otherwise("failed").alias("status"),
                         n_rows.alias("n_rows"), F.when(n_rows <= 0, F.coalesce("message", F.lit(reason))).alias("message"))
