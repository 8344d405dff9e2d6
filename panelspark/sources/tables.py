"""Readers for the raw input tables, one Parquet dataset per table.

Each reader selects the columns the jobs use with explicit names, so that the
Parquet scan reads only those columns and filters reach it as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INDICATOR_CATALOG = ["category", "indicator_id", "weight", "higher_is_better"]
COUNTRY_ALIAS = ["country_code", "country_name"]
IGNORE_NAMES = ["name"]
INDICATOR_OBS = ["pull_id", "indicator_id", "country_name", "date", "value", "fetched_at"]
INDICATOR_FILE_ROWS = ["file_name", "line_no", "country", "date", "value"]
SPREAD_QUOTES = ["quote_id", "country", "instrument", "source", "quote_date", "value",
                 "received_at"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from folder ``root``, keeping ``columns`` if given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def indicator_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "indicator_catalog", INDICATOR_CATALOG)


def country_alias(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_alias", COUNTRY_ALIAS)


def ignore_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ignore_names", IGNORE_NAMES)


def indicator_obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "indicator_obs", INDICATOR_OBS)


def indicator_file_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "indicator_file_rows", INDICATOR_FILE_ROWS)


def spread_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "spread_quotes", SPREAD_QUOTES)
