"""Cleaning raw spread quotes.

Quotes come from two feeds, may be delivered twice, and may be corrected later
under the same ``quote_id`` with a later ``received_at``. The clean table keeps,
per quote id, the version received last (ties: the greatest value, nulls last).
Date text is day-first; anything that is not a real ``d/m/yyyy`` date goes to a
quarantine, raw, for correction.

Deduplication is one shuffle on ``quote_id`` (uniformly spread, so no skew even
when one country carries a large share of the quotes) followed by a sort within
each partition; Catalyst prunes the columns a caller does not use before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.scalars import country_code, month_start, nan_to_null, parse_day_month_year

CLEAN_COLUMNS = ["quote_id", "country", "instrument", "source", "quote_date", "value",
                 "received_at"]


def version_order():
    """Order of versions within a quote id: latest receipt first, then greatest value."""
    return [F.col("received_at").desc(), F.col("value").desc_nulls_last()]


def kept_versions(raw: DataFrame) -> DataFrame:
    """The version of each quote id that the clean table keeps, columns unchanged."""
    w = Window.partitionBy("quote_id").orderBy(*version_order())
    return raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_parsed_date(kept: DataFrame) -> DataFrame:
    return kept.withColumn("_date", parse_day_month_year("quote_date"))


def clean_columns(parsed: DataFrame) -> DataFrame:
    """Clean-table columns of parsed kept versions: normalized country, parsed date."""
    return parsed.select(
        "quote_id", country_code("country").alias("country"), "instrument", "source",
        F.col("_date").alias("quote_date"), nan_to_null("value").alias("value"),
        "received_at")


def clean_quotes(raw: DataFrame) -> DataFrame:
    """One row per quote id with a valid date: parsed date, normalized country."""
    return clean_columns(with_parsed_date(kept_versions(raw)).where(F.col("_date").isNotNull()))


def quarantined_quotes(raw: DataFrame) -> DataFrame:
    """Kept versions whose date text is invalid, all columns raw."""
    parsed = with_parsed_date(kept_versions(raw)).where(F.col("_date").isNull())
    return parsed.select(*CLEAN_COLUMNS)


def checked_versions(raw: DataFrame) -> DataFrame:
    """Kept versions, raw columns plus the parsed date ``_date`` and ``status``
    (``clean`` or ``quarantine``).

    Written once, partitioned by ``status``, it holds both the clean table and the
    quarantine, so the deduplicating shuffle runs once for the two.
    """
    parsed = with_parsed_date(kept_versions(raw))
    status = F.when(F.col("_date").isNotNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    return parsed.withColumn("status", status)


def date_text_report(raw: DataFrame) -> DataFrame:
    """Each distinct date text, its strict parse, validity and raw row count."""
    counts = raw.groupBy("quote_date").agg(F.count(F.lit(1)).alias("n_rows"))
    parsed = parse_day_month_year("quote_date")
    return counts.select("quote_date", parsed.alias("parsed"),
                         parsed.isNotNull().alias("valid"), "n_rows")


def corrections(raw: DataFrame) -> DataFrame:
    """Quote ids with two or more distinct versions: first and final values.

    The raw rows are shuffled once by quote id; the distinct and the grouping then
    run on the same partitions.
    """
    versions = raw.repartition("quote_id").distinct()
    value = F.col("value")
    earliest = F.struct("received_at", value.isNull(), ~F.isnan(value), F.negative(value))
    latest = F.struct("received_at", "value")
    agg = versions.groupBy("quote_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min_by("value", earliest).alias("_first"),
        F.max_by("value", latest).alias("_final"),
        F.max_by("country", latest).alias("_country"))
    return agg.where(F.col("n_versions") >= 2).select(
        "quote_id", country_code("_country").alias("country"), "n_versions",
        "first_received", "last_received", nan_to_null("_first").alias("first_value"),
        nan_to_null("_final").alias("final_value"))


def late_quotes(clean: DataFrame, late_days: int = 7) -> DataFrame:
    """Per country and month: quotes, late quotes, largest delay, last receipt."""
    delay = F.datediff(F.to_date("received_at"), F.col("quote_date"))
    return (clean.withColumn("_delay", delay)
            .groupBy("country", month_start("quote_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_quotes"),
                 F.count_if(F.col("_delay") > late_days).alias("n_late"),
                 F.max("_delay").cast("int").alias("max_delay_days"),
                 F.max("received_at").alias("last_received")))
