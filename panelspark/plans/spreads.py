"""Spread quote ingestion and monthly series, as queries over a folder of tables.

    spread_quotes -> dedup by quote id -> strict date parse -> clean quotes
        -> monthly means per country (empty months NULL) -> series steps

Every function takes a SparkSession and the folder holding ``spread_quotes`` and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.scalars import month_start
from panelspark.operators import quotes, series
from panelspark.operators.medians import exact_medians
from panelspark.session import materialize
from panelspark.sources import tables


def raw_quotes(spark: SparkSession, root: str) -> DataFrame:
    return tables.spread_quotes(spark, root)


def spread_quote_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean quotes: one row per quote id with a valid date."""
    return quotes.clean_quotes(raw_quotes(spark, root))


def spread_quote_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Kept quote versions whose date text cannot be parsed, raw."""
    return quotes.quarantined_quotes(raw_quotes(spark, root))


def quote_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct date text with its strict parse."""
    return quotes.date_text_report(raw_quotes(spark, root))


def spread_quote_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Quote ids delivered again with changes: first and final values."""
    return quotes.corrections(raw_quotes(spark, root))


def late_quote_report(spark: SparkSession, root: str, late_days: int = 7) -> DataFrame:
    """Late arrivals per country and month of the clean quotes."""
    return quotes.late_quotes(spread_quote_ingest(spark, root), late_days)


def monthly_spread_means(spark: SparkSession, root: str) -> DataFrame:
    """Regular monthly mean series per country, empty months NULL."""
    return series.monthly_means(spread_quote_ingest(spark, root))


def stored_monthly_spread_means(spark: SparkSession, root: str) -> DataFrame:
    """``monthly_spread_means`` written once to the session's shared store.

    Diagnostics, backtests and models read the series in many branches of one
    plan; the stored table (a few hundred rows per country) keeps each of those
    branches from re-reading and de-duplicating the raw quotes.
    """
    return materialize(monthly_spread_means(spark, root), "monthly-spreads")


def spread_countries(spark: SparkSession, root: str) -> DataFrame:
    """Countries with spread series: span and size."""
    return series.country_spans(spread_quote_ingest(spark, root))


def selected_country_series(spark: SparkSession, root: str, countries: list[str]) -> DataFrame:
    """Monthly series of the listed countries only."""
    return series.select_countries(monthly_spread_means(spark, root), countries)


def spread_differences(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Lag-k differences of each monthly series."""
    return series.differences(monthly_spread_means(spark, root), k)


def spread_tail_months(spark: SparkSession, root: str, n: int = 72) -> DataFrame:
    """The last n months of each series."""
    return series.tail_months(monthly_spread_means(spark, root), n)


def monthly_spread_filled(spark: SparkSession, root: str) -> DataFrame:
    """Monthly series with empty months filled forward."""
    return series.fill_forward(monthly_spread_means(spark, root))


def forecast_future_months(spark: SparkSession, root: str, periods: int = 36) -> DataFrame:
    """History months plus the next ``periods`` month starts per country."""
    return series.future_months(monthly_spread_means(spark, root), periods)


def spread_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of the quotes per country.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so a
    country with a large share of the quotes is summarized in parallel and only
    the summaries are shuffled. Accuracy 10000 bounds the rank error by n/10000.
    """
    clean = spread_quote_ingest(spark, root).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], 10000)
    return (clean.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select("country", "n_values", F.col("_q")[0].alias("p05"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))


def instrument_count_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct instruments per country and year (HyperLogLog++).

    A relative standard deviation of 0.01 keeps every estimate well inside 5%.
    """
    clean = spread_quote_ingest(spark, root)
    return clean.groupBy("country", F.year("quote_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.approx_count_distinct("instrument", 0.01).alias("approx_instruments"))


def last_year_spreads(monthly: DataFrame, months: int = 12) -> DataFrame:
    """Latest month and the mean of non-null means over the last ``months`` rows."""
    w = Window.partitionBy("country").orderBy(F.col("month").desc())
    tail = monthly.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= months)
    return tail.groupBy("country").agg(F.max("month").alias("last_month"),
                                       F.avg("mean_value").alias("spread_12m"))


def suspect_spread_quotes(spark: SparkSession, root: str, factor: float = 5.0) -> DataFrame:
    """Quotes at least ``factor`` times above or below the median of their country's month.

    Such values are often typing errors, like a slipped decimal point. Months with fewer than
    three values, or whose median isn't positive, aren't judged.
    """
    clean = spread_quote_ingest(spark, root).where("value is not null")
    values = materialize(clean.select("quote_id", "country", month_start("quote_date").alias("month"), "value"), "quote-values")
    medians = exact_medians(values, ["country", "month"], "value").where("n_values >= 3 and median > 0")
    ratio = F.col("value") / F.col("median")
    return (values.join(medians, ["country", "month"]).where((ratio >= factor) | (ratio <= 1 / factor))
            .select("quote_id", "country", "month", "value", F.col("median").alias("month_median"), ratio.alias("ratio")))
