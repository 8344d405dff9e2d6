"""Regular monthly series from clean quotes, and the order-dependent steps on them.

Monthly means are a grouped aggregation with map-side partial aggregation, so a
country holding a large share of the quotes costs no more shuffle than a small
one. Afterwards a series is one row per country and month (a few hundred rows per
country), and every window below is partitioned by country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.scalars import country_code, month_start


def month_stats(clean: DataFrame, *keys: str) -> DataFrame:
    """Per country and month with any quote, and per ``keys``: quotes, valued quotes and their sum."""
    return clean.groupBy(*keys, "country", month_start("quote_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.count("value").alias("n_values"),
        F.sum("value").alias("_sum"))


def monthly_means(clean: DataFrame) -> DataFrame:
    """(country, month, mean_value, n_values); empty months inside the range are NULL."""
    return means_of(month_stats(clean))


def means_of(stats: DataFrame) -> DataFrame:
    """``monthly_means`` from the sums that ``month_stats`` gives.

    Each month with a quote also emits the empty months up to the next month with
    a quote (found with ``lead``), so the regular calendar comes from one pass over
    the monthly aggregates, without a second scan of the quotes to build a grid.
    """
    nxt = F.lead("month").over(Window.partitionBy("country").orderBy("month"))
    last = F.coalesce(F.add_months(F.col("_next"), -1), F.col("month"))
    spread = (stats.withColumn("_next", nxt)
              .select("*", F.explode(F.sequence("month", last, F.expr("INTERVAL 1 MONTH")))
                      .alias("_m")))
    own = F.col("_m") == F.col("month")
    return spread.select(
        "country", F.col("_m").alias("month"),
        F.when(own, F.try_divide(F.col("_sum"),
                                 F.when(F.col("n_values") > 0, F.col("n_values"))))
        .alias("mean_value"),
        F.when(own, F.col("n_values")).otherwise(F.lit(0).cast("bigint")).alias("n_values"))


def country_spans(clean: DataFrame) -> DataFrame:
    """First and last month, quote counts and months with a mean, per country."""
    return month_stats(clean).groupBy("country").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.sum("n_quotes").alias("n_quotes"), F.sum("n_values").alias("n_values"),
        F.count_if(F.col("n_values") > 0).alias("n_months"))


def select_countries(monthly: DataFrame, countries: list[str]) -> DataFrame:
    """Rows of the listed countries (codes trimmed and upper-cased on both sides)."""
    wanted = sorted({c.strip().upper() for c in countries})
    if not wanted:
        return monthly.limit(0)
    return monthly.where(country_code("country").isin(wanted))


def _by_month(partition: str = "country"):
    return Window.partitionBy(partition).orderBy("month")


def differences(monthly: DataFrame, k: int = 1) -> DataFrame:
    """mean_value minus the value k months earlier, from the (k+1)-th month on."""
    if k < 1:
        raise ValueError("k must be a positive number of months")
    w = _by_month()
    prev_month = F.lag("month", k).over(w)
    prev_value = F.lag("mean_value", k).over(w)
    return (monthly.select("country", "month", prev_month.alias("_pm"),
                           (F.col("mean_value") - prev_value).alias("diff_value"))
            .where(F.col("_pm") == F.add_months("month", -k))
            .select("country", "month", "diff_value"))


def tail_months(monthly: DataFrame, n: int = 72) -> DataFrame:
    """Each country's last min(n, length) months; pos 1 is the latest."""
    w = Window.partitionBy("country").orderBy(F.col("month").desc())
    return (monthly.withColumn("pos", F.row_number().over(w).cast("int"))
            .where(F.col("pos") <= n).select("country", "month", "mean_value", "pos"))


def fill_forward(monthly: DataFrame) -> DataFrame:
    """filled_value: the mean, else the latest earlier non-null mean of the country."""
    w = _by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = F.last("mean_value", ignorenulls=True).over(w)
    return (monthly.select("country", "month", "mean_value", filled.alias("filled_value"))
            .withColumn("was_filled", F.col("mean_value").isNull()
                        & F.col("filled_value").isNotNull()))


def future_months(monthly: DataFrame, periods: int = 36) -> DataFrame:
    """History months with a mean plus the next ``periods`` month starts."""
    history = monthly.where(F.col("mean_value").isNotNull()).select("country", "month")
    last = history.groupBy("country").agg(F.max("month").alias("_last"))
    ahead = last.select("country", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_i"),
                        "_last").select(
        "country", F.add_months("_last", F.col("_i")).alias("month"))
    return (history.withColumn("is_future", F.lit(False))
            .unionByName(ahead.withColumn("is_future", F.lit(True))))


def valued_series(monthly: DataFrame) -> DataFrame:
    """Months with a non-null mean, as (country, month, value)."""
    return (monthly.where(F.col("mean_value").isNotNull())
            .select("country", "month", F.col("mean_value").alias("value")))


def series_profile(monthly: DataFrame) -> DataFrame:
    """Per country: months, missing months and whether all means are equal."""
    return monthly.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("mean_value").alias("n_months"),
        F.count_if(F.col("mean_value").isNull()).alias("n_missing"),
        (F.min("mean_value") == F.max("mean_value")).alias("is_constant"))


def eligible_series(monthly: DataFrame, min_months: int) -> DataFrame:
    """Rows of series with no null month, at least ``min_months`` and not constant.

    Decided by window aggregates over each country, so the series are not read twice.
    """
    w = Window.partitionBy("country")
    ok = ((F.count_if(F.col("mean_value").isNull()).over(w) == 0)
          & (F.count(F.lit(1)).over(w) >= min_months)
          & (F.min("mean_value").over(w) != F.max("mean_value").over(w)))
    return (monthly.withColumn("_ok", ok).where("_ok")
            .select("country", "month", F.col("mean_value").alias("value")))


def series_arrays(valued: DataFrame) -> DataFrame:
    """One row per series: its months and values as date-ordered arrays.

    A series holds one value per month, so an array is a few hundred elements
    whatever the number of quotes behind it.
    """
    ordered = F.array_sort(F.collect_list(F.struct("month", "value")))
    return (valued.groupBy("country").agg(ordered.alias("_s"))
            .select("country", F.col("_s.month").alias("months"),
                    F.col("_s.value").alias("values")))
