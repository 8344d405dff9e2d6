"""A store of clean quotes that a new delivery updates in place.

The store holds one version of every quote id, in ranges of ids, and beside each range the
monthly sums of its clean quotes. A delivery reads and rewrites only the ranges its ids fall in;
their sums are taken anew, so nothing is ever subtracted and no error adds up. Monthly means are
sums over the ranges, a table of a few thousand rows for a million quotes.

    <store>/quotes/range=<n>   kept versions, raw columns with parsed date and status
    <store>/sums/range=<n>     country, month, n_quotes, n_values and sum of the range's clean quotes

Delivering the same rows again changes nothing, so an interrupted run is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.scalars import country_code, month_start, nan_to_null
from panelspark.operators import quotes, series
from panelspark.session import materialize

#: Ids in a range. The default makes 64 ranges of ids spread over all positive 64-bit numbers; where
#: ids count up instead, a million or so lets a delivery of new quotes touch the last ranges only.
IDS_PER_RANGE = 2**57

_QUOTES = ("quote_id long, country string, instrument string, source string, quote_date string, value double, "
           "received_at timestamp_ntz, _date date, status string, range long")
_SUMS = "country string, month date, n_quotes long, n_values long, _sum double, range long"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, empty before the first delivery."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _write(table: DataFrame, path: str) -> None:
    (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("range").parquet(path))


def stored_clean(spark: SparkSession, store: str) -> DataFrame:
    """One row for each stored quote id with a valid date."""
    return quotes.clean_columns(_read(spark, f"{store}/quotes", _QUOTES).where("status = 'clean'"))


def stored_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Stored quotes whose date text is invalid, raw."""
    return _read(spark, f"{store}/quotes", _QUOTES).where("status = 'quarantine'").select(*quotes.CLEAN_COLUMNS)


def stored_monthly_means(spark: SparkSession, store: str) -> DataFrame:
    """Regular monthly means per country, from the stored sums."""
    return series.means_of(_totals(_read(spark, f"{store}/sums", _SUMS)))


def _totals(sums: DataFrame) -> DataFrame:
    return sums.where("month is not null").groupBy("country", "month").agg(
        F.sum("n_quotes").alias("n_quotes"), F.sum("n_values").alias("n_values"), F.sum("_sum").alias("_sum"))


def _place(date: str) -> Column:
    """The month, and the value, for which a raw quote with the parsed ``date`` counts."""
    return F.struct(country_code("country").alias("country"), month_start(date).alias("month"), nan_to_null("value").alias("value"))


def merge_delivery(delivery: DataFrame, store: str, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Bring the store up to date with ``delivery`` (raw quotes) and list the months that changed.

    Returns country, month, old_mean, new_mean, old_n and new_n for every month whose clean quotes
    differ, be it by a value, a new quote, or one that moved away. The driver only sees the numbers
    of the ranges touched. A store keeps the ``ids_per_range`` it began with.
    """
    spark = delivery.sparkSession
    raw = delivery.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    raw = raw.select(*quotes.CLEAN_COLUMNS, F.floor(F.col("quote_id") / ids_per_range).alias("range"))
    touched = [row[0] for row in raw.select("range").distinct().collect()]
    inside = F.col("range").isin(touched)
    # A quote and its stored version meet in one shuffle by ranges of ids, which is also the order of the store.
    stored = _read(spark, f"{store}/quotes", _QUOTES).where(inside)
    stored = stored.withColumn("old", F.when(F.col("status") == "clean", _place("_date"))).drop("_date", "status")
    both = stored.unionByName(raw, allowMissingColumns=True).repartitionByRange("quote_id")
    both = both.withColumn("old", F.max("old").over(Window.partitionBy("quote_id")))
    after = materialize(quotes.checked_versions(both), "merged-quotes")

    by_range = quotes.clean_columns(after.where("status = 'clean'")).withColumn("range", F.floor(F.col("quote_id") / ids_per_range))
    marks = spark.createDataFrame([(n,) for n in touched], "range long")  # a range without clean quotes is emptied
    sums = materialize(series.month_stats(by_range, "range").unionByName(marks, allowMissingColumns=True).repartition("range"), "merged-sums")

    moved = after.withColumn("new", F.when(F.col("status") == "clean", _place("_date"))).where(~F.col("old").eqNullSafe(F.col("new")))
    months = (moved.select(F.explode(F.array("old", "new")).alias("at")).where("at is not null")
              .select("at.country", "at.month").distinct())
    held = _read(spark, f"{store}/sums", _SUMS)
    old, new = _totals(held), _totals(held.where(~inside).unionByName(sums.select(*held.columns)))

    def means(totals: DataFrame, name: str) -> DataFrame:
        return totals.select("country", "month", F.when(F.col("n_values") > 0, F.try_divide("_sum", "n_values")).alias(f"{name}_mean"),
                             F.col("n_values").alias(f"{name}_n"))

    changes = months.join(means(old, "old"), ["country", "month"], "left").join(means(new, "new"), ["country", "month"], "left")
    changes = materialize(changes.select("country", "month", "old_mean", "new_mean", F.coalesce("old_n", F.lit(0)).alias("old_n"),
                                         F.coalesce("new_n", F.lit(0)).alias("new_n")), "changed-months")
    _write(after.drop("old"), f"{store}/quotes")
    _write(sums, f"{store}/sums")
    return changes
