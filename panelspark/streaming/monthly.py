"""Monthly mean spreads kept current from the quote stream, at a cost that follows the batch.

The stream keeps a few small records for every quote id: its distinct versions, each with the
month and value it would count for and the time of the batch that brought it. A batch looks up
only the ids it brings. The version that counts is compared with the one that counted before the
batch; where they differ, the old place is taken out of its month's sums and the new one added.
Neither the history of quotes nor other months are read again.

    <table>/totals/slot=0|1    country, month, n_quotes, n_values, sum; batches take turns

The totals are a row per country and month. Batch n reads the slot of batch n - 1 and overwrites
the other, so a batch that is replayed after a failure starts from the same totals again. Sums of
floating-point numbers that are taken out again leave a rounding error of the order of 1e-16 of
what passed through the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark.functions.scalars import country_code, month_start, nan_to_null, parse_day_month_year
from panelspark.operators import series
from panelspark.streaming.quotes import read_arrivals, start

#: Kept versions live on disk; a batch saves its changes alone and doesn't look ids up again to count them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_CHANGE = "country string, month date, n_quotes long, n_values long, _sum double"
_TOTALS = f"{_CHANGE}, batch long"


def versions(raw: DataFrame) -> DataFrame:
    """Every delivered quote as a version: what it is ranked by, which is also where it counts.

    The version received last counts; of several, the greatest value, then the greatest place.
    """
    return raw.select("quote_id", F.struct(
        "received_at", "value", country_code("country").alias("country"),
        month_start(parse_day_month_year("quote_date")).alias("month")).alias("version"))


def changes(arrivals: DataFrame) -> DataFrame:
    """What each batch of ``versions`` adds to the monthly sums and takes out of them.

    Spark gives all rows of a batch the same current time, also when the batch is replayed.
    """
    now = F.current_timestamp()
    seen = (arrivals.withColumn("batch_time", now).groupBy("quote_id")
            .agg(F.collect_set(F.struct("version", "batch_time")).alias("seen")))
    earlier = F.filter("seen", lambda x: x["batch_time"] != now)
    kept = seen.select(F.array_max(F.transform(earlier, lambda x: x["version"])).alias("old"),
                       F.array_max(F.transform("seen", lambda x: x["version"])).alias("new"))
    old, new = (F.struct(f"{c}.country", f"{c}.month", nan_to_null(f"{c}.value").alias("value")) for c in ("old", "new"))
    signs = F.array(*(F.struct(place.alias("at"), F.lit(sign).cast("long").alias("sign")) for place, sign in ((old, -1), (new, 1))))
    moved = kept.where(~old.eqNullSafe(new)).select(F.inline(signs)).where("at.month is not null")
    value, sign = F.col("at.value"), F.col("sign")
    return moved.select("at.country", "at.month", sign.alias("n_quotes"), F.when(value.isNull(), 0).otherwise(sign).alias("n_values"),
                        F.coalesce(sign * value, F.lit(0.0)).alias("_sum"))


def _slot(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/totals/slot={batch_id % 2}"


def _write(totals: DataFrame, table_dir: str, batch_id: int) -> None:
    """One file for the totals of a batch, with a row without country that marks the batch."""
    mark = totals.sparkSession.createDataFrame([(batch_id,)], "batch long")
    (totals.withColumn("batch", F.lit(batch_id).cast("long")).unionByName(mark, allowMissingColumns=True)
     .coalesce(1).write.mode("overwrite").parquet(_slot(table_dir, batch_id)))


def _add_changes(table_dir: str):
    def handle(moved: DataFrame, batch_id: int) -> None:
        spark = moved.sparkSession
        if batch_id == 0:  # totals of an earlier stream into this folder don't count
            _write(spark.createDataFrame([], _CHANGE), table_dir, -1)
        before = spark.read.schema(_TOTALS).parquet(_slot(table_dir, batch_id - 1)).where("month is not null")
        after = before.drop("batch").unionByName(moved).groupBy("country", "month").agg(
            *(F.sum(name).alias(name) for name in ("n_quotes", "n_values", "_sum")))
        _write(after.where("n_quotes > 0"), table_dir, batch_id)
    return handle


def monthly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Regular monthly means per country as of the last finished batch."""
    totals = spark.read.schema(_TOTALS).parquet(_slot(table_dir, 0), _slot(table_dir, 1))
    last = totals.agg(F.max("batch")).first()[0]
    return series.means_of(totals.where((F.col("batch") == last) & F.col("month").isNotNull()))


def start_monthly_stream(spark: SparkSession, input_dir: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = False,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start keeping monthly means of the quotes that arrive in ``input_dir``.

    ``checkpoint_dir`` holds the kept versions; it must be on storage every node can reach.
    """
    arrivals = versions(read_arrivals(spark, input_dir, max_files_per_trigger))
    writer = changes(arrivals).writeStream.outputMode("update").foreachBatch(_add_changes(table_dir))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():  # a query takes its settings from the session when it starts
        spark.conf.set(name, value)
    try:
        return start(writer, checkpoint_dir, available_now, processing_time)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
