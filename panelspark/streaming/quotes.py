"""Continuous ingestion of spread quotes with Structured Streaming.

Quotes arrive as Parquet files in an input folder, in any order and batching. Each
micro-batch is written raw to ``<table>/log/batch=<id>``, overwriting that folder.
Spark's checkpoint records which batch ids have been committed; after a stop or a lost
executor the uncommitted batch is replayed with the same id and the same files, so the
overwrite makes the replay idempotent: nothing lost, nothing twice.

The clean table is the log read through the same rule as the batch ingest: per
quote id the version received last (ties: greatest value), valid dates only. It
is an upsert by quote id resolved at read time (merge on read): a later delivery
replaces a row only when its ``received_at`` is later, and repeated deliveries
change nothing. ``compact`` rewrites the log as one snapshot to bound read cost.
Monthly means have a stream of their own, ``panelspark.streaming.monthly``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from panelspark.operators import quotes

QUOTE_SCHEMA = StructType([
    StructField("quote_id", LongType()), StructField("country", StringType()),
    StructField("instrument", StringType()), StructField("source", StringType()),
    StructField("quote_date", StringType()), StructField("value", DoubleType()),
    StructField("received_at", TimestampNTZType()),
])


def log_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/log"


def read_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return (spark.read.schema(QUOTE_SCHEMA).option("recursiveFileLookup", "true")
            .parquet(log_path(table_dir)))


def clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean quote table: one row per valid quote id, latest version."""
    return quotes.clean_quotes(read_log(spark, table_dir))


def quarantine_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kept versions whose date text is invalid, raw."""
    return quotes.quarantined_quotes(read_log(spark, table_dir))


def read_arrivals(spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of raw quotes from the Parquet files that arrive in ``input_dir``."""
    reader = spark.readStream.schema(QUOTE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def start(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool = False,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that takes what is there and ends, or runs at an interval."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_quote_stream(spark: SparkSession, input_dir: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = False,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the ingestion stream from ``input_dir`` into ``table_dir``.

    ``checkpoint_dir`` must be on storage every node can reach; restarting with the
    same checkpoint resumes after the last committed batch.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path(table_dir)}/batch={batch_id}")

    stream = read_arrivals(spark, input_dir, max_files_per_trigger)
    return start(stream.writeStream.foreachBatch(append), checkpoint_dir, available_now, processing_time)


def compact(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Write the kept version of every quote id (valid or not) as one snapshot.

    Readers can switch to ``out_dir``; the log is left in place for the stream.
    """
    kept = quotes.kept_versions(read_log(spark, table_dir))
    kept.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
