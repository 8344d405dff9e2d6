"""From raw documents to packed training sequences.

Stages run in order; each takes a session, the documents kept so far and the folder of the
input tables. What a stage returns is written as Parquet and read again for the next one.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.credentials import find_secrets, masked
from panelspark.llm.decontamination import find_contamination
from panelspark.llm.near_duplicates import near_duplicates
from panelspark.llm.packing import pack_documents
from panelspark.llm.quality import CUT, fit_quality, quality_score
from panelspark.session import materialize


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    return docs.where(quality_score(fit_quality(docs, labels))("text") >= CUT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (80 % similar), the one with the smallest id."""
    kept = near_duplicates(docs, percent=80).where("kept").groupBy("row_key").agg(F.lit(True).alias("found"))
    keyed = docs.withColumn("_row_key", _row_key())
    return keyed.join(kept, keyed["_row_key"] == kept["row_key"], "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark question, be it with other numbers, names or units."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text")
    leaks = find_contamination(docs, benchmark).select("row_key").distinct()
    return docs.join(leaks, _row_key() == leaks["row_key"], "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret and ``n_chars`` to match."""
    found = find_secrets(docs).where(F.size("spans") > 0).select("row_key", "spans").dropDuplicates(["row_key"])
    text = F.when(F.col("spans").isNull(), docs["text"]).otherwise(masked(docs["text"], F.col("spans")))
    changed = docs.join(found, _row_key() == found["row_key"], "left").withColumn("masked_text", text)
    columns = {"text": F.col("masked_text"),
               "n_chars": F.when(F.col("spans").isNull(), docs["n_chars"]).otherwise(F.length("masked_text"))
               .cast(docs.schema["n_chars"].dataType)}
    return changed.select(*(columns.get(c, docs[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token sequences of equal length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
