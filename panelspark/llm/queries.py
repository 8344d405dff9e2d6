"""The operators with production parameters, each over its whole table.

Every function takes a session and the folder that holds the tables as Parquet, runs one
operator over all rows and adds the digests by which results can be compared.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.collocations import mine_collocations
from panelspark.llm.credentials import STRONG, find_secrets
from panelspark.llm.decontamination import find_contamination
from panelspark.llm.fingerprints import fingerprints_after_edits
from panelspark.llm.language import fit_language, predicted_language
from panelspark.llm.near_duplicates import near_duplicates
from panelspark.llm.neighbours import nearest_neighbours
from panelspark.llm.packing import pack_documents
from panelspark.llm.passages import remove_repeated_passages
from panelspark.llm.personal_data import KINDS, find_personal_data
from panelspark.llm.phrases import remove_repeated_phrases
from panelspark.llm.quality import CUT, fit_quality, quality_score
from panelspark.llm.vector_codes import compress_vectors
from panelspark.session import materialize


def _table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet").select(*columns)


def _fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels outside fold 0 of 5."""
    docs = _table(spark, root, "documents", "doc_id", "text")
    labels = _table(spark, root, "labels", "doc_id", "quality").where(_fold(5) != 0)
    score = quality_score(fit_quality(docs, labels))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(_table(spark, root, "documents", "doc_id", "text"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document, at a similarity of 85 %."""
    return near_duplicates(_table(spark, root, "documents", "doc_id", "text"), percent=85).drop("row_key")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents outside fold 1 of 3."""
    docs = _table(spark, root, "documents", "doc_id", "text", "lang")
    predicted = predicted_language(fit_language(docs.where(_fold(3) != 1)))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), predicted("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def _span_digests(spans: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the base kinds, a checksum of their spans, and all spans as text."""
    def listed(values: Column) -> Column:
        return F.array_join(F.transform(values, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return spans.select("doc_id", *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    found = find_secrets(_table(spark, root, "documents", "doc_id", "text"))
    return _span_digests(found, tuple(kind.name for kind in STRONG))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return _span_digests(find_personal_data(_table(spark, root, "documents", "doc_id", "text")), KINDS)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other values."""
    return find_contamination(_table(spark, root, "documents", "doc_id", "text"),
                              _table(spark, root, "benchmark", "item_id", "text")).drop("row_key")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest_neighbours(_table(spark, root, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)


def repeated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the words of 20-word windows that stand earlier."""
    left = remove_repeated_phrases(_table(spark, root, "documents", "doc_id", "text"), size=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the bytes of 100-byte strings that stand earlier."""
    left = remove_repeated_passages(_table(spark, root, "documents", "doc_id", "text"), size=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return mine_collocations(_table(spark, root, "documents", "lang", "text"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document, and of its text with the last quarter overwritten."""
    found = fingerprints_after_edits(_table(spark, root, "documents", "doc_id", "text"))
    as_text = {name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")}
    return found.withColumns(as_text)


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """A four-byte code for every vector, with errors summed by label and a checksum of the codebooks."""
    coded, codebooks = compress_vectors(_table(spark, root, "embeddings", "vec_id", "embedding", "label"))
    coded = materialize(coded, "vector-codes")
    # A third of all vectors may share a label, so labels are summed first and joined back.
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), F.col("error").cast("long").alias("error"),
        F.expr("try_cast(label_error AS long)").alias("label_error"), F.lit(digest).alias("codebooks_sha256"))
