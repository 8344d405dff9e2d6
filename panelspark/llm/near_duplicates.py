"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift them.

A document is the set of its distinct five-word shingles. Documents whose sets have a
Jaccard similarity of at least ``percent`` are linked, and linked documents form a
component of which the smallest id is kept.

1024 MinHash samples describe a set. The first 80, in bands of four, name the buckets in
which similar sets meet; a pair at 0.85 misses all twenty buckets about once in three
million, one at 0.8 about once in 38,000. All samples are folded into an odd sketch, a bitmap of parities: the XOR of two
sketches counts the samples in which they differ, which is precise where the similarity
is high, so nearly all pairs below the limit are dropped without reading their sets.
What is left is confirmed on the full sets.

No bucket is expanded into all its pairs. Equal sets are one node from the start. In each
round every bucket ties its members to one of them, chosen anew, so a large group soon
hangs together. Only members that are still in different components when few such pairs
are left, or after the last round, are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.graph import connected_components
from panelspark.llm.text import lower_ascii, mix, random_words, text_blocks, window_hashes, word_hashes, word_spans
from panelspark.session import materialize, ship_package

SHINGLE_WORDS = 5
SAMPLES = 1024
BANDS, ROWS = 20, 4
SKETCH_BITS = 2048
#: Standard deviations above the average in which sketches at the limit may differ, in all bits and in half of them.
DEVIATIONS, DEVIATIONS_IN_HALF = 4.17, 4.93
#: Rounds of ties to one member of each bucket, and the open pairs a document may leave for the last step.
STAR_ROUNDS, PAIRS_FOR_EACH = 2, 5

_SKETCH = "doc_id long, row_key long, n_shingles long, set_id binary, bands array<long>, sketch array<long>"
_FACTORS = (random_words(21, SAMPLES) >> np.uint64(31)).astype(np.uint32) | np.uint32(1)
_SHIFTS = random_words(22, SAMPLES).astype(np.uint32)
_BAND_FACTORS = random_words(23, ROWS)
_SET_SEEDS = random_words(24, 2)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, bounds)
    codes = word_hashes(data, starts, ends)
    windows = window_hashes(codes, SHINGLE_WORDS)
    out = []
    for first, last in zip(rows[:-1], rows[1:]):
        if last - first >= SHINGLE_WORDS:
            out.append(np.unique(windows[first:last - SHINGLE_WORDS + 1]))
        elif last > first:
            out.append(window_hashes(codes[first:last], int(last - first)) + np.uint64(last - first))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the sampled hash functions over one set."""
    low, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 256):
        np.minimum(least, ((low[at:at + 256, None] ^ _SHIFTS) * _FACTORS).min(axis=0), out=least)
    return least


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = np.arange(SAMPLES, dtype=np.uint64)
    for batch, data, bounds in text_blocks(batches):
        sets = shingle_sets(data, bounds)
        least = np.stack([minhash(s) for s in sets]).astype(np.uint64)
        used = least[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS)
        bands = mix((used * _BAND_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        spots = (mix(least + (order << np.uint64(32))) % np.uint64(SKETCH_BITS)).astype(np.int64)
        spots += SKETCH_BITS * np.arange(len(sets))[:, None]
        odd = np.bincount(spots.ravel(), minlength=SKETCH_BITS * len(sets)).astype(np.uint8) & 1
        odd = np.packbits(odd).view(np.int64).reshape(len(sets), -1)
        names = np.stack([[mix(s ^ seed).sum(dtype=np.uint64) for seed in _SET_SEEDS] for s in sets]).astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([n.tobytes() for n in names], pa.binary()),
             pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
             pa.array(list(odd), pa.list_(pa.int64()))],
            ["doc_id", "row_key", "n_shingles", "set_id", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, bounds in text_blocks(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([s.view(np.int64) for s in shingle_sets(data, bounds)], pa.list_(pa.int64()))],
            ["set_id", "shingles"])


def most_different(bits: int, percent: int, deviations: float) -> int:
    """In how many of the given ``bits`` the sketches of sets at ``percent`` % may differ.

    A sample that differs flips two random bits, so the chance that one bit, or one of two,
    stays even is a power of the number of samples.
    """
    same = percent / 100
    one, two = ((same + (1 - same) * (1 - 2 * k / SKETCH_BITS) ** 2) ** SAMPLES for k in (1, 2))
    variance = (bits + bits * (bits - 1) * two - (bits * one) ** 2) / 4
    return int(bits * (1 - one) / 2 + deviations * max(variance, 0) ** 0.5)


def _sketches_agree(a: str, b: str, percent: int) -> Column:
    """Whether two sketches differ in few enough bits; their first halves turn most pairs down."""
    half = reduce(add, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 128)))
    bits = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    return ((half <= most_different(SKETCH_BITS // 2, percent, DEVIATIONS_IN_HALF))
            & (bits <= most_different(SKETCH_BITS, percent, DEVIATIONS)))


def _open_pairs(rest: DataFrame) -> int:
    """How many pairs of a bucket lie in different components."""
    size = F.col("size").cast("double")
    inside = rest.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("size"))
    pairs = inside.groupBy("bucket").agg(((F.sum(size) * F.sum(size) - F.sum(size * size)) / 2).alias("pairs"))
    return pairs.agg(F.coalesce(F.sum("pairs"), F.lit(0.0))).first()[0]


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets are at least ``percent`` % similar.

    Returns one row per row of ``docs``: doc_id, row_key (a hash of id and text),
    n_shingles, component_id (the smallest doc_id reachable over links) and kept (whether
    that is the row's own id). A null
    text, or one without words, has no shingles and is alone. Rows that repeat an id are
    judged by their own texts; a null id never names a component unless it is alone.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row_key"), text.alias("text"))
    sketches = materialize(rows.mapInArrow(_sketches, _SKETCH), "sketches")
    nodes = materialize(
        sketches.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "nodes")
    entries = nodes.select("set_id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    members = materialize(entries.join(shared, "bucket"), "members")
    wanted = rows.join(nodes.join(members, "set_id", "left_semi").select("row_key", "set_id"), "row_key")
    sets = materialize(wanted.select("set_id", "text").mapInArrow(_sets, "set_id binary, shingles array<long>"), "sets")

    sketch_a = nodes.select(F.col("set_id").alias("a"), F.col("sketch").alias("p"))
    sketch_b = nodes.select(F.col("set_id").alias("b"), F.col("sketch").alias("q"))
    links, rest = None, members.withColumn("label", F.col("set_id"))
    for turn in range(STAR_ROUNDS):
        hub = F.min_by(F.struct("set_id", "label"), F.xxhash64("set_id", "bucket", F.lit(turn)))
        stars = (rest.join(rest.groupBy("bucket").agg(hub.alias("hub")), "bucket").where("label <> hub.label")
                 .select(F.col("hub.set_id").alias("a"), F.col("set_id").alias("b")).distinct()
                 .join(sketch_a, "a").join(sketch_b, "b").where(_sketches_agree("p", "q", percent)))
        found = _confirmed(stars.select("a", "b"), sets, percent)
        links = materialize(links.unionByName(found) if links else found, "links")
        labels = connected_components(links)
        labelled = (members.join(labels, members.set_id == labels.node, "left")
                    .select("bucket", "set_id", F.coalesce("label", "set_id").alias("label")))
        open_buckets = (labelled.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y"))
                        .where("x <> y").select("bucket"))
        rest = materialize(labelled.join(open_buckets, "bucket"), "open")
        if _open_pairs(rest) <= PAIRS_FOR_EACH * sketches.count():
            break
    rest = rest.join(nodes.select("set_id", "sketch", "bands"), "set_id")
    left = rest.select("bucket", F.col("set_id").alias("a"), F.col("label").alias("la"), F.col("sketch").alias("p"), F.col("bands").alias("ba"))
    right = rest.select("bucket", F.col("set_id").alias("b"), F.col("label").alias("lb"), F.col("sketch").alias("q"), F.col("bands").alias("bb"))
    first_shared = F.element_at(F.array_intersect("ba", "bb"), 1)
    across = (left.join(right, (left.bucket == right.bucket) & (F.col("a") < F.col("b")) & (F.col("la") != F.col("lb"))
                        & _sketches_agree("p", "q", percent) & (first_shared == left.bucket))
              .select("a", "b"))
    labels = connected_components(links.unionByName(_confirmed(across, sets, percent)))

    named = nodes.join(labels, nodes.set_id == labels.node, "left").select(
        "set_id", "doc_id", F.coalesce("label", "set_id").alias("label"))
    least = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    components = named.join(least, "label").select("set_id", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "row_key", "n_shingles", "set_id").join(components, "set_id", "left")
            .select("doc_id", "row_key", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))
