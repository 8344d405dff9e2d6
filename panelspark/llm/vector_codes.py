"""Compress vectors to one byte for each of their parts, by exact integer arithmetic.

Components become integers, and every part of a vector is replaced by the index of the nearest
of up to 256 entries in that part's codebook. Distances are exact whatever the hardware: integers
are split into limbs so small that a float64 matrix product of limbs stays below 2**53, where
floats hold every integer, and the products are recombined as 64-bit integers. So ties are real
ties, and the first entry wins them on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialize, ship_package

ENTRIES = 256
#: Vectors whose distances are computed at a time.
CHUNK = 4096

Labelled = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def largest_component(width: int) -> int:
    """The largest integer whose squared distances over ``width`` components fit in 64 bits."""
    return int(((2**63 - 1) // max(width, 1)) ** 0.5) // 2 - 1


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of int64 matrices, exact as long as the result fits in 64 bits."""
    width = (53 - max(a.shape[1], 1).bit_length()) // 2
    most = max(int(np.abs(a).max(initial=0)), int(np.abs(b).max(initial=0)))
    count = max(-(-most.bit_length() // width), 1)

    def limbs(x: np.ndarray) -> list[np.ndarray]:
        sign, size = np.sign(x), np.abs(x)
        return [(sign * (size >> (width * i) & ((1 << width) - 1))).astype(np.float64) for i in range(count)]

    out = np.zeros((len(a), len(b)), dtype=np.int64)
    right = limbs(b)
    for i, x in enumerate(limbs(a)):
        for j, y in enumerate(right):
            out += (x @ y.T).astype(np.int64) << (width * (i + j))
    return out


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each row, the first on ties, and its squared distance."""
    index, error = np.zeros(len(parts), dtype=np.int64), np.zeros(len(parts), dtype=np.int64)
    lengths = (codebook * codebook).sum(axis=1)
    for at in range(0, len(parts), CHUNK):
        x = parts[at:at + CHUNK]
        distance = lengths - 2 * exact_products(x, codebook)
        index[at:at + CHUNK] = best = distance.argmin(axis=1)
        error[at:at + CHUNK] = distance[np.arange(len(x)), best] + (x * x).sum(axis=1)
    return index, error


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _to_integers(scale: int, width: int, parts: int) -> Labelled:
    most = largest_component(width // parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.clip(np.floor(_matrix(batch.column(2), width) * scale), -most, most).astype(np.int64)
            bounds = pa.array(np.arange(len(whole) + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(bounds, pa.array(whole.ravel()))],
                                             ["vec_id", "label", "v"])
    return run


def _sums(codebooks: list[np.ndarray], width: int) -> Labelled:
    """For each part and entry: how many parts are nearest to it, and their sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = width // len(codebooks)
        for batch in batches:
            x = _matrix(batch.column(0), width)
            for part, codebook in enumerate(codebooks):
                own = x[:, part * each:(part + 1) * each]
                index, _ = nearest_entries(own, codebook)
                order = np.argsort(index, kind="stable")
                used, start, count = np.unique(index[order], return_index=True, return_counts=True)
                total = np.add.reduceat(own[order], start, axis=0) if len(used) else own[:0]
                keys = np.repeat(used, each), np.tile(np.arange(each), len(used)), np.repeat(count, each)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys[0]), part)), *map(pa.array, keys), pa.array(total.ravel())],
                                                 ["part", "entry", "place", "n", "total"])
    return run


def _codes(codebooks: list[np.ndarray], width: int) -> Labelled:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = width // len(codebooks)
        for batch in batches:
            x = _matrix(batch.column(2), width)
            found = [nearest_entries(x[:, i * each:(i + 1) * each], book) for i, book in enumerate(codebooks)]
            codes = np.column_stack([index for index, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array([sum(map(int, row)) for row in zip(*(error for _, error in found))], pa.decimal128(38, 0))],
                ["vec_id", "label", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, parts: int = 4, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """A code for each vector, and the codebook of each part (entries in rows).

    ``vectors`` has vec_id, embedding (an array of numbers) and label; other columns are
    ignored. A component x counts as floor(``scale`` * x). Each codebook starts with that part of
    the 256 vectors with the smallest ids, and ``rounds`` times every entry moves to the mean
    of the parts nearest to it, rounded down; an entry that none is nearest to stays.

    Returns vec_id, label, code (a byte for each part) and error, the squared distance between
    the vector and what its code stands for. Left out are vectors that are null or hold null
    or non-finite components, and those with another length than the first; that length must be
    a multiple of ``parts``. Components so large that an error could pass 64 bits count as the
    largest that can't. Ids may repeat: each row has a code of its own. An empty table gives no
    rows and empty codebooks.

    The driver only sees the codebooks and their sums, whose size the data doesn't change.
    """
    ship_package(vectors.sparkSession)
    v = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", "label", v.alias("v")).where(
        F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "v").select(F.size("v")).first()
    width = first[0] if first else 0
    if width % parts:
        raise ValueError(f"vectors of length {width} can't be cut into {parts} equal parts")
    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    whole = materialize(rows.where(F.size("v") == width).mapInArrow(
        _to_integers(scale, width, parts), f"vec_id {types['vec_id']}, label {types['label']}, v array<long>"), "vectors")
    start = whole.orderBy(F.asc_nulls_last("vec_id"), "v").select("v").limit(ENTRIES).collect()
    each = width // parts
    entries = np.array([row.v for row in start], dtype=np.int64).reshape(len(start), width)
    codebooks = [entries[:, i * each:(i + 1) * each].copy() for i in range(parts)]
    for _ in range(rounds if len(entries) and width else 0):
        sums = (whole.select("v").mapInArrow(_sums(codebooks, width), "part long, entry long, place long, n long, total long")
                .groupBy("part", "entry", "place").agg(F.sum("n"), F.sum(F.col("total").cast("decimal(28,0)"))))
        for part, entry, place, count, total in sums.collect():
            codebooks[part][entry, place] = int(total) // count
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code binary, error decimal(38,0)"
    return whole.mapInArrow(_codes(codebooks, width), schema), codebooks
