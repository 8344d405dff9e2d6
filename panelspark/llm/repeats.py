"""Shared steps of the two operators that remove repeated passages.

Both ask which windows of a fixed length also start earlier in the corpus. To move little
data, a window is represented by its anchor, the short phrase inside it with the smallest
hash. Equal windows have equal anchors, and neighbouring windows mostly share one, so the
anchors of a text are few. Only windows whose anchor recurs anywhere are looked at closely.

Documents are dealt into blocks of bounded size. A block counts each thing once before it
is compared with the other blocks, so no phrase, however common, gives a task more entries
than there are blocks. Entries travel as arrays, one row for each block and bucket of keys.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.text import array_blocks, mix, random_words

BLOCK_BYTES = 8_000_000
#: Text whose keys make up one bucket.
BUCKET_BYTES = 32_000_000
#: Text that is hashed at a time, so that the work stays in the processor's cache.
CHUNK_BYTES = 128 << 10

ENTRIES = "bucket int, block int, keys array<long>, values array<long>"
REPLIES = "block int, keys array<long>, states array<tinyint>"
#: States of a key: other blocks have it too, one of them has a smaller value, values differ.
SHARED, LATER, MIXED = 1, 2, 4

_BYTE_CODES = random_words(31, 256)
_STEP = int(random_words(32, 1)[0])
_BACK = pow(_STEP, -1, 2**64)


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Rows of ``docs`` (doc_id, text) with block and place, and the number of key buckets.

    Null texts become empty. ``place`` orders documents: it is their id, and for those
    without an id a number below -2**61 that their text decides. Rows that repeat an id
    share a block.
    """
    text = F.coalesce("text", F.lit(""))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    unnamed = F.lit(-(2**62)) + F.pmod(F.xxhash64(text), F.lit(2**61))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("place"))
    block = F.pmod(F.xxhash64("place"), F.lit(-(-total // BLOCK_BYTES) or 1)).cast("int")
    return rows.select(block.alias("block"), "doc_id", "place", "text"), -(-total // BUCKET_BYTES) or 1


def ordered(docs: pa.Table) -> pa.Table:
    """The documents of a block by place, rows that share an id by text."""
    return docs.sort_by([("place", "ascending"), ("text", "ascending")]).combine_chunks()


def text_of(docs: pa.Table, limit: int = CHUNK_BYTES):
    """``array_blocks`` over the texts of a block."""
    column = docs["text"]
    return array_blocks(column.chunk(0) if column.num_chunks else pa.array([], pa.string()), limit)


def first_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first occurrence of each distinct key, and for every key whether it is one."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.zeros(len(keys), dtype=bool)
    first[order[new]] = True
    return np.flatnonzero(first), first


def entries(block: int, keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket of ``keys`` with their values."""
    bucket = (mix(keys) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    used, start = np.unique(bucket[order], return_index=True)
    places = pa.array(np.append(start, len(keys)).astype(np.int32))
    return pa.table([pa.array(used), pa.array(np.full(len(used), block, dtype=np.int32)),
                     pa.ListArray.from_arrays(places, pa.array(keys[order].view(np.int64))),
                     pa.ListArray.from_arrays(places, pa.array(values[order].astype(np.int64)))],
                    ["bucket", "block", "keys", "values"])


def _compare(wanted: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        lists = group["keys"].chunk(0)
        keys, values = lists.flatten().to_numpy(), group["values"].chunk(0).flatten().to_numpy()
        row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        order = np.argsort(keys, kind="stable")
        start = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]]))
        count = np.diff(np.append(start, len(keys)))
        least, most = (np.repeat(f.reduceat(values[order], start), count) for f in (np.minimum, np.maximum))
        state = np.empty(len(keys), dtype=np.int8)
        state[order] = (np.repeat(count > 1, count) * SHARED + (values[order] > least) * LATER + (most > least) * MIXED)
        told = np.flatnonzero(state & wanted)
        places = pa.array(np.searchsorted(row[told], np.arange(len(lists) + 1)).astype(np.int32))
        return pa.table([group["block"], pa.ListArray.from_arrays(places, pa.array(keys[told])),
                         pa.ListArray.from_arrays(places, pa.array(state[told]))], ["block", "keys", "states"])
    return run


def compare_blocks(found: DataFrame, wanted: int) -> DataFrame:
    """Tell each block of its keys (rows of ``ENTRIES``) those with one of the ``wanted`` states."""
    return found.groupBy("bucket").applyInArrow(_compare(wanted), REPLIES)


def told_keys(replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys that a block was told, sorted, and their states."""
    if not len(replies):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int8)
    replies = replies.combine_chunks()
    keys = replies["keys"].chunk(0).flatten().to_numpy().view(np.uint64)
    order = np.argsort(keys, kind="stable")
    return keys[order], replies["states"].chunk(0).flatten().to_numpy()[order]


def states_of(keys: np.ndarray, told: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The state of each key, 0 for those that the block was told nothing of."""
    if not len(told[0]):
        return np.zeros(len(keys), dtype=np.int8)
    at = np.minimum(np.searchsorted(told[0], keys), len(told[0]) - 1)
    return np.where(told[0][at] == keys, told[1][at], 0).astype(np.int8)


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` units lie in a window of ``size`` units from one of ``starts``."""
    steps = np.bincount(starts, minlength=length + 1).astype(np.int64)
    steps[size:] -= np.bincount(starts, minlength=length + 1)[:length + 1 - size]
    return np.cumsum(steps)[:length] > 0


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Rolling:
    """Hashes of all byte strings of a text, or of all runs of 64-bit codes, from sums over prefixes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        codes = _BYTE_CODES[data] if data.dtype == np.uint8 else data
        np.cumsum(codes * _powers(_STEP, len(data)), out=self.sums[1:])
        self.back = _powers(_BACK, len(data) + 1)

    def every(self, size: int) -> np.ndarray:
        """Hashes of the strings of ``size`` bytes at each place."""
        count = max(len(self.sums) - size, 0)
        return mix((self.sums[size:] - self.sums[:count]) * self.back[:count])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the strings from ``starts`` to ``ends``."""
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Where windows of ``size`` units start that lie within one row."""
    count = np.maximum(np.diff(bounds) - size + 1, 0)
    return np.repeat(bounds[:-1] - np.cumsum(count) + count, count) + np.arange(int(count.sum()))


def anchor_places(phrases: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """For each window, the place of the smallest of the ``span`` phrases from its start, leftmost on ties."""
    if not len(starts):
        return starts
    low = np.uint64((1 << len(phrases).bit_length()) - 1)
    least, size = (phrases & ~low) | np.arange(len(phrases), dtype=np.uint64), 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return (np.minimum(least[starts], least[starts + span - size]) & low).astype(np.int64)
