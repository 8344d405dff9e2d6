"""Fingerprints of documents by locally consistent parsing.

A text is cut into phrases at places that only its next few characters decide, phrases get
names, and the sequence of names is cut again, so names of the next level stand for longer
phrases. Equal passages are therefore cut alike wherever they stand, and documents that share
them share the names inside.

Where to cut follows from deterministic coin tossing. A symbol is labelled with the lowest
bit in which it differs from the one before, and with that bit's value; neighbours then still
differ, but after a few turns only six labels are left. Local maxima of the labels are never
far apart, and phrases begin there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.text import array_blocks, mix, powers
from panelspark.session import materialize, ship_package

#: Names in a fingerprint, levels of phrases, turns of coin tossing that leave six labels.
NAMES, LEVELS, TURNS = 64, 4, 4
#: Text that is parsed at a time, so that the work stays in the processor's cache.
CHUNK_BYTES = 128 << 10

_COMPARED = ("part int, doc_id long, n_chars long, edited_sha256 string, fingerprint binary, "
             "edited_fingerprint binary, near_edited double, near_next double, head string, tail string")
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
#: Bits of a name, and those that don't tell its level.
_NAME, _FREE = np.uint64((1 << 32) - 1), np.uint64((1 << 31) - 1)


def _grouped(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each run of symbols that begins at one of ``starts``."""
    sizes = np.diff(np.append(starts, len(symbols)))
    names, factors = symbols[starts] + sizes.astype(np.uint64), powers(int(sizes.max()))
    for place in range(1, len(factors)):
        longer = np.flatnonzero(sizes > place)
        names[longer] += symbols[starts[longer] + place] * factors[place]
    return mix(names)


def _tossed(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below 6 of which no two neighbours in a row are equal; ``first`` marks where rows begin."""
    labels = symbols
    for _ in range(TURNS):
        one = labels.dtype.type(1)
        change = labels.copy()
        change[1:] ^= labels[:-1]
        change[first] = one
        bit = np.bitwise_count((change & (~change + one)) - one)
        labels = bit << np.uint8(1) | (labels >> bit & one).astype(np.uint8)
    return labels


def _parse(symbols: np.ndarray, values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each row's symbols into phrases: their names, and the row of each.

    ``values`` tells symbols apart in as few bits as there are; labels come from these.
    """
    first = np.ones(len(values), dtype=bool)
    first[1:] = rows[1:] != rows[:-1]
    new = first.copy()
    new[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(new)
    if len(starts) < len(values):  # a run of one symbol becomes a symbol of its own
        length = np.diff(np.append(starts, len(values))).astype(np.uint64)
        symbols, values, rows, first = symbols[starts], values[starts], rows[starts], first[starts]
        runs = length > 1
        symbols[runs] = mix(symbols[runs] * np.uint64(0x9E3779B97F4A7C15) + length[runs])
    labels = _tossed(values, np.flatnonzero(first))
    cut = first.copy()
    rises = labels[1:] > labels[:-1]
    cut[1:-1] |= rises[:-1] & ~rises[1:] & ~first[2:] & ~first[:-2]
    starts = np.flatnonzero(cut)
    return _grouped(symbols, starts), rows[starts]


def _smallest(names: np.ndarray, rows: np.ndarray, count: int) -> list[bytes]:
    """The ``NAMES`` smallest names of each of ``count`` rows, in order.

    When a name recurs in a row, its second, third and later places get names of their own, so
    a text that repeats itself is compared by its length too.
    """
    keys = np.sort(rows.astype(np.uint64) << np.uint64(32) | names)
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    turn = np.arange(len(keys)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    again = turn > 0
    own = keys[again]
    keys[again] = own & ~_FREE | mix(own & _NAME ^ turn[again].astype(np.uint64) << np.uint64(32)) & _FREE
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
    bounds = np.searchsorted(keys, np.arange(count + 1, dtype=np.uint64) << np.uint64(32))
    small = keys.astype(">u4")
    return [small[a:min(a + NAMES, b)].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]


def fingerprints(texts: pa.Array) -> list[bytes]:
    """The fingerprint of each text: its smallest names as big-endian 32-bit numbers.

    Names of the first level, phrases of about four bytes, have their highest bit set. They
    come last, so only a short text shows them. A null or empty text has no names.
    """
    out = []
    for row, end, data, bounds in array_blocks(texts, CHUNK_BYTES):
        symbols, rows = _LETTERS[data], np.repeat(np.arange(end - row, dtype=np.int32), np.diff(bounds))
        names, owners = [np.zeros(0, dtype=np.uint64)], [rows[:0]]
        for level in range(LEVELS if len(symbols) else 0):
            symbols, rows = _parse(symbols, symbols if level else data, rows)
            names.append(symbols >> np.uint64(33) | np.uint64((level == 0) << 31))
            owners.append(rows)
        out += _smallest(np.concatenate(names), np.concatenate(owners), end - row)
    return out


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of names that two documents have in common, 1 for equal fingerprints."""
    if a == b:
        return 1.0
    x, y = np.frombuffer(a, dtype=">u4"), np.frombuffer(b, dtype=">u4")
    both = np.union1d(x, y)[:NAMES]
    shared = int((np.isin(both, x) & np.isin(both, y)).sum())
    return 2 * shared / (len(both) + shared)


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of each row of ``docs`` (doc_id, text); null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fingerprints(batch.column(1)), pa.binary())],
                                             ["doc_id", "fingerprint"])
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, fingerprint binary")


def _compared(ids: list, texts: list[str], following: list[str], share: int) -> dict[str, list]:
    """Fingerprints of texts in a row, of the texts with their end overwritten, and how alike they are."""
    sizes = [len(text) // share for text in texts]
    edited = [text[:len(text) - size] + after[:size] for text, after, size in zip(texts, following, sizes)]
    own, changed = (fingerprints(pa.array(x, pa.large_string())) for x in (texts + following[-1:], edited))
    return {"doc_id": ids, "n_chars": [len(text) for text in texts],
            "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
            "fingerprint": own[:-1], "edited_fingerprint": changed,
            "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
            "near_next": [likeness(a, b) for a, b in zip(own, own[1:])]}


_SCHEMA = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.binary()), ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()),
                     ("near_next", pa.float64()), ("head", pa.string()), ("tail", pa.string())])


def _batch(columns: dict[str, list], count: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * count), f.type) for f in _SCHEMA], schema=_SCHEMA)


def _with_next(share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare each document with the one after it; the last of a task waits for the next task's first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, texts = TaskContext.get().partitionId(), [], []
        for batch in batches:
            for row, end, _, _ in array_blocks(batch.column(1)):
                piece = batch.slice(row, end - row)
                if not ids and len(piece):
                    yield _batch({"part": [part], "head": [piece.column(1)[0].as_py()]}, 1)
                ids, texts = ids[-1:] + piece.column(0).to_pylist(), texts[-1:] + piece.column(1).to_pylist()
                if len(ids) > 1:
                    yield _batch(_compared(ids[:-1], texts[:-1], texts[1:], share), len(ids) - 1)
        if ids:
            yield _batch({"part": [part], "doc_id": ids[-1:], "tail": texts[-1:]}, 1)
    return run


def _at_ends(share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns]
            yield _batch(_compared(*columns, share), batch.num_rows)
    return run


def fingerprints_after_edits(docs: DataFrame, share: int = 4) -> DataFrame:
    """How well fingerprints hold when one part in ``share`` of each text is overwritten.

    ``docs`` has doc_id and text; other columns are ignored. The last 1/``share`` of the code
    points of a text, rounded down, give way to as many from the start of the next document by
    doc_id, or to all that it has; after the last document comes the first. Returns doc_id,
    n_chars, edited_sha256, fingerprint and edited_fingerprint (binary), near_edited and
    near_next: the likeness to the edited text and to the next document.

    Null texts count as empty. Rows without an id come first, and rows that repeat an id stand
    in an order that their texts decide. A single document is its own next one.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    found = materialize(rows.select("doc_id", "text").mapInArrow(_with_next(share), _COMPARED), "fingerprints")
    heads = found.where("head is not null").select("part", "head")
    # One row for each task, so their order is found in a single window.
    order = Window.orderBy("part")
    nexts = heads.select("part", F.coalesce(F.lead("part").over(order), F.first("part").over(order)).alias("next"))
    ends = (found.where("tail is not null").select("part", "doc_id", "tail").join(nexts, "part")
            .join(heads.select(F.col("part").alias("next"), "head"), "next").select("doc_id", "tail", "head"))
    whole = found.where("head is null and tail is null").unionByName(ends.mapInArrow(_at_ends(share), _COMPARED))
    return whole.drop("part", "head", "tail")
