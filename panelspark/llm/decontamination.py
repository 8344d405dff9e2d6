"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders and the rest
into lower-case words. Windows of a template are joined by hash with those of the benchmark.
A window counts only if its slots are filled consistently: what is equal in the question
must be equal in the document and what differs must differ.

A capitalised word that begins a sentence may be a name or not, so texts are read both ways.
Items that are too short for a window, or hold too few words in each, are compared as a
whole: by their template if it has enough words, and word for word in any case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.repeats import Rolling, window_starts
from panelspark.llm.text import lower_ascii, text_blocks, window_hashes, word_hashes
from panelspark.session import materialize, ship_package

#: Tokens in a window, and how many of them must be words rather than slots.
WINDOW, LEAST_WORDS = 12, 7
#: Benchmark windows set bits in a bitmap of this size, which sifts documents before the join.
BITMAP_BITS = 1 << 24

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l gal s min h hr hrs sec secs hour hours minute minutes second "
         "seconds day days week weeks month months year years meter meters metre metres kilometer kilometers gram grams "
         "kilogram kilograms liter liters litre litres mile miles foot feet inch inches pound pounds ounce ounces dollar "
         "dollars euro euros cent cents percent degrees kmh mph").split()

_NUMBER, _NAME, _UNIT = np.arange(1, 4, dtype=np.uint64)
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[ord("0"):ord("9") + 1] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_WORD = _DIGIT | _UPPER
_WORD[ord("a"):ord("z") + 1] = True
_WORD[128:] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".!?:\n\r"]] = True
_POINT = np.zeros(256, dtype=bool)
_POINT[[ord("."), ord(",")]] = True

_WINDOWS = "id long, row_key long, window long, at int, slots array<long>"


def _unit_codes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), dtype=np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    return np.sort(word_hashes(data, np.append(0, ends[:-1] + 1), ends))


def templates(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template codes of all tokens in two readings, hashes of their own text, each row's bounds in these.

    Codes 1 to 3 are slots for a number, a name and a unit. A name is a capitalised word,
    in the first reading only one that doesn't begin a sentence; a unit follows a number.
    """
    padded = np.concatenate([[32], data, [32]]).astype(np.uint8)
    inside = _WORD[data] | (_POINT[data] & _DIGIT[padded[:-2]] & _DIGIT[padded[2:]])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    rows = np.searchsorted(starts, bounds)
    own = word_hashes(lower_ascii(data), starts, ends)
    codes, named = own.copy(), own.copy()
    if len(starts):
        stops = np.concatenate([[0], np.cumsum(_STOP[data])])
        opening = np.append(True, stops[starts[1:]] > stops[ends[:-1]])
        opening[rows[:-1][rows[:-1] < len(starts)]] = True
        head = data[starts]
        beyond = (head == 0xC3) & (padded[starts + 2] >= 0x80) & (padded[starts + 2] <= 0x9E)
        number = _DIGIT[head]
        units = _unit_codes()
        unit = units[np.minimum(np.searchsorted(units, own), len(units) - 1)] == own
        unit[1:] &= number[:-1]
        unit[0] = False
        capital = _UPPER[head] | beyond
        codes[capital & ~opening] = _NAME
        named[capital] = _NAME
        for reading in (codes, named):
            reading[unit] = _UNIT
            reading[number] = _NUMBER
    return codes, named, own, rows


def _known(hashes: np.ndarray, bitmap: np.ndarray | None) -> np.ndarray:
    """Which hashes the benchmark may have; all of them without a bitmap."""
    if bitmap is None:
        return np.ones(len(hashes), dtype=bool)
    spot = hashes & np.uint64(BITMAP_BITS - 1)
    return (bitmap[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _windows(bitmap: np.ndarray | None, lengths: list[tuple[int, bool]],
             ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows of texts, for the benchmark (no bitmap) with its whole items that have no usable window.

    Documents are also read in runs of the given ``lengths`` of such items, each compared
    by template or, if the length is marked so, word for word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_blocks(batches):
            plain, named, own, rows = templates(data, bounds)
            sizes, whole = np.diff(rows), np.zeros(len(rows) - 1, dtype=bool)

            def listed(codes: np.ndarray, at: np.ndarray, size: int, hashes: np.ndarray) -> pa.RecordBatch:
                row = np.searchsorted(rows, at, side="right") - 1
                places = at[:, None] + np.arange(size)
                slots = np.where(codes[places] <= _UNIT, own[places], 0).view(np.int64)
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                     pa.array(hashes.view(np.int64)), pa.array((at - rows[row]).astype(np.int32)),
                     pa.array(list(slots), pa.list_(pa.int64()))], ["id", "row_key", "window", "at", "slots"])

            for codes in (plain, named):
                at = window_starts(rows, WINDOW)
                hashes = window_hashes(codes, WINDOW)[at]
                words = np.append(0, np.cumsum(codes > _UNIT))
                chosen = _known(hashes, bitmap) & (words[at + WINDOW] - words[at] >= LEAST_WORDS)
                yield listed(codes, at[chosen], WINDOW, hashes[chosen])
                without = sizes > 0
                without[np.searchsorted(rows, at[chosen], side="right") - 1] = False
                whole |= without
            wanted = lengths if bitmap is not None else [(int(n), e) for n in np.unique(sizes[whole]) for e in (True, False)]
            for codes, values, exact in ((np.zeros_like(own), own, True), (plain, plain, False), (named, named, False)):
                rolling = Rolling(values) if wanted else None
                words = np.append(0, np.cumsum(codes > _UNIT))
                for size in (n for n, e in wanted if e == exact):
                    at = rows[:-1][whole & (sizes == size)] if bitmap is None else window_starts(rows, size)
                    hashes = rolling.between(at, at + size) + np.uint64(exact)
                    chosen = _known(hashes, bitmap) & (exact | (words[at + size] - words[at] >= LEAST_WORDS))
                    yield listed(codes, at[chosen], size, hashes[chosen])
    return run


def _template_windows(table: DataFrame, key: str, bitmap: np.ndarray | None = None,
                      lengths: list[tuple[int, bool]] | None = None) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    rows = table.select(F.col(key).cast("long").alias("id"), F.xxhash64(key, text).alias("row_key"), text.alias("text"))
    return rows.mapInArrow(_windows(bitmap, lengths or []), _WINDOWS)


def _bitmap(windows: DataFrame) -> np.ndarray:
    """One bit for each window's hash; Spark combines them, so the driver gets the bitmap only."""
    spot = F.col("window").bitwiseAND(BITMAP_BITS - 1)
    found = (windows.select(F.shiftright(spot, 3).alias("byte"), F.pow(F.lit(2), spot.bitwiseAND(7)).cast("int").alias("bit"))
             .groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas())
    out = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    out[found["byte"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.uint8)
    return out


def _whole_lengths(items: DataFrame) -> list[tuple[int, bool]]:
    """Tokens in the items that are compared as a whole, and whether word for word: then no slot is 0."""
    kinds = items.select(F.size("slots").alias("size"), (~F.array_contains("slots", 0)).alias("exact")).distinct()
    return [(r["size"], r["exact"]) for r in kinds.where(F.col("exact") | (F.col("size") != WINDOW)).collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items (item_id, text) that stand in ``docs`` (doc_id, text).

    Returns a row for each document and item with at least one shared template window:
    doc_id, row_key (a hash of id and text), item_id, windows (how many are shared) and
    verbatim (whether the slots hold the item's own values). Clean documents have no row.
    A whole item without a usable window counts as one. Null texts have none. Repeated rows count once.
    """
    ship_package(docs.sparkSession)
    items = materialize(_template_windows(benchmark, "item_id").drop("row_key").distinct(), "items")
    found = _template_windows(docs, "doc_id", _bitmap(items), _whole_lengths(items)).distinct()
    pairs = found.join(items.select(F.col("id").alias("item_id"), "window", F.col("slots").alias("asked")), "window")
    both = F.size(F.array_distinct(F.arrays_zip("slots", "asked")))
    consistent = (both == F.size(F.array_distinct("slots"))) & (both == F.size(F.array_distinct("asked")))
    return (pairs.where(consistent).groupBy(F.col("id").alias("doc_id"), "row_key", "item_id")
            .agg(F.count_distinct("at").alias("windows"), F.min(F.col("slots") == F.col("asked")).alias("verbatim")))
