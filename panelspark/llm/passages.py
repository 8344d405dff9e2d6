"""Remove byte strings that stand earlier in the corpus.

A window is a string of ``size`` bytes of one document. Neighbouring windows that share an
anchor form a segment, and a repeated passage is mostly a row of equal segments. So blocks
of documents compare three things, each finer and much rarer than the one before: anchors,
segments whose anchor recurs, and the windows of segments that share an anchor but differ,
which lie where a passage begins, ends or was edited. What starts earlier is removed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.llm.repeats import (
    ENTRIES, LATER, MIXED, SHARED, Rolling, anchor_places, compare_blocks, covered, entries, first_places, in_blocks,
    ordered, states_of, text_of, told_keys, window_starts)
from panelspark.llm.text import random_words
from panelspark.session import ship_package

PHRASE_BYTES = 32
#: Marks keys of segments: one of a single window must not pass for that window where it stands in other text.
_SEGMENT = random_words(33, 1)[0]

_REST = "doc_id long, n_bytes long, n_removed long, n_spans long, content binary"


@dataclass(frozen=True)
class Segments:
    """Runs of windows with one anchor: where they start in the block, how many windows, hashes."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray

    def take(self, chosen: np.ndarray) -> Segments:
        return Segments(self.starts[chosen], self.counts[chosen], self.anchors[chosen], self.contents[chosen])

    def windows(self) -> np.ndarray:
        """Starts of all their windows."""
        heads = np.cumsum(self.counts) - self.counts
        return np.arange(int(self.counts.sum())) + np.repeat(self.starts - heads, self.counts)


def block_segments(docs: pa.Table, size: int) -> tuple[Segments, np.ndarray]:
    """The segments of a block, and the bounds of its documents in bytes."""
    parts, lengths, base = [], [np.zeros(1, dtype=np.int64)], 0
    for _, _, data, bounds in text_of(docs):
        lengths.append(np.diff(bounds))
        windows = window_starts(bounds, size)
        if len(windows):
            rolling = Rolling(data)
            phrases = rolling.every(PHRASE_BYTES)
            places = anchor_places(phrases, windows, size - PHRASE_BYTES + 1)
            new = np.flatnonzero((places[1:] != places[:-1]) | (windows[1:] != windows[:-1] + 1)) + 1
            new = np.append(0, new)
            starts, counts = windows[new], np.diff(np.append(new, len(windows)))
            contents = rolling.between(starts, starts + counts + size - 1) ^ _SEGMENT
            parts.append((starts + base, counts, phrases[places[new]], contents))
        base += len(data)
    none = np.zeros(0, dtype=np.int64)
    joined = [np.concatenate(x) for x in zip(*parts)] if parts else [none, none, none.view(np.uint64), none.view(np.uint64)]
    return Segments(*joined), np.cumsum(np.concatenate(lengths))


def _recurring(segments: Segments, told: tuple[np.ndarray, np.ndarray]) -> tuple[Segments, np.ndarray]:
    """The segments whose anchor recurs, here or elsewhere, and whether others of it differ."""
    state = states_of(segments.anchors, told)
    _, group, count = np.unique(segments.anchors, return_inverse=True, return_counts=True)
    first = np.zeros(len(count), dtype=np.uint64)
    first[group] = segments.contents
    differ = np.bincount(group, segments.contents != first[group], len(count)) > 0
    mixed = (state & MIXED > 0) | differ[group]
    chosen = (state > 0) | (count[group] > 1)
    return segments.take(chosen), mixed[chosen]


def _window_hashes(docs: pa.Table, windows: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the windows that start at the given places of the block, which are in order."""
    out, base = [np.zeros(0, dtype=np.uint64)], 0
    for _, _, data, _ in text_of(docs):
        here = windows[slice(*np.searchsorted(windows, (base, base + len(data))))] - base
        if len(here):
            out.append(Rolling(data).between(here, here + size))
        base += len(data)
    return np.concatenate(out)


def _anchors(size: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def run(docs: pa.Table) -> pa.Table:
        segments, _ = block_segments(ordered(docs), size)
        order = np.lexsort((segments.contents, segments.anchors))
        anchors, contents = segments.anchors[order], segments.contents[order].view(np.int64)
        start = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[:len(anchors)])
        last = np.append(start[1:], len(anchors)) - 1
        same = contents[start] == contents[last]
        return entries(docs["block"][0].as_py(), anchors[start], np.where(same, contents[start], 0), buckets)
    return run


def _contents(size: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        docs = ordered(docs)
        segments, bounds = block_segments(docs, size)
        segments, _ = _recurring(segments, told_keys(replies))
        first = segments.take(first_places(segments.contents)[0])
        place = docs["place"].to_numpy()[np.searchsorted(bounds, first.starts, side="right") - 1]
        return entries(docs["block"][0].as_py(), first.contents, place, buckets)
    return run


def _open_windows(docs: pa.Table, segments: Segments, mixed: np.ndarray, told: tuple[np.ndarray, np.ndarray],
                  size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that must be compared one by one, their hashes, and which segments start earlier as a whole."""
    again = ~first_places(segments.contents)[1] | (states_of(segments.contents, told) & LATER > 0)
    windows = segments.take(mixed & ~again).windows()
    return windows, _window_hashes(docs, windows, size), again


def _windows(size: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        docs, told = ordered(docs), told_keys(replies)
        segments, bounds = block_segments(docs, size)
        windows, hashes, _ = _open_windows(docs, *_recurring(segments, told), told, size)
        first, _ = first_places(hashes)
        place = docs["place"].to_numpy()[np.searchsorted(bounds, windows[first], side="right") - 1]
        return entries(docs["block"][0].as_py(), hashes[first], place, buckets)
    return run


def _remove(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        docs, told = ordered(docs), told_keys(replies)
        segments, bounds = block_segments(docs, size)
        segments, mixed = _recurring(segments, told)
        windows, hashes, again = _open_windows(docs, segments, mixed, told, size)
        late = windows[~first_places(hashes)[1] | (states_of(hashes, told) & LATER > 0)]
        gone = covered(np.concatenate([segments.take(again).windows(), late]), size, int(bounds[-1]))
        head = gone.copy()
        head[1:] &= ~gone[:-1]
        inner = bounds[:-1][np.diff(bounds) > 0]
        head[inner] = gone[inner]
        removed, spans = (np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (gone, head))
        kept = []
        for first_row, last_row, data, places in text_of(docs):
            left = ~gone[bounds[first_row]:bounds[last_row]]
            content, cuts = data[left].tobytes(), np.append(0, np.cumsum(left))[places]
            kept += [content[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table([docs["doc_id"], pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans),
                         pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "content"])
    return run


def remove_repeated_passages(docs: DataFrame, size: int = 100) -> DataFrame:
    """Remove every byte that a string of ``size`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the same one.
    Strings lie within one document and are judged on the input, not on what is left.
    ``docs`` has doc_id and text, read as UTF-8. Returns a row for each row: doc_id,
    n_bytes, n_removed, n_spans (runs of removed bytes) and content, the bytes that are
    left. A null text is empty. Documents without an id come before all others; of rows
    that share an id, the one with the smaller text is earlier.
    """
    ship_package(docs.sparkSession)
    blocks, buckets = in_blocks(docs)
    by_block = blocks.groupBy("block")

    def told(step: Callable, replies: DataFrame, schema: str) -> DataFrame:
        return by_block.cogroup(replies.groupBy("block")).applyInArrow(step, schema)

    anchors = compare_blocks(by_block.applyInArrow(_anchors(size, buckets), ENTRIES), SHARED)
    contents = anchors.unionByName(compare_blocks(told(_contents(size, buckets), anchors, ENTRIES), LATER))
    windows = contents.unionByName(compare_blocks(told(_windows(size, buckets), contents, ENTRIES), LATER))
    return told(_remove(size), windows, _REST)
