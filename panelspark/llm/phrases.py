"""Remove passages of words that stand earlier in the corpus.

A window is a run of consecutive words of one document. Recurring phrases of eight words
are confirmed first, by comparing the anchors of all blocks of documents. Each block then
compiles those that it holds into an Aho-Corasick automaton and streams its documents
through it. The windows around every occurrence are compared in full, and the words of
windows that start earlier elsewhere are removed.

For the automaton each word is one letter, a byte of its hash, so a phrase is eight
letters and at the same time its own 64-bit key. Phrases that agree by chance only bring
windows that the full comparison turns down.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.llm.repeats import (
    ENTRIES, LATER, SHARED, anchor_places, compare_blocks, covered, entries, first_places, in_blocks, ordered, states_of,
    text_of, told_keys, window_starts)
from panelspark.llm.text import mix, window_hashes, word_hashes, word_spans
from panelspark.session import ship_package

PHRASE_WORDS = 8

_REST = "doc_id long, n_words long, n_removed long, text string"


def _word_codes(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and the bounds of each document in them."""
    codes, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
    for _, _, data, bounds in text_of(docs):
        starts, ends, rows = word_spans(data, bounds)
        codes.append(word_hashes(data, starts, ends))
        counts.append(np.diff(rows))
    return np.concatenate(codes), np.cumsum(np.concatenate(counts))


def _phrase_keys(codes: np.ndarray) -> np.ndarray:
    letters, count = codes & np.uint64(255), max(len(codes) - PHRASE_WORDS + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    for step in range(PHRASE_WORDS):
        out |= letters[step:step + count] << np.uint64(8 * step)
    return out


def _anchors(size: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def run(docs: pa.Table) -> pa.Table:
        codes, bounds = _word_codes(ordered(docs))
        keys = _phrase_keys(codes)
        places = anchor_places(mix(keys), window_starts(bounds, size), size - PHRASE_WORDS + 1)
        found, count = np.unique(keys[np.unique(places)], return_counts=True)
        told = np.repeat(found, np.minimum(count, 2))  # twice if it recurs within the block
        return entries(docs["block"][0].as_py(), told, np.zeros(len(told)), buckets)
    return run


def occurrences(letters: str, phrases: np.ndarray) -> np.ndarray:
    """Places in ``letters`` where one of the ``phrases`` begins."""
    machine = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    text = phrases.astype("<u8").tobytes().decode("latin-1")
    for at in range(0, len(text), PHRASE_WORDS):
        machine.add_word(text[at:at + PHRASE_WORDS])
    machine.make_automaton()
    return np.fromiter((end for end, _ in machine.iter(letters)), dtype=np.int64) - PHRASE_WORDS + 1


def _windows(size: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        phrases = np.unique(told_keys(replies)[0])
        if not len(docs) or not len(phrases):
            return entries(0, np.zeros(0, dtype=np.uint64), np.zeros(0), buckets)
        docs = ordered(docs)
        codes, bounds = _word_codes(docs)
        found = occurrences(codes.astype(np.uint8).tobytes().decode("latin-1"), phrases)
        reach = size - PHRASE_WORDS
        near = covered(np.maximum(found - reach, 0), reach + 1, len(codes))
        starts = window_starts(bounds, size)
        starts = starts[near[starts]]
        hashes = window_hashes(codes, size)[starts]
        first, _ = first_places(hashes)
        place = docs["place"].to_numpy()[np.searchsorted(bounds, starts[first], side="right") - 1]
        return entries(docs["block"][0].as_py(), hashes[first], place, buckets)
    return run


def _remove(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        docs = ordered(docs)
        codes, bounds = _word_codes(docs)
        starts = window_starts(bounds, size)
        hashes = window_hashes(codes, size)[starts]
        _, first = first_places(hashes)
        gone = covered(starts[~first | (states_of(hashes, told_keys(replies)) > 0)], size, len(codes))
        count = np.diff(bounds)
        removed = np.diff(np.append(0, np.cumsum(gone))[bounds])
        texts = []
        for first_row, last_row, data, places in text_of(docs):
            begin, end, rows = word_spans(data, places)
            kept = ~gone[bounds[first_row]:bounds[last_row]]
            texts += _joined(data, begin[kept], end[kept], np.append(0, np.cumsum(kept))[rows])
        return pa.table([docs["doc_id"], pa.array(count), pa.array(removed), pa.array(texts, pa.string())],
                        ["doc_id", "n_words", "n_removed", "text"])
    return run


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> list[str]:
    """The given words of each row, joined by one space."""
    sizes = ends - starts + 1
    heads = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) + np.repeat(starts - heads, sizes)
    out = np.append(data, np.uint8(32))[np.minimum(place, len(data))]
    out[heads + sizes - 1] = 32
    text, bounds = out.tobytes(), np.append(heads, len(out))[rows]
    return [text[a:max(b - 1, a)].decode() for a, b in zip(bounds[:-1], bounds[1:])]


def remove_repeated_phrases(docs: DataFrame, size: int = 20) -> DataFrame:
    """Remove every word that a window of ``size`` words covers which also starts earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the same one.
    Windows are judged on the input, not on what is left. ``docs`` has doc_id and text.
    Returns a row for each row: doc_id, n_words, n_removed and text, the words that are
    left joined by one space. A null text has no words. Documents without an id come
    before all others; of rows that share an id, the one with the smaller text is earlier.
    """
    ship_package(docs.sparkSession)
    blocks, buckets = in_blocks(docs)
    by_block = blocks.groupBy("block")
    phrases = compare_blocks(by_block.applyInArrow(_anchors(size, buckets), ENTRIES), SHARED)
    windows = by_block.cogroup(phrases.groupBy("block")).applyInArrow(_windows(size, buckets), ENTRIES)
    later = compare_blocks(windows, LATER)
    return by_block.cogroup(later.groupBy("block")).applyInArrow(_remove(size), _REST)
