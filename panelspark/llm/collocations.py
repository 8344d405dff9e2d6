"""Phrases whose words stand together more often than chance, counted exactly.

Documents are cut into blocks, and each block counts its phrases in counting quotient
filters: a phrase is one number of up to 64 bits, packed from the id of the phrase without its last word
and the id of that word. An invertible permutation spreads the keys; a filter then keeps
them sorted, as run lengths for the leading bits (the quotient) and the whole remainder.
Nothing is lost, so filters of all blocks merge into exact counts, and only a phrase whose
shorter parts are frequent is counted at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.text import array_blocks, lower_ascii, word_hashes, word_spans
from panelspark.session import materialize, ship_package

BLOCK_BYTES = 4_000_000
#: Text whose phrases one task merges.
BUCKET_BYTES = 32_000_000
#: Parts into which the phrases of a language are dealt before its best are chosen.
RANKING_PARTS = 64

#: A row with the words of a block in order, or one with those of its distinct words that share a bucket.
_BLOCK = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("n", pa.int64()), ("codes", pa.binary()),
                    ("bucket", pa.int32()), ("words", pa.list_(pa.string())), ("at", pa.list_(pa.int32())),
                    ("counts", pa.list_(pa.int32()))])
_BLOCK_TYPES = ("block long, lang string, n long, codes binary, bucket int, words array<string>, at array<int>, "
                "counts array<int>")
_WORDS = "block long, lang string, words array<string>, at array<int>, ids array<long>, counts array<long>"
#: A row with the phrases of a block in order, or one of the filters that count its next longer phrases.
_LEVEL = pa.schema([("block", pa.int64()), ("grams", pa.binary()), ("lasts", pa.binary()), ("bucket", pa.int32()),
                    ("slots", pa.int32()), ("runs", pa.binary()), ("rests", pa.binary()), ("counts", pa.binary()),
                    ("large", pa.list_(pa.int64()))])
_LEVEL_TYPES = ("block long, grams binary, lasts binary, bucket int, slots int, runs binary, rests binary, "
                "counts binary, large array<long>")
#: A row with the frequent phrases of a bucket, or one that tells a block which of its own these are.
_MERGED = "keys array<long>, ids array<long>, counts array<long>, block long, own_keys binary, own_ids binary"

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANKED = np.where(_BREAKS, 32, np.arange(256)).astype(np.uint8)
_FACTOR = 0x9E3779B97F4A7C15


def permuted(keys: np.ndarray, width: int) -> np.ndarray:
    """Spread keys below 2**``width`` over that range; distinct keys stay distinct."""
    mask, shift = np.uint64((1 << width) - 1), np.uint64(-(-width // 2))
    for _ in range(2):
        keys = keys * np.uint64(_FACTOR) & mask
        keys = keys ^ (keys >> shift)
    return keys


def restored(keys: np.ndarray, width: int) -> np.ndarray:
    """The keys that ``permuted`` spread."""
    mask, shift = np.uint64((1 << width) - 1), np.uint64(-(-width // 2))
    for _ in range(2):
        keys = (keys ^ (keys >> shift)) * np.uint64(pow(_FACTOR, -1, 2**64)) & mask
    return keys


def packed_numbers(numbers: np.ndarray) -> bytes:
    """Numbers compressed with all their first bytes together, then their second ones."""
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(planes).tobytes(), "zstd", asbytes=True)


def unpacked_numbers(content: bytes) -> np.ndarray:
    count = int.from_bytes(content[:8], "little")
    planes = np.frombuffer(pa.decompress(content[8:], 8 * count, "zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view("<i8")[:, 0]


def pack_filter(keys: np.ndarray, counts: np.ndarray, width: int) -> tuple[int, bytes, bytes, bytes, np.ndarray]:
    """Sorted distinct permuted keys below 2**``width``, with counts.

    Returns the number of quotient bits, how many keys each quotient has, the remainders in
    whole bytes, a byte for each count, and the counts that don't fit in a byte.
    """
    slots = min(max(len(keys), 1).bit_length() - 1, width)
    runs = np.bincount((keys >> np.uint64(width - slots)).astype(np.int64), minlength=1 << slots)
    rests = (keys & np.uint64((1 << (width - slots)) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return (slots, packed_numbers(runs), np.ascontiguousarray(rests[:, :-(-(width - slots) // 8)]).tobytes(),
            np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255])


def read_filter(width: int, slots: int, runs: bytes, rests: bytes, counts: bytes, large: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted permuted keys of a filter and their counts."""
    number = np.frombuffer(counts, dtype=np.uint8).astype(np.int64)
    number[number == 255] = large
    size = -(-(width - slots) // 8)
    wide = np.zeros((len(number), 8), dtype=np.uint8)
    wide[:, :size] = np.frombuffer(rests, dtype=np.uint8).reshape(len(number), size)
    quotient = np.repeat(np.arange(1 << slots, dtype=np.uint64), unpacked_numbers(runs))
    return wide.view("<u8")[:, 0] | quotient << np.uint64(width - slots), number


def _words_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """For each run of texts: a code for each word with -1 between pieces, and the distinct words as bytes."""
    for _, _, data, bounds in array_blocks(texts, BLOCK_BYTES):
        blanked = _BLANKED[lower_ascii(data)]
        starts, ends, rows = word_spans(blanked, bounds)
        if not len(starts):
            continue
        letters = blanked[(blanked != 0x20) & (blanked != 0x09)]
        places = np.append(0, np.cumsum(ends - starts))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts),
                                                 [None, pa.py_buffer(places), pa.py_buffer(letters)]).dictionary_encode()
        codes = words.indices.to_numpy()
        piece = np.searchsorted(np.flatnonzero(_BREAKS[data]), starts) + np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        gaps = np.append(0, np.cumsum(np.diff(piece) > 0))
        out = np.full(len(codes) + gaps[-1], -1, dtype=np.int32)
        out[np.arange(len(codes)) + gaps] = codes
        yield out, words.dictionary


def _read_blocks(skip: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the texts of each language into blocks, numbered across all tasks, and deal out their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                for codes, words in _words_of(batch.filter(pc.equal(batch.column(0), lang)).column(1)):
                    counts = np.bincount(codes[codes >= 0])
                    places = np.frombuffer(words.buffers()[1], dtype=np.int64)[:len(words) + 1]
                    hashes = word_hashes(np.frombuffer(words.buffers()[2], dtype=np.uint8), places[:-1], places[1:])
                    rows = [{"block": block, "lang": lang, "n": int(counts.sum()), "codes": packed_numbers(codes)}]
                    words = words.cast(pa.large_string()).cast(pa.string())
                    for bucket, own in _dealt(hashes, 64, skip):
                        rows.append({"block": block, "lang": lang, "bucket": bucket, "words": words.take(pa.array(own)),
                                     "at": own.astype(np.int32), "counts": counts[own].astype(np.int32)})
                    yield pa.RecordBatch.from_arrays([_column(rows, f) for f in _BLOCK], schema=_BLOCK)
                    block += 1
    return run


def _dealt(hashes: np.ndarray, width: int, skip: int) -> Iterator[tuple[int, np.ndarray]]:
    """Buckets by the first ``skip`` of ``width`` bits, with the places of their hashes."""
    bucket = (hashes >> np.uint64(width - skip)).astype(np.int64) if skip else np.zeros(len(hashes), dtype=np.int64)
    order = np.argsort(bucket, kind="stable")
    used, start = np.unique(bucket[order], return_index=True)
    for b, i, j in zip(used.tolist(), start, np.append(start[1:], len(order))):
        yield b, order[i:j]


def _column(rows: list[dict], field: pa.Field) -> pa.Array:
    """A field of ``rows``, whose lists are arrays already."""
    if not pa.types.is_list(field.type):
        return pa.array([row.get(field.name) for row in rows], field.type)
    lists = [row.get(field.name) for row in rows]
    ends = np.cumsum([0 if x is None else len(x) for x in lists])
    places = pa.array(np.append(0, ends).astype(np.int32), mask=np.append([x is None for x in lists], False))
    held = [x if isinstance(x, pa.Array) else pa.array(x, field.type.value_type) for x in lists if x is not None]
    return pa.ListArray.from_arrays(places, pa.concat_arrays(held) if held else pa.array([], field.type.value_type))


def _count_words(least: int, skip: int) -> Callable[[pa.Table], pa.Table]:
    """Add up the counts of one bucket of words, and tell each block the ids of its frequent ones."""
    def run(parts: pa.Table) -> pa.Table:
        parts = parts.combine_chunks()
        words, langs = parts["words"].chunk(0).flatten().dictionary_encode(), parts["lang"].chunk(0).dictionary_encode()
        row = np.repeat(np.arange(len(parts)), pc.list_value_length(parts["words"]).to_numpy())
        keys = langs.indices.to_numpy()[row].astype(np.int64) * len(words.dictionary) + words.indices.to_numpy()
        found, which = np.unique(keys, return_inverse=True)
        total = np.zeros(len(found), dtype=np.int64)
        np.add.at(total, which, parts["counts"].chunk(0).flatten().to_numpy())
        frequent = total >= least
        ids = np.where(frequent, (np.cumsum(frequent) - 1) << skip | parts["bucket"][0].as_py(), -1)
        rows = []
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            own = np.flatnonzero(frequent & (found // len(words.dictionary) == code))
            rows.append({"lang": lang, "words": words.dictionary.take(pa.array(found[own] % len(words.dictionary))),
                         "ids": ids[own], "counts": total[own]})
        at, ids = parts["at"].chunk(0).flatten().to_numpy(), ids[which]
        bounds = np.searchsorted(row, np.arange(len(parts) + 1))
        for block, i, j in zip(parts["block"].to_pylist(), bounds[:-1], bounds[1:]):
            named = ids[i:j] >= 0
            rows.append({"block": block, "at": at[i:j][named], "ids": ids[i:j][named]})
        schema = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())),
                            ("at", pa.list_(pa.int32())), ("ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
        return pa.table([_column(rows, f) for f in schema], schema=schema)
    return run


def _longer(grams: np.ndarray, lasts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where two overlapping phrases make one that is a word longer, and the keys of these."""
    at = np.flatnonzero((grams[:-1] >= 0) & (grams[1:] >= 0))
    return at, grams[at].view(np.uint64) << np.uint64(bits) | lasts[at + 1].view(np.uint64)


def _level(block: int, grams: np.ndarray, lasts: np.ndarray, bits: int, width: int, skip: int) -> pa.Table:
    """The phrases of a block that overlap another, -1 after each stretch of them, and counts of those a word longer.

    ``lasts`` is the last word of each phrase; for phrases of one word it isn't stored again.
    """
    overlap = (grams[:-1] >= 0) & (grams[1:] >= 0)
    used = np.zeros(len(grams), dtype=bool)
    used[:-1] |= overlap
    used[1:] |= overlap
    kept = used.copy()
    kept[1:] |= used[:-1]
    keys, counts = np.unique(permuted(_longer(grams, lasts, bits)[1], width), return_counts=True)
    rows = [{"block": block, "grams": packed_numbers(grams[kept]),
             "lasts": None if lasts is grams else packed_numbers(lasts[kept])}]
    for bucket, own in _dealt(keys, width, skip):
        packed = pack_filter(keys[own] & np.uint64((1 << (width - skip)) - 1), counts[own], width - skip)
        rows.append({"block": block, "bucket": bucket, **dict(zip(("slots", "runs", "rests", "counts", "large"), packed))})
    return pa.table([_column(rows, f) for f in _LEVEL], schema=_LEVEL)


def _name_words(bits: int, width: int, skip: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Give each word of a block its id, or -1 if it is rare, and count pairs."""
    def run(blocks: pa.Table, known: pa.Table) -> pa.Table:
        codes = unpacked_numbers(blocks["codes"][0].as_py())
        ids = np.full(codes.max(initial=-1) + 2, -1, dtype=np.int64)  # the last place serves code -1
        for at, named in zip(_arrays(known, "at"), _arrays(known, "ids")):
            ids[at] = named
        grams = ids[codes]
        return _level(blocks["block"][0].as_py(), grams, grams, bits, width, skip)
    return run


def _arrays(table: pa.Table, name: str) -> Iterator[np.ndarray]:
    for row in table[name]:
        yield row.values.to_numpy() if row.is_valid else np.zeros(0, dtype=np.int64)


def _merge(least: int, width: int, skip: int) -> Callable[[pa.Table], pa.Table]:
    """Add up the filters of one range of keys and tell each block which of its phrases are frequent."""
    def run(filters: pa.Table) -> pa.Table:
        bucket = filters["bucket"][0].as_py()
        parts = [read_filter(width - skip, *row) for row in zip(
            filters["slots"].to_pylist(), filters["runs"].to_pylist(), filters["rests"].to_pylist(),
            filters["counts"].to_pylist(), _arrays(filters, "large"))]
        keys, counts = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(keys, kind="stable")  # merges the sorted runs
        start = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]]))
        total = np.add.reduceat(counts[order], start)
        frequent = total >= least
        found, total = keys[order[start[frequent]]], total[frequent]
        ids = np.arange(len(found), dtype=np.int64) << skip | bucket
        plain = restored(found | np.uint64(bucket << (width - skip)), width).view(np.int64)
        rows = [{"keys": plain, "ids": ids, "counts": total}]
        for block, (own, _) in zip(filters["block"].to_pylist(), parts):
            at = np.minimum(np.searchsorted(found, own), max(len(found) - 1, 0))
            at = at[found[at] == own] if len(found) else at[:0]
            if len(at):
                rows.append({"block": block, "own_keys": packed_numbers(plain[at]), "own_ids": packed_numbers(ids[at])})
        lists = [(name, pa.list_(pa.int64())) for name in ("keys", "ids", "counts")]
        schema = pa.schema([*lists, ("block", pa.int64()), ("own_keys", pa.binary()), ("own_ids", pa.binary())])
        return pa.table([_column(rows, f) for f in schema], schema=schema)
    return run


def _lengthen(bits: int, width: int, skip: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The frequent phrases of a block that are a word longer, and counts of the next ones."""
    def run(state: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(replies) or not len(state):
            return _LEVEL.empty_table()
        grams = unpacked_numbers(state["grams"][0].as_py())
        lasts = unpacked_numbers(state["lasts"][0].as_py()) if state["lasts"][0].is_valid else grams
        keys, ids = (np.concatenate([unpacked_numbers(x) for x in replies[name].to_pylist()]) for name in ("own_keys", "own_ids"))
        order = np.argsort(keys.view(np.uint64))
        keys, ids = keys.view(np.uint64)[order], ids[order]
        at, wanted = _longer(grams, lasts, bits)
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        out = np.full(len(grams), -1, dtype=np.int64)
        out[at] = np.where(keys[place] == wanted, ids[place], -1)
        return _level(state["block"][0].as_py(), out, np.append(lasts[1:], -1), bits, width, skip)
    return run


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The weakest cut of every phrase, without those that only occur inside a longer one."""
    words = F.split("phrase", " ")
    longer = phrases.where("size > 2").select("lang", "a", F.explode(F.array(
        _joined(F.slice(words, F.lit(1), F.col("size") - 1)), _joined(F.slice(words, F.lit(2), F.col("size") - 1)))).alias("phrase"))
    free = phrases.where("size > 1").join(longer, ["lang", "phrase", "a"], "left_anti")
    cuts = free.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), words.alias("words"), "size")
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
                       _joined(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k"))).alias("rest"))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    a, n, l, r = (F.col(c).cast("decimal(19,0)") for c in "anlr")
    joined = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang")
    score = F.call_function("div", (a * n).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)"), l * r)
    return (joined.select("lang", "phrase", "a", "l", "r", "n", "k", score.alias("score"))
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def mine_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language, by how much more often than chance they occur.

    ``docs`` has lang and text; other columns are ignored. Letters A-Z are lower-cased, and
    phrases don't cross the marks ``. , ; : ! ?`` or line ends. A phrase counts from ``least``
    occurrences on. Cut in two, it scores 1000 * a * n / (l * r), rounded down, with a, l, r
    the occurrences of the phrase and of both parts and n all words of the language; the
    lowest-scoring cut decides. A phrase that only occurs inside a longer one is left out.
    Ties go to the more frequent phrase, then to the first in byte order. A null lang is
    ``und``; null and empty texts count for nothing, and repeated rows each count.

    Returns lang, rank from 1, phrase, a, l, r, n and score; no rows for an empty table.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    rows = rows.where(F.length("text") > 0)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    skip = (size // BUCKET_BYTES).bit_length()
    blocks = materialize(rows.mapInArrow(_read_blocks(skip), _BLOCK_TYPES), "phrase-blocks")
    totals = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    counted = materialize(blocks.where("bucket is not null").select("block", "lang", "bucket", "words", "at", "counts")
                          .groupBy("bucket").applyInArrow(_count_words(least, skip), _WORDS), "phrase-words")
    words = (counted.where("block is null").select("lang", F.inline(F.arrays_zip("ids", "words", "counts")))
             .toDF("lang", "id", "phrase", "a"))
    bits = max((words.agg(F.max("id")).first()[0] or 0).bit_length(), 1)
    width = max(2 * bits, skip)
    level = materialize(blocks.where("bucket is null").select("block", "codes").groupBy("block")
                        .cogroup(counted.where("block is not null").select("block", "at", "ids").groupBy("block"))
                        .applyInArrow(_name_words(bits, width, skip), _LEVEL_TYPES), "phrase-level")
    levels, shorter = [words.select("lang", "phrase", F.lit(1).alias("size"), "a")], words
    for length in range(2, longest + 1):
        merged = materialize(level.where("bucket is not null").drop("grams", "lasts").groupBy("bucket")
                             .applyInArrow(_merge(least, width, skip), _MERGED), "phrase-counts")
        found = merged.where("block is null").select(F.inline(F.arrays_zip("keys", "ids", "counts")))
        most = found.agg(F.max("ids")).first()[0] or 0
        width = max(most.bit_length() + bits, skip)
        if width > 64:
            raise OverflowError(f"{most} phrases of {length} words with word ids of {bits} bits exceed 64-bit keys")
        last = words.select(F.col("id").alias("last"), F.col("phrase").alias("word"))
        key = F.col("keys")
        shorter = materialize(
            found.select(F.col("ids").alias("found"), F.shiftrightunsigned(key, bits).alias("id"),
                         key.bitwiseAND((1 << bits) - 1).alias("last"), F.col("counts").alias("a"))
            .join(shorter.drop("a"), "id").join(last, "last")
            .select(F.col("found").alias("id"), "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "a"), "phrases")
        levels.append(shorter.select("lang", "phrase", F.lit(length).alias("size"), "a"))
        if length < longest:
            level = materialize(level.where("bucket is null").select("block", "grams", "lasts").groupBy("block")
                                .cogroup(merged.where("block is not null").select("block", "own_keys", "own_ids").groupBy("block"))
                                .applyInArrow(_lengthen(bits, width, skip), _LEVEL_TYPES), "phrase-level")
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    near_top = (_scored(phrases, totals).withColumn("part", part)
                .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top))
    return (near_top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
