"""Pack tokenized documents into training sequences of a fixed length.

Documents are concatenated in one long stream of token ids and the stream is cut every
``length`` ids, so only the last sequence is padded. Where a document starts in the
stream follows from two passes of prefix sums: each task counts on within its own rows,
and a running total over the tasks' sums shifts them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.text import text_blocks
from panelspark.session import materialize, ship_package

SEQUENCE_LENGTH = 2048
END_ID = 1

_TOKENS = "doc_id long, part int, before long, doc_tokens long, ids binary"
_PIECES = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, "
           "offset long")
#: How byte-level BPE splits text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def text_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids as little-endian 32-bit integers.

    ``path`` is a byte-level BPE tokenizer file whose ids follow the order of its merges,
    so the vocabulary itself gives tiktoken its ranks, which encodes several times faster.
    Texts that contain a special token's string go through the tokenizer as it is.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    special = [token["content"] for token in parts["added_tokens"]]
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = shown + [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b if i < len(shown) else 256 + i - len(shown)): b for i, b in enumerate(letters)}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in parts["model"]["vocab"].items()
             if token not in special}
    fast = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    whole = Tokenizer.from_file(path)

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(whole.encode(text, add_special_tokens=False).ids if any(s in text for s in special)
                         else fast.encode_ordinary(text), dtype="<u4").tobytes() for text in texts]

    return encode


def _tokenize(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, part, before = text_encoder(path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch, _, _ in text_blocks(batches):
            ids = [x + end for x in encode(batch.column(1).to_pylist())]
            sizes = np.array([len(x) // 4 for x in ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, dtype=np.int32)),
                 pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(ids, pa.binary())],
                ["doc_id", "part", "before", "doc_tokens", "ids"])
            before += int(sizes.sum())
    return run


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_blocks(batches, "ids"):
            at, sizes = batch.column(1).to_numpy(), np.diff(bounds) // 4
            first, last = at // length, (at + sizes - 1) // length
            count = last - first + 1
            row = np.repeat(np.arange(len(at)), count)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            begin = np.maximum(at[row], sequence * length)
            end = np.minimum(at[row] + sizes[row], (sequence + 1) * length)
            places = np.append(bounds[row] + 4 * (begin - at[row]), bounds[-1]).astype(np.int64)
            pieces = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(data))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(begin - at[row]), pa.array(end - begin),
                 pieces.cast(pa.binary()), pa.array(sizes[row]), pa.array(sequence), pa.array(begin - sequence * length)],
                ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH,
                   end_id: int = END_ID) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``length`` token ids.

    Returns one row per piece of a document in a sequence: doc_id, start (the document's
    ids before it), length, token_ids (little-endian 32-bit), doc_tokens, sequence_id and
    offset (its place in the sequence). Each document ends with ``end_id``; a null text
    is that id alone. Rows that repeat an id are packed separately.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tokens = materialize(rows.mapInArrow(_tokenize(tokenizer_path, end_id), _TOKENS), "tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
              .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift")))
    # The shifts are one row for each task that tokenized, so they are small at any scale.
    placed = tokens.join(F.broadcast(shifts), "part").select("doc_id", (F.col("before") + F.col("shift")).alias("at"), "ids")
    return placed.mapInArrow(_cut(length), _PIECES)
