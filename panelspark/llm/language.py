"""Language identification with a small convolutional network over bytes.

Windows of 256 bytes are embedded, run through filters of several widths, max-pooled and
classified by softmax. Training is plain numpy on a bounded sample. For prediction the
embedding and filters are folded into one table per filter position, so a convolution is
a sum of table rows; every window of a text votes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.text import array_blocks, lower_ascii
from panelspark.session import ship_package

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS, EMBEDDING = 16, 8
#: Windows of labelled text used for training.
TRAINING_WINDOWS = 16_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Tables of filter responses by byte, the output layer and the language names."""

    tables: tuple[np.ndarray, ...]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    names: tuple[str, ...]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log-probability of each language for each row of ``WINDOW`` bytes."""
        pooled = np.concatenate([_convolve(windows, t).max(axis=1) for t in self.tables], axis=1)
        return _log_softmax(np.maximum(pooled + self.bias, 0) @ self.weights + self.offset)


def _convolve(windows: np.ndarray, table: np.ndarray) -> np.ndarray:
    count = windows.shape[1] - len(table) + 1
    out = table[0][windows[:, :count]]
    for step in range(1, len(table)):
        out += table[step][windows[:, step:step + count]]
    return out


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def text_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of each text padded with spaces, their text's number, and their bytes of text."""
    size = np.diff(bounds)
    count = -(-size // WINDOW)
    row = np.repeat(np.arange(len(size)), count)
    place = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    length = np.minimum(size[row] - place, WINDOW)
    out = np.full((len(row), WINDOW), 32, dtype=np.uint8)
    out[np.arange(WINDOW) < length[:, None]] = lower_ascii(data)
    return out, row, length


def train(windows: np.ndarray, labels: np.ndarray, names: tuple[str, ...], epochs: int = 12, seed: int = 3) -> LanguageModel:
    """Train with Adam; each window is seen whole and cut short, so short texts work too."""
    rng, k = np.random.default_rng(seed), len(names)
    p = {"embedding": rng.normal(0, 0.5, (256, EMBEDDING)), "bias": np.zeros(FILTERS * len(WIDTHS)),
         "weights": rng.normal(0, 0.2, (FILTERS * len(WIDTHS), k)), "offset": np.zeros(k)}
    p |= {w: rng.normal(0, (2 / (w * EMBEDDING)) ** 0.5, (w, EMBEDDING, FILTERS)) for w in WIDTHS}
    p = {name: value.astype(np.float32) for name, value in p.items()}
    first, second = ({name: np.zeros_like(value) for name, value in p.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            chosen = order[at:at + 64]
            x, n = windows[chosen].copy(), len(chosen)
            if epoch % 2:
                x[np.arange(WINDOW) >= rng.integers(6, WINDOW, n)[:, None]] = 32
            tables = [np.einsum("be,wef->wbf", p["embedding"], p[w]) for w in WIDTHS]
            maps = [_convolve(x, t) for t in tables]
            best = [m.argmax(axis=1) for m in maps]
            pooled = np.concatenate([m.max(axis=1) for m in maps], axis=1) + p["bias"]
            active = np.maximum(pooled, 0)
            error = np.exp(_log_softmax(active @ p["weights"] + p["offset"]))
            error[np.arange(n), labels[chosen]] -= 1
            error /= n
            back = (error @ p["weights"].T) * (pooled > 0)
            slope = {"weights": active.T @ error, "offset": error.sum(axis=0), "bias": back.sum(axis=0),
                     "embedding": np.zeros_like(p["embedding"])}
            for i, w in enumerate(WIDTHS):
                part, slope[w] = back[:, i * FILTERS:(i + 1) * FILTERS], np.zeros_like(p[w])
                for j in range(w):
                    seen = x[np.arange(n)[:, None], best[i] + j]
                    slope[w][j] = np.einsum("nfe,nf->ef", p["embedding"][seen], part)
                    np.add.at(slope["embedding"], seen, part[:, :, None] * p[w][j].T[None])
            step += 1
            for name, g in slope.items():
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.999 * second[name] + 0.001 * g * g
                p[name] -= 0.01 * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    tables = tuple(np.einsum("be,wef->wbf", p["embedding"], p[w]).astype(np.float32) for w in WIDTHS)
    return LanguageModel(tables, p["bias"], p["weights"], p["offset"], names)


def fit_language(docs: DataFrame, rows: int = TRAINING_WINDOWS) -> LanguageModel:
    """Train on at most ``rows`` windows of the labelled texts in ``docs`` (doc_id, text, lang).

    Windows are drawn from all places of all texts by a hash of document and place, so any
    part of a text can be learned from. Only the places are sorted; then the texts are read
    again for the windows drawn. Repeated rows are drawn together.
    Rows with a null text or language take no part. Where none is left, the model knows no
    language and every text is ``und``.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    last = F.floor(F.greatest(F.length("text") - 1, F.lit(0)) / WINDOW)
    places = (labelled.select("doc_id", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("place"))
              .orderBy(F.xxhash64("doc_id", "place"), "doc_id", "place").limit(rows).distinct())
    drawn = labelled.join(F.broadcast(places), "doc_id").where(F.col("place") * WINDOW <= F.length("text"))
    found = (drawn.select(F.substring("text", (F.col("place") * WINDOW + 1).cast("int"), F.lit(WINDOW)).alias("text"), "lang", "doc_id", "place")
             .orderBy("doc_id", "place", "lang", "text").limit(rows).toArrow())
    names = tuple(sorted(set(found["lang"].to_pylist())))
    if not names:
        return LanguageModel((), np.zeros(0), np.zeros(0), np.zeros(0), names)
    code = np.array([names.index(x) for x in found["lang"].to_pylist()])
    windows, labels = [], []
    texts = found["text"].combine_chunks()
    for first, _, data, bounds in array_blocks(texts):
        w, row, _ = text_windows(data, bounds)
        windows.append(w)
        labels.append(code[first + row])
    return train(np.concatenate(windows), np.concatenate(labels), names)


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    found, score = [], []
    for first, end, data, bounds in array_blocks(texts):
        windows, row, length = text_windows(data, bounds)
        total = np.zeros((end - first, len(model.names)))
        for at in range(0, len(windows), 128):
            part = model.log_probabilities(windows[at:at + 128]) * (length[at:at + 128, None] / WINDOW)
            np.add.at(total, row[at:at + 128], part)
        likely = np.exp(_log_softmax(total))
        best = likely.argmax(axis=1)
        found += [model.names[i] for i in best]
        score.append(likely[np.arange(len(best)), best])
    return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.concatenate(score) if score else np.zeros(0))], ["lang", "score"])


def predicted_language(model: LanguageModel) -> Callable[[str], Column]:
    """A column function from whole texts to (lang, score); ``und`` and 0 where no letter is found."""
    predict = F.arrow_udf(lambda t: _predict(model, t), "lang string, score double")
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    def column(text: str) -> Column:
        if not model.names:
            return unknown
        lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
        return F.when(lettered, predict(F.coalesce(text, F.lit("")))).otherwise(unknown)

    return column
