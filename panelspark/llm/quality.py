"""Document quality by pairwise ranking.

A Bradley-Terry model says how likely one document is preferred to another: the logistic
function of the difference of their scores. The score is linear in features of the text,
so fitting it is logistic regression on feature differences of (good, bad) pairs. The
cut between good and bad is a quantile of the scores of the labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.text import array_blocks, word_hashes, word_spans
from panelspark.session import ship_package

#: Labelled documents used for fitting, and good partners drawn for each of them.
LABELLED_ROWS = 20_000
PARTNERS = 8
#: Where the cut lies on the returned scale of 0 to 1.
CUT = 0.3

#: Kinds of bytes: 0 lower case, 1 upper case, 2 digit, 3 space, 4 sentence mark, 5 other mark, 6 beyond ASCII, 7 control.
_KINDS = np.full(256, 5, dtype=np.uint8)
_KINDS[128:] = 6
_KINDS[:32] = 7
_KINDS[127] = 7
_KINDS[ord("a"):ord("z") + 1] = 0
_KINDS[ord("A"):ord("Z") + 1] = 1
_KINDS[ord("0"):ord("9") + 1] = 2
_KINDS[[9, 10, 13, 32]] = 3
_KINDS[[ord(c) for c in ".,;:?'\"()-"]] = 4


@dataclass(frozen=True)
class QualityModel:
    """Feature means and scales, weights, and the raw score at which documents are cut."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the cut is at ``CUT``."""
        raw = (features - self.mean) / self.scale @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + np.log(CUT / (1 - CUT)), -500, 500)))


def text_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of features for each text: shares of kinds of bytes, words and repetition."""
    n = len(bounds) - 1
    size = np.diff(bounds)
    row = np.repeat(np.arange(n), size)
    kinds = np.bincount(row * 8 + _KINDS[data], minlength=8 * n).reshape(n, 8) / np.maximum(size, 1)[:, None]
    starts, ends, rows = word_spans(data, bounds)
    codes, count = word_hashes(data, starts, ends), np.diff(rows)
    word_row = np.repeat(np.arange(n), count)
    again = np.zeros(len(codes), dtype=bool)
    again[1:] = (codes[1:] == codes[:-1]) & (word_row[1:] == word_row[:-1])
    marked = np.isin(_KINDS[data[ends - 1]], (5, 7)) if len(ends) else again
    per_word = np.maximum(count, 1)
    shares = np.column_stack([kinds, np.bincount(word_row, again, n) / per_word, np.bincount(word_row, marked, n) / per_word])
    return np.column_stack([shares, np.sqrt(shares), np.log1p(size), np.log1p(size / per_word)])


def _features(texts: pa.Array) -> np.ndarray:
    found = [text_features(data, bounds) for _, _, data, bounds in array_blocks(texts)]
    return np.concatenate(found) if found else _features(pa.array([""]))[:0]


def fit_ranking(features: np.ndarray, good: np.ndarray, seed: int = 1) -> QualityModel:
    """Fit scores from preference pairs: every document against partners of the other class."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x, rng = (features - mean) / scale, np.random.default_rng(seed)
    best, worst = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(best) or not len(worst):
        return QualityModel(mean, scale, np.zeros(x.shape[1]), 0.0 if len(best) == 0 else -1.0)
    pairs = max(len(best), len(worst)) * PARTNERS
    better = np.concatenate([np.resize(best, pairs // 2), rng.choice(best, pairs // 2)])
    worse = np.concatenate([rng.choice(worst, pairs // 2), np.resize(worst, pairs // 2)])
    gap, w = x[better] - x[worse], np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(gap @ w))
        slope = gap.T @ p / len(gap) - 1e-3 * w
        bend = (gap * (p * (1 - p))[:, None]).T @ gap / len(gap) + 1e-3 * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    raw = x @ w
    order = np.argsort(raw, kind="stable")
    kept_good = 1 - np.concatenate([[0], np.cumsum(good[order])]) / len(best)
    cut_bad = np.concatenate([[0], np.cumsum(~good[order])]) / len(worst)
    place = int(np.argmax(kept_good + cut_bad))
    around = raw[order][max(place - 1, 0):place + 1]
    return QualityModel(mean, scale, w, float(around.mean()))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, quality 0 or 1) marks.

    At most ``rows`` labelled documents are used, drawn by a hash of their id. Labels of
    null and documents without a text take no part. With labels of one kind only, every
    document gets that kind; without any, all documents are accepted.
    """
    ship_package(docs.sparkSession)
    drawn = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id")).limit(rows))
    features = F.arrow_udf(lambda t: pa.array(list(_features(t)), pa.list_(pa.float64())), "array<double>")
    found = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
             .select("quality", features("text").alias("features")).toPandas())
    if found.empty:
        return fit_ranking(_features(pa.array([""])), np.array([True]))
    return fit_ranking(np.stack(found["features"].to_numpy()), found["quality"].to_numpy() == 1)


def quality_score(model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function that scores whole texts from 0 to 1; a null text scores as an empty one."""
    score = F.arrow_udf(lambda t: pa.array(model.scores(_features(t))), "double")
    return lambda text: score(F.coalesce(text, F.lit("")))
