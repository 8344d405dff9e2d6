"""Approximate nearest neighbours by collision counting.

Random lines are drawn, and a vector collides with a query on each line on which both point to
the same side. Vectors at right angles collide on half of the lines, those with a smaller angle
on more. The collisions beyond half, times the vector's length, rank vectors about as their inner
products do, and those that rank high enough are verified by the exact inner product.

Sides are kept as bits, so collisions with 64 lines are counted at once. How high is enough is
learned from some queries whose true neighbours are known from a full scan.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import materialize, ship_package

#: Random lines, a multiple of 64.
LINES = 256
#: Queries with a full scan, and the share of their true neighbours that must rank high enough.
TRIALS, FOUND = 100, 0.97
#: Fewest vectors of a block that are verified for a query.
LEAST = 512
#: Blocks grow with the square root of the table from so many vectors on, but hold no more numbers than this.
BLOCK_VECTORS, BLOCK_NUMBERS = 8192, 1 << 24

_FOUND = "query_id long, vec_id long, score double"


def norms(vectors: np.ndarray) -> np.ndarray:
    """Lengths of vectors other than zero, also where their squares are out of range."""
    most = np.abs(vectors).max(axis=1)
    return most * np.linalg.norm(vectors / most[:, None], axis=1)


class CollisionIndex:
    """Sides of random lines to which vectors point."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.lines = np.random.default_rng(seed).normal(size=(vectors.shape[1], LINES)).astype(np.float32)
        self.sides = np.ascontiguousarray(self.sides_of(vectors).T)
        lengths = norms(vectors)
        self.lengths = (lengths / lengths.max()).astype(np.float32)
        self.apart = np.empty(len(vectors), dtype=np.uint64)

    def sides_of(self, vectors: np.ndarray) -> np.ndarray:
        """One bit for each line, in words of 64."""
        units = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
        return np.packbits(units @ self.lines > 0, axis=1).view(np.uint64)

    def ranks(self, sides: np.ndarray) -> np.ndarray:
        """Each vector's collisions with a query beyond half of the lines, times its length."""
        beyond = np.full(len(self.lengths), LINES // 2, dtype=np.int16)
        for own, side in zip(self.sides, sides):
            beyond -= np.bitwise_count(np.bitwise_xor(own, side, out=self.apart))
        return beyond * self.lengths


def high_enough(index: CollisionIndex, scores: list[np.ndarray], sides: np.ndarray, near: int) -> float:
    """The rank that all but a few of the ``near`` vectors with each query's highest scores reach."""
    near = min(near, index.lengths.size)
    reached = [index.ranks(side)[np.argpartition(-score, near - 1)[:near]] for score, side in zip(scores, sides)]
    return np.quantile(np.concatenate(reached), 1 - FOUND, method="lower")


def number_of_blocks(size: int, asked: int, length: int) -> tuple[int, int]:
    """Blocks for ``size`` vectors and for the ``asked`` queries among them, each of ``length`` numbers."""
    return (max(1, math.ceil(math.sqrt(size / BLOCK_VECTORS)), math.ceil(size * length / BLOCK_NUMBERS)),
            max(1, math.ceil(asked * length / BLOCK_NUMBERS)))


def _search(count: int, blocks: int):
    # Rows are dealt to blocks by a hash, so each holds its share of a query's nearest vectors.
    near = math.ceil(count / blocks)

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if len(vectors) and len(queries):
            queries = queries.sort_by("vec_id")
            ids, asked = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            x, y = (np.stack(t["v"].to_numpy()).astype(np.float64) for t in (vectors, queries))
            index, least_verified = CollisionIndex(x), min(len(x), max(LEAST, count + 1))
            sides, trials = index.sides_of(y), np.unique(np.linspace(0, len(y) - 1, TRIALS).astype(int))
            enough = high_enough(index, [np.where(ids == asked[t], -np.inf, x @ y[t]) for t in trials], sides[trials], near)
            for name, query, side in zip(asked, y, sides):
                ranks = index.ranks(side)
                found = np.flatnonzero(ranks >= enough)
                if len(found) < least_verified:
                    found = np.argpartition(-ranks, least_verified - 1)[:least_verified]
                found = found[ids[found] != name]
                score = x.take(found, axis=0) @ query
                if len(found) > count:
                    least = np.partition(score, -count)[-count]
                    found, score = found[score >= least], score[score >= least]
                order = np.lexsort((ids[found], -score))[:count]
                out.append((np.full(len(order), name), ids[found][order], score[order]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = 20) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query.

    ``vectors`` has vec_id and embedding (an array of numbers); ``queries`` is a condition
    on its rows. Returns query_id, rank from 1, vec_id and score, nearest first and ties to
    the smaller id; a query is not its own neighbour. Vectors that are null, zero or hold
    null or non-finite components take no part, nor do rows without an id. A repeated id
    counts once, with its smallest vector. All vectors must have the same length.

    Vectors and queries are dealt into blocks of bounded size, and every block of queries
    meets every block of vectors in a task of its own. Larger tables have fewer blocks for
    their size, so that queries are sent to few of them.
    """
    ship_package(vectors.sparkSession)
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = finite & F.exists(v, lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = materialize(vectors.where(usable).withColumn("asked", F.coalesce(queries, F.lit(False)))
                       .groupBy("vec_id").agg(F.min(v).alias("v"), F.max("asked").alias("asked")), "vectors")
    size, asked, length = rows.agg(F.count(F.lit(1)), F.count_if("asked"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    blocks, groups = number_of_blocks(size, asked, length)
    block, group = F.pmod(F.xxhash64("vec_id"), blocks), F.pmod(F.xxhash64("vec_id", F.lit(1)), groups)
    left = rows.select("vec_id", "v", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    right = rows.where("asked").select("vec_id", "v", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                       group.cast("int").alias("part"))
    found = (left.withColumn("block", F.col("block").cast("int")).groupBy("block", "part")
             .cogroup(right.groupBy("block", "part")).applyInArrow(_search(count, blocks), _FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
