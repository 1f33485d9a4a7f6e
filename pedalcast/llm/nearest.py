"""Nearest neighbours by Euclidean distance, through vantage-point trees.

Vectors are dealt into shards of a bounded size, and each shard gets a tree.  A node of the
tree holds a vantage point and parts its vectors into those near it and those far from it.  By
the triangle inequality a query at distance d from the vantage point is at least |d - r| away
from any vector at distance r, so a part that can't hold anything nearer than what is known is
skipped.  ``factor`` relaxes that: the bound counts ``factor`` times, so more is skipped and
some neighbours may be missed.  With factor 1 the search is exact.

Queries come in blocks of a bounded size.  Every block asks every shard, each shard answers with
its nearest few, and the nearest of these are the result.

Defined results: vectors that are null, zero or hold nulls, non-finite numbers or numbers beyond
1e150 take no part, nor do vectors without a vec_id.  Rows that share a vec_id count as one, the
one with the smallest vector.  Only vectors of equal length are compared.  Equal distances go to
the smaller vec_id.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.plans.storage import materialize

_SHARD_ROWS = 8192
_BLOCK_ROWS = 512
_LEAF_ROWS = 256


@dataclass
class _Node:
    """Rows ``start`` to ``end`` of the tree; without parts they are a leaf."""

    start: int
    end: int
    point: np.ndarray | None = None
    parts: list[tuple[float, float, _Node]] = field(default_factory=list)  # least and largest distance from the point


class VantageTree:
    """``vectors`` (one a row) with their ``ids``, in the order of the tree's leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = _LEAF_ROWS):
        self.ids, self.vectors = ids.copy(), vectors.copy()
        self._draw = np.random.RandomState(len(ids))
        self.root = self._grow(0, len(ids), leaf_rows)
        self.norms = np.square(self.vectors).sum(1)

    def _grow(self, start: int, end: int, leaf_rows: int) -> _Node:
        node = _Node(start, end)
        if end - start <= leaf_rows:
            return node
        point = self.vectors[self._draw.randint(start, end)].copy()
        away = np.sqrt(np.square(self.vectors[start:end] - point).sum(1))
        order = np.argsort(away, kind="stable")
        away = away[order]
        middle = int(np.searchsorted(away, away[len(away) // 2]))  # equal distances stay together
        if middle == 0:
            middle = int(np.searchsorted(away, away[0], "right"))
        if middle == len(away):
            return node  # equally far from the point, so there is nothing to tell the vectors apart by
        self.ids[start:end], self.vectors[start:end] = self.ids[start:end][order], self.vectors[start:end][order]
        node.point = point
        for a, b in ((0, middle), (middle, len(away))):
            node.parts.append((away[a], away[b - 1], self._grow(start + a, start + b, leaf_rows)))
        return node

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row of the query, id, distance) of the ``k`` nearest vectors with another id than the query's ``own``."""
        best = _Best(len(queries), k)
        self._visit(self.root, np.arange(len(queries)), own, queries, best, factor)
        return best.rows, best.ids, best.away

    def _visit(self, node: _Node, asking: np.ndarray, own: np.ndarray, queries: np.ndarray, best: _Best, factor: float) -> None:
        if not len(asking):
            return
        if node.point is None:
            for start in range(node.start, node.end, _LEAF_ROWS):
                self._compare(slice(start, min(start + _LEAF_ROWS, node.end)), asking, own, queries, best)
            return
        away = np.sqrt(np.square(queries[asking] - node.point).sum(1))
        (_, near_end, near), (far_start, _, far) = node.parts
        first_near = away < (near_end + far_start) / 2
        # Each query looks into its own side first, so that the other one may be skipped.
        self._visit(near, asking[first_near], own, queries, best, factor)
        self._visit(far, asking[~first_near], own, queries, best, factor)
        for side, (least, largest, part) in ((~first_near, node.parts[0]), (first_near, node.parts[1])):
            bound = np.maximum(least - away[side], away[side] - largest)
            open_ = factor * bound <= best.reach[asking[side]] + 1e-12 * (away[side] + largest)
            self._visit(part, asking[side][open_], own, queries, best, factor)

    def _compare(self, rows: slice, asking: np.ndarray, own: np.ndarray, queries: np.ndarray, best: _Best) -> None:
        """Compare queries with some rows: products find the candidates, whose distances are then computed in full."""
        asked, there = queries[asking], self.vectors[rows]
        norms = np.square(asked).sum(1)[:, None] + self.norms[rows]
        rough = norms - 2 * (asked @ there.T)
        rough[own[asking][:, None] == self.ids[rows]] = np.inf
        margin = 1e-15 * (there.shape[1] + 8) * norms
        reach = np.square(best.reach[asking])
        if len(there) > best.k:
            reach = np.minimum(reach, np.partition(rough + margin, best.k - 1, axis=1)[:, best.k - 1])
        query, row = np.nonzero((rough - margin <= reach[:, None] * (1 + 1e-12)) & (rough < np.inf))
        away = np.concatenate([np.sqrt(np.square(asked[query[c : c + 65536]] - there[row[c : c + 65536]]).sum(1)) for c in range(0, max(1, len(query)), 65536)])
        best.offer(asking[query], self.ids[rows][row], away)


class _Best:
    """The ``k`` nearest vectors known for each query, and how far the last of them is."""

    def __init__(self, queries: int, k: int):
        self.k, self.reach = k, np.full(queries, np.inf)
        self.rows, self.ids, self.away = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def offer(self, rows: np.ndarray, ids: np.ndarray, away: np.ndarray) -> None:
        rows, away = np.concatenate((self.rows, rows)), np.concatenate((self.away, away))
        ids = np.concatenate((self.ids, ids)) if len(self.ids) else ids
        order = np.lexsort((ids, away, rows))
        rows, ids, away = rows[order], ids[order], away[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = place == self.k - 1
        self.reach[rows[last]] = away[last]
        self.rows, self.ids, self.away = (x[place < self.k] for x in (rows, ids, away))


def _usable(vectors: DataFrame) -> DataFrame:
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) > 1e150))
    rows = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~bad & F.exists(x, lambda v: v != 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("length", F.size("embedding"))


def _groups(rows: DataFrame, most: int) -> int:
    return max(1, -(-rows.count() // most))


def _group(groups: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")


def _each(groups: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))


def _matrix(embeddings: pd.Series) -> np.ndarray:
    return np.stack(embeddings.to_list()).astype(np.float64)


def find_nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` (vec_id, embedding) for each of ``queries``.

    ``score`` is the distance.  A vector with the query's own vec_id isn't its neighbour.
    """
    key = vectors.schema["vec_id"].dataType.simpleString()
    rows, asking = materialize(_usable(vectors), "vectors"), materialize(_usable(queries), "query-vectors")
    shards, blocks = _groups(rows, _SHARD_ROWS), _groups(asking, _BLOCK_ROWS)

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("vec_id", ignore_index=True)
        tree = VantageTree(shard["vec_id"].to_numpy(), _matrix(shard["embedding"]))
        return shard[["length", "shard"]].iloc[:1].assign(tree=pickle.dumps(tree))

    trees = rows.withColumn("shard", _group(shards)).groupBy("length", "shard").applyInPandas(build, "length int, shard int, tree binary")
    trees = materialize(trees, "vantage-trees").withColumn("block", _each(blocks))
    places = asking.withColumn("block", _group(blocks)).withColumn("shard", _each(shards))

    def search(asking: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = asking["vec_id"].to_numpy()
        row, found, away = pickle.loads(asked["tree"].iloc[0]).search(own, _matrix(asking["embedding"]), k, factor)
        return pd.DataFrame({"query_id": own[row], "vec_id": found, "score": away})

    cell = ["length", "shard", "block"]
    found = places.groupBy(*cell).cogroup(trees.groupBy(*cell)).applyInPandas(search, f"query_id {key}, vec_id {key}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
