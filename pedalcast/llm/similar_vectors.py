"""Near-duplicate embeddings through hierarchical navigable small-world graphs.

Vectors of one label are dealt into shards of a bounded size, and each shard gets a graph.
Every vector queries every shard of its label once for each pair of shards.  A query walks
down the layers to its nearest neighbours and from there on to all nodes above the threshold.
In each pair of shards some queries are audited first: an exact search gives the nearest
neighbour of each, which exists whether or not it is a link, and all its links.  While the
walks miss too many of them, the beam is doubled; past the widest beam everything is compared.

Every link is a cosine in double precision, so none lies below the threshold.  Links stay
inside the task that finds them: it returns, for each vector, how many it has and the smallest
vector it hangs together with.

Defined results: vectors that are null, zero or hold nulls or non-finite numbers, and vectors
without a label, link with nothing.  Vectors of different lengths never link.  Equal vectors
are one node with a count, so groups of copies cost nothing.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.components import connected_components
from pedalcast.plans.storage import materialize

_SHARD_ROWS = 8192
_AUDITED = 128
_WIDEST = 512  # a wider walk takes longer than comparing a query with a whole shard


class SmallWorldGraph:
    """Unit vectors and, per layer, up to ``width`` neighbours of each node (-1: none).

    ``around`` has the lowest layer's neighbours in both directions.
    """

    def __init__(self, vectors: np.ndarray, width: int = 12, beam: int = 24):
        self.vectors, self.width = vectors, width
        heights = np.floor(-np.log(1 - np.random.RandomState(5).random_sample(len(vectors))) / np.log(width)).astype(int)
        self.links = [np.full((len(vectors), width), -1, np.int32) for _ in range(heights.max(initial=0) + 1)]
        self.entry, top = 0, int(heights[0]) if len(heights) else 0
        for node in range(1, len(vectors)):
            start, height = [self.entry], int(heights[node])
            for layer in range(top, height, -1):
                start = self.near(vectors[node], start, 1, layer)
            for layer in range(min(top, height), -1, -1):
                start = self.near(vectors[node], start, beam, layer)
                chosen = self._spread(node, start, width // 2)
                self.links[layer][node, : len(chosen)] = chosen
                for other in chosen:
                    self._tie(layer, other, node)
            if height > top:
                self.entry, top = node, height
        rows, columns = np.nonzero(self.links[0] >= 0)
        ties = np.stack((rows, self.links[0][rows, columns]))
        ties = np.unique(np.concatenate((ties, ties[::-1]), 1), axis=1)
        self.around = np.split(ties[1], np.searchsorted(ties[0], np.arange(1, len(vectors))))

    def near(self, query: np.ndarray, start: list[int], beam: int, layer: int) -> list[int]:
        """The ``beam`` nearest nodes that a best-first walk finds, nearest first."""
        links, seen = self.links[layer], set(start)
        first = list(zip((self.vectors[start] @ query).tolist(), start, strict=True))
        open_, best = [(-s, x) for s, x in first], first
        heapq.heapify(open_)
        heapq.heapify(best)
        while open_:
            away, node = heapq.heappop(open_)
            if len(best) >= beam and -away < best[0][0]:
                break
            fresh = [x for x in links[node].tolist() if x >= 0 and x not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for pair in zip((self.vectors[fresh] @ query).tolist(), fresh, strict=True):
                if len(best) < beam:
                    heapq.heappush(best, pair)
                elif pair[0] > best[0][0]:
                    heapq.heapreplace(best, pair)
                else:
                    continue
                heapq.heappush(open_, (-pair[0], pair[1]))
        return [x for _, x in sorted(best, reverse=True)][:beam]

    def _spread(self, node: int, near: list[int], most: int) -> list[int]:
        """Of ``near``, nearest first, neighbours in different directions, then the nearest of the others."""
        near = near[: 3 * self.width]
        own = self.vectors[near] @ self.vectors[node]
        among = self.vectors[near] @ self.vectors[near].T
        chosen, covered = [0], among[0]
        while len(chosen) < (most + 1) // 2 and (apart := own > covered).any():
            chosen.append(int(apart.argmax()))
            covered = np.maximum(covered, among[chosen[-1]])
        rest = [k for k in range(len(near)) if k not in chosen]
        return [near[k] for k in chosen + rest[: most - len(chosen)]]

    def _tie(self, layer: int, node: int, new: int) -> None:
        row = self.links[layer][node]
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = new
            return
        every = np.append(row, new)
        order = np.argsort(-(self.vectors[every] @ self.vectors[node]), kind="stable")
        row[:] = self._spread(node, every[order].tolist(), self.width)

    def walk(self, query: np.ndarray, beam: int) -> np.ndarray:
        """The ``beam`` nearest nodes that the graph leads to from its top layer, nearest first."""
        start = [self.entry]
        for layer in range(len(self.links) - 1, 0, -1):
            start = self.near(query, start, 1, layer)
        return np.array(self.near(query, start, beam, 0))

    def within(self, query: np.ndarray, threshold: float, beam: int) -> np.ndarray:
        """Nodes with a cosine of ``threshold`` or more that the graph leads to."""
        found = self.walk(query, beam)
        seen = np.zeros(len(self.vectors), bool)
        seen[found] = True
        found = fresh = found[self.vectors[found] @ query >= threshold]
        while len(fresh):
            around = np.unique(np.concatenate([self.around[x] for x in fresh]))
            around = around[~seen[around]]
            seen[around] = True
            fresh = around[self.vectors[around] @ query >= threshold]
            found = np.concatenate((found, fresh))
        return found


def _audit(graph: SmallWorldGraph, queries: np.ndarray, threshold: float, beam: int, recall: float, same: bool) -> bool:
    """Whether walks find ``recall`` of some queries' nearest neighbours, and of their links, themselves left out."""
    audited = np.unique(np.linspace(0, len(queries) - 1, min(_AUDITED, len(queries))).astype(int))
    cosines = queries[audited] @ graph.vectors.T
    if same:
        cosines[np.arange(len(audited)), audited] = -np.inf
    nearest, links = cosines.max(1), cosines >= threshold
    near = met = 0
    for k, query in enumerate(queries[audited]):
        near += cosines[k, graph.walk(query, beam)].max() >= nearest[k] - 1e-12
        met += links[k, graph.within(query, threshold, beam)].sum()
    return near >= recall * len(audited) and met >= recall * links.sum()


def linked(graph: SmallWorldGraph, queries: np.ndarray, threshold: float, beam: int, recall: float, same: bool) -> np.ndarray:
    """Matrix (query, node) of links; ``same``: the queries are the graph's own nodes."""
    widest = min(_WIDEST, len(graph.vectors) - 1)
    while beam <= widest and not _audit(graph, queries, threshold, beam, recall, same):
        beam *= 2
    if beam <= widest:
        links = np.zeros((len(queries), len(graph.vectors)), bool)
        for k, query in enumerate(queries):
            links[k, graph.within(query, threshold, beam)] = True
        if same:
            links |= links.T.copy()
    else:
        links = np.concatenate([queries[k : k + 512] @ graph.vectors.T >= threshold for k in range(0, len(queries), 512)])
    if same:
        np.fill_diagonal(links, False)
    return links


def _least_over(links: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row the smallest of the values it links to; ``len(links) + links.shape[1]`` without any."""
    none = sum(links.shape)
    return np.concatenate([np.where(links[k : k + 256], values, none).min(1) for k in range(0, len(links), 256)])


def _roots(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the rows and columns of a link matrix, equal for all that hang together."""
    rows, columns = np.arange(len(links)), len(links) + np.arange(links.shape[1])
    while True:
        new_columns = np.minimum(columns, _least_over(links.T, rows))
        new_rows = np.minimum(rows, _least_over(links, new_columns))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _unit(embeddings: pd.Series) -> np.ndarray:
    rows = np.stack(embeddings.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # very large or small numbers would leave the range when squared
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def find_similar(vectors: DataFrame, threshold: float = 0.98, beam: int = 24, recall: float = 0.99) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row for each row of ``vectors`` (vec_id, embedding, label)."""
    key = vectors.schema["vec_id"].dataType.simpleString()
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("label").isNotNull() & x.isNotNull() & ~bad & F.exists(x, lambda v: v != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    nodes = materialize(
        rows.where("usable and vec_id is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .select("label", F.size("embedding").alias("length"), "node", "copies", "embedding"),
        "distinct-vectors",
    )
    shards = nodes.groupBy("label", "length").agg(F.ceil(F.count("*") / _SHARD_ROWS).cast("int").alias("shards"))
    dealt = nodes.join(F.broadcast(shards), ["label", "length"]).withColumn("shard", F.pmod(F.hash("node"), "shards"))
    place = f"label {vectors.schema['label'].dataType.simpleString()}, length int, shards int, shard int"

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node", ignore_index=True)
        content = SmallWorldGraph(_unit(shard["embedding"])), shard["node"].to_numpy(), shard["copies"].to_numpy("int64")
        return shard[["label", "length", "shards", "shard"]].iloc[:1].assign(graph=pickle.dumps(content))

    graphs = materialize(dealt.groupBy("label", "length", "shard").applyInPandas(build, f"{place}, graph binary"), "vector-graphs")
    targets = graphs.withColumn("asking", F.explode(F.expr("sequence(shard, shards - 1)")))
    queries = dealt.withColumnRenamed("shard", "asking").withColumn("shard", F.explode(F.expr("sequence(0, asking)")))

    def search(asked: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(asking):
            return pd.DataFrame({"node": [], "root": [], "partners": []})
        graph, ids, copies = pickle.loads(asked["graph"].iloc[0])
        asking = asking.sort_values("node", ignore_index=True)
        same = asked["shard"].iloc[0] == asked["asking"].iloc[0]
        links = linked(graph, _unit(asking["embedding"]), threshold, beam, recall, same)
        one, two = _roots(links)
        own, both = asking["node"].to_numpy(), np.concatenate((asking["node"].to_numpy(), ids))
        found = [pd.DataFrame({"node": own, "root": both[one], "partners": links @ copies})]
        if not same:
            found.append(pd.DataFrame({"node": ids, "root": both[two], "partners": links.T @ asking["copies"].to_numpy("int64")}))
        found = pd.concat(found)
        return found[found["partners"] > 0]

    cell = ["label", "length", "shard", "asking"]
    links = materialize(
        targets.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInPandas(search, f"node {key}, root {key}, partners long"), "vector-links"
    )
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    partners = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    found = (
        nodes.join(partners, "node", "left").join(classes, "node", "left")
        .select(
            F.col("label").alias("node_label"), F.col("embedding").alias("node_vector"), F.coalesce("component", "node").alias("class"),
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    same_vector = F.col("usable") & (F.col("label") == F.col("node_label")) & (F.col("embedding") == F.col("node_vector"))
    component = F.coalesce("class", "vec_id")
    return rows.join(found, same_vector, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
