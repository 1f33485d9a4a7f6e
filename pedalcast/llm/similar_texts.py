"""Similarity join of texts by the Jaccard similarity of their word n-grams, with Bayesian pruning.

1. Texts with the same words in the same order are copies: one of them stands for all.
2. MinHash values in bands put similar texts into common buckets with near certainty (at a
   similarity of 0.8, one pair in 17,000 shares none of the 32 bands).  Texts that buckets
   connect form a group; pairs are never written out.  A large group is split further: texts
   at the threshold must share one of their rarer n-grams, so pages that have only a template
   in common fall apart before anything is compared (:func:`_split`).
3. A group is cut into blocks, and each pair of blocks is compared in one task.  MinHash
   values are compared a few at a time.  After each step the posterior probability that a
   pair reaches the threshold, given how many values agreed so far, decides: below
   ``tolerance`` the pair is dropped.  The rest are verified on their whole n-gram sets.
4. Each comparison returns one row per text: its number of partners and the smallest text
   it hangs together with, from which the final classes come.

Words are runs of characters other than ASCII white space, without regard to case.

Defined results: texts without words (null, empty, white space) link with nothing.  Texts
shorter than an n-gram have one n-gram, all their words.  Repeated rows count as one document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm import words
from pedalcast.llm.components import connected_components
from pedalcast.plans.storage import materialize

_BANDS, _ROWS = 32, 6
_STEP = 32
_BLOCK = 256
_COMMON = 8
_RANDOM = np.random.RandomState(11)
_XOR = _RANDOM.randint(0, 2**32, _BANDS * _ROWS, dtype=np.uint32)
_TIMES = _RANDOM.randint(0, 2**32, _BANDS * _ROWS, dtype=np.uint32) | np.uint32(1)


def word_list(text: str | None) -> np.ndarray:
    return words.word_hashes(words.visible()[words.code_points(text)])


def shingles(own: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the word n-grams; one for a shorter text, none for one without words."""
    if not len(own):
        return np.empty(0, np.uint32)
    return np.unique((words.joined(own, tuple(range(min(n, len(own))))) >> np.uint64(32)).astype(np.uint32))


def minhash(grams: np.ndarray) -> np.ndarray:
    least = np.full(len(_XOR), 2**32 - 1, np.uint32)
    for k in range(0, len(grams), 1024):
        np.minimum(least, ((grams[k : k + 1024, None] ^ _XOR) * _TIMES).min(0), out=least)
    return least


def fewest_matches(threshold: float, tolerance: float, step: int = _STEP, total: int = _BANDS * _ROWS) -> list[int]:
    """For each number of compared values, the fewest matches with which a pair stays.

    With every similarity equally likely beforehand, m matches among n values leave a
    probability of P(Binomial(n + 1, threshold) <= m) that the similarity is above the
    threshold.
    """
    limits = []
    for n in range(step, total + 1, step):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        limits.append(m)
    return limits


def similar_pairs(sketches: np.ndarray, grams: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float) -> np.ndarray:
    """Pairs (row of ``left``, row of ``right``, the first smaller if both are the same rows) at or above the threshold."""
    a, b = np.meshgrid(left, right, indexing="ij")
    alive = (a < b) if left is right else (a != b)
    a, b = a[alive], b[alive]
    matches = np.zeros(len(a), np.int32)
    for k, least in enumerate(fewest_matches(threshold, tolerance)):
        part = slice(k * _STEP, (k + 1) * _STEP)
        for at in range(0, len(a), 65536):
            cut = slice(at, at + 65536)
            matches[cut] += (sketches[a[cut], part] == sketches[b[cut], part]).sum(1)
        stays = matches >= least
        a, b, matches = a[stays], b[stays], matches[stays]
    if not len(a):
        return np.empty((0, 2), np.int64)
    rows = np.unique(np.concatenate((a, b)))
    owner = np.repeat(np.arange(len(rows)), [len(grams[r]) for r in rows])
    every, column = np.unique(np.concatenate([grams[r] for r in rows]), return_inverse=True)
    common = np.zeros((len(rows), len(rows)), np.float32)
    for k in range(0, len(every), 8192):  # counts of common n-grams as products of 0/1 matrices
        inside = (column >= k) & (column < k + 8192)
        has = np.zeros((len(rows), min(8192, len(every) - k)), np.float32)
        has[owner[inside], column[inside] - k] = 1
        common += has @ has.T
    size = np.array([len(grams[r]) for r in rows])
    x, y = np.searchsorted(rows, a), np.searchsorted(rows, b)
    both = common[x, y].astype(np.int64)
    good = both >= threshold * (size[x] + size[y] - both) - 1e-9
    return np.stack((a[good], b[good]), 1)


def local_roots(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of n rows the smallest row that pairs connect it with."""
    root = np.arange(n)
    while len(pairs):
        least = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        after = root.copy()
        np.minimum.at(after, pairs[:, 0], least)
        np.minimum.at(after, pairs[:, 1], least)
        after = after[after]
        if (after == root).all():
            break
        root = after
    return root


def join_similar(documents: DataFrame, n: int = 5, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """(doc_id, class_id, n_links), one row for each row of ``documents`` (doc_id, text).

    ``n_links``: other documents with a similarity of ``threshold`` or more.  ``class_id``:
    the smallest doc_id that links lead to, the document's own included.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, bands = [], []
            for text in batch["text"]:
                own = word_list(text)
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                parts = minhash(shingles(own, n)).astype(np.uint64).reshape(_BANDS, _ROWS)
                bands.append(_band_keys(parts) if len(own) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "words": keys, "bands": bands})

    rows = materialize(documents.select("doc_id", "text").mapInPandas(sketch, f"doc_id {key}, words binary, bands array<long>"), "text-bands")
    copies = rows.where("words is not null and doc_id is not null").dropDuplicates(["words", "doc_id"]).groupBy("words").agg(
        F.min(F.struct("doc_id", "bands")).alias("first"), F.count("*").alias("copies")
    )
    texts = materialize(copies.select("words", F.col("first.doc_id").alias("text_id"), "first.bands", "copies"), "distinct-texts")

    buckets = texts.select("text_id", F.explode("bands").alias("bucket"))
    with_first = buckets.join(buckets.groupBy("bucket").agg(F.min("text_id").alias("low"), F.count("*").alias("n")).where("n > 1"), "bucket")
    groups = connected_components(with_first.select(F.col("text_id").alias("a"), F.col("low").alias("b")))
    links = materialize(_compare(documents, texts, groups, key, n, threshold, tolerance), "text-links")

    classes = connected_components(links.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    partners = links.groupBy("text_id").agg(F.sum("partners").alias("partners"))
    found = (
        texts.select("words", "text_id", "copies").join(partners, "text_id", "left")
        .join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
        .select("words", F.coalesce("component", "text_id").alias("class_id"), (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return rows.select("doc_id", "words").join(found, "words", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def _band_keys(parts: np.ndarray) -> np.ndarray:
    keys = np.arange(len(parts), dtype=np.uint64)
    for column in parts.T:
        keys = words.mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _in_blocks(groups: DataFrame) -> DataFrame:
    """``groups`` (text_id, component) with the number of blocks of each group and the block of each text."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    return groups.join(sizes, "component").withColumn("block", F.pmod(F.hash("text_id"), "blocks"))


def prefix(grams: np.ndarray, common: np.ndarray, threshold: float) -> np.ndarray:
    """The first n-grams of a text, those in ``common`` last; two texts at the threshold have one of these in common."""
    late = np.isin(grams, common)
    return np.concatenate((grams[~late], grams[late]))[: len(grams) - math.ceil(threshold * len(grams) - 1e-9) + 1]


def _split(large: DataFrame, key: str, threshold: float) -> DataFrame:
    """(text_id, component): the groups of ``large`` (text_id, component, blocks, block, grams) split without losing a link.

    If all texts of a group list their n-grams in one order, two texts at the threshold share one of
    their first n-grams.  N-grams that an eighth of the group holds come last in that order; there
    are at most eight texts' worth of them.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (component, blocks), own in batch.groupby(["component", "blocks"])["grams"]:
                gram, n = np.unique(np.frombuffer(b"".join(own), np.uint32), return_counts=True)
                yield pd.DataFrame({"component": component, "blocks": blocks, "gram": gram.astype(np.int64), "n": n})

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [prefix(np.frombuffer(g, np.uint32), c, threshold).astype(np.int64) for g, c in zip(batch["grams"], batch["common"], strict=True)]
            yield pd.DataFrame({"text_id": batch["text_id"], "component": batch["component"], "first": own})

    common = (
        large.select("component", "blocks", "grams").mapInPandas(count, f"component {key}, blocks int, gram long, n long")
        .groupBy("component", "blocks", "gram").agg(F.sum("n").alias("n")).where(F.col("n") * _COMMON >= F.col("blocks") * _BLOCK)
        .groupBy("component", "blocks").agg(F.collect_list("gram").alias("common"))
        .select("component", "common", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))  # so that no group is joined in one task
    )
    none = F.array().cast("array<bigint>")
    listed = large.select("text_id", "component", "block", "grams").join(common, ["component", "block"], "left").withColumn("common", F.coalesce("common", none))
    firsts = listed.select("text_id", "component", "grams", "common").mapInPandas(first, f"text_id {key}, component {key}, first array<long>")
    firsts = materialize(firsts.select("text_id", "component", F.explode("first").alias("gram")), "first-grams")
    lowest = firsts.groupBy("component", "gram").agg(F.min("text_id").alias("low"), F.count("*").alias("n")).where("n > 1")
    together = firsts.join(lowest, ["component", "gram"]).select(F.col("text_id").alias("a"), F.col("low").alias("b"))
    return connected_components(together).withColumnRenamed("node", "text_id")


def _compare(documents: DataFrame, texts: DataFrame, groups: DataFrame, key: str, n: int, threshold: float, tolerance: float) -> DataFrame:
    """(text_id, root, partners) from every pair of blocks of every group, for texts that have partners there."""
    members = _in_blocks(groups.withColumnRenamed("node", "text_id")).join(texts.select("text_id", "copies"), "text_id")

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [shingles(word_list(t), n) for t in batch["text"]]
            yield batch.drop(columns="text").assign(grams=[g.tobytes() for g in grams], sketch=[minhash(g).tobytes() for g in grams])

    columns = f"text_id {key}, component {key}, blocks int, block int, copies long"
    ready = (
        documents.select(F.col("doc_id").alias("text_id"), "text").join(members.hint("merge"), "text_id")
        .withColumn("digest", F.xxhash64("text")).dropDuplicates(["text_id", "digest"])
        .select("text_id", "component", "blocks", "block", "copies", "text")
        .mapInPandas(prepare, f"{columns}, grams binary, sketch binary")
    )
    ready = materialize(ready, "text-grams")
    large = ready.where("blocks > 1")
    split = materialize(_in_blocks(_split(large, key, threshold)), "split-groups")
    placed = ready.where("blocks = 1").unionByName(large.drop("component", "blocks", "block").join(split, "text_id"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = placed.select("*", other.alias("other")).select(
        "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "text_id", "block", "copies", "grams", "sketch"
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("text_id", ignore_index=True)
        grams = [np.frombuffer(g, np.uint32) for g in cell["grams"]]
        sketches = np.stack([np.frombuffer(s, np.uint32) for s in cell["sketch"]])
        left = np.flatnonzero(cell["block"] == cell["one"])
        right = left if cell["one"].iloc[0] == cell["two"].iloc[0] else np.flatnonzero(cell["block"] == cell["two"])
        pairs = similar_pairs(sketches, grams, left, right, threshold, tolerance)
        copies = cell["copies"].to_numpy("int64")
        partners = np.bincount(pairs[:, 0], copies[pairs[:, 1]], len(cell)) + np.bincount(pairs[:, 1], copies[pairs[:, 0]], len(cell))
        ids = cell["text_id"].to_numpy()
        out = pd.DataFrame({"text_id": ids, "root": ids[local_roots(len(cell), pairs)], "partners": partners.astype("int64")})
        return out[partners > 0]

    return cells.groupBy("component", "one", "two").applyInPandas(compare, f"text_id {key}, root {key}, partners long")
