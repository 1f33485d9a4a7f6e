"""Importance resampling of documents towards the distribution of a target corpus.

Words are runs of a-z, digits and characters beyond ASCII; A-Z are lower-cased first.  A table
of 256 bytes does both on the UTF-8 text, so words come from one ``translate`` and ``split``.
A feature is a run of one or more words joined by spaces.  Its bucket is its CRC-32: the value
of a run is the seed for the run that is one word longer, so no run is ever built as a text.
Counters add up each task's features by bucket before Spark adds up the tasks.

A bucket gains what the logarithm of its share in the target is above that in the documents.
A document weighs the mean gain of its features.  Weights with Gumbel noise, fixed by doc_id,
are ranked, and the best are drawn: documents leave in proportion to exp(weight / 1000).

Defined results: null and empty texts have no features and weight 0.  Documents shorter than
``least_words`` are scored, but never drawn.  Rows that share a doc_id are scored and ranked one
by one with the same noise; rows without one share theirs and come last among equal scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.plans.storage import materialize

_SPACE = ord(" ")
_FOLD = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b >= 128 or chr(b).isalnum() else _SPACE for b in range(256))
_HELD = 500_000  # distinct features that a task counts before it adds them to their buckets


def features(text: bytes | None, longest: int) -> tuple[int, list[int]]:
    """Number of words of a UTF-8 text, and the CRC-32 of every run of one to ``longest`` of them."""
    words = (text or b"").translate(_FOLD).split()
    runs = list(map(crc32, words))
    every = list(runs)
    for k in range(1, longest):
        runs = list(map(crc32, words[k:], map(crc32, repeat(b" "), runs)))
        every += runs
    return len(words), every


def bucket_counts(texts: DataFrame, longest: int = 2, buckets: int = 10_000) -> DataFrame:
    """(bucket, n): how many features of ``texts`` (text) fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, held = np.zeros(buckets, np.int64), Counter()

        def add_up() -> None:
            np.add.at(sums, np.fromiter(held.keys(), np.int64, len(held)) % buckets, np.fromiter(held.values(), np.int64, len(held)))
            held.clear()

        for batch in batches:
            for text in batch["text"]:
                held.update(features(text, longest)[1])
                if len(held) > _HELD:
                    add_up()
        add_up()
        used = np.flatnonzero(sums)
        yield pd.DataFrame({"bucket": used, "n": sums[used]})

    return texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000) -> np.ndarray:
    """For each bucket 1000 times the logarithm of its share in ``target`` over that in ``documents``, floored.

    One is added to every bucket's count.  The driver gets two counts a bucket, whatever the corpus' size.
    """
    sides = bucket_counts(documents, longest, buckets).withColumn("side", F.lit(0)).unionByName(
        bucket_counts(target, longest, buckets).withColumn("side", F.lit(1))
    )
    counts = [[0] * buckets, [0] * buckets]
    for row in sides.collect():
        counts[row.side][row.bucket] = row.n
    own, wanted = (float(sum(side) + buckets) for side in counts)
    return np.array([math.floor(1000 * math.log((t + 1.0) * own / ((s + 1.0) * wanted))) for s, t in zip(*counts, strict=True)], np.int64)


def score(documents: DataFrame, gains: np.ndarray, longest: int = 2, seed: int = 7) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) for each row of ``documents`` (doc_id, text)."""
    key = documents.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n_words, every = features(text, longest)
                total = int(gains[np.array(every, np.int64) % len(gains)].sum()) if every else 0
                rows.append((n_words, len(every), total // max(1, len(every))))
            n_words, n_features, weight = np.array(rows, np.int64).reshape(-1, 3).T
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": n_words, "n_features": n_features, "weight": weight})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return (
        documents.select("doc_id", F.col("text").cast("binary").alias("text"))
        .mapInPandas(weigh, f"doc_id {key}, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    )


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for each row of ``documents`` (doc_id, text).

    ``percent`` of the documents with ``least_words`` words or more are drawn, best score first
    and smaller doc_id first among equals; ``rank`` numbers them from 1 and is null for the rest.

    Scores are whole numbers, so a table of how many documents have each one gives every
    document the number of better ones, and only equal scores are sorted together.
    """
    scored = materialize(score(documents, bucket_gains(documents, target, longest, buckets), longest, seed), "document-scores")
    long_enough = F.col("n_words") >= least_words
    every, better = Window.partitionBy(), Window.orderBy(F.desc("of_score")).rowsBetween(Window.unboundedPreceding, -1)
    places = (
        scored.where(long_enough).groupBy(F.col("score").alias("of_score")).agg(F.count("*").alias("n"))
        .select("of_score", F.coalesce(F.sum("n").over(better), F.lit(0)).alias("before"), F.floor(F.sum("n").over(every) * percent / 100).alias("draws"))
        .where("before < draws")
    )
    # Gains and noise have bounded logarithms, so there are at most some 200,000 different scores.
    placed = scored.join(F.broadcast(places), long_enough & (F.col("score") == F.col("of_score")), "left")
    among_equals = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "weight", "n_features"))
    place = (F.col("before") + among_equals).cast("long")
    ranked = placed.where("before is not null").withColumn("rank", F.when(place <= F.col("draws"), place))
    others = placed.where("before is null").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def draw(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20) -> DataFrame:
    """The rows of ``documents`` whose doc_id is drawn."""
    drawn = resample(documents, target, percent, least_words).where("rank is not null").select("doc_id").distinct()
    return documents.join(drawn.hint("merge"), "doc_id", "left_semi").select(*documents.columns)
