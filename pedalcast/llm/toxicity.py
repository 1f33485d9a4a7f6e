"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams.

Features are the distinct hashed single words, neighbouring pairs and pairs with one word
skipped between them.  FTRL-proximal learns with a step size for each coordinate, and its L1
term leaves most weights at exactly zero, so the model is a short list of (feature, weight)
that is sent to every task.

The labelled sample is split into shards of a bounded size, and one model learns from them in
turn: each shard goes on from the sums that the one before has reached.

Defined results: null, empty and wordless texts get the score of the intercept alone.
Without labelled rows every score is 0.5.  Repeated rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm import words
from pedalcast.plans.storage import materialize


@dataclass(frozen=True)
class Settings:
    """``max_rows`` bounds the labelled sample, ``shard_rows`` the rows that one task learns from."""

    max_rows: int = 60_000
    shard_rows: int = 8_000
    bits: int = 20
    epochs: int = 1
    rate: float = 2.0
    smoothing: float = 1.0
    l1: float = 3.0
    l2: float = 0.0


def features(text: str | None, bits: int) -> np.ndarray:
    """Distinct feature numbers of a text; 0 is the intercept."""
    own = words.word_hashes(words.letters()[words.code_points(text)])
    every = np.concatenate([words.joined(own, x) for x in ((0,), (0, 1), (0, 2))])
    return np.unique(np.append((every >> np.uint64(64 - bits)).astype(np.int32), np.int32(0)))


def _weights(z: np.ndarray, n: np.ndarray, settings: Settings) -> np.ndarray:
    return np.where(np.abs(z) <= settings.l1, 0.0, (np.sign(z) * settings.l1 - z) / ((settings.smoothing + np.sqrt(n)) / settings.rate + settings.l2))


def ftrl(rows: list[np.ndarray], labels: np.ndarray, settings: Settings, z: np.ndarray, n: np.ndarray) -> None:
    """Take rows of feature numbers, in a fixed shuffled order, into the sums ``z`` and ``n`` of each feature."""
    for k in np.random.RandomState(7).permutation(len(rows)):
        at = rows[k]
        own_z, own_n = z[at], n[at]
        w = _weights(own_z, own_n, settings)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
        z[at] = own_z + slope - (np.sqrt(own_n + slope * slope) - np.sqrt(own_n)) / settings.rate * w
        n[at] = own_n + slope * slope


def learn(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> pd.DataFrame:
    """Non-zero weights (feature, weight) from ``labels`` (doc_id, label 0 or 1) of ``documents``.

    A label counts once for each doc_id; if rows disagree, 1 wins.  Of more labelled rows
    than ``max_rows`` those with the smallest hash of doc_id are taken.  The sums, two
    numbers for each of 2**bits features, go from shard to shard; only weights reach the driver.
    """
    sample = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_rows)
    )
    shards = max(1, -(-sample.count() // settings.shard_rows))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "at": [features(t, settings.bits) for t in batch["text"]]})

    key = documents.schema["doc_id"].dataType.simpleString()
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most max_rows pairs of numbers
        .mapInPandas(hashed, f"doc_id {key}, label int, at array<int>")
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(shards)))
    )
    if shards * settings.epochs > 1:
        rows = materialize(rows, "toxicity-features")

    def go_on(shard: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
        z, n = (np.frombuffer(before[c].iloc[0]).copy() if len(before) else np.zeros(1 << settings.bits) for c in ("z", "n"))
        if len(shard):
            shard = shard.sort_values("doc_id")
            ftrl(list(shard["at"]), shard["label"].to_numpy(), settings, z, n)
        return pd.DataFrame({"z": [z.tobytes()], "n": [n.tobytes()]})

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for z, n in zip(batch["z"], batch["n"], strict=True):
                weights = _weights(np.frombuffer(z), np.frombuffer(n), settings)
                used = np.flatnonzero(weights)
                yield pd.DataFrame({"feature": used, "weight": weights[used]})

    sums = documents.sparkSession.createDataFrame([], "z binary, n binary")
    for turn in range(shards * settings.epochs):
        shard = F.lit(turn % shards).cast("long")
        own = rows.where(F.col("shard") == shard).groupBy("shard")
        sums = materialize(own.cogroup(sums.groupBy(shard.alias("shard"))).applyInPandas(go_on, "z binary, n binary"), "toxicity-sums")
    return sums.mapInPandas(weigh, "feature long, weight double").toPandas()


def score(documents: DataFrame, weights: pd.DataFrame, settings: Settings = Settings()) -> DataFrame:
    """(doc_id, score): the probability, from 0 to 1, that a text is toxic."""
    model = documents.sparkSession.sparkContext.broadcast((weights["feature"].to_numpy("int64"), weights["weight"].to_numpy("float32")))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(1 << settings.bits, np.float32)
        table[model.value[0]] = model.value[1]
        for batch in batches:
            sums = np.array([table[features(t, settings.bits)].sum(dtype=np.float64) for t in batch["text"]], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(sums, -35, 35)))})

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(judge, f"doc_id {key}, score double")
