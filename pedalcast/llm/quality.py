"""Quality scores from a generalised additive model with pairwise interactions.

Each text becomes a few numbers (:data:`FEATURES`).  The model is a sum of look-up tables:
one per feature over its quantile bins, and one per chosen pair of features over coarser
bins.  Boosting learns them in a cycle: every step fits one shallow tree on one feature (or
one pair) to what the sum still gets wrong and adds a small part of it to that table.
Scoring is a look-up and an addition per table.

Defined results: null and empty texts have all features 0 and get the score of that point.
Without labelled rows every score is 0.5.  Repeated rows are scored one by one.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm import words

FEATURES = (
    "log_words",
    "mean_word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "bare_symbol_share",
    "distinct_word_share",
    "adjacent_repeat_share",
    "repeated_triple_share",
    "top_word_share",
    "repeated_line_share",
    "words_per_line",
)


def _upper_table() -> np.ndarray:
    return np.fromiter((c.isupper() for c in map(chr, range(0x3000))), bool)


def measure(text: str | None) -> tuple[float, ...]:
    """The text's features, in the order of :data:`FEATURES`."""
    points = words.code_points(text)
    own = words.word_hashes(words.visible()[points])
    if not len(own):
        return (0.0,) * len(FEATURES)
    shown = points[words.visible()[points] != 0]
    letter = words.letters()[shown] != 0
    upper = _UPPER[np.minimum(shown, len(_UPPER) - 1)]
    digit = (shown >= 48) & (shown <= 57)
    symbol = ~(letter | digit)
    named = len(words.word_starts(words.letters()[points]))
    _, times = np.unique(own, return_counts=True)
    triples = words.joined(own, (0, 1, 2))
    lines = [x for x in text.split("\n") if x]
    return (
        float(np.log1p(len(own))),
        len(shown) / len(own),
        float(upper.sum() / max(1, letter.sum())),
        float(digit.mean()),
        float(symbol.mean()),
        max(0.0, 1 - named / len(own)),
        len(times) / len(own),
        float((own[1:] == own[:-1]).sum() / len(own)),
        1 - len(np.unique(triples)) / max(1, len(triples)) if len(triples) else 0.0,
        float(times.max() / len(own)),
        1 - len(Counter(lines)) / len(lines),
        len(own) / len(lines),
    )


_UPPER = _upper_table()


def with_features(documents: DataFrame) -> DataFrame:
    """(doc_id, one double for each feature); the other columns are dropped."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = np.array([measure(t) for t in batch["text"]], float).reshape(-1, len(FEATURES))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(table, columns=list(FEATURES))], axis=1)

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {key}, " + ", ".join(f"{x} double" for x in FEATURES))


@dataclass(frozen=True)
class Settings:
    """``max_rows`` bounds the labelled sample that is gathered to fit the tables."""

    max_rows: int = 50_000
    bins: int = 32
    pair_bins: int = 8
    pairs: int = 6
    rounds: int = 150
    step: float = 0.1
    least_rows: int = 5
    shrink: float = 1.0


@dataclass
class AdditiveModel:
    intercept: float
    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        fine, coarse = _binned(rows, self.edges), _binned(rows, self.pair_edges)
        total = np.full(len(rows), self.intercept)
        for at, table in self.tables.items():
            total += table[fine[at[0]]] if len(at) == 1 else table[coarse[at[0]], coarse[at[1]]]
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def _binned(rows: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, rows[:, k], side="right") for k, e in enumerate(edges)]


def _cut(slope: np.ndarray, weight: np.ndarray, count: np.ndarray, settings: Settings) -> tuple[float, int]:
    """The best single cut of binned sums along axis 0, as (gain, first bin of the right part); 0 means no cut."""
    s, w, n = slope.cumsum(), weight.cumsum(), count.cumsum()
    gain = s**2 / (w + settings.shrink) + (s[-1] - s) ** 2 / (w[-1] - w + settings.shrink) - s[-1] ** 2 / (w[-1] + settings.shrink)
    gain[(n < settings.least_rows) | (n[-1] - n < settings.least_rows)] = 0
    best = int(gain.argmax())
    return float(gain[best]), best + 1 if gain[best] > 0 else 0


def _tree(sums: np.ndarray, settings: Settings) -> tuple[float, np.ndarray]:
    """A tree of up to four leaves on binned (slope, weight, count) sums: its gain, and its value for each bin.

    With one feature both levels cut that feature; with two the first level cuts one and
    the second level the other.
    """
    if sums.ndim == 2:
        axes = [(0, 0)]
    else:
        axes = [(0, 1), (1, 0)]
    best, values = 0.0, np.zeros(sums.shape[1:])
    for first, second in axes:
        other = tuple(k + 1 for k in range(sums.ndim - 1) if k != first)
        gain, at = _cut(*sums.sum(other), settings)
        parts = [slice(0, at), slice(at, None)] if at else [slice(None)]
        own = np.zeros(sums.shape[1:])
        for part in parts:
            where = [slice(None)] * (sums.ndim - 1)
            where[first] = part
            half = sums[(slice(None), *where)]
            if half.shape[second + 1] > 1:
                more, cut = _cut(*half.sum(tuple(k + 1 for k in range(sums.ndim - 1) if k != second)), settings)
            else:
                more, cut = 0.0, 0
            gain += more
            base = (part.start or 0) if first == second else 0
            for leaf in [slice(0, cut), slice(cut, None)] if cut else [slice(None)]:
                inner = list(where)
                stop = part.stop if first == second and leaf.stop is None else None if leaf.stop is None else base + leaf.stop
                inner[second] = slice(base + (leaf.start or 0), stop)
                slope, weight, _ = sums[(slice(None), *inner)].reshape(3, -1).sum(1)
                own[tuple(inner)] = slope / (weight + settings.shrink)
        if gain > best:
            best, values = gain, own
    return best, values


def fit(rows: np.ndarray, labels: np.ndarray, settings: Settings = Settings()) -> AdditiveModel:
    def quantiles(n: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(x, np.arange(1, n) / n)) for x in rows.T] if len(rows) else [np.empty(0)] * len(FEATURES)

    model = AdditiveModel(0.0, quantiles(settings.bins), quantiles(settings.pair_bins), {})
    if not len(rows):
        return model
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model.intercept = float(np.log(share / (1 - share)))
    total = np.full(len(rows), model.intercept)
    fine, coarse = _binned(rows, model.edges), _binned(rows, model.pair_edges)

    def sums(at: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        if len(at) == 1:
            cell, shape = fine[at[0]], (len(model.edges[at[0]]) + 1,)
        else:
            shape = tuple(len(model.pair_edges[k]) + 1 for k in at)
            cell = coarse[at[0]] * shape[1] + coarse[at[1]]
        size = int(np.prod(shape))
        return np.stack([np.bincount(cell, x, size).reshape(shape) for x in (labels - chance, chance * (1 - chance), np.ones(len(rows)))]), cell

    def cycle(keys: list[tuple[int, ...]]) -> None:
        for _, at in itertools.product(range(settings.rounds), keys):
            binned, cell = sums(at)
            values = settings.step * _tree(binned, settings)[1]
            model.tables[at] = model.tables.get(at, 0) + values
            total[:] += values.ravel()[cell]

    cycle([(k,) for k in range(rows.shape[1])])
    gains = {at: _tree(sums(at)[0], settings)[0] for at in itertools.combinations(range(rows.shape[1]), 2)}
    cycle(sorted(gains, key=lambda at: (-gains[at], at))[: settings.pairs])
    return model


def learn(features: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> AdditiveModel:
    """Fit on ``labels`` (doc_id, label 0 or 1) of rows of :func:`with_features`.

    A label counts once for each doc_id; if rows disagree, 1 wins.  Of more labelled rows
    than ``max_rows`` those with the smallest hash of doc_id are taken.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    rows = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", *FEATURES).limit(settings.max_rows).toPandas()
    return fit(rows[list(FEATURES)].to_numpy(float), rows["label"].to_numpy(float), settings)


def score(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score): the probability, from 0 to 1, that a text has label 1."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.predict(batch[list(FEATURES)].to_numpy(float))})

    return features.mapInPandas(run, f"doc_id {features.schema['doc_id'].dataType.simpleString()}, score double")
