"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, words padded with a
space) of a language, most frequent first.  A text gets the language whose profile its own
ranking is least out of place with: the distance sums, over the text's most frequent
n-grams, how far each one's rank is from its rank in the profile, and the profile's length
for those that it lacks.

Defined results: null, empty and letterless texts get ``und`` with score 0, as does every
text when there is nothing to learn from.  Equal counts rank by n-gram, equal distances go
to the first language in code-point order.  Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalcast.llm import words

UNDETERMINED = "und"
_SPACE = np.int64(32)


def ngrams(text: str | None) -> np.ndarray:
    """The text's n-grams of one to three characters as integers of 21 bits a character."""
    folded = words.letters()[words.code_points(text)].astype(np.int64)
    if not folded.any():
        return np.empty(0, np.int64)
    padded = np.concatenate(([_SPACE], np.where(folded == 0, _SPACE, folded), [_SPACE]))
    gap = padded == _SPACE
    padded = padded[~(gap & np.concatenate(([False], gap[:-1])))]
    letter = padded != _SPACE
    pairs = (padded[:-1] << 21) | padded[1:]
    triples = ((pairs[:-1] << 21) | padded[2:])[letter[1:-1]]
    return np.concatenate((padded[letter], pairs, triples))


def learn_profiles(samples: DataFrame, size: int = 400) -> DataFrame:
    """Profiles (lang, gram, rank from 0) from rows of (text, lang); rows without a language are left out.

    Every task sums the n-grams of its own rows first, so a language with most of the rows
    sends no more than its distinct n-grams.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total: pd.Series | None = None
                for k in range(0, len(texts), 256):
                    grams, n = np.unique(np.concatenate([ngrams(t) for t in texts.iloc[k : k + 256]]), return_counts=True)
                    part = pd.Series(n, index=grams)
                    total = part if total is None else total.add(part, fill_value=0)
                yield pd.DataFrame({"lang": lang, "gram": total.index.astype("int64"), "n": total.to_numpy("int64")})

    counts = (
        samples.where("lang is not null and text is not null").select("lang", "text")
        .mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(by_count) - 1).where(F.col("rank") < size).select("lang", "gram", "rank")


def identify(documents: DataFrame, profiles: DataFrame, size: int = 400, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``documents`` (text, ...) with lang_pred and score, which replace columns of these names.

    The profiles are gathered on the driver: ``size`` rows for each language, whatever the
    number of documents.  ``score`` is 1 when every n-gram has its profile rank, 0 when the
    profile has none of them.
    """
    keep = tuple(c for c in keep if c not in ("lang_pred", "score"))
    rows = profiles.toPandas()
    langs = sorted(rows["lang"].unique())
    grams = np.unique(rows["gram"].to_numpy("int64"))
    ranks = np.full((len(grams) + 1, len(langs)), -1, np.int32)  # the last row stands for unknown n-grams
    ranks[np.searchsorted(grams, rows["gram"]), np.searchsorted(langs, rows["lang"])] = rows["rank"]

    def closest(text: str | None) -> tuple[str, float]:
        own, n = np.unique(ngrams(text), return_counts=True)
        if not len(own) or not langs:
            return UNDETERMINED, 0.0
        top = own[np.argsort(-n, kind="stable")[:size]]
        at = np.minimum(np.searchsorted(grams, top), len(grams) - 1)
        found = ranks[np.where(grams[at] == top, at, len(grams))]
        moved = np.where(found < 0, size, np.abs(found - np.arange(len(top))[:, None])).sum(0)
        best = int(moved.argmin())
        return langs[best], 1.0 - float(moved[best]) / (size * len(top))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [closest(t) for t in batch.column(0).to_pylist()]
            new = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new], names=[*keep, "lang_pred", "score"])

    rows = documents.select(F.col("text").alias("_judged"), *keep)
    schema = T.StructType([*rows.schema.fields[1:], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(judge, schema)
