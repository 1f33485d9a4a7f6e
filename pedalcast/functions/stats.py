"""Aggregate expressions shared by the summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_of_counts(c: str | Column) -> Column:
    """Mean of an integer column as exact sum / count: one rounding, independent of partitioning."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("double") / F.count(col)


def reshape_rows(columns: list[tuple[str, list[Column]]], names: list[str]) -> Column:
    """``inline`` argument turning one wide row into one row per entry.

    ``columns`` holds (label, values) pairs; each becomes a struct of the label and the
    values named by ``names`` (the first name is the label field).
    """
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(label).alias(names[0]), *[v.alias(n) for v, n in zip(values, names[1:])])
                for label, values in columns
            ]
        )
    )
