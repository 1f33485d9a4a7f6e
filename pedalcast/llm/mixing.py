"""Mixing sources to target weights: how much of each document the mix takes.

Every document gets a hash-random key.  Within a source, documents are sorted by that key
and their sizes summed up; the source's budget cuts that running sum.  A budget above the
source's size repeats the whole source first (epochs) and cuts the rest, so a source's
words come to its target exactly, rounded to whole words.

The running sum has two levels, so no task sorts or sums a whole source: keys fall into
equal ranges, the ranges' sums are added up per source, and each range adds up its own rows
from there.

Defined results: null and empty texts have size 0 and are never taken.  A null source is a
source of its own.  Documents that share a doc_id also share their key; their texts' hash
and then their size order them, and equal rows can stand in for each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.plans.storage import materialize

_LIMIT = 3.0
_KEY_BITS = 62


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """(source, weight): weights dealt out in turn to the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    wanted = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sizes.select("source", wanted.alias("weight"))


def targets(sizes: DataFrame, weights: DataFrame, limit: float = _LIMIT) -> DataFrame:
    """Share the total of ``sizes`` (source, source_size) by weight, no source above ``limit`` times its size.

    What a source can't take is shared again by weight among the rest.  Sources reach their
    limit in the order of limit / weight, so running sums in that order tell which do: the
    source at which the rest of the words, shared by the rest of the weights, no longer
    fills the limit is the first that isn't held back.
    """
    both = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.source", "source_size", "weight")
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - limit * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(rest)
    held = F.col("level") * F.col("weight") >= limit * F.col("source_size")
    return (
        both.withColumn("level", level)
        .withColumn("common", F.min(F.when(~held, F.struct(F.col("source_size") / F.col("weight"), "level"))).over(Window.partitionBy())["level"])
        .select("source", "source_size", F.when(held, limit * F.col("source_size")).otherwise(F.col("common") * F.col("weight")).cast("double").alias("target"))
    )


def mix(documents: DataFrame, weights: DataFrame | None = None, seed: int = 17, rows_per_range: int = 20_000) -> DataFrame:
    """``documents`` (doc_id, source, size, tie) with source_size, target and taken.

    ``weights``: (source, weight), by default :func:`cyclic_weights`.  ``tie`` orders rows
    that share a doc_id.  ``taken`` counts the words that the mix takes from the document:
    ``size`` for each full epoch, and what the last epoch's cut leaves of it.
    """
    rows = documents.select("doc_id", "source", "size", "tie")
    count, = rows.agg(F.count("*")).first()
    bits = max(0, (count // rows_per_range).bit_length())
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = targets(sizes, weights if weights is not None else cyclic_weights(sizes))

    keyed = rows.withColumn("key", F.xxhash64(F.lit(seed), "doc_id").bitwiseAND((1 << _KEY_BITS) - 1))
    keyed = keyed.withColumn("range", F.shiftright("key", _KEY_BITS - bits))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("own"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranges.withColumn("offset", F.coalesce(F.sum("own").over(earlier), F.lit(0))).alias("r")
        .join(budget.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")))
        .select(F.col("r.source").alias("range_source"), F.col("range").alias("range_no"), "offset", "source_size", "target")
    )
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "tie", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        ranges, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("range") == F.col("range_no"))
    )
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    left = words - epochs * F.col("source_size") - F.col("offset") - F.col("inside")
    taken = epochs * F.col("size") + F.least(F.greatest(left, F.lit(0)), F.col("size"))
    return placed.select("doc_id", "source", "tie", "size", "source_size", "target", taken.cast("long").alias("taken"))


def draw(documents: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus: rows of ``documents`` (doc_id, source, text, ...), repeated or left out as the mix takes them.

    Texts stay whole: the one document of each source that the budget cuts through is taken
    once more if the mix takes half of its words or more.
    """
    keyed = documents.withColumn("_tie", F.xxhash64("text"))
    sized = materialize(keyed.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.col("_tie").alias("tie")), "document-sizes")
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    shares = mix(sized, seed=seed).where("taken > 0").select(F.col("doc_id").alias("_id"), F.col("tie").alias("_share"), times.alias("_times")).where("_times > 0")
    shares = shares.select("_id", "_share", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    drawn = keyed.join(shares.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_tie") == F.col("_share")))
    return drawn.select(*documents.columns)
