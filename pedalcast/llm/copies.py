"""Exact deduplication with an index of live digests behind cuckoo filters.

The index is split into shards by digest.  Each shard has a cuckoo filter: buckets of four
16-bit fingerprints, each digest in one of two buckets, so digests can be deleted as well as
added.  A digest that the filter doesn't know is new for certain and costs no look at stored
rows.  A hit may be chance, so it is verified by a join with the stored digests, which lie in
the same shards.  When a filter overflows it is rebuilt at twice the size from the stored
digests of its shard.

Copies are pre-aggregated to one row per digest before anything is shuffled by digest, so a
text with a third of all rows costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalcast.llm.words import WHITE_SPACE
from pedalcast.plans.storage import materialize

_SLOTS = 4
_KICKS = 200
_FILTER = "shard int, slots binary"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


class CuckooFilter:
    """Fingerprints of 64-bit keys in ``n`` buckets, a power of two, of four slots; 0 marks a free slot."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, _SLOTS)

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / (_SLOTS * 0.8)))))
        return cls(np.zeros(buckets * _SLOTS, np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.int64).view(np.uint64)
        marks = (keys >> np.uint64(48)).astype(np.int64) % 65535 + 1
        first = (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        return bucket ^ (mark * 0x5BD1E995 & (len(self.slots) - 1))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.slots[first] == marks[:, None]) | (self.slots[second] == marks[:, None])).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys; False when one finds no place, after which the filter must be rebuilt."""
        for mark, first, second in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            at = first if (self.slots[first] == 0).any() else second
            for kick in range(_KICKS):
                free = np.flatnonzero(self.slots[at] == 0)
                if len(free):
                    self.slots[at, free[0]] = mark
                    break
                turn = (mark + kick) % _SLOTS
                mark, self.slots[at, turn] = int(self.slots[at, turn]), mark
                at = int(self._other(at, mark))
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Delete keys that were added before."""
        for mark, first, second in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for at in (first, second):
                found = np.flatnonzero(self.slots[at] == mark)
                if len(found):
                    self.slots[at, found[0]] = 0
                    break


def _key(digest: Column) -> Column:
    return F.xxhash64(digest)


@dataclass
class DigestIndex:
    """Live digests: ``stored`` (shard, digest, ...) and one cuckoo filter per shard in ``filters``."""

    spark: SparkSession
    shards: int
    stored: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, shards: int, schema: T.StructType) -> DigestIndex:
        stored = spark.createDataFrame([], T.StructType([T.StructField("shard", T.IntegerType()), *schema.fields]))
        return cls(spark, shards, stored, spark.createDataFrame([], _FILTER))

    def _sharded(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("shard", F.pmod(F.hash(F.lit(5), "digest"), F.lit(self.shards)))

    def known(self, rows: DataFrame) -> DataFrame:
        """``rows`` (digest, ...) with shard and ``hit``: False for a digest that is certainly new."""
        rows = self._sharded(rows)
        names = [c for c in rows.columns if c != "shard"]

        def probe(new: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
            keys = new["_key"].to_numpy("int64")
            hit = CuckooFilter(np.frombuffer(own["slots"].iloc[0], np.uint16)).holds(keys) if len(own) else np.zeros(len(keys), bool)
            return new.drop(columns="_key").assign(hit=hit)

        keyed = rows.select(*names, "shard", _key(F.col("digest")).alias("_key"))
        schema = T.StructType([*(keyed.schema[c] for c in names), keyed.schema["shard"], T.StructField("hit", T.BooleanType())])
        return keyed.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(probe, schema)

    def changed(self, stored: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None) -> DigestIndex:
        """The index with other ``stored`` rows, after digests were added or removed.

        Filters take the change in place; one that overflows is rebuilt from the digests stored in its shard.
        """
        moves = [x.select("shard", _key(F.col("digest")).alias("_key"), F.lit(sign).alias("sign")) for x, sign in ((removed, -1), (added, 1)) if x is not None]
        change = moves[0] if len(moves) == 1 else moves[0].unionByName(moves[1])

        def update(new: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
            shard = int((new if len(new) else own)["shard"].iloc[0])
            cuckoo = CuckooFilter(np.frombuffer(own["slots"].iloc[0], np.uint16).copy()) if len(own) else CuckooFilter.sized((new["sign"] > 0).sum())
            cuckoo.remove(new.loc[new["sign"] < 0, "_key"].to_numpy("int64"))
            fits = cuckoo.add(new.loc[new["sign"] > 0, "_key"].to_numpy("int64"))
            return pd.DataFrame({"shard": [shard], "slots": [cuckoo.slots.tobytes() if fits else None], "size": [cuckoo.slots.size]})

        filters = materialize(
            change.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(update, _FILTER + ", size long"), "cuckoo-filters"
        )
        full = filters.where("slots is null").select("shard", "size")

        def rebuild(rows: pd.DataFrame) -> pd.DataFrame:
            keys, size = rows["_key"].to_numpy("int64"), int(rows["size"].iloc[0])
            cuckoo = CuckooFilter.sized(max(len(keys), size))
            while not cuckoo.add(keys):
                cuckoo = CuckooFilter.sized(2 * cuckoo.slots.size)
            return pd.DataFrame({"shard": rows["shard"].iloc[:1], "slots": [cuckoo.slots.tobytes()]})

        grown = (
            stored.select("shard", _key(F.col("digest")).alias("_key"))
            .join(F.broadcast(full), "shard")  # one row per shard at most
            .groupBy("shard").applyInPandas(rebuild, _FILTER)
        )
        return DigestIndex(self.spark, self.shards, stored, filters.where("slots is not null").select("shard", "slots").unionByName(grown))


def _per_digest(rows: DataFrame, *keys: str) -> DataFrame:
    """Of each digest's (chars, minus_id, group_size) the row to keep: most characters, then smallest doc_id."""
    best = rows.groupBy(*keys).agg(F.max(F.struct("chars", "minus_id")).alias("best"), F.sum("group_size").alias("group_size"))
    return best.select(*keys, "best.*", "group_size")


def add_batch(index: DigestIndex, rows: DataFrame) -> DigestIndex:
    """Add (digest, chars, minus_id, group_size), one row per digest; digests already stored are merged with theirs."""
    probed = materialize(index.known(rows), "probed-digests")
    hits = probed.where("hit").drop("hit")
    old = index.stored
    merged = _per_digest(old.unionByName(hits), "shard", "digest")
    fresh = probed.where("not hit").drop("hit")
    stored = materialize(merged.unionByName(fresh), "stored-digests")
    chance = hits.join(old, ["shard", "digest"], "left_anti")  # filter hits that no stored digest confirms
    return index.changed(stored, added=fresh.unionByName(chance.select(*fresh.columns)))


def drop_digests(index: DigestIndex, digests: DataFrame) -> DigestIndex:
    """Delete digests (digest) from the index; unknown ones change nothing."""
    gone = materialize(index.stored.join(digests.select("digest").distinct(), "digest", "left_semi").select("shard", "digest"), "dropped-digests")
    return index.changed(materialize(index.stored.join(gone, ["shard", "digest"], "left_anti"), "stored-digests"), removed=gone)


def find_copies(documents: DataFrame, batches: int = 2, digests_per_shard: int = 200_000) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row for each row of ``documents`` (doc_id, text).

    Texts are copies when they are equal without ASCII white space; null counts as empty.
    The one with the most characters stays, then the smallest doc_id (null last).  Of rows
    that are equal in both, all count as kept.  Documents enter the index in batches.
    """
    spark = documents.sparkSession
    rows = materialize(
        documents.select("doc_id", text_digest(F.col("text")).alias("digest"), F.coalesce(F.length("text"), F.lit(0)).alias("chars")), "text-digests"
    )
    counted = rows.select("digest", "chars", (-F.col("doc_id")).alias("minus_id"), F.lit(1).cast("long").alias("group_size"))
    index = DigestIndex.empty(spark, 1 + rows.count() // digests_per_shard, counted.schema)
    for k in range(batches):
        index = add_batch(index, _per_digest(counted.where(F.pmod(F.hash("minus_id"), F.lit(batches)) == k), "digest"))
    groups = index.stored.select("digest", (-F.col("minus_id")).alias("keep_id"), F.col("chars").alias("most"), "group_size")
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("most"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
