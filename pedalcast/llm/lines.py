"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

A :class:`LineRuns` keeps, for every line key seen, in how many documents it occurs and the
largest doc_id among them.  Each batch of documents adds one run, split into buckets by key
and sorted within them.  When a level holds ``fan_in`` runs they are compacted into
one run of the next level, so a key lies in few runs however many batches have come.  All
runs have the same buckets, so Spark merges them, and merge-anti-joins documents' lines
with them, without shuffling or sorting the runs again.

A line's key is the line without ASCII white space at both ends and with A-Z in lower case.

Keys are compared by 96 bits of hashes: two of 10**12 keys share them with a chance of 1 in
10**5.

Defined results: a null or empty text is one empty line.  A document that holds a line
several times counts once and loses or keeps all of them.  Rows that share a doc_id count as
one document.  Rows without a doc_id lose nothing and don't count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.words import WHITE_SPACE
from pedalcast.plans.storage import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEY = ["k1", "k2"]


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


class LineRuns:
    """The levelled runs: partitions of one bucketed table, so that one scan merges any of them."""

    def __init__(self, spark: SparkSession, buckets: int, fan_in: int = 4):
        self.spark, self.buckets, self.fan_in = spark, buckets, fan_in
        self.levels: list[list[int]] = [[]]
        self._table, self._next = f"line_runs_{uuid.uuid4().hex}", 0

    def _write(self, run: DataFrame) -> int:
        number, self._next = self._next, self._next + 1
        write_buckets(run.withColumn("run", F.lit(number)), self._table, self.buckets, "run")
        return number

    def add(self, lines: DataFrame) -> None:
        """Add a batch's (k1, k2, doc_id), each line once per document, as a run; compact full levels."""
        self.levels[0].append(self._write(lines.groupBy(*_KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))))
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            old, self.levels[level] = self.levels[level], []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(self._write(self._merged(old)))
            for run in old:
                self.spark.sql(f"ALTER TABLE {self._table} DROP IF EXISTS PARTITION (run = {run})")

    def _merged(self, runs: list[int]) -> DataFrame:
        rows = self.spark.table(self._table).where(F.col("run").isin(runs))
        return rows.groupBy(*_KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def shared(self, least_docs: int) -> DataFrame:
        """(k1, k2, last_doc) of the keys in at least that many documents."""
        return self._merged([x for level in self.levels for x in level]).where(F.col("n_docs") >= least_docs).select(*_KEY, "last_doc")

    def drop(self) -> None:
        """Drop the runs' table."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table}")


def write_buckets(rows: DataFrame, table: str, buckets: int, part: str) -> None:
    """Append rows to a table by the buckets of their key, sorted within them."""
    rows.write.format("parquet").mode("append").partitionBy(part).bucketBy(buckets, *_KEY).sortBy(*_KEY).saveAsTable(table)


def drop_shared_lines(documents: DataFrame, least_chars: int = 20, least_docs: int = 3, batches: int = 4) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_text) for each row of ``documents`` (doc_id, text), after its other
    columns; columns of these names are replaced.

    Lines whose key has ``least_chars`` characters or more and occurs in ``least_docs``
    documents or more stay only in the document with the largest doc_id that holds them.
    Since that depends on all documents, every batch has added its run before the lines are
    held against the runs.
    """
    spark = documents.sparkSession
    runs = LineRuns(spark, int(spark.conf.get("spark.sql.shuffle.partitions")), fan_in=batches)
    text_hash = F.hash("text")  # tells rows with the same doc_id apart
    key = line_key(F.col("line"))
    lines = (
        documents.where("doc_id is not null")
        .select("doc_id", text_hash.alias("text_hash"), split_lines(F.col("text")).alias("lines"))  # a step of its own, or each line hashes the text again
        .select("doc_id", "text_hash", F.posexplode_outer("lines").alias("at", "line"))
        .select("doc_id", "text_hash", "at", key.alias("key"))
        .where(F.length("key") >= least_chars)
        .select("doc_id", "text_hash", "at", F.xxhash64("key").alias("k1"), F.hash("key").alias("k2"))
        .withColumn("batch", F.pmod(F.hash("doc_id"), F.lit(batches)))
        .repartition(runs.buckets, *_KEY)
    )
    occurrences = f"line_occurrences_{uuid.uuid4().hex}"
    write_buckets(lines, occurrences, runs.buckets, "batch")
    seen = spark.table(occurrences)
    for k in range(batches):
        runs.add(seen.where(F.col("batch") == k).select("doc_id", *_KEY).distinct())
    dropped = (
        seen.join(runs.shared(least_docs), _KEY)
        .where(F.col("doc_id") != F.col("last_doc"))
        .groupBy(F.col("doc_id").alias("_drop_doc"), F.col("text_hash").alias("_drop_text")).agg(F.collect_list("at").alias("_drop"))
    )
    dropped = materialize(dropped, "shared-lines")
    runs.drop()
    spark.sql(f"DROP TABLE IF EXISTS {occurrences}")

    marked = documents.join(dropped.hint("merge"), (F.col("doc_id") == F.col("_drop_doc")) & (text_hash == F.col("_drop_text")), "left")
    own = split_lines(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), F.col("_drop"))
    kept_text = F.when(F.col("_drop").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        # The text is split once and bound to a name; without it Spark splits it again for every line that stays.
        F.transform(F.array(own), lambda lines: F.array_join(F.transform(kept, lambda at: lines[at]), "\n"))[0]
    )
    return marked.select(
        *(documents[c] for c in documents.columns if c not in ("n_lines", "n_dropped", "kept_text")),
        F.size(own).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.array_distinct("_drop")), F.lit(0)).cast("long").alias("n_dropped"),
        kept_text.alias("kept_text"),
    )
