"""From a table of documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``run`` writes every
stage's result as Parquet and hands it to the next one.  ``docs`` has the columns of the
folder's ``documents`` table; all stages but the last return them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm import language, lines, mixing, pieces, similar_texts
from pedalcast.plans.storage import materialize


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose language can't be told: those without a letter."""
    profiles = materialize(language.learn_profiles(docs), "language-profiles")
    if profiles.isEmpty():
        return docs.where(F.col("text").rlike("\\p{L}"))
    judged = language.identify(docs, profiles, keep=tuple(docs.columns))
    return judged.where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that three or more documents share out of all but the last one."""
    kept = lines.drop_shared_lines(docs)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*(changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each class of similar texts.

    Documents without a doc_id belong to no class and stay.  Of rows with the same doc_id and
    text, or the same text and no doc_id, one stays.
    """
    first = similar_texts.join_similar(docs).where("doc_id = class_id").select("doc_id").distinct()
    kept = docs.join(first.hint("merge"), "doc_id", "left_semi").select(*docs.columns)
    return kept.dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null").dropDuplicates(["text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares."""
    return mixing.draw(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, for the vocabulary in the folder that TOKENIZER_DIR names."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(docs, pieces.Vocabulary.load(model_file, "bpe"))


STAGES = [
    ("language identification", identify_language),
    ("shared line removal", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
