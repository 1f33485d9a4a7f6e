"""The corpus operators applied to a folder of corpus tables.

Every function takes (spark, folder) and reads whole tables: ``documents`` (doc_id, text,
lang, source, ...), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding, label) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm import (
    copies,
    language,
    licences,
    lines,
    mixing,
    nearest,
    pieces,
    quality,
    resampling,
    similar_texts,
    similar_vectors,
    toxicity,
    whitening,
)
from pedalcast.plans.storage import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold for each doc_id, for holding rows out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; learnt from four of five labelled folds."""
    labels = _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    features = materialize(quality.with_features(_table(spark, folder, "documents")), "quality-features")
    return _judged(quality.score(features, quality.learn(features, labels)), 0.3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; learnt from four of five labelled folds."""
    labels = _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    documents = _table(spark, folder, "documents")
    return _judged(toxicity.score(documents, toxicity.learn(documents, labels)), 0.5)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; profiles learnt from three of four folds."""
    documents = _table(spark, folder, "documents")
    found = language.identify(documents, language.learn_profiles(documents.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of 20 characters or more that three documents share are dropped from all but the last one."""
    found = lines.drop_shared_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy of its text that stays, and how many copies there are."""
    return copies.find_copies(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 in turn takes from every document."""
    documents = _table(spark, folder, "documents")
    sized = documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("tie"))
    return mixing.mix(materialize(sized, "document-sizes")).drop("source", "tie")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences whose notice or text a document carries as a line, a paragraph or its whole text."""
    return licences.find_licences(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, by word 5-grams with a similarity of 0.8 or more."""
    return similar_texts.join_similar(_table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label that are near-duplicates: a cosine of 0.98 or more."""
    return similar_vectors.find_similar(_table(spark, folder, "embeddings"))


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and the digest of the text that they decode to.

    ``model_file`` is a BPE vocabulary, by default ``piece_bpe_32k.model`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    vocabulary = pieces.Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "bpe")
    # Stored in between, so that no task runs an encoder and a decoder side by side.
    encoded = materialize(pieces.encode(_table(spark, folder, "documents"), vocabulary), "document-pieces")
    return pieces.decode(encoded, vocabulary).select("doc_id", "pieces", F.sha2("text", 256).alias("decoded_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the benchmark's texts, and the rank of the quarter drawn to resemble them."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's value on each of the eight leading principal components, scaled to variance one."""
    rows = whitening.on_grid(_table(spark, folder, "embeddings"))
    found = whitening.fit(rows)
    explained = F.array(*map(F.lit, found.explained.tolist())).cast("array<double>")
    return whitening.apply(rows, found).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by Euclidean distance."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.find_nearest(vectors, vectors.where("vec_id % 100 = 0"))
