"""Classifiers, mixing, licences and piece encoding, mostly on rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from pedalcast.llm import language, licences, mixing, pieces, quality, queries, toxicity

ODD = [(1, None), (2, ""), (3, "12 34 !?"), (4, "x" * 200_000), (4, "x" * 200_000)]


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, score string")


def test_language_of_held_out_documents(spark, sf001):
    found = queries.document_language(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()


def test_language_of_odd_texts(spark):
    profiles = language.learn_profiles(spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), ("x", None)], "text string, lang string"))
    rows = [*ODD, (5, "und die katze"), (6, "the dog")]
    found = {r.doc_id: r.lang_pred for r in language.identify(_docs(spark, rows), profiles).collect()}
    assert [found[k] for k in (1, 2, 3, 5, 6)] == ["und", "und", "und", "de", "en"] and found[4] in ("en", "de")
    assert {r.lang_pred for r in language.identify(_docs(spark, rows), profiles.limit(0)).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = queries.document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    assert found.where("predicted = quality").count() >= 0.95 * found.count()


def test_toxicity_finds_words_that_mark_it(spark):
    # Made-up texts; "blarg" marks the toxic ones.
    rows = [(k, f"some plain words w{k % 50} here" + " you blarg" * (k % 4 == 0)) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, label int")
    documents = _docs(spark, rows)
    found = {r.doc_id: r.score for r in toxicity.score(documents, toxicity.learn(documents, labels)).collect()}
    assert all((found[k] >= 0.5) == (k % 4 == 0) for k in range(300, 400))


def test_toxicity_learns_rare_words_across_shards(spark):
    # Made-up texts; each of 20 words marks 12 toxic ones, too few for any one shard to learn it.
    marks = [f"blarg{chr(97 + k) * 3}" for k in range(20)]
    rows = [(k, "some plain words here" + f" {marks[k // 4 % 20]}" * (k % 4 == 0)) for k in range(960)]
    documents, labels = _docs(spark, rows), spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in rows], "doc_id long, label int")
    unseen = _docs(spark, [(k, f"some plain words here {m}") for k, m in enumerate(marks)])
    for shard_rows in (960, 120):
        settings = toxicity.Settings(shard_rows=shard_rows)
        assert toxicity.score(unseen, toxicity.learn(documents, labels, settings)).where("score >= 0.5").count() == 20


def test_scores_without_labels_are_neutral(spark):
    documents, none = _docs(spark, ODD), spark.createDataFrame([], "doc_id long, label int")
    features = quality.with_features(documents)
    assert [r.score for r in quality.score(features, quality.learn(features, none)).collect()] == [0.5] * 5
    assert [r.score for r in toxicity.score(documents, toxicity.learn(documents, none)).collect()] == [0.5] * 5


def test_mix_meets_budgets_exactly(spark):
    rows = [(k, s, n, k) for k, (s, n) in enumerate([("a", 5), ("a", 7), ("b", 400), ("b", 300), ("c", 100), (None, 60), ("d", 0), ("a", 5)])]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long, tie long")).collect()
    by_source = {r.source: (r.source_size, r.target) for r in mixed}
    # Weights a 5, b 2, c 1, d 5, null 2: a and null stop at three times their size, b and c share the rest 2 : 1.
    assert by_source["a"] == (17, 51.0) and by_source[None] == (60, 180.0) and by_source["d"] == (0, 0.0)
    assert by_source["b"][1] == pytest.approx((877 - 231) * 2 / 3) and by_source["c"][1] == pytest.approx((877 - 231) / 3)
    assert all(r.taken <= 3 * r["size"] for r in mixed)
    for source, (_, target) in by_source.items():
        assert sum(r.taken for r in mixed if r.source == source) == round(target)


def test_drawn_corpus_repeats_whole_texts(spark):
    documents = spark.createDataFrame([(1, "a", "one  two\nthree"), (2, "b", " ".join(map(str, range(40)))), (3, "b", None)], "doc_id long, source string, text string")
    drawn = mixing.draw(documents).collect()
    assert [r.text for r in drawn if r.doc_id == 1] == ["one  two\nthree"] * 3
    assert [len(r.text.split()) for r in drawn if r.doc_id == 2] == [40]  # the mix takes 34 of its words
    rows = [(1, "a", "x"), (2, "b", "one two three four five six seven eight nine")]
    mixed = mixing.draw(spark.createDataFrame(rows, documents.schema), seed=17).collect()
    assert {r.text for r in mixed} <= {text for _, _, text in rows}


def test_documents_without_id_or_language_stay(spark):
    rows = [(None, "a", "one two three", None), (1, "a", "four five six", None), (2, "a", "12 34", None)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, lang string")
    with_letters = corpus_pipeline.identify_language(spark, documents, "")
    distinct = corpus_pipeline.drop_near_duplicates(spark, with_letters, "")
    for found in (with_letters, distinct, mixing.draw(distinct)):
        assert {(r.doc_id, r.text) for r in found.collect()} == {(None, "one two three"), (1, "four five six")}


def test_repeated_rows_are_reduced_to_one(spark):
    rows = [(1, "a", "one two three")] * 5 + [(None, "a", "four five six")] * 5
    distinct = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, source string, text string"), "")
    assert sorted(r.text for r in distinct.collect()) == ["four five six", "one two three"]


def test_licences_match_whole_units_only(spark):
    rows = [
        (1, "Some text.\nReleased under the  MIT Licence."), (2, "released under the mit license"), (3, "It was released under the MIT License."),
        (4, "Copyright (c) 2020 A. Person\nLicensed under the Apache License, version 2.0"), (5, "All rights reserved.\n\nAll rights reserved."),
        (6, "intro\n\n" + licences.KNOWN_TEXTS[5][1] + "\n\nmore"), (7, "MIT License" + "\n" * 400), *[(k + 10, t) for k, t in ODD],
    ]
    found = {(r.doc_id, r.licence): (r.n_places, r.whole_text) for r in licences.find_licences(_docs(spark, rows)).collect()}
    assert found == {
        (1, "MIT"): (1, False), (2, "MIT"): (1, True), (4, "Apache-2.0"): (2, True),
        (5, "LicenseRef-all-rights-reserved"): (2, False), (6, "MIT"): (1, False), (7, "MIT"): (2, True),
    }


def test_entire_licences_and_file_headers_are_found(spark):
    texts = licences.entire_texts()
    header = texts["Apache-2.0"][texts["Apache-2.0"].index("   Licensed under the Apache") :]
    commented = "\n".join(f"# {line.strip()}" for line in header.splitlines())
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    rows = []
    for k, (licence, text) in enumerate(texts.items()):
        # The files around the licences are made up for the test.
        rows += [(10 * k, text), (10 * k + 1, f"A made-up file.\n{' '.join(text.split())}\nIts end.")]
    rows += [
        (1000, f"# Copyright 2020 A. Person\n#\n{commented}\nimport os"),
        (1001, f"The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n\n{texts['MIT']}"),
        (1002, texts["BSD-3-Clause"].replace("the copyright holder nor", "Made-Up Company, Inc. nor")),
        (1003, texts["MIT"].replace("free of charge", "for a fee")),
        (1004, "\n" * 400 + texts["GPL-3.0"] + "\n" * 400),
    ]
    found = {(r.doc_id, r.licence): r.whole_text for r in licences.find_licences(_docs(spark, rows)).collect()}
    expected = {(10 * k + part, licence): part == 0 for k, licence in enumerate(texts) for part in (0, 1)}
    expected[10 * list(texts).index("MPL-1.1"), "LicenseRef-all-rights-reserved"] = False  # a line of its own there
    assert found == expected | {(1000, "Apache-2.0"): False, (1001, "MIT"): True, (1002, "BSD-3-Clause"): True, (1004, "GPL-3.0"): True}


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_decode_again(spark, model_file):
    rows = [(1, "Hello  world\n a   b \n"), (2, "unterschiedlichste échelle"), (3, None), (4, ""), (5, " "), (6, "tab\t nul\x00 漢字 🎉 ok"), (7, "aaaaaaaa" * 300), (7, "x")]
    vocabulary = pieces.Vocabulary.load(model_file, "bpe")
    encoded = pieces.encode(_docs(spark, rows), vocabulary)
    reference = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert sorted((r.doc_id, r.pieces) for r in encoded.collect()) == sorted((i, reference.encode(t or "")) for i, t in rows)
    assert sorted((r.doc_id, r.text) for r in pieces.decode(encoded, vocabulary).collect()) == sorted((i, t or "") for i, t in rows)


def test_very_long_words_are_encoded(spark, model_file):
    draw = random.Random(3)
    rows = [(1, "a" * 200_000), (2, "".join(draw.choices("aeinrst", k=200_000))), (3, "".join(draw.choices("eéß漢 ", weights=[40, 3, 3, 1, 1], k=50_000)))]
    rows += [(k, "".join(draw.choices("enrst", k=k))) for k in range(55, 70)]  # both sides of the longest word that is encoded along with others
    encoded = pieces.encode(_docs(spark, rows), pieces.Vocabulary.load(model_file, "bpe"))
    reference = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert {r.doc_id: r.pieces for r in encoded.collect()} == {i: reference.encode(t) for i, t in rows}


def test_merged_pieces_need_no_shuffle(spark, model_file):
    texts = [None, "", "one two  three", "漢字 🎉 two", "x" * 70, "three\none", ""] * 5
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    encoded = pieces.encode(documents, pieces.Vocabulary.load(model_file, "bpe"))
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    reference = sentencepiece.SentencePieceProcessor(model_file=model_file)
    expected = {i: reference.encode(t or "") for i, t in enumerate(texts)}
    for chars_at_once in (1, 50):
        parts = pieces._encode_in_place(documents, pieces.Vocabulary.load(model_file, "bpe"), chars_at_once)
        assert {r.doc_id: r.pieces for r in parts.collect()} == expected


def test_unigram_vocabularies_take_the_best_sum(spark):
    scores = {"▁": -3.0, "a": -3.0, "b": -3.0, "ab": -4.0, "▁a": -4.5, "ba": -4.0, "bab": -9.0, "▁ab": -9.0}
    vocabulary = pieces.Vocabulary("unigram", {p: (k + 1, s) for k, (p, s) in enumerate(scores.items())}, (0,) * 256, 0)

    def best(word):
        ways = [(0.0, [])] + [None] * len(word)
        for end in range(1, len(word) + 1):
            ways[end] = max((ways[a][0] + scores.get(word[a:end], -19.0), [*ways[a][1], word[a:end]]) for a in range(end) if word[a:end] in scores or end - a == 1)
        return ways[-1]

    words = ["▁abab", "▁baba", "▁aczb", "▁aaabbb"]
    for row in pieces.cut_words(spark.createDataFrame([(w,) for w in words], "word string"), vocabulary).collect():
        places = [k for k in range(len(row.word) + 1) if row.cuts >> k & 1]
        parts = [row.word[a:b] for a, b in zip(places[:-1], places[1:], strict=True)]
        assert "".join(parts) == row.word and sum(scores.get(p, -19.0) for p in parts) == pytest.approx(best(row.word)[0])
    long = "▁" + "abbacb" * 20
    own = np.frombuffer(vocabulary.ids(long, None), np.int32)
    assert sum(list(scores.values())[i - 1] if i else -19.0 for i in own) == pytest.approx(best(long)[0])


def test_word_count_uses_ascii_white_space(spark):
    rows = spark.createDataFrame([(" a b  c\n",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(mixing.word_count(F.col("text"))).collect()] == [2, 0, 0]
