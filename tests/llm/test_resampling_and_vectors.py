"""Importance resampling, whitening and nearest neighbours against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pedalcast.llm import nearest, queries, resampling, whitening

NAN, INF = float("nan"), float("inf")


def _documents(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, weight string, rank string")


def _vectors(spark, rows):
    return spark.createDataFrame([(*r, "x", 0.0) for r in rows], "vec_id long, embedding array<float>, component string, score double")


def _features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lowered)
    return words, [zlib.crc32(x.encode()) % 10_000 for x in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_resampling_matches_its_formula(spark):
    draw = np.random.RandomState(4)
    rows = [(k, " ".join(draw.choice(["Alpha", "beta2", "ÉTÉ", "été", "x-y", "漢字", "a_b"], 15 + k % 20))) for k in range(120)]
    rows += [(500, None), (501, ""), (502, "!?"), (503, "Alpha " * 50_000), (504, rows[40][1]), (505, rows[40][1]), (-3, "beta2 " * 20)]
    target = ["alpha beta2 alpha", "ÉTÉ", None]
    found = {r.doc_id: r for r in resampling.resample(_documents(spark, rows), _documents(spark, list(enumerate(target)))).collect()}

    own, wanted = Counter(), Counter()
    for _, text in rows:
        own.update(_features(text)[1])
    for text in target:
        wanted.update(_features(text)[1])
    gains = [
        math.floor(1000 * math.log((wanted[b] + 1.0) * (own.total() + 10_000.0) / ((own[b] + 1.0) * (wanted.total() + 10_000.0)))) for b in range(10_000)
    ]
    expected = {}
    for i, text in rows:
        words, buckets = _features(text)
        weight = sum(gains[b] for b in buckets) // len(buckets) if buckets else 0
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), len(words) >= 20]
    long_enough = sorted((i for i in expected if expected[i][3]), key=lambda i: (-expected[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(long_enough[: 25 * len(long_enough) // 100])}
    assert {i: (r.n_features, r.weight, r.score, r["rank"]) for i, r in found.items()} == {i: (*x[:3], ranks.get(i)) for i, x in expected.items()}


def test_equal_scores_are_ranked_by_doc_id(spark):
    text = "one two three " * 10
    rows = [(7, text)] * 6 + [(None, text), (None, text)]
    found = resampling.resample(_documents(spark, rows), _documents(spark, [(0, "one")]), percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4] and len({r.score for r in found if r.doc_id == 7}) == 1


def test_drawn_documents_resemble_the_target(spark):
    rows = [(k, ("red apples grow here " if k % 4 else "blue engines run there ") * 10) for k in range(400)]
    drawn = resampling.draw(_documents(spark, rows), _documents(spark, [(0, "blue engines run there " * 5)]))
    assert drawn.columns == ["doc_id", "text", "weight", "rank"] and drawn.count() == 100
    assert drawn.where("text like 'blue%'").count() > 60  # a quarter of the rows


def _whitened(spark, rows, components=8):
    grid = whitening.on_grid(_vectors(spark, rows))
    fitted = whitening.fit(grid, components)
    return fitted, {r.vec_id: r for r in whitening.apply(grid, fitted).collect()}


def test_whitening_matches_a_full_decomposition(spark):
    draw = np.random.RandomState(6)
    vectors = (draw.normal(size=(700, 40)) * np.linspace(3, 1, 40) + 900).astype(np.float32)
    odd = [(900, None), (901, [None] * 40), (902, [NAN] * 40), (903, [INF] * 40), (904, [1.0]), (905, [])]
    fitted, found = _whitened(spark, [(k, x.tolist()) for k, x in enumerate(vectors)] + odd)
    grid = np.floor(1024 * vectors.astype(float)).astype(np.int64)
    centred = grid - grid.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 700)
    expected = centred @ axes[:, :-9:-1] / np.sqrt(values[:-9:-1])
    white = np.array([found[k].whitened for k in range(700)])
    assert len(found) == 700 and np.abs(white * np.sign((white * expected).sum(0)) - expected).max() < 1e-9
    assert fitted.explained == pytest.approx(values[:-9:-1] / values.sum()) and fitted.identity_error < 1e-9
    assert [found[k].deviation for k in range(700)] == np.square(700 * grid - grid.sum(0)).sum(1).tolist()


def test_whitening_without_enough_variance(spark):
    line = [(k, [float(k), 2.0 * k, 5.0]) for k in range(6)]
    fitted, found = _whitened(spark, line)
    assert fitted.explained == pytest.approx([1.0]) and np.var([r.whitened[0] for r in found.values()]) == pytest.approx(1)
    assert [len(r.whitened) for r in _whitened(spark, [(1, [1.0, 2.0])] * 3)[1].values()] == [0]
    assert _whitened(spark, [])[1] == {}
    huge = _whitened(spark, [(1, [0.0]), (2, [2.0**39]), (3, [2.0**39])])[1]
    assert huge[1].deviation is None and huge[1].whitened[0] ** 2 == pytest.approx(2)


def _brute_force(rows, k):
    usable = {}
    for i, x in rows:
        if i is not None and x and all(v is not None and math.isfinite(v) for v in x) and any(x):
            usable[i] = min(usable.get(i, x), x)
    out = []
    for q in (i for i in usable if i % 10 == 0):
        away = sorted((math.dist(np.float32(x), np.float32(usable[q])), i) for i, x in usable.items() if i != q and len(x) == len(usable[q]))
        out += [(q, n + 1, i, pytest.approx(d, rel=1e-12)) for n, (d, i) in enumerate(away[:k])]
    return sorted(out, key=lambda r: r[:2])


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.RandomState(8)
    centres = draw.normal(size=(12, 8))
    rows = [(k, (centres[k % 12] + 0.2 * draw.normal(size=8)).tolist()) for k in range(1500)]
    rows += [(k, rows[0][1]) for k in range(1500, 1900)]  # copies: equal distances go to the smaller vec_id
    rows += [(2000, None), (2010, [0.0] * 8), (2020, [NAN] * 8), (2030, [None] * 8), (2040, [1.0, 2.0]), (2041, [1.0, 3.0]), (None, rows[0][1]), rows[10], (20, [9.0] * 8)]
    table = _vectors(spark, rows)
    found = nearest.find_nearest(table, table.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == _brute_force(rows, 10)


def test_relaxed_pruning_compares_less_and_misses_little():
    draw = np.random.RandomState(9)
    vectors = draw.normal(size=(40, 6))[draw.randint(0, 40, 5000)] + 0.1 * draw.normal(size=(5000, 6))
    tree, own = nearest.VantageTree(np.arange(5000), vectors, leaf_rows=32), np.arange(0, 5000, 50)
    compared = []
    compare = tree._compare
    tree._compare = lambda rows, asking, *rest: (compared.append((rows.stop - rows.start) * len(asking)), compare(rows, asking, *rest))
    answers = []
    for factor in (1.0, 2.0):
        compared.clear()
        rows, ids, _ = tree.search(own, vectors[own], 10, factor)
        answers.append((set(zip(rows.tolist(), ids.tolist(), strict=True)), sum(compared)))
    (exact, all_work), (relaxed, less_work) = answers
    away = np.sqrt(np.square(vectors[own][:, None] - vectors).sum(2))
    away[np.arange(len(own)), own] = INF
    assert exact == {(q, i) for q in range(len(own)) for i in np.argsort(away[q])[:10].tolist()}
    assert len(exact & relaxed) >= 0.9 * len(exact) and less_work < all_work < 0.5 * 5000 * len(own)


def test_no_rows(spark):
    none = _vectors(spark, [])
    assert nearest.find_nearest(none, none).count() == 0
    assert resampling.resample(_documents(spark, []), _documents(spark, [])).count() == 0


def test_queries_return_their_columns(spark, odd_dir):
    embeddings = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where("embedding is not null").count()
    white = queries.whitened_embeddings(spark, odd_dir)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"] and white.count() <= 8 * embeddings
    assert queries.nearest_embeddings(spark, odd_dir).columns == ["query_id", "rank", "vec_id", "score"]
    found = queries.documents_like_benchmark(spark, odd_dir)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert found.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
