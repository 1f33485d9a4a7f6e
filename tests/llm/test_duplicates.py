"""Duplicate removal against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pytest

from pedalcast.llm import copies, lines, similar_texts, similar_vectors
from pedalcast.llm.components import connected_components

SHARED = "This line is Shared by many documents"


def _docs(spark, rows, schema="doc_id long, text string, k1 string, drop string"):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], schema)


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (3, 9), (5, 6), (6, 5), (7, 7), (8, 6), (20, 19), (19, 18), (18, 17), (17, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys((1, 2, 3, 9, 17, 18, 19, 20), 1), **dict.fromkeys((5, 6, 8), 5)}


def test_shared_lines_stay_in_the_last_document(spark):
    rows = [
        (1, f"own line of one\n  {SHARED.upper()}\t\n{SHARED}"), (2, f"{SHARED}\nshort"), (3, SHARED), (4, None), (5, ""), (6, "short\n\n"),
        (7, "short"), (8, "Ünder twenty chars ÄÖÜ"), (9, "Ünder twenty chars äöü"), (10, "ünder twenty chars ÄÖÜ"),
    ]
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in lines.drop_shared_lines(_docs(spark, rows)).collect()}
    assert found[1] == (3, 2, "own line of one")
    assert found[2] == (2, 1, "short")
    assert found[3] == (1, 0, SHARED)
    assert found[4] == found[5] == (1, 0, "")
    assert found[6] == (3, 0, "short\n\n")
    assert [found[k][1] for k in (8, 9, 10)] == [0, 0, 0]  # only A-Z are lower-cased, so these keys differ


def test_time_of_line_removal_grows_with_the_text(spark):
    text = "\n".join(f"a line of its own with the number {k}" for k in range(100_000))
    start = time.monotonic()
    found = {r.doc_id: r for r in lines.drop_shared_lines(_docs(spark, [(1, f"{SHARED}\n{text}"), (2, SHARED), (3, SHARED)])).collect()}
    assert found[1].kept_text == text and found[1].n_dropped == 1
    assert time.monotonic() - start < 60  # splitting the text for every line again would take many minutes


def test_line_runs_are_compacted_level_by_level(spark):
    runs = lines.LineRuns(spark, buckets=2, fan_in=2)
    for k in range(5):
        runs.add(spark.createDataFrame([(7, 7, k), (k, 0, k)], "k1 long, k2 int, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [tuple(r) for r in runs.shared(5).collect()] == [(7, 7, 4)]
    runs.drop()


def test_exact_copies_keep_the_longest_text(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "ab"), (4, None), (5, " \n"), (6, "A b"), (7, "a b")]
    found = {r.doc_id: r for r in copies.find_copies(_docs(spark, rows)).collect()}
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in found.items()} == {
        1: (2, 3, False), 2: (2, 3, True), 3: (2, 3, False), 4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True), 7: (7, 1, True),
    }
    assert found[1].text_sha256 == hashlib.sha256(b"ab").hexdigest()


def test_cuckoo_filter_forgets_deleted_keys_and_reports_overflow():
    keys = np.random.RandomState(0).randint(-(2**62), 2**62, 1000)
    cuckoo = copies.CuckooFilter.sized(len(keys))
    assert cuckoo.add(keys) and cuckoo.holds(keys).all()
    cuckoo.remove(keys[:500])
    assert cuckoo.holds(keys[500:]).all() and cuckoo.holds(keys[:500]).sum() < 5
    assert not copies.CuckooFilter.sized(10).add(keys)


def test_digest_index_grows_and_deletes(spark):
    def rows(a, b):
        return spark.range(a, b).selectExpr("sha2(cast(id as string), 256) as digest", "1 as chars", "-id as minus_id", "1L as group_size")

    index = copies.DigestIndex.empty(spark, 2, rows(0, 1).schema)
    index = copies.add_batch(index, rows(0, 20))
    index = copies.add_batch(index, rows(10, 1500))  # overflows filters sized for the first batch
    assert index.stored.count() == 1500
    assert index.known(rows(0, 1500).select("digest")).where("hit").count() == 1500
    index = copies.drop_digests(index, rows(0, 700).select("digest"))
    assert index.stored.count() == 800
    assert index.known(rows(0, 700).select("digest")).where("hit").count() < 10


def test_similar_texts_match_brute_force(spark):
    draw = np.random.RandomState(3)
    vocabulary = [f"w{k}" for k in range(500)]
    base = [list(draw.choice(vocabulary, 120)) for _ in range(6)]
    rows = []
    for k in range(60):
        own = list(base[k % 6])
        for at in draw.randint(0, 120, k % 7):
            own[at] = "Changed"
        rows.append((k, " ".join(own)))
    rows += [(100, "one two"), (101, "One\n two "), (102, "two one"), (103, None), (104, ""), (105, " ")]
    grams = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    near = {i: {j for j in grams if j != i and grams[i] and 10 * len(grams[i] & grams[j]) >= 8 * len(grams[i] | grams[j])} for i in grams}
    found = {r.doc_id: r for r in similar_texts.join_similar(_docs(spark, rows)).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in near.items()}
    assert all(found[i].class_id == found[j].class_id for i in near for j in near[i])
    assert found[101].class_id == 100 and [found[k].class_id for k in (102, 103, 104, 105)] == [102, 103, 104, 105]


def test_pages_with_one_template_fall_apart_before_they_are_compared(spark, monkeypatch):
    draw = np.random.RandomState(5)
    template = [f"t{k}" for k in range(70)]
    pages = [template + [f"p{k}x{j}" for j in draw.randint(0, 10**6, 30)] for k in range(600)]
    pages += [pages[0][:at] + ["changed"] + pages[0][at + 1 :] for at in range(2, 95, 9)]
    rows = [(k, " ".join(p)) for k, p in enumerate(pages)]
    sizes = []
    in_blocks = similar_texts._in_blocks
    monkeypatch.setattr(similar_texts, "_in_blocks", lambda groups: sizes.append(groups.groupBy("component").count().agg({"count": "max"}).first()[0]) or in_blocks(groups))
    found = {r.doc_id: r for r in similar_texts.join_similar(_docs(spark, rows)).collect()}
    grams = [{tuple(p[k : k + 5]) for k in range(96)} for p in pages]
    near = [sum(10 * len(a & b) >= 8 * len(a | b) for b in grams) - 1 for a in grams]
    assert [found[k].n_links for k in range(len(pages))] == near and near[0] == 11
    assert sizes[0] > 500 and sizes[1] < 20


def test_texts_at_the_threshold_share_a_first_gram():
    draw = np.random.RandomState(6)
    for _ in range(300):
        own = draw.permutation(1000)[: draw.randint(2, 60)].astype(np.uint32)
        other = np.concatenate((own[: draw.randint(1, len(own) + 1)], draw.randint(1000, 2000, draw.randint(0, 9)).astype(np.uint32)))
        a, b, common = np.unique(own), np.unique(other), draw.randint(0, 1000, 300).astype(np.uint32)
        both = len(np.intersect1d(a, b))
        if 10 * both >= 8 * (len(a) + len(b) - both):
            assert len(np.intersect1d(similar_texts.prefix(a, common, 0.8), similar_texts.prefix(b, common, 0.8)))


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, text), (2, text), (2, text), (3, f"{text} more"), (3, f"{text} more"), (4, "alone"), (4, "alone")]
    found = {tuple(r) for r in similar_texts.join_similar(_docs(spark, rows)).select("doc_id", "class_id", "n_links").collect()}
    assert found == {(1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 0)}


def test_bayesian_limits_rise_with_the_evidence():
    limits = similar_texts.fewest_matches(0.8, 1e-4)
    assert limits == sorted(limits) and 10 < limits[0] < 20 and limits[-1] < 0.8 * 192


def test_similar_vectors_match_brute_force(spark):
    draw = np.random.RandomState(1)
    centres = draw.normal(size=(20, 16))
    rows = [(k, [float(x) for x in centres[k % 20] + draw.normal(size=16) * 0.05 * (k % 4)], k % 2) for k in range(300)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, rows[0][1], None), (905, rows[0][1], 0), (906, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in similar_vectors.find_similar(table).collect()}
    unit = np.array([r[1] for r in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    expected = near.sum(1) - 1 + near[:, 0]  # 905 is a copy of row 0
    counts = np.array([found[k].n_links for k in range(300)])
    assert (counts <= expected).all() and counts.sum() >= 0.99 * expected.sum()
    assert [found[k].n_links for k in (900, 901, 902, 903, 904, 906)] == [0] * 6 and found[905].component_id == 0


@pytest.mark.parametrize("same", [True, False])
def test_sparse_links_are_found_when_walks_miss_them(same):
    draw = np.random.RandomState(2)
    vectors = draw.normal(size=(600, 16))
    vectors[301] = vectors[2] + 0.01 * draw.normal(size=16)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = similar_vectors.SmallWorldGraph(vectors)
    # A graph without ties, so that every walk ends where it begins.
    graph.links, graph.around = [np.full_like(x, -1) for x in graph.links], [np.empty(0, int)] * 600
    queries = vectors if same else vectors[1:301] + 1e-9
    found = similar_vectors.linked(graph, queries, 0.98, 24, 0.99, same)
    expected = queries @ vectors.T >= 0.98
    if same:
        np.fill_diagonal(expected, False)
    assert expected[2 if same else 1, 301] and (found == expected).all()


@pytest.mark.parametrize("run", [lines.drop_shared_lines, copies.find_copies, similar_texts.join_similar])
def test_empty_tables_give_empty_results(spark, run):
    assert run(_docs(spark, [])).count() == 0


def test_no_vectors(spark):
    assert similar_vectors.find_similar(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
