"""Lexical search, whitening and term fingerprints against direct computations on small invented rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quadrat.llm import lexical_search, queries, term_fingerprints, whitening

WORDS = [a + b for a in "ka lo mi ne ru ta so ve été 漢".split() for b in "ba co du 7 fi go".split()]
DOCS = "doc_id long, text string, n long, terms string, key string, score double"


def prose(seed: int, words: int) -> str:
    """Invented prose in which some words are far more frequent than others."""
    draw = random.Random(seed)
    return " ".join(WORDS[int(len(WORDS) * draw.random() ** 2)] for _ in range(words))


#: Nulls, an empty text, marks only, repeated rows, a very long text and extra columns of clashing names.
ODD = [(1, None), (2, ""), (None, prose(1, 40)), (3, " \n\t_-_!"), (4, prose(1, 40)), (4, prose(1, 40)), (5, prose(2, 60_000)),
       (6, "KaBa kaba\0lobo " * 9), (7, "Été_x漢7½,a"), (None, None)] + [(k, prose(k, k)) for k in range(8, 60)]


def table(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", "y", 0.5) for row in rows], DOCS)


def best_by_hand(docs, query, best=10):
    """Score every document for one query, term by term."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    held = [(doc_id, words) for doc_id, words in held if words]
    n_docs, n_words, found = len(held), sum(sum(words.values()) for _, words in held), []
    for doc_id, words in held:
        score = 0
        for term in set(split(query)) & set(words):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in w for _, w in held) + 1)))
            score += weight * (10**9 * words[term] // (1000 * words[term] + 8 * (10 + 90 * sum(words.values()) * n_docs // n_words)))
        if score:
            found.append((-score, doc_id is None, doc_id or 0))
    return [(None if nameless else doc_id, -score) for score, nameless, doc_id in sorted(found)[:best]]


@pytest.mark.parametrize("terms_per_pass", [10, 50_000])
def test_search_equals_scoring_every_document_for_each_query(spark, monkeypatch, terms_per_pass):
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", terms_per_pass)
    asked = {1: prose(5, 12) + " kaba", 2: prose(6, 30), 3: "kaba LOCO lobo", 4: None, 5: "unheard", 6: prose(6, 30) + " miba"}
    found = lexical_search.search(table(spark, ODD), spark.createDataFrame(list(asked.items()), "item_id long, text string")).collect()
    for item_id, text in asked.items():
        rows = sorted((row.rank, row.doc_id, row.score) for row in found if row.item_id == item_id)
        assert [row[1:] for row in rows] == best_by_hand(ODD, text)
        assert [row[0] for row in rows] == list(range(1, len(rows) + 1))


def test_search_without_documents_or_queries_is_empty(spark):
    some = table(spark, ODD[4:5])
    assert lexical_search.search(some, spark.createDataFrame([], "item_id long, text string")).isEmpty()
    assert lexical_search.search(table(spark, []), spark.createDataFrame([(1, "kaba")], "item_id long, text string")).isEmpty()


def test_shared_sums_save_additions_and_equal_plain_sums():
    draw = np.random.default_rng(1)
    sets = [np.flatnonzero(draw.random(60) < 0.3) for _ in range(40)] + [np.array([], int), np.arange(30), np.arange(30)]
    plan = lexical_search.SharedSums(sets, 60)
    scores = np.zeros((plan.rows, 5), np.int64)
    scores[:60] = draw.integers(0, 10**12, (60, 5))
    assert (plan.add_up(scores.copy()) == [scores[query].sum(0) for query in sets]).all()
    assert plan.additions < 0.8 * sum(max(len(query) - 1, 0) for query in sets)


@pytest.mark.parametrize("values", [
    [9, 5, 2, 1, 0.5], [3, 3, 3, 1, 1], [1 + 1e-9, 1, 1 - 1e-9, 0.5, 0.5 + 1e-12], [1e6, 1, 1e-3, 0, 0], [0] * 5, [2]])
def test_eigenvectors_are_right_to_double_precision(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(size, size)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigen(matrix)
    scale = max(values) or 1
    assert np.abs(found - sorted(values, reverse=True)).max() < 1e-14 * scale
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * scale


def test_whitening_equals_a_direct_computation(spark):
    draw = np.random.default_rng(3)
    rows = (draw.normal(size=(70, 6)) * [9, 9, 4, 2, 1, 0] * 20 + 1_000_000).astype(int).tolist()
    rows += rows[:1] * 50  # a repeated vector counts once in the fit
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [1, 2]), (None, rows[3])]
    found = whitening.whiten(spark.createDataFrame([*enumerate(rows), *odd], "vec_id long, x array<long>"), components=16).collect()
    distinct = np.unique(rows, axis=0)
    gaps = distinct - distinct.mean(0)
    values, vectors = np.linalg.eigh(gaps.T @ gaps / len(distinct))
    assert {row.vec_id for row in found} == {*range(len(rows)), None} and {row.component for row in found} == {1, 2, 3, 4, 5}
    for component in range(1, 6):
        got = {row.vec_id: row for row in found if row.component == component}
        want = (np.array(rows) - distinct.mean(0)) @ vectors[:, -component] / math.sqrt(values[-component])
        values_got = np.array([got[k].whitened for k in range(len(rows))])
        assert min(np.abs(values_got - want).max(), np.abs(values_got + want).max()) < 1e-9
        assert got[None].whitened == got[3].whitened
        assert math.isclose(got[0].explained, values[-component] / values.sum(), rel_tol=1e-9)
    exact = {k: sum((len(distinct) * x - int(s)) ** 2 for x, s in zip(row, distinct.sum(0))) for k, row in enumerate(rows)}
    assert all(row.deviation == exact[row.vec_id] and row.n == len(distinct) and row.identity_error < 1e-12 for row in found if row.vec_id is not None)


def test_whitening_of_equal_vectors_or_none_is_empty(spark):
    assert whitening.whiten(spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id long, x array<long>")).isEmpty()
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, x array<long>")).isEmpty()


def test_embeddings_with_missing_or_infinite_entries_are_left_out(spark, tmp_path):
    draw = np.random.default_rng(4)
    rows = [(k, draw.normal(size=3).tolist()) for k in range(9)] + [(20, None), (21, [1.0, None, 2.0]), (22, [1.0, math.nan, 2.0]), (23, [math.inf, 1.0, 2.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert Counter(row.vec_id for row in found) == {k: 3 for k in range(9)}


def test_edited_copies_follow_the_next_document(spark):
    docs = [(k, prose(k, 20 + k)) for k in range(1, 40)] + [(100, ""), (90, "ab"), (80, None), (None, "last one")]
    found = {row.doc_id: row for row in term_fingerprints.edited_copies(table(spark, docs)).collect()}
    order = sorted(docs, key=lambda row: (row[0] is None, -(row[0] or 0)))
    assert len(found) == len(docs)
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (found[doc_id].n_chars, found[doc_id].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[doc_id].near_edited <= 1 and 0 <= found[doc_id].near_next <= 1


def test_fingerprints_tell_equal_similar_and_other_texts_apart(spark):
    names = [f"{a}{b}{c}" for a in WORDS[:20] for b in WORDS[20:40] for c in "xy"]
    texts = [" ".join(random.Random(k).choices(names, k=80)) for k in range(60)]
    slightly = texts[1].replace(texts[1].split()[9], "changed")
    docs = [*enumerate(texts), (60, texts[0]), (61, slightly), (62, texts[1]), (63, "!"), (64, "!"), (65, "?"), *ODD]
    found = term_fingerprints.edited_copies(table(spark, docs)).collect()
    assert len(found) == len(docs)
    prints = {row.doc_id: row for row in found if row.doc_id in (0, 60, 61, 62, 63, 64, 65)}
    assert prints[0].fingerprint == prints[60].fingerprint != prints[61].fingerprint
    assert 0.6 < prints[62].near_next < 1 and prints[61].near_next < 0.2
    assert prints[64].near_next == 1 and prints[65].near_next == 0
    mean = lambda name: sum(getattr(row, name) for row in found) / len(found)
    assert mean("near_edited") > 2 * mean("near_next")


def test_fingerprints_of_an_empty_table_and_of_a_sole_document(spark):
    assert term_fingerprints.edited_copies(table(spark, [])).isEmpty()
    (row,) = term_fingerprints.edited_copies(table(spark, [(1, "abcd")])).collect()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and row.near_next == 1
