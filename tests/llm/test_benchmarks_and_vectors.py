"""Benchmark passages, ranked search and whitening against brute force, on rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import contamination, lexical_search, whitening

ODD_TEXTS = [None, "", " .,\n", "one", "Über-Größe 日本 42nd", "a b c", "A.b,C d", "same words " * 3000]


def split(text, pattern):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall(pattern, text or "")]


def plain(text):
    return split(text, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(40)]
    return [*ODD_TEXTS, *(" ".join(rng.choices(vocabulary, k=rng.randint(1, 200))) for _ in range(60))]


@pytest.fixture(scope="module")
def items(texts):
    """Passages cut from the documents (some copied twice), short items, and items without words or id."""
    own = [(n, " ".join((texts[n + 10] or "").split()[5:5 + 4 * n])) for n in range(12)]
    return [*own, (20, "b C"), (21, "words same words same words same"), (22, None), (23, " ! "), (None, texts[12]), (1, texts[15]), own[3]]


@pytest.mark.parametrize("pass_runs", [contamination.PASS_RUNS, 40])
def test_passages_match_brute_force(spark, texts, items, monkeypatch, pass_runs):
    monkeypatch.setattr(contamination, "PASS_RUNS", pass_runs)
    windows = {}
    for item, text in items:
        words = plain(text)
        size = min(10, len(words))
        for start in range(len(words) - size + 1 if size and item is not None else 0):
            windows.setdefault(tuple(words[start:start + size]), set()).add(str(item))
    expected = {}
    for doc, text in enumerate(texts):
        words, hit, found = plain(text), set(), set()
        for size in {len(w) for w in windows}:
            for start in range(len(words) - size + 1):
                if own := windows.get(tuple(words[start:start + size])):
                    hit |= set(range(start, start + size))
                    found |= own
        expected[doc] = (len(words), len(hit), sorted(found))
    docs = spark.createDataFrame([*enumerate(texts), (12, texts[12])], "doc_id long, text string").selectExpr("*", "1 AS n_words", "2 AS run")
    table = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 AS at")
    rows = contamination.find_passages(docs, table).withColumn("hit", contamination.covered_words("spans")).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in rows} == expected


def test_documents_without_benchmark_items_are_clean(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert {(len(r.spans), len(r["items"])) for r in contamination.find_passages(docs, none).collect()} == {(0, 0)}
    assert contamination.find_passages(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("block, pass_terms", [(lexical_search.BLOCK, lexical_search.PASS_TERMS), (4, 30)])
def test_ranked_search_matches_brute_force(spark, texts, items, monkeypatch, block, pass_terms):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    counts = {doc: Counter(plain(text)) for doc, text in enumerate([*texts, texts[12]])}
    documents, total = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    queries = {}
    for item, text in set(items):
        if item is not None:
            queries[item] = queries.get(item, Counter()) + Counter(plain(text))
    expected = []
    for item, query in queries.items():
        scores = []
        for doc, own in counts.items():
            norm = 75 + 25 * own.total() * documents // total
            scores.append((-sum(n * math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 12 * norm))
                                for t, n in query.items() if own[t]), doc))
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:5], 1) if score]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[12]])), "doc_id long, text string").selectExpr("*", "1 AS term", "2 AS score").repartition(3)
    found = lexical_search.rank_documents(spark.createDataFrame(items, "item_id long, text string"), docs, 5)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert lexical_search.rank_documents(spark.createDataFrame(items, "item_id long, text string"), docs.limit(0)).count() == 0


def whitened(rows, dims):
    table = np.full((len({r.vec_id for r in rows}), dims), np.nan)
    for r in rows:
        table[r.vec_id, r.component - 1] = np.nan if r.whitened is None else r.whitened
    return table


def test_whitening_matches_floating_point(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(120, 6)) @ rng.normal(size=(6, 6))
    vectors[:, 4] = 7.0  # a dimension without variance
    vectors[60:] = vectors[:60]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [1.0, None] * 3), (502, [math.nan] * 6), (503, [1.0]), (504, []), (505, [math.inf] * 6)]
    found = whitening.whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    steps = np.floor(64 * vectors)
    distinct = np.unique(steps, axis=0)
    apart = distinct - distinct.mean(0)
    values, axes = np.linalg.eigh(apart.T @ apart / len(distinct))
    expected = (steps - distinct.mean(0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    own = whitened([r for r in found if r.vec_id < 120], 6)
    assert len(found) == 120 * 6 and np.isnan(own[:, 5]).all()
    assert own[:, :5] * np.sign((own[:, :5] * expected).sum(0)) == pytest.approx(expected, abs=1e-9)
    assert [r.explained for r in sorted(found)[:6]] == pytest.approx([*values[:0:-1] / values.sum(), 0])
    n, sums = len(distinct), distinct.sum(0)
    assert {r.vec_id: r.deviation for r in found} == {i: int(((n * x - sums) ** 2).sum()) for i, x in enumerate(steps)}
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_equal_eigenvalues_give_orthogonal_components(spark):
    corners = [[x, y, z] for x in (0.0, 1.0) for y in (0.0, 1.0) for z in (0.0, 1.0)]
    found = whitening.whiten_vectors(spark.createDataFrame(list(enumerate(corners)), "vec_id long, embedding array<double>")).collect()
    own = whitened(found, 3)
    assert own.T @ own / 8 == pytest.approx(np.eye(3), abs=1e-9)
    same = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert {(r.whitened, r.explained, r.deviation) for r in whitening.whiten_vectors(same).collect()} == {(None, None, 0)}
    assert whitening.whiten_vectors(same.limit(0)).count() == 0


def test_roots_are_isolated_exactly():
    roots = [0, 3, 3, 3, 10 ** 12, 10 ** 12 + 1]
    polynomial = [1]
    for r in roots:
        polynomial = [a - r * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    found = whitening.largest_roots(polynomial, 6)
    assert [low / 2 ** bits for low, bits in found] == pytest.approx([10 ** 12 + 1, 10 ** 12, 3, 3, 3, -1], rel=1e-15)
