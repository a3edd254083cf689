"""Operators over vectors and ranked search, against plain versions written here and on odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from zonelake.llm import hard_negatives, lexical_search, vector_duplicates

VECTORS = "vec_id long, embedding array<double>, label int, unit string, ball string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def clustered(seed: int = 3) -> list[tuple[int, list[float]]]:
    """Loose and tight groups of 16-dimensional vectors among unrelated ones."""
    random = np.random.default_rng(seed)
    near = random.standard_normal(16)
    found = [random.standard_normal(16) for _ in range(150)]
    for spread, size in ((0.02, 120), (0.12, 90), (0.25, 60)):
        centre = random.standard_normal(16)
        found += [centre + spread * random.standard_normal(16) for _ in range(size)]
    # Two groups of near copies whose centres lie about as far apart as links reach.
    beside = near + 0.44 * np.linalg.norm(near) * np.linalg.qr(np.stack((near, random.standard_normal(16))).T)[0][:, 1]
    found += [c * random.uniform(0.5, 2) + 0.05 * random.standard_normal(16) for c in (near, beside) for _ in range(70)]
    return [(int(k), v.tolist()) for k, v in zip(random.permutation(len(found)), found)]


def odd_vectors() -> list[tuple]:
    nan, inf = float("nan"), float("inf")
    return [(9001, None, 1), (9002, [], 1), (9003, [0.0] * 16, 2), (9004, [nan] + [1.0] * 15, 1), (9005, [inf] * 16, 1),
            (9006, [None] + [1.0] * 15, 1), (9007, [1.0, 2.0], 1), (None, [1.0] * 16, 1), (9008, [1.0] * 16, None)]


def plain_links(rows: list[tuple[int, list[float]]], cosine: float) -> tuple[dict[int, int], dict[int, int]]:
    ids = np.array([i for i, _ in rows])
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= cosine
    least = ids.copy()
    while True:
        told = np.where(near, least[None], ids.max() + 1).min(axis=1)
        if (told == least).all():
            return dict(zip(ids.tolist(), (near.sum(axis=1) - 1).tolist())), dict(zip(ids.tolist(), least.tolist()))
        least = told


def test_near_duplicate_vectors_match_all_pairs(spark, monkeypatch):
    rows = clustered()
    links, least = plain_links(rows, 0.9)
    made = [(i, v, 1, "taken", "taken") for i, v in rows] + [(*r, "taken", "taken") for r in odd_vectors()]
    frame = spark.createDataFrame(made + made[:5], VECTORS)
    for most in (vector_duplicates.MOST_CELL_ROWS, 60):
        monkeypatch.setattr(vector_duplicates, "MOST_CELL_ROWS", most)
        found = {r.vec_id: r for r in vector_duplicates.near_duplicate_vectors(frame).collect()}
        assert len(found) == len(rows) + len(odd_vectors())
        assert all(found[i].n_links <= n for i, n in links.items())
        assert sum(found[i].n_links for i in links) >= 0.97 * sum(links.values()) > 10_000
        assert np.mean([found[i].component_id == c for i, c in least.items()]) >= 0.97
        assert all(r.n_links == 0 and r.kept for i, r in found.items() if i not in links)
        assert all(r.kept == (i == r.component_id) for i, r in found.items() if i is not None)


def test_tables_reach_the_recall_for_pairs_at_the_limit():
    random = np.random.default_rng(5)
    for rows in (1000, 100_000):
        plan = vector_duplicates.Tables.for_rows(rows, 0.9, 0.97)
        x = random.standard_normal((4000, 64))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        away = random.standard_normal((4000, 64))
        away -= (away * x).sum(axis=1, keepdims=True) * x
        y = 0.9 * x + math.sqrt(0.19) * away / np.linalg.norm(away, axis=1, keepdims=True)
        cells = [vector_duplicates._cell_numbers(v, plan.tables, plan.splits, vector_duplicates.CELL) for v in (x, y)]
        directions = vector_duplicates._projections(64, plan.tables + vector_duplicates.COUNTED)[0]
        apart = np.abs((x - y) @ directions)
        met = ((cells[0] == cells[1]) & (apart[:, :plan.tables] <= vector_duplicates.WINDOW)).any(axis=1)
        enough = (apart[:, plan.tables:] <= vector_duplicates.COUNTED_WINDOW).sum(axis=1) >= plan.collisions
        assert (met & enough).mean() >= 0.94


def test_hard_negatives_match_all_scores(spark, monkeypatch):
    rows = [(i, v, i % 3) for i, v in clustered(4)] + [(5000 + k, [0.5] * 16, k % 3) for k in range(9)]
    frame = spark.createDataFrame([(*r, "taken", "taken") for r in rows + odd_vectors()], VECTORS)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    label = {i: g for i, _, g in rows}
    want = set()
    for anchor in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(v @ whole[anchor]), i) for i, v in whole.items() if i != anchor)
        for s, p in [x for x in scores if label[x[1]] == label[anchor]][:5]:
            fits = [(t, n) for t, n in scores if label[n] != label[anchor] and 50 * -s <= 100 * -t <= 95 * -s][:3]
            want |= {(anchor, p, k + 1, n, -s, -t) for k, (t, n) in enumerate(fits)}
    for size in (hard_negatives.BLOCK_ROWS, 50):
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", size)
        monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", size)
        got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
        assert len(got) == len(want) > 300 and {tuple(r) for r in got} == want


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    def terms(text):
        return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))

    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    frequency = Counter(t for _, c in counted for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) & c.keys())
            scores += [(-score, i is None, i or 0)] if score else []
        found |= {(item, r + 1, None if missing else i, -s) for r, (s, missing, i) in enumerate(sorted(scores)[:k])}
    return found


def test_ranked_search_matches_all_scores(spark):
    random = np.random.default_rng(7)
    vocabulary = [f"w{k}" for k in range(300)] + ["Über", "İx", "x_y", "a-b", "ÉTÉ", " z"]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    speak = lambda size: " ".join(random.choice(vocabulary, size, p=weights / weights.sum()))
    docs = [(k, speak(int(random.integers(1, 80)))) for k in range(600)]
    docs += [(1000 + k, docs[0][1]) for k in range(70)] + [(2000, None), (2001, ""), (2002, "-- ?"), (2003, speak(30_000)), (None, docs[0][1])]
    items = [(k, speak(12).upper() if k % 2 else speak(12)) for k in range(12)] + [(50, None), (51, "???"), (52, "unheardof"), (53, docs[0][1])]
    frame = spark.createDataFrame([(*d, "taken", 1) for d in docs], "doc_id long, text string, terms string, n int").repartition(5)
    queries = spark.createDataFrame([(*i, "taken") for i in items], "item_id long, text string, doc_id string")
    got = lexical_search.best_documents(frame, queries).collect()
    want = plain_ranking(docs, items, 50)
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want


def test_searches_on_empty_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert vector_duplicates.near_duplicate_vectors(none).count() == 0
    assert hard_negatives.hard_negatives(none, F.col("vec_id") == 0).count() == 0
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.best_documents(docs, items).count() == 1
