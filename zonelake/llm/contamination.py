"""Benchmark decontamination: training documents that hold test items.

The test items form an inverted index with BM25 impacts, each item's impacts
divided by its own total, so that an item found whole scores 1.  Every passage
of every document (overlapping windows of words, each item fits in one) is a
query.  Block-max WAND returns all items above a threshold; a leak is reported
when the passage also repeats the item's question and its answer.

Passages in which no item can reach the threshold are set aside before WAND:
an item's slightest terms are summed once as its slack, and only hits of its
weightier terms are counted.  This bound never loses a match.

NULL and empty texts and items match nothing.  Repeated rows are reported
alike.  Ties don't matter, since every item above the threshold is returned.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from zonelake.llm.text import free_name
from zonelake.sources.inputs import raw_table

#: ASCII characters that separate words.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum() and chr(c) != "_")
TO_SPACE = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
K1, B = 1.2, 0.75
MIN_SCORE = 0.5
MIN_OVERLAP = 0.5
BLOCK = 16
#: Share of the threshold that an item's slightest terms may make up uncounted.
SLACK = 0.5
#: Items are indexed, and sent to the executors, in parts of about this many characters.
MAX_INDEX_CHARS = 20_000_000
LEAKS = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


def folded_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(TO_SPACE).split() if text else []


class ItemIndex:
    """Inverted index of (item_id, question, answer) rows."""

    def __init__(self, items: Iterable[tuple[int, str | None, str | None]], min_score: float = MIN_SCORE,
                 min_overlap: float = MIN_OVERLAP):
        self.min_score, self.min_overlap = min_score, min_overlap
        self.terms: dict[bytes, int] = {}
        number = lambda text: [self.terms.setdefault(w, len(self.terms) + 1) for w in folded_words(text)]
        rows = [(i, q, a) for i, question, answer in items if (q := number(question)) + (a := number(answer))]
        self.ids = [i for i, _, _ in rows]
        self.longest = max((len(q) + len(a) for _, q, a in rows), default=1)
        base = len(self.terms) + 1
        self.base = base
        self.grams = [(self._grams(np.array(q)), self._grams(np.array(a))) for _, q, a in rows]
        counts = [Counter(q + a) for _, q, a in rows]
        frequency = Counter(t for c in counts for t in c)
        average = sum(map(Counter.total, counts)) / max(1, len(counts))
        postings = defaultdict(list)
        weighty = defaultdict(list)
        self.slack = np.zeros(len(rows))
        for item, c in enumerate(counts):
            norm = K1 * (1 - B + B * c.total() / average)
            impact = {t: math.log(1 + (len(rows) - frequency[t] + 0.5) / (frequency[t] + 0.5)) * n * (K1 + 1) / (n + norm)
                      for t, n in c.items()}
            total = sum(impact.values())
            for t, x in sorted(impact.items(), key=lambda pair: pair[1]):
                postings[t].append((item, x / total))
                if self.slack[item] + x / total < SLACK * min_score:
                    self.slack[item] += x / total
                else:
                    weighty[t].append((item, x / total))
        #: For each term: items, impacts, greatest impact, last item and greatest impact of each block.
        self.postings = {}
        for t, found in postings.items():
            items_of, impacts = map(list, zip(*found))
            blocks = range(0, len(found), BLOCK)
            self.postings[t] = (items_of, impacts, max(impacts), [items_of[min(k + BLOCK, len(found)) - 1] for k in blocks],
                                [max(impacts[k:k + BLOCK]) for k in blocks])
        self.starts = np.concatenate(([0, 0], np.cumsum([len(weighty[t]) for t in range(1, base)]))).astype(np.int64)
        self.weighty = np.diff(self.starts) > 0
        flat = [x for t in range(1, base) for x in weighty[t]]
        self.weighty_items = np.array([i for i, _ in flat], np.int64)
        self.weighty_impacts = np.array([x for _, x in flat])

    def _grams(self, numbers: np.ndarray) -> np.ndarray:
        """Distinct word pairs, or the word itself where there is but one."""
        return np.unique(numbers[:-1] * self.base + numbers[1:] if len(numbers) > 1 else numbers)

    def hopeful_windows(self, numbers: np.ndarray) -> np.ndarray:
        """Windows (number k starts at word k * longest) in which some item may reach the threshold."""
        hits = np.flatnonzero(self.weighty[numbers])
        if not len(hits):
            return hits
        own = hits // self.longest * self.base + numbers[hits]
        pairs = np.unique(np.concatenate((own, own[own >= self.base] - self.base)))
        first, size = self.starts[pairs % self.base], self.starts[pairs % self.base + 1] - self.starts[pairs % self.base]
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        n = len(self.ids)
        keys, place = np.unique(np.repeat(pairs // self.base, size) * n + self.weighty_items[at], return_inverse=True)
        score = np.bincount(place, self.weighty_impacts[at], len(keys))
        return np.unique(keys[score + self.slack[keys % n] >= self.min_score - 1e-9] // n)

    def search(self, terms: Iterable[int]) -> list[tuple[int, float]]:
        """Block-max WAND: every item whose impacts over the given distinct terms reach the threshold."""
        lists = [self.postings[t] for t in terms if t in self.postings]
        places = [0] * len(lists)
        found = []
        alive = list(range(len(lists)))
        while alive:
            alive.sort(key=lambda k: lists[k][0][places[k]])
            bound, pivot = 0.0, None
            for depth, k in enumerate(alive):
                bound += lists[k][2]
                if bound >= self.min_score - 1e-9:
                    pivot = lists[k][0][places[k]]
                    break
            if pivot is None:
                break
            while depth + 1 < len(alive) and lists[alive[depth + 1]][0][places[alive[depth + 1]]] == pivot:
                depth += 1
            front = alive[:depth + 1]
            blocks = [(k, bisect_left(lists[k][3], pivot)) for k in front]
            if sum(lists[k][4][b] for k, b in blocks if b < len(lists[k][4])) < self.min_score - 1e-9:
                ends = [lists[k][3][b] + 1 for k, b in blocks if b < len(lists[k][3])]
                beyond = [lists[alive[depth + 1]][0][places[alive[depth + 1]]]] if depth + 1 < len(alive) else []
                target = max(pivot + 1, min(ends + beyond))
            elif lists[front[0]][0][places[front[0]]] == pivot:
                score = sum(lists[k][1][places[k]] for k in front)
                if score >= self.min_score - 1e-9:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            for k in front:
                places[k] = bisect_left(lists[k][0], target, places[k])
            alive = [k for k in alive if places[k] < len(lists[k][0])]
        return found

    def leaks(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """For each leaked item: id, best score, and the shares of question and answer pairs repeated."""
        tokens = folded_words(text)
        if not tokens or not self.ids:
            return []
        numbers = np.fromiter(map(self.terms.get, tokens, repeat(0)), np.int64, len(tokens))
        best: dict[int, tuple[float, float, float]] = {}
        for window in self.hopeful_windows(numbers).tolist():
            passage = numbers[window * self.longest:(window + 2) * self.longest]
            there = np.union1d(passage, self._grams(passage))
            for item, score in self.search(np.unique(passage).tolist()):
                overlaps = [float(np.isin(g, there).mean()) if len(g) else 1.0 for g in self.grams[item]]
                if min(overlaps) >= self.min_overlap:
                    best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score, *overlaps))
        return [(self.ids[item], *values) for item, values in sorted(best.items())]


def split_items(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Items given as one text: the first three quarters of the words ask, the rest answers."""
    tokens = F.split(F.trim(F.col(f"`{text}`")), r"\s+")
    asked = F.ceil(F.size(tokens) * 0.75).cast("int")
    return items.where(F.length(F.trim(F.col(f"`{text}`"))) > 0).select(
        F.col(f"`{item_id}`").alias("item_id"), F.array_join(F.slice(tokens, F.lit(1), asked), " ").alias("question"),
        F.array_join(F.slice(tokens, asked + 1, F.size(tokens)), " ").alias("answer"))


def item_indexes(items: DataFrame, **limits: float) -> Iterator[ItemIndex]:
    """Indexes over all items (item_id, question, answer), each of a bounded part of them."""
    chars = items.agg(F.sum(F.length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    parts = 1 + chars // MAX_INDEX_CHARS
    for part in range(parts):
        mine = F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts)) == part
        yield ItemIndex((tuple(r) for r in items.where(mine).select("item_id", "question", "answer").collect()), **limits)


def leaks_in(text: Column, index: ItemIndex) -> Column:
    """Array of the items that a text leaks."""
    shared = SparkSession.active().sparkContext.broadcast(index)

    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item_id", "score", "question_overlap", "answer_overlap")
        for series in texts:
            yield pd.Series([[dict(zip(names, leak)) for leak in shared.value.leaks(t)] for t in series], dtype=object)

    return pandas_udf(scan, LEAKS)(text)


def leaked_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits: float) -> DataFrame:
    """One row for each document and item (item_id, question, answer) that it leaks."""
    parts = [docs.select(F.col(f"`{doc_id}`").alias(doc_id), F.inline(leaks_in(F.col(f"`{text}`"), index)))
             for index in item_indexes(items, **limits)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def keep_uncontaminated(docs: DataFrame, items: DataFrame, text: str = "text", **limits: float) -> DataFrame:
    """The documents that leak no item, columns unchanged."""
    kept, leaks = docs, free_name("leaks", docs.columns)
    for index in item_indexes(items, **limits):
        kept = kept.withColumn(leaks, leaks_in(F.col(f"`{text}`"), index)).where(F.size(leaks) == 0).drop(leaks)
    return kept


def contamination_query(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents, one row per document and item."""
    return leaked_items(raw_table(spark, root, "documents"), split_items(raw_table(spark, root, "benchmark")))


def leaked_items_by_source(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                           **limits: float) -> DataFrame:
    """Per document source: its documents, those that leak items, their share, and the distinct items leaked.

    Sources without leaks are listed with zeros; documents without a source form one of their own.
    """
    named = docs.select(F.struct(F.col(f"`{source}`").alias("source"), F.col(f"`{doc_id}`").alias("id")).alias("document"),
                        F.col(f"`{text}`").alias("text"))
    leaks = leaked_items(named, items, "document", "text", **limits).groupBy(F.col("document.source").alias("from")).agg(
        F.countDistinct("document").alias("leaking"), F.countDistinct("item_id").alias("items"))
    totals = named.groupBy("document.source").agg(F.countDistinct("document").alias("documents"))
    return totals.join(leaks, F.col("source").eqNullSafe(F.col("from")), "left").select(
        "source", "documents", F.coalesce("leaking", F.lit(0)).alias("leaking_documents"),
        (F.coalesce("leaking", F.lit(0)) / F.col("documents")).alias("leaking_share"), F.coalesce("items", F.lit(0)).alias("leaked_items"))


def leaked_items_by_source_query(spark: SparkSession, root: str) -> DataFrame:
    """Which document sources leak benchmark items, and how many."""
    return leaked_items_by_source(raw_table(spark, root, "documents"), split_items(raw_table(spark, root, "benchmark")))
