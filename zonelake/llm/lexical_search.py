"""Ranked lexical search: the documents that score highest for each item of a query set.

A document is a vector with one impact for each term that some item has, and an
item a vector of ones, so that a score is their inner product.  Vectors are
ordered by length.  The longest ones are searched first and give each item a
score that its results must reach.  The others are searched in buckets of
similar length: Cauchy-Schwarz rules out whole buckets, and inside a bucket the
greatest impact of each term tells which terms a document can't do without.
What is left is scored exactly, in integers.

Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower
case.  NULL and empty texts have none and are never found.  The texts of one
item count as one text; items without terms get no rows.  Equal scores are
ordered by document id, NULL last; repeated rows are found each by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.lake import materialize
from zonelake.sources.inputs import raw_table

SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
TO_SPACE = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
RESULTS = 50
#: Documents in one bucket of similar length.
BUCKET = 2048
#: About so many of the longest vectors are searched first.
LONGEST = 20_000
#: Items are sent to the executors in parts of about this many characters.
MAX_ITEM_CHARS = 20_000_000
NO_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> list[bytes]:
    return text.encode().lower().translate(TO_SPACE).split() if text else []


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document (doc_id, text) with a term: ``n`` terms in all, and how often it has which of the vocabulary's."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def lists(parts: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *parts]), pa.int32()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                tokens = terms_of(text.as_py())
                numbers = np.fromiter(map(number, tokens, repeat(-1)), np.int32, len(tokens))
                sizes.append(len(tokens))
                found.append(np.unique(numbers[numbers >= 0], return_counts=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), lists([t for t, _ in found]), lists([c.astype(np.int32) for _, c in found])],
                ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


class Ranker:
    """Scores documents, given as counted terms, for items (lists of term numbers)."""

    def __init__(self, items: list[np.ndarray], frequency: np.ndarray, documents: int, total: int, results: int):
        self.items, self.documents, self.total, self.results = items, documents, total, results
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
        #: The score that a result of each item must reach.
        self.floor = np.ones(len(items), np.int64)

    def vectors(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Flat arrays of row, term and impact, and the length of each row's vector."""
        column = batch.column("terms")
        sizes = column.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        term, count = column.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
        norm = 50 + 50 * batch.column("n").to_numpy() * self.documents // self.total
        impact = self.weights[term] * (1_000_000_000 * count // (1000 * count + 20 * norm[row]))
        return row, term, impact, np.sqrt(np.bincount(row, impact.astype(float) ** 2, len(sizes)))

    def _search_bucket(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, size: int, length: float,
                       reach: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Item, documents of the bucket and scores, for all scores that reach the item's.

        Entries are ordered by term, then document; ``length`` is the greatest in the bucket.
        """
        present, first = np.unique(term, return_index=True)
        edges = np.append(first, len(term))
        greatest = np.maximum.reduceat(impact, first)
        for item, wanted in enumerate(self.items):
            if length * math.sqrt(len(wanted)) * (1 + 1e-9) < reach[item]:
                continue
            at = np.searchsorted(present, wanted)
            at = at[(at < len(present)) & (present[np.minimum(at, len(present) - 1)] == wanted)]
            at = at[np.argsort(greatest[at])]
            # The slightest terms together can't reach the score, so a result has one of the others.
            bounds = np.cumsum(greatest[at])
            slight = int(np.searchsorted(bounds, reach[item]))
            if slight == len(at):
                continue
            score = np.zeros(size, np.int64)
            for t in at[slight:].tolist():
                score[doc[edges[t]:edges[t + 1]]] += impact[edges[t]:edges[t + 1]]
            hopeful = np.flatnonzero((score > 0) & (score + (bounds[slight - 1] if slight else 0) >= reach[item]))
            if not len(hopeful):
                continue
            exact = score[hopeful]
            for t in at[:slight].tolist():
                holders = doc[edges[t]:edges[t + 1]]
                place = np.minimum(np.searchsorted(holders, hopeful), len(holders) - 1)
                exact += np.where(holders[place] == hopeful, impact[edges[t]:edges[t + 1]][place], 0)
            good = exact >= reach[item]
            if good.any():
                yield item, hopeful[good], exact[good]

    def search(self, batches: Iterator[pa.RecordBatch], least_length: float = 0.0) -> Iterator[pa.RecordBatch]:
        """The best documents of all batches for each item: item number, doc_id and score."""
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(self.items)
        reach = self.floor.copy()
        for batch in batches:
            row, term, impact, lengths = self.vectors(batch)
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            order = np.argsort(-lengths, kind="stable")
            order = order[lengths[order] >= max(least_length, 1)]
            place = np.full(len(lengths), -1)
            place[order] = np.arange(len(order))
            at = place[row]
            by_bucket = np.lexsort((at, term, at // BUCKET))
            by_bucket = by_bucket[np.searchsorted(at[by_bucket] // BUCKET, 0):]
            starts = np.searchsorted(at[by_bucket] // BUCKET, np.arange(0, len(order) // BUCKET + 2))
            for k in range(0, len(order), BUCKET):
                part = by_bucket[starts[k // BUCKET]:starts[k // BUCKET + 1]]
                docs = order[k:k + BUCKET]
                for item, found, scores in self._search_bucket(term[part], at[part] - k, impact[part], len(docs), lengths[docs[0]], reach):
                    scores, names = np.concatenate((best[item][0], scores)), np.concatenate((best[item][1], ids[docs[found]]))
                    top = np.lexsort((names, -scores))[:self.results]
                    best[item] = scores[top], names[top]
                    if len(top) == self.results:
                        reach[item] = max(reach[item], scores[top[-1]])
        sizes = [len(scores) for scores, _ in best]
        names = np.concatenate([none, *(names for _, names in best)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes), pa.int64()), pa.array(names, pa.int64(), mask=names == NO_ID),
             pa.array(np.concatenate([none, *(scores for scores, _ in best)]), pa.int64())], ["item", "doc_id", "score"])


def _best(counted: DataFrame, ranker: Ranker, least_length: float = 0.0) -> DataFrame:
    """item number, rank, doc_id and score of each item's results among the counted documents."""
    shared = counted.sparkSession.sparkContext.broadcast(ranker)
    found = counted.mapInArrow(lambda batches: shared.value.search(batches, least_length), "item long, doc_id long, score long")
    ranks = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= F.lit(ranker.results))


def _raise_floor(counted: DataFrame, ranker: Ranker) -> None:
    """Search the longest vectors: no result scores less than the last of theirs."""
    shared = counted.sparkSession.sparkContext.broadcast(ranker)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.vectors(batch)[3])], ["length"])

    share = max(0.0, 1 - LONGEST / ranker.documents)
    least = counted.mapInArrow(lengths, "length double").agg(F.percentile_approx("length", share, 10_000)).first()[0]
    for item, score in _best(counted, ranker, least).where(F.col("rank") == ranker.results).select("item", "score").collect():
        ranker.floor[item] = score


def best_documents(docs: DataFrame, items: DataFrame, results: int = RESULTS, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``results`` highest-scoring documents of each item: item_id, rank, doc_id and score (above 0)."""
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    items = items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // MAX_ITEM_CHARS
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for part in range(parts):
        vocabulary: dict[bytes, int] = {}
        wanted: dict[object, set[int]] = {}
        for name, words in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toLocalIterator():
            wanted.setdefault(name, set()).update(vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(words))
        names = [name for name, numbers in wanted.items() if numbers]
        counted = materialize(count_terms(docs, vocabulary), "counted-terms")
        documents, total = counted.agg(F.count("*"), F.sum("n")).first()
        if not documents or not names:
            continue
        frequency = np.zeros(len(vocabulary), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            frequency[term] = df
        ranker = Ranker([np.array(sorted(wanted[name])) for name in names], frequency, documents, total, results)
        counted = counted.where(F.size("terms") > 0)
        if frequency.any():
            _raise_floor(counted, ranker)
        numbered = spark.createDataFrame(list(enumerate(names)), f"item long, item_id {kind}")
        found = found.union(_best(counted, ranker).join(F.broadcast(numbered), "item").select("item_id", "rank", "doc_id", "score"))
    return found


def lexical_search_query(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return best_documents(raw_table(spark, root, "documents"), raw_table(spark, root, "benchmark"))
