"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

A fingerprint bit is set if more than half of the hashes of the document's word
shingles have it.  Equal fingerprints are merged first.  Two fingerprints within
``radius`` bits of each other agree wholly on at least one of ``radius + 1``
segments, so they meet in the tiles of that segment's value.  Tiles are ordered
by population count and compared exactly with XOR and bit counts; pairs of
tiles whose counts differ by more than the radius are skipped.

NULL and empty texts have fingerprint zero and are linked like any other.  Rows
repeated with one id share a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from zonelake.lake import materialize
from zonelake.llm.text import free_name, lower_words
from zonelake.operators.components import component_roots
from zonelake.sources.inputs import raw_table

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE = 256


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; zero for a text without words."""
    tokens = lower_words(text)
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    last = ends[min(shingle, len(ends)) - 1:]
    first = np.concatenate(([0], ends + 1))[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(first.tolist(), last.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a bigint."""
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series([simhash(t, shingle) for t in series], dtype="int64")

    return pandas_udf(hashed, "long")(text)


def _segments(bits: Column, radius: int) -> Column:
    """One struct (segment, value) for each of radius + 1 segments of the 64 bits."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(
        F.struct(F.lit(k).alias("segment"),
                 F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 64 else -1)).alias("value"))
        for k, (low, high) in enumerate(zip(edges, edges[1:]))))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n rows linked by (a, b), the smallest row that each is connected to."""
    root = np.arange(n)
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def near_pairs(keys: np.ndarray, bits: np.ndarray, counts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows of equal key within the radius, as few as a forest needs.

    Rows are ordered by key, then population count.
    """
    n, left, right, held = len(keys), [np.empty(0, int)], [np.empty(0, int)], 0
    for i in range(0, n, TILE):
        rows = slice(i, i + TILE)
        end = min(i + TILE, n) - 1
        for j in range(i, n, TILE):
            if keys[j] != keys[end] and j > i or keys[j] == keys[end] and counts[j] - counts[end] > radius:
                break
            others = slice(j, j + TILE)
            near = np.bitwise_count(bits[rows, None] ^ bits[None, others]) <= radius
            near &= keys[rows, None] == keys[None, others]
            x, y = np.nonzero(np.triu(near, 1) if i == j else near)
            left.append(x + i)
            right.append(y + j)
            held += len(x)
        if held > 2_000_000:
            root = _roots(n, np.concatenate(left), np.concatenate(right))
            left, right = [np.flatnonzero(root != np.arange(n))], [root[root != np.arange(n)]]
            held = 0
    root = _roots(n, np.concatenate(left), np.concatenate(right))
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def _compare(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Compare the rows of each key; the last key of a batch waits for the next batch."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        keys = (rows["value"].to_numpy(np.int64) * (radius + 1) + rows["segment"].to_numpy(np.int64))
        bits = rows["bits"].to_numpy(np.int64)
        a, b = near_pairs(keys, bits.view(np.uint64), rows["ones"].to_numpy(np.int64), radius)
        return pd.DataFrame({"a": bits[a], "b": bits[b]})

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        same = (batch[["segment", "value"]] == batch[["segment", "value"]].iloc[-1]).all(axis=1).to_numpy()
        start = int(np.argmax(same))
        if start or waiting and not (waiting[-1][["segment", "value"]].iloc[-1] == batch[["segment", "value"]].iloc[0]).all():
            yield links(pd.concat([*waiting, batch.iloc[:start]]))
            waiting = []
        waiting.append(batch.iloc[start:])
    if waiting:
        yield links(pd.concat(waiting))


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints (column ``bits``) within the radius."""
    tiles = (prints.select("bits", F.bit_count("bits").alias("ones"), F.explode(_segments(F.col("bits"), radius)).alias("s"))
             .select("s.*", "ones", "bits").repartition("segment", "value").sortWithinPartitions("segment", "value", "ones"))
    return tiles.mapInPandas(lambda batches: _compare(batches, radius), "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included; it is NULL only where no document of the component has an id.
    """
    hashed = materialize(docs.select(F.col(f"`{doc_id}`").alias("id"), fingerprint(F.col(f"`{text}`"), shingle).alias("bits")),
                         "fingerprints")
    prints = hashed.groupBy("bits").agg(F.min("id").alias("first_id"))
    roots = component_roots(fingerprint_links(prints, radius))
    rooted = prints.join(roots, prints["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(least, "root").select("bits", "component_id")
    return hashed.join(found, "bits").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents without near-duplicates: of each component, the one with the smallest id stays.

    Columns are unchanged.  Of rows repeated with one id, one stays.  Rows
    without an id can't be told apart and stay as they are.
    """
    key = free_name("kept_id", docs.columns)
    kept = (near_duplicates(docs.where(F.col(f"`{doc_id}`").isNotNull()), doc_id, text, shingle, radius)
            .where(F.col(f"`{doc_id}`") == F.col("component_id")).select(F.col("component_id").alias(key)))
    unique = docs.join(kept, F.col(f"`{doc_id}`") == F.col(key), "left_semi").dropDuplicates([doc_id])
    return unique.union(docs.where(F.col(f"`{doc_id}`").isNull()))


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(raw_table(spark, root, "documents"))
