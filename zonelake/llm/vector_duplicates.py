"""Near-duplicate vectors: pairs whose cosine reaches a limit, and what they connect.

Two vectors at the limit lie close together on most one-dimensional random
projections, two unrelated ones only on some.  Vectors are sorted along such
projections, and each one's collisions are counted: the projections on which
another vector falls into the window around it.  Pairs with enough collisions
are verified by their exact cosine.  How many are enough, and how many sorted
tables the pairs are sought in, follows from the wanted recall for pairs right
at the limit.  Each table first splits the vectors by a few more projections;
their number grows with the rows, so that what is compared stays in proportion.

Near copies are folded first: vectors around one pivot, all within a third of
the limit's angle, are linked to each other by the triangle inequality.  The
search then treats them as one ball with a radius.  Two balls are linked wholly,
not at all, or, in between, member by member.

Vectors without an id, NULL, empty and zero vectors, and those with NULL or
non-finite components link with nothing; vectors of different dimension don't
link.  Rows repeated with one id are one vector (the smallest).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from zonelake.lake import materialize
from zonelake.llm.simhash import _roots as connected
from zonelake.operators.components import component_roots
from zonelake.sources.inputs import raw_table

MIN_COSINE = 0.9
#: Share of the pairs right at the limit that the tables find; closer pairs are found more often.
RECALL = 0.97
#: Width of the cells that split a table, and half the width of the window around each vector.
CELL, WINDOW = 2.0, 1.0
#: Projections on which collisions are counted, and half the width of their windows.
COUNTED, COUNTED_WINDOW = 24, 0.8
#: Rows that a cell of a table should hold; cells beyond the greatest number are dealt to several tasks.
CELL_ROWS, MOST_CELL_ROWS = 2000, 16_384
#: Cells of this many near copies are folded.
MIN_COPIES = 32
FOLD_PROJECTIONS, FOLD_CELL = 10, 1.5
TILE = 256
SEED = 11


def _within(distance: float, window: float) -> float:
    """Probability that two vectors at a distance fall within a window of each other on a projection."""
    return math.erf(window / distance / math.sqrt(2))


def _same_cell(distance: float, width: float) -> float:
    """Probability that two vectors at a distance share a cell of a projection."""
    x = width / distance
    return math.erf(x / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * x) * (1 - math.exp(-x * x / 2))


@dataclass(frozen=True)
class Tables:
    """How many sorted tables there are, the projections that split each, and the collisions that make a candidate."""

    tables: int
    splits: int
    collisions: int

    @classmethod
    def for_rows(cls, rows: int, cosine: float, recall: float) -> "Tables":
        distance = math.sqrt(max(2 - 2 * cosine, 1e-6))
        splits = max(1, round(math.log(max(1, rows / CELL_ROWS)) / -math.log(_same_cell(math.sqrt(2), CELL))))
        met = _same_cell(distance, CELL) ** splits * _within(distance, WINDOW)
        hit = _within(distance, COUNTED_WINDOW)
        tail, collisions = 0.0, COUNTED + 1
        while tail < 0.99:
            collisions -= 1
            tail += math.comb(COUNTED, collisions) * hit ** collisions * (1 - hit) ** (COUNTED - collisions)
        return cls(max(1, math.ceil(math.log(1 - recall) / math.log(max(1 - met, 1e-9)))), splits, collisions)


@lru_cache(maxsize=16)
def _projections(dimension: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random directions, offsets of their cells and factors that turn cells into one number."""
    random = np.random.default_rng((SEED, dimension, number))
    return (random.standard_normal((dimension, number)), random.random(number),
            random.integers(-2 ** 62, 2 ** 62, number, dtype=np.int64))


def _cell_numbers(units: np.ndarray, tables: int, splits: int, width: float) -> np.ndarray:
    """For each vector, the number of its cell in each table."""
    directions, offsets, factors = _projections(units.shape[1], tables * splits)
    cells = np.floor(units @ directions / width + offsets).astype(np.int64) * factors
    return cells.reshape(len(units), tables, splits).sum(axis=2) + units.shape[1]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _units(vectors: DataFrame) -> DataFrame:
    """One row per id: ``v``, with the unit vector and its cell for folding, is NULL where the vector links with nothing."""
    def scale(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units, folds = [None] * len(batch), [0] * len(batch)
            sizes = batch.map(lambda v: 0 if v is None else len(v)).to_numpy()
            for size in set(sizes.tolist()) - {0}:
                at = np.flatnonzero(sizes == size)
                whole = np.array([np.asarray(v, float) for v in batch.iloc[at]])
                greatest = np.abs(whole).max(axis=1)
                fit = np.isfinite(greatest) & (greatest > 0)
                at, whole = at[fit], whole[fit] / greatest[fit, None]
                whole /= np.linalg.norm(whole, axis=1, keepdims=True)
                for k, unit, fold in zip(at.tolist(), whole, _cell_numbers(whole, 1, FOLD_PROJECTIONS, FOLD_CELL)[:, 0].tolist()):
                    units[k], folds[k] = unit.tobytes(), fold
            yield pd.DataFrame({"unit": units, "fold": folds})

    scaled = vectors.select("id", pandas_udf(scale, "unit binary, fold long")("vector").alias("v"))
    return scaled.groupBy("id").agg(F.min(F.when(F.col("id").isNotNull() & F.col("v.unit").isNotNull(), F.col("v"))).alias("v"))


def _angle(a: str, b: str) -> F.Column:
    """The angle between two columns of unit vectors; NULL where one is missing."""
    def measure(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series([None if x is None or y is None or len(x) != len(y) else math.acos(min(1.0, max(-1.0, float(np.frombuffer(x) @ np.frombuffer(y)))))
                             for x, y in zip(left, right)], dtype="float64")

    return pandas_udf(measure, "double")(a, b)


def _folded(units: DataFrame, angle: float) -> DataFrame:
    """Every vector with its pivot ``ball`` (itself if it has none) and the angle between them.

    The pivot of a crowded cell is its smallest id.
    """
    crowded = units.groupBy("fold").agg(F.count("*").alias("n"), F.min("id").alias("id")).where(F.col("n") >= MIN_COPIES)
    pivots = units.join(crowded.select("id"), "id").select("fold", F.col("id").alias("pivot"), F.col("unit").alias("pivot_unit"))
    away = units.join(pivots, "fold", "left").select("id", "unit", "pivot", _angle("unit", "pivot_unit").alias("away"))
    near = F.coalesce(F.col("away") <= angle, F.lit(False))
    return away.select("id", "unit", F.when(near, F.col("pivot")).otherwise(F.col("id")).alias("ball"),
                       F.when(near & (F.col("pivot") != F.col("id")), F.col("away")).otherwise(0.0).alias("away"))


def _compare(key: tuple, rows: pd.DataFrame, plan: Tables, cosine: float) -> pd.DataFrame:
    """Links among the balls of one cell of a table.

    For each linked ball: another one (``b``) that connects it, and the vectors it is
    linked with.  Pairs that must be compared member by member are ``open``.
    """
    table, low, high = key[0], key[2], key[3]
    units = _matrix(rows["unit"])
    directions = _projections(units.shape[1], plan.tables + COUNTED)[0]
    along = (units @ directions).astype(np.float32)
    order = np.argsort(along[:, table], kind="stable")
    units, along, rows = units[order], along[order], rows.iloc[order]
    cells, ids, part = np.stack(rows["cells"]), rows["id"].to_numpy(), rows["part"].to_numpy()
    members, radius, place = rows["members"].to_numpy(), rows["radius"].to_numpy(), along[:, table]
    counted = np.ascontiguousarray(along[:, plan.tables:].T)
    limit = math.acos(min(1.0, cosine))
    n, links = len(rows), np.zeros(len(rows), np.int64)
    ends, unsure, held = [(np.empty(0, int), np.empty(0, int))], [(np.empty(0, int), np.empty(0, int))], 0
    for i in range(0, n, TILE):
        own = slice(i, i + TILE)
        for j in range(i, n, TILE):
            if place[j] - place[min(i + TILE, n) - 1] > WINDOW:
                break
            others = slice(j, j + TILE)
            collisions = np.zeros((len(place[own]), len(place[others])), np.int8)
            for line in counted:
                collisions += np.abs(line[own, None] - line[None, others]) <= COUNTED_WINDOW
            near = (collisions >= plan.collisions) | (radius[own, None] + radius[None, others] > 0)
            near &= np.abs(place[own, None] - place[None, others]) <= WINDOW
            if low != high:
                near &= part[own, None] != part[None, others]
            x, y = np.nonzero(np.triu(near, 1) if i == j else near)
            x, y = x + i, y + j
            # A pair that meets in several tables counts in the first.
            new = np.ones(len(x), bool)
            for earlier in range(table):
                new &= (cells[x, earlier] != cells[y, earlier]) | (np.abs(along[x, earlier] - along[y, earlier]) > WINDOW)
            x, y = x[new], y[new]
            for k in range(0, len(x), 65_536):
                a, b = x[k:k + 65_536], y[k:k + 65_536]
                cosines, reach = np.einsum("ij,ij->i", units[a], units[b]), radius[a] + radius[b]
                angles = np.arccos(np.clip(cosines, -1, 1))
                linked = np.where(reach == 0, cosines >= cosine, angles + reach <= limit - 1e-6)
                maybe = (reach > 0) & ~linked & (angles - reach <= limit + 1e-6)
                np.add.at(links, a[linked], members[b[linked]])
                np.add.at(links, b[linked], members[a[linked]])
                ends.append((a[linked], b[linked]))
                unsure.append((a[maybe], b[maybe]))
                held += int(linked.sum())
            if held > 2_000_000:
                root = connected(n, *map(np.concatenate, zip(*ends)))
                ends, held = [(np.flatnonzero(root != np.arange(n)), root[root != np.arange(n)])], 0
    root = connected(n, *map(np.concatenate, zip(*ends)))
    some = np.flatnonzero(links)
    a, b = map(np.concatenate, zip(*unsure))
    return pd.DataFrame({"a": np.concatenate((ids[some], ids[a])), "b": np.concatenate((ids[root[some]], ids[b])),
                         "links": np.concatenate((links[some], np.zeros(len(a), np.int64))),
                         "open": np.repeat([False, True], [len(some), len(a)])})


def _ball_links(balls: DataFrame, plan: Tables, cosine: float) -> DataFrame:
    """Links between balls: see :func:`_compare`."""
    def number(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            cells = pd.Series([None] * len(batch), dtype=object)
            sizes = batch.map(len).to_numpy()
            for size in set(sizes.tolist()):
                at = np.flatnonzero(sizes == size)
                for k, row in zip(at.tolist(), _cell_numbers(_matrix(batch.iloc[at]), plan.tables, plan.splits, CELL)):
                    cells[k] = row
            yield cells

    numbered = materialize(balls.withColumn("cells", pandas_udf(number, "array<long>")("unit")), "numbered-balls")
    spread = numbered.select("*", F.posexplode("cells").alias("table", "cell"))
    crowded = (numbered.select(F.posexplode("cells").alias("table", "cell")).groupBy("table", "cell").count()
               .where(F.col("count") > MOST_CELL_ROWS).select("table", "cell", F.ceil(F.col("count") / MOST_CELL_ROWS).alias("parts")))
    # Every two parts of a crowded cell meet in a task of their own.
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    dealt = (spread.join(crowded, ["table", "cell"], "left").withColumn("part", F.pmod(F.xxhash64("id"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other"))
    return dealt.groupBy("table", "cell", "low", "high").applyInPandas(
        lambda key, rows: _compare(key, rows, plan, cosine), "a long, b long, links long, open boolean")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = MIN_COSINE, recall: float = RECALL,
                           vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per id: ``n_links`` vectors at that cosine or above, ``component_id`` and whether the vector is ``kept``.

    ``component_id`` is the smallest id that links lead to, and its vector the one kept.
    Rows without an id give one row, which has no component and is kept.
    """
    every = materialize(_units(vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"))), "unit-vectors")
    folded = materialize(_folded(every.where(F.col("v").isNotNull()).select("id", "v.*"), math.acos(cosine) / 3), "folded-vectors")
    sizes = folded.groupBy("ball").agg(F.count("*").alias("members"), F.max("away").alias("radius"))
    balls = folded.where(F.col("id") == F.col("ball")).join(sizes, "ball").select("id", "unit", "members", "radius")
    plan = Tables.for_rows(sizes.count(), cosine, recall)
    found = materialize(_ball_links(balls, plan, cosine), "ball-links")

    def members(end: str, name: str) -> DataFrame:
        return folded.select(F.col("ball").alias(end), F.col("id").alias(name), F.col("unit").alias(f"{name}_unit"))

    one_by_one = materialize(
        found.where("open").select("a", "b").join(members("a", "x"), "a").join(members("b", "y"), "b")
        .where(_angle("x_unit", "y_unit") <= math.acos(cosine)).select("a", "b", "x", "y"), "member-links")
    own = one_by_one.select("x").union(one_by_one.select("y")).groupBy(F.col("x").alias("id")).agg(F.count("*").alias("own"))
    edges = found.where(~F.col("open")).select("a", "b").union(one_by_one.select("a", "b"))
    roots = component_roots(edges.where("a != b"))
    of_ball = (sizes.join(found.groupBy(F.col("a").alias("ball")).agg(F.sum("links").alias("links")), "ball", "left")
               .join(roots.select(F.col("node").alias("ball"), "root"), "ball", "left")
               .select("ball", (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("root", "ball").alias("root")))
    linked = folded.select("id", "ball").join(of_ball, "ball").join(own, "id", "left").select(
        "id", (F.col("links") + F.coalesce("own", F.lit(0))).alias("n_links"), F.col("root").alias("component_id"))
    return every.select("id").join(linked, "id", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_duplicate_vectors(raw_table(spark, root, "embeddings"))
