"""Hard negatives: rows of another label that score nearly as high as an anchor's own positives.

Scores are integer inner products of vectors whose components are
``floor(256 * x)``.  Every row stores its length and its angle to the nearest
of a few reference directions.  By the triangle inequality, the angle between
an anchor and a row lies between the difference and the sum of their angles to
one direction, which bounds the row's score.  Rows are kept in blocks by
reference direction and ordered by angle, so the rows whose bounds overlap the
wanted scores are a window of the block, and only such windows are scored.

Rows without an id or a label, without a vector, or with a NULL or non-finite
component take no part, nor do those whose integer vector is longer than 2**23
(scores would no longer be exact as doubles).  Vectors of different dimension are never
compared.  Equal scores are ordered by id.  A row that is repeated is a
candidate as often as it occurs; anchors repeated with one id count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from zonelake.lake import materialize

POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
DIRECTIONS = 64
#: Expected rows and anchors that one task compares at a time.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 4096
LONGEST = 2.0 ** 23
ANY_SCORE = 1 << 50
FOUND = "anchor_id long, slot int, row_id long, score long"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(lengths, 1e-300), -1, 1))


def _placed(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """The rows that take part, and the reference directions.

    Each row has its integer vector, length, nearest direction (``cell``) and angle to it.
    Cells 0, 1, ... belong to reference directions.  Cell -1 takes rows without one: zero
    vectors, and those of a dimension that no direction has.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("row_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    # A hash threshold leaves a few times as many rows as needed, wherever they are stored.
    share = min(1.0, 8 * DIRECTIONS / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("row_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    references = [np.floor(256 * np.array(r.vector, float)) for r in
                  drawn.orderBy(F.xxhash64("row_id"), "row_id").select("vector").limit(DIRECTIONS).collect()]
    references = [v / np.linalg.norm(v) for v in references if 0 < np.linalg.norm(v) <= LONGEST]
    by_size = {size: [k for k, v in enumerate(references) if len(v) == size] for size in {len(v) for v in references}}

    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame({"code": None, "size": batch.map(len), "length": 0.0, "cell": -1, "angle": 0.0})
            for size, rows in batch.groupby(out["size"]):
                whole = np.floor(256 * np.array(rows.tolist(), float))
                out.loc[rows.index, "code"] = [v.tobytes() for v in whole]
                out.loc[rows.index, "length"] = lengths = np.linalg.norm(whole, axis=1)
                if size in by_size:
                    angles = _angles(whole, np.array([references[k] for k in by_size[size]]))
                    nearest = angles.argmin(axis=1)
                    out.loc[rows.index, "cell"] = np.where(lengths > 0, np.array(by_size[size])[nearest], -1)
                    out.loc[rows.index, "angle"] = angles[np.arange(len(rows)), nearest]
            yield out

    placed = pandas_udf(place, "code binary, size int, length double, cell int, angle double")("vector")
    rows = materialize(usable.select("row_id", "label", "anchor", placed.alias("p")).select("row_id", "label", "anchor", "p.*")
                       .where(F.col("length") <= LONGEST), "placed-vectors")
    return rows, references


def _reach(low: np.ndarray, high: np.ndarray, length: np.ndarray, angle: np.ndarray, shortest: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """For anchors at an angle to a direction: the angles of rows that may score between low and high.

    ``shortest`` and ``longest`` bound the lengths of the rows.  The result is wide enough for rounding errors.
    """
    tiny = 1e-300
    closest = np.arccos(np.clip((low - 1) / np.maximum(length * np.where(low > 0, longest, shortest), tiny), -1, 1))
    farthest = np.arccos(np.clip((high + 1) / np.maximum(length * np.where(high > 0, shortest, longest), tiny), -1, 1))
    return np.maximum(angle - closest, farthest - angle) - 1e-6, angle + closest + 1e-6


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _score_block(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool, k: int, directed: bool) -> Iterator[pd.DataFrame]:
    """The k best rows of a block for each range of scores that an anchor asks for."""
    rows = rows.sort_values("angle")
    vectors, angles, ids, labels = _matrix(rows["code"]), rows["angle"].to_numpy(), rows["row_id"].to_numpy(), rows["label"].to_numpy()
    low, high = (np.array([bound(r) for r in anchors[c]]) for c, bound in (("lows", min), ("highs", max)))
    lengths = anchors["length"].to_numpy()
    if directed:
        begin, end = _reach(low, high, lengths, anchors["near"].to_numpy(), rows["length"].min(), rows["length"].max())
        begin, end = np.searchsorted(angles, begin, "left"), np.searchsorted(angles, end, "right")
    else:
        begin, end = np.zeros(len(anchors), int), np.full(len(anchors), len(rows))
    details = list(zip(anchors["anchor_id"].tolist(), anchors["label"].tolist(), anchors["lows"], anchors["highs"]))
    order = np.argsort(begin)
    for first in range(0, len(order), 64):
        part = order[first:first + 64]
        part = part[end[part] > begin[part]]
        if not len(part):
            continue
        lo, hi = begin[part].min(), end[part].max()
        found = []
        for a, line in zip(part.tolist(), (_matrix(anchors["code"].iloc[part]) @ vectors[lo:hi].T).astype(np.int64)):
            name, label, lows, highs = details[a]
            line, others = line[begin[a] - lo:end[a] - lo], ids[begin[a]:end[a]]
            fits = ((labels[begin[a]:end[a]] == label) == same_label) & (others != name)
            for slot, (least, most) in enumerate(zip(lows, highs)):
                places = np.flatnonzero(fits & (line >= least) & (line <= most))
                places = places[_best(line[places], others[places], k)]
                found += [(name, slot, others[p], line[p]) for p in places.tolist()]
        yield pd.DataFrame(found, columns=["anchor_id", "slot", "row_id", "score"])


def _cells(rows: DataFrame) -> dict[tuple[int, int], Row]:
    """Rows, angles and lengths of each cell and dimension."""
    return {(r.cell, r.size): r for r in rows.groupBy("cell", "size").agg(
        F.count("*").alias("n"), F.min("angle").alias("first"), F.max("angle").alias("last"),
        F.min("length").alias("shortest"), F.max("length").alias("longest"), F.count_if("anchor").alias("anchors")).collect()}


def _search(rows: DataFrame, anchors: DataFrame, cells: dict[tuple[int, int], Row], directions: list[np.ndarray],
            same_label: bool, k: int, own_cell: bool = False) -> DataFrame:
    """For each anchor and each of its ranges (``lows``, ``highs``): the k best rows, as anchor_id, slot, rank, row_id, score."""
    blocks = {key: -(-r.n // BLOCK_ROWS) for key, r in cells.items()}
    shares = max(1, -(-sum(r.anchors for r in cells.values()) // BLOCK_ANCHORS))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each block that may hold rows in an anchor's ranges; ``near`` is the anchor's angle to the block's direction."""
        for batch in batches:
            for size, found in batch.groupby("size"):
                low, high = np.array([min(r) for r in found["lows"]]), np.array([max(r) for r in found["highs"]])
                vectors = _matrix(found["code"])
                for (cell, dimension), r in cells.items():
                    if dimension != size:
                        continue
                    near, meets = np.zeros(len(found)), np.ones(len(found), bool)
                    if cell >= 0:
                        near = _angles(vectors, directions[cell][None])[:, 0]
                        begin, end = _reach(low, high, found["length"].to_numpy(), near, r.shortest, r.longest)
                        meets = (begin <= r.last) & (end >= r.first)
                    if own_cell:
                        meets = found["cell"].to_numpy() == cell
                    for block in range(blocks[cell, dimension]):
                        yield found[meets].assign(cell=cell, near=near[meets], block=block)

    fields = "anchor_id long, label long, code binary, size int, length double, cell int, lows array<long>, highs array<long>"
    asked = (anchors.select("anchor_id", F.col("label").cast("long"), "code", "size", "length", "cell", "lows", "highs")
             .mapInPandas(route, fields + ", near double, block int").withColumn("share", F.pmod(F.xxhash64("anchor_id"), F.lit(shares))))
    count = F.lit(1)
    for (cell, size), n in blocks.items():
        count = F.when((F.col("cell") == cell) & (F.col("size") == size), n).otherwise(count) if n > 1 else count
    dealt = (rows.select("row_id", F.col("label").cast("long"), "code", "size", "length", "cell", "angle",
                         F.pmod(F.xxhash64("row_id"), count).cast("int").alias("block"))
             .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long")))))
    keys = ["cell", "size", "block", "share"]

    def compare(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = _score_block(left, right, same_label, k, key[0] >= 0) if len(left) and len(right) else ()
        return pd.concat([pd.DataFrame({c: pd.Series(dtype="int64") for c in ("anchor_id", "slot", "row_id", "score")}), *found])

    found = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(compare, FOUND)
    ranks = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= F.lit(k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, row_id: str = "vec_id",
                   label: str = "label", vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels within the percentages.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    rows, directions = _placed(vectors.select(
        F.col(f"`{row_id}`").cast("long").alias("row_id"), F.col(f"`{label}`").alias("label"),
        F.col(f"`{vector}`").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    cells, details = _cells(rows), ["label", "code", "size", "length", "cell"]
    anchors = rows.where("anchor").groupBy(F.col("row_id").alias("anchor_id")).agg(F.min(F.struct(*details)).alias("a")).select("anchor_id", "a.*")

    def any_score(least: Column) -> dict[str, Column]:
        return {"lows": F.array(least), "highs": F.array(F.lit(ANY_SCORE))}

    # The rows around the same direction give a score that the anchor's positives reach, which narrows the search.
    close = _search(rows, anchors.withColumns(any_score(F.lit(-ANY_SCORE))), cells, directions, True, positives, own_cell=True)
    least = close.where(F.col("rank") == positives).select("anchor_id", F.col("score").alias("least"))
    narrowed = anchors.join(least, "anchor_id", "left").withColumns(any_score(F.coalesce("least", F.lit(-ANY_SCORE))))
    best = materialize(_search(rows, narrowed, cells, directions, True, positives).select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def hundredth(value: Column) -> Column:
        return ((value - F.pmod(value, F.lit(100))) / 100).cast("long")

    ranges = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", "positive_score"))).alias("p"))
    score = lambda percent, sign: F.transform("p", lambda p: sign * hundredth(sign * percent * p["positive_score"]))
    asked = anchors.join(ranges.select("anchor_id", score(least_percent, -1).alias("lows"), score(most_percent, 1).alias("highs")), "anchor_id")
    found = _search(rows, asked, cells, directions, False, negatives)
    return found.join(best, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
