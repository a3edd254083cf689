"""Distribution profiles: the numbers behind bar charts, histograms and box plots.

Every profile covers all requested columns in one plan: the columns are
unpivoted into (feature, value) rows and aggregated together, so adding a
column adds rows, not Spark jobs.  Per-feature statistics are at most one
row per requested column, which bounds what gets broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.lake import materialize


def finite(c: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def long_values(df: DataFrame, columns: list[str], cast: str, ids: list[str] = ()) -> DataFrame:
    """(ids..., feature, value) rows, one per input row and column, values cast to one type."""
    typed = df.select(*ids, *[F.col(f"`{c}`").cast(cast).alias(c) for c in columns])
    return typed.unpivot(list(ids), columns, "feature", "value")


def finite_values(df: DataFrame, columns: list[str], ids: list[str] = ()) -> DataFrame:
    """(ids..., feature, value) for the finite numeric values of each column, as doubles."""
    return long_values(df, columns, "double", ids).where(finite(F.col("value")))


def category_distribution(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count and percentage of every value of each column, as text; NULL is a value.

    ``percent = 100 * count / rows``, so each feature's percents sum to 100.
    """
    counts = long_values(df, columns, "string").groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("feature").agg(F.sum("count").alias("_rows"))
    return counts.join(F.broadcast(totals), "feature").select(
        "feature", "value", "count", (F.lit(100.0) * F.col("count") / F.col("_rows")).alias("percent"))


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Count and percentage of every value of one column; NULL is a value."""
    return category_distribution(df, [column]).select(
        F.col("value").alias(column), "count", "percent")


def feature_ranges(values: DataFrame) -> DataFrame:
    """n, min and max per feature of (feature, value) rows."""
    return values.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min"),
                                         F.max("value").alias("max"))


def histogram(df: DataFrame, columns: list[str], bins: int = 20) -> DataFrame:
    """Equal-width histogram of each column's finite values, empty bins included.

    Bin ``b`` spans ``[min + (b-1)w, min + bw]`` with ``w = (max - min)/bins``;
    a value falls in ``min(bins, floor((v - min)/w) + 1)``.  A constant column
    has one bin; a column without finite values has none.
    """
    values = finite_values(df, columns)
    ranges = feature_ranges(values).withColumn("_w", (F.col("max") - F.col("min")) / F.lit(bins))
    bucket = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("min")) / F.col("_w")) + 1, F.lit(bins))).cast("int")
    counts = (values.join(F.broadcast(ranges.select("feature", "min", "_w")), "feature")
              .groupBy("feature", bucket.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    all_bins = ranges.select(
        "feature", "min", "max", "_w",
        F.explode(F.when(F.col("_w") == 0, F.array(F.lit(1))).otherwise(
            F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    grid = all_bins.select(
        "feature", "bin",
        F.when(F.col("_w") == 0, F.col("min")).otherwise(
            F.col("min") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        F.when(F.col("_w") == 0, F.col("max")).otherwise(
            F.col("min") + F.col("bin") * F.col("_w")).alias("upper"))
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def exact_quantiles(
    counts: DataFrame, group: str, probs: list[float], buckets: int = 4096, cell_rows: int = 100_000, stored: bool = False,
) -> DataFrame:
    """Exact linearly interpolated quantiles from (group, value, _c) distinct values with counts.

    The p-quantile interpolates between the values at 1-based ranks
    floor(h) and ceil(h), h = 1 + (n - 1)p.  Ranks are located without
    sorting a group in one task: each step splits the value range that
    holds a rank into ``buckets`` equal-width buckets, counts values per
    bucket (at most groups x ranks x buckets rows), and keeps the bucket that
    contains the rank, until no such bucket holds more than ``cell_rows``
    distinct values.  Only those are ordered, by a window.  Outliers of any
    size just add steps.  Returns (group, p, q).  ``counts`` is read once per
    step; it is written out first unless ``stored`` says it already is.
    """
    counts = counts.select(group, "value", "_c")
    if not stored:
        counts = materialize(counts, "quantile-values")
    stats = counts.groupBy(group).agg(F.sum("_c").alias("_n"), F.min("value").alias("_lo"),
                                      F.max("value").alias("_hi"))
    prob = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    pos = stats.select(group, "_n", "_lo", "_hi", prob).withColumn(
        "_h", F.lit(1.0) + (F.col("_n") - 1).cast("double") * F.col("p"))
    ranks = materialize(pos.select(group, "p", "_h", F.floor("_h").alias("_a"), F.ceil("_h").alias("_b")),
                        "quantile-ranks")
    # Every distinct rank to locate, with the cell known to hold it and the count below that cell.
    targets = (ranks.select(group, F.explode(F.array("_a", "_b")).alias("_r")).distinct()
               .withColumn("_k", F.lit(0).cast("long")).withColumn("_below", F.lit(0).cast("long")))
    cells = stats.select(group, F.lit(0).cast("long").alias("_k"), "_lo", "_hi")
    cand = counts.withColumn("_k", F.lit(0).cast("long"))
    largest = None
    while largest is None or largest > cell_rows:
        # Halves, as the width of a range may exceed the greatest double.
        width = F.col("_hi") / 2 - F.col("_lo") / 2
        bucket = F.when(width > 0, F.least(F.floor((F.col("value") / 2 - F.col("_lo") / 2) / width * F.lit(buckets)),
                                           F.lit(buckets - 1))).otherwise(F.lit(0))
        cand = (cand.join(F.broadcast(cells), [group, "_k"])
                .withColumn("_k", F.col("_k") * F.lit(buckets) + bucket).drop("_lo", "_hi"))
        sub = cand.groupBy(group, "_k").agg(F.sum("_c").alias("_cnt"), F.count(F.lit(1)).alias("_rows"),
                                            F.min("value").alias("_lo"), F.max("value").alias("_hi"))
        parent = F.floor(F.col("_k") / F.lit(buckets))
        sub = sub.withColumn("_parent", parent).withColumn(
            "_end", F.sum("_cnt").over(Window.partitionBy(group, "_parent").orderBy("_k")))
        t, c = targets.alias("t"), sub.alias("c")
        hit = t.join(c, (F.col(f"t.{group}").eqNullSafe(F.col(f"c.{group}"))) & (F.col("t._k") == F.col("c._parent"))
                     & (F.col("t._r") - F.col("t._below") > F.col("c._end") - F.col("c._cnt"))
                     & (F.col("t._r") - F.col("t._below") <= F.col("c._end")))
        # A cell is named after the smallest rank in it, so that names stay short however many steps there are.
        name = F.min("t._r").over(Window.partitionBy(F.col(f"c.{group}"), F.col("c._k")))
        # At most (groups x ranks) rows: written out so the next step starts from a leaf, not this plan.
        hit = materialize(hit.select(
            F.col(f"t.{group}").alias(group), "t._r", F.col("c._k").alias("_old"), name.alias("_k"),
            (F.col("t._below") + F.col("c._end") - F.col("c._cnt")).alias("_below"), "c._lo", "c._hi", "c._rows"),
            "quantile-cells")
        targets = hit.select(group, "_r", "_k", "_below")
        cells = hit.select(group, "_k", "_lo", "_hi").distinct()
        names = hit.select(group, F.col("_old").alias("_k"), F.col("_k").alias("_name")).distinct()
        cand = cand.join(F.broadcast(names), [group, "_k"]).withColumn("_k", F.col("_name")).drop("_name")
        largest = hit.agg(F.max("_rows")).first()[0] or 0
    ordered = cand.withColumn("_end", F.sum("_c").over(Window.partitionBy(group, "_k").orderBy("value")))
    t, c = targets.alias("t"), ordered.alias("c")
    found = t.join(c, (F.col(f"t.{group}").eqNullSafe(F.col(f"c.{group}"))) & (F.col("t._k") == F.col("c._k"))
                   & (F.col("t._r") - F.col("t._below") > F.col("c._end") - F.col("c._c"))
                   & (F.col("t._r") - F.col("t._below") <= F.col("c._end"))).select(
        F.col(f"t.{group}").alias(group), F.col("t._r").alias("_r"), F.col("c.value").alias("_v"))
    found = materialize(found, "quantile-values-found")
    lo = found.select(group, F.col("_r").alias("_a"), F.col("_v").alias("_xa"))
    hi = found.select(group, F.col("_r").alias("_b"), F.col("_v").alias("_xb"))
    q = ranks.join(lo, [group, "_a"]).join(hi, [group, "_b"])
    return q.select(group, "p", (F.col("_xa") + (F.col("_h") - F.col("_a")) * (F.col("_xb") - F.col("_xa"))).alias("q"))


def _whiskers(values: DataFrame, stats: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    low, high = F.col("q1") - F.lit(k) * iqr, F.col("q3") + F.lit(k) * iqr
    joined = values.join(F.broadcast(stats.select("feature", "q1", "q3")), "feature")
    return joined.groupBy("feature").agg(
        F.min(F.when(F.col("value") >= low, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= high, F.col("value"))).alias("upper_whisker"))


BOX_COLUMNS = ["feature", "n", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker"]


def box_summary(df: DataFrame, columns: list[str], k: float = 1.5) -> DataFrame:
    """Box-plot statistics of each column's finite values, with exact quartiles.

    Quartiles interpolate linearly at position ``1 + (n-1)p`` of the sorted
    values.  Whiskers are the most extreme values inside
    ``[q1 - k*IQR, q3 + k*IQR]``.  Values are first reduced to distinct
    (value, count) pairs with a map-side combine; the quartiles are then
    located by :func:`exact_quantiles`, which never orders a whole feature
    in one task.
    """
    counts = materialize(
        finite_values(df, columns).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c")), "box-values")
    quartiles = exact_quantiles(counts, "feature", [0.25, 0.5, 0.75], stored=True).groupBy("feature").agg(
        *[F.max(F.when(F.col("p") == F.lit(p), F.col("q"))).alias(name)
          for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    ranges = counts.groupBy("feature").agg(F.sum("_c").alias("n"), F.min("value").alias("min"),
                                           F.max("value").alias("max"))
    stats = ranges.join(quartiles, "feature")
    return stats.join(_whiskers(counts, stats, k), "feature").select(*BOX_COLUMNS)


def approx_box_summary(df: DataFrame, columns: list[str], k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Box-plot statistics with approximate quartiles for very large inputs.

    ``percentile_approx`` keeps a bounded sketch per feature; each quartile is
    a data value whose rank is within ``n / accuracy`` of the exact rank.
    n, min and max are exact, and the whiskers are exact given the quartiles.
    """
    values = finite_values(df, columns)
    stats = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    stats = stats.select("feature", "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"), "max")
    return stats.join(_whiskers(values, stats, k), "feature").select(*BOX_COLUMNS)


def box_outliers(df: DataFrame, column: str, ids: list[str], k: float = 1.5, exact: bool = True) -> DataFrame:
    """Rows whose finite value lies strictly outside the box-plot fences; nothing is removed."""
    summary = box_summary(df, [column], k) if exact else approx_box_summary(df, [column], k)
    iqr = F.col("q3") - F.col("q1")
    # One scalar subquery carries both fences to the filter.
    fences = summary.select(F.struct((F.col("q1") - F.lit(k) * iqr).alias("low"),
                                     (F.col("q3") + F.lit(k) * iqr).alias("high"))).scalar()
    v = F.col(column)
    return df.where(finite(v) & ((v < fences.getField("low")) | (v > fences.getField("high")))).select(
        *ids, column)


def sketch_key(value: Column) -> Column:
    """Text to feed a distinct-count sketch: the sketch skips empty strings, so every value gets a prefix."""
    return F.concat(F.lit("v"), value.cast("string"))


def column_profile(df: DataFrame, approximate: bool = False, lg_nom_entries: int = 14) -> DataFrame:
    """Per column: non-NULL count, NULL count and number of distinct non-NULL values.

    NaN is one value and text is compared exactly.  The exact profile reduces
    (column, value) pairs to distinct pairs with a map-side combine.  The
    approximate one keeps a theta sketch per column: exact while a column has
    fewer than ``2**lg_nom_entries`` distinct values, and within about
    ``1/sqrt(2**lg_nom_entries)`` relative error beyond.
    """
    columns = df.columns
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}

    def as_text(c: str) -> Column:
        col = F.col(f"`{c}`")
        if c in doubles:
            # One spelling per value: every NaN alike, and -0.0 equal to 0.0 as in grouping.
            return F.when(F.isnan(col), F.lit("NaN")).when(col == 0, F.lit("0.0")).otherwise(col.cast("string"))
        return col.cast("string")

    cells = df.select(*[as_text(c).alias(c) for c in columns]).unpivot([], columns, "column_name", "value")
    if approximate:
        out = cells.groupBy("column_name").agg(
            F.count("value").alias("non_null"), F.count_if(F.col("value").isNull()).alias("nulls"),
            F.theta_sketch_estimate(F.theta_sketch_agg(sketch_key(F.col("value")), lg_nom_entries)).alias(
                "distinct_values"))
    else:
        pairs = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
        out = pairs.groupBy("column_name").agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("_c")).otherwise(0)).alias("non_null"),
            F.sum(F.when(F.col("value").isNull(), F.col("_c")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values"))
    return out.select("column_name", F.col("non_null").cast("long"), F.col("nulls").cast("long"),
                      F.col("distinct_values").cast("long"))
