import datetime as dt

from pyspark.sql import functions as F

from zonelake.functions import mercator_to_lonlat
from zonelake.operators.joins import inner_join, outer_join
from zonelake.operators.quality import (
    distinct_rows,
    drop_columns,
    drop_empty_rows,
    filter_equals,
    rename_columns,
    replace_where,
    rows_missing,
    select_columns,
)
from zonelake.operators.ranking import group_mean, pivot_ranks, rank_in_group, rerank_ascending, sort_rows
from zonelake.sources.snapshots import read_snapshot, write_snapshot
from tests.helpers import rows


def test_projection_operators(spark):
    df = spark.createDataFrame([(1, "a", "x")], "`attributes.objectid` long, `attributes.shop` string, keep string")
    renamed = rename_columns(df, {"attributes.objectid": "index", "absent": "nothing"})
    assert renamed.columns == ["index", "attributes.shop", "keep"]
    assert select_columns(df, ["attributes.shop", "keep"], {"attributes.shop": "shop"}).columns == ["shop", "keep"]
    assert drop_columns(renamed, ["keep", "absent"]).columns == ["index", "attributes.shop"]


def test_row_filters(spark):
    df = spark.createDataFrame([("United States of America", None), (" United States of America", ""),
                                (None, None), ("united states of america", "1")], "c string, p string")
    assert rows(filter_equals(df, "c", "United States of America")) == [("United States of America", None)]
    assert len(rows(rows_missing(df, "p"))) == 2
    assert len(rows(drop_empty_rows(df))) == 3
    replaced = replace_where(df, "p", F.col("p").isNull(), F.lit("filled"))
    assert sorted(r[1] for r in rows(replaced)) == ["", "1", "filled", "filled"]
    assert len(rows(distinct_rows(df.unionByName(df)))) == 4 and len(rows(distinct_rows(df, ["p"]))) == 3


def test_joins_keep_one_key_and_never_match_null(spark):
    a = spark.createDataFrame([("1", 10), ("2", 20), (None, 30)], "k string, a long")
    b = spark.createDataFrame([("1", 1), ("1", 2), ("3", 3), (None, 4)], "k string, b long")
    assert sorted(rows(inner_join(a, b, "k"))) == [("1", 10, 1), ("1", 10, 2)]
    c = spark.createDataFrame([("2", "x")], "k string, c string")
    full = rows(outer_join([a, b, c], "k"))
    assert len(full) == 6 and ("2", 20, None, "x") in full


def test_ranking_helpers(spark):
    df = spark.createDataFrame([("z", "a", 3), ("z", "b", 1), ("z", "c", 2), ("y", "d", 5)], "k string, v string, n long")
    ranked = rank_in_group(df, ["k"], "n", "v")
    assert sorted(rows(ranked.where("k = 'z'").select("v", "rank"))) == [("a", 1), ("b", 3), ("c", 2)]
    up = rerank_ascending(ranked, ["k"], "n", "v")
    assert sorted(rows(up.where("k = 'z'").select("v", "rank"))) == [("a", 3), ("b", 1), ("c", 2)]
    assert rows(pivot_ranks(up, ["k"], "rank", "v", 2, "top_").orderBy("k")) == [("y", "d", None), ("z", "b", "c")]
    means = rows(group_mean(spark.createDataFrame([("a", 1.0), ("a", None), ("b", None)], "k string, m double"),
                            ["k"], ["m"]).orderBy("k"))
    assert means == [("a", 1.0), ("b", None)]
    assert [r[2] for r in rows(sort_rows(df, ["n"], limit=2))] == [1, 2]


def test_mercator_columns(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "x double, y double")
    assert mercator_to_lonlat(df).columns == ["x", "y", "longitude", "latitude"]


def test_dated_snapshots(spark, scratch):
    store = scratch + "/store"
    one = spark.createDataFrame([(1,)], "v long")
    write_snapshot(one, store, dt.date(2024, 1, 1))
    write_snapshot(spark.createDataFrame([(2,), (3,)], "v long"), store, dt.date(2024, 2, 1))
    write_snapshot(spark.createDataFrame([(4,)], "v long"), store, dt.date(2024, 2, 1))
    assert rows(read_snapshot(spark, store)) == [(4, dt.date(2024, 2, 1))]
    assert rows(read_snapshot(spark, store, dt.date(2024, 1, 1))) == [(1, dt.date(2024, 1, 1))]
