import datetime as dt
import json
import os

import pytest
from pyspark.sql import types as T

from zonelake.sources.csv import land_csv, read_csv, write_csv
from zonelake.sources.json import flatten_structs, read_features_json
from zonelake.sources.tables import (
    append_table,
    create_table_if_absent,
    latest_version,
    overwrite_partitions,
    read_table,
    read_version,
    write_version,
)
from tests.helpers import rows

SCHEMA = T.StructType([T.StructField("zip", T.StringType()), T.StructField("name", T.StringType()),
                       T.StructField("amount", T.DoubleType())])


def test_latin1_quotes_null_empty_nan_and_bad_numbers(spark, scratch):
    path = os.path.join(scratch, "2024-05-01_payload.csv")
    with open(path, "wb") as f:
        f.write('zip,name,amount\n02134,Café,1.5\n,"a ""b"", c",NaN\n"","line\nbreak",oops\n'.encode("latin-1"))
    got = rows(read_csv(spark, scratch, SCHEMA))
    assert got[0] == ("02134", "Café", 1.5)
    assert got[1][0] is None and got[1][1] == 'a "b", c' and got[1][2] != got[1][2]
    assert got[2] == ("", "line\nbreak", None)


def test_write_then_read_is_exact(spark, scratch):
    data = [(" 0213 ", 'x, "y"', -0.5), ("", None, None), (None, "Ünïcödé", float("inf"))]
    df = spark.createDataFrame(data, SCHEMA)
    write_csv(df, os.path.join(scratch, "2024-05-02_x.csv"))
    assert sorted(rows(read_csv(spark, scratch, SCHEMA)), key=str) == sorted(data, key=str)


def test_land_csv_replaces_only_the_rerun_day(spark, scratch):
    payloads, store = os.path.join(scratch, "in"), os.path.join(scratch, "store")
    write_csv(spark.createDataFrame([("1", "a", 1.0)], SCHEMA), os.path.join(payloads, "2024-05-01_x.csv"))
    write_csv(spark.createDataFrame([("2", "b", 2.0)], SCHEMA), os.path.join(payloads, "2024-05-02_x.csv"))
    land_csv(spark, payloads, SCHEMA, store)
    again = land_csv(spark, os.path.join(payloads, "2024-05-02_x.csv"), SCHEMA, store)
    assert sorted(rows(again)) == [("1", "a", 1.0, dt.date(2024, 5, 1)), ("2", "b", 2.0, dt.date(2024, 5, 2))]


def test_features_json(spark, scratch):
    docs = [{"features": [{"attributes": {"objectid": 1, "shop": "bakery"}, "geometry": {"x": 1.0, "y": 2.0}},
                          {"attributes": {"objectid": 2, "shop": None}}]},
            {"features": []}]
    for i, doc in enumerate(docs):
        with open(os.path.join(scratch, f"page{i}.json"), "w") as f:
            json.dump(doc, f, indent=2)
    feats = read_features_json(spark, scratch)
    flat = flatten_structs(feats)
    assert "attributes.objectid" in flat.columns and "geometry.x" in flat.columns
    got = sorted((r["attributes.objectid"], r["geometry.x"]) for r in flat.collect())
    assert got == [(1, 1.0), (2, None)]


def test_create_once_append_by_name_and_dated_snapshots(spark, scratch):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k long, v string")
    b = spark.createDataFrame([(2, "y")], "k long, v string")
    table = os.path.join(scratch, "t")
    create_table_if_absent(a, table)
    create_table_if_absent(b, table)
    assert sorted(rows(read_table(spark, table))) == [(1, "x"), (1, "x")]
    append_table(spark, b.select("v", "k"), table)
    assert sorted(rows(read_table(spark, table))) == [(1, "x"), (1, "x"), (2, "y")]
    with pytest.raises(ValueError):
        append_table(spark, b.withColumnRenamed("v", "w"), table)

    store = os.path.join(scratch, "snap")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    day = lambda df, d: df.selectExpr("*", f"DATE'{d.isoformat()}' AS snapshot_date")
    overwrite_partitions(day(a, d1), store, ["snapshot_date"])
    overwrite_partitions(day(b, d2), store, ["snapshot_date"])
    overwrite_partitions(day(b, d2), store, ["snapshot_date"])
    assert sorted(rows(read_table(spark, store))) == [(1, "x", d1), (1, "x", d1), (2, "y", d2)]


def test_versions_are_replaced_not_added(spark, scratch):
    path = os.path.join(scratch, "versions")
    assert latest_version(spark, path) is None
    write_version(spark.range(3), path, 0)
    write_version(spark.range(5), path, 1)
    write_version(spark.range(5), path, 1)
    assert latest_version(spark, path) == 1 and latest_version(spark, path, before=1) == 0
    assert read_version(spark, path, 1).count() == 5 and read_version(spark, path, 0).count() == 3
