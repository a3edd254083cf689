import datetime as dt
import math

import pytest

from zonelake.functions import (
    first_iso_date,
    haversine_miles,
    income_zip_key,
    mercator_latitude,
    mercator_longitude,
    parse_month_day_year,
    sanitize_name,
    sanitize_names,
    zip5,
)


def test_zip5_spellings(spark):
    df = spark.createDataFrame(
        [("2134",), ("2134.0",), (" 02134-1111 ",), ("K1A 0B1",), (None,), ("",), ("123456",), ("12",),
         ("02134\n",), ("ST 12345",)], "v string")
    got = [r[0] for r in df.select(zip5("v")).collect()]
    assert got == ["02134", "02134", "02134", "K1A 0B1", None, "", "123456", "12", "02134\n", "ST 12345"]


def test_zip5_of_numbers(spark):
    df = spark.createDataFrame([(2134,), (99999,), (None,)], "v bigint")
    assert [r[0] for r in df.select(zip5("v")).collect()] == ["02134", "99999", None]
    assert [r[0] for r in df.select(income_zip_key("v")).collect()] == ["02134", "99999", None]


def test_mercator_to_degrees(spark):
    half = 20037508.342789244
    df = spark.createDataFrame([(0.0, 0.0), (-8238310.0, 4970072.0), (half, half), (None, 1.0)], "x double, y double")
    got = df.select(mercator_longitude("x"), mercator_latitude("y")).collect()
    assert got[0][0] == 0.0 and abs(got[0][1]) < 1e-12
    assert got[1][0] == pytest.approx(-74.005998, abs=1e-6) and got[1][1] == pytest.approx(40.712803, abs=1e-6)
    assert got[2][0] == pytest.approx(180.0) and got[2][1] == pytest.approx(85.051129, abs=1e-6)
    assert got[3][0] is None


def test_mercator_inverts_forward_projection(spark):
    lats = [-80.0, -45.5, 0.0, 12.25, 60.0, 84.9]
    r = 6378137.0
    ys = [(r * math.log(math.tan(math.pi / 4 + math.radians(a) / 2)),) for a in lats]
    got = [row[0] for row in spark.createDataFrame(ys, "y double").select(mercator_latitude("y")).collect()]
    assert got == pytest.approx(lats, abs=1e-9)


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(40.7128, -74.0060, 34.0522, -118.2437), (52.0, 179.95, 52.0, -179.95)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_miles("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(2445.6, rel=2e-3)
    assert got[1] == pytest.approx(0.1 * 69.0933 * math.cos(math.radians(52.0)), rel=1e-3)


def test_first_iso_date(spark):
    names = [("2026-02-30_x.parquet",), ("2024-13-45",), ("a2026-01-05b2024-01-01",), ("2024-02-29_y",),
             ("2023-02-29",), ("2024-01-00",), ("notes.txt",), ("2026-02-30_2026-01-01",), ("2025-08-16_FEED.PARQUET",)]
    got = [r[0] for r in spark.createDataFrame(names, "n string").select(first_iso_date("n")).collect()]
    assert got == [None, None, dt.date(2026, 1, 5), dt.date(2024, 2, 29), None, None, None, None,
                   dt.date(2025, 8, 16)]


def test_parse_month_day_year(spark):
    texts = [("1/2/2024",), ("12/31/2023",), ("2/29/2023",), ("13/1/2024",), ("01/05/2024",), ("1/2/24",),
             (None,), ("2024-01-02",)]
    got = [r[0] for r in spark.createDataFrame(texts, "s string").select(parse_month_day_year("s")).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2023, 12, 31), None, None, dt.date(2024, 1, 5), None, None, None]


def test_sanitize_names(spark):
    assert sanitize_name("Country / Region") == "Country_/_Region"
    assert sanitize_name("Returns (n=all)") == "Returns__n_all_"
    assert sanitize_name("a,b.c") == "a,b.c"
    df = spark.createDataFrame([(1, 2)], "`a b` int, `x;y` int")
    assert sanitize_names(df).columns == ["a_b", "x_y"]
    with pytest.raises(ValueError):
        sanitize_names(spark.createDataFrame([(1, 2)], "`a b` int, a_b int"))
