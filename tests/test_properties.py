"""Property tests over generated rows, odd values included (NULL, NaN, infinities, repeats)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from zonelake.operators.profiling import histogram
from zonelake.operators.quality import dedup_except
from tests.helpers import assert_same_rows, rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.one_of(st.none(), st.sampled_from(["a", "A", " a", "", "b"]))
number = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.5, -2.0]))
line = st.tuples(st.integers(1, 40), text, number)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=30))
def test_dedup_is_idempotent_and_order_free(spark, data):
    df = spark.createDataFrame(data, "row bigint, t string, v double")
    once = dedup_except(df, "row")
    assert_same_rows(rows(dedup_except(once, "row")), rows(once))
    assert_same_rows(rows(dedup_except(spark.createDataFrame(list(reversed(data)), df.schema), "row")), rows(once))
    groups = {(t, "NaN" if isinstance(v, float) and math.isnan(v) else v) for _, t, v in data}
    assert len(rows(once)) == len(groups)


value = st.one_of(st.none(), st.just(float("nan")), st.just(float("inf")),
                  st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))


@SETTINGS
@given(st.lists(value, min_size=1, max_size=40), st.integers(1, 7))
def test_histogram_counts_every_finite_value_once(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = rows(histogram(df, ["v"], bins))
    finite = [v for v in values if v is not None and math.isfinite(v)]
    assert sum(r[4] for r in got) == len(finite)
    if finite:
        assert len(got) == (1 if min(finite) == max(finite) else bins)
        assert min(r[2] for r in got) == min(finite)
    else:
        assert got == []
