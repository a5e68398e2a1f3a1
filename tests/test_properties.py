"""Property tests over small generated inputs."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loomstat.operators import regression as OLS
from loomstat.operators.packing import pack_tokens, unpack_lines

SETTINGS = settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(words=st.lists(st.text(alphabet="abcé,.!", min_size=1, max_size=4), min_size=0, max_size=40))
def test_unpacking_packed_lines_returns_the_tokens(spark, words):
    df = spark.createDataFrame([("p", i, w) for i, w in enumerate(words)], "poem string, seq bigint, token string")
    lines = pack_tokens(df, [F.col("seq")], ["poem"], [F.floor(F.col("seq") / 4)])
    got = [r["word"] for r in unpack_lines(lines, ["poem"]).orderBy("pos").collect()]
    assert got == words
    sizes = [r["n_words"] for r in lines.orderBy("line_no").collect()]
    assert len(sizes) == math.ceil(len(words) / 5)
    assert all(n == 5 for n in sizes[:-1])


@SETTINGS
@given(points=st.lists(st.tuples(st.integers(0, 7), st.integers(-1000, 1000).map(lambda v: v / 4),
                                 st.floats(-1e3, 1e3)),
                       min_size=0, max_size=60),
       offset=st.sampled_from([0.0, 1e9]))
def test_merged_batches_equal_the_direct_fit(spark, points, offset):
    rows = [(b, x + offset, y) for b, x, y in points]
    df = spark.createDataFrame(rows, "batch int, x double, y double").withColumn("dataset", F.lit("d"))
    direct = OLS.fit(df, by=["dataset"]).collect()
    m = OLS.batch_moments(df, F.col("batch"), by=["dataset"])
    merged = OLS.fit_from_moments(m, ["dataset"]).collect()
    if not rows:
        assert merged == []
        return
    d, g = direct[0], merged[0]
    assert d["n"] == g["n"]
    if d["slope"] is None or g["slope"] is None:
        assert d["slope"] is None and g["slope"] is None
        return
    assert g["slope"] == pytest.approx(d["slope"], rel=1e-6, abs=1e-9)
