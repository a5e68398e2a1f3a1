import random

import pytest
from pyspark.sql import functions as F
from loomstat.operators.packing import apply_line_changes, line_changes, pack_tokens, unpack_lines
from loomstat.plans import chain_jobs as C
from tests.helpers import assert_same_rows


def _pack(spark, words, key="p"):
    df = spark.createDataFrame([(key, i, w) for i, w in enumerate(words)], "poem string, seq bigint, token string")
    rows = pack_tokens(df, [F.col("seq")], ["poem"], [F.floor(F.col("seq") / 3)]).orderBy("line_no").collect()
    return [r["line"] for r in rows]


def test_pack_and_append_fixture(spark):
    words = [f"w{i}" for i in range(7)]
    assert _pack(spark, words) == ["w0 w1 w2 w3 w4", "w5 w6"]
    assert _pack(spark, words + [f"w{i}" for i in range(7, 13)]) == ["w0 w1 w2 w3 w4", "w5 w6 w7 w8 w9", "w10 w11 w12"]
    assert _pack(spark, [f"w{i}" for i in range(5)]) == ["w0 w1 w2 w3 w4"]
    assert _pack(spark, []) == []


def test_unpack_inverts_pack(spark):
    lines = spark.createDataFrame(
        [("a", 1, "x y  z"), ("a", 2, "   "), ("a", 3, "\tq r s"), ("b", 1, "")],
        "poem string, line_no bigint, line string")
    got = sorted((r["poem"], r["pos"], r["word"]) for r in unpack_lines(lines, ["poem"]).collect())
    assert got == [("a", 1, "x"), ("a", 2, "y"), ("a", 3, "z"), ("a", 4, "q"), ("a", 5, "r"), ("a", 6, "s")]


def test_line_changes_apply_once_and_twice(spark):
    stored = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "poem string, line_no bigint, line string")
    new = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y y"), ("c", 1, "n")], "poem string, line_no bigint, line string")
    changes = line_changes(stored, new, ["poem"])
    assert sorted(tuple(r) for r in changes.collect()) == [
        ("a", 2, "y y", "update"), ("b", 1, None, "delete"), ("c", 1, "n", "insert")]
    once = apply_line_changes(stored, changes, ["poem"])
    twice = apply_line_changes(once, changes, ["poem"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, new.collect())) == sorted(map(tuple, twice.collect()))


@pytest.mark.parametrize("job,sql", [
    ("pack_lines", C.PACK_LINES_SQL),
    ("pack_append", C.PACK_APPEND_SQL),
    ("poem_words", C.POEM_WORDS_SQL),
    ("poem_lines_merge", C.POEM_LINES_MERGE_SQL),
])
def test_packing_jobs_match_expected_sql(spark, sf_mid, job, sql):
    assert_same_rows(getattr(C, job)(spark, sf_mid), sf_mid, sql)


def test_pack_append_writes_one_file_per_poem(spark, sf_small, out_dir):
    lines = C.pack_append(spark, sf_small, out_dir)
    back = spark.read.text(out_dir)
    assert back.count() == lines.count()
    assert back.select("poem").distinct().count() == lines.select("poem").distinct().count()


def test_merge_applied_gives_appended_lines(spark, sf_small, out_dir):
    C.poem_lines_merge(spark, sf_small, out_dir)
    applied = spark.read.parquet(f"{out_dir}/lines_v1")
    expected = C.pack_append(spark, sf_small, out_dir + "_files").select("poem", "line_no", "line")
    assert sorted(map(tuple, applied.collect())) == sorted(map(tuple, expected.collect()))
