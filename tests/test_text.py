import pytest
from pyspark.sql import functions as F

from loomstat.functions.text import keep_allowed, normalized_tokens, raw_tokens
from loomstat.operators.characters import line_and_char_totals
from loomstat.operators.collocations import adjacent_pairs, collocations
from loomstat.operators.words import distinctive_words, tokens, top_words, vocabulary_size, word_counts
from loomstat.plans import text_jobs as T
from tests.helpers import assert_same_rows, duck_rows

TOKEN_CASES = [
    ("Red red, RED!", ["Red", "red,", "RED!"], ["red", "red", "red"]),
    ("it's up,--down", ["it's", "up,--down"], ["its", "updown"]),
    ("ŻÓŁĆ été a_b 3.14", ["ŻÓŁĆ", "été", "a_b", "3.14"], ["żółć", "été", "a_b", "314"]),
    ("a b", ["a", "b"], ["a", "b"]),
    ("a　b\tc\r", ["a", "b", "c"], ["a", "b", "c"]),
    ("-- !!", ["--", "!!"], []),
    ("", [], []),
    ("   ", [], []),
]


@pytest.mark.parametrize("text,raw,norm", TOKEN_CASES)
def test_tokens(spark, text, raw, norm):
    row = spark.createDataFrame([(text,)], "v string").select(
        raw_tokens("v").alias("r"), normalized_tokens("v").alias("n")).first()
    assert row["r"] == raw
    assert row["n"] == norm


def test_null_text_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "value string")
    assert word_counts(df).count() == 0
    assert word_counts(df, normalize=False).count() == 0


def test_characters(spark):
    df = spark.createDataFrame([("ab",), ("",), ("a😀ż",), (None,)], "value string")
    row = line_and_char_totals(df).first()
    assert (row["n_lines"], row["n_chars"]) == (4, 5)
    empty = spark.createDataFrame([], "value string")
    row = line_and_char_totals(empty).first()
    assert (row["n_lines"], row["n_chars"]) == (0, 0)


def test_keep_allowed(spark):
    df = spark.createDataFrame([("Zażółć gęślą 1!@#$%^ ab",), (None,), ("ąę",), ("x" * 50,)], "v string")
    got = [r[0] for r in df.select(keep_allowed("v")).collect()]
    assert got == ["Zagl1!@#ab", None, "", "x" * 40]


def test_top_words_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "word string, n bigint")
    got = [tuple(r) for r in top_words(counts, 3).collect()]
    assert got == [(1, "c", 3, "c: 3"), (2, "a", 2, "a: 2"), (3, "b", 2, "b: 2")]


@pytest.mark.parametrize("job,sql", [
    ("word_count_job", T.WORD_COUNT_SQL),
    ("raw_word_count_job", T.RAW_WORD_COUNT_SQL),
    ("character_count_job", T.CHARACTER_COUNT_SQL),
    ("top_words_report", T.TOP_WORDS_REPORT_SQL),
    ("word_frequencies_by_file", T.WORD_FREQUENCIES_BY_FILE_SQL),
    ("top_words_by_file", T.TOP_WORDS_BY_FILE_SQL),
    ("characters_by_file", T.CHARACTERS_BY_FILE_SQL),
    ("allowed_characters", T.ALLOWED_CHARACTERS_SQL),
    ("text_round_trip", T.TEXT_ROUND_TRIP_SQL),
    ("pack_lines_global", T.PACK_LINES_GLOBAL_SQL),
])
def test_text_jobs_match_expected_sql(spark, sf_small, job, sql):
    assert_same_rows(getattr(T, job)(spark, sf_small), sf_small, sql)


def test_line_and_character_count_job(spark, sf_small, capsys):
    df = T.line_and_character_count_job(spark, sf_small)
    assert "Number of lines" in capsys.readouterr().out
    assert_same_rows(df, sf_small, T.LINE_AND_CHARACTER_COUNT_SQL)


def test_word_count_law_and_written_report(spark, sf_small, out_dir):
    lines = spark.read.parquet(f"{sf_small}/text_lines.parquet")
    total = tokens(lines).count()
    counts = T.word_count_job(spark, sf_small, out_dir)
    assert counts.agg(F.sum("n")).first()[0] == total
    report = spark.read.text(out_dir, pathGlobFilter="word_count_*.txt")
    assert report.count() == counts.count()
    import os
    assert all(n.startswith("word_count_") and n.endswith(".txt") for n in os.listdir(out_dir) if not n.startswith(("_", ".")))


def test_word_frequencies_by_file_sum_to_word_count(spark, sf_small):
    by_file = T.word_frequencies_by_file(spark, sf_small).groupBy("word").agg(F.sum("n").alias("n"))
    assert_same_rows(by_file, sf_small, T.WORD_COUNT_SQL)


def test_vocabulary_size_within_two_percent(spark, sf_mid):
    est = T.vocabulary_size_approx(spark, sf_mid).first()[0]
    _, exact = duck_rows(sf_mid, f"SELECT count(*) FROM ({T.WORD_COUNT_SQL})")
    assert abs(est - exact[0][0]) <= 0.02 * exact[0][0]


def test_top_words_approx_error_bounds(spark, sf_mid):
    got = {r["word"]: r["n_est"] for r in T.top_words_approx(spark, sf_mid).collect()}
    _, exact = duck_rows(sf_mid, T.WORD_COUNT_SQL)
    counts = dict(exact)
    total = sum(counts.values())
    assert len(got) == min(100, len(counts))
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.001 * total
    c100 = sorted(counts.values(), reverse=True)[99]
    for w, c in counts.items():
        if c > c100 + 0.002 * total:
            assert w in got


def test_rolling_round_trip(spark, sf_small, out_dir):
    row = T.rolling_text_round_trip(spark, sf_small, out_dir, max_lines=300).first()
    _, exp = duck_rows(sf_small, T.TEXT_ROUND_TRIP_SQL)
    assert (row["n_lines"], row["n_chars"]) == exp[0]
    assert row["max_lines_per_file"] <= 300
    assert row["n_files"] >= -(-row["n_lines"] // 300)
    import os
    names = [n for n in os.listdir(out_dir) if not n.startswith(("_", "."))]
    assert len(names) == row["n_files"]
    assert all(n.startswith("part_") and n.endswith(".txt") for n in names)


def test_text_round_trip_twice_is_not_doubled(spark, sf_small, out_dir):
    first = T.text_round_trip(spark, sf_small, out_dir).first()
    second = T.text_round_trip(spark, sf_small, out_dir).first()
    assert first == second


def test_vocabulary_and_top_words_on_tiny_input(spark, tmp_path):
    words = spark.createDataFrame([("a",), ("a",), ("b",)], "word string")
    assert vocabulary_size(words).first()[0] == 2.0
    words.selectExpr("word as value").write.parquet(str(tmp_path / "text_lines.parquet"))
    assert {tuple(r) for r in T.top_words_approx(spark, str(tmp_path)).collect()} == {("a", 2.0), ("b", 1.0)}


def test_word_count_against_python_unicode_rules(spark, sf_mid):
    import re
    from collections import Counter

    import duckdb

    values = duckdb.connect().execute(f"SELECT value FROM '{sf_mid}/text_lines.parquet'").fetchall()
    expected = Counter()
    for (v,) in values:
        if v is not None:
            expected.update(re.sub(r"[^\w\s]", "", v.lower()).split())
    got = {r["word"]: r["n"] for r in T.word_count_job(spark, sf_mid).collect()}
    assert got == dict(expected)


def test_distinctive_words_by_hand(spark):
    counts = spark.createDataFrame([("a", "x", 3), ("a", "both", 9), ("b", "both", 1), ("b", "y", 1)], "f string, word string, n long")
    rows = [tuple(r) for r in distinctive_words(counts, "f").orderBy("f").collect()]
    assert rows == [("a", 1, "x", 3, 1, 2.079442), ("b", 1, "y", 1, 1, 0.693147)]


def test_flat_vocabulary_still_gives_top_words(spark, tmp_path):
    words = spark.range(50000).selectExpr("concat('w', id) as value", "id as line_id")
    words.write.parquet(str(tmp_path / "text_lines.parquet"))
    assert T.top_words_approx(spark, str(tmp_path)).count() == 100


def test_folder_words_over_line_ends_and_marks(spark, tmp_path):
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "a.txt").write_bytes("\ufeffOne two\rone\r\nTwo".encode())
    (tmp_path / "in" / "deep" / "b c.md").write_bytes(b"two,\n\nthree")
    rows = T.count_words_in_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {r.word: r.n for r in rows} == {"one": 2, "two": 3, "three": 1}


def test_folder_vocabularies_merge_file_summaries(spark):
    from loomstat.operators.words import folder_vocabularies, vocabulary_sketches

    rows = [("a/b/one", "red green"), ("a/b/one", None), ("a/two", "Green, blue"), ("three", "red"), ("a/b/none", " ")]
    lines = spark.createDataFrame(rows, "file_path string, value string")
    found = folder_vocabularies(vocabulary_sketches(lines, ["file_path"]))
    assert {tuple(r) for r in found.collect()} == {("", 4, 3.0), ("a", 3, 3.0), ("a/b", 2, 2.0)}


def test_collocations_rank_pairs_beyond_chance(spark, sf_small, out_dir):
    assert_same_rows(T.word_collocations(spark, sf_small, out_dir), sf_small, T.WORD_COLLOCATIONS_SQL, rel=1e-3)
    lines = spark.createDataFrame([("a a a",), ("New York",), ("new york!",), ("b",), (None,), ("",), ("a b",)], "value string")
    pairs = adjacent_pairs(lines)
    assert sorted(map(tuple, pairs.collect())) == [("a", "a", 2), ("a", "b", 1), ("new", "york", 2)]
    # 2 of 5 pairs, whose words stand nowhere else: 2 * (2 ln(5/2) + 3 ln(5/3))
    assert tuple(collocations(pairs).first()) == (1, "new", "york", 2, 6.73)
    assert collocations(adjacent_pairs(lines.limit(0))).count() == 0
