"""Stored word counts that follow lines read again."""

from collections import Counter
from datetime import datetime, timedelta

from loomstat.plans.refresh_jobs import refresh_word_counts

SCHEMA = "file_path string, line_no bigint, line_id bigint, ingested_at timestamp, value string"


def _at(hour):
    return datetime(2026, 3, 1) + timedelta(hours=hour)


def _counts(df):
    return {r["word"]: r["n"] for r in df.collect()}


def _recount(rows):
    latest = {}
    for path, line, line_id, at, value in rows:
        latest[path, line] = max(latest.get((path, line), (_at(-1), 0, None)), (at, line_id, value), key=lambda r: r[:2])
    return dict(Counter(word for _, _, value in latest.values() for word in (value or "").split()))


def test_updates_equal_a_full_recount(spark, out_dir):
    steps = [
        [("a", 1, 1, _at(0), "one two two"), ("a", 2, 2, _at(0), "three"), ("b", 1, 3, _at(0), None)],
        # a line changed, one emptied, one unchanged, one new, and one reading older than the stored one
        [("a", 1, 4, _at(2), "two four"), ("a", 2, 5, _at(2), " "), ("b", 1, 6, _at(1), "five"), ("c", 1, 7, _at(1), "one"),
         ("a", 1, 8, _at(-0.5), "late")],
        # equal times: the higher line id counts
        [("c", 1, 9, _at(3), "six"), ("c", 1, 10, _at(3), "seven seven")],
    ]
    seen = []
    for rows in steps:
        seen += rows
        lines = spark.createDataFrame(rows, SCHEMA)
        expected = _recount(seen)
        assert _counts(refresh_word_counts(lines, out_dir)) == expected
        assert _counts(refresh_word_counts(lines, out_dir)) == expected  # the same update again


def test_order_of_updates_does_not_matter(spark, tmp_path):
    rows = [("a", i % 4, i, _at(i * 7 % 5), f"w{i} shared") for i in range(20)]
    results = []
    for cut in (5, 13):
        for first, second in ((rows[:cut], rows[cut:]), (rows[cut:], rows[:cut])):
            store = str(tmp_path / f"{cut}-{len(results)}")
            refresh_word_counts(spark.createDataFrame(first, SCHEMA), store)
            results.append(_counts(refresh_word_counts(spark.createDataFrame(second, SCHEMA), store)))
    assert all(result == _recount(rows) for result in results)


def test_empty_input_gives_empty_counts(spark, out_dir):
    none = spark.createDataFrame([], SCHEMA)
    assert _counts(refresh_word_counts(none, out_dir)) == {}
    assert _counts(refresh_word_counts(none, out_dir)) == {}
