"""Text jobs on lines with unusual characters, made up for these tests."""

from loomstat.plans import text_jobs


def test_carriage_returns_and_byte_order_marks(spark, tmp_path):
    lines = ["a\rb", "", " c\r", "\ufeffd d", None]
    spark.createDataFrame([(v,) for v in lines], "value string").write.parquet(f"{tmp_path}/text_lines.parquet")
    words = {r.word: r.n for r in text_jobs.raw_word_count_job(spark, str(tmp_path)).collect()}
    assert words == {"a": 1, "b": 1, "c": 1, "\ufeffd": 1, "d": 1}
    spark.createDataFrame([(v,) for v in lines[:3]], "value string").write.mode("overwrite").parquet(f"{tmp_path}/text_lines.parquet")
    total = text_jobs.text_round_trip(spark, str(tmp_path)).first()
    assert (total.n_lines, total.n_chars) == (3, 5)
