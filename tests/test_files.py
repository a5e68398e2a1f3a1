import os

from loomstat.sources.text_files import list_files, read_lines, read_whole_files, write_lines


def test_write_lines_prefix_suffix_and_append(spark, tmp_path):
    out = str(tmp_path / "parts")
    df = spark.range(25).selectExpr("cast(id as string) as value").repartition(2)
    first = write_lines(df, out, mode="append", prefix="part_", max_records_per_file=10)
    assert first and all(n.startswith("part_") and n.endswith(".txt") for n in first)
    second = write_lines(df, out, mode="append", prefix="part_", max_records_per_file=10)
    assert not set(first) & set(second)
    assert sorted(list_files(spark, out)) == sorted(first + second)
    back = read_lines(spark, out, glob="part_*.txt")
    assert back.count() == 50
    assert max(r["count"] for r in back.groupBy("file_name").count().collect()) <= 10


def test_overwrite_replaces_and_subfolders_are_read(spark, tmp_path):
    out = str(tmp_path / "text")
    lines = spark.createDataFrame([("a\r",), ("",), ("b c ",)], "value string")
    write_lines(lines, out)
    write_lines(lines, out)
    nested = str(tmp_path / "text" / "deeper")
    os.makedirs(nested)
    with open(os.path.join(nested, "extra.txt"), "w") as f:
        f.write("z\n")
    got = sorted(r["value"] for r in read_lines(spark, out).collect())
    assert got == ["", "a", "b c ", "z"]


def test_whole_files_keep_line_breaks(spark, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    (folder / "p1.html").write_bytes("<p>a\r\nb</p>\n".encode())
    rows = read_whole_files(spark, str(folder), glob="*.html").collect()
    assert [(r["file_name"], r["value"]) for r in rows] == [("p1.html", "<p>a\r\nb</p>\n")]


def test_folder_jobs_read_subfolders(spark, tmp_path):
    from loomstat.plans.text_jobs import (
        count_characters_in_folder, count_lines_and_characters_in_folder, count_words_in_folder,
    )

    folder = tmp_path / "corpus"
    (folder / "shelf" / "deeper").mkdir(parents=True)
    (folder / "a.txt").write_text("Red red, RED!\nit's up\n")
    (folder / "shelf" / "deeper" / "b.txt").write_text("ŻÓŁĆ  été\r\n\n")
    words = {r["word"]: r["n"] for r in count_words_in_folder(spark, str(folder), str(tmp_path / "w")).collect()}
    assert words == {"red": 3, "its": 1, "up": 1, "żółć": 1, "été": 1}
    row = count_lines_and_characters_in_folder(spark, str(folder), show=False).first()
    assert (row["n_lines"], row["n_chars"]) == (4, 13 + 7 + 9 + 0)
    assert count_characters_in_folder(spark, str(folder), str(tmp_path / "c")).first()["n_chars"] == 29
