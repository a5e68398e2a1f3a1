"""Numbered lines of a folder.  The files' contents are made up for the test."""

import re

import pytest

from loomstat.sources.text_files import load_text_folder

FILES = {
    "plain.txt": "one\ntwo\n",
    "no end.txt": "one\r\ntwo",
    "deep/er/mixed 100%+a.txt": "a\rb\r\n\r\nc\n\n",
    "deep/marked.txt": "\ufeff\ufeffstays\nx\ufeffy",
    "odd.txt": "form\x0cfeed\x0b \u0085 ż\n\tpadded ",
    "empty.txt": "",
    "only ends.txt": "\n\r\n\r",
    "long.txt": "".join(f"{i} {'x' * (i % 50)}{end}" for i, end in zip(range(4000), ["\n", "\r\n", "\r"] * 2000)),
}


def _lines(content):
    lines = re.split("\r\n|\r|\n", content.removeprefix("\ufeff"))
    return lines if lines[-1] else lines[:-1]


@pytest.mark.parametrize("split_bytes", ["128m", "5000"])
def test_numbers_lines_across_file_parts(spark, tmp_path, split_bytes):
    for name, content in FILES.items():
        path = tmp_path / "folder" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = load_text_folder(spark, str(tmp_path / "folder"), str(tmp_path / "table")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [(name, i, line) for name, content in FILES.items() for i, line in enumerate(_lines(content), 1)]
    assert sorted(map(tuple, rows)) == sorted(expected)
