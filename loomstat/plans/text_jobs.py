"""Word, token and character statistics over lines of text files.

The line table has one row per line read: ``line_id, file_path, line_no,
value, ingested_at``.  Jobs that write files take ``out_dir``; when it is
omitted a fresh folder under the session's checkpoint directory is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.text import char_count, keep_allowed, raw_tokens
from loomstat.operators.characters import line_and_char_totals
from loomstat.operators.collocations import adjacent_pairs, collocations
from loomstat.operators.packing import pack_numbered
from loomstat.operators.ordering import number_sorted
from loomstat.operators.words import (
    distinctive_words, folder_vocabularies, tokens, top_words, top_words_by, vocabulary_size, vocabulary_sketches,
    word_counts,
)
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table
from loomstat.sources.text_files import list_files, read_lines, write_lines

LINES = "text_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def count_report(counts: DataFrame, sep: str = ": ") -> DataFrame:
    """``word<sep>n`` lines, most frequent first, ties by word."""
    return counts.orderBy(F.desc("n"), F.asc("word")).select(
        F.concat(F.col("word"), F.lit(sep), F.col("n").cast("string")).alias("value")
    )


def read_count_report(spark: SparkSession, path: str, glob: str, sep: str = ": ") -> DataFrame:
    """Parse ``word<sep>n`` lines written by ``count_report``; the count follows the last separator."""
    lines = read_lines(spark, path, glob=glob)
    pattern = "^(.*)" + sep.replace(" ", "[ ]") + "([0-9]+)$"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("n"),
    )


def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalised word counts written as 'word: n' lines (n descending, then word) to
    ``word_count_*.txt`` part files; returns ``word, n`` read back from them."""
    out = out_dir or scratch_dir(spark, "word_count")
    counts = word_counts(_lines(spark, tables_dir))
    write_lines(count_report(counts), out, prefix="word_count_")
    return read_count_report(spark, out, "word_count_*.txt")


def count_words_in_folder(spark: SparkSession, folder: str, out_dir: str, normalize: bool = True) -> DataFrame:
    """Word counts over every line of every file under ``folder``, subfolders included."""
    counts = word_counts(read_lines(spark, folder), normalize=normalize)
    write_lines(count_report(counts), out_dir, prefix="word_count_")
    return read_count_report(spark, out_dir, "word_count_*.txt")


def count_characters_in_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Total characters over every line of every file under ``folder`` (subfolders
    included), written as 'Total number of characters: N' to a ``character_count_*.txt``
    part file; returns ``n_chars`` read back."""
    total = line_and_char_totals(read_lines(spark, folder)).select("n_chars")
    return _write_character_total(spark, total, out_dir)


def count_lines_and_characters_in_folder(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """``n_lines, n_chars`` over every line of every file under ``folder``, in one pass."""
    lines = read_lines(spark, folder)
    row = line_and_char_totals(lines).first()
    if show:
        print(f"Number of lines: {row['n_lines']}")
        print(f"Number of characters: {row['n_chars']}")
        lines.select("value").show(5, truncate=False)
    return spark.createDataFrame([(row["n_lines"], row["n_chars"])], "n_lines bigint, n_chars bigint")


def raw_word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw token counts (case and punctuation kept) written as 'token n' part files;
    returns ``word, n`` from the stored table behind them, as text readers take a token's
    leading byte-order mark for the file's."""
    out, table = out_dir or scratch_dir(spark, "raw_word_count"), scratch_dir(spark, "raw_word_count_table")
    word_counts(_lines(spark, tables_dir), normalize=False).write.parquet(table)
    counts = spark.read.parquet(table)
    write_lines(count_report(counts, " "), out, prefix="raw_word_count_")
    return counts


def character_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total code points over all lines, written as 'Total number of characters: N'
    to a ``character_count_*.txt`` part file; returns ``n_chars`` read back."""
    out = out_dir or scratch_dir(spark, "character_count")
    total = line_and_char_totals(_lines(spark, tables_dir)).select("n_chars")
    return _write_character_total(spark, total, out)


def _write_character_total(spark: SparkSession, total: DataFrame, out: str) -> DataFrame:
    sentence = total.select(F.concat(F.lit("Total number of characters: "), F.col("n_chars").cast("string")).alias("value"))
    write_lines(sentence.coalesce(1), out, prefix="character_count_")
    back = read_lines(spark, out, glob="character_count_*.txt")
    return back.select(F.regexp_extract("value", "([0-9]+)$", 1).cast("bigint").alias("n_chars"))


def line_and_character_count_job(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """``n_lines, n_chars`` in one pass; prints both and five example lines."""
    lines = _lines(spark, tables_dir)
    row = line_and_char_totals(lines).first()
    if show:
        print(f"Number of lines: {row['n_lines']}")
        print(f"Number of characters: {row['n_chars']}")
        lines.select("value").show(5, truncate=False)
    return spark.createDataFrame([(row["n_lines"], row["n_chars"])], "n_lines bigint, n_chars bigint")


def top_words_report(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``rank, word, n, line``: the k most frequent normalised words as 'word: n' lines."""
    return top_words(word_counts(_lines(spark, tables_dir)), k)


def word_frequencies_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, word, n``: normalised word counts per source file."""
    return word_counts(_lines(spark, tables_dir), by=["file_path"])


def top_words_by_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``file_path, rank, word, n``: the k most frequent normalised words of each file."""
    return top_words_by(word_frequencies_by_file(spark, tables_dir), ["file_path"], k)


def characters_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, n_lines, n_chars`` per source file."""
    return line_and_char_totals(_lines(spark, tables_dir), by=["file_path"])


def allowed_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, kept``: ASCII letters, digits and '!@#' of each line, first 40 of them."""
    return _lines(spark, tables_dir).select("line_id", keep_allowed("value").alias("kept"))


def vocabulary_size_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``distinct_words``: HyperLogLog estimate of the distinct normalised words."""
    return vocabulary_size(tokens(_lines(spark, tables_dir)))


def vocabulary_by_folder(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``folder, n_files, distinct_words``: estimates for every folder, from summaries stored once per file."""
    out = out_dir or scratch_dir(spark, "file_vocabularies")
    vocabulary_sketches(_lines(spark, tables_dir), ["file_path"]).write.parquet(out)
    return folder_vocabularies(spark.read.parquet(out))


def top_words_approx(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``word, n_est``: the k most frequent normalised words.

    Counts are exact.  A sketch of bounded size loses every word of a flat
    vocabulary, and a grouped count already combines words before the shuffle.
    """
    top = word_counts(_lines(spark, tables_dir)).orderBy(F.desc("n"), F.asc("word")).limit(k)
    return top.select("word", F.col("n").cast("double").alias("n_est"))


def distinctive_words_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, rank, word, n, n_files, score``: the ten words that set each file apart from the corpus."""
    return distinctive_words(word_frequencies_by_file(spark, tables_dir), "file_path")


def word_collocations(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """``rank, first_word, second_word, n, score``: the k word pairs that stand side by side most clearly more often than chance.

    The counted pairs are stored under ``out_dir``, since their totals are taken from them too.
    """
    pairs = (out_dir or scratch_dir(spark, "word_pairs")).rstrip("/") + "/pairs"
    adjacent_pairs(_lines(spark, tables_dir)).write.mode("overwrite").parquet(pairs)
    return collocations(spark.read.parquet(pairs), k)


def text_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write non-null lines as text files (replacing earlier output), read the folder
    back and return the totals read, ``n_lines, n_chars``."""
    out = out_dir or scratch_dir(spark, "text_round_trip")
    values = _lines(spark, tables_dir).where(F.col("value").isNotNull()).select("value")
    write_lines(values, out, mode="overwrite")
    return line_and_char_totals(read_lines(spark, out, line_feeds=True))


def rolling_text_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            prefix: str = "part_", max_lines: int = 100_000) -> DataFrame:
    """Append non-null lines to rolling part files named ``<prefix>....txt`` with at
    most ``max_lines`` lines each, read those files back and report
    ``n_files, n_lines, n_chars, max_lines_per_file``."""
    out = out_dir or scratch_dir(spark, "rolling_text")
    values = _lines(spark, tables_dir).where(F.col("value").isNotNull()).select("value")
    write_lines(values, out, mode="append", prefix=prefix, max_records_per_file=max_lines)
    n_files = len([n for n in list_files(spark, out) if n.startswith(prefix) and n.endswith(".txt")])
    back = read_lines(spark, out, glob=f"{prefix}*.txt", line_feeds=True)
    per_file = back.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(char_count("value")).alias("chars")
    )
    return per_file.agg(
        F.lit(n_files).cast("bigint").alias("n_files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("chars"), F.lit(0)).cast("bigint").alias("n_chars"),
        F.coalesce(F.max("lines"), F.lit(0)).cast("bigint").alias("max_lines_per_file"),
    )


def pack_lines_global(spark: SparkSession, tables_dir: str, width: int = 5) -> DataFrame:
    """All raw tokens, in file, line and in-line order, packed ``width`` per line with
    one global numbering: ``line_no, line, n_words``.

    Copies of a line read twice stay whole (ordered by line id after line
    number), and a very large file is numbered by many tasks.
    """
    lines = _lines(spark, tables_dir).select("file_path", "line_no", "line_id", "value")
    numbered = number_sorted(lines, ["file_path", "line_no", "line_id"], name="_pos",
                             expand=lambda ordered: ordered.select(F.explode(raw_tokens("value")).alias("token")))
    return pack_numbered(numbered, [], "_pos", "token", width)


# Expected-result SQL (DuckDB dialect) stating what the jobs above return, over a
# view named text_lines; tests compare each job with it.
_TOKEN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"
_PUNCT = r"[^\p{L}\p{N}_\t-\r\x1c-\x1f\x85\p{Z}]"
_NORMALISED = f"unnest(regexp_extract_all(regexp_replace(lower(value), '{_PUNCT}', '', 'g'), '{_TOKEN}'))"
_RAW = f"unnest(regexp_extract_all(value, '{_TOKEN}'))"

WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS n FROM (SELECT {_NORMALISED} AS word FROM text_lines) GROUP BY word"
RAW_WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS n FROM (SELECT {_RAW} AS word FROM text_lines) GROUP BY word"
CHARACTER_COUNT_SQL = "SELECT coalesce(sum(length(value)), 0)::BIGINT AS n_chars FROM text_lines"
LINE_AND_CHARACTER_COUNT_SQL = (
    "SELECT count(*)::BIGINT AS n_lines, coalesce(sum(length(value)), 0)::BIGINT AS n_chars FROM text_lines"
)
TOP_WORDS_REPORT_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n, word || ': ' || n::VARCHAR AS line
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100
"""
WORD_FREQUENCIES_BY_FILE_SQL = (
    f"SELECT file_path, word, count(*)::BIGINT AS n FROM (SELECT file_path, {_NORMALISED} AS word FROM text_lines) "
    "GROUP BY file_path, word"
)
TOP_WORDS_BY_FILE_SQL = f"""
SELECT file_path, rank::INT AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY n DESC, word) AS rank
  FROM ({WORD_FREQUENCIES_BY_FILE_SQL})) WHERE rank <= 10
"""
CHARACTERS_BY_FILE_SQL = (
    "SELECT file_path, count(*)::BIGINT AS n_lines, coalesce(sum(length(value)), 0)::BIGINT AS n_chars "
    "FROM text_lines GROUP BY file_path"
)
ALLOWED_CHARACTERS_SQL = (
    "SELECT line_id, substring(regexp_replace(value, '[^a-zA-Z0-9!@#]', '', 'g'), 1, 40) AS kept FROM text_lines"
)
TEXT_ROUND_TRIP_SQL = (
    "SELECT count(*)::BIGINT AS n_lines, "
    "coalesce(sum(length(value) - CASE WHEN suffix(value, chr(13)) THEN 1 ELSE 0 END), 0)::BIGINT AS n_chars "
    "FROM text_lines WHERE value IS NOT NULL"
)
PACK_LINES_GLOBAL_SQL = f"""
WITH t AS (
  SELECT file_path, line_no, line_id, unnest(regexp_extract_all(value, '{_TOKEN}')) AS token,
         generate_subscripts(regexp_extract_all(value, '{_TOKEN}'), 1) AS tidx
  FROM text_lines),
p AS (SELECT token, row_number() OVER (ORDER BY file_path, line_no, line_id, tidx) - 1 AS pos FROM t)
SELECT (pos // 5 + 1)::BIGINT AS line_no, string_agg(token, ' ' ORDER BY pos) AS line, count(*)::INT AS n_words
FROM p GROUP BY pos // 5
"""
_WORDS = f"regexp_extract_all(regexp_replace(lower(value), '{_PUNCT}', '', 'g'), '{_TOKEN}')"
WORD_COLLOCATIONS_SQL = f"""
WITH w AS (SELECT {_WORDS} AS words FROM text_lines),
p AS (SELECT unnest(words[:-2]) AS a, unnest(words[2:]) AS b FROM w WHERE len(words) > 1),
counted AS (SELECT a, b, count(*) AS n FROM p GROUP BY a, b),
cells AS (SELECT a, b, n::DOUBLE AS o11, sum(n) OVER (PARTITION BY a)::DOUBLE AS r, sum(n) OVER (PARTITION BY b)::DOUBLE AS c,
                 sum(n) OVER ()::DOUBLE AS t FROM counted),
shares AS (SELECT *, unnest([[o11, r, c], [r - o11, r, t - c], [c - o11, t - r, c], [t - r - c + o11, t - r, t - c]]) AS x
           FROM cells WHERE o11 * t > r * c),
scored AS (SELECT a AS first_word, b AS second_word, o11::BIGINT AS n,
                  round(2 * sum(CASE WHEN x[1] = 0 THEN 0 ELSE x[1] * ln(greatest(x[1], 1) * t / greatest(x[2] * x[3], 1)) END), 3) AS score
           FROM shares GROUP BY a, b, o11)
SELECT (row_number() OVER (ORDER BY score DESC, first_word, second_word))::INT AS rank, * FROM scored
ORDER BY score DESC, first_word, second_word LIMIT 100
"""
