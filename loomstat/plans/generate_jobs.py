"""Synthetic columns attached to existing rows, and the files written from them.

Every generator draws one value per input row from a hash of the seed and
the row's id, so results are identical on every run and at any partition
count; the work is a projection over the scan, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.random import ALNUM, LETTERS, TOKEN_SYMBOLS
from loomstat.operators import generate as G
from loomstat.operators.characters import line_and_char_totals
from loomstat.operators.regression import exact_coefficients, exact_sums, fit
from loomstat.session import scratch_dir
from loomstat.sources.sample_files import load_sample_sets, write_sample_sets
from loomstat.sources.tables import read_table
from loomstat.sources.text_files import read_lines, write_lines


def _line_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines").select(F.col("line_id").alias("id"))


def generate_doubles_job(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """``id, stream, value``: one double in [0, 1) per line from ten seeded streams
    (stream = id mod 10, seeds 0 to 9); prints the count and five rows."""
    df = G.doubles(_line_ids(spark, tables_dir), streams=10)
    if show:
        print(f"Generated {df.count()} doubles")
        df.show(5)
    return df


def generate_scaled_doubles_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``id, value``: one double between 0 and 1000 per line, seed 42, also written
    one per line to ``doubles*.txt`` part files (values print so they read back exactly)."""
    out = out_dir or scratch_dir(spark, "doubles")
    df = G.doubles(_line_ids(spark, tables_dir), lo=0.0, hi=1000.0, seed=42)
    write_lines(df.select(F.col("value").cast("string").alias("value")), out, prefix="doubles")
    return df


def generate_letter_strings_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``id, value``: a letter string of length 5 to 20 per line, written as a text folder."""
    out = out_dir or scratch_dir(spark, "letter_strings")
    df = G.strings(_line_ids(spark, tables_dir), LETTERS, 5, 20, seed=42)
    write_lines(df.select("value"), out, mode="overwrite")
    return df


def generate_alnum_strings_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``id, value``: a letter-and-digit string of length 5 to 20 per line, written to
    ``strings*.txt`` part files."""
    out = out_dir or scratch_dir(spark, "alnum_strings")
    df = G.strings(_line_ids(spark, tables_dir), ALNUM, 5, 20, seed=42)
    write_lines(df.select("value"), out, prefix="strings")
    return df


def random_strings_character_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                   show: bool = True) -> DataFrame:
    """Write the letter strings as text lines, read the folder back and return
    ``n_lines, n_chars`` of what was read; prints both and five lines."""
    out = out_dir or scratch_dir(spark, "letter_strings_count")
    generate_letter_strings_job(spark, tables_dir, out)
    back = read_lines(spark, out)
    row = line_and_char_totals(back).first()
    if show:
        print(f"Number of lines: {row['n_lines']}")
        print(f"Number of characters: {row['n_chars']}")
        back.select("value").show(5, truncate=False)
    return spark.createDataFrame([(row["n_lines"], row["n_chars"])], "n_lines bigint, n_chars bigint")


def generate_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``request_id, n``: a whole number from 0 to 200 per word request, seed 42."""
    requests = read_table(spark, tables_dir, "word_requests").select("request_id")
    return G.integers(requests, 0, 200, id_col="request_id", seed=42, name="n")


def generate_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, token``: a 40-character token over letters, digits and '!@#' per line.

    Repeatable test data, not secrets.
    """
    df = G.strings(_line_ids(spark, tables_dir), TOKEN_SYMBOLS, 40, 40, seed=42, name="token")
    return df


def literal_people_table(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """``id, name`` declared over the customer rows; prints them."""
    people = read_table(spark, tables_dir, "customer").select(
        F.col("c_custkey").cast("bigint").alias("id"), F.col("c_name").alias("name")
    )
    if show:
        people.show(20, truncate=False)
    return people


def generate_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate one point per sample-point id on y = 2x + 5 + N(0, 1) and fit them all:
    ``n, intercept, slope``."""
    ids = read_table(spark, tables_dir, "sample_points").select("point_id")
    points = G.noisy_line(ids, id_col="point_id", seed=42)
    # exact decimal sums make the row identical at any partition count
    s = exact_sums(points).first()
    intercept, slope = exact_coefficients(s["n"], s["sx"], s["sy"], s["sxx"], s["sxy"])
    return spark.createDataFrame([(s["n"], intercept, slope)], "n bigint, intercept double, slope double")


def regression_data_files_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generate one noisy-line point per sample point, write each dataset as 'x y' lines
    to a folder per set, read them back and summarise each:
    ``dataset, n, min_x, max_x, intercept, slope``."""
    out = (out_dir or scratch_dir(spark, "regression_data")).rstrip("/")
    ids = read_table(spark, tables_dir, "sample_points").select("point_id", "dataset")
    points = G.noisy_line(ids, id_col="point_id", seed=42)
    write_sample_sets(points, out)
    loaded, _ = load_sample_sets(spark, out)
    stats = loaded.groupBy("dataset").agg(F.min("x").alias("min_x"), F.max("x").alias("max_x"))
    return fit(loaded, by=["dataset"]).join(stats, "dataset").select(
        "dataset", "n", "min_x", "max_x", "intercept", "slope"
    )


# Expected-result SQL (DuckDB dialect) for the one generator-free job above.
LITERAL_PEOPLE_TABLE_SQL = "SELECT c_custkey::BIGINT AS id, c_name AS name FROM customer"
