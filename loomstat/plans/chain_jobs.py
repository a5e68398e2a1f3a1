"""The word chain: pages, n-th words, and poems packed five words per line.

Tables: ``web_pages (page_id, url, fetched_at, status, html)``,
``word_requests (request_id, chain_group, n, page_id, poem, requested_at)``,
``word_arrivals (arrival_id, poem, seq, word, arrived_at)`` and
``poem_lines (poem, line_no, line)``.

Pages are parsed once each (only those some request uses), words are picked
with column expressions, and poems are packed with ``number_sorted`` so that a
poem holding a large share of all words is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.random import uniform01
from loomstat.functions.text import FALLBACK_WORD
from loomstat.operators import pages as P
from loomstat.operators.ordering import number_sorted
from loomstat.operators.packing import (
    LINE_WIDTH, apply_line_changes, line_changes, pack_numbered, split_tokens, unpack_lines,
)
from loomstat.operators.words import word_counts
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table

# acknowledgement text for one appended word ("Added word: ")
ACK_PREFIX = "Dodano słowo: "


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "web_pages")


def _requests(spark, tables_dir):
    return read_table(spark, tables_dir, "word_requests")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, text`` of each stored page's content container."""
    return P.page_text(_pages(spark, tables_dir))


def page_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, pos, word``: numbered white-space words of each page's text."""
    return P.page_words(page_text(spark, tables_dir))


def page_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n``: normalised word counts over all pages' article text."""
    return word_counts(page_text(spark, tables_dir), col="text")


def answered_requests(requests: DataFrame, pages: DataFrame, fallback: str = FALLBACK_WORD,
                      work_dir: str | None = None) -> DataFrame:
    """Requests with ``word``: the n-th word of the page each received (see ``answer_requests``).

    The pages some request uses are parsed once into a word index, written as a
    Parquet table under ``work_dir`` (a fresh folder under the checkpoint
    directory by default); both the per-page counts and the word lookup read it.
    """
    spark = requests.sparkSession
    path = (work_dir or scratch_dir(spark, "page_words")).rstrip("/") + "/index"
    texts = P.page_text(P.referenced_pages(pages, requests))
    P.page_words(texts).write.mode("overwrite").parquet(path)
    return P.answer_requests(requests, spark.read.parquet(path), fallback=fallback)


def request_nth_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``request_id, page_id, n, word`` for every word request."""
    req = _requests(spark, tables_dir).select("request_id", "page_id", "n")
    return answered_requests(req, _pages(spark, tables_dir)).select("request_id", "page_id", "n", "word")


def word_chain_acknowledgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``request_id, ack``: 'Dodano słowo: <word>' for each appended word."""
    words = request_nth_word(spark, tables_dir)
    return words.select("request_id", F.concat(F.lit(ACK_PREFIX), F.col("word")).alias("ack"))


def page_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """``request_id, page_id``: a stored page drawn uniformly, with replacement, per request.

    Pages are numbered 0..P-1 by page id; each request draws
    ``floor(u · P)`` and joins on that number (uniform draws spread the join keys).
    """
    pages = _pages(spark, tables_dir).select("page_id")
    numbered = number_sorted(pages, ["page_id"], name="page_ix")
    total = pages.agg(F.count(F.lit(1)).alias("_p"))
    req = _requests(spark, tables_dir).select("request_id").crossJoin(total)
    page_ix = F.floor(uniform01(seed, "page", F.col("request_id")) * F.col("_p")).cast("bigint")
    drawn = req.select("request_id", page_ix.alias("page_ix"))
    return drawn.join(numbered, "page_ix").select("request_id", "page_id")


# --- packing -----------------------------------------------------------------------------

def append_arrivals(base: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Place the tokens of arriving words after each poem's ``base`` tokens, in seq order: ``poem, _pos, token``.

    A redelivered arrival is an exact copy, dropped before it is split.
    """
    words = arrivals.where(F.col("word").isNotNull()).select("poem", "seq", "arrival_id", "word")
    return append_tokens(base, words, ["seq", "arrival_id"], distinct=True)


def stored_tokens(lines: DataFrame) -> DataFrame:
    """Tokens of stored packed lines: ``poem, pos (from 1), word``.

    Rows repeated under one ``(poem, line_no)`` are exact copies, so a hash
    ``distinct`` (combined map-side) keeps one of each.
    """
    return unpack_lines(lines.select("poem", "line_no", "line").distinct(), ["poem"])


def append_tokens(base: DataFrame | None, new: DataFrame, order: list[str], distinct: bool = False) -> DataFrame:
    """Place the tokens of ``new`` words (``poem, word`` + order columns) after each poem's ``base``
    tokens (``poem, pos, word``, pos from 1) and return ``poem, _pos (0-based), token``.
    """
    numbered = number_sorted(new, order, ["poem"], name="_pos", distinct=distinct,
                             expand=lambda words: split_tokens(words, "word", keep=["poem"]))
    if base is None:
        return numbered.select("poem", "_pos", "token")
    counts = base.groupBy("poem").agg(F.count(F.lit(1)).alias("_base"))
    shifted = numbered.join(counts, "poem", "left").select(
        "poem", (F.col("_pos") + F.coalesce(F.col("_base"), F.lit(0))).alias("_pos"), "token"
    )
    return base.select("poem", (F.col("pos") - 1).alias("_pos"), F.col("word").alias("token")).unionByName(shifted)


def pack_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``poem, line_no, line, n_words``: each poem's arriving words, redeliveries once,
    in seq order, five per line."""
    arrivals = read_table(spark, tables_dir, "word_arrivals")
    return pack_numbered(append_arrivals(None, arrivals), ["poem"], "_pos", "token", LINE_WIDTH)


def store_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write packed lines once as a Parquet table and return it read back, so the
    poem files and the returned rows come from one computation."""
    lines.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


def write_poems(lines: DataFrame, path: str) -> None:
    """Write each poem's lines, in order, as one text file under ``poem=<name>/``,
    replacing the files of the poems written and leaving the others."""
    (
        lines.repartition("poem").sortWithinPartitions("poem", "line_no")
        .select("poem", "line").withColumnRenamed("line", "value")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("poem").text(path)
    )


def appended_poems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines of every poem followed by its arriving words, repacked."""
    base = stored_tokens(read_table(spark, tables_dir, "poem_lines"))
    arrivals = read_table(spark, tables_dir, "word_arrivals")
    return pack_numbered(append_arrivals(base, arrivals), ["poem"], "_pos", "token", LINE_WIDTH)


def pack_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``poem, line_no, line, n_words`` after appending arriving words to the stored
    lines; each poem is also written as a text file, replacing the old one."""
    out = (out_dir or scratch_dir(spark, "poems")).rstrip("/")
    lines = store_lines(appended_poems(spark, tables_dir), f"{out}/_lines")
    write_poems(lines, out)
    return lines


def poem_lines_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``poem, line_no, line, action``: the upsert that turns the stored lines into the
    appended ones; it is applied to a stored copy of the line table."""
    out = (out_dir or scratch_dir(spark, "poem_lines_store")).rstrip("/")
    stored = read_table(spark, tables_dir, "poem_lines")
    changes = line_changes(stored, appended_poems(spark, tables_dir), ["poem"])
    changes.write.mode("overwrite").parquet(f"{out}/changes")
    saved = spark.read.parquet(f"{out}/changes")
    stored.write.mode("overwrite").parquet(f"{out}/lines_v0")
    apply_line_changes(spark.read.parquet(f"{out}/lines_v0"), saved, ["poem"]).write.mode("overwrite").parquet(f"{out}/lines_v1")
    return saved


def poem_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``poem, pos, word``: stored packed lines unpacked in order."""
    return stored_tokens(read_table(spark, tables_dir, "poem_lines"))


def store_answers(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Answer every request once and store ``request_id, chain_group, poem, page_id, n, word``.

    Later steps read the stored answers, so each page is parsed once however
    many steps use the words.
    """
    req = _requests(spark, tables_dir).select("request_id", "chain_group", "poem", "page_id", "n")
    answered_requests(req, _pages(spark, tables_dir), work_dir=path + "_pages").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def request_tokens(answers: DataFrame) -> DataFrame:
    """Tokens of each request's word: ``poem, chain_group, request_id, tidx, token``."""
    return split_tokens(answers, "word", keep=["poem", "chain_group", "request_id"])


def chained_poems(spark: SparkSession, tables_dir: str, answers: DataFrame) -> DataFrame:
    """``poem, _pos, token`` of each poem that received a request: stored tokens, then
    the requests' tokens in request-id order."""
    poems = request_tokens(answers).select("poem").distinct()
    base = stored_tokens(read_table(spark, tables_dir, "poem_lines").join(poems, "poem", "left_semi"))
    return append_tokens(base, answers.select("poem", "request_id", "word"), ["request_id"])


def word_chain_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``poem, line_no, line, n_words`` of every poem that received a request, after
    appending each request's n-th word; changed poems are written as text files and
    acknowledgements are saved beside them."""
    out = (out_dir or scratch_dir(spark, "word_chain")).rstrip("/")
    answers = store_answers(spark, tables_dir, f"{out}/answers")
    packed = pack_numbered(chained_poems(spark, tables_dir, answers), ["poem"], "_pos", "token", LINE_WIDTH)
    lines = store_lines(packed, f"{out}/lines")
    write_poems(lines, f"{out}/poems")
    acks = answers.select("request_id", F.concat(F.lit(ACK_PREFIX), F.col("word")).alias("ack"))
    acks.write.mode("overwrite").parquet(f"{out}/acks")
    return lines


def word_chain_rounds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``chain_group, poem, n_words, n_lines, last_line`` after each round.

    Rounds are chain groups in ascending order; round r appends its requests'
    tokens (in request-id order) to the poems left by round r-1.  Every round's
    state is derived at once: tokens are numbered over (round, request id), a
    running token count per poem gives the length after each round, and the
    last line is gathered from the at most five tokens that end there.
    """
    out = (out_dir or scratch_dir(spark, "word_chain_rounds")).rstrip("/")
    answers = store_answers(spark, tables_dir, f"{out}/answers")
    toks = request_tokens(answers)
    poems = toks.select("poem").distinct()
    base = stored_tokens(read_table(spark, tables_dir, "poem_lines").join(poems, "poem", "left_semi"))
    placed = append_tokens(base, answers.select("poem", "chain_group", "request_id", "word"), ["chain_group", "request_id"])
    per_round = toks.groupBy("poem", "chain_group").agg(F.count(F.lit(1)).alias("_added"))
    rounds_hit = _requests(spark, tables_dir).select("poem", "chain_group").distinct()
    per_round = rounds_hit.join(per_round, ["poem", "chain_group"], "left").fillna(0, ["_added"])
    base_n = base.groupBy("poem").agg(F.count(F.lit(1)).alias("_base"))
    running = Window.partitionBy("poem").orderBy("chain_group").rowsBetween(Window.unboundedPreceding, 0)
    state = per_round.join(base_n, "poem", "left").select(
        "poem", "chain_group",
        (F.coalesce(F.col("_base"), F.lit(0)) + F.sum("_added").over(running)).cast("bigint").alias("n_words"),
    )
    state = state.withColumn("n_lines", F.ceil(F.col("n_words") / F.lit(LINE_WIDTH)).cast("bigint"))
    wanted = state.select(
        "poem", "chain_group",
        F.explode(F.sequence((F.col("n_lines") - 1) * LINE_WIDTH, F.col("n_words") - 1)).alias("_pos"),
    ).where(F.col("_pos") >= 0)
    last = wanted.join(placed, ["poem", "_pos"]).groupBy("poem", "chain_group").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_pos", "token"))), lambda s: s["token"]),
                     " ").alias("last_line")
    )
    return state.join(last, ["poem", "chain_group"], "left").select(
        "chain_group", "poem", "n_words", "n_lines", "last_line"
    )


def page_files_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each page's html as one file under ``page_id=<id>/`` (replacing earlier
    output), read every file back whole: ``page_id, html, n_chars``."""
    out = out_dir or scratch_dir(spark, "page_files")
    pages = _pages(spark, tables_dir).where(F.col("html").isNotNull()).select("page_id", F.col("html").alias("value"))
    pages.repartition("page_id").write.mode("overwrite").partitionBy("page_id").text(out)
    back = spark.read.schema("value string, page_id bigint").text(out, wholetext=True)
    # the text sink ends each record with one line feed; drop exactly that one
    html = F.expr("left(value, length(value) - 1)")
    return back.select("page_id", html.alias("html")).select("page_id", "html", F.length("html").cast("bigint").alias("n_chars"))


# Expected-result SQL (DuckDB dialect) over views named after the tables; tests
# compare the packing jobs with it.
_TOKEN_RE = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"
_ARRIVAL_TOKENS_SQL = f"""
SELECT poem, seq, arrival_id, unnest(regexp_extract_all(word, '{_TOKEN_RE}')) AS token,
       generate_subscripts(regexp_extract_all(word, '{_TOKEN_RE}'), 1) AS tidx
FROM (SELECT DISTINCT arrival_id, poem, seq, word FROM word_arrivals WHERE word IS NOT NULL)
"""
_STORED_TOKENS_SQL = f"""
SELECT poem, line_no, unnest(regexp_extract_all(line, '{_TOKEN_RE}')) AS word,
       generate_subscripts(regexp_extract_all(line, '{_TOKEN_RE}'), 1) AS tidx
FROM (SELECT DISTINCT poem, line_no, line FROM poem_lines)
"""
POEM_WORDS_SQL = f"""
SELECT poem, row_number() OVER (PARTITION BY poem ORDER BY line_no, tidx)::BIGINT AS pos, word
FROM ({_STORED_TOKENS_SQL})
"""
_PACK_SQL = """
SELECT poem, (pos // 5 + 1)::BIGINT AS line_no, string_agg(token, ' ' ORDER BY pos) AS line, count(*)::INT AS n_words
FROM ({placed}) GROUP BY poem, pos // 5
"""
PACK_LINES_SQL = _PACK_SQL.format(placed=f"""
SELECT poem, token, row_number() OVER (PARTITION BY poem ORDER BY seq, arrival_id, tidx) - 1 AS pos
FROM ({_ARRIVAL_TOKENS_SQL})""")
PACK_APPEND_SQL = _PACK_SQL.format(placed=f"""
SELECT poem, token, row_number() OVER (PARTITION BY poem ORDER BY src, k1, k2, k3) - 1 AS pos FROM (
  SELECT poem, word AS token, 0 AS src, line_no AS k1, tidx AS k2, 0 AS k3 FROM ({_STORED_TOKENS_SQL})
  UNION ALL
  SELECT poem, token, 1, seq, arrival_id, tidx FROM ({_ARRIVAL_TOKENS_SQL}))""")
POEM_LINES_MERGE_SQL = f"""
WITH s AS (SELECT DISTINCT poem, line_no, line FROM poem_lines), n AS ({PACK_APPEND_SQL})
SELECT coalesce(n.poem, s.poem) AS poem, coalesce(n.line_no, s.line_no) AS line_no, n.line,
       CASE WHEN s.line IS NULL THEN 'insert' WHEN n.line IS NULL THEN 'delete' ELSE 'update' END AS action
FROM s FULL OUTER JOIN n ON s.poem = n.poem AND s.line_no = n.line_no
WHERE s.line IS DISTINCT FROM n.line
"""
PAGE_FILES_ROUND_TRIP_SQL = (
    "SELECT page_id, html, length(html)::BIGINT AS n_chars FROM web_pages WHERE html IS NOT NULL"
)


def sampled_word_poem(spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """The whole chain with drawn inputs, as one plan: per request draw n from 0 to 200
    and a stored page uniformly, take that page's n-th word, and pack all words in
    request-id order into one poem, five per line: ``line_no, line, n_words``."""
    from loomstat.operators.generate import integers

    drawn_pages = page_sample(spark, tables_dir, seed)
    drawn_n = integers(_requests(spark, tables_dir).select("request_id"), 0, 200, id_col="request_id", seed=seed)
    req = drawn_pages.join(drawn_n, "request_id")
    path = (out_dir or scratch_dir(spark, "sampled_word_poem")).rstrip("/") + "/answers"
    answered_requests(req, _pages(spark, tables_dir), work_dir=path + "_pages").write.mode("overwrite").parquet(path)
    words = spark.read.parquet(path).select("request_id", "word")
    numbered = number_sorted(words, ["request_id"], name="_pos", expand=lambda ordered: split_tokens(ordered, "word"))
    return pack_numbered(numbered, [], "_pos", "token", LINE_WIDTH)
