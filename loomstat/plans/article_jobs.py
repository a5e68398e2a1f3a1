"""Stored articles over time: the versions of each article's text, and the articles behind the words of poems.

Tables: ``web_pages (page_id, url, fetched_at, html)``, ``word_requests (request_id, n,
page_id, poem)`` and ``poem_lines (poem, line_no, line)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.text import raw_tokens
from loomstat.operators import pages as P
from loomstat.operators.ordering import number_sorted
from loomstat.operators.packing import LINE_WIDTH
from loomstat.plans.chain_jobs import stored_tokens
from loomstat.plans.refresh_jobs import committed_versions
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table

SECONDS_A_DAY = 86_400


def text_versions(fetches: DataFrame) -> DataFrame:
    """``url, version, n_fetches, valid_from, valid_to, page_id``: runs of fetches of a url that found the same text.

    ``fetches`` has ``page_id, url, fetched_at, digest``.  Runs are found within each day of
    a url and then joined across days, so that a url fetched very often is spread over as
    many tasks as it has days.  ``page_id`` is the run's first fetch.
    """
    at = F.struct("fetched_at", "page_id")
    day = F.floor(F.unix_seconds("fetched_at") / SECONDS_A_DAY)
    in_day = Window.partitionBy("url", "day").orderBy("fetched_at", "page_id")
    changed = F.coalesce((F.col("digest") != F.lag("digest").over(in_day)).cast("int"), F.lit(0))
    runs = fetches.withColumn("day", day).withColumn("changed", changed).withColumn("run", F.sum("changed").over(in_day))
    runs = runs.groupBy("url", "day", "run").agg(
        F.count(F.lit(1)).alias("n"), F.min(at).alias("first"), F.first("digest").alias("digest"))
    days = runs.groupBy("url", "day").agg(
        F.max("run").alias("changes"), F.min_by("digest", "run").alias("opens"), F.max_by("digest", "run").alias("closes"))
    by_day = Window.partitionBy("url").orderBy("day")
    # a day that opens with a text other than the last one starts a version with its first run
    new = F.coalesce((F.col("opens") != F.lag("closes").over(by_day)).cast("int"), F.lit(1))
    days = days.withColumn("new", new).select(
        "url", "day", (F.sum(F.col("new") + F.col("changes")).over(by_day) - F.col("changes")).alias("opening"))
    versions = runs.join(days, ["url", "day"]).groupBy("url", (F.col("opening") + F.col("run")).alias("version")).agg(
        F.sum("n").alias("n_fetches"), F.min("first").alias("first"))
    nexts = versions.select("url", (F.col("version") - 1).alias("version"), F.col("first.fetched_at").alias("valid_to"))
    return versions.join(nexts, ["url", "version"], "left").select(
        "url", "version", "n_fetches", F.col("first.fetched_at").alias("valid_from"), "valid_to", F.col("first.page_id").alias("page_id"))


def update_article_versions(pages: DataFrame, store: str) -> DataFrame:
    """Add fetched ``pages`` to the history kept in the folder ``store``; returns it as
    ``url, version, text, n_fetches, valid_from, valid_to``.

    Fetches without article text neither end nor start a version.  Only pages that the
    store does not know are parsed, so repeating an update changes nothing, and a fetch
    that arrives late takes its place by time.  Only articles fetched anew are compared
    again; texts are stored once per fetch and joined when the history is read.  An update
    that failed before its history was complete is ignored by later ones.  One update may
    run at a time.
    """
    spark, store = pages.sparkSession, store.rstrip("/")
    updates = committed_versions(spark, store, "history")

    def fetches(names: list[str]) -> DataFrame:
        return spark.read.parquet(*(f"{store}/fetches/{name}" for name in names))

    fresh = pages.join(fetches(updates).select("page_id"), "page_id", "left_anti") if updates else pages
    name = f"{len(updates) + 1:08d}-{uuid.uuid4().hex[:8]}"
    texts = P.page_text(fresh).select("page_id", F.nullif("text", F.lit("")).alias("text"))
    fresh.select("page_id", "url", "fetched_at").join(texts, "page_id").withColumn("digest", F.sha2("text", 256)) \
        .write.parquet(f"{store}/fetches/{name}")
    if not updates or not fetches([name]).isEmpty():
        touched = fetches([name]).where("text is not null").select("url").distinct()
        updates.append(name)
        known = fetches(updates).where("text is not null").select("page_id", "url", "fetched_at", "digest")
        history = text_versions(known.join(touched, "url", "left_semi"))
        if len(updates) > 1:
            before = spark.read.parquet(f"{store}/history/{updates[-2]}")
            history = history.unionByName(before.join(touched, "url", "left_anti"))
        history.write.parquet(f"{store}/history/{name}")
    return spark.read.parquet(f"{store}/history/{updates[-1]}").join(fetches(updates).select("page_id", "text"), "page_id").select(
        "url", "version", "text", "n_fetches", "valid_from", "valid_to")


def poem_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``poem, url, n_words, line_nos``: the articles whose words stand in each poem of the word chain, and where.

    Every request adds one word after its poem's stored ones.  Stored words and fallback
    words take their places but credit no article.  Words are never looked up: a request's
    place in its poem and its page's address are enough.
    """
    requests = read_table(spark, tables_dir, "word_requests").select("request_id", "poem", "page_id", "n")
    pages = read_table(spark, tables_dir, "web_pages")
    texts = P.page_text(P.referenced_pages(pages, requests)).where(F.size(raw_tokens("text")) > 0).select("page_id")
    sources = pages.select("page_id", "url").join(texts, "page_id")
    stored = stored_tokens(read_table(spark, tables_dir, "poem_lines")).groupBy("poem").agg(F.count(F.lit(1)).alias("stored"))
    placed = number_sorted(requests, ["request_id"], ["poem"], name="place").where("n is not null")
    line_no = F.floor((F.coalesce("stored", F.lit(0)) + F.col("place")) / LINE_WIDTH) + 1
    lines = placed.join(stored, "poem", "left").join(sources, "page_id").groupBy("poem", "url", line_no.alias("line_no")).agg(
        F.count(F.lit(1)).alias("n"))
    return lines.groupBy("poem", "url").agg(F.sum("n").alias("n_words"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))
