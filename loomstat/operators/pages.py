"""Article text of stored web pages, and words picked from it.

Extracting the container's text needs a real HTML tokenizer (nested tags,
comments, scripts whose strings contain end tags, character references with
and without ';'), so it runs as one ``mapInPandas`` pass that parses each page
once with the standard library's ``html.parser``.  Everything after that
(splitting, picking the n-th word, counting) is built-in column expressions.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.functions.text import FALLBACK_WORD, raw_tokens

# the element that holds an article's text on the stored pages
CONTAINER_TAG = "div"
CONTAINER_ID = "mw-content-text"

# ship this module's code to Python workers by value, whatever their sys.path
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ContainerText(HTMLParser):
    """Collects the text nodes of the first ``<tag id=...>`` element.

    The element ends at the end tag that balances it, counting only start and
    end tags of the same name, or at the end of the document.  Comments and the
    content of script and style elements are left out; character references
    are decoded by HTML5 rules.  Each text node is stripped and empty ones are
    dropped.
    """

    def __init__(self, tag: str = CONTAINER_TAG, element_id: str = CONTAINER_ID):
        super().__init__(convert_charrefs=True)
        self.tag = tag
        self.element_id = element_id
        self.depth = 0
        self.found = False
        self.done = False
        self.hidden = 0
        self.parts: list[str] = []
        self.node: list[str] = []

    def end_node(self):
        """Close the current text node; the parser may have delivered it in pieces."""
        text = "".join(self.node).strip()
        if text:
            self.parts.append(text)
        self.node = []

    def handle_comment(self, data):
        self.end_node()

    def close(self):
        super().close()
        self.end_node()

    def handle_starttag(self, tag, attrs):
        self.end_node()
        if self.done:
            return
        if self.depth:
            if tag == self.tag:
                self.depth += 1
            elif tag in ("script", "style"):
                self.hidden += 1
            return
        if tag == self.tag:
            ids = [v for k, v in attrs if k == "id"]
            if ids and ids[0] == self.element_id:
                self.found = True
                self.depth = 1

    def handle_startendtag(self, tag, attrs):
        # a self-closed element opens and closes at once, the container too
        self.end_node()
        if tag == self.tag and not self.depth and not self.done:
            self.handle_starttag(tag, attrs)
            self.done, self.depth = bool(self.depth), 0

    def handle_endtag(self, tag):
        self.end_node()
        if self.done or not self.depth:
            return
        if tag == self.tag:
            self.depth -= 1
            if self.depth == 0:
                self.done = True
        elif tag in ("script", "style") and self.hidden:
            self.hidden -= 1

    def handle_data(self, data):
        if self.depth and not self.done and not self.hidden:
            self.node.append(data)


def container_text(html: str | None, tag: str = CONTAINER_TAG, element_id: str = CONTAINER_ID) -> str | None:
    """Text of the first matching container of one page; None if absent or html is None."""
    if html is None:
        return None
    parser = ContainerText(tag, element_id)
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        if not parser.found:
            return None
        parser.end_node()
    if not parser.found:
        return None
    return " ".join(parser.parts)


def page_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
              tag: str = CONTAINER_TAG, element_id: str = CONTAINER_ID) -> DataFrame:
    """``id_col, text``: the container text of each page, parsed once per row."""

    def extract(batches):
        for pdf in batches:
            texts = [container_text(h, tag, element_id) for h in pdf[html_col]]
            yield pdf[[id_col]].assign(text=texts)

    schema = f"{id_col} bigint, text string"
    return pages.select(F.col(id_col).cast("bigint").alias(id_col), html_col).mapInPandas(extract, schema)


def page_words(texts: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``id_col, pos (from 1), word``: white-space words of each page's text, case and punctuation kept."""
    return texts.select(id_col, F.posexplode(raw_tokens("text")).alias("pos", "word")).select(
        id_col, (F.col("pos") + 1).cast("bigint").alias("pos"), "word"
    )


def page_word_counts(index: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``id_col, n_words`` from a word index (``page_words`` output); pages without words are absent."""
    return index.groupBy(id_col).agg(F.max("pos").alias("n_words"))


def answer_requests(requests: DataFrame, index: DataFrame, counts: DataFrame | None = None,
                    n_col: str = "n", page_col: str = "page_id", fallback: str = FALLBACK_WORD) -> DataFrame:
    """Add ``word``: the n-th word (from 1) of the request's page; the last word when n
    is below 1 or beyond the page; ``fallback`` when the page is missing or has no
    words, or n is null.

    Requests first join the small per-page word counts to fix the position they
    want, then join the word index on (page, position), so each request carries
    one word through the join, never its page's whole word list.  A page many
    requests ask for is split by adaptive skew handling, or the count table is
    broadcast when small.
    """
    counts = counts if counts is not None else page_word_counts(index)
    c = counts.select(F.col("page_id").alias("_pid"), F.col("n_words").alias("_c"))
    n = F.col(n_col)
    want = (
        F.when(n.isNull() | F.col("_c").isNull(), F.lit(None).cast("bigint"))
        .when((n >= 1) & (n <= F.col("_c")), n.cast("bigint"))
        .otherwise(F.col("_c").cast("bigint"))
    )
    placed = requests.join(c, requests[page_col] == c["_pid"], "left").withColumn("_want", want)
    w = index.select(F.col("page_id").alias("_wpid"), F.col("pos").alias("_wpos"), F.col("word").alias("_word"))
    joined = placed.join(w, (placed["_pid"] == w["_wpid"]) & (placed["_want"] == w["_wpos"]), "left")
    return joined.withColumn("word", F.coalesce(F.col("_word"), F.lit(fallback))).drop(
        "_pid", "_c", "_want", "_wpid", "_wpos", "_word")


def referenced_pages(pages: DataFrame, requests: DataFrame, page_col: str = "page_id") -> DataFrame:
    """The pages some request uses, so that each is parsed once and unused ones not at all."""
    used = requests.select(F.col(page_col).alias("page_id")).where(F.col("page_id").isNotNull()).distinct()
    return pages.join(used, "page_id", "left_semi")

