"""Streams built from small tables written batch by batch, with a restart between runs."""

import pytest

from loomstat.operators.words import word_counts
from loomstat.streaming import chain_stream, packing_stream, regression_stream, text_streams


def _run(spark, work, batches, schema, start, restart_after=1):
    """Write each batch as a new file; run the stream (available-now) after the first
    ``restart_after`` batches and again after the rest, from the same checkpoint."""
    inbox, ckpt = f"{work}/inbox", f"{work}/ckpt"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
        if i + 1 == restart_after or i + 1 == len(batches):
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
            start(stream, ckpt).awaitTermination()


LINE_SCHEMA = "value string"
LINE_BATCHES = [[("Red red, RED!",), (None,)], [("it's up",), ("",)], [("red it's",), ("   ",)]]


@pytest.mark.parametrize("compact_every", [0, 2])
def test_word_counts_survive_restart(spark, tmp_path, compact_every):
    table = str(tmp_path / "counts")
    _run(spark, str(tmp_path), LINE_BATCHES, LINE_SCHEMA,
         lambda s, c: text_streams.start_word_counts(s, c, table, compact_every=compact_every), restart_after=2)
    got = {r["word"]: r["n"] for r in text_streams.read_word_counts(spark, table).collect()}
    all_rows = [r for b in LINE_BATCHES for r in b]
    exp = {r["word"]: r["n"] for r in word_counts(spark.createDataFrame(all_rows, LINE_SCHEMA)).collect()}
    assert got == exp == {"red": 4, "its": 2, "up": 1}


def test_char_totals_and_top_words(spark, tmp_path):
    totals, report = str(tmp_path / "totals"), str(tmp_path / "report")
    _run(spark, str(tmp_path / "a"), LINE_BATCHES, LINE_SCHEMA,
         lambda s, c: text_streams.start_char_totals(s, c, totals))
    row = text_streams.read_char_totals(spark, totals).first()
    assert (row["n_lines"], row["n_chars"]) == (6, 13 + 7 + 8 + 3)
    _run(spark, str(tmp_path / "b"), LINE_BATCHES, LINE_SCHEMA,
         lambda s, c: text_streams.start_top_words(s, c, report, k=2))
    got = [tuple(r) for r in text_streams.read_top_words(spark, report).orderBy("rank").collect()]
    assert got == [(1, "red", 4, "red: 4"), (2, "its", 2, "its: 2")]


def test_top_words_follow_changes_only(spark, tmp_path):
    """Words that leave the report and come back, ties, and micro-batches without words."""
    batches = [[("a a a b b c",)], [("d",), (None,)], [("d d c c",)], [("",)], [("b b b e e e e e",)]]
    report = str(tmp_path / "report")
    seen = []
    for i, rows in enumerate(batches):
        seen += rows
        spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(str(tmp_path / "inbox"))
        stream = spark.readStream.schema(LINE_SCHEMA).parquet(str(tmp_path / "inbox"))
        text_streams.start_top_words(stream, str(tmp_path / "ckpt"), report, k=2).awaitTermination()
        counts = word_counts(spark.createDataFrame(seen, LINE_SCHEMA)).collect()
        expected = [(r["word"], r["n"]) for r in sorted(counts, key=lambda r: (-r["n"], r["word"]))[:2]]
        found = text_streams.read_top_words(spark, report).orderBy("rank").select("word", "n").collect()
        assert [tuple(r) for r in found] == expected


def test_fits_keep_moments_not_points(spark, tmp_path):
    schema = "dataset string, x double, y double"
    batches = [[("a", 1.0, 2.0), ("b", 1.0, None)], [("a", 2.0, 4.0), ("b", 1.0, 1.0)], [("a", 1e9, None), ("a", 3.0, 6.0)]]
    table = str(tmp_path / "fits")
    _run(spark, str(tmp_path), batches, schema, lambda s, c: regression_stream.start_fits(s, c, table), restart_after=2)
    got = {r["dataset"]: r for r in regression_stream.read_fits(spark, table).collect()}
    assert got["a"]["n"] == 3 and got["a"]["slope"] == pytest.approx(2.0) and got["a"]["intercept"] == pytest.approx(0.0)
    assert got["b"]["n"] == 1 and got["b"]["slope"] is None


ARRIVAL_SCHEMA = "arrival_id bigint, poem string, seq bigint, word string"


def _brute_pack(rows):
    seen, poems = {}, {}
    for r in rows:
        seen[r[0]] = r
    for aid, poem, seq, word in sorted(seen.values(), key=lambda r: (r[1], r[2], r[0])):
        if word is not None:
            poems.setdefault(poem, []).extend(word.split())
    out = {}
    for poem, toks in poems.items():
        for i in range(0, len(toks), 5):
            out[(poem, i // 5 + 1)] = " ".join(toks[i:i + 5])
    return out


def test_packing_with_late_words_and_redeliveries(spark, tmp_path):
    # made-up feed: late words (lower seq after higher), redeliveries, blank and padded words
    batches = [
        [(1, "p", 1, "a"), (2, "p", 2, "b c"), (3, "q", 1, "x"), (4, "p", 4, "e")],
        [(2, "p", 2, "b c"), (5, "p", 3, "late"), (6, "p", 5, "  f  "), (7, "p", 6, None)],
        [(8, "p", 7, "g h i j"), (9, "q", 2, " "), (5, "p", 3, "late"), (10, "q", 3, "y")],
    ]
    table = str(tmp_path / "words")
    _run(spark, str(tmp_path), batches, ARRIVAL_SCHEMA,
         lambda s, c: packing_stream.start_packing(s, c, table, block_width=2), restart_after=2)
    got = {(r["poem"], r["line_no"]): r["line"] for r in packing_stream.read_packed(spark, table).collect()}
    assert got == _brute_pack([r for b in batches for r in b])
    assert got[("p", 1)] == "a b c late e"


def test_packing_after_base_tokens(spark, tmp_path):
    base = spark.createDataFrame([("p", 1, "s1"), ("p", 2, "s2"), ("untouched", 1, "s3")], "poem string, pos bigint, word string")
    batches = [[(3, "p", 3, "n3")], [(1, "p", 1, "n1"), (2, "q", 2, "m")]]
    table = str(tmp_path / "words")
    _run(spark, str(tmp_path), batches, ARRIVAL_SCHEMA, lambda s, c: packing_stream.start_packing(s, c, table))
    got = {(r["poem"], r["line_no"]): r["line"] for r in packing_stream.read_packed(spark, table, base).collect()}
    assert got == {("p", 1): "s1 s2 n1 n3", ("q", 1): "m"}


def test_answers_stream_exactly_once(spark, tmp_path):
    words = spark.createDataFrame([(10, 1, "a"), (10, 2, "b"), (10, 3, "c")], "page_id bigint, pos bigint, word string")
    schema = "request_id bigint, page_id bigint, n bigint"
    batches = [[(1, 10, 2), (2, 10, 0)], [(3, 11, 1), (4, None, 1), (5, 99, 1), (6, 10, None)]]
    out = str(tmp_path / "answers")
    _run(spark, str(tmp_path), batches, schema, lambda s, c: chain_stream.start_answers(s, words, c, out))
    got = {r["request_id"]: r["word"] for r in chain_stream.read_answers(spark, out).collect()}
    assert got == {1: "b", 2: "c", 3: "słowo", 4: "słowo", 5: "słowo", 6: "słowo"}


@pytest.mark.parametrize("seed,compact_every", [(3, 2), (11, 8), (5, 3)])
def test_packing_random_feed_matches_brute_force(spark, tmp_path, seed, compact_every):
    import random

    rnd = random.Random(seed)
    # made-up feed: three poems, one hot; words shuffled slightly out of seq order, some redelivered
    feed = []
    seqs = {"hot": 0, "a": 0, "b": 0}
    for i in range(260):
        poem = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b"])
        seqs[poem] += rnd.randint(1, 3)
        word = rnd.choice(["x", "y z", "  w ", "", None, "q"])
        feed.append((1000 + i, poem, seqs[poem], word))
    for _ in range(25):
        i = rnd.randrange(len(feed) - 3)
        feed[i], feed[i + rnd.randint(1, 3)] = feed[i + rnd.randint(1, 3)], feed[i]
    for _ in range(10):
        feed.insert(rnd.randrange(len(feed)), rnd.choice(feed))
    cuts = sorted(rnd.sample(range(1, len(feed)), 6))
    batches = [feed[a:b] for a, b in zip([0] + cuts, cuts + [len(feed)])]
    table = str(tmp_path / "words")
    _run(spark, str(tmp_path), batches, ARRIVAL_SCHEMA,
         lambda s, c: packing_stream.start_packing(s, c, table, block_width=7, compact_every=compact_every), restart_after=3)
    got = {(r["poem"], r["line_no"]): r["line"] for r in packing_stream.read_packed(spark, table).collect()}
    assert got == _brute_pack(feed)


def test_request_outcomes_are_counted_by_hour(spark, tmp_path):
    from datetime import datetime

    def article(text):
        return f'<div id="mw-content-text">{text}</div>'

    pages = spark.createDataFrame([(1, article("one two")), (2, None), (3, "<p>x</p>"), (4, article(" "))],
                                  "page_id bigint, html string")
    states = chain_stream.store_page_states(pages, str(tmp_path / "states"))
    early, late = datetime(2026, 3, 1, 10, 59, 59), datetime(2026, 3, 1, 11)
    batches = [[(early, 1, 1), (early, 1, 3), (late, 1, 0), (late, None, 1), (late, 9, None)],
               [(early, 1, 2), (late, 2, 1), (late, 3, None)], [(early, 4, 1), (early, 1, None)]]
    table = str(tmp_path / "outcomes")
    _run(spark, str(tmp_path), batches, "requested_at timestamp, page_id bigint, n bigint",
         lambda s, c: chain_stream.start_outcome_counts(s, states, c, table), restart_after=2)
    found = {(r["hour"].hour, r["outcome"]): r["n_requests"] for r in chain_stream.read_outcome_counts(spark, table).collect()}
    assert found == {(10, "nth word"): 2, (10, "last word"): 1, (10, "no words"): 1, (10, "no number"): 1, (11, "last word"): 1,
                     (11, "no page"): 2, (11, "not fetched"): 1, (11, "no article"): 1}
