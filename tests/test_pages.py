import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from loomstat.functions.text import FALLBACK_WORD, nth_word
from loomstat.operators.pages import container_text
from loomstat.plans import chain_jobs as C
from tests.helpers import assert_same_rows

CASES = [
    ('<div id="c">a<div>b</div>c</div>d', "a b c"),
    ('<div id="c">un<b>done</div>', "un done"),
    ('<div id="c">x&amp;y<!-- z --><script>"</div>"</script> w</div>', "x&y w"),
    ('<div id="c">a</div><div id="c">b</div>', "a"),
    ("<p>a</p>", None),
    ("<DIV ID='c'>AT&T &amp x<style>p{}</style></div>", "AT&T & x"),
    ('<div id="C">no</div>', None),
    ('<div id="c"><p>open<li>item', "open item"),
    ('<div id="c">   </div>', ""),
    (None, None),
    # made-up page fragments in the shapes stored pages take
    ("<div ID='c'><div><table><tr><td>t1<td>t2</table></div>after", "t1 t2 after"),
    ('<div id="x" id="c">shadowed</div><div id="c">real</div>', "real"),
    ('<div id="c">a &lt;b&gt; &amp c &copy d &notanentity; AT&T</div>', "a <b> & c © d ¬anentity; AT&T"),
    ('<div id="c">x<script>var s = "<div>";</script>y</div>z', "x y"),
    ('<div id="c">\u00a0\tspaced\n  words\u3000</div>', "spaced\n  words"),
    ('<!-- <div id="c">hidden</div> --><div id="c">shown</div>', "shown"),
]


@pytest.mark.parametrize("html,text", CASES)
def test_container_text(html, text):
    assert container_text(html, "div", "c") == text


def _pages(sf_dir):
    return duckdb.connect().execute(f"SELECT page_id, html FROM '{sf_dir}/web_pages.parquet'").fetchall()


def test_page_text_parses_every_page_like_the_parser(spark, sf_mid):
    expected = {pid: container_text(html) for pid, html in _pages(sf_mid)}
    got = {r["page_id"]: r["text"] for r in C.page_text(spark, sf_mid).collect()}
    assert got == expected


def test_page_words_law(spark, sf_mid):
    texts = {r["page_id"]: r["text"] for r in C.page_text(spark, sf_mid).collect()}
    words = {}
    for r in C.page_words(spark, sf_mid).collect():
        words.setdefault(r["page_id"], []).append((r["pos"], r["word"]))
    for pid, text in texts.items():
        got = [w for _, w in sorted(words.get(pid, []))]
        assert got == (text.split() if text else [])


NTH = [(["a", "b", "c"], 1, "a"), (["a", "b", "c"], 3, "c"), (["a", "b", "c"], 0, "c"), (["a", "b", "c"], -2, "c"),
       (["a", "b", "c"], 4, "c"), (["a", "b", "c"], None, FALLBACK_WORD), ([], 1, FALLBACK_WORD),
       (None, 2, FALLBACK_WORD), (["a"], 10**12, "a")]


def test_nth_word_rules(spark):
    df = spark.createDataFrame([(i, w, n) for i, (w, n, _) in enumerate(NTH)], "i int, w array<string>, n bigint")
    got = [r[0] for r in df.orderBy("i").select(nth_word("w", "n")).collect()]
    assert got == [e for _, _, e in NTH]


def _brute_force_answers(sf_dir):
    con = duckdb.connect()
    pages = {pid: container_text(h) for pid, h in _pages(sf_dir)}
    out = {}
    for rid, pid, n in con.execute(f"SELECT request_id, page_id, n FROM '{sf_dir}/word_requests.parquet'").fetchall():
        text = pages.get(pid)
        words = text.split() if text else []
        if pid is None or not words or n is None:
            out[rid] = FALLBACK_WORD
        elif 1 <= n <= len(words):
            out[rid] = words[n - 1]
        else:
            out[rid] = words[-1]
    return out


def test_request_nth_word_against_brute_force(spark, sf_mid):
    got = {r["request_id"]: r["word"] for r in C.request_nth_word(spark, sf_mid).collect()}
    assert got == _brute_force_answers(sf_mid)
    acks = {r["request_id"]: r["ack"] for r in C.word_chain_acknowledgements(spark, sf_mid).collect()}
    assert all(acks[k] == "Dodano słowo: " + w for k, w in got.items())


def test_page_sample_bounds(spark, sf_mid):
    rows = C.page_sample(spark, sf_mid).collect()
    page_ids = [p for p, _ in _pages(sf_mid)]
    r, p = len(rows), len(page_ids)
    assert set(x["page_id"] for x in rows) <= set(page_ids)
    counts = Counter(x["page_id"] for x in rows)
    tol = max(6, 6 * math.sqrt(r / p))
    assert all(abs(counts[pid] - r / p) <= tol for pid in page_ids)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, C.page_sample(spark, sf_mid).collect()))


def test_word_chain_job_law(spark, sf_mid, out_dir):
    lines = C.word_chain_job(spark, sf_mid, out_dir).collect()
    answers = _brute_force_answers(sf_mid)
    con = duckdb.connect()
    requests = con.execute(f"SELECT request_id, poem FROM '{sf_mid}/word_requests.parquet' ORDER BY request_id").fetchall()
    stored = con.execute(f"SELECT DISTINCT poem, line_no, line FROM '{sf_mid}/poem_lines.parquet'").fetchall()
    expected = {}
    for poem in {p for _, p in requests}:
        toks = [w for _, _, line in sorted(s for s in stored if s[0] == poem) for w in line.split()]
        toks += [t for rid, p in requests if p == poem for t in answers[rid].split()]
        expected[poem] = toks
    got = {}
    for r in sorted(lines, key=lambda r: (r["poem"], r["line_no"])):
        got.setdefault(r["poem"], []).extend(r["line"].split())
        assert 1 <= r["n_words"] <= 5
    assert got == expected


def test_word_chain_rounds_end_at_the_job(spark, sf_mid):
    rounds = C.word_chain_rounds(spark, sf_mid).collect()
    final = {}
    for r in sorted(rounds, key=lambda r: r["chain_group"]):
        final[r["poem"]] = r
    job = {}
    for r in C.word_chain_job(spark, sf_mid).collect():
        job.setdefault(r["poem"], []).append(r)
    for poem, r in final.items():
        lines = sorted(job[poem], key=lambda x: x["line_no"])
        assert r["n_lines"] == len(lines)
        assert r["n_words"] == sum(x["n_words"] for x in lines)
        assert r["last_line"] == lines[-1]["line"]


def test_page_files_round_trip(spark, sf_mid, out_dir):
    assert_same_rows(C.page_files_round_trip(spark, sf_mid, out_dir), sf_mid, C.PAGE_FILES_ROUND_TRIP_SQL)
    assert_same_rows(C.page_files_round_trip(spark, sf_mid, out_dir), sf_mid, C.PAGE_FILES_ROUND_TRIP_SQL)


def test_page_word_frequencies_law(spark, sf_mid):
    from loomstat.functions.text import normalized_tokens

    texts = C.page_text(spark, sf_mid)
    total = texts.select(F.explode(normalized_tokens("text"))).count()
    assert C.page_word_frequencies(spark, sf_mid).agg(F.sum("n")).first()[0] == total


def test_sampled_word_poem_packs_every_drawn_word(spark, sf_mid):
    from loomstat.operators.generate import integers

    lines = sorted(C.sampled_word_poem(spark, sf_mid).collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    assert all(r["n_words"] == 5 for r in lines[:-1]) and 1 <= lines[-1]["n_words"] <= 5
    # brute force: same draws, words looked up in Python, tokens in request order
    sample = {r["request_id"]: r["page_id"] for r in C.page_sample(spark, sf_mid).collect()}
    requests = spark.read.parquet(f"{sf_mid}/word_requests.parquet")
    ns = {r["request_id"]: r["n"] for r in integers(requests, 0, 200, id_col="request_id").collect()}
    pages = {pid: container_text(h) for pid, h in _pages(sf_mid)}
    expected = []
    for rid in sorted(sample):
        words = (pages[sample[rid]] or "").split()
        n = ns[rid]
        word = FALLBACK_WORD if not words else words[n - 1] if 1 <= n <= len(words) else words[-1]
        expected.extend(word.split())
    assert " ".join(r["line"] for r in lines).split() == expected


def test_answer_requests_follows_the_nth_word_rules(spark):
    from loomstat.operators.pages import answer_requests

    index_rows, req_rows = [], []
    for i, (words, n, _) in enumerate(NTH):
        for p, w in enumerate(words or []):
            index_rows.append((i, p + 1, w))
        req_rows.append((i, None if words is None else i, n))
    index = spark.createDataFrame(index_rows, "page_id bigint, pos bigint, word string")
    req = spark.createDataFrame(req_rows, "request_id bigint, page_id bigint, n bigint")
    got = {r["request_id"]: r["word"] for r in answer_requests(req, index).collect()}
    assert [got[i] for i in range(len(NTH))] == [e for _, _, e in NTH]


def test_page_word_frequencies_against_python(spark, sf_mid):
    import re
    from collections import Counter

    expected = Counter()
    for _, html in _pages(sf_mid):
        text = container_text(html)
        if text:
            expected.update(re.sub(r"[^\w\s]", "", text.lower()).split())
    got = {r["word"]: r["n"] for r in C.page_word_frequencies(spark, sf_mid).collect()}
    assert got == dict(expected)


def test_text_nodes_are_kept_whole():
    def inside(html):
        return container_text(f'<div id="mw-content-text">{html}</div>')

    assert inside("x<3 y") == "x<3 y"
    assert inside("a<!--c-->b") == "a b"
    assert inside("a<br/>b") == "a b"
    assert container_text('<div id="mw-content-text"/>later') == ""
