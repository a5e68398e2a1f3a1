"""Article histories and poem credits against plain Python."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from loomstat.operators.pages import container_text
from loomstat.plans.article_jobs import poem_credits, update_article_versions
from loomstat.plans.chain_jobs import request_nth_word

SCHEMA = "page_id bigint, url string, fetched_at timestamp, html string"


def _versions(rows):
    by_url = defaultdict(list)
    for page_id, url, at, html in sorted(rows, key=lambda r: (r[2], r[0])):
        text = container_text(html)
        if not text:
            continue
        versions = by_url[url]
        if versions and versions[-1][0] == text:
            versions[-1][1] += 1
        else:
            versions.append([text, 1, at])
    return sorted((url, i + 1, text, n, at, versions[i + 1][2] if i + 1 < len(versions) else None)
                  for url, versions in by_url.items() for i, (text, n, at) in enumerate(versions))


def _found(history):
    return sorted((tuple(r) for r in history.collect()), key=lambda r: r[:2])


def test_history_follows_updates_in_any_order(spark, tmp_path):
    rnd = random.Random(5)
    rows = []  # made-up fetches: one url holds most, texts come back, some pages hold none, times tie
    for i in range(120):
        text = rnd.choice(["a", "a", "b", "", None])
        html = None if text is None else f'<div id="mw-content-text">{text}</div>'
        rows.append((1000 - i, rnd.choice(["hot", "hot", "hot", "x", "y"]), datetime(2026, 3, 1) + timedelta(hours=rnd.randrange(90)), html))
    ordered = sorted(rows, key=lambda r: r[2])
    for name, parts in (("in order", [ordered[:70], ordered[70:]]), ("late fetches", [rows[:50], rows[50:]])):
        store, seen = str(tmp_path / name), []
        for part in parts:
            seen += part
            assert _found(update_article_versions(spark.createDataFrame(part, SCHEMA), store)) == _versions(seen)
        assert _found(update_article_versions(spark.createDataFrame(parts[-1], SCHEMA), store)) == _versions(rows)


def test_history_of_no_fetches(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert update_article_versions(none, str(tmp_path / "store")).count() == 0
    assert update_article_versions(none, str(tmp_path / "store")).count() == 0


def test_credits_name_the_lines_of_each_article(spark, sf_small):
    table = {name: spark.read.parquet(f"{sf_small}/{name}.parquet").collect() for name in ("web_pages", "word_requests", "poem_lines")}
    lengths = defaultdict(int)
    for poem, _, line in {(r["poem"], r["line_no"], r["line"]) for r in table["poem_lines"]}:
        lengths[poem] += len((line or "").split())
    urls = {r["page_id"]: r["url"] for r in table["web_pages"] if container_text(r["html"])}
    expected = defaultdict(list)
    for r in sorted(table["word_requests"], key=lambda r: r["request_id"]):
        if r["n"] is not None and r["page_id"] in urls:
            expected[r["poem"], urls[r["page_id"]]].append(lengths[r["poem"]] // 5 + 1)
        lengths[r["poem"]] += 1
    found = {(r["poem"], r["url"]): (r["n_words"], r["line_nos"]) for r in poem_credits(spark, sf_small).collect()}
    assert found == {key: (len(lines), sorted(set(lines))) for key, lines in expected.items()}
    assert sum(n for n, _ in found.values()) >= request_nth_word(spark, sf_small).where("word != 'słowo'").count() > 0
