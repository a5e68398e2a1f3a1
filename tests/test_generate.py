import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loomstat.functions.random import ALNUM, LETTERS, TOKEN_SYMBOLS
from loomstat.operators import generate as G
from loomstat.plans import generate_jobs as J


def test_doubles_ignore_partitioning(spark):
    a = {r["id"]: r["value"] for r in G.doubles(spark.range(2000).repartition(1), streams=10).collect()}
    b = {r["id"]: r["value"] for r in G.doubles(spark.range(2000).repartition(7), streams=10).collect()}
    assert a == b


def test_doubles_streams_distribution(spark, sf_mid):
    rows = J.generate_doubles_job(spark, sf_mid, show=False).collect()
    n = len(rows)
    assert all(0.0 <= r["value"] < 1.0 and r["stream"] == r["id"] % 10 for r in rows)
    assert abs(sum(r["value"] for r in rows) / n - 0.5) <= 1.5 / math.sqrt(n)
    shares = Counter(int(r["value"] * 10) for r in rows)
    assert all(abs(shares[k] / n - 0.1) <= 1.5 / math.sqrt(n) for k in range(10))
    by_stream = {}
    for r in sorted(rows, key=lambda r: r["id"]):
        by_stream.setdefault(r["stream"], []).append(r["value"])
    for s, vals in by_stream.items():
        m = len(vals)
        assert abs(sum(vals) / m - 0.5) <= 1.5 / math.sqrt(m)
    for s in range(10):
        for t in range(s + 1, 10):
            pairs = list(zip(by_stream[s], by_stream[t]))
            assert sum(a == b for a, b in pairs) <= 0.01 * len(pairs)


def test_scaled_doubles_round_trip(spark, sf_small, out_dir):
    df = J.generate_scaled_doubles_job(spark, sf_small, out_dir)
    vals = sorted(r["value"] for r in df.collect())
    assert all(0.0 <= v <= 1000.0 for v in vals)
    back = sorted(float(r[0]) for r in spark.read.text(out_dir, pathGlobFilter="doubles*.txt").collect())
    assert back == vals


@pytest.mark.parametrize("job,alphabet", [("generate_letter_strings_job", LETTERS), ("generate_alnum_strings_job", ALNUM)])
def test_strings(spark, sf_mid, out_dir, job, alphabet):
    rows = getattr(J, job)(spark, sf_mid, out_dir).collect()
    n = len(rows)
    lengths = Counter(len(r["value"]) for r in rows)
    assert set(lengths) <= set(range(5, 21))
    assert all(abs(lengths[k] / n - 1 / 16) <= 1.25 / math.sqrt(n) for k in range(5, 21))
    chars = Counter(ch for r in rows for ch in r["value"])
    c = sum(chars.values())
    assert set(chars) <= set(alphabet)
    if alphabet == ALNUM:
        digits = sum(chars[d] for d in "0123456789")
        assert abs(digits / c - 10 / 62) <= 12 / math.sqrt(c) * 10 / 62
    else:
        assert all(abs(chars[ch] / c - 1 / 52) <= 36 / math.sqrt(c) / 52 for ch in alphabet)
    written = spark.read.text(out_dir).count()
    assert written == n


def test_random_strings_character_count(spark, sf_small, out_dir):
    row = J.random_strings_character_count(spark, sf_small, out_dir, show=False).first()
    gen = J.generate_letter_strings_job(spark, sf_small, out_dir + "_again").collect()
    assert row["n_lines"] == len(gen)
    assert row["n_chars"] == sum(len(r["value"]) for r in gen)


def test_tokens(spark, sf_mid):
    rows = J.generate_tokens(spark, sf_mid).collect()
    assert all(len(r["token"]) == 40 for r in rows)
    assert len({r["token"] for r in rows}) == len(rows)
    chars = Counter(ch for r in rows for ch in r["token"])
    c = 40 * len(rows)
    assert set(chars) <= set(TOKEN_SYMBOLS)
    assert all(abs(chars[ch] / c - 1 / 65) <= 40 / math.sqrt(c) / 65 for ch in TOKEN_SYMBOLS)


def test_integers_hit_both_bounds(spark):
    rows = G.integers(spark.range(20000), 0, 200).collect()
    counts = Counter(r["n"] for r in rows)
    assert set(counts) <= set(range(201)) and counts[0] > 0 and counts[200] > 0
    n = len(rows)
    assert all(abs(counts[k] - n / 201) <= 0.36 * math.sqrt(n) * 3 for k in range(201))


def test_generate_integers_job(spark, sf_small):
    rows = J.generate_integers(spark, sf_small).collect()
    assert rows and all(0 <= r["n"] <= 200 for r in rows)
    again = J.generate_integers(spark, sf_small).collect()
    assert sorted(rows) == sorted(again)


def test_linear_fit_recovers_line(spark, sf_mid):
    row = J.generate_linear_fit(spark, sf_mid).first()
    n = row["n"]
    assert abs(row["slope"] - 2) <= 0.9 / math.sqrt(n)
    assert abs(row["intercept"] - 5) <= 5 / math.sqrt(n)
    assert J.generate_linear_fit(spark, sf_mid).first() == row


def test_regression_data_files(spark, sf_mid, out_dir):
    rows = J.regression_data_files_job(spark, sf_mid, out_dir).collect()
    import os
    files = sorted(n for n in os.listdir(out_dir) if n.endswith(".txt"))
    assert files == sorted(f"file={r['dataset']}.txt" for r in rows)
    expected = dict(spark.read.parquet(f"{sf_mid}/sample_points.parquet").groupBy("dataset").count().collect())
    for r in rows:
        assert r["n"] == expected[r["dataset"]]
        assert -10 <= r["min_x"] <= r["max_x"] < 10
        if r["n"] >= 100:
            assert abs(r["slope"] - 2) <= 0.9 / math.sqrt(r["n"])
            assert abs(r["intercept"] - 5) <= 5 / math.sqrt(r["n"])


def test_people_table(spark, sf_small):
    df = J.literal_people_table(spark, sf_small, show=False)
    assert df.columns == ["id", "name"]
    assert df.count() == spark.read.parquet(f"{sf_small}/customer.parquet").count()


def test_normal_noise_moments(spark):
    from loomstat.functions.random import standard_normal

    vals = [r[0] for r in spark.range(50000).select(standard_normal(7, "t", F.col("id"))).collect()]
    m = sum(vals) / len(vals)
    v = sum((x - m) ** 2 for x in vals) / len(vals)
    assert abs(m) < 0.03 and abs(v - 1) < 0.03


def test_strings_and_integers_ignore_partitioning(spark):
    def draw(partitions):
        ids = spark.range(0, 3000, 1, partitions)
        strings = {r["id"]: r["value"] for r in G.strings(ids, ALNUM, 5, 20).collect()}
        tokens = {r["id"]: r["token"] for r in G.strings(ids, TOKEN_SYMBOLS, 40, 40, name="token").collect()}
        ints = {r["id"]: r["n"] for r in G.integers(ids, 0, 200).collect()}
        return strings, tokens, ints

    assert draw(1) == draw(7)
