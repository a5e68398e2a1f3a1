"""Importance resampling, the Jaccard join and phrase mining against brute force.  All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomstat.llm import importance_sampling, jaccard_join, phrases
from loomstat.llm.signature_tree import SignatureTree

WORDS = "the of and river stone light café under a walk über grün 7 moon".split()
ODD = [(9001, None), (9002, ""), (9003, " \n\t "), (9004, "one"), (9005, "x" * 30000), (9006, "a b " * 4000), (9007, "one")]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    rows = []
    for i in range(120):
        words = [rng.choice(WORDS) for _ in range(rng.randint(1, 120))]
        rows.append((i, " ".join(words)))
        if i % 3 == 0:  # a near copy and an exact one
            words[rng.randrange(len(words))] = "changed"
            rows += [(1000 + i, " ".join(words)), (2000 + i, rows[-1][1].upper())]
    return rows + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns whose names the operators use themselves."""
    extra = {name: F.lit("x") for name in ("id", "score", "rank", "n", "component", "phrase", "bucket")}
    return spark.createDataFrame(texts, "doc_id long, text string").withColumns(extra).repartition(4)


@pytest.mark.parametrize("max_words", [1, 2])
def test_sample_equals_scores_of_every_document(spark, docs, texts, max_words, monkeypatch):
    monkeypatch.setattr(importance_sampling, "BLOCK_ROWS", 7)
    target = ["stone light moon", None, "the moon, the light"]
    buckets = 50

    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % buckets for run in runs]

    source = {i: found(text) for i, text in texts}
    s, t = Counter(b for _, f in source.values() for b in f), Counter(b for text in target for b in found(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (t_all := sum(s.values()) + buckets) / ((s[b] + 1) * (sum(t.values()) + buckets))))
            for b in range(buckets)]
    rows = {}
    for i, (_, runs) in source.items():
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
    able = sorted((-rows[i][2], i) for i, (n, _) in source.items() if n >= 20)
    ranks = {i: rank for rank, (_, i) in enumerate(able[:len(able) * 30 // 100], 1)}
    sample = importance_sampling.importance_sample(
        docs, spark.createDataFrame([(x,) for x in target], "text string"), buckets=buckets, percent=30, max_words=max_words)
    assert {r.doc_id: tuple(r)[1:] for r in sample.collect()} == {i: (*row, ranks.get(i)) for i, row in rows.items()}


def test_radix_ranks_sort_extreme_and_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(importance_sampling, "BLOCK_ROWS", 5)
    keys = [-(1 << 63), (1 << 63) - 1, 0, 0, -1, 1, 1 << 40, 5000, 4095, 4096] * 2
    rows = [(key, i % 3) for i, key in enumerate(keys)]
    ranked = importance_sampling.radix_ranks(spark.createDataFrame(rows, "a long, b long").repartition(3), ["a", "b"])
    assert [tuple(r)[:2] for r in sorted(ranked.collect(), key=lambda r: r["rank"])] == sorted(rows)
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, len(rows) + 1))


def groups(sets):
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in sets}


def check_join(docs, texts):
    sets = {}
    for i, text in texts:
        words = [w for w in re.split(r"[ \t-\r]+", lower(text)) if w]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join_similar(docs).collect()}
    assert found == {i: (len(sets[i]), root) for i, root in groups(sets).items()}


def test_join_equals_all_pairs(docs, texts):
    check_join(docs, texts)


def test_join_of_many_texts_near_the_threshold(spark, monkeypatch):
    """Edits of one text, many just too far from the others; small blocks cut the cluster by size and then in parts."""
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", 15_000)
    rng = random.Random(8)
    texts = []
    for i in range(250):
        words = [f"w{k}" for k in range(rng.choice([100, 120]))]
        for _ in range(rng.randint(1, 8)):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        texts.append((i, " ".join(words)))
    check_join(spark.createDataFrame(texts, "doc_id long, text string"), texts)


def test_texts_with_a_common_passage_do_not_form_a_cluster(spark, monkeypatch):
    """The passage is two fifths of each text, too little for any two to be similar, so their sets need not meet."""
    compared, links = [], jaccard_join._links

    def spied(clusters, *args):
        compared.extend(r.id for r in clusters.collect())
        return links(clusters, *args)

    monkeypatch.setattr(jaccard_join, "_links", spied)
    passage = [f"common{k}" for k in range(200)]
    texts = [(i, " ".join(passage + [f"own{i}x{k}" for k in range(300)])) for i in range(40)]
    texts += [(100, texts[7][1] + " end"), (101, None)]
    check_join(spark.createDataFrame(texts, "doc_id long, text string"), texts)
    assert sorted(compared) == [7, 100]


def test_tree_links_equal_all_pairs():
    rng = np.random.default_rng(5)
    bases = [rng.integers(1, 1 << 63, n, np.uint64) for n in (3, 40, 300)]
    sets = []
    for _ in range(200):
        base = bases[rng.integers(3)]
        own = base[rng.random(len(base)) < rng.choice([0.85, 0.95, 1.0])]
        sets.append(np.unique(np.concatenate([own, rng.integers(1, 1 << 63, 1 + len(base) // 20, np.uint64)])))
    parent = {i: i for i in range(len(sets))}
    for a, b in SignatureTree(sets).links(80):
        low, high = sorted((parent[a], parent[b]))
        parent = {i: low if p == high else p for i, p in parent.items()}
    assert parent == groups({i: set(s.tolist()) for i, s in enumerate(sets)})


def brute_phrases(rows, least, top):
    counts, totals, result = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in held:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                   for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("coded_words", [1 << 18, 5])
def test_phrases_equal_counts_of_every_phrase(spark, coded_words):
    """With five coded words, most windows spell their words out."""
    rng = random.Random(2)
    rows = [(None, None), ("en", ""), ("en", " .,\t"), ("xx", "one"), ("de", "a b " * 3000), ("en", "É" * 5000)]
    for _ in range(300):
        lang = rng.choice(["en", "de", None])
        parts = [rng.choice(["The Of and", "river stone", "river stone light", "café", "a\x00b", "x", "moon, light", "7\rtimes"])
                 for _ in range(rng.randint(1, 30))]
        rows.append((lang, " ".join(parts)))
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("x")).withColumn("f", F.lit(1)).repartition(5)
    found = phrases.mine_phrases(docs, least=6, top=25, coded_words=coded_words)
    assert sorted(map(tuple, found.collect())) == brute_phrases(rows, 6, 25)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert importance_sampling.importance_sample(none, none).collect() == []
    assert jaccard_join.join_similar(none).collect() == []
    assert phrases.mine_phrases(none).collect() == []
