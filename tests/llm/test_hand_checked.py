"""Operators against brute-force versions and hand-checked cases on small tables.  All texts and credentials are made up."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomstat.llm import chat_format, decontamination, near_duplicates, packing, personal_data, quality_rules, secret_scan
from loomstat.llm import substring_dedup, toxicity, word_tokens

WORDS = "the of and river stone light café under a walk über grün 7 moon".split()
ODD = [(9001, None), (9002, ""), (9003, " \n\t "), (9004, "one"), (9005, "x" * 30000), (9006, "a b " * 4000)]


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
    return spark.createDataFrame(texts, "doc_id long, text string").withColumn("n", F.lit(1)).repartition(4)


def check_groups(docs, texts):
    sets = {}
    for i, text in texts:
        words = [w for w in re.split(r"[ \t-\r]+", lower(text)) if w]
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_duplicates.group_near_duplicates(docs, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root(i)) for i in sets}


def test_groups_match_all_pairs(docs, texts):
    check_groups(docs, texts)


def test_links_among_many_texts_near_the_threshold(spark, monkeypatch):
    """Edits of one text, many of them just too far from the others; small blocks split each bucket."""
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 20_000)
    rng = random.Random(8)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for i in range(250):
        words = list(base)
        for _ in range(rng.randint(1, 8)):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        texts.append((i, " ".join(words)))
    check_groups(spark.createDataFrame(texts, "doc_id long, text string"), texts)


def test_repeats_match_every_string(docs, texts):
    first, expected = {}, {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = b"\1" * 50
        expected[i] = bytes(b for b, g in zip(data, gone) if not g), sum(gone), len(re.findall(b"\1+", gone))
    found = substring_dedup.find_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == expected


def test_contamination_matches_every_window(spark, docs, texts):
    items = [(1, texts[0][1]), (2, "river stone"), (3, None), (4, ""), (5, " ".join(texts[9][1].split()[:12])), (6, "One")]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = {}
    for i, text in items:
        split = words(text)
        size = min(10, len(split))
        for k in range(len(split) - size + 1 if size else 0):
            windows.setdefault(tuple(split[k:k + size]), set()).add(i)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in decontamination.find_contamination(docs, benchmark).collect():
        split, hit, found = words(dict(texts)[r.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(split) - size + 1):
                if tuple(split[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(split[k:k + size])]
        assert (r.n_words, r.n_hit, set(r["items"])) == (len(split), len(hit), found)


def test_contamination_of_repeated_words_and_equal_ids(spark):
    rows = [(1, "ha " * 20000), (None, "ha " * 12), (None, "nothing of it"), (2, "ho " * 12), (2, "clean words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit("x").alias("words"))
    benchmark = spark.createDataFrame([("a", "ha " * 1000), ("b", "Ha! " * 30), ("c", "ho " * 10)], "item_id string, text string")
    found = decontamination.find_contamination(docs, benchmark, keep=("words",)).collect()
    assert sorted((r.doc_id or 0, r.words, r.n_words, r.n_hit, *sorted(r["items"])) for r in found) == [
        (0, "x", 3, 0), (0, "x", 12, 12, "a", "b"), (1, "x", 20000, 20000, "a", "b"), (2, "x", 3, 0), (2, "x", 12, 12, "c")]
    assert {r.n_hit for r in decontamination.find_contamination(docs, benchmark.limit(0)).collect()} == {0}


def test_whole_texts_travel_to_their_windows(spark):
    texts = spark.createDataFrame([(1, "A b, c d"), (2, "e f")], "row long, text string")
    near = spark.createDataFrame([(1, [(1, 2), (3, 2)])], "row long, near array<struct<`from`:int,n:int>>")
    windows = decontamination._near_windows(texts, near)
    assert [tuple(r) for r in windows.collect()] == [(1, 1, 3, "b c")]
    plan = windows._jdf.queryExecution().sparkPlan().toString()
    # steps above the join come first: a text is split there, not before it is sent
    assert "split(" in plan[:plan.index("SortMergeJoin")] and "split(" not in plan[plan.index("SortMergeJoin"):]


def test_quality_measures(spark, docs, texts):
    texts = [*texts, (1, "a # b\n\n<c> *\na # b\n \t\n\x0b\na # b\nA # b|")]  # the last of two rows with an id counts
    docs = docs.where("doc_id != 1").drop("n").union(spark.createDataFrame(texts[-1:], "doc_id long, text string"))
    for r in quality_rules.measure_quality(docs).collect():
        text = dict(texts)[r.doc_id] or ""
        words = re.findall(r"[^ \t-\r]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often, covered = Counter(windows), set()
        for k, window in enumerate(windows):
            covered |= set(range(k, k + 5)) if often[window] > 1 else set()
        lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_packing_keeps_every_id_once(docs, texts):
    pieces = packing.pack_documents(docs, contexts=(64, 128, 256)).collect()
    assert {p.doc_id for p in pieces} == {i for i, _ in texts}
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == ends[p.doc_id] and len(p.ids) == 4 * p.length
        ends[p.doc_id] += p.length
    assert all(ends[p.doc_id] == p.doc_tokens for p in pieces)
    offsets = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == offsets[p.sequence_id]
        offsets[p.sequence_id] += p.length
    assert all(size & (size - 1) == 0 and size <= 256 for size in offsets.values())
    assert {64, 128, 256} <= set(offsets.values())
    assert all(offsets[p.sequence_id] == p.sequence_length for p in pieces)


def test_packing_steps_hold_one_size_and_equal_ids():
    packer, rng = packing.TierPacker((64, 256), steps=2, step_size=4), random.Random(2)
    pieces = [p for i in range(400) for p in packer.add(i, bytes(4 * rng.choice((3, 20, 50, 60, 60, 60, 60, 250, 700))))]
    steps = {}
    for *_, sequence, offset, size, step in pieces:  # the steps dealt before the end are full
        steps.setdefault(step, {})[sequence] = size
    assert {tuple(set(found.values())) for found in steps.values()} == {(64,), (256,)}
    assert all(sum(found.values()) == 4 * 256 for found in steps.values())


def test_ids_equal_the_tokenizer_on_random_characters():
    """The texts are random characters made up for this test."""
    from tokenizers import Tokenizer

    path = word_tokens.tokenizer_path(None)
    plain, tokens, rng = Tokenizer.from_file(path), word_tokens.WordTokens(path), random.Random(5)
    plain.encode_special_tokens = True
    odd = "ab,. \n\t\x1c\x1d\x1e\x1f\x85\u00a0\u2028\u03a3\u03c3\u0130I\u0307_-'\u00e9e\u0301\u4e2d\u0915\u093f7\U0001f600\ufeff"
    for _ in range(4000):
        text = "".join(rng.choice(odd) if rng.random() < 0.9 else chr(rng.randrange(1, 0xD800))
                       for _ in range(rng.randint(1, 14)))
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == ids, ascii(text)


def test_base_spans_and_spelled_out_data():
    text = "write to ana at home dot com, ana@home.example.com, 4111 1111 1111 1111, 10.0.0.256, 10.0.0.1 +1 (212) 555-0100"
    kinds = [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.base_spans(text)]
    assert kinds == [("email", "ana@home.example.com"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1"),
                     ("phone", "+1 (212) 555-0100")]
    loose = personal_data.proposed_spans(text, personal_data.base_spans(text))
    assert [(text[s:e]) for s, _, e in loose] == ["ana at home dot com"]


def test_personal_data_of_odd_texts(spark, docs):
    assert all(not r.spans for r in personal_data.find_personal_data(docs).collect())
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_events_fold_to_final_messages(spark):
    log = [(1, 1, 1, "delta", "user", "Hi <|im_end|>"), (1, 2, 2, "delta", "assistant", "wro"), (1, 2, 3, "regenerate", None, None),
           (1, 2, 4, "delta", None, "go"), (1, 2, 5, "delta", None, "od"), (1, 3, 6, "delta", "user", "x"),
           (1, 3, 7, "edit", None, "y"), (1, 4, 8, "delta", "user", "z"), (1, 4, 9, "delete", None, None)]
    events = spark.createDataFrame(log, "conv_id long, message_id long, seq long, kind string, role string, text string")
    row = chat_format.format_conversations(events).first()
    assert list(chat_format.parse_turns(row.formatted)) == [("user", "Hi <|im_end|>"), ("assistant", "good"), ("user", "y")]
    assert [row.formatted[s.start:s.end] for s in row.loss_spans] == ["good"]
    digest = chat_format.conversation_digests(chat_format.format_conversations(events)).first()
    assert digest.loss_sha256 == hashlib.sha256(b"good").hexdigest()


def test_secrets_are_masked_and_lookalikes_stay(spark):
    key, commit = hashlib.sha1(b"made up").hexdigest(), hashlib.sha1(b"other").hexdigest()
    rows = [(1, f'set token = "{key}" now'), (2, f"fixed in commit {commit} today"), (3, None), (4, "")]
    forest = secret_scan.train_forest(secret_scan.example_findings(spark, 2000))
    clean = secret_scan.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string"), forest).collect()
    assert {r.doc_id: r.text for r in clean} == {1: 'set token = "[secret]" now', 2: rows[1][1], 3: None, 4: ""}


def masked(spark, texts):
    forest = secret_scan.train_forest(secret_scan.example_findings(spark))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in secret_scan.redact_secrets(docs, forest).orderBy("doc_id").collect()]


def test_every_key_of_a_word_is_judged(spark):
    """The keys are hashes made up for this test."""
    key, commit = hashlib.sha1(b"made up").hexdigest(), hashlib.sha1(b"other").hexdigest()
    forms = ['CLIENT_SECRET="{}"', "CLIENT_SECRET={}", f'{{{{"commit":"{commit}","token":"{{}}"}}}}',
             "see https://api.example.com/v1/items?key={} now", '{{"name":"international","port":8080,"api_key":"{}","on":true}}',
             "international,responsibility,token={},end"]
    assert masked(spark, [form.format(key) for form in forms]) == [form.format("[secret]") for form in forms]


def test_keys_without_digits_and_short_passwords(spark):
    """The keys and passwords are made up for this test."""
    forms = [('token = "{}"', "qWzRkTbNvHxLpGdM"), ("password = {}", "xK9fQ2vb"), ('DB_PASSWORD="{}"', "river4821!")]
    plain = ["the password of the international responsibility was lost", "a token for the morning",
             "Verantwortung and straightforward characteristics under src/main/resources"]
    assert masked(spark, [form.format(value) for form, value in forms] + plain) == [
        form.format("[secret]") for form, _ in forms] + plain


def test_ngram_totals_reach_the_driver_once(spark):
    """However many tasks count, each slice of the totals comes in one row, small enough to travel with a task's status."""
    rows = [(f"a stone {i} in the river", i % 2) for i in range(40)]
    found = toxicity.ngram_totals(spark.createDataFrame(rows, "text string, label int")).collect()
    assert sorted(r.slice for r in found) == list(range(len(found))) and max(len(r.totals) for r in found) < 1 << 20
    totals = np.concatenate([np.frombuffer(r.totals) for r in sorted(found, key=lambda r: r.slice)])
    expected = np.zeros((2, 1 << toxicity.BUCKET_BITS))
    for text, label in rows:
        buckets, counts = np.unique(np.concatenate(list(toxicity.ngram_buckets(text))), return_counts=True)
        expected[label, buckets] += toxicity.rates(counts, len(text))
    assert np.allclose(totals[:expected.size], expected.ravel()) and totals[-2:].tolist() == [20, 20]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)

    def text(toxic):
        words = [rng.choice(WORDS) for _ in range(60)]
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(["grumbling", "grumbler", "grumbled"])
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(labelled.where("doc_id < 300"))
    scores = toxicity.score_toxicity(labelled.where("doc_id >= 300"), model, keep=("toxic",)).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scores) >= 98
    assert model.score(None) == model.score("") < 0.5
