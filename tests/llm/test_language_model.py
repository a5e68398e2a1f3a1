"""The language-model scorer against direct counts, and the attention model's own laws."""

import math
from collections import Counter
from functools import partial

import numpy as np
from pyspark.sql import functions as F

from loomstat.llm import attention_model, lm_scoring
from loomstat.llm.word_tokens import WordTokens, tokenizer_path


def test_word_scores_match_direct_counts(spark):
    rows = [(i, f"The river {i % 3} runs {'Over ' * (i % 4)}stone") for i in range(40)] + [(40, None), (41, ""), (42, "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = F.col("doc_id") >= 30
    tokens = {i: [*(text or "").lower().split(), ""] for i, text in rows}
    counts = Counter(t for i in range(30) for t in tokens[i])
    total = counts.total()
    for r in lm_scoring.score_texts(docs, held_out).collect():
        expected = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[r.doc_id])
        assert math.isclose(r.base_score, expected, rel_tol=1e-9) and r.train_tokens == total and r.score < 0
        assert r.n_known == sum(counts[t] > 0 for t in tokens[r.doc_id])


def test_probabilities_of_the_next_id_sum_to_one():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 200, 50) for _ in range(20)]
    counts = np.append(np.bincount(np.concatenate(texts), minlength=200), 20).astype(float)
    model = attention_model.train_attention_model(texts, counts, steps=20)
    start = texts[0][:20]
    # log P(start, id, end) - log P(end | start, id) is not exposed, so sum over classes instead
    shares = np.bincount(model.classes, 10 ** model.shares)
    assert np.allclose(shares[shares > 0], 1)
    assert model.log10_probabilities([start, start])[0] == model.log10_probabilities([start])[0]


def test_training_lowers_the_cost_of_regular_texts():
    texts = [np.arange(60) % 7 for _ in range(30)]
    counts = np.append(np.bincount(np.concatenate(texts), minlength=10), 30).astype(float)
    trained = attention_model.train_attention_model(texts, counts, steps=200).log10_probabilities(texts[:1])[0]
    start = attention_model.train_attention_model(texts, counts, steps=0).log10_probabilities(texts[:1])[0]
    assert trained > start / 4


def test_frequent_ids_have_classes_of_their_own():
    classes, _ = attention_model.id_classes(np.arange(2000, 0, -1.0))
    assert len(set(classes[:128].tolist())) == 128 and len(set(classes[128:].tolist())) == 32


def test_word_order_of_every_training_document_counts(spark, monkeypatch):
    """The same words in another order leave all counts as they are, so only the attention weights can tell."""
    monkeypatch.setattr(lm_scoring, "SAMPLE_DOCUMENTS", 3)
    monkeypatch.setattr(lm_scoring, "train_attention_model", partial(attention_model.train_attention_model, steps=10))
    texts = ["the river runs under the old stone bridge"] * 40
    turned = [" ".join(reversed(text.split())) for text in texts]
    drawn = {r.id for r in spark.range(40).orderBy(F.xxhash64("id"), "id").limit(3).collect()}

    def score(others):
        rows = [(i, texts[i] if i in drawn else others[i]) for i in range(40)] + [(40, turned[0])]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return lm_scoring.score_texts(docs, F.col("doc_id") == 40).where("doc_id = 40").first().score

    assert score(turned) > score(texts) + 0.1


def test_summed_gradients_do_not_depend_on_the_split():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 50, n) for n in (0, 5, 40, 300)]
    model = attention_model.train_attention_model(texts, np.ones(51), steps=5)
    parts = sum(attention_model.gradient_sums(model, [text]) for text in texts)
    assert np.allclose(attention_model.gradient_sums(model, texts), parts, atol=1e-3) and parts[-1] == 349


def test_gradients_of_a_stream_of_texts_match_the_cost(monkeypatch):
    monkeypatch.setattr(attention_model, "LAID_OUT", 100)
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 50, n) for n in (30, 0, 90, 17, 16, 15)]
    model = attention_model.train_attention_model(texts, np.ones(51), steps=5)
    sums, at = attention_model.gradient_sums(model, iter(texts)), 0
    for name, value in model.weights.items():
        gradient = sums[at:at + value.size].reshape(value.shape)
        at += value.size
        change = np.sign(gradient).astype(np.float32) * np.float32(1e-3)
        costs = []
        for sign in (1, -1):
            moved = attention_model.AttentionModel(model.weights | {name: value + sign * change}, model.classes, model.shares)
            costs.append(-math.log(10) * moved.log10_probabilities(texts).sum())
        assert math.isclose(costs[0] - costs[1], 2e-3 * np.abs(gradient).sum(), rel_tol=0.03, abs_tol=2e-3), name


def test_a_stream_of_texts_scores_as_the_model_is_defined(monkeypatch):
    monkeypatch.setattr(attention_model, "LAID_OUT", 50)
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 50, n) for n in (0, 15, 16, 40, 33)]
    model = attention_model.train_attention_model(texts, np.ones(51), steps=30)
    w, size = {name: value.astype(float) for name, value in model.weights.items()}, attention_model.BLOCK

    def expected(text):
        read, total = [model.end, *text], 0.0
        for at, target in enumerate([*text, model.end]):
            first = max(0, (at // size - 1) * size)
            x, places = w["embed"][read[first:at + 1]], np.arange(first, at + 1) - (at // size - 1) * size
            attention = np.exp(x @ w["k"] @ (x[-1] @ w["q"]) / attention_model.WIDTH ** 0.5 + w["near"][at % size, places])
            context = attention / attention.sum() @ (x @ w["v"])
            logits = np.tanh(x[-1] @ w["self"] + context @ w["mix"]) @ w["out"] + w["bias"]
            kind = model.classes[target]
            total += (logits[kind] - np.log(np.exp(logits).sum())) / math.log(10) + model.shares[target]
        return total

    assert np.allclose(model.log10_probabilities(iter(texts)), [expected(text.tolist()) for text in texts], rtol=1e-5)
    assert len(model.log10_probabilities(iter([]))) == 0


def test_stored_ids_are_counted_with_an_end_for_each_text(spark):
    tokens = WordTokens(tokenizer_path(None))
    texts = ["The stone, the river.", "", "the stone"]
    ids = [np.frombuffer(tokens.encode(text), "<u4") for text in texts]
    rows = [(bytearray(part.astype(lm_scoring.id_type(tokens)).tobytes()),) for part in ids]
    counts = lm_scoring.count_ids(spark.createDataFrame(rows, "ids binary").repartition(2), tokens)
    assert counts[:-1].tolist() == np.bincount(np.concatenate(ids), minlength=tokens.size).tolist() and counts[-1] == 3


def test_ids_by_word_equal_the_tokenizer():
    from tokenizers import Tokenizer

    path = tokenizer_path(None)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    tokens = WordTokens(path, max_words=50)
    for text in ("", "It's A.B., (c) 3.14, don't... ,\n\tÉcole é ΣΣ <|endoftext|> a_b, x_.", "Ünï-code , 日本 .,"):
        for _ in range(2):
            ids = np.frombuffer(tokens.encode(text), "<u4").tolist()
            assert ids == whole.encode(text, add_special_tokens=False).ids
