"""Every stage of the corpus pipeline on small documents.  All texts and credentials are made up for these tests."""

import hashlib
import random

import pytest

import corpus_pipeline

#: Extra columns named like those that the stages work with.
EXTRA = ("score", "row", "kept", "n_hit", "n_words", "items", "words", "id", "secrets", "text_", "component_id", "same")
WORDS = "the of and river stone light under a walk moon tree house seven over bridge cloud".split()


def text(seed: int, *extra: str) -> str:
    rng = random.Random(seed)
    return " ".join([*(rng.choice(WORDS) for _ in range(80)), *extra])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labels, by which texts about grumbling are toxic, their documents, and a benchmark."""
    folder = tmp_path_factory.mktemp("tables")
    rows = [(i, text(i, *["grumbling grumbler"] * (4 * (i % 4 == 0))), i % 4 == 0) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string, bad boolean").selectExpr("doc_id", "cast(bad as int) toxic") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", text(7001)), ("q2", None)], "item_id string, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), rows


def documents(spark, rows):
    docs = spark.createDataFrame([(i, t, "web", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, source string, n_chars long")
    return docs.selectExpr("*", *(f"'{name}' as {name}" for name in EXTRA))


def check(spark, stage, tables_dir, rows, expected):
    docs = documents(spark, rows)
    kept = stage(spark, docs, tables_dir)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((i, t or "") for i, t in expected)
    assert all(r[name] == name for r in found for name in EXTRA)
    assert stage(spark, docs.limit(0), tables_dir).count() == 0


def test_toxic_documents_go(spark, tables):
    folder, rows = tables
    stored = [(i, t) for i, t, _ in rows]
    kept = corpus_pipeline.drop_toxic(spark, documents(spark, stored), folder)
    assert kept.columns == documents(spark, stored).columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, bad in rows if not bad}


def test_one_of_each_group_stays(spark, tables):
    rows = [(1, text(1)), (2, text(1)), (3, text(1, "more")), (4, text(4)), (5, None), (6, "")]
    check(spark, corpus_pipeline.drop_near_duplicates, tables[0], rows, [rows[0], *rows[3:]])


def test_documents_with_benchmark_passages_go(spark, tables):
    rows = [(1, text(1)), (2, text(2, text(7001))), (3, None), (4, text(7001).upper())]
    check(spark, corpus_pipeline.drop_contaminated, tables[0], rows, [rows[0], rows[2]])


def test_secrets_are_masked_in_place(spark, tables):
    key = hashlib.sha1(b"made up").hexdigest()
    rows = [(1, f'set token = "{key}" now'), (2, text(2)), (3, None)]
    check(spark, corpus_pipeline.mask_secrets, tables[0], rows, [(1, 'set token = "[secret]" now'), *rows[1:]])


def test_packing_keeps_every_document(spark, tables):
    docs = documents(spark, [(1, text(1)), (2, None), (3, "")])
    packed = corpus_pipeline.pack(spark, docs, tables[0]).groupBy("doc_id").sum("length").collect()
    assert {r.doc_id: r[1] for r in packed}.keys() == {1, 2, 3}
