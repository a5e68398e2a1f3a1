"""Physical plans: no Python on the hot path, pruned scans, pushed filters, no single-task windows."""

from loomstat.plans import chain_jobs as C
from loomstat.plans import text_jobs as T

PYTHON_OPS = ("MapInPandas", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_counts_stay_in_the_jvm_and_combine_map_side(spark, sf_small):
    p = plan(T.word_frequencies_by_file(spark, sf_small))
    assert not any(op in p for op in PYTHON_OPS)
    assert "partial_count" in p


def test_scan_reads_only_needed_columns(spark, sf_small):
    p = plan(T.allowed_characters(spark, sf_small))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in p or "struct<line_id:bigint,value:string>" in p


def test_keyed_packing_has_no_single_partition_exchange(spark, sf_small):
    p = plan(C.pack_lines(spark, sf_small))
    assert "SinglePartition" not in p
    assert not any(op in p for op in PYTHON_OPS)


def test_pages_parsed_once_and_answers_need_no_python(spark, sf_small):
    # parsing runs once, into the stored word index, before the answers are planned
    p = plan(C.request_nth_word(spark, sf_small))
    assert not any(op in p for op in PYTHON_OPS)
    assert plan(C.page_text(spark, sf_small)).count("MapInPandas") == 1


def test_hot_keys_are_numbered_by_range_not_by_key_alone(spark, sf_small):
    import re

    p = plan(C.pack_lines(spark, sf_small))
    # the rows move through an exchange on (poem, range), never on poem alone
    row_exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", p)
    assert any("poem" in keys and "_range" in keys for keys in row_exchanges)
