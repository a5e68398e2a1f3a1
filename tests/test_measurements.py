import pytest

from loomstat.operators import measurements as M
from loomstat.plans import measurement_jobs as J
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    ("measurement_means", J.MEASUREMENT_MEANS_SQL),
    ("measurement_series", J.MEASUREMENT_SERIES_SQL),
    ("measurement_series_json", J.MEASUREMENT_SERIES_JSON_SQL),
    ("parallel_series_filter", J.PARALLEL_SERIES_FILTER_SQL),
    ("comparison_series_filter", J.COMPARISON_SERIES_FILTER_SQL),
    ("measurement_speedup", J.MEASUREMENT_SPEEDUP_SQL),
])
def test_measurement_jobs_match_expected_sql(spark, sf_mid, job, sql):
    assert_same_rows(getattr(J, job)(spark, sf_mid), sf_mid, sql, rel=1e-12)


def test_duplicates_once_nulls_ignored_and_series_order(spark):
    rows = [(1, "3.8", "A", "1000", 2.0), (1, "3.8", "A", "1000", 2.0), (2, "3.8", "A", "1000", 4.0),
            (3, "3.8", "A", "100", None), (4, "3.8", "A", "100", 1.0), (5, "3.8", "A", "100000", 9.0),
            (6, "3.8", "A ", "100", 5.0)]
    df = spark.createDataFrame(rows, "measurement_id bigint, python_version string, label string, dataset string, seconds double")
    means = {(r["label"], r["dataset"]): (r["n"], r["mean_seconds"]) for r in M.means(df).collect()}
    assert means[("A", "1000")] == (2, 3.0)
    assert means[("A", "100")] == (1, 1.0)
    assert ("A ", "100") in means
    series = {r["label"]: [e["dataset"] for e in r["series"]] for r in M.series(M.means(df)).collect()}
    assert series["A"] == ["100", "1000", "100000"]


def test_label_filter_is_case_sensitive(spark):
    df = spark.createDataFrame([("OlsThreads (4 Threads)",), ("olsthreads (4 threads) ",), ("OlsLoop",)], "label string")
    assert [r[0] for r in M.keep_labels(df, J.PARALLEL_LABELS).collect()] == ["olsthreads (4 threads) "]


def test_speedup_against_the_loop(spark):
    rows = [("3.8", "OlsLoop", "100", 1, 4.0), ("3.8", "OlsThreads (2 threads)", "100", 1, 2.0),
            ("3.8", "OlsThreads (2 threads)", "1000", 1, 1.0)]
    means = spark.createDataFrame(rows, "python_version string, label string, dataset string, n bigint, mean_seconds double")
    got = {(r["label"], r["dataset"]): r["speedup"] for r in M.speedup(means, "OlsLoop").collect()}
    assert got == {("OlsLoop", "100"): 1.0, ("OlsThreads (2 threads)", "100"): 2.0, ("OlsThreads (2 threads)", "1000"): None}
