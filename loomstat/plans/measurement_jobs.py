"""Summaries of the ``timings`` table of repeated fit-method run times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators import measurements as M
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table

# labels kept for the chart of parallel variants
PARALLEL_LABELS = ["threads", "processes"]
# labels kept for the comparison chart: two-worker variants and the two single-worker methods
COMPARISON_LABELS = ["2 threads", "2 processes", "OlsLoop", "OlsVector"]
# the sequential method every speed-up is measured against
BASELINE_LABEL = "OlsLoop"


def measurement_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``python_version, label, dataset, n, mean_seconds``."""
    return M.means(read_table(spark, tables_dir, "timings"))


def measurement_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``python_version, label, series`` ordered by dataset name."""
    return M.series(measurement_means(spark, tables_dir))


def measurement_series_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON document per Python version (label -> list of mean seconds in
    dataset order) and read them back: ``python_version, label, means``."""
    out = out_dir or scratch_dir(spark, "measurement_series_json")
    s = measurement_series(spark, tables_dir)
    per_label = s.select("python_version", "label", F.transform("series", lambda e: e["mean_seconds"]).alias("means"))
    docs = per_label.groupBy("python_version").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "means"))).alias("series")
    )
    docs.write.mode("overwrite").json(out)
    back = spark.read.schema("python_version string, series map<string, array<double>>").json(out)
    return back.select("python_version", F.explode("series").alias("label", "means"))


def parallel_series_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series of threaded and multi-process methods only."""
    return M.keep_labels(measurement_series(spark, tables_dir), PARALLEL_LABELS)


def comparison_series_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series compared in the speed chart: two-worker variants and the single-worker methods."""
    return M.keep_labels(measurement_series(spark, tables_dir), COMPARISON_LABELS)


def measurement_speedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``python_version, dataset, label, mean_seconds, baseline_seconds, speedup``: how many
    times faster each fit method ran than the sequential loop on the same Python version
    and dataset."""
    return M.speedup(measurement_means(spark, tables_dir), BASELINE_LABEL)


# Expected-result SQL (DuckDB dialect) over a view named timings; tests compare with it.
MEASUREMENT_MEANS_SQL = """
SELECT python_version, label, dataset, count(*)::BIGINT AS n, avg(seconds) AS mean_seconds
FROM (SELECT DISTINCT measurement_id, python_version, label, dataset, seconds FROM timings)
WHERE seconds IS NOT NULL GROUP BY python_version, label, dataset
"""
MEASUREMENT_SERIES_SQL = f"""
SELECT python_version, label,
       list({{'dataset': dataset, 'mean_seconds': mean_seconds}} ORDER BY dataset) AS series
FROM ({MEASUREMENT_MEANS_SQL}) GROUP BY python_version, label
"""
MEASUREMENT_SERIES_JSON_SQL = f"""
SELECT python_version, label, list(mean_seconds ORDER BY dataset) AS means
FROM ({MEASUREMENT_MEANS_SQL}) GROUP BY python_version, label
"""
PARALLEL_SERIES_FILTER_SQL = (
    f"SELECT * FROM ({MEASUREMENT_SERIES_SQL}) WHERE contains(label, 'threads') OR contains(label, 'processes')"
)
COMPARISON_SERIES_FILTER_SQL = (
    f"SELECT * FROM ({MEASUREMENT_SERIES_SQL}) WHERE contains(label, '2 threads') OR contains(label, '2 processes') "
    "OR contains(label, 'OlsLoop') OR contains(label, 'OlsVector')"
)
MEASUREMENT_SPEEDUP_SQL = f"""
WITH m AS ({MEASUREMENT_MEANS_SQL}),
b AS (SELECT python_version, dataset, mean_seconds AS baseline_seconds FROM m WHERE label = 'OlsLoop')
SELECT m.python_version, m.dataset, m.label, m.mean_seconds, b.baseline_seconds,
       CASE WHEN m.mean_seconds > 0 THEN b.baseline_seconds / m.mean_seconds END AS speedup
FROM m LEFT JOIN b USING (python_version, dataset)
"""
