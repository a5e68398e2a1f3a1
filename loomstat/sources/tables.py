"""Parquet tables, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections push down to the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
