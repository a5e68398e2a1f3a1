"""Epoch-keyed sinks for ``foreachBatch`` and readers for what they wrote.

A micro-batch writes to ``<table>/epoch=<id>``, replacing that folder, so a
replayed epoch never doubles its rows.  Two read patterns:

- upsert log: every epoch holds the rows that changed; the current table is
  the latest row per key (``latest_by_key``);
- snapshots: every epoch holds the whole result; the current table is the
  newest epoch (``latest_snapshot``).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.session import hadoop_fs


def epoch_path(table: str, epoch_id: int) -> str:
    return f"{table.rstrip('/')}/epoch={int(epoch_id)}"


def write_epoch(df: DataFrame, table: str, epoch_id: int) -> None:
    """Write ``df`` as the output of ``epoch_id``, replacing an earlier attempt of the same epoch."""
    df.write.mode("overwrite").parquet(epoch_path(table, epoch_id))


def epochs(spark: SparkSession, table: str) -> list[int]:
    """Committed epoch ids of ``table``, ascending."""
    fs, base = hadoop_fs(spark, table)
    if not fs.exists(base):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append(int(name[len("epoch="):]))
    return sorted(found)


def read_log(spark: SparkSession, table: str, before: int | None = None, after: int | None = None,
             only: list[int] | None = None) -> DataFrame | None:
    """Committed epochs of ``table`` with an ``epoch`` column: those below ``before``
    and above ``after`` when given, and only the ids in ``only`` when given."""
    ids = [e for e in epochs(spark, table)
           if (before is None or e < before) and (after is None or e > after) and (only is None or e in only)]
    if not ids:
        return None
    paths = [epoch_path(table, e) for e in ids]
    return spark.read.option("basePath", table.rstrip("/")).parquet(*paths)


def _snapshots(spark: SparkSession, table: str) -> list[int]:
    fs, base = hadoop_fs(spark, f"{table.rstrip('/')}/_snapshots")
    if not fs.exists(base):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append(int(name[len("upto="):]))
    return sorted(found)


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, F.col("epoch")), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v.epoch").alias("epoch"))


def latest_by_key(spark: SparkSession, table: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """The newest row of each key in an upsert log.

    Reads the newest compacted snapshot below ``before`` (see ``compact``) and
    only the epochs after it, so the cost follows the number of keys and the
    recent epochs rather than the whole history.
    """
    snaps = [s for s in _snapshots(spark, table) if before is None or s < before]
    recent = read_log(spark, table, before=before, after=snaps[-1] if snaps else None)
    parts = []
    if snaps:
        parts.append(spark.read.parquet(f"{table.rstrip('/')}/_snapshots/upto={snaps[-1]}"))
    if recent is not None:
        parts.append(recent)
    if not parts:
        return None
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _latest(log, keys).drop("epoch")


def compact(spark: SparkSession, table: str, keys: list[str], upto: int) -> None:
    """Write the newest row of each key over epochs up to ``upto`` as a snapshot.

    Readers then start from the snapshot; the epoch folders stay as they are,
    so a replayed epoch can rewrite its snapshot with the same content.
    """
    snaps = [s for s in _snapshots(spark, table) if s < upto]
    recent = read_log(spark, table, before=upto + 1, after=snaps[-1] if snaps else None)
    parts = []
    if snaps:
        parts.append(spark.read.parquet(f"{table.rstrip('/')}/_snapshots/upto={snaps[-1]}"))
    if recent is not None:
        parts.append(recent)
    if not parts:
        return
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    _latest(log, keys).write.mode("overwrite").parquet(f"{table.rstrip('/')}/_snapshots/upto={int(upto)}")


def latest_snapshot(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest whole-result snapshot, or the newest one of an epoch below ``before``."""
    ids = [e for e in epochs(spark, table) if before is None or e < before]
    if not ids:
        return None
    return spark.read.parquet(epoch_path(table, ids[-1]))


def upsert_writer(table: str, keys: list[str] | None = None, compact_every: int = 0) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each micro-batch's changed rows to an upsert log.

    With ``keys`` and ``compact_every``, every ``compact_every``-th epoch also
    writes a snapshot of the newest row per key, so readers never scan more
    than that many epochs after it.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, table, epoch_id)
        if keys and compact_every and (epoch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, table, keys, epoch_id)

    return write


def snapshot_writer(table: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function replacing the whole result after each micro-batch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(transform(batch) if transform else batch, table, epoch_id)

    return write
