"""Per-group least-squares lines kept current over a stream of points.

The streaming aggregation state holds, per group, only the running centred
moments of the ``regr_*`` aggregates, never the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomstat.operators.regression import fit
from loomstat.streaming.sinks import latest_by_key, upsert_writer


def start_fits(points: DataFrame, checkpoint: str, table: str, by: list[str] = ("dataset",),
               available_now: bool = True, compact_every: int = 8) -> StreamingQuery:
    """Keep ``by, n, intercept, slope`` current; groups without a usable pair are left out."""
    by = list(by)
    fits = fit(points, by=by).where(F.col("n") > 0)
    writer = fits.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(upsert_writer(table, by, compact_every))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_fits(spark: SparkSession, table: str, by: list[str] = ("dataset",)) -> DataFrame | None:
    return latest_by_key(spark, table, list(by))
