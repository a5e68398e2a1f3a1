"""Where jobs put the files they write.

Jobs that write intermediate tables or output files take an explicit folder.
When the caller gives none, a fresh folder is made under the checkpoint
directory the cluster names (``spark.checkpoint.dir``), which is shared storage
on a real cluster.  A local session without one uses its warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    When none is set, a local session (tests, a laptop) gets one in its warehouse
    folder; a cluster session must name shared storage in ``spark.checkpoint.dir``,
    since a folder local to the driver is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder, or pass out_dir to the job")
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem that serves ``path`` and the JVM Path object for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath
