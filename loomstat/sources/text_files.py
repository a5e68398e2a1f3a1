"""Text files as lines, whole files, and the text sinks that write them.

Reading uses Spark's text source: one row per line with the terminator
(``\\n``, ``\\r\\n`` or ``\\r``) removed.  Writing uses the text sink, whose
tasks name their part files themselves, so a prefix costs no renaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.session import hadoop_fs, scratch_dir


def read_lines(spark: SparkSession, path: str, recursive: bool = True, glob: str | None = None,
               line_feeds: bool = False) -> DataFrame:
    """Every line of every file under ``path`` as ``value``, with ``file_name`` of its file.

    With ``line_feeds``, only ``\\n`` and ``\\r\\n`` end a line, as :func:`write_lines`
    writes them; a lone ``\\r`` belongs to its line.
    """
    reader = spark.read
    value = F.col("value")
    if line_feeds:
        reader = reader.option("lineSep", "\n")
        value = F.regexp_replace("value", r"\r\z", "").alias("value")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path).select(value, F.col("_metadata.file_name").alias("file_name"))


def load_text_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Write every line of every file under ``folder`` to the Parquet folder ``table``: ``file_path, line_no, value``.

    ``file_path`` is relative to ``folder``; ``line_no`` counts a file's lines from 1.
    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``, and a byte-order mark that heads a file is
    dropped.  Large files are read in parts by many tasks: lines keep their order within
    a part, and the lines of earlier parts are added to their numbers.  Spark's readers
    skip files and folders whose names start with ``_`` or ``.``.
    """
    root = hadoop_fs(spark, folder)[1]
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    parts = scratch_dir(spark, "folder-lines")
    # rows of one part are read one after the other in one task, so their ids follow each other
    spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"), "value").write.parquet(parts)
    lines = spark.read.parquet(parts)
    earlier = Window.partitionBy("uri").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    firsts = lines.groupBy("uri", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")) \
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # a file's address has its special characters escaped, '+' apart
    path = F.parse_url(F.replace("uri", F.lit("+"), F.lit("%2B")), F.lit("PATH"))
    relative = F.substr(F.url_decode(path), F.lit(len(root.rstrip("/")) + 2))
    lines.join(firsts.select("uri", "start", "first", "before"), ["uri", "start"]).select(
        relative.alias("file_path"), (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "value",
    ).write.parquet(table)
    return spark.read.parquet(table)


def read_whole_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per file: ``file_name`` and its whole content as ``value``, line breaks kept."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), "value")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly inside ``path`` (Spark's ``_`` and ``.`` files left out)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def write_lines(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    prefix: str | None = None,
    max_records_per_file: int | None = None,
) -> list[str]:
    """Write a one-column string DataFrame as text lines under ``path``.

    File names start with ``prefix`` (by default ``part``) and end with ``.txt``.
    Returns the names of the files this call created.
    """
    spark = df.sparkSession
    before = set(list_files(spark, path)) if mode == "append" else set()
    writer = df.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if prefix:
        writer = writer.option("mapreduce.output.basename", prefix)
    writer.text(path)
    return [n for n in list_files(spark, path) if n not in before]
