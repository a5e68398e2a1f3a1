"""Remove long strings that an earlier document already holds, by sorted suffixes.

A document loses every byte covered by a string of ``LENGTH`` bytes that also
starts in a document with a smaller id.  A full suffix array has a row per byte.
Here only suffixes at anchors are sorted: of every ``LENGTH`` bytes, the place of
the smallest hash of ``GRAM`` bytes is the anchor.  Equal strings have equal anchors.
Neighbouring strings with the same anchor form one stretch, which is a row.

1. The anchors' suffixes are range-partitioned by splitters from a sample,
   sorted by their leading bytes, a hash of the first ``GRAM`` bytes and a hash of the
   stretch.  A linear scan compares neighbours: a stretch equal to an earlier
   document's is a copy.  Stretches that share only the anchor overlap in part.
2. Overlaps are settled string by string, in the same way.
3. Each document gets its copies back and drops the bytes they cover.

A suffix's group never crosses a partition, and scans hold one row per group, so
the size of a group of copies does not matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.rows import arrow_batches, arrow_rows
from loomstat.llm.shingles import OTHER_BYTE_VALUES, PrefixHashes
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table

LENGTH = 50
GRAM = 24
#: Documents whose suffixes are sampled for the splitters, about.
SPLITTER_DOCUMENTS = 4_000
_CHOICES = LENGTH - GRAM + 1


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of strings with a common anchor: first start, last start + 1, suffix key and a hash of all their bytes."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    hashes = PrefixHashes(data)
    grams = hashes.windows(GRAM)
    least, span = grams, 1
    while 2 * span <= _CHOICES:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = _CHOICES - span
    least = np.minimum(least[:len(least) - rest], least[rest:])
    # a new anchor: the smallest hash changes, or its leftmost place falls out of the string
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[1:])
    first = np.flatnonzero(new)
    after = np.append(first[1:], len(least))
    anchor = first + (grams[first[:, None] + np.arange(_CHOICES)] == least[first][:, None]).argmax(1)
    lead = data[anchor[:, None] + np.arange(4)].astype(np.uint64) @ np.array([1 << 55, 1 << 47, 1 << 39, 1 << 31], np.uint64)
    key = (lead | (grams[anchor] >> np.uint64(33))).astype(np.int64)
    whole = hashes.of(first, after + LENGTH - 1) + (anchor - first).astype(np.uint64)
    return first, after, key, whole.view(np.int64)


_ANCHORS = pa.schema([("part", pa.int32()), ("suffix", pa.int64()), ("whole", pa.int64()), ("doc_id", pa.int64())])
_MARKS = pa.schema([("doc_id", pa.int64()), ("whole", pa.int64()), ("copy", pa.bool_())])


def _compare_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted (suffix, whole, doc_id): copies of an earlier document's stretch, and first ones that may overlap others.

    The latest group's first row waits for the next batch, which may hold more of its suffix.
    """
    carried = np.zeros((3, 0), np.int64)
    before = None  # suffix of the group before the carried one
    for batch in _with_end(batches):
        rows = carried if batch is None else np.concatenate(
            [carried, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], 1)
        suffix, whole, doc = rows
        if not len(doc):
            continue
        start = np.ones(len(doc), bool)
        start[1:] = (suffix[1:] != suffix[:-1]) | (whole[1:] != whole[:-1])
        heads = np.flatnonzero(start)
        owner = doc[heads][np.cumsum(start) - 1]
        copies = np.flatnonzero(doc > owner)
        same = suffix[heads][1:] == suffix[heads][:-1]
        overlap = np.append(before == suffix[0], same) | np.append(same, False)
        done = heads if batch is None else heads[:-1]
        overlap = done[overlap[:len(done)]]
        picked = np.concatenate([copies, overlap])
        if len(picked):
            yield pa.RecordBatch.from_arrays([pa.array(doc[picked]), pa.array(whole[picked]), pa.array(
                np.arange(len(picked)) < len(copies))], schema=_MARKS)
        if len(heads) > 1:
            before = suffix[heads[-2]]
        carried = rows[:, heads[-1]:heads[-1] + 1]


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _later_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted (one, two, doc_id, at): strings that an earlier document has too."""
    last = np.zeros((3, 0), np.int64)
    for batch in batches:
        one, two, doc, at = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        one, two, doc = np.concatenate([last, np.stack([one, two, doc])], 1)
        start = np.ones(len(doc), bool)
        start[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        heads = np.flatnonzero(start)
        later = doc > doc[heads][np.cumsum(start) - 1]
        held = last.shape[1]
        yield pa.RecordBatch.from_arrays([pa.array(doc[held:][later[held:]]), pa.array(at[later[held:]])],
                                         names=["doc_id", "at"])
        if len(doc):
            last = np.stack([one, two, doc])[:, heads[-1]:heads[-1] + 1]


def find_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``kept`` (its remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are compared as UTF-8 and judged as they came in, not as they are left.
    Matches never cross documents.  A null text is empty; texts under ``LENGTH``
    bytes keep everything.  Of equal texts the one with the smallest id stays.  Ids
    are expected to be unique.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def anchors(splitters: np.ndarray):
        def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for doc_id, text in arrow_rows(batches):
                _, _, key, whole = stretches(_bytes(text))
                part = np.searchsorted(splitters, key, side="right").astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(key), pa.array(whole), pa.array(np.full(len(key), doc_id))], schema=_ANCHORS)

        return lambda df: df.mapInArrow(found, "part int, suffix long, whole long, doc_id long")

    # splitters from a sample of documents; Spark's own range partitioning would hash all texts twice
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SPLITTER_DOCUMENTS / max(texts.count(), 1))
    sample = texts.sample(share, seed=1).transform(anchors(np.zeros(0, np.int64)))
    splitters = np.unique(np.array(sample.approxQuantile("suffix", [i / parts for i in range(1, parts)], 0.2 / parts), np.float64)
                          .astype(np.int64)) if parts > 1 else np.zeros(0, np.int64)
    marks = stored(texts.transform(anchors(splitters)).repartitionById(parts, "part").select("suffix", "whole", "doc_id")
                   .sortWithinPartitions("suffix", "whole", "doc_id")
                   .mapInArrow(_compare_stretches, "doc_id long, whole long, copy boolean"), "stretch-marks")

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, text, overlaps in arrow_rows(batches):
            data = _bytes(text)
            first, after, _, whole = stretches(data)
            chosen = np.isin(whole, np.array(overlaps))
            at = _ranges(first[chosen], after[chosen])
            yield pa.RecordBatch.from_arrays(
                [pa.array(PrefixHashes(data, table).of(at, at + LENGTH).view(np.int64)) for table in _TABLES]
                + [pa.array(np.full(len(at), doc_id)), pa.array(at)], names=["one", "two", "doc_id", "at"])

    overlaps = marks.where("not copy").groupBy("doc_id").agg(F.collect_set("whole").alias("overlaps"))
    later = texts.join(overlaps, "doc_id").select("doc_id", "text", "overlaps") \
        .mapInArrow(strings, "one long, two long, doc_id long, at long") \
        .repartition("one", "two").sortWithinPartitions("one", "two", "doc_id") \
        .mapInArrow(_later_strings, "doc_id long, at long")
    copied = stored(later, "repeated-strings").groupBy("doc_id").agg(F.collect_list("at").alias("strings"))
    copies = marks.where("copy").groupBy("doc_id").agg(F.collect_set("whole").alias("stretches"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cleaned() -> Iterator[tuple]:
            for doc_id, text, whole_copies, starts in arrow_rows(batches):
                data = _bytes(text)
                edges = np.zeros(len(data) + 1, np.int64)
                if whole_copies:
                    first, after, _, whole = stretches(data)
                    chosen = np.isin(whole, np.array(whole_copies))
                    np.add.at(edges, first[chosen], 1)
                    np.add.at(edges, after[chosen] + LENGTH - 1, -1)
                if starts:
                    np.add.at(edges, np.array(starts), 1)
                    np.add.at(edges, np.array(starts) + LENGTH, -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                yield doc_id, data[~gone].tobytes(), len(data), int(gone.sum()), spans

        yield from arrow_batches(cleaned(), pa.schema([
            ("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
            ("n_spans", pa.int64())]))

    return texts.join(copies, "doc_id", "left").join(copied, "doc_id", "left") \
        .select("doc_id", "text", "stretches", "strings") \
        .mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long") \
        .withColumnRenamed("doc_id", id_col)


#: Two independent hashes tell strings apart.
_TABLES = (OTHER_BYTE_VALUES, OTHER_BYTE_VALUES[::-1].copy())


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once strings of earlier documents are removed, as a digest."""
    found = find_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
