"""Find phrases: runs of words that stay together more than their parts explain.

Text is cut into pieces at punctuation.  All counts come from one stream of windows,
the up to ``MAX_WORDS`` words that start at each place of a piece.

1. Words are counted.  Each frequent word gets a three-byte code; a rare word cannot
   be in a frequent phrase and ends a window.  Where frequent words outnumber the
   code table, the others are spelled out in the windows.
2. Windows are ranged over the cluster in prefix order and sorted there.  Every
   phrase is a prefix of its windows, so a task counts phrases of all lengths from
   the lengths of runs, stretch by stretch.  Only phrases that are frequent, or cut by
   the end of a stretch, leave the task.
3. The frequent phrases are merge-joined with themselves twice: in prefix order for
   the counts of their first words, in suffix order for those of their last words.
   The same rows give each phrase its most frequent longer phrase, by one word more
   on the right or left.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.llm.rows import arrow_batches, arrow_rows
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table

MAX_WORDS = 4
#: Bytes of a window whose words all have codes.
_WIDTH = 3 * MAX_WORDS
#: Words with a code of their own, at most; the table is sent to every task.
CODED_WORDS = 1 << 18
_SPELLED = 0xFF
#: UTF-8 text never holds this byte, so it can stand for the end of a piece.
_END = b"\xff"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_PIECES = _LOWER.translate(bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256)))
_COUNTED_AT_ONCE = 300_000


def _words(text: bytes | None) -> list[bytes]:
    """Lower-case words, with an end mark wherever a piece ends."""
    return (text or b"").translate(_PIECES).replace(_END, b" \xff ").split()


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, n`` for every word."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[tuple]:
            seen: dict[str, Counter] = {}
            for lang, text in arrow_rows(batches):
                words = seen.setdefault(lang, Counter())
                words.update(_words(text))
                if len(words) > _COUNTED_AT_ONCE:
                    yield from ((lang, word, n) for word, n in words.items() if word != _END)
                    words.clear()
            for lang, words in seen.items():
                yield from ((lang, word, n) for word, n in words.items() if word != _END)

        yield from arrow_batches(counted(), schema)

    return texts.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class _Codes:
    """Codes of the frequent words, per language, and back."""

    def __init__(self, frequent: DataFrame, limit: int):
        rows = frequent.orderBy(F.desc("n"), "lang", "word").limit(limit + 1).select("lang", "word").collect()
        self.complete = len(rows) <= limit
        self.words = [(r.lang, bytes(r.word)) for r in rows[:limit]]
        self.by_lang: dict[str, dict[bytes, int]] = {}
        for code, (lang, word) in enumerate(self.words, 1):
            self.by_lang.setdefault(lang, {})[word] = code

    def spell(self, lang: str, word: bytes) -> bytes:
        """The code of a word outside the table: its language and itself, with their lengths."""
        name = lang.encode()
        return b"".join([bytes([_SPELLED]), len(name).to_bytes(4), len(word).to_bytes(4), name, word])


class _Numbering(dict):
    """Numbers of the words of one language: those of the table, then, if it is not complete, any other word."""

    def __init__(self, known: dict[bytes, int], others: list[bytes] | None, first: int):
        super().__init__(known)
        self[_END] = 0
        self.others, self.first = others, first

    def __missing__(self, word: bytes) -> int:
        if self.others is None:
            return 0
        self.others.append(word)
        self[word] = self.first + len(self.others) - 1
        return self[word]


def _windows(numbers: np.ndarray) -> np.ndarray:
    """One row of ``MAX_WORDS`` numbers per place where two words or more follow; 0 after the end of a piece."""
    padded = np.concatenate([numbers, np.zeros(MAX_WORDS - 1, np.int64)])
    rows = np.stack([padded[k:len(numbers) + k] for k in range(MAX_WORDS)], 1)
    for k in range(1, MAX_WORDS):
        rows[:, k] *= rows[:, k - 1] != 0
    return rows[rows[:, 1] != 0]


def _keys(rows: np.ndarray, codes: _Codes, lang: str, others: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Distinct windows ``key, n``: the codes of a window's words, one after the other, and how often it occurs."""
    if not len(rows):
        return
    high, low = (rows[:, k] << 32 | rows[:, k + 1] for k in (0, 2))
    order = np.lexsort((low, high))
    high, low, rows = high[order], low[order], rows[order]
    starts = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
    counts = np.diff(np.r_[starts, len(rows)])
    rows = rows[starts]
    coded = rows.max(1) <= len(codes.words)
    packed = np.ascontiguousarray(rows[coded].astype(">u4").view(np.uint8).reshape(-1, MAX_WORDS, 4)[:, :, 1:])
    ends = np.arange(len(packed) + 1, dtype=np.int32) * _WIDTH
    plain = pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
    spelled = pa.array([b"".join(
        w.to_bytes(3) if w <= len(codes.words) else codes.spell(lang, others[w - len(codes.words) - 1]) for w in row)
        for row in rows[~coded].tolist()], pa.binary())
    for keys, n in ((plain, counts[coded]), (spelled, counts[~coded])):
        whole = pa.RecordBatch.from_arrays([keys, pa.array(n)], ["key", "n"])
        yield from (whole.slice(at, 65536) for at in range(0, len(keys), 65536))


def _count_windows(texts: DataFrame, codes: _Codes) -> DataFrame:
    """``key, n``: windows of at least two words, combined within stretches of text."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[str, list[np.ndarray]] = {}
        numberings: dict[str, _Numbering] = {}

        def flush(lang: str) -> Iterator[pa.RecordBatch]:
            numbering = numberings.pop(lang)
            yield from _keys(_windows(np.concatenate(pending.pop(lang))), codes, lang, numbering.others or [])

        waiting: Counter = Counter()
        for lang, text in arrow_rows(batches):
            if lang not in numberings:
                numberings[lang] = _Numbering(
                    codes.by_lang.get(lang, {}), None if codes.complete else [], len(codes.words) + 1)
            words = _words(text)
            words.append(_END)
            pending.setdefault(lang, []).append(
                np.fromiter(map(numberings[lang].__getitem__, words), np.int64, len(words)))
            waiting[lang] += len(words)
            if waiting[lang] > 2_000_000:
                yield from flush(lang)
                waiting[lang] = 0
        for lang in list(pending):
            yield from flush(lang)

    return texts.mapInArrow(encode, "key binary, n long")


def _ends(key: bytes) -> list[int]:
    """Where the phrases of two words, three words and so on end in a window's key."""
    ends, at = [], 0
    for _ in range(MAX_WORDS):
        if key[at] == _SPELLED:
            at += 9 + int.from_bytes(key[at + 1:at + 5]) + int.from_bytes(key[at + 5:at + 9])
        elif key[at:at + 3] == b"\0\0\0":
            break
        else:
            at += 3
        ends.append(at)
    return ends[1:]


def count_runs(windows: pa.RecordBatch, least: int) -> Iterator[tuple[bytes, int, int]]:
    """Phrases ``key, words, n`` of a sorted stretch of windows ``key, n``.

    Phrases with fewer than ``least`` occurrences are left out, apart from those of the
    first and the last window, which may go on in the stretches before and after.
    """
    keys, counts = windows.column(0), windows.column(1).to_numpy()
    offsets = np.frombuffer(keys.buffers()[1], np.int32)[keys.offset:keys.offset + len(keys) + 1]
    data = np.frombuffer(keys.buffers()[2], np.uint8)
    heads = data[offsets[:-1, None] + np.arange(_WIDTH)]  # no key is shorter
    ends = np.zeros((len(keys), MAX_WORDS - 1), np.int64)
    for level, at in enumerate(range(6, _WIDTH + 1, 3)):
        ends[:, level] = np.where(heads[:, at - 3:at].any(1), at, 0)
    differ = heads[1:] != heads[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), _WIDTH)  # leading bytes that two neighbours have in common
    long = np.diff(offsets) > _WIDTH
    for i in np.flatnonzero(long).tolist():
        found = _ends(keys[i].as_py())
        ends[i] = found + [0] * (MAX_WORDS - 1 - len(found))
    for i in np.flatnonzero(long[1:] & long[:-1] & (shared == _WIDTH)).tolist():
        shared[i] = len(commonprefix([keys[i].as_py(), keys[i + 1].as_py()]))
    for level in range(MAX_WORDS - 1):
        end = ends[:, level]
        starts = np.flatnonzero(np.r_[True, (end[1:] != end[:-1]) | (shared < end[1:])])
        totals = np.add.reduceat(counts, starts)
        wanted = totals >= least
        wanted[[0, -1]] = True
        for start, n in zip(starts[wanted].tolist(), totals[wanted].tolist()):
            if end[start]:
                yield data[offsets[start]:offsets[start] + end[start]].tobytes(), level + 2, n


def _spelled_out(key: bytes, codes: _Codes) -> tuple[str, str]:
    """The language of a phrase and its words, joined by spaces."""
    lang, words, at = "", [], 0
    while at < len(key):
        if key[at] == _SPELLED:
            start = at + 9
            middle = start + int.from_bytes(key[at + 1:at + 5])
            at = middle + int.from_bytes(key[at + 5:at + 9])
            lang, word = key[start:middle].decode(), key[middle:at]
        else:
            lang, word = codes.words[int.from_bytes(key[at:at + 3]) - 1]
            at += 3
        words.append(word)
    return lang, b" ".join(words).decode("utf-8", "replace")


def frequent_phrases(texts: DataFrame, words: DataFrame, least: int, coded_words: int = CODED_WORDS) -> DataFrame:
    """``lang, phrase, words, f``: all phrases of one to four words that occur ``least`` times or more.

    ``texts`` holds ``lang`` and ``text`` as bytes, ``words`` their word counts ``lang, word, n``.
    """
    spark = texts.sparkSession
    frequent = words.where(F.col("n") >= least)
    codes = _Codes(frequent, coded_words)
    path = scratch_dir(spark, "phrase-windows")
    _count_windows(texts, codes).write.parquet(path)  # ranges are sampled from what is stored
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    windows = spark.read.parquet(path).repartitionByRange(partitions, "key").sortWithinPartitions("key")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (run for batch in batches if batch.num_rows for run in count_runs(batch, least))
        yield from arrow_batches(runs, pa.schema([("key", pa.binary()), ("words", pa.int32()), ("f", pa.int64())]))

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = ((*_spelled_out(key, codes), n, f) for key, n, f in arrow_rows(batches))
        yield from arrow_batches(spelled, pa.schema(
            [("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("f", pa.int64())]))

    phrases = windows.mapInArrow(count, "key binary, words int, f long") \
        .groupBy("key", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least) \
        .mapInArrow(spell, "lang string, phrase string, words int, f long")
    return phrases.unionByName(frequent.select(
        "lang", F.col("word").cast("string").alias("phrase"), F.lit(1).alias("words"), F.col("n").alias("f")))


def mine_phrases(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                 keep_percent: int = 80, top: int = 2000, coded_words: int = CODED_WORDS) -> DataFrame:
    """The ``top`` phrases of two to four words in each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts a phrase, ``l`` and ``r`` the two parts of its weakest cut, and ``n``
    all words of the language.  The score is two million times ``a / (l + r)``, rounded
    down; the lowest of all cuts counts, ties to the earliest.  A phrase is dropped where
    a longer one that holds it occurs ``keep_percent`` per cent as often or more.
    Ties are ranked by count, then by phrase.  A null language is named ``und``; null
    and empty texts have no words.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("binary").alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    words = stored(_word_counts(texts), "word-counts")
    phrases = stored(frequent_phrases(texts, words, least, coded_words), "frequent-phrases")
    split = F.split("phrase", " ")
    cuts = phrases.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")) \
        .select("*", F.array_join(F.slice(split, F.lit(1), F.col("k")), " ").alias("left"),
                F.array_join(F.slice(split, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"))
    counts = phrases.select("lang", "phrase", "f").hint("merge")
    # every part of a frequent phrase is frequent itself
    joined = stored(
        cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]), "phrase-cuts")
    score = F.expr("cast(2000000 as decimal(10,0)) * cast(f as decimal(20,0)) div cast(l + r as decimal(20,0))")
    weakest = joined.select("lang", "phrase", F.col("f").alias("a"), F.struct(score.alias("score"), "k", "l", "r").alias("cut")) \
        .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min("cut").alias("cut"))
    # the most frequent phrase that holds a shorter one is longer by one word
    longer = joined.where("k = words - 1 and k > 1").select("lang", F.col("left").alias("phrase"), "f").unionByName(
        joined.where("k = 1 and words > 2").select("lang", F.col("right").alias("phrase"), "f")) \
        .groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left") \
        .where(F.coalesce(100 * F.col("longer") < keep_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    # one row per language
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two thousand strongest phrases of each language of the documents table."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
