"""Pack tokenized documents into training sequences of several context sizes.

Documents are routed to the tier of the smallest context size that holds them.  A
document of the longest size or more fills sequences of its own; what remains of it
joins its tier.  Each tier packs sequences of its own size: the longest waiting piece
that fits comes first, gaps are filled from shorter tiers, and a piece is cut only for
the last gap.  Sequences leave in step groups.  A step holds sequences of one size,
and the same number of ids whatever the size.  The sequences built together are dealt
to steps so that each step's attention cost (the sum of squared piece lengths) is even.

Every task packs its own partition with a bounded pool of waiting pieces, so no
row is shuffled.  What is left at a partition's end goes into sequences whose
lengths are powers of two; no sequence needs padding.  A task that runs again
over the same partition builds the same sequences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.rows import arrow_batches, arrow_rows
from loomstat.llm.word_tokens import WordTokens, tokenizer_path
from loomstat.sources.tables import read_table

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_length", pa.int64()),
    ("step", pa.int64()),
])
#: Bytes of one id.
WIDTH = 4


class TierPacker:
    """Packs pieces ``(doc_id, start, ids, doc_tokens)``, with ids as bytes, into sequences of the ``contexts``' sizes.

    A step has as many ids as ``step_size`` sequences of the longest size, and
    ``steps`` steps are balanced together.
    """

    def __init__(self, contexts: tuple[int, ...], steps: int, step_size: int, first_id: int = 0):
        self.contexts = sorted(contexts)
        self.longest = self.contexts[-1]
        self.steps, self.step_ids = steps, step_size * self.longest
        # one queue for each power of two, which holds the pieces up to that length and over half of it
        self.queues: list[deque] = [deque() for _ in range(self.longest.bit_length())]
        self.waiting = dict.fromkeys(self.contexts, 0)
        self.built: dict[int, list[list[tuple]]] = {}
        self.next_sequence = first_id
        self.next_step = first_id

    def add(self, doc_id: int, ids: bytes) -> Iterator[tuple]:
        """Take one document; yields finished pieces when enough sequences are built."""
        total, start = len(ids) // WIDTH, 0
        while total - start >= self.longest:
            yield from self._build(self.longest, [
                (doc_id, start, ids[start * WIDTH:(start + self.longest) * WIDTH], total)])
            start += self.longest
        if total > start:
            self._wait((doc_id, start, ids[start * WIDTH:], total))
            pool = self.steps * self.step_ids
            for size in self.contexts:
                if self.waiting[size] >= 2 * pool:
                    while self.waiting[size] >= pool:
                        yield from self._build(size, self._fill(size))

    def finish(self) -> Iterator[tuple]:
        """Pack all that still waits, the last ids in sequences of shorter powers of two."""
        for size in reversed(self.contexts):
            while self.waiting[size] and sum(self.waiting.values()) >= size:
                yield from self._build(size, self._fill(size))
        size = self.longest
        while left := sum(self.waiting.values()):
            while size > left:
                size //= 2
            yield from self._build(size, self._fill(size))
        for size in sorted(self.built, reverse=True):
            yield from self._deal(size)

    def _tier(self, length: int) -> int:
        return next(size for size in self.contexts if length <= size)

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // WIDTH
        self.queues[(length - 1).bit_length()].append(piece)
        self.waiting[self._tier(length)] += length

    def _fill(self, size: int) -> list[tuple]:
        taken, gap = [], size
        while gap:
            top = (gap - 1).bit_length()
            queue = next((q for q in range(top, -1, -1) if self.queues[q]
                          and len(self.queues[q][0][2]) <= gap * WIDTH), None)
            if queue is None:  # every waiting piece is too long: cut the shortest
                queue = next(q for q in range(top, len(self.queues)) if self.queues[q])
            doc_id, start, ids, total = self.queues[queue].popleft()
            length = len(ids) // WIDTH
            self.waiting[self._tier(length)] -= length
            if length > gap:
                self._wait((doc_id, start + gap, ids[gap * WIDTH:], total))
                ids, length = ids[:gap * WIDTH], gap
            taken.append((doc_id, start, ids, total))
            gap -= length
        return taken

    def _build(self, size: int, pieces: list[tuple]) -> Iterator[tuple]:
        self.built.setdefault(size, []).append(pieces)
        if len(self.built[size]) * size >= self.steps * self.step_ids:
            yield from self._deal(size)

    def _deal(self, size: int) -> Iterator[tuple]:
        """Number the built sequences of a size and deal them to steps, the costliest first, back and forth."""
        order = sorted(self.built.pop(size, []), key=lambda pieces: -sum(len(p[2]) ** 2 for p in pieces))
        steps = -(-len(order) * size // self.step_ids)
        for i, pieces in enumerate(order):
            turn, place = divmod(i, steps)
            step = self.next_step + (place if turn % 2 == 0 else steps - 1 - place)
            offset = 0
            for doc_id, start, ids, total in pieces:
                length = len(ids) // WIDTH
                yield doc_id, start, length, ids, total, self.next_sequence, offset, size, step
                offset += length
            self.next_sequence += 1
        self.next_step += steps


def pack_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                   contexts: tuple[int, ...] = (512, 1024, 2048), end_id: int = 1, steps: int = 4, step_size: int = 8) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a training sequence.

    ``tokenizer`` is a tokenizer file (by default the word-level BPE file in
    TOKENIZER_DIR) that every executor can read.  ``end_id`` is appended to each
    document.  ``contexts`` are powers of two, the sizes of the sequences.  A null or empty text is a document
    of ``end_id`` alone; equal documents are packed each on their own; an empty
    table gives no rows.  Other columns are not read.

    Columns: doc_id, start (the document's ids before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset (in the
    sequence, without gaps), sequence_length and step.
    """
    if not contexts or any(size < 1 or size & (size - 1) for size in contexts):
        raise ValueError("contexts must be powers of two")
    path = tokenizer_path(tokenizer)
    end = end_id.to_bytes(WIDTH, "little")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.load(path)
        packer = TierPacker(contexts, steps, step_size, first_id=TaskContext.get().partitionId() << 33)

        def pieces() -> Iterator[tuple]:
            for doc_id, text in arrow_rows(batches):
                yield from packer.add(doc_id, tokens.encode(text or "") + end)
            yield from packer.finish()

        yield from arrow_batches(pieces(), PIECES)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                   "sequence_id long, offset long, sequence_length long, step long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the documents table; each piece is identified by the CRC-32 of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_length", "step")
