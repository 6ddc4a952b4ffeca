"""Packing tokenised documents into fixed-length training sequences.

Documents are placed one by one.  A document goes into the open sequence whose
fill level makes the sum of squared level counts smallest, so no level
collects many half-filled sequences and later documents keep finding a fit.
An array with one entry per fill level holds the counts.  Each task packs the
documents it reads; what it leaves half filled is cut into full sequences and,
for the rest, sequences whose length is a power of two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm import text as tx
from carteira.llm.bpe import BATCH_BYTES, encoder

# Sequence ids of one task start at its partition number times this.
TASK_SEQUENCES = 1 << 36

# A piece: document row, first id within the document, ids, ids in the whole document.
Piece = tuple[object, int, np.ndarray, int]


class LevelPacker:
    """Open sequences by fill level, and the counts that decide where a piece goes."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: defaultdict[int, list[list[Piece]]] = defaultdict(list)
        # What it adds to the sum of squares to bring a sequence to a level, and to take one from it.
        self.enter = np.ones(capacity + 1, dtype=np.int64)
        self.leave = np.full(capacity + 1, np.iinfo(np.int64).max // 4)
        self.enter[capacity] = self.leave[0] = 0

    def count(self, level: int) -> None:
        if 0 < level < self.capacity:
            n = len(self.open[level])
            self.enter[level] = 2 * n + 1
            self.leave[level] = 1 - 2 * n if n else np.iinfo(np.int64).max // 4

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece where it fits best; returns the sequence if that fills it."""
        size = len(piece[2])
        cost = self.enter[size:] + self.leave[: self.capacity + 1 - size]
        level = len(cost) - 1 - int(cost[::-1].argmin())  # the fullest of equally good ones
        sequence = self.open[level].pop() if level else []
        sequence.append(piece)
        self.count(level)
        if level + size == self.capacity:
            return sequence
        self.open[level + size].append(sequence)
        self.count(level + size)
        return None

    def close(self) -> Iterator[list[Piece]]:
        """The half-filled sequences' pieces, cut anew so that nothing is padded."""
        pieces = [p for level in sorted(self.open, reverse=True) for s in self.open[level] for p in s]
        left = sum(len(p[2]) for p in pieces)
        sequence, room = [], 0
        for row, start, ids, total in pieces:
            while len(ids):
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                    left -= room
                part, ids = ids[:room], ids[room:]
                sequence.append((row, start, part, total))
                start, room = start + len(part), room - len(part)
                if not room:
                    yield sequence
                    sequence = []


def pack_documents(
    docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 2
) -> DataFrame:
    """Documents as token ids, packed into sequences of at most ``capacity`` ids.

    ``spec`` is the JSON text of the tokenizer, ``end_id`` the id that ends
    every document.  Returns one row per piece of a document: the id column,
    ``start`` (ids of the document before the piece), ``length``, ``tokens``
    (the ids as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence, gapless from 0).
    Sequences are full, or as long as a power of two, so none needs padding.

    A null or empty text is the end id alone.  Repeated rows are packed each;
    other columns are dropped.  Nothing is shuffled; a task holds only its
    half-filled sequences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer = encoder(shared.value), LevelPacker(capacity)
        number = TaskContext.get().partitionId() * TASK_SEQUENCES
        id_type, done = pa.null(), []

        def batch_of(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            columns: list[list] = [[] for _ in names]
            for sequence in sequences:
                offset = 0
                for row, start, ids, total in sequence:
                    for column, value in zip(columns, (row, start, len(ids), ids.tobytes(), total, number, offset)):
                        column.append(value)
                    offset += len(ids)
                number += 1
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            keys = batch.column(0).to_pylist()
            data, offsets = tx.flat(batch.column(1))
            for i, j in tx.spans(offsets, BATCH_BYTES):
                ids, ends = own.encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                ids = ids.astype("<u4")
                for key, a, b in zip(keys[i:j], ends[:-1].tolist(), ends[1:].tolist()):
                    whole = np.append(ids[a:b], np.uint32(end_id))
                    for start in range(0, len(whole), capacity):
                        full = packer.place((key, start, whole[start : start + capacity], len(whole)))
                        if full:
                            done.append(full)
                if done:
                    yield batch_of(done)
                    done = []
        rest = list(packer.close())
        if rest:
            yield batch_of(rest)

    out = rows.mapInArrow(
        lambda batches: tx.returned(pack(batches)), f"id {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )
    return out.withColumnRenamed("id", id_col)
