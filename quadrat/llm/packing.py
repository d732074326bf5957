"""Harmonic packing of tokenised documents into training sequences of a fixed capacity.

A piece of length ``n`` belongs to the reciprocal-capacity class ``k = capacity // n``: ``k``
such pieces fill one sequence, whatever their exact lengths. So each worker fills the bins of
its classes with a fixed count of pieces and needs to know nothing of the other workers.
Documents may be cut, so a remainder that would leave its class's slots partly empty is cut at
a slot boundary and its rest goes to a smaller class.

The bins that a worker could not fill are packed again by a few workers; what these leave is
laid end to end, cut where a sequence is full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.llm.common import columns, map_batches, slices, stage
from quadrat.llm.token_ids import token_ids

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
#: Pieces this short are not cut further; the smallest class holds this many to a sequence.
_SMALLEST = 16
#: A slot may stay empty by this share before its piece is cut at a slot boundary.
_SLACK = 1 / 40
#: Pieces from unfilled bins that one worker of the second pass gets.
_PIECES_PER_WORKER = 50_000
_SEQUENCES_PER_WORKER = 1 << 32


@lru_cache(maxsize=1 << 16)
def cut_lengths(tokens: int, capacity: int) -> tuple[int, ...]:
    """Lengths of the pieces that a remainder shorter than ``capacity`` is cut into."""
    lengths = []
    while tokens > _SMALLEST:
        slots = capacity // tokens
        if capacity / slots - tokens <= _SLACK * capacity / slots:
            break
        lengths.append(capacity // (slots + 1))
        tokens -= lengths[-1]
    return (*lengths, tokens) if tokens else tuple(lengths)


class _Bins:
    """One worker's open bins, at most one per class; filled ones become output rows."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def put(self, doc_id: int, start: int, ids: bytes, doc_tokens: int) -> None:
        slots = min(self.capacity // (len(ids) // 4), self.capacity // _SMALLEST)
        pieces = self.open.setdefault(slots, [])
        pieces.append((doc_id, start, ids, doc_tokens))
        if len(pieces) == slots:
            self.close(self.open.pop(slots))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, doc_tokens, self.sequence, offset, ids))
            offset += len(ids) // 4
        self.sequence += 1

    def leave(self) -> None:
        """Hand over what is in unfilled bins, without a sequence."""
        for pieces in self.open.values():
            self.rows += [(d, start, len(ids) // 4, n, None, None, ids) for d, start, ids, n in pieces]

    def lay_out(self) -> None:
        """Lay what is in unfilled bins end to end, cut where a sequence is full."""
        room, pieces = self.capacity, []
        for doc_id, start, ids, doc_tokens in (p for slots in sorted(self.open) for p in self.open[slots]):
            while ids:
                pieces.append((doc_id, start, ids[: 4 * room], doc_tokens))
                taken = len(pieces[-1][2]) // 4
                ids, start, room = ids[4 * taken :], start + taken, room - taken
                if not room:
                    self.close(pieces)
                    room, pieces = self.capacity, []
        if pieces:
            self.close(pieces)

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*rows), _ARROW)] if rows
            else [pa.array([], field.type) for field in _ARROW], schema=_ARROW)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack every id into sequences of ``capacity`` ids.

    Returns one row per piece: its document, where it starts there, its length, the document's
    ids in all, its sequence, its offset there (gapless from 0) and the ids themselves as
    little-endian unsigned 32-bit integers. A document's ids end with ``end_id``; a null or
    empty text is that id alone. Repeated rows and null ids are packed as any other document;
    an empty table gives an empty result. Columns other than doc_id and text are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = token_ids(tokenizer_path), _Bins(capacity, TaskContext.get().partitionId() * _SEQUENCES_PER_WORKER)
        for part in slices(batches):
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist()), strict=True):
                ids += end
                tokens, start = len(ids) // 4, 0
                whole = tokens // capacity
                for length in (capacity,) * whole + cut_lengths(tokens - whole * capacity, capacity):
                    bins.put(doc_id, start, ids[4 * start : 4 * (start + length)], tokens)
                    start += length
            yield bins.batch()
        bins.leave()
        yield bins.batch()

    def refill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = TaskContext.get().partitionId() + (1 << 30)
        bins = _Bins(capacity, worker * _SEQUENCES_PER_WORKER)
        for part in slices(batches, 4096):
            for doc_id, start, ids, tokens in zip(*(part[c].to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")), strict=True):
                bins.put(doc_id, start, ids, tokens)
            yield bins.batch()
        bins.lay_out()
        yield bins.batch()

    texts = columns(docs, doc_id="long", text="string")
    first = stage(map_batches(texts, fill, SCHEMA), "packed")
    left = first.where(F.col("sequence_id").isNull())
    workers = left.count() // _PIECES_PER_WORKER + 1
    again = map_batches(left.repartition(workers, "doc_id", "start").sortWithinPartitions("doc_id", "start"), refill, SCHEMA)
    return first.where(F.col("sequence_id").isNotNull()).unionByName(again)
