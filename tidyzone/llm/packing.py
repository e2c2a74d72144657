"""Pack tokenized documents into sequences of bounded length with bounded memory.

Each partition keeps a fixed number of open sequences.  A document's tokens are cut into
full sequences and a remainder; the remainder goes where it fits best.  When it fits
nowhere, the fullest open sequence is topped up with the remainder's head and emitted, so
no sequence that leaves early is padded.  At the end of a partition the open sequences are
merged, and what is left over is cut at powers of two, lengths that need no padding either.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyzone.llm.tokens import encoder, in_small_batches

ID_BYTES = 4
ROWS_AT_ONCE = 2000


class Piece(NamedTuple):
    """Consecutive tokens of one document."""

    key: Any
    doc_tokens: int
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, size: int) -> tuple[Piece, Piece]:
        """The first ``size`` tokens and the rest."""
        at = size * ID_BYTES
        head = Piece(self.key, self.doc_tokens, self.start, self.ids[:at])
        return head, Piece(self.key, self.doc_tokens, self.start + size, self.ids[at:])


class OpenSequences:
    """At most ``slots`` unfinished sequences of up to ``capacity`` tokens."""

    def __init__(self, capacity: int, slots: int) -> None:
        self.capacity, self.slots = capacity, slots
        self.open: list[tuple[int, list[Piece]]] = []  # tokens held, pieces

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document's tokens; yields the sequences that this completes."""
        while len(piece) >= self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        size = len(piece)
        if not size:
            return
        best = max(
            (i for i, (held, _) in enumerate(self.open) if held + size <= self.capacity),
            key=lambda i: self.open[i][0],
            default=None,
        )
        if best is not None:
            held, pieces = self.open.pop(best)
            if held + size == self.capacity:
                yield [*pieces, piece]
            else:
                self.open.append((held + size, [*pieces, piece]))
            return
        if len(self.open) == self.slots:
            fullest = max(range(self.slots), key=lambda i: self.open[i][0])
            held, pieces = self.open.pop(fullest)
            head, piece = piece.cut(self.capacity - held)
            yield [*pieces, head]
        self.open.append((len(piece), [piece]))

    def merge(self) -> Iterator[list[Piece]]:
        """Empty the open sequences into full ones, then into powers of two."""
        pieces = [p for _, held in sorted(self.open, key=lambda x: x[0]) for p in held]
        left, self.open = sum(map(len, pieces)), []
        while left:
            size = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= size
            sequence = []
            while size:
                piece = pieces.pop()
                if len(piece) > size:
                    piece, rest = piece.cut(size)
                    pieces.append(rest)
                sequence.append(piece)
                size -= len(piece)
            yield sequence


def pack(
    docs: DataFrame,
    key: str,
    text: str,
    tokenizer: str,
    end_id: int,
    capacity: int = 1024,
    slots: int = 64,
) -> DataFrame:
    """One row per piece: ``key``, its place in the document and in a sequence, and its ids.

    ``start`` counts the document's tokens before the piece, ``doc_tokens`` all of them with
    the end token; ``offset`` is the place in sequence ``sequence_id``, which has
    ``sequence_length`` tokens.  ``ids`` holds the piece's ids as little-endian unsigned
    32-bit integers.  A NULL text counts as empty and gives one piece with the end token.
    Other columns are not carried.  Sequence numbers are unique but have gaps.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(os.path.expandvars(tokenizer))
        number = TaskContext.get().partitionId() << 36
        windows = OpenSequences(capacity, slots)
        rows: list[tuple] = []
        key_type = None

        def emit(sequence: list[Piece]) -> None:
            nonlocal number
            offset, total = 0, sum(map(len, sequence))
            for p in sequence:
                rows.append((p.key, p.start, len(p), p.doc_tokens, number, offset, total, p.ids))
                offset += len(p)
            number += 1

        def flush() -> pa.RecordBatch:
            key_column, *numbers, ids = zip(*rows)
            rows.clear()
            columns = [pa.array(key_column, key_type), *(pa.array(x, pa.int64()) for x in numbers)]
            names = [name for name, _ in result]
            return pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names)

        for batch in in_small_batches(batches):
            key_type = batch.schema.field(0).type
            for value, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = tokens.encode(body or "") + end
                for sequence in windows.add(Piece(value, len(ids) // ID_BYTES, 0, ids)):
                    emit(sequence)
                if len(rows) >= ROWS_AT_ONCE:
                    yield flush()
        for sequence in windows.merge():
            emit(sequence)
        if rows:
            yield flush()

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    numbers = ("start", "length", "doc_tokens", "sequence_id", "offset", "sequence_length")
    result = [("key", chosen.dtypes[0][1]), *((n, "bigint") for n in numbers), ("ids", "binary")]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in result)
    return chosen.mapInArrow(packed, schema).withColumnRenamed("key", key)
