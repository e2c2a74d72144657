"""Files of token ids, compressed with a static range asymmetric numeral system (rANS).

A file part is a row of a Parquet folder: about a million ids with one frequency table that
all blocks of the part share.  A block holds up to 1,024 ids as its own stream of 32-bit
words and starts from its own stored state, the checkpoint, so any block can be decoded
alone; numpy codes all blocks of a part side by side.  Each block has a checksum of its ids.
Spark writes and reads the folder, which makes writing atomic and lets lost tasks rerun.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidyzone.llm.tokens import encoder, in_small_batches

BLOCK = 1024
PART_IDS = 1 << 20
PRECISION = 21  # frequencies of a part add up to 2 ** PRECISION
SMALL_IDS = 1 << 20
LOWEST = np.uint64(1 << 31)  # states stay at or above this
WORD = np.uint64(32)


def distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids, ascending, each id's place among them, and their counts."""
    if ids.max() >= SMALL_IDS:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)  # needs no sorting, but memory up to the largest id
    symbols = np.flatnonzero(counts)
    places = np.zeros(len(counts), dtype=np.int64)
    places[symbols] = np.arange(len(symbols))
    return symbols, places[ids], counts[symbols]


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Shares of ``2 ** PRECISION``, each at least 1, in proportion to ``counts``."""
    total = 1 << PRECISION
    shares = np.maximum(1, counts * (total - len(counts)) // max(1, counts.sum()))
    shares[counts.argmax()] += total - shares.sum()
    return shares.astype("<u4")


@dataclass(frozen=True)
class Part:
    """One encoded part: table, and per block its state, word count and checksum."""

    n_ids: int
    symbols: bytes
    shares: bytes
    states: bytes
    word_counts: bytes
    checksums: bytes
    words: bytes


def encode_part(ids: np.ndarray) -> Part:
    """Encode at least one id."""
    symbols, place, counts = distinct(ids)
    shares = frequencies(counts)
    starts = np.concatenate([[0], np.cumsum(shares[:-1], dtype=np.uint64)]).astype(np.uint64)
    blocks = -(-len(ids) // BLOCK)
    sizes = np.full(blocks, BLOCK)
    sizes[-1] = len(ids) - (blocks - 1) * BLOCK
    grid = np.zeros((blocks, BLOCK), dtype=np.int64)
    grid.reshape(-1)[: len(ids)] = place
    grid = np.ascontiguousarray(grid.T)
    states = np.full(blocks, LOWEST)
    words = np.zeros((BLOCK, blocks), dtype="<u4")
    written = np.zeros((BLOCK, blocks), dtype=bool)
    wide = shares.astype(np.uint64)
    for i in range(BLOCK - 1, -1, -1):
        live = blocks if i < sizes[-1] else blocks - 1
        if not live:
            continue
        x, share = states[:live], wide[grid[i, :live]]
        full = x >= share << np.uint64(63 - PRECISION)
        words[i, :live] = x & np.uint64(0xFFFFFFFF)
        written[i, :live] = full
        x = np.where(full, x >> WORD, x)
        quotient = x // share
        states[:live] = (quotient << np.uint64(PRECISION)) + x - quotient * share + starts[grid[i, :live]]
    sums = [zlib.crc32(ids[k : k + BLOCK].astype("<u4").tobytes()) for k in range(0, len(ids), BLOCK)]
    return Part(
        len(ids),
        symbols.astype("<u4").tobytes(),
        shares.tobytes(),
        states.astype("<u8").tobytes(),
        written.sum(axis=0).astype("<u2").tobytes(),
        np.array(sums, dtype="<u4").tobytes(),
        words.T[written.T].tobytes(),
    )


def decode_part(part: Part, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of blocks ``first`` to ``last`` (exclusive; all by default).

    Raises ``ValueError`` if a block's ids don't match its checksum.
    """
    symbols, shares = np.frombuffer(part.symbols, "<u4"), np.frombuffer(part.shares, "<u4")
    by_slot = np.repeat(np.arange(len(symbols), dtype=np.uint32), shares)
    starts = np.concatenate([[0], np.cumsum(shares[:-1], dtype=np.uint64)]).astype(np.uint64)
    wide = shares.astype(np.uint64)
    counts = np.frombuffer(part.word_counts, "<u2").astype(np.int64)
    last = len(counts) if last is None else last
    at = (np.cumsum(counts) - counts)[first:last]
    words = np.append(np.frombuffer(part.words, "<u4"), np.uint32(0)).astype(np.uint64)
    states = np.frombuffer(part.states, "<u8")[first:last].astype(np.uint64)
    blocks = last - first
    size = min(part.n_ids, last * BLOCK) - (last - 1) * BLOCK
    found = np.zeros((BLOCK, blocks), dtype="<u4")
    mask = np.uint64((1 << PRECISION) - 1)
    for i in range(BLOCK if blocks > 1 else size):
        live = blocks if i < size else blocks - 1
        x = states[:live]
        slot = x & mask
        symbol = by_slot[slot]
        found[i, :live] = symbols[symbol]
        x = wide[symbol] * (x >> np.uint64(PRECISION)) + slot - starts[symbol]
        low = x < LOWEST
        states[:live] = np.where(low, (x << WORD) | words[at[:live]], x)
        at[:live] += low
    ids = found.T.reshape(-1)[: (blocks - 1) * BLOCK + size]
    sums = np.frombuffer(part.checksums, "<u4")[first:last]
    for k, wanted in enumerate(sums.tolist()):
        if zlib.crc32(ids[k * BLOCK : (k + 1) * BLOCK].tobytes()) != wanted:
            raise ValueError(f"block {first + k} of a token file is damaged")
    return ids


PART_COLUMNS = (
    "n_ids long, symbols binary, shares binary, states binary, word_counts binary,"
    " checksums binary, words binary"
)


def write_token_files(
    docs: DataFrame, folder: str, key: str, text: str, tokenizer: str, end_id: int
) -> None:
    """Encode every text, in ascending order of ``key``, into a new folder of parts.

    Each document's ids are followed by ``end_id``; a NULL text counts as empty.  Documents
    are never split between parts: a part ends with the document that fills it, or with
    the partition.  NULL keys come first; rows with equal keys are ordered by a hash of
    their text.  Columns of the files: ``slice`` (in document order) and ``slice_start``
    (ids before the part in its slice), ``keys`` and ``sizes`` of the documents, and the
    encoded ids.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens = encoder(os.path.expandvars(tokenizer))
        end = end_id.to_bytes(4, "little")
        start, held = 0, 0
        keys, bodies = [], []

        def flush(key_type: pa.DataType) -> pa.RecordBatch:
            made = encode_part(np.frombuffer(b"".join(bodies), "<u4"))
            row = {
                "slice": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "slice_start": pa.array([start], pa.int64()),
                "keys": pa.array([keys], pa.list_(key_type)),
                "sizes": pa.array([[len(b) // 4 for b in bodies]], pa.list_(pa.int64())),
                "n_ids": pa.array([made.n_ids], pa.int64()),
            }
            blobs = ("symbols", "shares", "states", "word_counts", "checksums", "words")
            row |= {name: pa.array([getattr(made, name)], pa.binary()) for name in blobs}
            return pa.RecordBatch.from_pydict(row)

        kind = None
        for batch in in_small_batches(batches):
            kind = batch.schema.field(0).type
            for value, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys.append(value)
                bodies.append(tokens.encode(body or "") + end)
                held += len(bodies[-1]) // 4
                if held >= PART_IDS:
                    yield flush(kind)
                    keys, bodies, start, held = [], [], start + held, 0
        if bodies:
            yield flush(kind)

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    order = [F.col("key"), F.xxhash64("text")]
    ordered = chosen.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"slice int, slice_start bigint, keys array<{chosen.dtypes[0][1]}>, sizes array<bigint>, {PART_COLUMNS}"
    ordered.mapInArrow(encoded, schema).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """One row per document: ``key``, ``start``, ``n_tokens`` and ``ids``, decoded from files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    parts = spark.read.parquet(folder)
    # One row per writing task, so the running total and the broadcast stay small.
    slices = parts.groupBy("slice").agg(F.sum("n_ids").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("slice")) - F.col("_n")
    starts = F.broadcast(slices.select("slice", before.alias("_before")))
    placed = parts.join(starts, "slice").withColumn("start", F.col("_before") + F.col("slice_start"))
    kind = dict(parts.dtypes)["keys"].removeprefix("array<").removesuffix(">")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                fields = {name: row[name] for name in Part.__dataclass_fields__}
                ids = memoryview(decode_part(Part(**fields)).tobytes())
                sizes = np.array(row["sizes"], dtype=np.int64)
                ends = np.cumsum(sizes)
                bodies = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": pa.array(row["keys"], batch.schema.field("keys").type.value_type),
                        "start": pa.array(row["start"] + ends - sizes, pa.int64()),
                        "n_tokens": pa.array(sizes, pa.int64()),
                        "ids": pa.array(bodies, pa.binary()),
                    }
                )

    found = placed.mapInArrow(
        decoded, f"key {kind}, start bigint, n_tokens bigint, ids binary"
    )
    return found.withColumnRenamed("key", key)
