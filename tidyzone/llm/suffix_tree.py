"""Score texts with a probabilistic suffix tree over words, learnt from the whole corpus.

The tree's states are the contexts of one to three words before a word.  A state is kept only
if its own distribution of next words predicts better than that of its suffix, the context
one word shorter, judged on each occurrence with that occurrence left out.  States are smoothed
with their suffix's, and the shortest ones with the root, which holds the counts of single
words.  A word is scored by the longest kept context before it, or else by the root.

All of this follows from the counts of word sequences.  Documents are packed into blocks; a
block sends each of its distinct sequences once, with its own count, to the slice that owns
the sequence, and gets the corpus count back.  Contexts are judged in the same way.  So the
most frequent sequence costs a slice one entry a block, and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidyzone.llm.tokens import in_small_batches
from tidyzone.session import ensure_checkpoint_dir

DEPTH = 3  # words in the longest context
BLOCK_TOKENS = 500_000
SLICE_TOKENS = 1_000_000
LEAST_SLICES = 16
END = b""  # ends every text; no word is empty
SMOOTHING = 1.0  # occurrences that its suffix adds to a state
LEAST_GAIN = 6.0  # natural-log gain from which a context is kept

ASKED = "slice int, block bigint, sequences binary, amounts binary"
ANSWERED = "slice int, block bigint, judged boolean, answers binary, n_words bigint"


def planes(values: np.ndarray) -> bytes:
    """Fixed-width numbers byte by byte, which compresses well, after their size and type."""
    width = values.dtype.itemsize
    data = np.ascontiguousarray(values.view(np.uint8).reshape(-1, width).T).tobytes()
    return f"{len(data)} {values.dtype.str} ".encode() + pa.compress(data, "zstd", asbytes=True)


def from_planes(packed: bytes) -> np.ndarray:
    size, kind, data = packed.split(b" ", 2)
    kind = np.dtype(kind.decode())
    plain = np.frombuffer(pa.decompress(data, int(size), "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(plain.reshape(kind.itemsize, -1).T).reshape(-1).view(kind)


class Block:
    """The word sequences of some documents.

    ``sequences`` holds the distinct ones as sorted hashes, whose lowest two bits tell the
    length less one.  ``at[n]`` gives, for each token, the place there of the ``n + 1`` words
    that end with it; it means nothing for tokens with fewer than ``n`` words before them.
    """

    def __init__(self, row: dict) -> None:
        self.sizes = np.array(row["sizes"], dtype=np.int64)
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.place = np.arange(len(self.owner)) - (np.cumsum(self.sizes) - self.sizes)[self.owner]
        self.train = np.array(row["train"], dtype=bool)[self.owner]
        words = np.frombuffer(row["words"], "<u8")[from_planes(row["codes"])]
        whole, mixed = [], words
        for n in range(DEPTH + 1):
            if n:
                mixed = mixed * np.uint64(0x9E3779B97F4A7C15) ^ np.roll(words, n)
                mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            whole.append((mixed & ~np.uint64(3) | np.uint64(n))[self.place >= n])
        self.sequences, found = np.unique(np.concatenate(whole), return_inverse=True)
        self.at = np.zeros((DEPTH + 1, len(words)), dtype=np.int64)
        self.at[np.arange(DEPTH + 1)[:, None] <= self.place] = found

    def trained(self) -> np.ndarray:
        """How often each sequence occurs in this block's training texts."""
        there = (np.arange(DEPTH + 1)[:, None] <= self.place) & self.train
        return np.bincount(self.at[there], minlength=len(self.sequences))

    def contexts(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """By length: the tokens with such a context, its place, its count and the token's count after it."""
        for length in range(1, DEPTH + 1):
            tokens = np.flatnonzero(self.place >= length)
            context = self.at[length - 1, tokens - 1]
            yield tokens, context, counts[context], counts[self.at[length, tokens]]


def open_contexts(sequences: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Contexts that may be kept; one that occurs once can't predict its only occurrence."""
    return ((sequences & np.uint64(3)) < DEPTH) & (counts > 1)


def questions(block: int, sequences: np.ndarray, amounts: np.ndarray, slices: int) -> Iterator[dict]:
    """One row for each slice that owns some of the sorted ``sequences``."""
    bounds = np.array([(k << 64) // slices for k in range(slices)], dtype=np.uint64)
    cuts = [*np.searchsorted(sequences, bounds), len(sequences)]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            steps = planes(np.diff(sequences[a:b], prepend=np.uint64(0)))
            yield {"slice": k, "block": block, "sequences": steps, "amounts": planes(amounts[a:b])}


def answer(table: pa.Table, judged: bool) -> pa.Table:
    """Each sequence's total over all blocks, or whether it reaches ``LEAST_GAIN``, in the order asked."""
    rows = table.to_pylist()
    asked = [np.cumsum(from_planes(r["sequences"]), dtype=np.uint64) for r in rows]
    amounts = [from_planes(r["amounts"]) for r in rows]
    distinct, at = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(at, np.concatenate(amounts))
    n_words = int((((distinct & np.uint64(3)) == 0) & (totals > 0)).sum())
    made, start = [], 0
    for r, part in zip(rows, asked):
        mine = totals[at[start : start + len(part)]]
        packed = planes(mine >= LEAST_GAIN if judged else mine.astype(np.int64))
        made.append({"slice": r["slice"], "block": r["block"], "judged": judged, "answers": packed})
        made[-1]["n_words"] = 0 if start else n_words
        start += len(part)
    return pa.Table.from_pylist(made, ANSWER_TYPES)


ASK_TYPES = pa.schema(
    [("slice", pa.int32()), ("block", pa.int64()), ("sequences", pa.binary()), ("amounts", pa.binary())]
)
ANSWER_TYPES = pa.schema(
    [
        ("slice", pa.int32()),
        ("block", pa.int64()),
        ("judged", pa.bool_()),
        ("answers", pa.binary()),
        ("n_words", pa.int64()),
    ]
)


def answers(table: pa.Table, judged: bool) -> np.ndarray:
    """What the slices answered to one block, in the order of its sequences."""
    rows = sorted((r["slice"], r["answers"]) for r in table.to_pylist() if r["judged"] == judged)
    parts = [from_planes(packed) for _, packed in rows]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=bool)


def pack_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of about ``BLOCK_TOKENS`` tokens from ``text, train, key``.

    NULL texts count as empty; ASCII letters are lower-cased.
    """
    key_type = docs.schema["key"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 33
        known, codes, sizes, train, keys = {}, [], [], [], []

        def row() -> pa.RecordBatch:
            words = np.fromiter(map(xxh64_intdigest, known), "<u8", len(known)).tobytes()
            flags = np.repeat(np.array(train, dtype=bool), sizes)
            columns = {
                "block": pa.array([block], pa.int64()),
                "n_train": pa.array([int(flags.sum())], pa.int64()),
                "words": pa.array([words], pa.binary()),
                "codes": pa.array([planes(np.concatenate(codes))], pa.binary()),
                "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "train": pa.array([train], pa.list_(pa.bool_())),
                "keys": pa.ListArray.from_arrays([0, len(sizes)], pa.concat_arrays(keys)),
            }
            return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        for part in in_small_batches(batches):
            lists = [[*(text or b"").lower().split(), END] for text in part.column(0).to_pylist()]
            words = [w for x in lists for w in x]
            for word in set(words):
                known.setdefault(word, len(known))
            codes.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            sizes += map(len, lists)
            train += part.column(1).to_pylist()
            keys.append(part.column(2))
            if sum(map(len, codes)) >= BLOCK_TOKENS:
                yield row()
                block += 1
                known, codes, sizes, train, keys = {}, [], [], [], []
        if sizes:
            yield row()

    return docs.mapInArrow(
        packed,
        "block bigint, n_train bigint, words binary, codes binary, sizes array<bigint>, "
        f"train array<boolean>, keys array<{key_type}>",
    )


def score_texts(docs: DataFrame, key: str, text: str, train: Column) -> DataFrame:
    """One row per document: log10 probabilities under the tree and under word counts alone.

    Rows where ``train`` is true are learnt from.  Columns: ``key``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens that occur in training texts), ``train_tokens``, ``score``
    and ``base_score``, which gives a token with count c ``(c + 0.1) / (N + 0.1 * (V + 1))``,
    as the tree's root does.  NULL texts count as empty; ASCII letters are lower-cased;
    repeated rows stay separate.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = docs.select(
        F.col(text).cast("binary").alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"),
        F.col(key).alias("key"),
    )
    blocks = pack_blocks(chosen).checkpoint()
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    n_train, n_all = blocks.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.coalesce(F.sum(size), F.lit(0))).first()
    slices = max(LEAST_SLICES, n_all // SLICE_TOKENS)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                block = Block(row)
                made = questions(row["block"], block.sequences, block.trained(), slices)
                yield from pa.Table.from_pylist(list(made), ASK_TYPES).to_batches()

    asked = blocks.drop("keys").mapInArrow(counted, ASKED)
    counts = asked.groupBy("slice").applyInArrow(lambda t: answer(t, False), ANSWERED).checkpoint()
    n_words = counts.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    norm = n_train + 0.1 * (n_words + 1)

    def gains(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        block, totals = Block(row), answers(right, False)
        root = (totals[block.at[0]] + 0.1) / norm
        suffix, gain = root.copy(), np.zeros(len(totals))
        for tokens, context, total, seen in block.contexts(totals):
            learnt = block.train[tokens] & (total > 1)
            shorter, others = suffix[tokens[learnt]], total[learnt] - 1
            left_out = (seen[learnt] - 1 + SMOOTHING * shorter) / (others + SMOOTHING)
            gain += np.bincount(context[learnt], np.log(left_out / shorter), len(totals))
            suffix[tokens[learnt]] = left_out
        open_ = open_contexts(block.sequences, totals)
        made = questions(row["block"], block.sequences[open_], gain[open_].astype(np.float32), slices)
        return pa.Table.from_pylist(list(made), ASK_TYPES)

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        block, totals = Block(left.drop_columns("keys").to_pylist()[0]), answers(right, False)
        kept = np.zeros(len(totals), dtype=bool)
        kept[open_contexts(block.sequences, totals)] = answers(right, True)
        known = totals[block.at[0]]
        root = (known + 0.1) / norm
        best, state = root.copy(), root.copy()
        for tokens, context, total, seen in block.contexts(totals):
            state[tokens] = (seen + SMOOTHING * state[tokens]) / (total + SMOOTHING)
            best[tokens] = np.where(kept[context], state[tokens], best[tokens])
        n = len(block.sizes)
        columns = {
            "key": left.column("keys").combine_chunks().flatten(),
            "n_tokens": block.sizes,
            "n_known": np.bincount(block.owner, known > 0, n).astype(np.int64),
            "base_score": np.bincount(block.owner, np.log10(root), n),
            "score": np.bincount(block.owner, np.log10(best), n),
        }
        return pa.table(columns)

    by_block = blocks.groupBy("block")
    judged = blocks.drop("keys").groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(gains, ASKED)
    kept = judged.groupBy("slice").applyInArrow(lambda t: answer(t, True), ANSWERED)
    found = by_block.cogroup(counts.unionByName(kept).groupBy("block")).applyInArrow(
        scored, f"key {chosen.dtypes[2][1]}, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return found.select(
        F.col("key").alias(key),
        "n_tokens",
        "n_known",
        F.lit(n_train).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
