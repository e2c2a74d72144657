"""Remove every passage of a corpus that occurs earlier, found in suffix arrays.

Two equal strings of the wanted width hold the same anchor: the place whose next few bytes
have the string's smallest hash.  So it is enough to look at the surroundings of anchors,
about one in 35 bytes, and to compare those whose anchors read the same.  Equal surroundings
are told by hash and kept once; where an anchor has different ones, their texts meet in one
task, which sorts the suffixes that start at anchors, forwards and backwards, and reads
repeated strings off neighbours that share a prefix.

Documents are packed into blocks.  A block sends its anchors to the slices that own them and
gets an answer for each.  An anchor with very many different surroundings, as in a line that
opens countless documents, is given up for the single strings around it; these are equal or
not, so they need no sorting and no task ever holds such a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyzone.llm.suffix_array import share_prefix, suffix_array
from tidyzone.llm.suffix_tree import from_planes, planes
from tidyzone.session import ensure_checkpoint_dir

BLOCK_BYTES = 4 << 20
SECTION = 1 << 20  # bytes hashed at once
SLICE_BYTES = 32 << 20  # of text whose anchors one slice owns, about
BUSY = 16  # surroundings of an anchor in one block from which it is reported
HOT = 20_000  # reported surroundings from which an anchor is given up
MOST_HOT = 1_000_000  # anchors given up at most, as each needs this part of all surroundings

ALONE, COPY, SORT = 0, 1, 2
NO_KEY = np.iinfo(np.int64).max  # sorts last
NOTHING = 255

ASK_TYPES = pa.schema([("slice", pa.int32()), ("block", pa.int64()), ("asked", pa.list_(pa.binary()))])
ASKED = "slice int, block bigint, asked array<binary>"
ANSWERED = "slice int, block bigint, stage int, answers binary"


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ values >> np.uint64(32)) * np.uint64(0x9FB21C651E98DF25)


def row_hashes(rows: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each row of bytes.

    Each word is mixed into the hash of those before it.  In a sum of the words' own hashes,
    like changes of two words, as from "der" to "Der", can cancel out.
    """
    width = -(-rows.shape[1] // 8) * 8
    padded = np.zeros((len(rows), width), dtype=np.uint8)
    padded[:, : rows.shape[1]] = rows
    total = mixed(np.full(len(rows), seed, dtype=np.uint64))
    for column in padded.view("<u8").T:
        total = mixed(total ^ column)
    return mixed(total)


def smallest_in_window(values: np.ndarray, size: int) -> np.ndarray:
    done = 1
    while done * 2 <= size:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - size + done], values[size - done :])


def core_of(width: int) -> int:
    """Bytes of an anchor that must read the same: about a third of the width."""
    return max(8, width // 3 // 8 * 8)


def find_anchors(text: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The anchors of all strings of ``width`` bytes that lie within one document."""
    core, found = core_of(width), [np.zeros(0, dtype=np.int64)]
    inside = np.ones(len(text), dtype=bool)
    for start, end in zip([0, *ends], ends):
        inside[max(start, end - width + 1) : end] = False
    low_bits = np.uint64((1 << 21) - 1)
    for start in range(0, len(text) - width + 1, SECTION):
        part = text[start : start + SECTION + width - 1]
        hashes = np.zeros(len(part) - core + 1, dtype=np.uint64)
        words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        for k in range(0, core, 8):
            hashes = (hashes ^ words[k : k + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        # Of equal hashes the first place counts.
        hashes = hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)
        chosen = smallest_in_window(hashes, width - core + 1) & low_bits
        chosen = chosen[inside[start : start + len(chosen)]].astype(np.int64)
        found.append(chosen[np.diff(chosen, prepend=-1) > 0] + start)
    return np.unique(np.concatenate(found))


class Block:
    """Some documents' text, and the distinct surroundings of its anchors as entries.

    Entries are ordered by anchor hash (``names``).  ``first`` is each entry's earliest place,
    as an index of ``begins`` and ``stops``, which bound the surroundings in the text.
    """

    def __init__(self, row: dict, width: int, hot: np.ndarray) -> None:
        self.number, self.width = row["block"], width
        self.sizes, self.keys = from_planes(row["sizes"]), from_planes(row["keys"])
        packed = pa.decompress(row["text"], int(self.sizes.sum()), "zstd", asbytes=True)
        self.text = np.frombuffer(packed, np.uint8)
        self.ends = np.cumsum(self.sizes)
        self.slack = width - core_of(width)
        anchors = from_planes(row["anchors"])
        core = row_hashes(self.rows(anchors, core_of(width)), 1)
        given_up = np.isin(core, hot)
        strings = self.strings_around(anchors[given_up])
        self.anchors = anchors[~given_up]
        around, left, right = self.surroundings(self.anchors)
        whole = row_hashes(around, 2) ^ mixed((left * 256 + right).astype(np.uint64))
        rows = self.rows(strings, width)
        names = np.concatenate([core[~given_up], row_hashes(rows, 3)])
        contents = np.concatenate([whole, row_hashes(rows, 4)])
        self.begins = np.concatenate([self.anchors - left, strings])
        self.stops = np.concatenate([self.anchors + right, strings + width])
        owners = self.keys[np.searchsorted(self.ends, self.begins, side="right")]
        order = np.lexsort((self.begins, owners, contents, names))
        new = np.append(True, np.diff(names[order]).astype(bool) | np.diff(contents[order]).astype(bool))
        self.first = order[new[: len(order)]]
        self.entry = np.zeros(len(order), dtype=np.int64)
        self.entry[order] = np.cumsum(new[: len(order)]) - 1
        self.names, self.contents, self.owners = names[self.first], contents[self.first], owners[self.first]

    @cached_property
    def padded(self) -> np.ndarray:
        edge = np.zeros(2 * self.width, dtype=np.uint8)
        return np.concatenate([edge, self.text, edge])

    def rows(self, places: np.ndarray, size: int, before: int = 0) -> np.ndarray:
        """``size`` bytes of text for each place, from ``before`` bytes ahead of it."""
        shape = (len(self.padded) - size + 1, size)
        return np.ndarray(shape, np.uint8, self.padded, strides=(1, 1))[places + (2 * self.width - before)]

    def surroundings(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes around each anchor, zero beyond its document, and how many lie there on each side."""
        document = np.searchsorted(self.ends, anchors, side="right")
        left = np.minimum(anchors - (self.ends - self.sizes)[document], self.slack)
        right = np.minimum(self.ends[document] - anchors, self.width)
        found = self.rows(anchors, self.slack + self.width, self.slack)
        cut = np.flatnonzero((left < self.slack) | (right < self.width))
        offsets = np.arange(-self.slack, self.width)
        found[cut] *= (offsets >= -left[cut, None]) & (offsets < right[cut, None])
        return found, left, right

    def strings_around(self, anchors: np.ndarray) -> np.ndarray:
        """Starts of all strings that an anchor can stand for."""
        document = np.searchsorted(self.ends, anchors, side="right")
        starts = anchors[:, None] - np.arange(self.slack + 1)
        fits = (starts >= (self.ends - self.sizes)[document, None]) & (
            starts + self.width <= self.ends[document, None]
        )
        return np.unique(starts[fits])

    def questions(self, columns: list[np.ndarray], which: np.ndarray, slices: int) -> Iterator[dict]:
        """One row for each slice that owns some of the chosen entries."""
        bounds = np.array([(k << 64) // slices for k in range(slices)], dtype=np.uint64)
        cuts = [*np.searchsorted(self.names[which], bounds), len(which)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                asked = [planes(np.ascontiguousarray(c[which[a:b]])) for c in columns]
                yield {"slice": k, "block": self.number, "asked": asked}

    def to_sort(self, answers: np.ndarray) -> np.ndarray:
        """Entries whose anchor has others; single strings are equal or not and need no sorting."""
        return np.flatnonzero((answers == SORT) & (self.first < len(self.anchors)))

    def removed(self, answers: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Whether each byte belongs to a string that also starts earlier."""
        change = np.zeros(len(self.text) + 1, dtype=np.int64)
        again = np.ones(len(self.entry), dtype=bool)
        again[self.first] = answers == COPY
        np.add.at(change, self.begins[again], 1)
        np.add.at(change, self.stops[again], -1)
        partly = self.first[self.to_sort(answers)]
        low, high = spans.reshape(-1, 2).T.astype(np.int64)
        known = low != NOTHING
        start = self.anchors[partly[known]] - self.slack
        np.add.at(change, start + low[known], 1)
        np.add.at(change, start + high[known] + self.width, -1)
        return np.cumsum(change[:-1]) > 0


def judge(table: pa.Table) -> pa.Table:
    """For each entry whether an earlier one equals it, or else if its anchor has others."""
    rows = table.to_pylist()
    parts = [[from_planes(x) for x in r["asked"]] for r in rows]
    names, contents, owners = (np.concatenate(x) for x in zip(*parts))
    sizes = [len(p[0]) for p in parts]
    blocks = np.repeat([r["block"] for r in rows], sizes)
    order = np.lexsort((blocks, owners, contents, names))
    names, contents = names[order], contents[order]
    new_name = np.append(True, names[1:] != names[:-1])
    new = new_name | np.append(True, contents[1:] != contents[:-1])
    group = np.cumsum(new_name) - 1
    several = np.bincount(group, new) > 1
    found = np.zeros(len(order), dtype=np.uint8)
    found[order] = np.where(new, np.where(several[group], SORT, ALONE), COPY)
    return answered(rows, np.split(found, np.cumsum(sizes)[:-1]), 0)


def answered(rows: list[dict], answers: list[np.ndarray], stage: int) -> pa.Table:
    made = [
        {"slice": r["slice"], "block": r["block"], "stage": stage, "answers": planes(a)} for r, a in zip(rows, answers)
    ]
    types = [("slice", pa.int32()), ("block", pa.int64()), ("stage", pa.int32()), ("answers", pa.binary())]
    return pa.Table.from_pylist(made, pa.schema(types))


def alike(text: np.ndarray, places: np.ndarray, lengths: range) -> Iterator[np.ndarray]:
    """For each length, a number for each of the sorted places; equal ones go on alike for so many bytes."""
    ordered = suffix_array(text, max(lengths), places)
    own = np.searchsorted(places, ordered)
    for length in lengths:
        numbers = np.zeros(len(places), dtype=np.int64)
        numbers[own] = np.cumsum(~share_prefix(text, ordered, length))
        yield numbers


def compare(table: pa.Table, width: int) -> pa.Table:
    """Where the surroundings of like anchors hold strings that start earlier elsewhere.

    Equal strings hold their anchor at the same offset.  So they are told by what follows the
    anchor and by what precedes it, read backwards: one suffix each, whatever the width.

    The answer has two numbers for each of them: the offsets of its first and last such string.
    """
    slack = width - core_of(width)
    rows = table.to_pylist()
    parts = [[from_planes(x) for x in r["asked"]] for r in rows]
    texts, owners, places, left, right = (np.concatenate(x) for x in zip(*parts))
    sizes = [len(p[1]) for p in parts]
    blocks = np.repeat([r["block"] for r in rows], sizes)
    order = np.lexsort((places, blocks, owners))
    texts = texts.reshape(-1, slack + width)[order].reshape(-1)
    left, right = left[order], right[order]
    anchors = np.arange(len(order)) * (slack + width) + slack
    after = alike(texts, anchors, range(width - slack, width + 1))
    backwards = np.ascontiguousarray(texts[::-1])
    before = [x[::-1] for x in alike(backwards, (len(texts) - anchors)[::-1], range(slack + 1))]
    low, high = np.full(len(order), NOTHING, dtype=np.uint8), np.zeros(len(order), dtype=np.uint8)
    for offset, follows in enumerate(after):
        whole = np.flatnonzero((offset >= slack - left) & (offset <= slack + right - width))
        strings = follows[whole] * (len(order) + 1) + before[slack - offset][whole]
        later = np.ones(len(whole), dtype=bool)
        later[np.unique(strings, return_index=True)[1]] = False
        found = whole[later]
        low[found], high[found] = np.minimum(low[found], offset), offset
    spans = np.zeros((len(order), 2), dtype=np.uint8)
    spans[order] = np.column_stack([low, high])
    return answered(rows, [s.reshape(-1) for s in np.split(spans, np.cumsum(sizes)[:-1])], 1)


def pack_blocks(docs: DataFrame, width: int) -> DataFrame:
    """``block, keys, sizes, text, anchors, n_bytes, busy`` from ``key, text``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 33
        keys, texts, held = [], [], 0

        def row() -> pa.RecordBatch:
            text = b"".join(texts)
            sizes = np.array([len(t) for t in texts], dtype=np.int64)
            anchors = find_anchors(np.frombuffer(text, np.uint8), np.cumsum(sizes), width)
            made = {
                "block": number,
                "keys": planes(np.array([NO_KEY if k is None else k for k in keys], dtype=np.int64)),
                "sizes": planes(sizes),
                "text": pa.compress(text, "zstd", asbytes=True),
                "anchors": planes(anchors),
                "n_bytes": len(text),
            }
            block = Block(made, width, np.zeros(0, dtype=np.uint64))
            names, several = np.unique(block.names, return_counts=True)
            busy = several >= BUSY
            reports = zip(names[busy].astype(np.int64).tolist(), several[busy].tolist())
            made["busy"] = [{"name": n, "several": s} for n, s in reports]
            return pa.RecordBatch.from_pylist([made], schema)

        for batch in batches:
            for key, text in zip(*(batch.column(k) for k in range(2))):
                keys.append(key.as_py())
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held >= BLOCK_BYTES:
                    yield row()
                    number += 1
                    keys, texts, held = [], [], 0
        if keys:
            yield row()

    report = pa.list_(pa.struct([("name", pa.int64()), ("several", pa.int64())]))
    binaries = [(name, pa.binary()) for name in ("keys", "sizes", "text", "anchors")]
    schema = pa.schema([("block", pa.int64()), *binaries, ("n_bytes", pa.int64()), ("busy", report)])
    return docs.mapInArrow(
        packed,
        "block bigint, keys binary, sizes binary, text binary, anchors binary, n_bytes bigint, "
        "busy array<struct<name bigint, several bigint>>",
    )


def answers_of(table: pa.Table, stage: int) -> np.ndarray:
    """What the slices answered to one block in a stage, in the order of its questions."""
    rows = sorted((r["slice"], r["answers"]) for r in table.to_pylist() if r["stage"] == stage)
    return np.concatenate([np.zeros(0, dtype=np.uint8), *(from_planes(a) for _, a in rows)])


def without_repeats(docs: DataFrame, key: str, text: str, width: int = 100, hot: int = HOT) -> DataFrame:
    """``key, n_bytes, removed, kept``: every document without what stands earlier already.

    A byte goes if it belongs to a string of ``width`` bytes (24 to 250) that also starts
    earlier: in a document with a smaller key, or earlier in the same one.  Strings are judged
    on the input, not on what is left, and never reach across documents.  ``removed`` lists the
    runs of removed bytes as ``start`` and ``end``; ``kept`` holds the bytes that stay.

    Keys are integers; NULL ones come last, and documents with equal keys follow each other in
    any fixed order.  A NULL text counts as empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    blocks = pack_blocks(chosen, width).checkpoint()
    total = blocks.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    slices = max(16, total // SLICE_BYTES)
    least = max(hot, total // 32 // MOST_HOT)
    reports = blocks.select(F.inline("busy")).groupBy("name").agg(F.sum("several").alias("several"))
    names = [r["name"] for r in reports.where(F.col("several") >= least).select("name").collect()]
    given_up = np.array(names, dtype=np.int64).astype(np.uint64)
    unread = blocks.drop("n_bytes", "busy")

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                block = Block(batch.slice(k, 1).to_pylist()[0], width, given_up)
                columns = [block.names, block.contents, block.owners]
                made = block.questions(columns, np.arange(len(block.names)), slices)
                yield from pa.Table.from_pylist(list(made), ASK_TYPES).to_batches()

    def surroundings(left: pa.Table, right: pa.Table) -> pa.Table:
        block = Block(left.to_pylist()[0], width, given_up)
        which = block.to_sort(answers_of(right, 0))
        places = block.anchors[block.first[which]]
        texts, before, after = block.surroundings(places)
        bounds = np.array([(k << 64) // slices for k in range(slices)], dtype=np.uint64)
        cuts = [*np.searchsorted(block.names[which], bounds), len(which)]
        made = []
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                columns = [texts[a:b].reshape(-1), block.owners[which[a:b]], places[a:b], before[a:b], after[a:b]]
                made.append({"slice": k, "block": block.number, "asked": [planes(c) for c in columns]})
        return pa.Table.from_pylist(made, ASK_TYPES)

    def cleaned(left: pa.Table, right: pa.Table) -> pa.Table:
        block = Block(left.to_pylist()[0], width, given_up)
        gone = block.removed(answers_of(right, 0), answers_of(right, 1))
        rows = []
        for own, size, end in zip(block.keys.tolist(), block.sizes.tolist(), block.ends.tolist()):
            mine = gone[end - size : end]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]))).reshape(-1, 2).tolist()
            kept = block.text[end - size : end][~mine].tobytes()
            runs = [{"start": a, "end": b} for a, b in edges]
            rows.append({"key": None if own == NO_KEY else own, "n_bytes": size, "removed": runs, "kept": kept})
        return pa.Table.from_pylist(rows, RESULT_TYPES)

    judged = unread.mapInArrow(asked, ASKED).groupBy("slice").applyInArrow(judge, ANSWERED).checkpoint()
    by_block = unread.groupBy("block")
    pieces = by_block.cogroup(judged.groupBy("block")).applyInArrow(surroundings, ASKED)
    compared = pieces.groupBy("slice").applyInArrow(lambda t: compare(t, width), ANSWERED)
    found = by_block.cogroup(judged.unionByName(compared).groupBy("block")).applyInArrow(
        cleaned, "key long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
    )
    return found.withColumnRenamed("key", key)


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
RESULT_TYPES = pa.schema([("key", pa.int64()), ("n_bytes", pa.int64()), ("removed", RUNS), ("kept", pa.binary())])
