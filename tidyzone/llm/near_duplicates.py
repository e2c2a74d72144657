"""Near-duplicate groups from SimHash fingerprints, joined by their bit counts.

A fingerprint's 64 bits are read as 32 segments of two bits, and each segment is replaced by
its number of set bits.  The Manhattan distance between two such vectors never exceeds the
number of differing bits, so fingerprints within the wanted distance lie in the same or in
neighbouring cells of a grid over these counts.  Candidates from the grid are verified on
the fingerprints themselves, and linked fingerprints form groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidyzone.llm.components import components
from tidyzone.session import ensure_checkpoint_dir

SEGMENTS = 32
SEED = 42
#: Shingles hashed at once; bounds memory for very long texts.
CHUNK = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """Bits set in over half of the XXH64 hashes of a text's word shingles, as a signed integer.

    ASCII letters are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = list(zip(starts, ends[min(shingle, len(words)) - 1 :]))
    votes = np.zeros(64, dtype=np.int64)
    for k in range(0, len(spans), CHUNK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans[k : k + CHUNK]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(spans), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """``simhash`` of a text column; NULL counts as empty."""

    @F.pandas_udf("long")
    def computed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(bytes(x or b""), shingle) for x in batch], dtype="int64")

    return computed(text.cast("binary"))


def links(prints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """``one, other``: pairs of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    The segments are dealt to ``max_bits // 2 + 1`` grids, at least two.  Counts of two fingerprints within
    the distance can't differ by 2 or more in every grid, so in one of them they share a cell
    or are one step apart; every fingerprint looks in its own cell and the next ones up.
    """
    grids = max(2, max_bits // 2 + 1)
    width = -(-SEGMENTS // grids)
    distinct = prints.select(F.col(column).alias("print")).distinct()
    cells = []
    for grid in range(grids):
        part = F.shiftrightunsigned("print", 2 * width * grid).bitwiseAND(F.lit((1 << 2 * width) - 1))
        # Each two-bit field becomes the number of its set bits.
        cells.append(part - F.shiftrightunsigned(part, 1).bitwiseAND(F.lit(0x5555555555555555)))
    homes = distinct.select("print", F.posexplode(F.array(*cells)).alias("grid", "cell"))
    steps = F.array(*[F.lit(1 << 2 * k).cast("long") for k in range(width)])
    free = F.filter(steps, lambda s: F.col("cell").bitwiseAND(s * 2) == 0)
    # A field holding 2 has its upper bit set and can't grow.
    near = F.concat(F.array(F.col("cell")), F.transform(free, lambda s: F.col("cell") + s))
    probes = homes.select(F.col("print").alias("one"), "grid", F.explode(near).alias("cell"))
    differ = F.bit_count(F.col("one").bitwiseXOR(F.col("other")))
    found = probes.join(homes.withColumnRenamed("print", "other"), ["grid", "cell"]).where(
        (F.col("one") != F.col("other")) & (differ <= max_bits)
    )
    return found.select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).distinct()


def hashed_texts(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key, text_hash, fingerprint`` of every document, computed once."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select(
        F.col(key).alias("key"),
        F.xxhash64(text).alias("text_hash"),
        fingerprint(F.col(text), shingle).alias("fingerprint"),
    ).checkpoint()


def linked_prints(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """``fingerprint, component, first``: each fingerprint's group and its smallest ``first``."""
    firsts = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
    joined = components(links(prints, "fingerprint", max_bits), "one", "other")
    named = firsts.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return named.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``key, text_hash, fingerprint, group_id``: one row per document, copies included.

    ``group_id`` is the smallest key reachable over fingerprints that differ in at most
    ``max_bits`` bits; texts without words share a fingerprint and so a group.  NULL keys
    are never a group's id unless it has no other.  ``text_hash`` tells rows with equal keys
    apart.
    """
    prints = hashed_texts(docs, key, text, shingle)
    named = linked_prints(prints, F.col("key"), max_bits)
    firsts = named.groupBy("component").agg(F.min("first").alias("group_id"))
    groups = named.join(firsts, "component").select("fingerprint", "group_id")
    return prints.join(groups, "fingerprint").select(
        F.col("key").alias(key), "text_hash", "fingerprint", "group_id"
    )


def keep_one_per_group(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest key.

    Keys may be NULL, which come last, or repeat: groups are told apart by their fingerprints,
    and documents with equal keys by their texts.
    """
    prints = hashed_texts(docs, key, text, shingle)
    place = F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_hash")
    firsts = linked_prints(prints, place, max_bits).groupBy("component").agg(F.min("first").alias("first"))
    kept = firsts.select(F.col("first.key").alias("_kept"), F.col("first.text_hash").alias("_kept_hash"))
    same = F.col(key).eqNullSafe(F.col("_kept")) & (F.col("_text_hash") == F.col("_kept_hash"))
    found = docs.withColumn("_text_hash", F.xxhash64(text)).join(kept, same, "left_semi")
    # Rows equal in key and text are copies within one group.
    return found.dropDuplicates([key, "_text_hash"]).drop("_text_hash")
