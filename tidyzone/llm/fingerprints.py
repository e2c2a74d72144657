"""SimHash fingerprints of documents and the search for near ones, in Spark SQL functions.

Every pair of neighbouring words votes on 64 bits with its hash, longer words with more
weight.  Sixteen sums hold the votes of all bits, four 16-bit counters in each, so a vote
costs a few shifts and additions.  To find fingerprints that differ in few bits, tables keyed
by some of the fingerprint's blocks are joined: differing bits can't touch every block.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
FIELDS = 0x0001000100010001
#: Terms counted together: with weights up to 4 their votes fit into 15 bits.
TERMS = 8191


def fingerprints(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` with a ``fingerprint`` (a 64-bit integer) in place of the text.

    Equal texts get equal fingerprints; NULL, empty and blank texts get 0.  Words end at
    white space.  Repeated rows stay separate.
    """
    others = [c for c in texts.columns if c != text]
    kept = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None)
    words = texts.select(
        F.monotonically_increasing_id().alias("_row"),
        kept.alias("_kept"),
        F.split(F.trim(F.col(f"`{text}`")), r"\s+").alias("_words"),
    )
    terms = words.select("_row", "_kept", "_words", F.posexplode_outer("_words").alias("_at", "_word"))
    length = F.length("_word")
    votes = terms.select(
        "_row",
        "_kept",
        F.floor(F.coalesce("_at", F.lit(0)) / TERMS).alias("_part"),
        F.when(length > 0, F.xxhash64("_word", F.get("_words", F.col("_at") + 1))).alias("_term"),
        F.when(length >= 8, 2).when(length >= 4, 1).otherwise(0).alias("_double"),
    )

    has_word = F.col("_term").isNotNull()

    def weighted(vote: Column) -> Column:
        """A vote times 1, 2 or 4; 0 without a word."""
        return F.sum(F.when(has_word, F.call_function("shiftleft", vote, F.col("_double"))).otherwise(0))

    def four_bits(k: int) -> Column:
        field = F.shiftrightunsigned("_term", k).bitwiseAND(F.lit(FIELDS))
        return weighted(field).alias(f"_v{k}")

    sums = votes.groupBy("_row", "_part").agg(
        F.first("_kept").alias("_kept"), weighted(F.lit(1).cast("long")).alias("_all"), *map(four_bits, range(16))
    )

    def bit(k: int) -> Column:
        field = F.shiftrightunsigned(f"_v{k % 16}", k // 16 * 16).bitwiseAND(F.lit(0xFFFF))
        return F.sum(field).alias(f"_b{k}")

    whole = sums.groupBy("_row").agg(
        F.first("_kept").alias("_kept"), F.sum("_all").alias("_all"), *map(bit, range(BITS))
    )

    def set_bit(k: int) -> Column:
        value = (1 << k) - (1 << BITS if k == BITS - 1 else 0)
        return F.when(F.col(f"_b{k}") * 2 > F.col("_all"), F.lit(value).cast("long")).otherwise(
            F.lit(0).cast("long")
        )

    combined = reduce(lambda a, b: a.bitwiseOR(b), map(set_bit, range(BITS)))
    return whole.select(*[F.col(f"_kept.`{c}`").alias(c) for c in others], combined.alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / F.lit(float(BITS))


def near_fingerprints(prints: DataFrame, column: str, max_bits: int = 3) -> DataFrame:
    """``one, other``: all pairs of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    The bits are dealt to ``max_bits + 2`` blocks.  Two of them must be equal, so one table
    for each pair of blocks, keyed by both, holds every such pair; it is verified exactly.
    """
    blocks = max_bits + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]

    def block(i: int) -> Column:
        size = edges[i + 1] - edges[i]
        return F.shiftrightunsigned("one", edges[i]).bitwiseAND(F.lit((1 << size) - 1))

    distinct = prints.select(F.col(column).alias("one")).where(F.col("one").isNotNull()).distinct()
    keys = [F.struct(block(i).alias("x"), block(j).alias("y")) for i, j in combinations(range(blocks), 2)]
    table = distinct.select("one", F.posexplode(F.array(*keys)).alias("table", "key")).select(
        "one", "table", "key.x", "key.y"
    )
    differ = F.bit_count(F.col("one").bitwiseXOR(F.col("other")))
    found = table.join(table.withColumnRenamed("one", "other"), ["table", "x", "y"])
    return found.where((F.col("one") < F.col("other")) & (differ <= max_bits)).select("one", "other").distinct()
