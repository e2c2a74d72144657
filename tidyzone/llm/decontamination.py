"""Find benchmark passages in documents with a prefix-filtered join.

Every run of ``width`` words of a benchmark item is a window; a shorter item is one window.
A document can only contain a window if it contains the window's rarest word, so that word
alone is the join key.  Each match fixes where the window would have to start; positions
that don't leave room for it are dropped, and the words there are compared exactly.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidyzone.session import ensure_checkpoint_dir

#: ASCII characters other than letters and digits separate words; all others belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows broadcast at once; larger benchmarks take several passes over the documents.
WINDOWS_AT_ONCE = 100_000


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def item_windows(items: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """``item, passage, size, rare, place``: the distinct windows of each item.

    ``passage`` is the window's words joined by spaces, ``size`` their number, and ``rare``
    the word that the fewest windows have (the longest one of these), at ``place`` (from 0).
    """
    words = F.filter(F.split(ascii_lower(F.col(text)), SEPARATORS), lambda w: w != "")
    split = items.select(F.col(key).alias("item"), words.alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - width + 1, F.lit(1))
    starts = split.select("item", "words", F.explode(F.sequence(F.lit(1), last)).alias("start"))
    window = F.slice("words", F.col("start"), F.lit(width))
    windows = starts.select("item", F.array_join(window, " ").alias("passage")).distinct()
    each = windows.select(
        "item", "passage", F.posexplode(F.split("passage", " ")).alias("place", "word")
    )
    counts = each.groupBy("word").agg(F.count("*").alias("seen"))
    rank = F.struct("seen", (-F.length("word")).alias("short"), "place", "word")
    rarest = each.join(counts, "word").groupBy("item", "passage")
    chosen = rarest.agg(F.min(rank).alias("rarest"), F.count("*").cast("int").alias("size"))
    return chosen.select(
        "item", "passage", "size", F.lower("rarest.word").alias("rare"), "rarest.place"
    )


def occurrences(
    docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str, width: int
) -> DataFrame:
    """``key, text_hash, item, start, size``: each place where a document has an item's window."""
    ensure_checkpoint_dir(docs.sparkSession)
    windows = item_windows(items, item_key, item_text, width).checkpoint()
    blocks = -(-windows.count() // WINDOWS_AT_ONCE) or 1
    words = docs.select(
        F.col(key).alias("key"),
        F.xxhash64(text).alias("text_hash"),
        F.split(text, SEPARATORS).alias("words"),
    )
    spread = words.select("key", "text_hash", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.col("size") <= F.size("words"))
    # Lower-casing every letter finds a superset; the comparison lower-cases ASCII only.
    there = F.when(fits, ascii_lower(F.array_join(F.slice("words", start + 1, F.col("size")), " ")))
    found = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block)
        matches = spread.join(
            F.broadcast(part), (F.lower("word") == F.col("rare")) & (there == F.col("passage"))
        ).select("key", "text_hash", "item", start.alias("start"), "size")
        found = matches if found is None else found.union(matches)
    return found


def contamination(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    width: int = 10,
) -> DataFrame:
    """``key, text_hash, n_hit, items``: the documents that contain benchmark windows.

    ``n_hit`` counts the document's words inside any occurrence, each once, and ``items``
    lists the items found, sorted as text.  ``text_hash`` tells rows with equal keys apart;
    fully repeated rows give one row.  NULL texts and items have no words.
    """
    found = occurrences(docs, items, key, text, item_key, item_text, width)
    spans = found.groupBy("key", "text_hash", "start", "size").agg(
        F.collect_set(F.col("item").cast("string")).alias("items")
    )
    earlier = Window.partitionBy("key", "text_hash").orderBy("start", "size")
    reached = F.max(F.col("start") + F.col("size")).over(
        earlier.rowsBetween(Window.unboundedPreceding, -1)
    )
    fresh = F.col("start") + F.col("size") - F.greatest("start", F.coalesce(reached, "start"))
    marked = spans.withColumn("fresh", F.greatest(fresh, F.lit(0)))
    return marked.groupBy(F.col("key").alias(key), "text_hash").agg(
        F.sum("fresh").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark window."""
    hits = contamination(docs, items, key, text).select(
        F.col(key).alias("_hit_key"), F.col("text_hash").alias("_hit_hash")
    )
    same = F.col(key).eqNullSafe(F.col("_hit_key")) & (F.xxhash64(text) == F.col("_hit_hash"))
    return docs.join(hits, same, "left_anti")
