"""The corpus operators applied to a folder of tables, one function per query.

Each function takes a session and the folder holding ``<name>.parquet`` tables, runs one
operator over the whole table and returns one row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyzone.llm import (
    decontamination,
    language_id,
    near_duplicates,
    packing,
    repeated_passages,
    suffix_tree,
    token_files,
    toxicity,
    url_filter,
)
from tidyzone.llm.sampling import doc_hash
from tidyzone.session import fresh_folder


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = _read(spark, folder, "documents")
    held_out = doc_hash(F.col("doc_id")) % 5 == 0
    net = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), net)
    return found.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = _read(spark, folder, "documents")
    held_out = doc_hash(F.col("doc_id")) % 5 == 0
    labels = _read(spark, folder, "labels").where(~held_out)
    model = toxicity.train(docs.select("doc_id", "text"), labels)
    found = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in compressed token files, read back."""
    docs = _read(spark, folder, "documents")
    files = fresh_folder(spark, "token-files")
    tokenizer = "$TOKENIZER_DIR/word_bpe_49k.json"
    token_files.write_token_files(docs, files, "doc_id", "text", tokenizer, end_id=2)
    found = token_files.read_token_files(spark, files, "doc_id")
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 1,024 tokens."""
    docs = _read(spark, folder, "documents")
    tokenizer = "$TOKENIZER_DIR/byte_bpe_50k.json"
    pieces = packing.pack(docs, "doc_id", "text", tokenizer, end_id=0)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = _read(spark, folder, "documents")
    groups = near_duplicates.near_duplicate_groups(docs, shingle=3, max_bits=3)
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("group_id").alias("component_id"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words and benchmark items that occur in it."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    hits = decontamination.contamination(docs, _read(spark, folder, "benchmark")).select(
        F.col("doc_id").alias("hit_id"), "text_hash", "n_hit", "items"
    )
    counted = docs.select(
        "doc_id",
        F.xxhash64("text").alias("hash"),
        decontamination.count_words(F.col("text")).alias("n_words"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("hash") == F.col("text_hash"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


#: Hosts and paths whose pages are taken or left out.
SITE_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its own address or another one of the same page."""
    judged = url_filter.judge_urls(_read(spark, folder, "pages"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, learnt from nine tenths of them."""
    docs = _read(spark, folder, "documents")
    held_out = doc_hash(F.col("doc_id")) % 10 == 0
    found = suffix_tree.score_texts(docs, "doc_id", "text", ~held_out)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier already."""
    docs = _read(spark, folder, "documents")
    found = repeated_passages.without_repeats(docs, "doc_id", "text", width=100)
    lengths = F.transform("removed", lambda run: run["end"] - run["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
