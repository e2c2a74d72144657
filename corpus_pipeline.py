"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, with all their columns, and
either leaves some out or, at the end, packs the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyzone.llm import decontamination, language_id, near_duplicates, packing, toxicity
from tidyzone.session import fresh_folder


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents in which no language can be told, as they have no letters."""
    found = language_id.identify(docs, language_id.train(docs))
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    found = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return found.where(F.col("toxicity") < 0.5).select(docs.columns)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.keep_one_per_group(docs, shingle=3, max_bits=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that contain passages of benchmark items."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, items)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all remaining documents in sequences of at most 1,024 tokens."""
    return packing.pack(docs, "doc_id", "text", "$TOKENIZER_DIR/byte_bpe_50k.json", end_id=0)


STAGES = [
    ("language", in_a_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_per_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
