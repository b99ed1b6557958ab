"""From raw documents to token ids: a corpus prepared for training in five stages.

Each stage gets the documents that the one before it kept, and its result is
written before the next one starts, so a lost executor or a stopped job never
costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.llm import jobs
from routecast.llm.benchmark_overlap import without_benchmark
from routecast.llm.secret_links import without_secrets
from routecast.llm.simhash_groups import one_per_group
from routecast.session import ship_library
from routecast.sources.storage import shared_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity lexicon of the labelled documents rejects."""
    return docs.where(jobs.toxicity_score(spark, docs, data_dir) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles differ in three bits or fewer."""
    return one_per_group(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask the secrets inside texts; the documents stay."""
    clean = without_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts to SentencePiece ids with the byte span of every piece, and decode them again."""
    return jobs.encoded(docs).select("doc_id", "lang", "source", "pieces.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is kept in a new folder of the shared one."""
    ship_library(spark)
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
