"""Jobs over the text, page and vector tables of a data folder.

Each takes (spark, data_dir), reads its tables whole and applies one operator
with production settings. Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.llm.benchmark_overlap import benchmark_overlaps
from routecast.llm.cap_filters import similar_vectors
from routecast.llm.dual_tree_search import ranked_documents
from routecast.llm.neighbour_quality import learn_neighbours, quality
from routecast.llm.page_text import extract_text
from routecast.llm.piece_encoding import encode_pieces
from routecast.llm.resharding import file_shard, reshard
from routecast.llm.secret_links import find_secrets, listed
from routecast.llm.simhash_groups import simhash_groups
from routecast.llm.suffix_repeats import without_repeats
from routecast.llm.token_counts import count_tokens
from routecast.llm.toxic_lexicon import learn_lexicon, toxicity
from routecast.session import ship_library
from routecast.sources.storage import shared_dir, table_path

SHARDS = 16
TOKEN_LIMIT = 512


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """The fold of a document, by a checksum of its id, so that it never changes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more: links, groups and the one to keep."""
    return similar_vectors(_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents, with their place and the share of words that agree."""
    return benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every document in 16 shards of equal bytes, moving as few bytes as possible from the present files.

    The new shards are written under the session's shared folder, in a new
    folder for each run; sizes and checksums are those of the written texts.
    """
    target = f"{shared_dir(spark)}/balanced_shards/{uuid.uuid4().hex}"
    text = F.coalesce("text", F.lit(""))
    return reshard(_table(spark, data_dir, "documents"), file_shard(SHARDS), SHARDS, target).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its most similar labelled ones; a third of the ids is held out from learning."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(3) == 1
    model = learn_neighbours(docs, _table(spark, data_dir, "labels").where(~held_out))
    return _scored(docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), model).alias("score")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the certain ones, and all spans."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda span: span.kind == kind)).cast("long")
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of one training window."""
    text = F.col("text")
    counted = _table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(
            text, _tokenizer("byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256}, _tokenizer("byte_bpe_50k.json")
        ).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_score(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Toxicity of the texts of ``docs``, by a lexicon learned from those of them that are labelled and not held out."""
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    return toxicity(F.col("text"), learn_lexicon(docs, labels))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    score = toxicity_score(spark, docs, data_dir)
    return _scored(docs.select("doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score")))


def _scored(scores: DataFrame) -> DataFrame:
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document; groups join fingerprints that differ in three bits or fewer."""
    groups = simhash_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pieces``: their SentencePiece ids, the byte spans of the pieces and the decoded text."""
    return docs.withColumn("pieces", encode_pieces(F.col("text"), _tokenizer("piece_bpe_32k.model")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and digest of the text they decode to."""
    return encoded(_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("pieces.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("pieces.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.stop - span.start)
    return without_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
