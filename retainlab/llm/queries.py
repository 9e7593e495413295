"""Jobs over a folder of corpus tables: ``job(spark, data_dir) -> DataFrame``.

Each applies one operator of this package to whole tables and reduces its
output to ids, counts and digests that are easy to compare.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.llm import (collocations, contamination, fingerprints, host_rules, packing, pseudonyms, quality,
                           shingle_join, source_divergence, token_files, toxicity, web_archive)
from retainlab.llm.store import new_path

_KEY = "spark.retainlab.pseudonym.key"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms, ``spark.retainlab.pseudonym.key``.

    Without that setting the session draws a key of its own, so pseudonyms of different sessions don't agree.
    """
    if spark.conf.get(_KEY, None) is None:
        spark.conf.set(_KEY, secrets.token_hex(32))
    return spark.conf.get(_KEY)


def host_judgement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return host_rules.judge_documents(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every piece of every document, read back from the buckets."""
    path = new_path(spark, "sequences")
    packing.write_buckets(packing.pack(read(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), end_id=1), path)
    pieces = packing.read_buckets(spark, path)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and checksum of every document's ids, read back from the token files."""
    path = new_path(spark, "token-files")
    token_files.write_tokens(read(spark, data_dir, "documents"), path, tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_files.with_checksum(token_files.read_tokens(spark, path))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from web archives."""
    path = new_path(spark, "archives")
    web_archive.write_archives(read(spark, data_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    return web_archive.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the benchmark."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_passages(documents, read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced."""
    return pseudonyms.pseudonymize(read(spark, data_dir, "documents"), pseudonym_key(spark))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of similar documents it belongs to."""
    return shingle_join.similar_documents(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; from a score of 0.7 on it counts as toxic."""
    scored = toxicity.score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; from a score of 0.7 on it counts as good."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(documents, read(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return source_divergence.audit_sources(read(spark, data_dir, "documents"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language."""
    return collocations.mine_phrases(read(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return fingerprints.near_copies(read(spark, data_dir, "documents"))
