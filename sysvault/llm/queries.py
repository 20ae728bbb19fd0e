"""Ready-made jobs over a folder with the tables documents, labels and embeddings.

Each takes (spark, folder) and returns a result for every row of its table, with digests in
place of long lists so that two runs or two systems are easily compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import token_digests
from .exact_dedup import mark_copies
from .mixing import mix_sources
from .near_dedup import near_duplicates
from .pii import KINDS, find_personal_data
from .quality_cnn import score_quality
from .quality_rules import filter_by_rules
from .secret_scan import BASE, scan_secrets
from .sharding import kd_shards
from .simhash import simhash_groups
from .whitening import whiten

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_file() -> str:
    """The tokenizer's rank file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near equal bytes."""
    shards = kd_shards(_table(spark, folder, "documents"), shards=16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies of every document, and which one stays."""
    return mark_copies(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mix_sources(_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and rule verdict of every document."""
    return filter_by_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded bytes."""
    return token_digests(_table(spark, folder, "documents"), rank_file())


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    found = scan_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", *(f"n_{k}" for k in BASE), F.sha2("base", 256).alias("base_sha256"), "spans")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    found = find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of those with similar ones."""
    return simhash_groups(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight leading components, scaled to unit variance."""
    white = whiten(_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
