"""Prepare a training corpus: drop poor texts, drop copies, mix the sources, tokenise.

STAGES names the steps in order. Each takes (spark, docs, folder), works on all
that the step before it kept, and returns a DataFrame. run() writes every step's
result as Parquet in the session's shared folder and reads it for the next step.
All steps but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sysvault.llm.byte_bpe import encode_texts
from sysvault.llm.exact_dedup import mark_copies
from sysvault.llm.mixing import mix_sources
from sysvault.llm.near_dedup import near_duplicates
from sysvault.llm.quality_cnn import score_quality
from sysvault.llm.queries import rank_file
from sysvault.operators.numbering import number_rows
from sysvault.session import materialize


def _with_row(docs: DataFrame, *others: DataFrame) -> DataFrame:
    """The documents with _row, a number that no two rows share.

    It is the doc_id where that is filled and unique. Of rows that repeat an id one
    keeps it; the others and rows without an id get new numbers above all ids of
    docs and others.
    """
    ident = F.col("doc_id").cast("long")
    unclear = materialize(docs.groupBy(ident.alias("_id")).count().where("count > 1 or _id is null").select("_id"), "unclear-ids")
    if unclear.isEmpty():
        return docs.withColumn("_row", ident)
    last = max(t.agg(F.coalesce(F.max(ident), F.lit(0))).first()[0] for t in (docs, *others))
    filled, repeated = docs.withColumn("_id", ident).where("_id is not null"), unclear.where("_id is not null")
    found = docs.withColumn("_id", ident).where("_id is null").unionByName(filled.join(repeated, "_id", "left_semi"))
    rows = materialize(found.withColumn("_n", F.monotonically_increasing_id()), "unclear-rows")
    owners = rows.where("_id is not null").groupBy("_id").agg(F.min("_n").alias("_n")).withColumnRenamed("_id", "_own")
    numbers = number_rows(rows.select("_n"), ["_n"], F.lit(last), "_new").join(owners, "_n", "left")
    renumbered = rows.join(numbers.select("_n", F.coalesce("_own", "_new").alias("_row")), "_n")
    clear = filled.join(repeated, "_id", "left_anti").withColumn("_row", F.col("_id"))
    return clear.select(*docs.columns, "_row").unionByName(renumbered.select(*docs.columns, "_row"))


def _with_decision(rows: DataFrame, decisions: DataFrame, repeats: str = "1") -> DataFrame:
    """The rows that decisions (doc_id holds _row, one row each) keep, with _times, how often each is kept."""
    kept = decisions.select(F.col("doc_id").alias("_row"), F.expr(repeats).cast("int").alias("_times")).where("_times > 0")
    return rows.join(kept, "_row")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = _with_row(docs, labels)
    scores = score_quality(rows, labels.withColumnRenamed("doc_id", "_row"), id_col="_row")
    return _with_decision(rows, scores.where("predicted = 1")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = _with_row(docs)
    return _with_decision(rows, mark_copies(rows, id_col="_row").where("kept")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    rows = _with_row(docs)
    return _with_decision(rows, near_duplicates(rows, id_col="_row").where("kept")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    rows = _with_row(docs)
    kept = _with_decision(rows, mix_sources(rows, id_col="_row").where("size > 0"), "taken / size")
    return kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and token ids of every document in the mix."""
    return encode_texts(docs, rank_file()).select("doc_id", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("byte BPE", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
