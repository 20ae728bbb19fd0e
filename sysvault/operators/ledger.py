"""The import ledger: one row per file fingerprint, pending until its rows are loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import number_rows

LEDGER_COLUMNS = ["id", "file_hash", "is_complete", "inserted_on", "completed_on", "file_path"]


def _lower_path(df: DataFrame, name: str = "_lp") -> DataFrame:
    return df.withColumn(name, F.lower(F.col("file_path")))


def skip_imported_paths(files: DataFrame, ledger: DataFrame, recent: int | None = None) -> DataFrame:
    """Files whose path matches no ledger path ignoring case (complete or pending).

    recent: so many of the newest imports are left out first, by a broadcast of their
    paths. A collector folder holds mostly files that were just imported, so few are left for the join with
    the whole ledger. The result is the same.
    """
    known = ledger.select(F.lower(F.col("file_path")).alias("_lp")).distinct()
    files = _lower_path(files)
    if recent:
        files = files.join(F.broadcast(_lower_path(recent_imports(ledger, recent)).select("_lp")), "_lp", "left_anti")
    return files.join(known, "_lp", "left_anti").drop("_lp")


def recent_imports(ledger: DataFrame, n: int = 100) -> DataFrame:
    """The n complete ledger rows with the largest ids (a distributed top-k)."""
    return (
        ledger.where(F.col("is_complete"))
        .orderBy(F.col("id").desc())
        .limit(n)
        .select("id", "file_hash", "completed_on", "file_path")
    )


def register_files(ledger: DataFrame, candidates: DataFrame, now: dt.datetime) -> DataFrame:
    """New pending ledger rows, one per candidate fingerprint not yet in the ledger.

    candidates has (file_path, file_hash); the smallest path per fingerprint
    (binary order) is registered. New ids continue above the largest id.
    """
    new = (
        candidates.where(F.col("file_hash").isNotNull())
        .groupBy("file_hash")
        .agg(F.min("file_path").alias("file_path"))
        .join(ledger.select("file_hash"), "file_hash", "left_anti")
    )
    base = F.coalesce(ledger.agg(F.max("id")).scalar(), F.lit(0))
    return number_rows(new, ["file_hash"], base).select(
        F.col("id").cast("bigint"),
        "file_hash",
        F.lit(False).alias("is_complete"),
        F.lit(now).cast("timestamp").alias("inserted_on"),
        F.lit(None).cast("timestamp").alias("completed_on"),
        "file_path",
    )


def select_pending(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose fingerprint and path (ignoring case) match a pending ledger row.

    A renamed copy of a finished file, or a second copy of a pending one,
    matches nothing and so loads nothing.
    """
    pending = ledger.where(~F.col("is_complete")).select(
        F.col("id").alias("id_file"), "file_hash", F.lower(F.col("file_path")).alias("_lp")
    )
    return _lower_path(files).join(pending, ["file_hash", "_lp"]).select("file_path", "id_file", "file_hash")


def discard_incomplete(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """What a stopped import left behind: (kind, id) of pending ledger rows and orphaned fact rows."""
    complete = ledger.where(F.col("is_complete")).select(F.col("id").alias("id_file"))
    stale = ledger.where(~F.col("is_complete")).select(F.lit("ledger").alias("kind"), "id")
    orphans = facts.join(complete, "id_file", "left_anti").select(F.lit("fact").alias("kind"), "id")
    return stale.unionByName(orphans)


def mark_complete(ledger: DataFrame, facts: DataFrame, now: dt.datetime) -> DataFrame:
    """Complete and time-stamp pending rows that received at least one fact row."""
    loaded = facts.select(F.col("id_file").alias("id")).distinct().withColumn("_has", F.lit(True))
    j = ledger.join(loaded, "id", "left")
    done = ~F.col("is_complete") & F.coalesce(F.col("_has"), F.lit(False))
    return j.select(
        "id", "file_hash",
        (F.col("is_complete") | done).alias("is_complete"),
        "inserted_on",
        F.when(done, F.lit(now).cast("timestamp")).otherwise(F.col("completed_on")).alias("completed_on"),
        "file_path",
    )
