"""Running daily message counts per (date, host, app), NULL app counting as one value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import number_rows

KEY = ["date", "id_host", "id_app"]


def new_messages(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fact rows of files whose ledger row is still pending (the batch being completed)."""
    pending = ledger.where(~F.col("is_complete")).select(F.col("id").alias("id_file"))
    return facts.join(pending, "id_file", "left_semi")


def daily_delta(messages: DataFrame) -> DataFrame:
    """Count per (UTC date of created_on, id_host, id_app); map-side partial aggregation."""
    return messages.groupBy(F.to_date("created_on").alias("date"), "id_host", "id_app").agg(
        F.count(F.lit(1)).alias("msg_count")
    )


def count_by_app(messages: DataFrame) -> DataFrame:
    """New messages per (day, id_host, id_app) for messages that have an app."""
    d = daily_delta(messages.where(F.col("id_app").isNotNull()))
    return d.withColumnRenamed("date", "day")


def count_without_app(messages: DataFrame) -> DataFrame:
    """New messages without an app per (day, id_host)."""
    d = daily_delta(messages.where(F.col("id_app").isNull()))
    return d.select(F.col("date").alias("day"), "id_host", "msg_count")


def lower_counts(counts: DataFrame, removed: DataFrame) -> DataFrame:
    """Stored counts less the removed messages per key, never below 0."""
    r = removed.select(*[F.col(k).alias(f"_r_{k}") for k in KEY], F.col("msg_count").alias("_gone"))
    same = F.lit(True)
    for k in KEY:
        same = same & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    left = F.greatest(F.col("msg_count") - F.coalesce("_gone", F.lit(0)), F.lit(0))
    return counts.join(r, same, "left").select("id", *KEY, left.cast("bigint").alias("msg_count"))


def merge_counts(counts: DataFrame, delta: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Stored counts plus delta per key (NULL app equal to NULL app); new keys get new ids.

    known: all stored counts, if counts holds only those of the days in delta. New ids lie above theirs.
    """
    s = counts.select(
        F.col("id").alias("_sid"), *[F.col(k).alias(f"_s_{k}") for k in KEY], F.col("msg_count").alias("_sc")
    )
    cond = None
    for k in KEY:
        c = F.col(f"_s_{k}").eqNullSafe(F.col(k))
        cond = c if cond is None else cond & c
    j = s.join(delta, cond, "full_outer")
    key_cols = [F.coalesce(F.col(f"_s_{k}"), F.col(k)).alias(k) for k in KEY]
    total = (F.coalesce(F.col("_sc"), F.lit(0)) + F.coalesce(F.col("msg_count"), F.lit(0))).alias("msg_count")
    merged = j.select(F.col("_sid"), *key_cols, total)
    base = F.coalesce((counts if known is None else known).agg(F.max("id")).scalar(), F.lit(0))
    fresh = merged.where(F.col("_sid").isNull())
    fresh = number_rows(fresh, KEY, base).select(F.col("id").cast("bigint"), *KEY, "msg_count")
    kept = merged.where(F.col("_sid").isNotNull()).select(F.col("_sid").cast("bigint").alias("id"), *KEY, "msg_count")
    return kept.unionByName(fresh)
