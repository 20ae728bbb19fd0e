"""Cleaning of parsed messages: exclusions, timestamps, ids, UTC and validation.

Order matters and follows the loader: exclude, require a timestamp, coerce ids,
repair years (see year_repair), convert to UTC, validate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import lenient_int
from ..functions.text import fold_case
from ..functions.timestamps import to_utc as utc_expr

# Column limits of the staging record, in characters.
LIMITS = {"payload_type": 16, "facility": 64, "severity": 64, "host": 255, "app": 255, "msg": 8096}
NOT_NULL = ["facility", "severity", "host", "payload_type", "msg"]


def excluded(names: Iterable[str]) -> Column:
    """True for a row whose host, or non-empty app, equals a name ignoring case."""
    folded = sorted({n.lower() for n in names})
    if not folded:
        return F.lit(False)
    host_hit = F.coalesce(fold_case(F.col("host")).isin(folded), F.lit(False))
    app_hit = F.coalesce((F.col("app") != "") & fold_case(F.col("app")).isin(folded), F.lit(False))
    return host_hit | app_hit


def where_once(rows: DataFrame, keep: Column) -> DataFrame:
    """Rows for which keep holds, without computing the columns behind it twice.

    Spark moves a filter below the columns it tests and repeats their expressions
    there; for parsed lines that code grows too large to compile. A condition
    that refers to the row's position stays where it is.
    """
    return rows.withColumn("_kept", keep & (F.monotonically_increasing_id() >= 0)).where("_kept").drop("_kept")


def exclude_sources(parsed: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop rows from unwanted hosts or apps; whole names, any case; NULL host or app stays."""
    return where_once(parsed, ~excluded(names))


def require_timestamp(parsed: DataFrame) -> DataFrame:
    """Drop rows that carry no usable timestamp."""
    return where_once(parsed, F.col("local_ts").isNotNull())


def coerce_ids(parsed: DataFrame) -> DataFrame:
    """Add pid and msg_id: PROCID and MSGID as 32-bit integers, NULL when not plain integers."""
    return parsed.withColumn("pid", lenient_int(F.col("proc_id_raw"))).withColumn(
        "msg_id", lenient_int(F.col("msg_id_raw"))
    )


def to_utc(parsed: DataFrame) -> DataFrame:
    """Add created_on: the written wall time minus its offset, zone-less UTC."""
    return parsed.withColumn("created_on", utc_expr(F.col("local_ts"), F.col("offset_min")))


def violation() -> Column:
    """Why a staging row breaks a not-null or length limit (no_host, long_msg, ...), NULL when it does not.

    The first reason is picked by array_compact, a higher-order function, which keeps these checks out of the code
    generated for parsing. Together they exceed the 8,000 bytes that the JVM compiles and run interpreted.
    """
    checks = [(F.col(name).isNull(), f"no_{name}") for name in NOT_NULL]
    checks += [(F.coalesce(F.length(F.col(name)) > n, F.lit(False)), f"long_{name}") for name, n in LIMITS.items()]
    return F.get(F.array_compact(F.array(*[F.when(broken, F.lit(reason)) for broken, reason in checks])), 0)


def flag_files(rows: DataFrame) -> DataFrame:
    """Add reason (per row) and file_rejected (any row of the file has a reason).

    The window is that of `repair_year`, so that both share one shuffle.
    """
    w = Window.partitionBy("file_path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.withColumn("reason", violation()).withColumn(
        "file_rejected", F.max(F.col("reason").isNotNull()).over(w)
    )


def validate_rows(rows: DataFrame, on_violation: str = "file") -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected) by the staging limits.

    on_violation="file" rejects every row of a file that has an offending row,
    "row" only the offending rows. Rejected rows keep their reason.
    """
    flagged = flag_files(rows)
    bad = F.col("file_rejected") if on_violation == "file" else F.col("reason").isNotNull()
    valid = flagged.where(~bad).drop("reason", "file_rejected")
    rejected = flagged.where(bad).drop("file_rejected")
    return valid, rejected


def rejected_files(rejected: DataFrame) -> DataFrame:
    """One row per file of the rejected rows: bad_rows, rejected_rows, first_bad_line."""
    is_bad = F.col("reason").isNotNull()
    return (
        rejected.groupBy("file_path")
        .agg(
            F.count_if(is_bad).alias("bad_rows"),
            F.count(F.lit(1)).alias("rejected_rows"),
            F.min(F.when(is_bad, F.col("line_no"))).alias("first_bad_line"),
        )
        .where(F.col("bad_rows") > 0)
    )
