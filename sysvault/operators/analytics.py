"""Read-side analyses over the stored facts, counts and dictionaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ERROR_SEVERITIES = ["emerg", "alert", "crit", "err"]


def _names(dim: DataFrame, name: str) -> DataFrame:
    return dim.select(F.col("id").alias(f"id_{name}"), F.col("name").alias(name))


def messages_in_range(view: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """View rows (with id) whose UTC date is in [first, last]; the day filter prunes partitions."""
    d = F.to_date("created_on")
    return view.where(F.col("day").between(F.lit(first), F.lit(last))).where(d.between(F.lit(first), F.lit(last)))


def search_messages(view: DataFrame, phrase: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """View rows in [start, end) whose lower-cased msg contains the phrase; the day filter prunes partitions."""
    return view.where(F.col("day").between(F.lit(start.date()), F.lit(end.date()))).where(
        (F.col("created_on") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("created_on") < F.lit(end).cast("timestamp_ntz"))
        & F.lower("msg").contains(phrase.lower())
    )


def host_timeline(view: DataFrame, host: str, n: int = 100) -> DataFrame:
    """The n newest rows of one host (exact name), pos 1 = newest; a distributed top-k."""
    top = view.where(F.col("host") == host).orderBy(F.col("created_on").desc(), F.col("id").desc()).limit(n)
    # at most n rows remain
    pos = F.row_number().over(Window.orderBy(F.col("created_on").desc(), F.col("id").desc()))
    return top.select(pos.alias("pos"), "id", "created_on", "severity", "app", "msg")


def severity_daily_counts(facts: DataFrame, severity: DataFrame) -> DataFrame:
    """Messages and distinct hosts per (day, severity)."""
    return (
        facts.join(_names(severity, "severity"), "id_severity")
        .groupBy("day", "severity")
        .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("id_host").alias("hosts"))
    )


def hourly_volume_by_severity(facts: DataFrame, severity: DataFrame) -> DataFrame:
    """A one-hour tumbling count per severity."""
    hour = F.date_trunc("hour", F.col("created_on")).cast("timestamp_ntz")
    return (
        facts.join(_names(severity, "severity"), "id_severity")
        .groupBy(hour.alias("hour"), "severity")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def error_burst_minutes(facts: DataFrame, severity: DataFrame, host: DataFrame, threshold: int = 3) -> DataFrame:
    """(host, minute) with at least threshold error-or-worse messages."""
    sev = _names(severity, "severity").where(F.col("severity").isin(ERROR_SEVERITIES))
    minute = F.date_trunc("minute", F.col("created_on")).cast("timestamp_ntz")
    return (
        facts.join(sev, "id_severity")
        .join(_names(host, "host"), "id_host")
        .groupBy("host", minute.alias("minute"))
        .agg(F.count(F.lit(1)).alias("errors"))
        .where(F.col("errors") >= threshold)
    )


def _seconds(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp")) / 1_000_000


def host_activity_sessions(facts: DataFrame, host: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per host: a new one starts after more than gap_minutes of silence.

    Skew-safe: rows are windowed per (host, hour), never per host, so a host
    holding a large share of all rows is split across many tasks. Each
    (host, hour) yields local segments; a second window over the much smaller
    segment table (per host) joins a segment to the previous one when the gap
    between them is within the limit.
    """
    gap = gap_minutes * 60
    rows = facts.join(_names(host, "host"), "id_host").select(
        "host", "created_on", F.date_trunc("hour", F.col("created_on")).alias("_bucket")
    )
    w = Window.partitionBy("host", "_bucket").orderBy("created_on")
    t = _seconds(F.col("created_on"))
    prev = F.lag(t).over(w)
    brk = (prev.isNull() | ((t - prev) > gap)).cast("int")
    seg = rows.withColumn("_seg", F.sum(brk).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    segments = seg.groupBy("host", "_bucket", "_seg").agg(
        F.min("created_on").alias("start"), F.max("created_on").alias("end"), F.count(F.lit(1)).alias("n")
    )
    w2 = Window.partitionBy("host").orderBy("start", "end")
    prev_end = F.lag(_seconds(F.col("end"))).over(w2)
    new = (prev_end.isNull() | ((_seconds(F.col("start")) - prev_end) > gap)).cast("int")
    sessions = segments.withColumn("_sid", F.sum(new).over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return sessions.groupBy("host", "_sid").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("messages")
    ).drop("_sid")


def template_of(msg: Column) -> Column:
    """msg with every maximal run of ASCII digits replaced by '#'."""
    return F.regexp_replace(msg, "[0-9]+", "#")


def message_templates(facts: DataFrame) -> DataFrame:
    """Messages, distinct hosts and first/last time per number-masked template."""
    return facts.groupBy(template_of(F.col("msg")).alias("template")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("id_host").alias("hosts"),
        F.min("created_on").alias("first_seen"),
        F.max("created_on").alias("last_seen"),
    )


def silent_hosts(facts: DataFrame, host: DataFrame, gap_days: int = 3) -> DataFrame:
    """Known hosts whose last message is older than gap_days before the newest stored message."""
    ref = facts.agg(F.max("created_on")).scalar()
    last = facts.groupBy("id_host").agg(F.max("created_on").alias("last_seen"))
    j = host.join(last, host["id"] == last["id_host"], "left")
    limit = F.timestamp_add("DAY", F.lit(-gap_days), ref)
    return j.where(F.col("last_seen").isNull() | (F.col("last_seen") < limit)).select(
        F.col("id"), F.col("name").alias("host"), "last_seen"
    )


def top_apps_per_day(counts: DataFrame, app: DataFrame, k: int = 3) -> DataFrame:
    """The k apps with the largest daily totals per date; ties by app name."""
    totals = counts.join(_names(app, "app"), "id_app").groupBy("date", "app").agg(F.sum("msg_count").alias("total"))
    w = Window.partitionBy("date").orderBy(F.col("total").desc(), F.col("app").asc())
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "date", "rank", "app", "total"
    )


def volume_anomalies(counts: DataFrame, host: DataFrame, days: int = 14, min_days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Host-days whose volume exceeds mean + sigmas x std of the host's previous `days` dates."""
    vol = counts.join(_names(host, "host"), "id_host").groupBy("id_host", "host", "date").agg(
        F.sum("msg_count").alias("volume")
    )
    w = Window.partitionBy("id_host").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    v = F.col("volume").cast("double")
    out = vol.select(
        "host", "date", "volume",
        F.avg(v).over(w).alias("mean"),
        F.stddev_pop(v).over(w).alias("std"),
        F.count(v).over(w).alias("_n"),
    )
    return out.where((F.col("_n") >= min_days) & (F.col("volume") > F.col("mean") + sigmas * F.col("std"))).drop("_n")


def approx_distinct_apps_per_host(facts: DataFrame, host: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL apps per host with stored rows."""
    est = facts.groupBy("id_host").agg(F.approx_count_distinct("id_app", rsd).cast("double").alias("apps"))
    return est.join(_names(host, "host"), "id_host").select("host", "apps")


def approx_message_length_quantiles(facts: DataFrame, severity: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of msg length (code points) per severity; rows exact."""
    q = F.percentile_approx(F.length("msg"), [0.5, 0.9, 0.99], accuracy)
    return (
        facts.join(_names(severity, "severity"), "id_severity")
        .groupBy("severity")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "severity", "rows",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


CONTENT = ["id_file", "id_facility", "id_severity", "created_on", "id_host", "id_payload_type", "id_app",
           "pid", "msg_id", "msg", "day"]


def repeated_messages(facts: DataFrame) -> DataFrame:
    """Content (every column but id, NULLs equal) stored more than once."""
    return (
        facts.groupBy(*CONTENT)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
        .where(F.col("copies") >= 2)
        .select("first_id", "id_file", "created_on", "id_host", "msg", "copies")
    )


def partition_inventory(facts: DataFrame) -> DataFrame:
    """Rows, distinct hosts and files, first and last time per day partition."""
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id_host").alias("hosts"),
        F.countDistinct("id_file").alias("files"),
        F.min("created_on").alias("first"),
        F.max("created_on").alias("last"),
    )


def dimension_case_collisions(dims: dict[str, DataFrame]) -> DataFrame:
    """Names of the host and app dictionaries that differ only in letter case."""
    out = None
    for d in ["host", "app"]:
        g = (
            dims[d].groupBy(F.lower("name").alias("folded"))
            .agg(F.array_sort(F.collect_list(F.struct("name", "id"))).alias("_e"))
            .where(F.size("_e") >= 2)
            .select(
                F.lit(d).alias("dimension"), "folded",
                F.col("_e.name").alias("names"), F.col("_e.id").alias("ids"),
            )
        )
        out = g if out is None else out.unionByName(g)
    return out


def message_kind(msg: Column) -> Column:
    """The message with every word that holds a digit replaced by #; words end at spaces only."""
    return F.regexp_replace(msg, "[^ ]*[0-9][^ ]*", "#")


def new_message_kinds(added: DataFrame, earlier: DataFrame) -> DataFrame:
    """Kinds of messages in `added` (host, msg, created_on) that their host has none of in `earlier` (host, kind)."""
    kinds = added.groupBy("host", message_kind(F.col("msg")).alias("kind")).agg(
        F.count("*").alias("messages"), F.min("created_on").alias("first_seen"), F.max("created_on").alias("last_seen")
    )
    return kinds.join(earlier, ["host", "kind"], "left_anti")
