"""Ready-made jobs over a folder of warehouse tables.

Each job takes (spark, folder) where the folder holds the loader's Parquet
tables (log_lines, log_files, import_ledger, msg_fact, msg_daily, dim_*), and
returns a DataFrame. The parameters are the deployment's settings below.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ImportOptions
from ..functions.text import takes_file
from ..operators.analytics import (
    approx_distinct_apps_per_host, approx_message_length_quantiles, dimension_case_collisions,
    error_burst_minutes, host_activity_sessions, message_kind, new_message_kinds, host_timeline, hourly_volume_by_severity,
    message_templates, messages_in_range, partition_inventory, repeated_messages, search_messages,
    severity_daily_counts, silent_hosts, top_apps_per_day, volume_anomalies,
)
from ..operators.clean import coerce_ids, exclude_sources, rejected_files, to_utc, validate_rows
from ..operators.clustering import template_clusters
from ..operators.counts import count_by_app, count_without_app, new_messages
from ..operators.dimensions import check_references, encode_messages, message_view, stats_view, upsert_dimensions
from ..operators.incidents import hosts_failing_together, logins_after_failures
from ..operators.ledger import recent_imports, select_pending
from ..operators.parse import decode_priority, parse_messages, parse_rfc3164, parse_rfc5424, structured_data_values
from ..operators.reports import (
    duplicate_files, future_dated, import_report, late_rows, ledger_reconcile, reconcile_counts,
    unparsed_lines, year_repair_audit,
)
from ..operators.retention import cutoff_value, distinct_days, retention_cutoff
from ..plans.choose import candidate_files, choose_files, to_load
from ..plans.importer import added_rows, import_batch, oldest_kept_day, recover_rejected
from ..plans.sequential import import_by_day
from ..plans.staging import batch_rows, repaired_rows, staged_rows, timed_rows
from ..plans.upkeep import (
    add_names, add_pending_counts, clear_incomplete, complete_files, expire_days, purge_sources, register_new_files,
    reload_files, remove_double_loads,
)
from ..plans.warehouse import Warehouse
from ..session import fresh_dir, materialize, spread
from ..sinks.facts import read_partitioned, write_partitioned
from ..sources.files import discover_files, drop_empty_files, fingerprint_files
from ..sources.tables import Tables

# Deployment settings of the jobs below.
EXCLUDE = frozenset({"NAS01", "cron"})
MAX_DAYS = 90
REPORT_DAYS = 14
NOW = dt.datetime(2025, 2, 9, 6, 0, 0, tzinfo=dt.timezone.utc)
OPTIONS = ImportOptions(exclude=EXCLUDE, max_days=MAX_DAYS, now=NOW)


def daily_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per UTC day, host and app straight from the raw lines, nothing stored.

    Exclusions, year repair and a 14-day retention over the days present. The
    counts are aggregated and written first, so the cutoff is taken over
    the small result instead of re-running the parse.
    """
    t = Tables(spark, folder)
    lines = t.log_lines.where(takes_file(F.col("file_path"), OPTIONS.pattern))
    rows = staged_rows(lines, OPTIONS)
    counts = (
        rows.groupBy(F.to_date("created_on").alias("day"), "host", "app")
        .agg(F.count(F.lit(1)).alias("msg_count"))
        .transform(lambda d: materialize(d, "daily-counts"))
    )
    cutoff = cutoff_value(counts.select("day"), REPORT_DAYS)
    return counts.where(F.col("day") >= cutoff)


# ---------------------------------------------------------------- helpers

REPORT_RANGE = (dt.date(2024, 10, 20), dt.date(2024, 10, 21))
SEARCH_PHRASE = "failed password"
SEARCH_WINDOW = (dt.datetime(2024, 10, 1), dt.datetime(2024, 11, 1))
TIMELINE_HOST, TIMELINE_N = "fw-edge-01", 100
TOP_K = 3
SILENT_GAP_DAYS = 3
BURST_THRESHOLD = 3
SESSION_GAP_MINUTES = 30
EXPIRE_DAYS = 60
RECENT_N = 100
LONG_DAYS = 180


def _listed(t: Tables) -> DataFrame:
    """Listed collector files the import may take (pattern, not .gz)."""
    return discover_files(t.log_files, OPTIONS.pattern)


def _view(t: Tables, keep_id: bool = True) -> DataFrame:
    return message_view(t.msg_fact, t.dims(), keep_id=keep_id)


def _batch(spark: SparkSession, t: Tables) -> tuple[DataFrame, DataFrame]:
    """(rows, chosen): what an import would load before retention, written once.

    Pending ledger rows are discarded first, as the import does; rows carry id_file.
    """
    ledger = t.import_ledger.where(F.col("is_complete"))
    chosen = to_load(materialize(choose_files(t.log_files, t.log_lines, ledger, OPTIONS, NOW), "chosen"))
    sel = t.log_lines.join(chosen.select("file_path"), "file_path", "left_semi")
    rows = batch_rows(sel, OPTIONS).join(chosen.select("file_path", "id_file"), "file_path")
    return materialize(rows, "batch-rows"), chosen


def _cutoff(t: Tables, rows: DataFrame, max_days: int = MAX_DAYS):
    days = [r["day"] for r in t.msg_fact.select("day").distinct().collect()]
    days += [r["d"] for r in rows.select(F.to_date("created_on").alias("d")).distinct().collect()]
    return oldest_kept_day(days, max_days)


def _retained(t: Tables, rows: DataFrame) -> DataFrame:
    c = _cutoff(t, rows)
    return rows.where(F.col("created_on") >= F.lit(c).cast("timestamp_ntz")) if c else rows


# ---------------------------------------------------------------- parsing and cleaning


def parse_rfc5424_job(spark: SparkSession, folder: str) -> DataFrame:
    """RFC 5424 header fields of every line that is RFC 5424."""
    return parse_rfc5424(spread(Tables(spark, folder).log_lines))


def structured_data_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Structured data of every RFC 5424 line, one value per row."""
    return structured_data_values(spread(Tables(spark, folder).log_lines))


def parse_rfc3164_job(spark: SparkSession, folder: str) -> DataFrame:
    """RFC 3164 header fields of every line that is RFC 3164 (year from the file name)."""
    return parse_rfc3164(spread(Tables(spark, folder).log_lines), OPTIONS.default_year)


def decode_priority_job(spark: SparkSession, folder: str) -> DataFrame:
    """PRI, facility and severity of every line opening with <PRI>."""
    return decode_priority(spread(Tables(spark, folder).log_lines))


def parse_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line parsed and labelled rfc5424, rfc3164 or unknown."""
    return parse_messages(spread(Tables(spark, folder).log_lines), OPTIONS.default_year).drop("pri")


def exclude_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines kept after dropping the excluded hosts and apps."""
    p = parse_messages(spread(Tables(spark, folder).log_lines), OPTIONS.default_year)
    return exclude_sources(p, OPTIONS.exclude).select("file_path", "line_no", "host", "app")


def require_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kept, timed lines with their written time and offset."""
    return timed_rows(Tables(spark, folder).log_lines, OPTIONS).select("file_path", "line_no", "local_ts", "offset_min")


def coerce_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """PROCID and MSGID as integers for every RFC 5424 or RFC 3164 line."""
    p = coerce_ids(parse_messages(spread(Tables(spark, folder).log_lines), OPTIONS.default_year))
    return p.where(F.col("payload_type") != "unknown").select(
        "file_path", "line_no", "proc_id_raw", "msg_id_raw", "pid", "msg_id")


def to_utc_job(spark: SparkSession, folder: str) -> DataFrame:
    """UTC time of every timed line, no year repair."""
    p = parse_messages(spread(Tables(spark, folder).log_lines), OPTIONS.default_year)
    return to_utc(p).where(F.col("created_on").isNotNull()).select(
        "file_path", "line_no", "local_ts", "offset_min", "created_on")


def repair_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Year repair decisions of every kept, timed line."""
    r = repaired_rows(Tables(spark, folder).log_lines, OPTIONS)
    return r.select("file_path", "line_no", "written_ts", "local_ts", "offset_min", "rule")


def validate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files with a row that breaks the staging limits; their rows are kept apart with the reasons."""
    _, rejected = validate_rows(timed_rows(Tables(spark, folder).log_lines, OPTIONS))
    return rejected_files(materialize(rejected, "rejected-rows"))


def stage_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean staging rows, tagged with the file fingerprint, of every listed non-empty file."""
    t = Tables(spark, folder)
    files = fingerprint_files(drop_empty_files(_listed(t)), t.log_lines, OPTIONS.prefix_bytes)
    files = materialize(files.select("file_path", "file_hash"), "staged-files")
    sel = t.log_lines.join(files.select("file_path"), "file_path", "left_semi")
    rows = staged_rows(sel, OPTIONS).join(files, "file_path")
    return rows.select("file_path", "line_no", "file_hash", "facility", "severity", "created_on", "host",
                       "payload_type", "app", "pid", "msg_id", "msg")


# ---------------------------------------------------------------- files and ledger


def discover_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files named like collector files, archives left out."""
    return _listed(Tables(spark, folder)).select("file_path", "size_bytes", "modified_at")


def drop_empty_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listed collector files that are neither empty nor missing."""
    return drop_empty_files(_listed(Tables(spark, folder))).select("file_path", "size_bytes", "modified_at")


def fingerprint_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-1 of the first 32 KiB of every listed, non-empty collector file."""
    t = Tables(spark, folder)
    files = drop_empty_files(_listed(t))
    return fingerprint_files(files, t.log_lines, OPTIONS.prefix_bytes).select("file_path", "size_bytes", "file_hash")


def skip_imported_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Collector files whose path the ledger does not know, ignoring case."""
    t = Tables(spark, folder)
    return candidate_files(t.log_files, t.import_ledger, OPTIONS).select("file_path", "size_bytes", "modified_at")


def register_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register new files in a store seeded with the tables; the ledger rows added."""
    t = Tables(spark, folder)
    return register_new_files(_store(spark, t), t.log_files, t.log_lines, OPTIONS)


def select_pending_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files whose fingerprint and path match a pending ledger row."""
    t = Tables(spark, folder)
    files = fingerprint_files(drop_empty_files(_listed(t)), t.log_lines, OPTIONS.prefix_bytes)
    return select_pending(files, t.import_ledger)


def recent_imports_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest completed imports, as preloaded at start-up."""
    return recent_imports(Tables(spark, folder).import_ledger, RECENT_N)


def discard_incomplete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete what a stopped import left in a store seeded with the tables; the rows deleted."""
    return clear_incomplete(_store(spark, Tables(spark, folder)))


def mark_complete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Complete pending files in a store seeded with the tables; its ledger afterwards."""
    return complete_files(_store(spark, Tables(spark, folder)), NOW)


def duplicate_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files sharing a fingerprint, and which one an import keeps."""
    t = Tables(spark, folder)
    files = fingerprint_files(drop_empty_files(_listed(t)), t.log_lines, OPTIONS.prefix_bytes)
    return duplicate_files(files)


def ledger_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows against the directory listing, plus unregistered files."""
    t = Tables(spark, folder)
    return ledger_reconcile(t.import_ledger, _listed(t))


# ---------------------------------------------------------------- batch rows, retention, encoding


def distinct_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """UTC days of the rows an import would load, with row counts."""
    rows, _ = _batch(spark, Tables(spark, folder))
    return distinct_days(rows)


def retention_cutoff_job(spark: SparkSession, folder: str) -> DataFrame:
    """The oldest kept day over stored and new days, and how many days there are."""
    t = Tables(spark, folder)
    rows, _ = _batch(spark, t)
    days = t.msg_fact.select("day").unionByName(rows.select(F.to_date("created_on").alias("day")))
    return retention_cutoff(days, MAX_DAYS)


def filter_retained_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch row with kept = on or after the cutoff day."""
    t = Tables(spark, folder)
    rows, _ = _batch(spark, t)
    c = _cutoff(t, rows)
    return rows.select("file_path", "line_no", "created_on",
                       (F.col("created_on") >= F.lit(c).cast("timestamp_ntz")).alias("kept"))


def upsert_dimensions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add the retained batch rows' names to a store seeded with the tables; its dictionaries afterwards."""
    t = Tables(spark, folder)
    rows, _ = _batch(spark, t)
    dims = add_names(_store(spark, t), _retained(t, rows))
    out = None
    for d, df in dims.items():
        x = df.select(F.lit(d).alias("dimension"), "id", "name")
        out = x if out is None else out.unionByName(x)
    return out


def encode_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Retained batch rows as fact rows: dictionary ids and ledger ids."""
    t = Tables(spark, folder)
    rows, chosen = _batch(spark, t)
    kept = _retained(t, rows).drop("id_file")
    dims = {d: materialize(x, f"dim-{d}") for d, x in upsert_dimensions(t.dims(), kept).items()}
    enc = encode_messages(kept, dims, chosen)
    return enc.select("file_path", "line_no", "id_file", "id_facility", "id_severity", "created_on", "id_host",
                      "id_payload_type", "id_app", "pid", "msg_id", "msg")


def late_rows_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, batch rows that retention drops as too old."""
    t = Tables(spark, folder)
    rows, _ = _batch(spark, t)
    c = _cutoff(t, rows)
    return late_rows(rows, c)


def future_dated_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch rows dated more than a day after their file's day."""
    rows, _ = _batch(spark, Tables(spark, folder))
    return future_dated(rows)


def year_repair_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, how many timestamps the New Year repair changed, by rule."""
    return year_repair_audit(repaired_rows(Tables(spark, folder).log_lines, OPTIONS))


def unparsed_lines_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, lines of no known format and lines without a usable timestamp."""
    return unparsed_lines(parse_messages(spread(Tables(spark, folder).log_lines), OPTIONS.default_year))


def import_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome and loaded row count of every candidate file of an import.

    Only finished ledger rows make a path known. A pending one was left by a stopped
    import; the import discards it and loads its file.
    """
    t = Tables(spark, folder)
    ledger = t.import_ledger.where(F.col("is_complete"))
    cands = discover_files(t.log_files, OPTIONS.pattern)
    rows, chosen = _batch(spark, t)
    hashed = fingerprint_files(cands.where(F.col("size_bytes") > 0), t.log_lines, OPTIONS.prefix_bytes)
    sel = t.log_lines.join(chosen.select("file_path"), "file_path", "left_semi")
    flagged = materialize(
        repaired_rows(sel, OPTIONS).where(F.col("rule") != "rejected").select("file_path", "file_rejected"),
        "flagged")
    return import_report(cands, ledger, hashed, chosen, flagged, _retained(t, rows))


# ---------------------------------------------------------------- stored facts, counts and views


def message_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """The message view, registered as temp view `v_syslog_msg`."""
    v = _view(Tables(spark, folder), keep_id=False)
    v.createOrReplaceTempView("v_syslog_msg")
    return spark.table("v_syslog_msg")


def stats_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics view, registered as temp view `v_syslog_msg_stat`."""
    t = Tables(spark, folder)
    stats_view(t.msg_daily, t.dim("host"), t.dim("app")).createOrReplaceTempView("v_syslog_msg_stat")
    return spark.table("v_syslog_msg_stat")


def messages_in_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """View rows of a UTC day range."""
    v = messages_in_range(_view(Tables(spark, folder)), *REPORT_RANGE)
    return v.select("id", "created_on", "facility", "severity", "host", "app", "pid", "msg_id", "msg", "payload_type")


def search_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """View rows of a time window whose text contains a phrase, any case."""
    v = search_messages(_view(Tables(spark, folder)), SEARCH_PHRASE, *SEARCH_WINDOW)
    return v.select("id", "created_on", "host", "app", "msg")


def host_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest messages of one host."""
    return host_timeline(_view(Tables(spark, folder)), TIMELINE_HOST, TIMELINE_N)


def severity_daily_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return severity_daily_counts(t.msg_fact, t.dim("severity"))


def hourly_volume_by_severity_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hourly_volume_by_severity(t.msg_fact, t.dim("severity"))


def error_burst_minutes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return error_burst_minutes(t.msg_fact, t.dim("severity"), t.dim("host"), BURST_THRESHOLD)


def host_activity_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return host_activity_sessions(t.msg_fact, t.dim("host"), SESSION_GAP_MINUTES)


def message_templates_job(spark: SparkSession, folder: str) -> DataFrame:
    return message_templates(Tables(spark, folder).msg_fact)


def template_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return template_clusters(Tables(spark, folder).msg_fact)


def silent_hosts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return silent_hosts(t.msg_fact, t.dim("host"), SILENT_GAP_DAYS)


def logins_after_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Successful SSH logins that followed several failed passwords of the same user."""
    t = Tables(spark, folder)
    return logins_after_failures(t.msg_fact, t.dim("host"))


def hosts_failing_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of hosts that log errors at the same time."""
    t = Tables(spark, folder)
    return hosts_failing_together(t.msg_fact, t.dim("host"), t.dim("severity"))


def top_apps_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_apps_per_day(t.msg_daily, t.dim("app"), TOP_K)


def volume_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return volume_anomalies(t.msg_daily, t.dim("host"))


def approx_distinct_apps_per_host_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_distinct_apps_per_host(t.msg_fact, t.dim("host"))


def approx_message_length_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_message_length_quantiles(t.msg_fact, t.dim("severity"))


def repeated_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_messages(Tables(spark, folder).msg_fact)


def partition_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    return partition_inventory(Tables(spark, folder).msg_fact)


def dimension_case_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_case_collisions(Tables(spark, folder).dims())


def check_references_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return check_references(t.msg_fact, t.dims(), t.import_ledger)


def count_by_app_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return count_by_app(new_messages(t.msg_fact, t.import_ledger))


def count_without_app_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return count_without_app(new_messages(t.msg_fact, t.import_ledger))


def merge_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add pending files' messages to the counts of a store seeded with the tables; its counts afterwards."""
    return add_pending_counts(_store(spark, Tables(spark, folder))).select("id", "date", "id_host", "id_app", "msg_count")


def reconcile_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reconcile_counts(t.msg_daily, t.msg_fact, t.import_ledger)


# ---------------------------------------------------------------- store-writing jobs


def _store(spark: SparkSession, t: Tables) -> Warehouse:
    return Warehouse.create(spark, fresh_dir(spark, "store"), t.import_ledger, t.msg_fact, t.msg_daily, t.dims())


def import_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run one incremental import into a store seeded with the tables; the fact rows it added."""
    t = Tables(spark, folder)
    wh = _store(spark, t)
    res = import_batch(wh, t.log_files, t.log_lines, OPTIONS)
    return added_rows(wh, res.batch)


def cold_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Import the whole backlog into an empty store; stored counts per (day, host, app)."""
    t = Tables(spark, folder)
    wh = Warehouse.empty(spark, fresh_dir(spark, "store"))
    import_batch(wh, t.log_files, t.log_lines, OPTIONS)
    v = stats_view(wh.table("counts"), wh.dims()["host"], wh.dims()["app"])
    return v.select(F.col("date").alias("day"), "host", "app", "msg_count")


def sequential_batch_import_job(spark: SparkSession, folder: str) -> DataFrame:
    """Import the backlog one collector day at a time, oldest first; the resulting daily counts."""
    t = Tables(spark, folder)
    wh = _store(spark, t)
    import_by_day(wh, t.log_files, t.log_lines, OPTIONS)
    v = stats_view(wh.table("counts"), wh.dims()["host"], wh.dims()["app"])
    return v.groupBy("date", "host", "app").agg(F.sum("msg_count").cast("bigint").alias("msg_count"))


def import_increment_rerun_job(spark: SparkSession, folder: str) -> DataFrame:
    """Import twice from the same listing; per file, the rows that each run added (the second adds none)."""
    t = Tables(spark, folder)
    wh = _store(spark, t)
    runs = []
    for n in ["first_rows", "second_rows"]:
        res = import_batch(wh, t.log_files, t.log_lines, OPTIONS)
        runs.append(added_rows(wh, res.batch).groupBy("file_path").agg(F.count("*").alias(n)))
        runs[-1] = materialize(runs[-1], "added")
    both = runs[0].join(runs[1], "file_path", "full_outer")
    return both.select("file_path", *[F.coalesce(n, F.lit(0)).alias(n) for n in ["first_rows", "second_rows"]])


def import_then_query_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Import into the stored tables with half a year kept, then ask both views for messages per day and host."""
    t = Tables(spark, folder)
    wh = _store(spark, t)
    import_batch(wh, t.log_files, t.log_lines, replace(OPTIONS, max_days=LONG_DAYS))
    wh.register_views()
    return spark.sql("""
        SELECT day, host, CAST(SUM(stored) AS BIGINT) AS stored, CAST(SUM(counted) AS BIGINT) AS counted
        FROM (SELECT CAST(created_on AS DATE) AS day, host, 1 AS stored, 0 AS counted FROM v_syslog_msg
              UNION ALL
              SELECT date, host, 0, msg_count FROM v_syslog_msg_stat)
        GROUP BY day, host
    """)


def query_views_between_imports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Open both views once, then ask them for messages per day before, between and after two imports."""
    t = Tables(spark, folder)
    wh = _store(spark, t)
    wh.register_views()
    answers = None
    for step, files in enumerate([None, t.log_files.where("file_path like '%/syslog_2024%'"), t.log_files]):
        if files is not None:
            import_batch(wh, files, t.log_lines, OPTIONS)
        answer = spark.sql(f"""
            SELECT {step} AS step, day, CAST(SUM(stored) AS BIGINT) AS stored, CAST(SUM(counted) AS BIGINT) AS counted
            FROM (SELECT CAST(created_on AS DATE) AS day, 1 AS stored, 0 AS counted FROM v_syslog_msg
                  UNION ALL
                  SELECT date, 0, msg_count FROM v_syslog_msg_stat)
            GROUP BY day
        """)
        answer = materialize(answer, "answer")
        answers = answer if answers is None else answers.union(answer)
    return answers


def recover_rejected_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Import into a store seeded with the tables, then load the sound rows of the files it rejected."""
    t = Tables(spark, folder)
    wh = _store(spark, t)
    import_batch(wh, t.log_files, t.log_lines, OPTIONS)
    return recover_rejected(wh, OPTIONS)


def new_message_kinds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Import new files, then list the kinds of messages their hosts had never logged."""
    t = Tables(spark, folder)
    done = t.import_ledger.where("is_complete").select(F.col("id").alias("id_file"))
    host = t.dim("host").select(F.col("id").alias("id_host"), F.col("name").alias("host"))
    earlier = t.msg_fact.join(done, "id_file", "left_semi").join(host, "id_host")
    earlier = earlier.select("host", message_kind(F.col("msg")).alias("kind")).distinct()
    return new_message_kinds(import_batch_job(spark, folder), earlier)


def reload_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the listed files that a store seeded with the tables holds anew; rows removed and added per file."""
    t = Tables(spark, folder)
    return reload_files(_store(spark, t), t.log_files, t.log_lines, OPTIONS)


def purge_excluded_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the excluded hosts and apps from a store seeded with the tables; what went per host and app."""
    return purge_sources(_store(spark, Tables(spark, folder)), OPTIONS.exclude)


def repair_double_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove what one batch loaded more than once from a store seeded with the tables; the messages removed."""
    return remove_double_loads(_store(spark, Tables(spark, folder)))


def write_partitioned_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact rows into a new day-partitioned folder and read them back."""
    path = fresh_dir(spark, "facts")
    write_partitioned(Tables(spark, folder).msg_fact, path, "load-1")
    write_partitioned(Tables(spark, folder).msg_fact, path, "load-1")
    return read_partitioned(spark, path)


def expire_old_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the newest 60 days of messages in a store seeded with the tables; every day and whether it stays."""
    return expire_days(_store(spark, Tables(spark, folder)), EXPIRE_DAYS)


def stream_hourly_severity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored fact rows through the hourly severity counter; the final counts."""
    from ..sources import storage
    from ..streaming.ingest import read_latest_counts, stream_hourly_severity

    t = Tables(spark, folder)
    out = fresh_dir(spark, "hourly-severity")
    storage.mkdirs(spark, out)
    stream_hourly_severity(spark, folder, t.dim("severity"), out, fresh_dir(spark, "hourly-severity-checkpoint"))
    return read_latest_counts(spark, out, ["hour", "severity"])
