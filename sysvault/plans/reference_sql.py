"""Reference SQL (DuckDB dialect) stating what some jobs return; the tests compare the two.

Each statement reads the tables as views named after them. Jobs whose result
depends on line parsing or year repair are checked against a row-by-row
Python model instead (see tests/).
"""

_VIEW = """
  SELECT f.id, f.day, f.created_on, fa.name AS facility, se.name AS severity, h.name AS host, a.name AS app,
         f.pid, f.msg_id, f.msg, p.name AS payload_type, f.id_host
  FROM msg_fact f
  JOIN dim_facility fa ON f.id_facility = fa.id
  JOIN dim_severity se ON f.id_severity = se.id
  JOIN dim_host h ON f.id_host = h.id
  JOIN dim_payload_type p ON f.id_payload_type = p.id
  LEFT JOIN dim_app a ON f.id_app = a.id
"""

_LISTED = """
  SELECT * FROM log_files
  WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'syslog_.*', 's')
    AND NOT suffix(regexp_extract(file_path, '[^/]*$'), '.gz')
"""

MESSAGE_VIEW = f"""
SELECT created_on, facility, severity, host, app, pid, msg_id, msg, payload_type FROM ({_VIEW})
"""

STATS_VIEW = """
SELECT d.id, h.name AS host, a.name AS app, d.date, d.msg_count
FROM msg_daily d JOIN dim_host h ON d.id_host = h.id LEFT JOIN dim_app a ON d.id_app = a.id
"""

MESSAGES_IN_RANGE = f"""
SELECT id, created_on, facility, severity, host, app, pid, msg_id, msg, payload_type FROM ({_VIEW})
WHERE CAST(created_on AS DATE) BETWEEN DATE '2024-10-20' AND DATE '2024-10-21'
"""

SEARCH_MESSAGES = f"""
SELECT id, created_on, host, app, msg FROM ({_VIEW})
WHERE created_on >= TIMESTAMP '2024-10-01' AND created_on < TIMESTAMP '2024-11-01'
  AND strpos(lower(msg), 'failed password') > 0
"""

HOST_TIMELINE = f"""
SELECT CAST(row_number() OVER (ORDER BY created_on DESC, id DESC) AS INTEGER) AS pos, id, created_on, severity, app, msg
FROM ({_VIEW}) WHERE host = 'fw-edge-01'
QUALIFY pos <= 100
"""

SEVERITY_DAILY_COUNTS = """
SELECT f.day, s.name AS severity, count(*) AS messages, count(DISTINCT f.id_host) AS hosts
FROM msg_fact f JOIN dim_severity s ON f.id_severity = s.id GROUP BY 1, 2
"""

HOURLY_VOLUME_BY_SEVERITY = """
SELECT date_trunc('hour', f.created_on) AS hour, s.name AS severity, count(*) AS messages
FROM msg_fact f JOIN dim_severity s ON f.id_severity = s.id GROUP BY 1, 2
"""

ERROR_BURST_MINUTES = """
SELECT h.name AS host, date_trunc('minute', f.created_on) AS minute, count(*) AS errors
FROM msg_fact f JOIN dim_severity s ON f.id_severity = s.id JOIN dim_host h ON f.id_host = h.id
WHERE s.name IN ('emerg', 'alert', 'crit', 'err')
GROUP BY 1, 2 HAVING count(*) >= 3
"""

MESSAGE_TEMPLATES = """
SELECT regexp_replace(msg, '[0-9]+', '#', 'g') AS template, count(*) AS messages,
       count(DISTINCT id_host) AS hosts, min(created_on) AS first_seen, max(created_on) AS last_seen
FROM msg_fact GROUP BY 1
"""

SILENT_HOSTS = """
WITH last AS (SELECT id_host, max(created_on) AS last_seen FROM msg_fact GROUP BY 1)
SELECT h.id, h.name AS host, l.last_seen
FROM dim_host h LEFT JOIN last l ON h.id = l.id_host
WHERE l.last_seen IS NULL OR l.last_seen < (SELECT max(created_on) FROM msg_fact) - INTERVAL 3 DAY
"""

TOP_APPS_PER_DAY = """
WITH t AS (
  SELECT d.date, a.name AS app, CAST(sum(d.msg_count) AS BIGINT) AS total
  FROM msg_daily d JOIN dim_app a ON d.id_app = a.id GROUP BY 1, 2)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY total DESC, app) AS INTEGER) AS rank, app, total
FROM t QUALIFY rank <= 3
"""

VOLUME_ANOMALIES = """
WITH v AS (
  SELECT d.id_host, h.name AS host, d.date, CAST(sum(d.msg_count) AS BIGINT) AS volume
  FROM msg_daily d JOIN dim_host h ON d.id_host = h.id GROUP BY 1, 2, 3),
w AS (
  SELECT host, date, volume,
    avg(volume) OVER r AS mean, stddev_pop(volume) OVER r AS std, count(volume) OVER r AS n
  FROM v WINDOW r AS (PARTITION BY id_host ORDER BY date
                      RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT host, date, volume, mean, std FROM w WHERE n >= 7 AND volume > mean + 3 * std
"""

REPEATED_MESSAGES = """
SELECT min(id) AS first_id, id_file, created_on, id_host, msg, count(*) AS copies
FROM msg_fact
GROUP BY id_file, id_facility, id_severity, created_on, id_host, id_payload_type, id_app, pid, msg_id, msg, day
HAVING count(*) >= 2
"""

PARTITION_INVENTORY = """
SELECT day, count(*) AS rows, count(DISTINCT id_host) AS hosts, count(DISTINCT id_file) AS files,
       min(created_on) AS first, max(created_on) AS last
FROM msg_fact GROUP BY day
"""

DIMENSION_CASE_COLLISIONS = """
SELECT 'host' AS dimension, lower(name) AS folded, list(name ORDER BY name) AS names, list(id ORDER BY name) AS ids
FROM dim_host GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'app', lower(name), list(name ORDER BY name), list(id ORDER BY name)
FROM dim_app GROUP BY 2 HAVING count(*) >= 2
"""

CHECK_REFERENCES = """
SELECT 'id_file' AS reference, count(f.id_file) AS rows,
       count(*) FILTER (WHERE f.id_file IS NOT NULL AND f.id_file NOT IN (SELECT id FROM import_ledger)) AS orphans
FROM msg_fact f
UNION ALL SELECT 'id_facility', count(id_facility),
       count(*) FILTER (WHERE id_facility IS NOT NULL AND id_facility NOT IN (SELECT id FROM dim_facility)) FROM msg_fact
UNION ALL SELECT 'id_severity', count(id_severity),
       count(*) FILTER (WHERE id_severity IS NOT NULL AND id_severity NOT IN (SELECT id FROM dim_severity)) FROM msg_fact
UNION ALL SELECT 'id_host', count(id_host),
       count(*) FILTER (WHERE id_host IS NOT NULL AND id_host NOT IN (SELECT id FROM dim_host)) FROM msg_fact
UNION ALL SELECT 'id_payload_type', count(id_payload_type),
       count(*) FILTER (WHERE id_payload_type IS NOT NULL AND id_payload_type NOT IN (SELECT id FROM dim_payload_type)) FROM msg_fact
UNION ALL SELECT 'id_app', count(id_app),
       count(*) FILTER (WHERE id_app IS NOT NULL AND id_app NOT IN (SELECT id FROM dim_app)) FROM msg_fact
"""

_NEW = "SELECT * FROM msg_fact WHERE id_file IN (SELECT id FROM import_ledger WHERE NOT is_complete)"

COUNT_BY_APP = f"""
SELECT CAST(created_on AS DATE) AS day, id_host, id_app, count(*) AS msg_count
FROM ({_NEW}) WHERE id_app IS NOT NULL GROUP BY 1, 2, 3
"""

COUNT_WITHOUT_APP = f"""
SELECT CAST(created_on AS DATE) AS day, id_host, count(*) AS msg_count
FROM ({_NEW}) WHERE id_app IS NULL GROUP BY 1, 2
"""

MERGE_COUNTS = f"""
WITH delta AS (
  SELECT CAST(created_on AS DATE) AS date, id_host, id_app, count(*) AS msg_count FROM ({_NEW}) GROUP BY 1, 2, 3),
j AS (
  SELECT s.id, coalesce(s.date, d.date) AS date, coalesce(s.id_host, d.id_host) AS id_host,
         coalesce(s.id_app, d.id_app) AS id_app,
         CAST(coalesce(s.msg_count, 0) + coalesce(d.msg_count, 0) AS BIGINT) AS msg_count
  FROM msg_daily s FULL OUTER JOIN delta d
    ON s.date = d.date AND s.id_host = d.id_host AND s.id_app IS NOT DISTINCT FROM d.id_app)
SELECT coalesce(id, (SELECT max(id) FROM msg_daily)
                    + row_number() OVER (PARTITION BY id IS NULL ORDER BY date, id_host, id_app NULLS FIRST)) AS id,
       date, id_host, id_app, msg_count
FROM j
"""

RECONCILE_COUNTS = """
WITH f AS (
  SELECT CAST(created_on AS DATE) AS date, id_host, id_app, count(*) AS fact FROM msg_fact
  WHERE id_file IN (SELECT id FROM import_ledger WHERE is_complete) GROUP BY 1, 2, 3),
j AS (
  SELECT coalesce(s.date, f.date) AS date, coalesce(s.id_host, f.id_host) AS id_host,
         coalesce(s.id_app, f.id_app) AS id_app,
         CAST(coalesce(s.msg_count, 0) AS BIGINT) AS stored, CAST(coalesce(f.fact, 0) AS BIGINT) AS fact
  FROM msg_daily s FULL OUTER JOIN f
    ON s.date = f.date AND s.id_host = f.id_host AND s.id_app IS NOT DISTINCT FROM f.id_app)
SELECT date, id_host, id_app, stored, fact, stored - fact AS diff FROM j
WHERE stored <> fact AND date BETWEEN (SELECT min(day) FROM msg_fact) AND (SELECT max(day) FROM msg_fact)
"""

RECENT_IMPORTS = """
SELECT id, file_hash, completed_on, file_path FROM import_ledger WHERE is_complete ORDER BY id DESC LIMIT 100
"""

DISCOVER_FILES = f"SELECT file_path, size_bytes, modified_at FROM ({_LISTED})"

DROP_EMPTY_FILES = f"SELECT file_path, size_bytes, modified_at FROM ({_LISTED}) WHERE size_bytes > 0"

SKIP_IMPORTED_PATHS = f"""
SELECT file_path, size_bytes, modified_at FROM ({_LISTED}) l
WHERE size_bytes > 0 AND lower(file_path) NOT IN (SELECT lower(file_path) FROM import_ledger)
"""

DISCARD_INCOMPLETE = """
SELECT 'ledger' AS kind, id FROM import_ledger WHERE NOT is_complete
UNION ALL
SELECT 'fact', id FROM msg_fact WHERE id_file NOT IN (SELECT id FROM import_ledger WHERE is_complete)
   OR id_file IS NULL
"""

MARK_COMPLETE = """
SELECT l.id, l.file_hash,
       l.is_complete OR (l.id IN (SELECT id_file FROM msg_fact WHERE id_file IS NOT NULL)) AS is_complete,
       l.inserted_on,
       CASE WHEN NOT l.is_complete AND l.id IN (SELECT id_file FROM msg_fact WHERE id_file IS NOT NULL)
            THEN TIMESTAMPTZ '2025-02-09 06:00:00+00' ELSE l.completed_on END AS completed_on,
       l.file_path
FROM import_ledger l
"""

LEDGER_RECONCILE = f"""
WITH listed AS ({_LISTED})
SELECT l.file_path, l.id,
       CASE WHEN l.is_complete THEN 'complete' ELSE 'pending' END || '_' ||
       CASE WHEN lower(l.file_path) IN (SELECT lower(file_path) FROM listed) THEN 'listed' ELSE 'gone' END AS status
FROM import_ledger l
UNION ALL
SELECT file_path, CAST(NULL AS BIGINT), 'unregistered' FROM listed
WHERE lower(file_path) NOT IN (SELECT lower(file_path) FROM import_ledger)
"""

PURGED_SOURCES = """
WITH gone AS (
    SELECT h.name AS host, a.name AS app, 1 AS messages, 0 AS counted
    FROM msg_fact f LEFT JOIN dim_host h ON h.id = f.id_host LEFT JOIN dim_app a ON a.id = f.id_app
    UNION ALL
    SELECT h.name, a.name, 0, c.msg_count
    FROM msg_daily c LEFT JOIN dim_host h ON h.id = c.id_host LEFT JOIN dim_app a ON a.id = c.id_app
)
SELECT host, app, CAST(SUM(messages) AS BIGINT) AS messages, CAST(SUM(counted) AS BIGINT) AS counted
FROM gone WHERE lower(host) IN ('nas01', 'cron') OR lower(app) IN ('nas01', 'cron')
GROUP BY host, app
"""

LOGINS_AFTER_FAILURES = r"""
WITH failed AS (
    SELECT created_on, regexp_extract(msg, 'Failed password for (?:invalid user )?([^ ]+) from [^ ]+ port ', 1) AS "user",
           CASE WHEN starts_with(msg, 'message') THEN CAST(regexp_extract(msg, '([0-9]+) times', 1) AS BIGINT) ELSE 1 END AS n
    FROM msg_fact
    WHERE regexp_matches(msg, '^(message repeated [0-9]+ times: \[ )?Failed password for (invalid user )?[^ ]+ from [^ ]+ port ')
), login AS (
    SELECT id, created_on, id_host, regexp_extract(msg, 'for ([^ ]+) from', 1) AS "user",
           regexp_extract(msg, 'from ([^ ]+) port ', 1) AS address
    FROM msg_fact WHERE regexp_matches(msg, '^Accepted [^ ]+ for [^ ]+ from [^ ]+ port ')
)
SELECT l.id, l.created_on, h.name AS host, l."user", l.address, CAST(SUM(f.n) AS BIGINT) AS failures, MAX(f.created_on) AS last_failure
FROM login l JOIN failed f ON f."user" = l."user" AND f.n > 0
     AND f.created_on >= l.created_on - INTERVAL 24 HOUR AND f.created_on < l.created_on
LEFT JOIN dim_host h ON h.id = l.id_host
GROUP BY ALL HAVING SUM(f.n) >= 3
"""

HOSTS_FAILING_TOGETHER = """
WITH every AS (SELECT DISTINCT time_bucket(INTERVAL 10 MINUTE, created_on) AS slot FROM msg_fact),
slots AS (
    SELECT DISTINCT time_bucket(INTERVAL 10 MINUTE, f.created_on) AS slot, f.id_host, h.name
    FROM msg_fact f JOIN dim_severity s ON s.id = f.id_severity JOIN dim_host h ON h.id = f.id_host
    WHERE s.name IN ('emerg', 'alert', 'crit', 'err')
), own AS (SELECT id_host, COUNT(*) AS n FROM slots GROUP BY id_host)
SELECT a.id_host AS id_a, b.id_host AS id_b, a.name AS host_a, b.name AS host_b, COUNT(*) AS together,
       x.n AS slots_a, y.n AS slots_b, COUNT(*) * (SELECT COUNT(*) FROM every) / (x.n * y.n) AS lift
FROM slots a JOIN slots b ON a.slot = b.slot AND a.id_host < b.id_host
JOIN own x ON x.id_host = a.id_host JOIN own y ON y.id_host = b.id_host
GROUP BY a.id_host, b.id_host, a.name, b.name, x.n, y.n
"""

REPAIR_DOUBLE_LOADS = """
WITH counted AS (
    SELECT f.id, f.id_file, f.day, row_number() OVER same AS place, dense_rank() OVER (PARTITION BY f.id_file ORDER BY f.created_on,
           f.id_facility, f.id_severity, f.id_host, f.id_payload_type, f.id_app, f.pid, f.msg_id, f.msg, f.day) AS content,
           COUNT(*) OVER (same ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS k
    FROM msg_fact f JOIN import_ledger l ON l.id = f.id_file AND l.is_complete
    WINDOW same AS (PARTITION BY f.id_file, f.created_on, f.id_facility, f.id_severity, f.id_host, f.id_payload_type,
                    f.id_app, f.pid, f.msg_id, f.msg, f.day ORDER BY f.id)
), files AS (
    SELECT id_file, list_reduce(list(DISTINCT k), lambda a, b: gcd(a, b)) AS loads FROM counted
    GROUP BY id_file HAVING MAX(content) > 1
)
SELECT c.id, c.id_file, c.day, CAST(f.loads AS BIGINT) AS loads FROM counted c JOIN files f ON f.id_file = c.id_file
WHERE c.place > c.k / f.loads
"""

ORACLE_SQL: dict[str, str] = {
    "message_view": MESSAGE_VIEW,
    "stats_view": STATS_VIEW,
    "messages_in_range": MESSAGES_IN_RANGE,
    "search_messages": SEARCH_MESSAGES,
    "host_timeline": HOST_TIMELINE,
    "severity_daily_counts": SEVERITY_DAILY_COUNTS,
    "hourly_volume_by_severity": HOURLY_VOLUME_BY_SEVERITY,
    "stream_hourly_severity": HOURLY_VOLUME_BY_SEVERITY,
    "error_burst_minutes": ERROR_BURST_MINUTES,
    "message_templates": MESSAGE_TEMPLATES,
    "silent_hosts": SILENT_HOSTS,
    "top_apps_per_day": TOP_APPS_PER_DAY,
    "volume_anomalies": VOLUME_ANOMALIES,
    "repeated_messages": REPEATED_MESSAGES,
    "partition_inventory": PARTITION_INVENTORY,
    "dimension_case_collisions": DIMENSION_CASE_COLLISIONS,
    "check_references": CHECK_REFERENCES,
    "count_by_app": COUNT_BY_APP,
    "count_without_app": COUNT_WITHOUT_APP,
    "merge_counts": MERGE_COUNTS,
    "logins_after_failures": LOGINS_AFTER_FAILURES,
    "hosts_failing_together": HOSTS_FAILING_TOGETHER,
    "reconcile_counts": RECONCILE_COUNTS,
    "recent_imports": RECENT_IMPORTS,
    "discover_files": DISCOVER_FILES,
    "drop_empty_files": DROP_EMPTY_FILES,
    "skip_imported_paths": SKIP_IMPORTED_PATHS,
    "discard_incomplete": DISCARD_INCOMPLETE,
    "mark_complete": MARK_COMPLETE,
    "ledger_reconcile": LEDGER_RECONCILE,
    "purge_excluded_sources": PURGED_SOURCES,
    "repair_double_loads": REPAIR_DOUBLE_LOADS,
}
