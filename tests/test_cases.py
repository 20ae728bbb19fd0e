"""Exact cases for year repair, parsing and cleaning on small inputs built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sysvault.config import ImportOptions
from sysvault.operators.incidents import logins_after_failures
from sysvault.operators.parse import parse_messages
from sysvault.operators.year_repair import repair_year
from sysvault.plans.staging import repaired_rows

LINE = "<30>1 {ts} host1 app 47362 - - app[47362]: [47362:3] info: some message"

# (case, [written timestamps in file order], [expected UTC wall time or None], [expected rule])
YEAR_CASES = [
    ("Y1", ["2023-12-31T23:59:55+01:00", "2024-12-31T23:59:57+01:00", "2024-12-31T23:59:57+01:00", "2024-01-01T00:00:00+01:00"],
     ["2023-12-31 22:59:55", "2023-12-31 22:59:57", "2023-12-31 22:59:57", "2023-12-31 23:00:00"],
     ["unchanged", "ahead", "ahead", "unchanged"]),
    ("Y2", ["2023-12-31T23:59:55+01:00", "2023-01-01T00:00:00+01:00", "2023-01-01T00:00:00+01:00", "2024-01-01T00:00:00+01:00"],
     ["2023-12-31 22:59:55", "2023-12-31 23:00:00", "2023-12-31 23:00:00", "2023-12-31 23:00:00"],
     ["unchanged", "behind", "behind", "unchanged"]),
    ("Y3", ["2023-12-31T10:00:00.250Z", "2024-12-31T10:00:01.750Z"],
     ["2023-12-31 10:00:00.250000", "2023-12-31 10:00:01"], ["unchanged", "ahead"]),
    ("Y4", ["2024-12-31T23:59:57Z", "2024-01-01T00:00:05Z"],
     ["2024-12-31 23:59:57", "2025-01-01 00:00:05"], ["unchanged", "behind"]),
    ("Y5", ["2024-01-01T00:00:01Z", "2024-12-31T23:59:59Z", "2024-01-01T00:00:02Z"],
     ["2024-01-01 00:00:01", "2024-12-31 23:59:59", "2025-01-01 00:00:02"], ["unchanged", "unchanged", "behind"]),
    ("Y6", ["2023-03-10T08:00:00Z", "2024-03-11T08:00:00Z"],
     ["2023-03-10 08:00:00", "2023-03-11 08:00:00"], ["unchanged", "ahead"]),
    ("Y7", ["2023-02-27T08:00:00Z", "2024-02-29T08:00:00Z"], ["2023-02-27 08:00:00", None], ["unchanged", "rejected"]),
    ("Y8", ["2023-12-31T23:59:59Z", "2024-01-01T00:00:00Z"],
     ["2023-12-31 23:59:59", "2024-01-01 00:00:00"], ["unchanged", "unchanged"]),
]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


@pytest.mark.parametrize("case,written,utc,rules", YEAR_CASES, ids=[c[0] for c in YEAR_CASES])
def test_year_repair(spark, case, written, utc, rules):
    path = f"/c/syslog_{case}"
    df = lines_df(spark, [(path, i + 1, LINE.format(ts=w)) for i, w in enumerate(written)])
    got = repaired_rows(df, ImportOptions()).orderBy("line_no").collect()
    assert [r["rule"] for r in got] == rules
    as_text = [None if r["created_on"] is None else r["created_on"].strftime("%Y-%m-%d %H:%M:%S.%f") for r in got]
    want = [None if u is None else dt.datetime.fromisoformat(u).strftime("%Y-%m-%d %H:%M:%S.%f") for u in utc]
    assert as_text == want


def test_reference_sample_line(spark):
    r = parse_messages(lines_df(spark, [("/c/syslog_2023_12_31", 1, LINE.format(ts="2023-12-31T23:59:55+01:00"))])).first()
    assert (r.facility, r.severity, r.host, r.app, r.proc_id_raw, r.msg_id_raw, r.payload_type) == (
        "daemon", "info", "host1", "app", "47362", None, "rfc5424")
    assert r.msg == "app[47362]: [47362:3] info: some message"
    assert r.local_ts == dt.datetime(2023, 12, 31, 23, 59, 55) and r.offset_min == 60


def test_rfc3164_line(spark):
    r = parse_messages(lines_df(spark, [("/c/syslog_2024_02_05", 1, "<34>Feb  5 17:32:18 gw su[12]: failed")])).first()
    assert (r.facility, r.severity, r.host, r.app, r.proc_id_raw, r.msg, r.payload_type) == (
        "auth", "crit", "gw", "su", "12", "failed", "rfc3164")
    assert r.local_ts == dt.datetime(2024, 2, 5, 17, 32, 18) and r.offset_min == 0


def test_structured_data_and_missing_msg(spark):
    sd = '[ex@1 a="x\\]y" b="q\\"r"][other k="v"]'
    r = parse_messages(lines_df(spark, [("/c/syslog_x", 1, f"<13>1 2024-01-01T00:00:00Z h a - - {sd}")])).first()
    assert r.payload_type == "rfc5424" and r.msg == "" and r.host == "h"


def test_junk_lines_are_unknown(spark):
    rows = [("/c/s", 1, "junk"), ("/c/s", 2, ""), ("/c/s", 3, "<192>1 2024-01-01T00:00:00Z h a - - - m"), ("/c/s", 4, "-- MARK --")]
    got = parse_messages(lines_df(spark, rows)).orderBy("line_no").collect()
    assert [r.payload_type for r in got] == ["unknown"] * 4
    assert [r.msg for r in got] == ["junk", "", "<192>1 2024-01-01T00:00:00Z h a - - - m", "-- MARK --"]
    assert all(r.facility is None and r.local_ts is None for r in got)


def test_exclusion_whole_names_any_case(spark):
    rows = [
        ("/c/s", 1, "<13>1 2024-01-01T00:00:00Z host1 x - - - m"),
        ("/c/s", 2, "<13>1 2024-01-01T00:00:00Z other Host1 - - - m"),
        ("/c/s", 3, "<13>1 2024-01-01T00:00:00Z host10 - - - - m"),
    ]
    got = repaired_rows(lines_df(spark, rows), ImportOptions(exclude={"HOST1"})).collect()
    assert [r.line_no for r in got] == [3]


def test_lenient_ids(spark):
    vals = ["47362", "+5", "007", "-", "ID47", "1.5", "2147483648", "worker", "0x1f"]
    rows = [("/c/s", i + 1, f"<13>1 2024-01-01T00:00:00Z h a {v} {v} - m") for i, v in enumerate(vals)]
    got = repaired_rows(lines_df(spark, rows), ImportOptions()).orderBy("line_no").collect()
    assert [r.pid for r in got] == [47362, 5, 7, None, None, None, None, None, None]


def test_length_limits_reject_whole_file(spark):
    ok = "x" * 8096
    rows = [("/c/a", 1, f"<13>1 2024-01-01T00:00:00Z h a - - - {ok}"),
            ("/c/b", 1, "<13>1 2024-01-01T00:00:00Z h a - - - fine"),
            ("/c/b", 2, f"<13>1 2024-01-01T00:00:00Z h a - - - {ok}y"),
            ("/c/c", 1, "<13>1 2024-01-01T00:00:00Z - a - - - no host")]
    got = {r.file_path: r.file_rejected for r in repaired_rows(lines_df(spark, rows), ImportOptions()).collect()}
    assert got == {"/c/a": False, "/c/b": True, "/c/c": True}


def test_many_month_changes_in_one_file(spark):
    """One file of 65,000 rows whose months alternate is repaired in one linear pass.

    The lines are made up: December and January stamps of one year, as two hosts
    with different clocks would write them.
    """
    stamps = ("2024-12-31 23:59:59", "2024-01-01 00:00:01")
    rows = spark.range(65_000).select(
        F.lit("f").alias("file_path"), F.col("id").alias("line_no"),
        F.when(F.col("id") % 2 == 0, stamps[0]).otherwise(stamps[1]).cast("timestamp_ntz").alias("local_ts"),
    )
    got = {(r.rule, str(r.local_ts)): r["count"] for r in repair_year(rows).groupBy("rule", "local_ts").count().collect()}
    assert got == {("unchanged", stamps[0]): 32_500, ("behind", "2025-01-01 00:00:01"): 32_500}


def test_logins_after_failures(spark):
    """Log lines made up for this test: the window of 24 hours, repeated messages, other users."""
    at = dt.datetime(2024, 5, 2, 10)
    fail, login = "Failed password for {} from 10.0.0.9 port 22 ssh2", "Accepted password for {} from 10.0.0.8 port 22 ssh2"
    hours = dt.timedelta(hours=1)
    rows = [
        (1, at - 24 * hours, fail.format("invalid user ann")), (2, at - hours, "message repeated 2 times: [ " + fail.format("ann") + "]"),
        (3, at, login.format("ann")), (4, at, fail.format("ann")), (5, at + hours, login.format("ann")),
        (6, at - 25 * hours, fail.format("bob")), (7, at - hours, "message repeated 2 times: [ " + fail.format("bob") + "]"),
        (8, at - hours, "message repeated 0 times: [ " + fail.format("bob") + "]"), (9, at, login.format("bob")),
    ]
    facts = spark.createDataFrame([(*r, 1) for r in rows], "id long, created_on timestamp_ntz, msg string, id_host int")
    found = logins_after_failures(facts, spark.createDataFrame([(1, "gate")], "id int, name string")).collect()
    assert sorted(tuple(r) for r in found) == [
        (3, at, "gate", "ann", "10.0.0.8", 3, at - hours), (5, at + hours, "gate", "ann", "10.0.0.8", 3, at),
    ]
