"""Spark jobs against the row-by-row Python model, on the smallest and the odd tables."""

import os

import pyarrow.parquet as pq
import pytest

from sysvault.plans import jobs
from sysvault.plans.jobs import EXCLUDE, REPORT_DAYS

from . import model
from .compare import assert_same, sort_rows, spark_rows

SCALES = ["sf0.001", "odd"]


def lines_of(folder):
    t = pq.read_table(os.path.join(folder, "log_lines.parquet")).to_pylist()
    return [(r["file_path"], r["line_no"], r["line"]) for r in t]


def folder_of(data_root, scale):
    f = os.path.join(data_root, scale)
    if not os.path.isdir(f):
        pytest.skip(f"no {scale} tables")
    return f


@pytest.mark.parametrize("scale", SCALES)
def test_parse_messages(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    cols = ["file_path", "line_no", "facility", "severity", "local_ts", "offset_min", "host", "app",
            "proc_id_raw", "msg_id_raw", "msg", "payload_type"]
    expected = []
    for path, no, line in lines_of(folder):
        p = model.parse(path, line)
        p.update(file_path=path, line_no=no)
        expected.append(tuple(p[c] for c in cols))
    assert_same(spark_rows(jobs.parse_messages_job(spark, folder), cols), sort_rows(expected))


@pytest.mark.parametrize("scale", SCALES)
def test_repair_year(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    cols = ["file_path", "line_no", "written_ts", "local_ts", "offset_min", "rule"]
    rows = model.staged(lines_of(folder), EXCLUDE)
    expected = [tuple(r[c] for c in cols) for r in rows]
    assert_same(spark_rows(jobs.repair_year_job(spark, folder), cols), sort_rows(expected))


@pytest.mark.parametrize("scale", SCALES)
def test_coerce_ids(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    cols = ["file_path", "line_no", "proc_id_raw", "msg_id_raw", "pid", "msg_id"]
    expected = []
    for path, no, line in lines_of(folder):
        p = model.parse(path, line)
        if p["payload_type"] != "unknown":
            expected.append((path, no, p["proc_id_raw"], p["msg_id_raw"],
                             model.lenient(p["proc_id_raw"]), model.lenient(p["msg_id_raw"])))
    assert_same(spark_rows(jobs.coerce_ids_job(spark, folder), cols), sort_rows(expected))


@pytest.mark.parametrize("scale", SCALES)
def test_daily_message_counts(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    lines = [x for x in lines_of(folder) if x[0].rsplit("/", 1)[-1].startswith("syslog_")
             and not x[0].endswith(".gz")]
    counts = model.daily_counts(model.staged(lines, EXCLUDE), REPORT_DAYS)
    expected = [(d, h, a, n) for (d, h, a), n in counts.items()]
    cols = ["day", "host", "app", "msg_count"]
    assert_same(spark_rows(jobs.daily_message_counts(spark, folder), cols), sort_rows(expected))
