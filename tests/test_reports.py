"""Reports on files and messages, against the row model or on small rows."""

import datetime as dt
from collections import Counter

import pytest

from sysvault.operators.analytics import approx_distinct_apps_per_host, approx_message_length_quantiles
from sysvault.operators.clustering import template_clusters
from sysvault.operators.ledger import select_pending
from sysvault.plans import jobs
from sysvault.plans.jobs import EXCLUDE

from . import model
from .compare import assert_same, sort_rows, spark_rows
from .test_model import SCALES, folder_of, lines_of


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_year_repair_audit(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    rules = Counter((r["file_path"], r["rule"]) for r in model.staged(lines_of(folder), EXCLUDE))
    expected = []
    for path in {p for p, _ in rules}:
        changed = [rules[path, rule] for rule in ("ahead", "behind", "rejected")]
        if any(changed):
            expected.append((path, sum(changed) + rules[path, "unchanged"], *changed))
    assert expected
    assert_same(spark_rows(jobs.year_repair_audit_job(spark, folder), ["file_path", "rows", "ahead", "behind", "rejected"]), sort_rows(expected))


@pytest.mark.parametrize("scale", SCALES)
def test_unparsed_lines(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    lines, unknown, untimed = Counter(), Counter(), Counter()
    for path, _, line in lines_of(folder):
        p = model.parse(path, line)
        lines[path] += 1
        unknown[path] += p["payload_type"] == "unknown"
        untimed[path] += p["payload_type"] != "unknown" and p["local_ts"] is None
    expected = [(p, n, unknown[p], untimed[p]) for p, n in lines.items()]
    assert_same(spark_rows(jobs.unparsed_lines_report_job(spark, folder), ["file_path", "lines", "unknown", "untimed"]), sort_rows(expected))


def test_select_pending(spark):
    files = spark.createDataFrame([("Logs/A", "h1"), ("logs/b", "h1"), ("logs/c", "h3"), ("logs/d", "h4")], "file_path string, file_hash string")
    ledger = spark.createDataFrame(
        [(1, "logs/a", "h1", False), (2, "logs/c", "h3", True), (3, "logs/d", "other", False)], "id int, file_path string, file_hash string, is_complete boolean"
    )
    assert found(select_pending(files, ledger)) == [("Logs/A", 1, "h1")]


def test_template_clusters(spark):
    names = ["ann", "bob", "cid", "dan", "eve"]
    made = [(i % 2, f"session opened for {n} from 10.0.0.{i}") for i, n in enumerate(names)] + [(7, "disk 12 full"), (7, "disk 13 full"), (7, "")]
    rows = template_clusters(spark.createDataFrame(made, "id_host int, msg string")).collect()
    assert {r["template"]: (r["messages"], r["variants"], r["hosts"], r["example"]) for r in rows} == {
        "session opened for <*> from <ip>": (5, 5, 2, "session opened for ann from 10.0.0.0"),
        "disk # full": (2, 1, 1, "disk 12 full"),
        "": (1, 1, 1, ""),
    }


def test_approximate_reports_are_near_the_exact_figures(spark):
    names = spark.createDataFrame([(1, "one"), (2, "two")], "id int, name string")
    facts = spark.range(30_000).selectExpr(
        "cast(1 + id % 2 as int) id_host", "cast(1 + id % 2 as int) id_severity",
        "cast(if(id % 10 = 0, null, id % 2000) as int) id_app", "repeat('é', cast(id % 1000 as int)) msg",
    )
    apps = {r["host"]: r["apps"] for r in approx_distinct_apps_per_host(facts, names).collect()}
    assert apps == {"one": pytest.approx(800, rel=0.05), "two": pytest.approx(1000, rel=0.05)}
    for r in approx_message_length_quantiles(facts, names).collect():
        assert r["rows"] == 15_000
        assert [r["p50"], r["p90"], r["p99"]] == pytest.approx([500, 900, 990], abs=3)
