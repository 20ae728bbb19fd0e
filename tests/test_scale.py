"""What keeps imports fast on long files: small generated methods, and few shuffles of the lines."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from sysvault.config import ImportOptions
from sysvault.operators.parse import parse_messages
from sysvault.plans import choose, importer
from sysvault.plans.importer import import_and_archive, import_batch
from sysvault.plans.staging import repaired_rows, timed_rows
from sysvault.plans.warehouse import Warehouse
from sysvault.session import fresh_dir
from sysvault.sources.files import fingerprint_files

OPTIONS = ImportOptions(exclude={"NAS01", "cron"})


def explained(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain(mode)
    return out.getvalue()


def made_lines(spark):
    """Lines made up for the test."""
    line = "<34>1 2025-01-02T03:04:05Z host app 1 - - message"
    made = [(f"/logs/syslog_2025_01_0{i % 2 + 1}", i // 2 + 1, f"{line} {i}") for i in range(20)]
    return spark.createDataFrame(made, "file_path string, line_no bigint, line string")


def test_the_jvm_compiles_the_code_that_parses_lines(spark):
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", explained(timed_rows(made_lines(spark), OPTIONS), "codegen"))]
    assert sizes and max(sizes) < 8000  # the JVM interprets larger methods


def test_the_jvm_compiles_the_code_that_checks_parsed_lines(spark):
    lines = made_lines(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans show no code before they run
    try:
        plan = explained(repaired_rows(lines, OPTIONS, lines.select("file_path").distinct()), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert sizes and max(sizes) < 8000


def test_fingerprints_leave_the_lines_where_they_are(spark):
    files = spark.createDataFrame([("/logs/syslog_2025_01_02", 1000)], "file_path string, size_bytes bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = explained(fingerprint_files(files, made_lines(spark)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 1  # of the hashes with the list of files


def test_year_repair_and_validation_share_one_shuffle(spark):
    plan = explained(repaired_rows(made_lines(spark), OPTIONS))
    assert plan.count("Exchange hashpartitioning(file_path") == 1


def test_archiving_after_an_import_hashes_each_file_once(spark, monkeypatch):
    def again(*_):
        raise AssertionError("the import hashes the files a second time")

    monkeypatch.setattr(choose, "fingerprint_files", again)
    lines = made_lines(spark)
    listing = lines.groupBy("file_path").agg(F.sum(F.length("line") + 1).alias("size_bytes"), F.lit(None).cast("timestamp").alias("modified_at"))
    wh = Warehouse.empty(spark, fresh_dir(spark, "store"))
    found = import_and_archive(wh, listing, lines, OPTIONS, fresh_dir(spark, "archives")).collect()
    assert sorted(tuple(r) for r in found) == [(f"/logs/syslog_2025_01_0{i}", 10, True) for i in (1, 2)]


def test_new_names_are_looked_up_among_distinct_ones(spark, monkeypatch):
    looked_up, unseen = [], importer.unseen_names
    monkeypatch.setattr(importer, "unseen_names", lambda dim, rows, d: looked_up.append(rows.count()) or unseen(dim, rows, d))
    lines = made_lines(spark)
    listing = lines.groupBy("file_path").agg(F.sum(F.length("line") + 1).alias("size_bytes"), F.lit(None).cast("timestamp").alias("modified_at"))
    wh = Warehouse.empty(spark, fresh_dir(spark, "store"))
    import_batch(wh, listing, lines, OPTIONS)
    assert looked_up == [1] * 5  # 20 messages of one host and app
    assert {d: [r["name"] for r in t.collect()] for d, t in wh.dims().items()} == {
        "host": ["host"], "app": ["app"], "facility": ["auth"], "severity": ["crit"], "payload_type": ["rfc5424"],
    }


def test_each_line_is_matched_once_per_format(spark):
    plan = explained(parse_messages(made_lines(spark)))
    assert plan.count("Jan|Feb|Mar") == 1
