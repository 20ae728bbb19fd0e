"""The store over many runs: expiry, old commits, stopped runs, folders of real files."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sysvault.config import ImportOptions
from sysvault.operators.ledger import skip_imported_paths
from sysvault.plans.importer import import_folder
from sysvault.plans.warehouse import Warehouse
from sysvault.session import fresh_dir
from sysvault.sources.tables import Tables

FACTS = "id long, id_file long, id_facility int, id_severity int, created_on timestamp_ntz, id_host int, id_payload_type int, id_app int, pid int, msg_id int, msg string"
LINE = "<14>1 2024-12-{day:02d}T10:00:00Z host-{day} app - - - message {n}\n"  # made up for these tests


def messages(spark, days):
    rows = [(i, 1, 1, 1, dt.datetime(2024, 1, d), 1, 1, None, None, None, "text") for i, d in enumerate(days)]
    return spark.createDataFrame(rows, FACTS)


def write_log(folder, day, lines=3):
    path = os.path.join(folder, f"syslog_2024_12_{day:02d}")
    with open(path, "w") as f:
        f.writelines(LINE.format(day=day, n=n) for n in range(lines))
    return path


def test_one_day_changes_one_day_of_counts(spark, tmp_path):
    wh = Warehouse.empty(spark, fresh_dir(spark, "test-store"))
    for day in (1, 2, 3):
        write_log(tmp_path, day)
    import_folder(wh, str(tmp_path), ImportOptions())
    before = set(wh.snapshot().of("counts"))
    write_log(tmp_path, 4)
    import_folder(Warehouse(spark, wh.root), str(tmp_path), ImportOptions())
    assert len(before) == 3 and {d.day for d, _ in set(wh.snapshot().of("counts")) - before} == {4}
    assert before <= set(wh.snapshot().of("counts"))


def test_renamed_copies_are_known_by_their_start(spark, tmp_path):
    wh = Warehouse.empty(spark, fresh_dir(spark, "test-store"))
    path = write_log(tmp_path, 1, 3000)
    assert import_folder(wh, str(tmp_path), ImportOptions()).files.count() == 1
    assert wh.facts().count() == 3000
    with open(path) as f, open(f"{path}.1", "w") as copy:  # differs only after the part that is read
        copy.write(f.read() + LINE.format(day=1, n=-1))
    write_log(tmp_path, 2)
    res = import_folder(wh, str(tmp_path), ImportOptions())
    assert [os.path.basename(r["file_path"]) for r in res.files.collect()] == ["syslog_2024_12_02"]
    assert wh.facts().count() == 3003


@pytest.mark.parametrize("recent", [1, 10_000])
def test_recent_imports_first_changes_nothing(spark, small, recent):
    t = Tables(spark, small)
    upper = t.log_files.withColumn("file_path", F.upper("file_path"))
    for files in (t.log_files, upper):
        plain = {r["file_path"] for r in skip_imported_paths(files, t.import_ledger).collect()}
        assert plain == {r["file_path"] for r in skip_imported_paths(files, t.import_ledger, recent).collect()}


def test_views_of_an_empty_store(spark, tmp_path):
    wh = Warehouse.empty(spark, fresh_dir(spark, "test-store"))
    wh.register_views()
    ask = "SELECT (SELECT COUNT(*) FROM v_syslog_msg), (SELECT SUM(msg_count) FROM v_syslog_msg_stat)"
    assert tuple(spark.sql(ask).first()) == (0, None)
    write_log(tmp_path, 1)
    import_folder(Warehouse(spark, wh.root), str(tmp_path), replace(ImportOptions(), recent=5))
    assert tuple(spark.sql(ask).first()) == (3, 3)
