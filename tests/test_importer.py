"""Batch import into a store: idempotent reruns, restarts after a stop, empty batches."""

import pytest
from pyspark.sql import functions as F

from sysvault.plans.importer import added_rows, import_batch
from sysvault.plans.jobs import OPTIONS
from sysvault.plans.warehouse import Warehouse
from sysvault.session import fresh_dir
from sysvault.sources.tables import Tables


@pytest.fixture()
def store(spark, small):
    t = Tables(spark, small)
    wh = Warehouse.create(spark, fresh_dir(spark, "test-store"), t.import_ledger, t.msg_fact, t.msg_daily, t.dims())
    return t, wh


def total(df):
    return df.agg(F.coalesce(F.sum("msg_count"), F.lit(0))).first()[0]


def test_rerun_adds_nothing(spark, store):
    t, wh = store
    first = import_batch(wh, t.log_files, t.log_lines, OPTIONS)
    n1 = added_rows(wh, first.batch).count()
    counts1, facts1 = total(wh.table("counts")), wh.facts().count()
    second = import_batch(wh, t.log_files, t.log_lines, OPTIONS)
    assert n1 > 0
    assert added_rows(wh, second.batch).count() == 0
    assert total(wh.table("counts")) == counts1
    assert wh.facts().count() == facts1


def test_counts_grow_by_added_rows(spark, store):
    t, wh = store
    before = total(wh.table("counts"))
    res = import_batch(wh, t.log_files, t.log_lines, OPTIONS)
    assert total(wh.table("counts")) == before + added_rows(wh, res.batch).count()
    ledger = wh.table("ledger")
    assert ledger.where(~F.col("is_complete")).join(
        wh.facts().select(F.col("id_file").alias("id")).distinct(), "id", "left_semi").count() == 0


def test_stop_before_commit_is_invisible(spark, store, small):
    t, wh = store
    b = wh.reserve()
    # a run that reserved a batch and wrote facts but stopped before its commit
    wh.write_facts(b, wh.facts().limit(5).drop("day", "batch"))
    assert wh.committed() == 0
    res = import_batch(Warehouse(spark, wh.root), t.log_files, t.log_lines, OPTIONS)
    clean = Warehouse.create(spark, fresh_dir(spark, "test-clean"), t.import_ledger, t.msg_fact, t.msg_daily, t.dims())
    ref = import_batch(clean, t.log_files, t.log_lines, OPTIONS)
    assert added_rows(wh, res.batch).count() == added_rows(clean, ref.batch).count()
    assert wh.facts().count() == clean.facts().count()


def test_retention_keeps_newest_days(spark, store):
    t, wh = store
    import_batch(wh, t.log_files, t.log_lines, OPTIONS)
    assert len(wh.live_days()) <= OPTIONS.max_days
