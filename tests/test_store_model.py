"""Jobs that import or look at imports, against the Python model of the store."""

import os
from collections import Counter

import pytest

from sysvault.plans import jobs

from .compare import assert_same, sort_rows, spark_rows
from .store_model import StoreModel, reason, taken

SCALES = ["sf0.001", "odd"]
ADDED = ["file_path", "line_no", "created_on", "facility", "severity", "host", "app", "pid", "msg_id", "msg", "payload_type"]


@pytest.fixture(params=SCALES)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def check(job, spark, folder, columns, expected):
    assert_same(spark_rows(job(spark, folder), columns), sort_rows(expected))


def per_day(facts, counts):
    stored, counted = Counter(d for d, *_ in facts), Counter()
    for (day, host, _), n in counts.items():
        if host is not None:
            counted[day] += n
    return [(d, stored[d], counted[d]) for d in stored.keys() | counted.keys()]


def test_import_adds_the_rows(spark, folder):
    added = StoreModel(folder).run().added
    check(jobs.import_batch_job, spark, folder, ADDED, [tuple(r[c] for c in ADDED) for r in added])


def test_views_follow_each_import(spark, folder):
    store = StoreModel(folder)
    expected = [(0, *r) for r in per_day(store.every_fact, store.counts)]
    store.run([p for p in store.sizes if p.rsplit("/", 1)[-1].startswith("syslog_2024")])
    expected += [(1, *r) for r in per_day(store.facts, store.counts)]
    store.run()
    expected += [(2, *r) for r in per_day(store.facts, store.counts)]
    check(jobs.query_views_between_imports_job, spark, folder, ["step", "day", "stored", "counted"], expected)


def test_views_after_an_import(spark, folder):
    store = StoreModel(folder)
    store.run(max_days=180)
    stored, counted = Counter((d, h) for d, h, _ in store.facts), Counter()
    for (day, host, _), n in store.counts.items():
        counted[day, host] += n
    expected = [(*k, stored[k], counted[k]) for k in stored.keys() | counted.keys()]
    check(jobs.import_then_query_views_job, spark, folder, ["day", "host", "stored", "counted"], expected)


def test_sound_rows_of_rejected_files_load(spark, folder):
    store = StoreModel(folder)
    first = store.run()
    rows = [r for r in first.staged if r["file_path"] in first.rejected]
    assert rows
    store.load(first, [r for r in rows if not reason(r)], 90)
    loaded = {(r["file_path"], r["line_no"]) for r in first.added}
    expected = [(r["file_path"], r["line_no"], r["created_on"], reason(r), (r["file_path"], r["line_no"]) in loaded) for r in rows]
    check(jobs.recover_rejected_files_job, spark, folder, ["file_path", "line_no", "created_on", "reason", "loaded"], expected)


def test_day_by_day_import(spark, folder):
    store = StoreModel(folder)
    by_day = {}
    for path in store.sizes:
        if taken(path):
            by_day.setdefault(path.rsplit("/", 1)[-1][7:17], []).append(path)
    for _, paths in sorted(by_day.items()):
        store.run(paths)
    expected = [(*k, n) for k, n in store.counts.items() if k[1] is not None]
    check(jobs.sequential_batch_import_job, spark, folder, ["date", "host", "app", "msg_count"], expected)


def test_steps_before_the_load(spark, folder):
    """Days, cutoff and retained rows of the batch, and the files' rejections."""
    run = StoreModel(folder).run()
    sound = [r for r in run.staged if r["file_path"] not in run.rejected]
    days = Counter(r["created_on"].date() for r in sound)
    check(jobs.distinct_days_job, spark, folder, ["day", "rows"], list(days.items()))
    expected = [(r["file_path"], r["line_no"], r["created_on"], r["created_on"].date() >= run.cutoff) for r in sound]
    check(jobs.filter_retained_job, spark, folder, ["file_path", "line_no", "created_on", "kept"], expected)


def test_import_report(spark, folder):
    """A pending ledger row does not make a path known: the import discards it and loads the file."""
    store = StoreModel(folder)
    known, hashes = {r["file_path"].lower() for r in store.done.values()}, set(store.done)
    run = store.run()
    rows = Counter(r["file_path"] for r in run.added)
    expected = []
    for path, size in store.sizes.items():
        if not taken(path):
            continue
        if not size:
            outcome = "empty"
        elif path.lower() in known:
            outcome = "known_path"
        elif store.fingerprint(path) in hashes or path not in run.chosen:
            outcome = "known_hash"
        elif path in run.rejected:
            outcome = "rejected"
        else:
            outcome = "loaded" if rows[path] else "no_rows"
        expected.append((path, outcome, rows[path]))
    check(jobs.import_report_job, spark, folder, ["file_path", "outcome", "rows"], expected)
