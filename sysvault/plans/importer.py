"""The incremental import: newly arrived collector files into the warehouse store.

Write order for batch b (one writer at a time):

1. reserve b, a number never used before;
2. discard what a stopped run left (pending ledger rows; fact partitions
   holding rows of files that never completed are rewritten without them);
3. choose and register files, build the staging rows and write them once;
4. compute the cutoff from the live days and the batch's days;
5. write new names, fact rows, the counts of the days touched, the ledger rows of the
   new files, and the rows of rejected files with the reasons;
6. commit (one file, written last); only then drop the staging rows.

A rerun finds every file already in the ledger and changes nothing; a run
that stopped before its commit is invisible and its files load again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ImportOptions
from ..operators.counts import daily_delta, lower_counts, merge_counts
from ..operators.dimensions import encode_messages, unseen_names
from ..operators.ledger import mark_complete, register_files
from ..plans.choose import candidate_files, choose_files, to_load
from ..plans.staging import STAGED_COLUMNS, repaired_rows
from ..plans.warehouse import Part, Warehouse, join_names, split_names
from ..session import fresh_dir, materialize
from ..sinks.archive import archive_files, dealt_with
from ..sources.files import discover_files, drop_empty_files, fingerprint_files, hash_file_starts, list_folder, read_lines


@dataclass
class BatchResult:
    """A committed batch: its number, the retention cutoff, and the files it took (file_path, file_hash, rejected)."""

    batch: int
    cutoff: dt.date | None
    files: DataFrame


def oldest_kept_day(days: list, max_days: int):
    """The oldest of the newest max_days distinct days (the oldest day if fewer); None when empty."""
    d = sorted(set(x for x in days if x is not None), reverse=True)
    return d[:max_days][-1] if d else None


def drop_incomplete(wh: Warehouse, complete: DataFrame, parts: list[Part]) -> list[Part]:
    """The live fact partitions without the rows of files that the complete ledger rows do not name."""
    ids = complete.select(F.col("id").alias("id_file"))
    return wh.without(parts, lambda facts: facts.join(ids, "id_file", "left_semi"))


def import_batch(
    wh: Warehouse, listing: DataFrame, lines: DataFrame, options: ImportOptions, again: DataFrame | None = None
) -> BatchResult:
    """Load the files of `listing` (their text in `lines`) into the store as one batch.

    again: ledger rows (id) of finished files whose messages, counts and ledger
    rows leave the store in the same commit, so that these files load anew.
    """
    prev = wh.snapshot()
    complete, parts, gone = wh.table("ledger").where("is_complete"), prev.of("facts"), None
    if again is not None:
        taken = wh.facts().join(again.select(F.col("id").alias("id_file")), "id_file", "left_semi")
        gone = materialize(daily_delta(taken), "taken-out")
        complete = complete.join(again.select("id"), "id", "left_anti")
    if again is not None or not prev.clean:  # a clean store has no rows of incomplete files
        parts = drop_incomplete(wh, complete, parts)
    b = wh.reserve()
    registered = wh.work(b, "registered", choose_files(listing, lines, complete, options, options.stamp()))
    chosen = to_load(registered)
    rows = repaired_rows(lines, options, chosen).where(F.col("rule") != "rejected")
    rows = wh.work(b, "staging", rows.select(*STAGED_COLUMNS, "reason", "file_rejected"))

    bad = rows.where("file_rejected").drop("file_rejected").join(chosen.select("file_path", "file_hash"), "file_path")
    kept = wh.table("rejected").join(registered.select("file_hash"), "file_hash", "left_anti")  # of files not tried again
    rejected = wh.write("rejected", b, kept.unionByName(bad))
    failed = wh.read("rejected", rejected).select("file_path", F.lit(True).alias("rejected")).distinct()
    files = chosen.join(failed, "file_path", "left").select("file_path", "file_hash", F.coalesce("rejected", F.lit(False)).alias("rejected"))
    files = wh.work(b, "files", files)

    cutoff = load_rows(
        wh, b, rows.where(~F.col("file_rejected")).select(*STAGED_COLUMNS), registered, options,
        complete=complete, parts=parts, gone=gone, rejected=rejected,
    )
    wh.drop_work(b, "staging", "registered")
    return BatchResult(b, cutoff, files)


def load_rows(
    wh: Warehouse, b: int, staged: DataFrame, registered: DataFrame, options: ImportOptions, complete: DataFrame,
    parts: list[Part], gone: DataFrame | None = None, rejected: list[Part] | None = None,
) -> dt.date | None:
    """Load staging rows of registered files and commit them as batch b; the retention cutoff.

    complete: the ledger rows of finished files that stay; parts: the fact folders that stay; gone: daily
    counts of messages that leave; rejected: the folders of rejected rows, if these change.
    """
    prev = wh.snapshot()
    batch_days = [r["d"] for r in staged.select(F.to_date("created_on").alias("d")).distinct().collect()]
    cutoff = oldest_kept_day([d for d, _ in parts] + batch_days, options.max_days)
    retained = staged.where(F.col("created_on") >= F.lit(cutoff).cast("timestamp_ntz")) if cutoff else staged

    dims = wh.dims()
    seen = wh.work(b, "seen-names", retained.select(*dims).distinct())  # the messages are read once for all dictionaries
    names = wh.extend("names", b, join_names({d: unseen_names(t, seen, d) for d, t in dims.items()}))
    wh.drop_work(b, "seen-names")
    encoded = encode_messages(retained, split_names(wh.read("names", names)), to_load(registered))
    encoded = encoded.withColumn("id", F.lit(prev.max_fact_id) + 1 + F.monotonically_increasing_id())
    new = wh.write_facts(b, encoded)
    written = wh.facts(parts=new)

    touched = {d for d, _ in new}
    stored = wh.table("counts")
    if gone is not None:
        touched |= {r["date"] for r in gone.select("date").distinct().collect()}
    touched_counts = wh.table("counts", days=touched)
    if gone is not None:
        touched_counts = lower_counts(touched_counts, gone)
    counts = prev.of("counts")
    if touched:
        counts = wh.write_counts(b, merge_counts(touched_counts, daily_delta(written), stored), touched)

    done = mark_complete(registered, written, options.stamp()).withColumn("loaded_in", F.when(F.col("is_complete"), b))
    changed = {
        "facts": sorted({p for p in parts if cutoff is None or p[0] >= cutoff} | set(new)),
        "counts": counts,
        "names": names,
        "ledger": wh.extend("ledger", b, done, complete) if gone is None else wh.write("ledger", b, complete.unionByName(done)),
    }
    if rejected is not None:
        changed["rejected"] = rejected
    top = written.agg(F.max("id").alias("m")).first()["m"]
    wh.commit(b, changed, max_fact_id=max(prev.max_fact_id, top or 0), clean=True)
    return cutoff


def recover_rejected(wh: Warehouse, options: ImportOptions) -> DataFrame:
    """Load the sound rows of rejected files from the store's own record of them, as one commit.

    Returns every recorded row (file_path, line_no, created_on, reason, loaded). Rows with a
    reason stay out. A file that gains rows is finished, so a second recovery and later imports pass it over.
    """
    complete = wh.table("ledger").where("is_complete")
    rows = wh.table("rejected")
    unfinished = rows.join(complete.select("file_hash"), "file_hash", "left_anti")
    b = wh.reserve()
    files = unfinished.select("file_path", "file_hash").distinct()
    registered = wh.work(b, "registered", register_files(complete, files, options.stamp()))
    sound = unfinished.where("reason is null").select(*STAGED_COLUMNS)
    load_rows(wh, b, sound, registered, options, complete=complete, parts=wh.live_parts())
    wh.drop_work(b, "registered")
    paths = wh.table("ledger").where("is_complete").select(F.col("id").alias("id_file"), "file_path")
    stored = wh.facts().join(paths, "id_file").select("file_path", "line_no", F.lit(True).alias("loaded"))
    out = rows.join(stored, ["file_path", "line_no"], "left")
    return out.select("file_path", "line_no", "created_on", "reason", F.coalesce("loaded", F.lit(False)).alias("loaded"))


def import_and_archive(
    wh: Warehouse, listing: DataFrame, lines: DataFrame, options: ImportOptions, out_root: str
) -> DataFrame:
    """Import new files, then write a gzip archive of every file that needs no further look.

    Archives are written after the commit, under out_root; sources are never
    removed. Returns (file_path, rows, archived) of every listed collector file.
    """
    listed = discover_files(listing, options.pattern)
    before = wh.table("ledger").where("is_complete")
    hashed = materialize(fingerprint_files(drop_empty_files(listed), lines, options.prefix_bytes), "fingerprints")
    res = import_batch(wh, hashed, lines, options)
    done = materialize(dealt_with(hashed, before, res.files), "dealt-with")
    archives = archive_files(wh.spark, lines, done, out_root, fresh_dir(wh.spark, "archive-parts"))
    if archives.where("lines = 0").take(1):
        raise RuntimeError(f"an archive under {out_root} is empty or missing")
    rows = added_rows(wh, res.batch).groupBy("file_path").agg(F.count("*").alias("rows"))
    out = listed.select("file_path").join(rows, "file_path", "left").join(done.select("file_path", F.lit(True).alias("archived")), "file_path", "left")
    return out.select("file_path", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("archived", F.lit(False)).alias("archived"))


def import_folder(wh: Warehouse, folder: str, options: ImportOptions) -> BatchResult:
    """Load the new files under a folder.

    Files whose path the store knows are not opened. Of the others only the start
    is read at first, so renamed copies of finished files cost no more than that.
    The driver holds the paths of the new files, as any scan's file listing does.
    The folder must lie in the session's default file system, since the store keeps plain paths.
    """
    complete = wh.table("ledger").where("is_complete")
    new = candidate_files(list_folder(wh.spark, folder, options.pattern), complete, options)
    new = materialize(hash_file_starts(new, folder, options.prefix_bytes), "new-files")
    unseen = new.join(complete.select("file_hash"), "file_hash", "left_anti")
    first = unseen.groupBy("file_hash").agg(F.min("file_path").alias("file_path"))
    lines = read_lines(wh.spark, [r["file_path"] for r in first.collect()])
    return import_batch(wh, new, lines, options)


def import_moved(wh: Warehouse, listing: DataFrame, lines: DataFrame, options: ImportOptions) -> DataFrame:
    """Import from a directory that moved, where every path is new and finished files are known by content.

    Returns (file_path, imported_as, rows) of every non-empty collector file: the path under which the
    ledger already had it, and the rows it added.
    """
    hashed = fingerprint_files(drop_empty_files(discover_files(listing, options.pattern)), lines, options.prefix_bytes)
    done = wh.table("ledger").where("is_complete").groupBy("file_hash").agg(F.min_by("file_path", "id").alias("imported_as"))
    files = materialize(hashed.join(done, "file_hash", "left"), "moved-files")
    res = import_batch(wh, files.drop("imported_as"), lines, options)
    rows = added_rows(wh, res.batch).groupBy("file_path").agg(F.count("*").alias("rows"))
    return files.join(rows, "file_path", "left").select("file_path", "imported_as", F.coalesce("rows", F.lit(0)).alias("rows"))


def added_rows(wh: Warehouse, b: int, since: int | None = None) -> DataFrame:
    """The stored messages of the files that batch b loaded, with names and the source file path restored.

    With since, those of all files that were loaded after that batch, up to b.
    """
    first = b if since is None else since + 1
    facts = wh.facts(parts=[p for p in wh.live_parts() if p[1] >= first])  # later batches may have written them again
    dims = wh.dims()
    ledger = wh.table("ledger").where(F.col("loaded_in").between(first, b)).select(F.col("id").alias("id_file"), "file_path")
    out = facts.join(ledger, "id_file")
    for d in ["facility", "severity", "host", "payload_type"]:
        out = out.join(dims[d].select(F.col("id").alias(f"id_{d}"), F.col("name").alias(d)), f"id_{d}")
    out = out.join(dims["app"].select(F.col("id").alias("id_app"), F.col("name").alias("app")), "id_app", "left")
    return out.select(
        "file_path", "line_no", "created_on", "facility", "severity", "host", "app", "pid", "msg_id", "msg",
        "payload_type",
    )


def daily_delta_rows(rows: DataFrame) -> DataFrame:
    """Rows counted per (UTC day, host name, app name); NULL app is one group."""
    return rows.groupBy(F.to_date("created_on").alias("day"), "host", "app").agg(
        F.count(F.lit(1)).alias("msg_count")
    )
