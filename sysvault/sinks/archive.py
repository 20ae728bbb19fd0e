"""Gzip archives of fully imported collector files."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources import storage
from ..sources.files import SCHEME, plain_path


def qualifying_files(listing: DataFrame, ledger: DataFrame, pattern_filter) -> DataFrame:
    """Listed collector files, non-empty, whose path matches a complete ledger row ignoring case."""
    done = ledger.where(F.col("is_complete")).select(F.lower("file_path").alias("_lp")).distinct()
    return (
        listing.where(pattern_filter & (F.col("size_bytes") > 0))
        .withColumn("_lp", F.lower("file_path"))
        .join(done, "_lp", "left_semi")
        .drop("_lp")
    )


def dealt_with(hashed: DataFrame, before: DataFrame, taken: DataFrame) -> DataFrame:
    """The files that an import has dealt with, so that later runs need not look at them.

    hashed: non-empty files with file_hash; before: complete ledger rows as of the
    import's start; taken: its files (file_hash, rejected). A file is dealt with if
    its path (any case) or fingerprint was known, or if the file that was loaded
    for its fingerprint was valid.
    """
    paths = before.select(F.lower("file_path").alias("_lp")).distinct().withColumn("_path", F.lit(True))
    hashes = before.select("file_hash").union(taken.where("not rejected").select("file_hash")).distinct()
    known = hashed.withColumn("_lp", F.lower("file_path")).join(paths, "_lp", "left")
    known = known.join(hashes.withColumn("_hash", F.lit(True)), "file_hash", "left")
    return known.where(F.col("_path") | F.col("_hash")).select("file_path", "size_bytes")


def _put_in_place(root: str):
    """Move each finished part to its archive's path under root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, target = storage.in_task(root)
        for batch in batches:
            for part, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                archive = f"{target}{unquote(part.split('/file_path=')[-1].rsplit('/', 1)[0])}.gz"
                there = filesystem.get_file_info(archive)
                moved = filesystem.get_file_info(part).type == pa.fs.FileType.NotFound
                if not (moved and there.is_file and there.size == size):  # else an earlier attempt of this task did it
                    filesystem.create_dir(archive.rsplit("/", 1)[0])
                    filesystem.move(part, archive)
            yield batch.select([0])

    return run


def archive_files(spark: SparkSession, lines: DataFrame, files: DataFrame, out_root: str, work: str) -> DataFrame:
    """Write `<out_root><file_path>.gz` for each file: its lines in order, each followed by LF.

    Spark's text writer compresses each file's lines (one task per file,
    streamed, sorted by line_no) into a folder of `work`. Tasks then move the finished
    parts next to their siblings under out_root, many at a time. Both folders lie in one file system. Sources are never
    touched, and a file that gets no whole archive raises an error. Returns
    (file_path, archive_path, lines, size_bytes), the line count read back from
    the archive itself.
    """
    if "raw" in lines.columns:  # lines read from files: archive their bytes, not the cleaned text
        lines = lines.withColumn("line", F.col("raw").cast("string"))
    sel = lines.join(files.select("file_path"), "file_path", "left_semi")
    (
        sel.repartition("file_path")
        .sortWithinPartitions("file_path", "line_no")
        .select("file_path", "line")
        .write.option("compression", "gzip")
        .partitionBy("file_path")
        .text(work)
    )
    root = storage.qualified(spark, out_root)
    parts = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(work)
    parts = materialize(parts.select(plain_path(F.col("_metadata.file_path")).alias("part"), F.col("length").alias("size")), "archive-parts")
    split = parts.groupBy(F.regexp_extract("part", "^(.*)/", 1).alias("folder")).count().where("count > 1").first()
    if split:
        raise RuntimeError(f"{split['folder']}: expected one archive, found {split['count']} parts")
    moves = parts.repartition(spark.sparkContext.defaultParallelism).mapInArrow(_put_in_place(root), "part string")
    materialize(moves, "archives-moved")
    counted = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").option("lineSep", "\n")
        .schema("value string").text(root)
        .select(plain_path(F.col("_metadata.file_path")).alias("_a"))
        .groupBy("_a").agg(F.count(F.lit(1)).alias("lines"))
    )
    base = F.regexp_replace(F.lit(root), SCHEME, "")
    out = files.select("file_path", "size_bytes").withColumn("archive_path", F.concat("file_path", F.lit(".gz")))
    out = out.withColumn("_a", F.concat(base, F.col("archive_path")))
    return out.join(counted, "_a", "left").select("file_path", "archive_path", F.coalesce("lines", F.lit(0)).alias("lines"), "size_bytes")
