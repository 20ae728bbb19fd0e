"""Rebuild a store from a collector folder in which some files exist only as gzip archives."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ImportOptions
from ..functions.text import takes_file
from ..operators.ledger import skip_imported_paths
from ..session import materialize
from ..sources import storage
from ..sources.files import drop_empty_files, plain_path, read_lines
from .importer import added_rows, import_batch
from .warehouse import Warehouse

PIECE = 1 << 20
DAMAGE = (EOFError, gzip.BadGzipFile, zlib.error)  # cut short; no gzip data or a wrong checksum; broken data
FILE_SCHEMA = "stored_path string, size_bytes bigint, file_hash string, damaged boolean"


def without_gz(path: str) -> Column:
    """The path in a column, less the ending that archiving adds."""
    return F.regexp_replace(path, r"\.gz\z", "")


def list_with_archives(spark: SparkSession, folder: str, pattern: str = "syslog_*") -> DataFrame:
    """(file_path, stored_path, archived, modified_at) of the collector files under a folder, archives included.

    An archive counts as the file it was made from: file_path lacks its added `.gz`. Where both exist, the text file is taken.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)  # listed, not opened
    path = plain_path(F.col("_metadata.file_path"))
    files = files.select(path.alias("stored_path"), F.col("modificationTime").alias("modified_at"))
    files = files.withColumn("archived", F.col("stored_path").endswith(".gz"))
    files = files.withColumn("file_path", without_gz("stored_path")).where(takes_file(F.col("file_path"), pattern))
    first = F.min_by(F.struct("stored_path", "archived", "modified_at"), "archived").alias("f")
    return files.groupBy("file_path").agg(first).select("file_path", "f.*")


def _look_into(folder: str, prefix_bytes: int | None):
    def look(filesystem, path: str) -> tuple[int | None, str | None, bool]:
        with filesystem.open_input_file(path) as stored:
            archived = path.endswith(".gz")
            text = gzip.GzipFile(fileobj=stored) if archived else stored
            sha, size = hashlib.sha1(), 0
            limit = prefix_bytes if prefix_bytes is not None else float("inf")
            try:
                while (archived or size < limit) and (piece := text.read(PIECE)):
                    sha.update(piece[: max(0, min(len(piece), limit - size))])
                    size += len(piece)
            except DAMAGE:
                return None, None, True
            return size if archived else stored.size(), sha.hexdigest(), False

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = storage.in_task(folder)
        for batch in batches:
            paths = batch.column(0).to_pylist()
            found = zip(*[look(filesystem, p) for p in paths])
            kinds = [pa.int64(), pa.string(), pa.bool_()]
            columns = [pa.array(c, k) for c, k in zip(found, kinds)] if paths else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["stored_path", "size_bytes", "file_hash", "damaged"])

    return run


def look_into_files(files: DataFrame, folder: str, prefix_bytes: int | None = 32768) -> DataFrame:
    """Add size_bytes and file_hash as of the decompressed file, and whether its archive is damaged.

    Archives are read to their end, a piece at a time, since only the end shows that they are whole.
    Of text files no more than the start is read.
    """
    spark = files.sparkSession
    paths = files.select("stored_path").repartition(spark.sparkContext.defaultParallelism)
    return files.join(paths.mapInArrow(_look_into(storage.qualified(spark, folder), prefix_bytes), FILE_SCHEMA), "stored_path")


def restore_folder(wh: Warehouse, folder: str, options: ImportOptions) -> DataFrame:
    """Load the archives and text files under a folder that the store lacks, as one commit.

    Files whose path the store knows are not opened. Returns (file_path, archived, damaged, rows) of the others:
    the messages that each added, and whether it is an archive that could not be read to its end. Nothing is
    loaded from a damaged archive; once it has been replaced, the next call loads it. No file in the folder is changed.
    The driver holds the paths of the new files, as any scan's file listing does.
    """
    complete = wh.table("ledger").where("is_complete")
    listed = skip_imported_paths(list_with_archives(wh.spark, folder, options.pattern), complete, options.recent)
    files = materialize(look_into_files(materialize(listed, "listed"), folder, options.prefix_bytes), "files")
    sound = files.where("not damaged")
    new = drop_empty_files(sound).join(complete.select("file_hash"), "file_hash", "left_anti")
    first = new.groupBy("file_hash").agg(F.min_by("stored_path", "file_path").alias("stored_path"))
    lines = read_lines(wh.spark, [r["stored_path"] for r in first.collect()])  # Spark's reader unpacks archives
    res = import_batch(wh, sound, lines.withColumn("file_path", without_gz("file_path")), options)
    rows = added_rows(wh, res.batch).groupBy("file_path").agg(F.count("*").alias("rows"))
    return files.join(rows, "file_path", "left").select("file_path", "archived", "damaged", F.coalesce("rows", F.lit(0)).alias("rows"))
