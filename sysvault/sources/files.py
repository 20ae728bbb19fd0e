"""Collector files: listing, selection, line reading and fingerprints.

A listing frame has (file_path, size_bytes, modified_at); a lines frame has
(file_path, line_no, line). A file's bytes are its lines in line order, each
followed by LF, in UTF-8.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import takes_file, without_archives, without_bom, without_cr
from . import storage

LINES_SCHEMA = "file_path string, line_no bigint, line string"


def discover_files(listing: DataFrame, pattern: str = "syslog_*") -> DataFrame:
    """Listed files whose name matches the glob case-sensitively, `.gz` archives left out."""
    return listing.where(takes_file(F.col("file_path"), pattern))


def drop_empty_files(files: DataFrame) -> DataFrame:
    """Files with a size above 0; a NULL size counts as a missing file."""
    return files.where(F.col("size_bytes") > 0)


def list_folder(spark: SparkSession, folder: str, pattern: str = "syslog_*") -> DataFrame:
    """List the files under a folder (recursively) without reading their contents; plain paths."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", without_archives(pattern))
        .load(folder)
        .select(
            plain_path(F.col("_metadata.file_path")).alias("file_path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
        .transform(lambda d: discover_files(d, pattern))
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Give text-scan rows their 1-based position in the file: (file_path, line_no, line, raw).

    raw has (file_path, block_start, seq, line) where seq is a
    monotonically_increasing_id taken directly on the scan, so ordering by
    (block_start, seq) within a file is file order even when one file is split
    across tasks. The column raw keeps the line's bytes as they are in the file.
    """
    w = Window.partitionBy("file_path").orderBy("block_start", "seq")
    numbered = raw.withColumn("line_no", F.row_number().over(w).cast("bigint"))
    line = without_cr(F.col("line"))
    line = F.when(F.col("line_no") == 1, without_bom(line)).otherwise(line)
    sizes = [c for c in ["file_size"] if c in raw.columns]
    return numbered.select("file_path", "line_no", line.alias("line"), F.col("line").cast("binary").alias("raw"), *sizes)


def _scanned(df: DataFrame) -> DataFrame:
    return df.select(
        plain_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )


def scan_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Text scan of files split on LF only, with the columns that restore line order.

    Characters that a glob would interpret are escaped: each path is one file.
    """
    escaped = [re.sub(r"([\[\]{}*?\\])", r"\\\1", p) for p in paths]
    return _scanned(spark.read.format("text").option("lineSep", "\n").schema("value string").load(escaped))


SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def plain_path(uri):
    """The path of a scan's file URI: scheme and authority removed, %-escapes decoded.

    The scan leaves `+` unescaped, so it is protected before decoding.
    """
    p = F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))
    return F.regexp_replace(p, SCHEME, "")


def scan_folder(spark: SparkSession, folder: str, pattern: str = "syslog_*") -> DataFrame:
    """Text scan of every file under folder (recursively) whose name matches pattern.

    The name filter is applied while listing, so other files, archives among
    them, are never opened.
    """
    reader = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    return _scanned(reader.option("pathGlobFilter", without_archives(pattern)).schema("value string").load(folder))


def read_listed_lines(spark: SparkSession, folder: str, listing: DataFrame, pattern: str = "syslog_*") -> DataFrame:
    """Numbered lines of the files under folder that the listing takes.

    listing holds plain paths (as `plain_path` gives them). The folder's matching
    files are scanned and filtered by a semi-join on the path, which suits a
    listing that takes most of them; `read_lines` opens the named files only.
    """
    raw = scan_folder(spark, folder, pattern).join(listing.select("file_path"), "file_path", "left_semi")
    return number_lines(raw)


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per text line of the files: (file_path, line_no, line, raw).

    The line loses its LF, one trailing CR, and a U+FEFF that opens the file;
    empty lines are rows; other bytes pass unchanged. No other file is opened.
    """
    if not paths:
        return spark.createDataFrame([], LINES_SCHEMA + ", raw binary")
    return number_lines(scan_text(spark, paths))


def _hash_starts(folder: str, prefix_bytes: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = storage.in_task(folder)
        for batch in batches:
            hashes = []
            for path in batch.column(0).to_pylist():
                with filesystem.open_input_file(path) as f:
                    sha, left = hashlib.sha1(), f.size() if prefix_bytes is None else prefix_bytes
                    while left > 0 and (piece := f.read(min(left, 1 << 20))):
                        sha.update(piece)
                        left -= len(piece)
                hashes.append(sha.hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.string())], ["file_path", "file_hash"])

    return run


def hash_file_starts(files: DataFrame, folder: str, prefix_bytes: int | None = 32768) -> DataFrame:
    """Add file_hash: the SHA-1 of each file's first prefix_bytes bytes, the only ones read.

    files has plain paths of files in the file system of folder. The tasks open
    them, so that thousands of small reads run side by side.
    """
    spark = files.sparkSession
    paths = files.select("file_path").repartition(spark.sparkContext.defaultParallelism)
    hashes = paths.mapInArrow(_hash_starts(storage.qualified(spark, folder), prefix_bytes), "file_path string, file_hash string")
    return files.join(hashes, "file_path")


BLOCK = 64  # lines whose lengths are added up together while looking for the end of a prefix


def fingerprint_files(files: DataFrame, lines: DataFrame, prefix_bytes: int | None = 32768) -> DataFrame:
    """Add file_hash: lower-case hex SHA-1 of each file's first prefix_bytes bytes.

    Lines read from files carry their bytes in the column raw, and the listed size
    tells whether the last line ends in LF. Lines of a table are hashed as they
    are, each followed by LF.

    The lengths of blocks of lines, added up before any shuffle, tell which block
    holds the end of the prefix. Only the lines up to there are gathered, so a
    file costs little more than prefix_bytes whatever its size. The list of files
    and these block numbers, one row per file, are broadcast, so the lines stay where they are.
    prefix_bytes=None hashes whole files.
    """
    from_files = "raw" in lines.columns
    size = ["size_bytes"] if from_files else []
    content = F.col("raw") if from_files else F.col("line").cast("binary")
    sel = lines.select("file_path", "line_no", content.alias("bytes")).withColumn("_block", F.floor((F.col("line_no") - 1) / BLOCK))
    sel = sel.join(F.broadcast(files.select("file_path", *size)), "file_path", "left_semi" if not size else "inner")
    limit = F.lit(prefix_bytes if prefix_bytes is not None else (1 << 31) - 1)
    if from_files:
        limit = F.least(limit, F.col("size_bytes"))
    if prefix_bytes is not None:
        near = sel.where(F.col("line_no") <= prefix_bytes)  # every line takes at least its LF
        sums = near.groupBy("file_path", "_block").agg(F.sum(F.octet_length("bytes") + 1).alias("n"))
        before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        begun = sums.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where(F.col("before") < prefix_bytes)
        ends = begun.groupBy("file_path").agg(F.max("_block").alias("_last"))
        sel = near.join(F.broadcast(ends), "file_path").where(F.col("_block") <= F.col("_last"))
    cut = F.concat(F.substring("bytes", 1, prefix_bytes) if prefix_bytes is not None else F.col("bytes"), F.unhex(F.lit("0A")))
    parts = F.array_sort(F.collect_list(F.struct("line_no", F.hex(cut).alias("hex"))))
    whole = F.unhex(F.array_join(F.transform(parts, lambda x: x["hex"]), ""))
    texts = sel.groupBy("file_path", *size).agg(whole.alias("_text"))
    hashes = texts.select("file_path", F.sha1(F.substring(F.col("_text"), F.lit(1), limit.cast("int"))).alias("file_hash"))
    return files.join(hashes, "file_path", "left")
