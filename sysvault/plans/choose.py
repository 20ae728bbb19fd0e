"""Which collector files an import takes, and their ledger registration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ImportOptions
from ..operators.ledger import register_files, skip_imported_paths
from ..sources.files import discover_files, drop_empty_files, fingerprint_files


def candidate_files(listing: DataFrame, ledger: DataFrame, options: ImportOptions) -> DataFrame:
    """Listed files matching the pattern, not `.gz`, non-empty, path not in the ledger (any case)."""
    return skip_imported_paths(drop_empty_files(discover_files(listing, options.pattern)), ledger, options.recent)


def choose_files(
    listing: DataFrame, lines: DataFrame, ledger: DataFrame, options: ImportOptions, now: dt.datetime
) -> DataFrame:
    """The new pending ledger rows, one per file to load.

    Fingerprints are computed for new paths only. Per fingerprint the smallest
    path is registered, and only that very path loads. So renamed copies of
    finished files and duplicates within the batch load nothing, even when two
    paths differ in letter case alone. A listing that has its file_hash already is taken as it is.
    """
    hashed = candidate_files(listing, ledger, options)
    if "file_hash" not in listing.columns:
        hashed = fingerprint_files(hashed, lines, options.prefix_bytes)
    return register_files(ledger, hashed, now)


def to_load(registered: DataFrame) -> DataFrame:
    """(file_path, id_file, file_hash) of registered files."""
    return registered.select("file_path", F.col("id").alias("id_file"), "file_hash")
