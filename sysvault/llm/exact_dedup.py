"""Exact deduplication by Grace hashing.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space. The work has four steps:

1. Every scan task folds its own copies together, so a text that fills a third
   of the corpus leaves each task once and never piles up in one place.
2. What remains is written to spill files in the session's shared folder.
3. Records are dealt into buckets by the leading bits of their content hash.
   Buckets whose distinct texts exceed the memory limit are dealt again by more
   bits, until each fits.
4. One task per bucket enters its texts into an open-addressing table (a Python
   dict, which compares whole keys), so hash collisions can't join two texts.

Defined results: a null text counts as empty, and empty texts are copies of each
other. Null ids sort last, so such a row stays only if its whole group has no id.
Rows that repeat an id are counted, share one decision, and `kept` marks them all.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir

SPILL_SCHEMA = "doc_id long, local_id long, digest binary, content binary, members long"
_SPILL_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("local_id", pa.int64()), ("digest", pa.binary()), ("content", pa.binary()), ("members", pa.int64())]
)
_SPACES = b" \t\n\v\f\r"
_OUT_BYTES = 4 << 20


def normalise(text: bytes) -> bytes:
    """Replace each run of ASCII white space by one space."""
    out = b" ".join(text.split())
    if not out:
        return b" " if text else b""
    return (b" " if text[0] in _SPACES else b"") + out + (b" " if text[-1] in _SPACES else b"")


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _fold_copies(table_bytes: int):
    """Per task: a membership row for each document, and a content row for each distinct text seen."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        seen: dict[bytes, list] = {}  # text -> [local id, smallest doc id, members, digest]
        held = used = 0

        def contents() -> Iterator[pa.RecordBatch]:
            part, size = [], 0
            for content, (local, least, members, digest) in seen.items():
                part.append((least, local, digest, content, members))
                size += len(content)
                if size > _OUT_BYTES:
                    yield _batch(part)
                    part, size = [], 0
            if part:
                yield _batch(part)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            local_ids, digests = [], []
            for doc_id, text in zip(ids, batch.column(1)):
                content = normalise(text.as_py() or b"")
                entry = seen.get(content)
                if entry is None:
                    entry = seen[content] = [base + used, doc_id, 0, hashlib.sha256(content).digest()]
                    used += 1
                    held += len(content) + 300
                entry[1] = _least(entry[1], doc_id)
                entry[2] += 1
                local_ids.append(entry[0])
                digests.append(entry[3])
                if held > table_bytes:
                    yield from contents()
                    seen, held = {}, 0
            none = pa.nulls(len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(local_ids, pa.int64()), pa.array(digests, pa.binary()), none.cast(pa.binary()), none.cast(pa.int64())],
                schema=_SPILL_ARROW,
            )
        yield from contents()

    return fold


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SPILL_ARROW)], schema=_SPILL_ARROW)


def _match_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bucket's table: for every local id, the document that stays and the size of its group."""
    table: dict[bytes, list] = {}  # text -> [smallest doc id, members, local ids]
    for batch in batches:
        ids, local_ids, members = (batch.column(i).to_pylist() for i in (0, 1, 3))
        for doc_id, local_id, content, n in zip(ids, local_ids, batch.column(2), members):
            entry = table.setdefault(content.as_py(), [doc_id, 0, []])
            entry[0] = _least(entry[0], doc_id)
            entry[1] += n
            entry[2].append(local_id)
    for rows in _slices(table.values(), 50_000):
        local = [x for r in rows for x in r[2]]
        keep = [r[0] for r in rows for _ in r[2]]
        size = [r[1] for r in rows for _ in r[2]]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (local, keep, size)], ["local_id", "keep_id", "group_size"])


def _slices(values, n: int) -> Iterator[list]:
    part = []
    for v in values:
        part.append(v)
        if len(part) == n:
            yield part
            part = []
    if part:
        yield part


def _bucket(bits: int) -> Column:
    """The leading bits of the content hash as a bucket number."""
    if bits == 0:
        return F.lit(0)
    return F.shiftrightunsigned(F.conv(F.substring(F.hex("digest"), 1, 8), 16, 10).cast("long"), 32 - bits).cast("int")


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = 48 << 20, table_bytes: int = 48 << 20
) -> DataFrame:
    """Find exact copies: doc_id, keep_id, group_size, kept, text_sha256 for every row of docs.

    bucket_bytes bounds the distinct text that one bucket's table holds;
    table_bytes bounds what a scan task holds while it folds its own copies.
    A single text larger than either is a table of its own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    path = fresh_dir(spark, "spill")
    rows.mapInArrow(_fold_copies(table_bytes), SPILL_SCHEMA).write.option("compression", "zstd").parquet(path)
    spill = spark.read.schema(SPILL_SCHEMA).parquet(path)

    records = spill.where(F.col("members").isNotNull())
    texts = records.groupBy("digest").agg(F.max(F.octet_length("content")).alias("size"))
    total = texts.agg(F.sum("size")).first()[0] or 0
    bits = min(20, max(0, math.ceil(math.log2(max(1, 1.3 * total / bucket_bytes)))))
    found = None
    while True:
        sizes = texts.groupBy(_bucket(bits).alias("bucket")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        crowded = sizes.where((F.col("size") > bucket_bytes) & (F.col("n") > 1)).select("bucket")
        again = bits < 30 and bool(crowded.take(1))
        fits = records.join(crowded, _bucket(bits) == crowded["bucket"], "left_anti") if again else records
        part = (
            fits.select("doc_id", "local_id", "content", "members", _bucket(bits).alias("bucket"))
            .repartitionById(1 << min(bits, 20), F.col("bucket") % (1 << min(bits, 20)))
            .drop("bucket")
            .mapInArrow(_match_bucket, "local_id long, keep_id long, group_size long")
        )
        found = part if found is None else found.unionByName(part)
        if not again:
            break
        records = records.join(crowded, _bucket(bits) == crowded["bucket"], "left_semi")
        texts = texts.join(crowded, _bucket(bits) == crowded["bucket"], "left_semi")
        bits = min(30, bits + 2)

    members = spill.where(F.col("members").isNull()).select("doc_id", "local_id", "digest")
    return members.join(found, "local_id").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
