"""SimHash near-duplicate detection over an index of segment variants.

A fingerprint sums up the four-word shingles of a text, repeats included, in 64
bits. Two texts are linked when their fingerprints differ in few bits:

1. The fingerprint is cut into so few segments that, in a linked pair, at least one
   segment differs by one bit at most: three segments for four bits.
2. Each fingerprint is indexed under every variant of its segments with one bit
   left out. The fingerprints of a linked pair share a variant, so an equality join
   finds them; counting the differing bits then decides.
3. Near copies of one text fill the same variants. The members of a crowded variant are
   first compared with its most central one, which belongs to the fullest variants. What is
   linked then forms components. Variants within one component are done, and in the others only
   pairs between components can add a link. So a large group costs about a star, and no link is lost.

Equal fingerprints are one node of the graph, whatever number of texts they stand for.

Defined results: a null text counts as empty; texts without words have the fingerprint
zero and are linked like any others. Repeated rows are rows of their own. Rows without an
id take part; a component_id is null only if no row of the component has an id. Other
columns of the input are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import by_shuffle, materialize
from .components import connected_components

BITS = 64
WIDTH = 4
SEED = 42
CROWD = 16  # members from which a variant is first compared with its central one
_PIECE = 1 << 15  # shingles whose bits are counted in one go


def simhash(text: bytes) -> int:
    """The fingerprint of a text as a signed 64-bit integer: a bit is set if it is in over half the shingles' hashes."""
    words = text.lower().split()  # on bytes, both touch ASCII characters only
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(WIDTH, len(words)) - 1 :]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())), np.uint64, len(last)
    )
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _PIECE):
        part = hashes[i : i + _PIECE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [simhash(t.as_py() or b"") for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])


def _segment_masks(bits: int) -> list[int]:
    """For every bit of a fingerprint, the other bits of its segment, as signed 64-bit integers."""
    bounds = np.linspace(0, BITS, bits // 2 + 2).astype(int)
    masks = []
    for low, high in zip(bounds, bounds[1:]):
        whole = (1 << int(high)) - (1 << int(low))
        masks += [whole & ~(1 << j) for j in range(low, high)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _linked_prints(prints: DataFrame, bits: int) -> DataFrame:
    """(id, component) of all fingerprints in prints(print) that are linked with another."""
    variants = F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in _segment_masks(bits)])
    key = ["bit", "rest"]

    def post(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.posexplode(variants).alias(*key))

    crowded = post(prints).groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") >= CROWD)
    score = F.sum("n").over(Window.partitionBy("print"))
    crowds = materialize(post(prints).join(by_shuffle(crowded), key).select(*key, "print", score.alias("score")), "crowds")
    heads = crowds.groupBy(*key).agg(F.max(F.struct("score", "print"))["print"].alias("head"))
    stars = crowds.join(by_shuffle(heads), key).where((F.col("print") != F.col("head")) & (_apart("print", "head") <= bits))
    grouped = materialize(connected_components(stars.select(F.col("print").alias("a"), F.col("head").alias("b"))), "components")

    labelled = prints.join(by_shuffle(grouped.withColumnRenamed("id", "print")), "print", "left")
    labelled = materialize(labelled.select("print", F.coalesce("component", "print").alias("component")), "labelled")
    whole = crowds.join(by_shuffle(labelled), "print").groupBy(*key).agg(F.min("component").alias("x"), F.max("component").alias("y"))
    still = post(labelled).join(by_shuffle(whole.where("x = y").select(*key)), key, "left_anti")
    a, b = (still.select(*key, F.col("print").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    across = a.join(by_shuffle(b), key).where((F.col("a") < F.col("b")) & (F.col("of_a") != F.col("of_b")) & (_apart("a", "b") <= bits))
    return connected_components(across.select("a", "b").union(grouped.select("id", "component")))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 4) -> DataFrame:
    """One row per row of docs: doc_id, fingerprint (16 hex digits), component_id (smallest id reachable over links).

    bits: in how many bits linked fingerprints may differ.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    found = materialize(rows.mapInArrow(_fingerprints, "doc_id long, print long"), "fingerprints")
    classes = materialize(found.groupBy("print").agg(F.min("doc_id").alias("first")), "classes")
    linked = _linked_prints(classes.select("print"), bits).withColumnRenamed("id", "print")
    named = classes.join(by_shuffle(linked), "print", "left")
    named = materialize(named.select("print", "first", F.coalesce("component", "print").alias("component")), "named")
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(by_shuffle(least), "component").select("print", "component_id")
    return found.join(by_shuffle(groups), "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
