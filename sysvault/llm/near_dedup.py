"""MinHash near-duplicate detection by an inverted join over signature coordinates.

Two documents are linked when the Jaccard similarity of their five-word shingle
sets is at least the threshold. Their MinHash signatures then agree in most
coordinates, so:

1. Each document gets its shingle count, a digest of its set and a signature of
   COORDINATES values. Documents with equal sets fold into one class.
2. Classes are posted under (coordinate, value). A pair that agrees in at least
   MATCHES coordinates must meet in one of the COORDINATES - MATCHES + 1 lists
   that are rarest for each of the two, so only these are posted. The lists of
   values that very many documents share, such as those of a common passage, are
   skipped. A pair's collisions are then counted on the two whole signatures.
3. Members of a posting list are first paired with the list's most central member,
   the one whose other values are the most widely shared: in a group of edited
   copies that is the text they stem from.
   Confirmed pairs give components. Lists that lie within one component need no
   more pairs; in the others, only pairs between components are still compared.
   So a group of copies costs a star, not all of its pairs.
4. A list may stay open and crowded, as when many pages share a template but little
   else. Its members are compared only if they share one of their rarest shingles,
   which every linked pair does. Templates are common, so they bring no pairs.
5. Every pair is confirmed on the full shingle sets before it counts as a link.

MATCHES is set so low that a pair at a similarity of exactly 0.75 is missed with
a probability of about 1 in 100,000, and closer pairs far less often.

Defined results: null and empty texts have no shingles and are linked with
nothing. Rows that repeat an id belong to the class of their own text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .shingles import shingle_sets

COORDINATES = 48
MATCHES = 23
PREFIX = COORDINATES - MATCHES + 1
PLANES = 8
SKETCH = 16
BROADCAST_IDS = 2_000_000
CROWD = 128  # members outside its main component from which an open list is compared by rare shingles
PAIRS_PER_TASK = 256  # pairs of one central text that a task confirms
_rng = np.random.default_rng(7)
_TIMES = _rng.integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_PLUS = _rng.integers(0, 2**63, COORDINATES, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the COORDINATES hash functions, as 32-bit integers."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 1 << 15):
        part = shingles[i : i + (1 << 15)]
        for k in range(COORDINATES):
            least[k] = min(least[k], (part * _TIMES[k] + _PLUS[k]).min())
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures, sketches = [], [], [], []
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            signatures.append(signature(s))
            sketches.append(parity_sketch(s))
        signed = np.array(signatures, np.int32).reshape(-1, COORDINATES)
        packed = np.hstack([bit_planes(signed), np.array(sketches, np.int64).reshape(-1, SKETCH)])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(list(signed), pa.list_(pa.int32())),
                pa.array(list(packed), pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "digest", "signature", "packed"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.view(np.int64) for s in shingle_sets(batch.column(1))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), sets], ["id", "parts", "shingles"])


def bit_planes(signatures: np.ndarray) -> np.ndarray:
    """Per signature PLANES longs: bit i of long j is bit j of coordinate i."""
    places = np.left_shift(np.int64(1), np.arange(COORDINATES, dtype=np.int64))
    return np.stack([((signatures >> j) & 1).astype(np.int64) @ places for j in range(PLANES)], axis=1)


def _agreeing(a: str, b: str) -> Column:
    """In how many coordinates two signatures agree, told by the low PLANES bits of each value.

    Different values share these bits once in 256 times, so this may count a
    little too much, never too little.
    """
    differing = reduce(Column.bitwiseOR, [F.col(a)[j].bitwiseXOR(F.col(b)[j]) for j in range(PLANES)])
    return F.lit(COORDINATES) - F.bit_count(differing)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """SKETCH longs whose bits tell whether an odd number of shingles fell on them."""
    odd = np.bincount((shingles & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _near(a: str, b: str, percent: int) -> Column:
    """Whether sizes, signatures and sketches allow the similarity; a, b are suffixes of n_, packed_.

    A shingle that only one set has flips one bit of the sketches' difference at
    most, so sketches that differ in more bits than the sets may differ in
    shingles rule a pair out for certain.
    """
    n_a, n_b, s_a, s_b = (F.col(f"{c}_{x}") for c in ("n", "packed") for x in (a, b))
    apart = reduce(Column.__add__, [F.bit_count(s_a[j].bitwiseXOR(s_b[j])) for j in range(PLANES, PLANES + SKETCH)])
    return (
        (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
        & (_agreeing(f"packed_{a}", f"packed_{b}") >= MATCHES)
        & ((100 + percent) * apart <= (100 - percent) * (n_a + n_b))
    )


def _shingles_of(rows: DataFrame, ids: DataFrame, few: bool) -> DataFrame:
    """(id, part, shingles) for ids (doc_id, parts), each once for every part from 0; few: ids may be broadcast."""
    chosen = rows.join(F.broadcast(ids) if few else ids, "doc_id").select("doc_id", "text", "parts")
    sets = chosen.mapInArrow(_sets, "id long, parts long, shingles array<long>")
    return sets.select("id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "shingles").dropDuplicates(["id", "part"])


def _confirmed(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity.

    Sets are made for the documents in pairs only. The central text of a large group
    is in very many pairs; these are dealt over several tasks, each with a copy of its set.
    """
    pairs = materialize(pairs, "pairs")
    few = pairs.count() <= BROADCAST_IDS // 2
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.ceil(F.count("*") / PAIRS_PER_TASK).alias("parts"))
    busy = ids.where("parts > 1")
    dealt = pairs
    for end, other in ("ab", "ba"):
        parts = busy.select(F.col("doc_id").alias(end), "parts")
        dealt = dealt.join(F.broadcast(parts) if few else parts, end, "left").withColumn(
            f"part_{end}", F.pmod(F.xxhash64(other), F.coalesce("parts", F.lit(1).cast("long")))
        ).drop("parts")
    sets = _shingles_of(rows, ids, few)
    left, right = (sets.select(F.col("id").alias(x), F.col("part").alias(f"part_{x}"), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        dealt.join(right, ["b", "part_b"])
        .join(left, ["a", "part_a"])
        .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both))
        .select("a", "b")
    )


def _sharing_rare(members: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members (id, component, n, packed) from different components that may be similar.

    With shingles ordered from rare to common, sets of the given similarity share
    one among the first of each: those beyond what the overlap must hold. The
    shorter set's part is smaller, as the overlap is a larger share of it.
    """
    members = materialize(members, "crowd")
    few = members.count() <= BROADCAST_IDS
    sets = _shingles_of(rows, members.select(F.col("id").alias("doc_id"), F.lit(1).cast("long").alias("parts")), few)
    held = materialize(sets.select("id", F.explode("shingles").alias("shingle")), "crowd-shingles")
    shared = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    own = Window.partitionBy("id")
    # Shingles that no other member has come first and bring no pairs, so only their number counts.
    place = F.row_number().over(own.orderBy("holders", "shingle")) - F.count("*").over(own)
    ranked = held.join(shared, "shingle").select("id", "shingle", place.alias("place")).join(members, "id")
    beyond = lambda part, whole: F.col("place") <= 1 - F.ceil(F.col("n") * part / whole)
    posted = materialize(ranked.where(beyond(percent, 100)), "rare")
    mixed = posted.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("shingle")
    posted = posted.join(mixed, "shingle")
    a, b = (
        side.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("id", "component", "n", "packed")))
        for x, side in (("a", posted.where(beyond(2 * percent, 100 + percent))), ("b", posted))
    )
    return (
        a.join(b, "shingle")
        .where((F.struct("n_a", "id_a") < F.struct("n_b", "id_b")) & (F.col("component_a") != F.col("component_b")) & _near("a", "b", percent))
        .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """One row per row of docs: doc_id, n_shingles, component_id (smallest id reachable over links), kept.

    percent is the least similarity of a link, in hundredths.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    signed = materialize(rows.mapInArrow(_sign, "doc_id long, n_shingles long, digest binary, signature array<int>, packed array<long>"), "signatures")
    known = signed.where("digest is not null and doc_id is not null")
    classes = materialize(
        known.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"), F.first("packed").alias("packed")),
        "classes",
    )
    slim = classes.select("id", "n", "packed")
    posted = classes.select("id", F.posexplode("signature").alias("coordinate", "value")).select(
        "id", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("list")
    )
    lists = posted.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("id")
    posted = materialize(
        posted.join(lists, "list")
        .withColumn("rank", F.row_number().over(own.orderBy("n", "list")) + COORDINATES - F.count("*").over(own))
        .withColumn("central", F.struct(F.sum("n").over(own).alias("score"), (-F.col("id")).alias("id")))
        .where(F.col("rank") <= PREFIX)
        .select("list", "id", "central"),
        "postings",
    )
    heads = posted.groupBy("list").agg((-F.max("central")["id"]).alias("head"))

    def similar(pairs: DataFrame) -> DataFrame:
        """Pairs that whole signatures and sketches leave possible."""
        a, b = (slim.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("packed").alias(f"packed_{x}")) for x in "ab")
        return pairs.join(b, "b").join(a, "a").where(_near("a", "b", percent)).select("a", "b")

    stars = posted.join(heads, "list").where("id <> head").select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct()
    links = materialize(_confirmed(similar(stars), rows, percent), "links")
    grouped = materialize(connected_components(links), "components")

    # Lists that still touch several components: compare across components only.
    labelled = posted.join(grouped, "id", "left").select("list", "id", F.coalesce("component", "id").alias("component"))
    # Members outside a list's main component are compared with all others, so its own members never meet.
    members = labelled.groupBy("list", "component").agg(F.count("*").alias("members"))
    main = F.max(F.struct("members", "component"))["component"]
    open_lists = members.groupBy("list").agg(main.alias("main"), (F.sum("members") - F.max("members")).alias("others")).where("others > 0")
    still = materialize(labelled.join(open_lists, "list").join(slim, "id").withColumn("inside", F.col("component") == F.col("main")), "open")
    left = still.where(F.col("others") < CROWD)
    # Similar sets have similar sizes, so they lie in the same band of sizes or in neighbouring ones.
    band = F.floor(F.log("n") / math.log(100 / percent)).cast("int") if percent < 100 else F.col("n")
    a, b = (
        side.select("list", band.alias("band") if x == "a" else F.explode(F.array(band - 1, band, band + 1)).alias("band"),
                    *(F.col(c).alias(f"{c}_{x}") for c in ("id", "component", "n", "packed", "inside")))
        for x, side in (("a", left.where("not inside")), ("b", left))
    )
    across = a.join(b, ["list", "band"]).where(
        (F.col("inside_b") | (F.col("id_a") < F.col("id_b")))
        & (F.col("component_a") != F.col("component_b"))
        & _near("a", "b", percent)
    )
    crowd = still.where(F.col("others") >= CROWD).select("id", "component", "n", "packed").dropDuplicates(["id"])
    candidates = across.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).union(_sharing_rare(crowd, rows, percent))
    more = _confirmed(candidates.distinct(), rows, percent)
    grouped = connected_components(grouped.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    named = classes.select("digest", "id").join(grouped, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return signed.join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
