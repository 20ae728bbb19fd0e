"""Periodic runs in the words of a text: stretches that repeat one phrase over and over.

A run is a stretch of consecutive words with a smallest period, which no neighbouring word
extends. Every run holds, under one of the two orders of the alphabet, a Lyndon word as long as its
period: a phrase smaller than all its proper suffixes. So:

1. Words of which no five in a row occur twice nearby cannot be in a run and are passed over.
2. The first phase of a suffix sorter that groups suffixes by their Lyndon prefixes
   (Baier's) gives the longest Lyndon word at every position. It runs once under each order.
3. Lyndon words of one length in a row are the roots of a possible run. Comparing the text with itself,
   one period on, extends them to both sides as far as it goes.

Each text is handled on its own, in time about linear in its length, and no rows are shuffled.

Defined results: a null text counts as empty and has no runs. Repeated rows are rows
of their own. Ids are passed on as they are, nulls included. Other columns of the input are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST, TIMES = 6, 4  # a run has at least LEAST words and TIMES periods
GRAM = 5  # so every word of a run lies in GRAM words that occur again one period on
_rng = np.random.default_rng(11)
_MIX = _rng.integers(1, 2**63, GRAM, dtype=np.uint64) | np.uint64(1)
RUN = "struct<start: long, length: long, period: long>"


def lyndon_lengths(letters: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position, by Baier's grouping.

    Suffixes are grouped by the prefix known so far, in rising order. From the highest
    group down, each suffix of a group hands its prefix to the nearest suffix before it
    that lies in a lower group. That one's prefix grows by it, so it moves to a new group just above
    its old one. When a group's turn comes, its prefix is the Lyndon word sought.
    """
    n = len(letters)
    order = sorted(set(letters))
    number = {c: g for g, c in enumerate(order)}
    group = [number[c] for c in letters]
    length = [1] * len(order)
    below = list(range(-1, len(order) - 1))  # the next lower group of each group
    above = list(range(1, len(order) + 1))
    members: list[list[int]] = [[] for _ in order]
    for i, g in enumerate(group):
        members[g].append(i)
    before = [-2] * n  # of finished suffixes: a place before them, on the way to the nearest unfinished one
    top = len(order) - 1
    while top >= 0:
        here = [i for i in members[top] if group[i] == top]
        for i in here:
            before[i] = i - 1
        taken: dict[int, int] = {}
        for i in here:
            j = i - 1
            while j >= 0 and before[j] != -2:
                j = before[j]
            k = i  # shorten the way for later searches
            while k != j and k >= 0:
                before[k], k = j, before[k]
            if j >= 0:
                taken[j] = taken.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in taken.items():
            moved.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moved, reverse=True):
            new = len(length)
            length.append(length[old] + times * length[top])
            members.append(moved[times, old])
            for j in moved[times, old]:
                group[j] = new
            higher = above[old]
            below.append(old)
            above.append(higher)
            above[old] = new
            if higher < len(below):
                below[higher] = new
        top = below[top]
    return [length[g] for g in group]


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are equal, compared in growing pieces."""
    n, at, step = min(len(a), len(b)), 0, 16
    while at < n:
        differ = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 4 * step
    return n


def _runs_between(words: np.ndarray, low: int, high: int) -> set[tuple[int, int, int]]:
    """The runs (start, length, period) of words[low:high], which no run crosses."""
    part = words[low:high]
    found = set()
    for letters in (part, -part):
        sizes = np.array(lyndon_lengths(letters.tolist()), np.int64)
        # A run of four periods holds three whole roots in a row at least.
        at = np.flatnonzero(np.arange(len(sizes)) + 3 * sizes <= len(sizes))
        q = sizes[at]
        roots = (sizes[at + q] == q) & (sizes[at + 2 * q] == q)
        for step in (0, q):
            roots &= (part[at + step] == part[at + step + q]) & (part[at + step + q - 1] == part[at + step + 2 * q - 1])
        known: dict[int, int] = {}  # where the last run of each period ends
        for s, q in zip(at[roots].tolist(), q[roots].tolist()):
            if s + q < known.get(q, 0):
                continue
            right = _matching(part[s:], part[s + q :])
            left = _matching(part[:s][::-1], part[: s + q][::-1]) if right >= q else 0
            if left + right + q >= max(LEAST, TIMES * q):
                found.add((low + s - left, left + right + q, q))
                known[q] = s + right + q
    return found


def _recurring(grams: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Which grams occur more than once in their part of the text."""
    order = np.lexsort((grams, part))
    g, p = grams[order], part[order]
    same = (g[1:] == g[:-1]) & (p[1:] == p[:-1])
    out = np.zeros(len(grams), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's words, by start and period."""
    if len(words) < LEAST:
        return []
    codes = {w: i for i, w in enumerate(dict.fromkeys(words), 1)}
    if len(codes) == len(words):
        return []
    ids = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    count = len(ids) - GRAM + 1
    grams = sum(ids[k : k + count].view(np.uint64) * _MIX[k] for k in range(GRAM))
    inside = np.zeros(len(ids) + 1, np.int64)
    part = np.zeros(count, np.int64)
    for _ in range(2):  # first anywhere in the text, then within one stretch of such words
        again = _recurring(grams, part)
        if not again.any():
            return []
        steps = np.zeros(len(ids) + 1, np.int64)
        steps[:count] += again
        steps[GRAM:] -= again
        inside = np.cumsum(steps) > 0
        part = np.cumsum(np.diff(inside.astype(np.int64), prepend=0) == 1)[:count]
        part[~again] = -1 - np.flatnonzero(~again)
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0))
    found = set()
    for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if high - low >= LEAST:
            found |= _runs_between(ids, low, high)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that come after the first period of a run."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return b" ".join([words[i] for i in np.flatnonzero(~dropped).tolist()])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = ["start", "length", "period"]
    for batch in batches:
        runs, texts = [], []
        for t in batch.column(1):
            words = (t.as_py() or b"").split()
            found = find_runs(words)
            runs.append([dict(zip(fields, r)) for r in found])
            texts.append(collapse(words, found))
        kind = pa.list_(pa.struct([(f, pa.int64()) for f in fields]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind), pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, runs (start, length, period in words), collapsed (the text without repeated periods)."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    found = rows.mapInArrow(_search, f"doc_id long, runs array<{RUN}>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
