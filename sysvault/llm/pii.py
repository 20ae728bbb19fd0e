"""Personal data: wide candidate generators, boosted trees and a calibrated threshold.

Generators propose every span that might be an e-mail address, an IP address, a
payment card or a telephone number. Spans that meet their kind's full format are
always reported, and those that fail a check (check digit, octet range, number of
digits) never are. What no check can judge are loose forms, such as a telephone number
without its country code. These are scored by gradient-boosted trees over format and
context, and reported when the score passes a threshold calibrated on held-out examples.

The trees learn from every text of the corpus. Its numbers and addresses in
full are shown as people write them loosely, without country code or with (at) for the
@, in the words that surround them. A bare row of digit groups with no such words is
no example, since it may be any number. Loose forms that are part of another kind's
span are certainly wrong. Made-up texts add known forms and, as many as the corpus
gives examples, rows of years, sizes and counts that only look like telephone numbers.
Examples are described in steps and counted by description on the cluster, so what the
trees are fitted to is a table of counts, however large the corpus.

Positions count code points, ends are exclusive. Null and empty texts hold nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_SET = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3}[ .-]?[0-9]{2}[ .-]?[0-9]{2,4}(?![0-9])")
_LOOSE_EMAIL = re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?:(?: ?\(dot\) ?| ?\[dot\] ?|\.)[A-Za-z0-9-]{1,63}){1,8}")
_CUES = re.compile(r"(?i)mail|contact|write|phone|\btel|call|fax|mobile|reach|\bring\b|dial|whatsapp")
_COUNTRY = re.compile(r"\+[0-9]{1,3}[ .-]+(?=[(0-9])")
THRESHOLD_PRECISION = 0.98
HELD_OUT = 30  # percent of the texts whose examples set the threshold
WEIGHT = 20_000  # weight of all the corpus's examples together, if they are more
MADE = 5000  # rows of ordinary numbers that are made up
STEPS = [*range(25), 32, 48, 64, 96]  # lengths and numbers of digits are rounded down to these
#: Made-up texts whose candidates are all personal data, and others that only look like it.
KNOWN = (
    "call (555) 010-1234", "phone 555 010 1234", "tel. 555.010.1234", "fax: 030-555-01-23", "or 555-010-1234 after six", "(030) 555 0123",
    "write to jane (at) example.com", "jane[at]example[dot]com", "jane.doe (at) mail (dot) example (dot) com", "reach me on 555 010 1234",
    "my mobile is 0170 555 0123", "555-010-1234", "dial 555 010 12 34", "at (555) 010 1234.",
)
KNOWN_WRONG = ("card 4111 1111 1111 1112 1234", "1200 300 4500 600 7100 250 3900 810", "10 200 3000 40 500 6000 70 800 9000", "12 345 6789 12 345 6789 12")
#: Words around numbers that are no telephone numbers.
BEFORE = ("", "population", "years", "about", "between", "rows", "sizes", "from", "costs", "in total", "page", "of", "and", "table:")
AFTER = ("", " people", " units", " km", " and more", " in all", ".", ", then", " euros", " items")


def luhn(digits: str) -> bool:
    """Whether the number's check digit is right."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Address spans, found from each @ outwards, so that long words cost no retries."""
    at, free = text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        begin = at
        while begin > free and text[begin - 1] in _LOCAL_SET:
            begin -= 1
        if domain and begin < at:
            free = domain.end()
            yield begin, free
        at = text.find("@", max(at + 1, free))


def _digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def candidates(text: str) -> Iterator[tuple[int, int, int, bool | None]]:
    """(kind index, start, end, whether the full format is met; None for loose forms, which no check can judge)."""
    if "@" in text:
        for a, b in _emails(text):
            yield 0, a, b, True
    if "(at)" in text or "[at]" in text:
        for m in _LOOSE_EMAIL.finditer(text):
            yield 0, m.start(), m.end(), None
    for m in _IP.finditer(text):
        yield 1, m.start(), m.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _digits(m[0])
            if 13 <= len(digits) <= 19:
                yield 2, m.start(), m.end(), luhn(digits)
    if "+" in text:
        for m in _PHONE.finditer(text):
            yield 3, m.start(), m.end(), 9 <= len(_digits(m[0])) <= 15
    for m in _LOOSE_PHONE.finditer(text):
        yield 3, m.start(), m.end(), None


def _meets(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether a span overlaps any of these."""
    spans = sorted(spans)
    starts, ends = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))

    def test(a: int, b: int) -> bool:
        i = bisect_left(starts, b) - 1
        return i >= 0 and ends[i] > a

    return test


def _step(n: int) -> int:
    return STEPS[bisect_right(STEPS, n) - 1]


def describe(text: str, kind: int, a: int, b: int, loosely: bool = False) -> list[float]:
    """Format and context of a candidate; loosely describes a full one as if written in its loose form."""
    s = text[a:b]
    if loosely:
        s = _COUNTRY.sub("", s) if kind == 3 else s.replace("@", " (at) ")
    groups = re.findall(r"[0-9]+", s)
    before, after = text[max(0, a - 24) : a], text[b : b + 2]
    return [
        kind, _step(len(s)), _step(len(_digits(s))), _step(len(groups)), _step(max(map(len, groups), default=0)), float("(" in s), float("." in s), float("-" in s),
        float(bool(_CUES.search(before))), float(before[-1:].isalnum()), float(after[:1].isalnum()),
        float(any("0" <= c <= "9" for c in before[-2:] + after)),
    ]


def number_rows(count: int, seed: int = 5) -> Iterator[str]:
    """Made-up rows of ordinary numbers with the shape of a telephone number."""
    rng = np.random.default_rng(seed)
    for _ in range(count):
        year, low, mid, high = rng.integers([1000, 10, 100, 1000], [2100, 1000, 1000, 10_000]).tolist()
        numbers = f"{year if rng.random() < 0.3 else low} {mid} {high}"
        yield f"{rng.choice(BEFORE)} {numbers}{rng.choice(AFTER)}"


class BoostedTrees:
    """Logistic gradient boosting with trees of two levels, on weighted examples."""

    def __init__(self, rounds: int = 40, rate: float = 0.3):
        self.rounds, self.rate, self.trees, self.base = rounds, rate, [], 0.0

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> BoostedTrees:
        share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        cuts = [np.unique(x[:, j])[:-1] for j in range(x.shape[1])]
        total = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            tree = self._grow(x, weight * (y - p), weight * p * (1 - p), cuts, 2)
            self.trees.append(tree)
            total += self._value(tree, x)
        return self

    def _grow(self, x, gradient, curvature, cuts, depth):
        all_g, all_h = gradient.sum(), curvature.sum()
        leaf = self.rate * float(all_g / (all_h + 1.0))
        if not depth or len(x) < 2:
            return leaf
        best = (1e-6, None)
        for j, at in enumerate(cuts):
            if not len(at):
                continue
            bins = np.searchsorted(at, x[:, j])
            g, h = (np.cumsum(np.bincount(bins, v, len(at) + 1))[:-1] for v in (gradient, curvature))
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            i = int(np.argmax(gain))
            if gain[i] > best[0]:
                best = (gain[i], (j, float(at[i])))
        if best[1] is None:
            return leaf
        j, at = best[1]
        left = x[:, j] <= at
        return (j, at, *(self._grow(x[s], gradient[s], curvature[s], cuts, depth - 1) for s in (left, ~left)))

    def _value(self, tree, x):
        if isinstance(tree, float):
            return np.full(len(x), tree)
        j, at, low, high = tree
        return np.where(x[:, j] <= at, self._value(low, x), self._value(high, x))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of personal data for each row of features."""
        return 1 / (1 + np.exp(-(self.base + sum(self._value(t, x) for t in self.trees))))


def examples(text: str) -> Iterator[tuple[list[float], bool]]:
    """Descriptions of loose forms whose verdict is certain, with the verdict."""
    found = list(candidates(text))
    other = {k: _meets([(a, b) for kind, a, b, full in found if full and kind != k]) for k in (0, 3)}
    same = {k: _meets([(a, b) for kind, a, b, full in found if full and kind == k]) for k in (0, 3)}
    for kind, a, b, full in found:
        if full and kind == 0:
            yield describe(text, kind, a, b, loosely=True), True
        elif full and kind == 3 and _COUNTRY.match(text, a, b):
            if _CUES.search(text, max(0, a - 24), a) or set(text[a:b]) & set("(-"):
                yield describe(text, kind, a, b, loosely=True), True
        elif full is None and other[kind](a, b) and not same[kind](a, b):
            yield describe(text, kind, a, b), False


def _described(texts: Iterable[str], right: bool) -> list[tuple[list[float], bool]]:
    return [(describe(t, kind, a, b), right) for t in texts for kind, a, b, full in candidates(t) if full is None]


def train(found: list[tuple[list[float], bool, bool, int]], seed: int = 3) -> tuple[BoostedTrees, float]:
    """The trees, and the lowest threshold from 0.5 up at which held-out examples reach the wanted precision.

    found: (description, verdict, whether held out, number of such examples). The known forms are
    always learned from and never held out. Rows of ordinary numbers are made for both, so that
    precision is measured on what is easily mistaken.
    """
    total = sum(n for *_, n in found)
    made = _described(number_rows(MADE), False)
    held = np.random.default_rng(seed).random(len(made)) < HELD_OUT / 100
    scale = min(1.0, WEIGHT / max(total, 1))
    each = max(200.0, total * scale) / len(made)
    rows = [(x, y, False, 1.0) for x, y in _described(KNOWN, True) + _described(KNOWN_WRONG, False)]
    rows += [(x, y, h, n * scale) for x, y, h, n in found] + [(x, y, h, each) for (x, y), h in zip(made, held)]
    x, y, held, weight = (np.array(c, kind) for c, kind in zip(zip(*rows), (float, float, bool, float)))
    model = BoostedTrees().fit(x[~held], y[~held], weight[~held])
    score, truth, weight = model.predict(x[held]), y[held], weight[held]
    order = np.argsort(-score, kind="stable")
    score, precision = score[order], np.cumsum((truth * weight)[order]) / np.cumsum(weight[order])
    # Equal scores pass or fail together, so precision counts at the last of them.
    last = np.append(score[1:] < score[:-1], True) & (score >= 0.5)
    good = np.flatnonzero(last & (precision >= THRESHOLD_PRECISION))
    end = good[-1] + 1 if len(good) else 0
    # The next lower score is the first that costs too much precision.
    below = score[end] if end < len(score) else 0.0
    return model, max(0.5, float(np.nextafter(below, 2)))


def scan(text: str, model: BoostedTrees, threshold: float) -> tuple[list, list]:
    """(full-format spans, all reported spans), each (kind index, start, end) in order."""
    base, loose = [], []
    for kind, a, b, full in candidates(text):
        if full:
            base.append((kind, a, b))
        elif full is None:
            loose.append((kind, a, b))
    base.sort()
    if loose:
        # A loose form that overlaps a reported span adds nothing.
        taken = _meets([(a, b) for _, a, b in base])
        free = [c for c in loose if not taken(c[1], c[2])]
        if free:
            scores = model.predict(np.array([describe(text, *c) for c in free], float))
            return base, sorted(base + [c for c, p in zip(free, scores) if p >= threshold])
    return base, base


def _training_examples(docs: DataFrame) -> list[tuple[list[float], bool, bool, int]]:
    """All examples in docs (id, text) as (description, verdict, whether held out, number of them), in a fixed order.

    Equal texts are held out or learned from together.
    """
    # Every candidate has an at sign or a run of digits and separators.
    some = docs.where(F.col("text").rlike(r"[0-9][0-9 ().-]{5}|@|[(\[]at[)\]]"))
    some = some.select("text", (F.pmod(F.xxhash64("text"), F.lit(100)) < HELD_OUT).alias("held"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter((tuple(x), y, held.as_py()) for text, held in zip(*batch.columns) for x, y in examples(text.as_py()))
            x, y, held = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.bool_()), pa.array(held, pa.bool_()), pa.array(list(found.values()), pa.int64())],
                ["x", "y", "held", "n"],
            )

    counted = some.mapInArrow(run, "x array<double>, y boolean, held boolean, n long").groupBy("x", "y", "held").agg(F.sum("n").alias("n"))
    return sorted((r["x"], r["y"], r["held"], r["n"]) for r in counted.collect())  # one row per description


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_email, n_ip, n_card, n_phone, base, spans for every row of docs.

    base lists the full-format spans as kind:start:end by kind, then start; spans
    adds what the trees select. The trees learn from all texts of docs.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    model, threshold = train(_training_examples(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        show = lambda found: ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in found)
        for batch in batches:
            counts, base_text, all_text = [[] for _ in KINDS], [], []
            for text in batch.column(1):
                base, found = scan(text.as_py() or "", model, threshold)
                kinds = [k for k, _, _ in base]
                for k, c in enumerate(counts):
                    c.append(kinds.count(k))
                base_text.append(show(base))
                all_text.append(show(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(base_text, pa.string()), pa.array(all_text, pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"],
            )

    return rows.mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string")
