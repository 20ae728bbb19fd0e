"""Quality rules whose cutoffs keep false rejections within a proven limit.

Each rule rejects a text when one measure, such as the share of symbols, exceeds
a cutoff. Cutoffs are chosen per stratum (language) on labelled documents:

- A cutoff is admissible if the exact binomial test shows, from the good documents
  it would reject, that its false rejection rate is below the limit.
- Cutoffs are tested from the loosest to the strictest and testing stops at the
  first failure, so only the number of rules and strata needs a correction
  (Bonferroni). With all rules together, a stratum loses at most `limit` of its
  good documents, with the given confidence for all strata at once.
- Of the admissible cutoffs, the one that best parts bad from good is taken.

A rule without an admissible cutoff, as with few labels, rejects nothing. All of
it is native DataFrame work. Defined results: a null text has no words and fails
the base rule; a null language is a stratum of its own; null labels are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CUTOFFS = [0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def _occurrences(text: Column, characters: str) -> Column:
    """How often any of these ASCII characters occurs."""
    return reduce(Column.__add__, [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters]).cast("long")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in three-word windows found twice or more.

    Each window becomes a long: its hash above, its position in the low bits.
    Sorted, equal windows are neighbours. `words` must be a lambda variable or a
    plain column, because it is read once per window.
    """

    def covered(w: Column) -> Column:
        bits = F.ceil(F.log2(F.size(w) + 1.0)).cast("int")
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.call_function("shiftleft", F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), bits).bitwiseOR(i.cast("long")),
        )
        return bound(F.sort_array(windows), lambda p: spread(p, bits))

    def spread(p: Column, bits: Column) -> Column:
        like = lambda step: F.filter(p, lambda x, i: F.call_function("shiftright", x.bitwiseXOR(F.get(p, i + step)), bits) == 0)
        return bound(like(1), lambda first: F.when(F.size(first) > 0, places(F.array_union(first, like(-1)), bits)))

    def places(repeated: Column, bits: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        at = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low)))
        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(at, start, lambda s, x: F.struct(x.alias("last"), (s["n"] + F.least(F.lit(3).cast("long"), x - s["last"])).alias("n")), lambda s: s["n"])

    return F.coalesce(F.when(F.size(words) >= 4, covered(words)), F.lit(0)).cast("long")


def bound(value: Column, use) -> Column:
    """use(value), with value computed once however often use refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """The counts of every text that the rules are made of."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(stratum_col).cast("string").alias("stratum"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spaced = F.col("text")
    for c in SPACES[1:]:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = bound(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own")))
    return rows.select(
        "doc_id",
        "stratum",
        bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"))).alias("words"),
        (F.length("text") - _occurrences(F.col("text"), SPACES)).cast("long").alias("word_chars"),
        _occurrences(F.col("text"), SYMBOLS).alias("n_symbols"),
        _occurrences(F.col("text"), "!").alias("n_shouts"),
        counted.alias("lines"),
    ).select(
        "doc_id", "stratum", F.col("words.n").alias("n_words"), "word_chars", "n_symbols", "n_shouts", F.col("lines.all").alias("n_lines"),
        (F.col("lines.all") - F.col("lines.own")).cast("long").alias("n_dup_lines"), F.col("words.repeated").alias("n_repeat_words"),
    )


def _rules() -> dict[str, Column]:
    """Each rule's measure, between 0 and about 1; higher is worse."""
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "shouts": share("n_shouts", "word_chars"),
        "dup_lines": share("n_dup_lines", "n_lines"),
        "repeats": share("n_repeat_words", "n_words"),
    }


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """The probability of at most k successes in n trials, summed exactly in logarithms."""
    odds = F.log(F.lit(p / (1 - p)))
    start = F.struct((n * F.log(F.lit(1 - p))).alias("term"), F.exp(n * F.log(F.lit(1 - p))).alias("total"))

    def add(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((n - i + 1) / i) + odds
        return F.struct(term.alias("term"), (s["total"] + F.exp(term)).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1)).cast("long"))).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, start, add, lambda s: s["total"])


def cutoffs(labelled: DataFrame, limit: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """(stratum, rule, cutoff) from rows with the measures, stratum and good (boolean)."""
    rules = _rules()
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), value.alias("value")) for name, value in rules.items())))
    tried = F.explode(F.array(*map(F.lit, CUTOFFS)))
    totals = labelled.groupBy("stratum").agg(F.count_if("good").alias("n"))
    counts = (
        labelled.select("stratum", "good", values.alias("v")).select("stratum", "good", "v.rule", "v.value", tried.alias("cutoff"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(F.count_if(F.col("good") & (F.col("value") > F.col("cutoff"))).alias("lost"), F.count_if(~F.col("good") & (F.col("value") > F.col("cutoff"))).alias("caught"))
    )
    strata = totals.agg(F.count("*").alias("strata"))
    joined = counts.join(totals.withColumnRenamed("stratum", "of"), F.col("stratum").eqNullSafe(F.col("of"))).join(F.broadcast(strata), F.lit(True))  # one row
    each = limit / len(rules)
    chance = F.when(F.col("lost") < each * F.col("n"), binomial_at_most(F.col("lost"), F.col("n"), each)).otherwise(1.0)
    failed = (chance > (1 - confidence) / (len(rules) * F.col("strata"))).cast("int")
    looser = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    gain = F.struct((F.col("caught") - 10 * F.col("lost")).alias("gain"), F.col("cutoff").alias("cutoff"))
    return (
        joined.withColumn("failures", F.sum(failed).over(looser)).where("failures = 0")
        .groupBy("stratum", "rule").agg(F.max(gain)["cutoff"].alias("cutoff"))
    )


def filter_by_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", label_col: str = "quality",
    limit: float = 0.05, confidence: float = 0.95,
) -> DataFrame:
    """The measures of every row of docs, base_failed, and kept: whether all rules pass."""
    measured = materialize(measure(docs, id_col, text_col, stratum_col), "measures")
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("doc_id")).agg((F.min(label_col) == 1).alias("good"))
    rules = _rules()
    chosen = cutoffs(measured.join(known, "doc_id"), limit, confidence).groupBy(F.col("stratum").alias("of")).pivot("rule", list(rules)).agg(F.first("cutoff"))
    chosen = chosen.select("of", *(F.col(r).alias(f"cut_{r}") for r in rules))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    passes = reduce(Column.__and__, [F.coalesce(value <= F.col(f"cut_{r}"), F.lit(True)) for r, value in rules.items()])
    return measured.join(chosen, F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), (~base_failed & passes).alias("kept")
    )
