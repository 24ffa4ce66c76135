"""Quality rules that a person can read, learnt from labelled documents.

A document is described by a few counts of its words, symbols and lines.  Rules
are learnt one after another: a rule starts without conditions and gains the
threshold that best separates poor documents from good ones, until it covers no
good one; conditions that don't hold up on other labelled documents are cut off
again.  Documents that the rule covers are set aside, and the next rule is
learnt from the rest.  The finished list is one conditional expression.

Every step is a small aggregate over the labelled documents' counts: per
statistic, how many good and poor ones lie between two thresholds.  Only these
sums reach Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.folds import CALIBRATION, training_labels
from shopscope.llm.scratch import write_shared

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words

CUTS = 32  # thresholds tried per statistic and label
MOST_RULES = 16
MOST_CONDITIONS = 4
LEAST_PRECISION = 0.8  # share of poor documents among those a rule covers, on documents it was not grown from

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice.

    Windows are sorted by hash, so equal ones become neighbours, which are then
    compared word by word.  Each repeated window adds the words that the one
    before it in the text did not reach.
    """

    def window(at: Column) -> Column:
        return F.struct(F.xxhash64(*[F.get(words, at + i) for i in range(3)]).alias("hash"), at.alias("at"))

    def equal(one: Column, other: Column) -> Column:
        return F.coalesce((one["hash"] == other["hash"]) & (F.slice(words, one["at"] + 1, 3) == F.slice(words, other["at"] + 1, 3)), F.lit(False))

    def starts(windows: Column) -> Column:
        again = F.filter(F.sequence(F.lit(0), F.size(windows) - 1), lambda i: equal(F.get(windows, i), F.get(windows, i - 1))
                         | equal(F.get(windows, i), F.get(windows, i + 1)))
        return F.sort_array(F.transform(again, lambda i: F.get(windows, i)["at"]))

    def covered(found: Column) -> Column:
        state = lambda total, last: F.struct(total.alias("total"), last.alias("last"))
        return F.aggregate(found, state(F.lit(0), F.lit(-3)), lambda done, at: state(
            done["total"] + F.least(F.lit(3), at - done["last"]), at), lambda done: done["total"])

    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
    return F.when(F.size(words) < 3, 0).otherwise(covered(let(windows, starts)))


def count_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` (long) of every whole ``text``; null counts as empty.

    Lines end at ``\\n`` and count only if they hold a word; a repeated line is
    one equal to a line before it.
    """
    text = F.coalesce("text", F.lit(""))
    words = let(F.filter(F.split(text, SPACE), lambda w: w != ""), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).alias("n_distinct_words")))
    lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda found: F.struct(
        F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines")))
    symbols = F.length(text) - F.length(reduce(lambda left, sign: F.replace(left, F.lit(sign), F.lit("")), SYMBOLS, text))
    counted = docs.select("doc_id", words.alias("_words"), lines.alias("_lines"), symbols.alias("n_symbols"))
    return counted.select("doc_id", "n_symbols", "_words.*", "_lines.*").select("doc_id", *[F.col(c).cast("long") for c in COUNTS])


def breaks_base_rules() -> Column:
    """Too short, or made of repetition for the most part."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


# Each is a count, or a count divided by another.
STATISTICS: Mapping[str, tuple[str, str | None]] = {
    "words": ("n_words", None), "characters per word": ("word_chars", "n_words"), "symbols per word": ("n_symbols", "n_words"),
    "repeated lines per line": ("n_dup_lines", "n_lines"), "repeated words per word": ("n_repeat_words", "n_words"),
    "distinct words per word": ("n_distinct_words", "n_words"), "words per line": ("n_words", "n_lines"),
}


def statistic(name: str) -> Column:
    count, whole = STATISTICS[name]
    return F.coalesce(F.try_divide(F.col(count), F.col(whole)), F.lit(0.0)) if whole else F.col(count).cast("double")


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self) -> Column:
        value = statistic(self.name)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(Column.__and__, [c.holds() for c in rule], F.lit(True))


def rejected_by(rules: Sequence[Rule]) -> Column:
    """Text of the first rule that covers a row's counts; null if none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(covers(rule), " and ".join(map(str, rule))).otherwise(found)
    return found


def _thresholds(examples: DataFrame) -> dict[str, list[float]]:
    """Values to compare each statistic with: halfway between neighbouring quantiles of the good and the poor documents."""
    shares = [i / CUTS for i in range(CUTS)]
    rows = examples.groupBy("label").agg(*[F.percentile_approx(statistic(s), shares, 10_000).alias(s) for s in STATISTICS]).collect()
    values = {s: sorted({value for row in rows for value in row[s]}) for s in STATISTICS}
    return {s: [(low + high) / 2 for low, high in zip(found, found[1:])] for s, found in values.items()}


def _cuts_below(value: Column, cuts: Sequence[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value))


def _best_condition(examples: DataFrame, thresholds: Mapping[str, list[float]]) -> Condition | None:
    """The condition that gains most information about poor documents; None if none gains any."""
    names = list(STATISTICS)
    sums = examples.select("label", F.posexplode(F.array(*[_cuts_below(statistic(s), thresholds[s]) for s in names])).alias("statistic", "step")).groupBy("statistic", "step").agg(
        F.count_if(F.col("label") == 0).alias("poor"), F.count_if(F.col("label") == 1).alias("good")).collect()
    counts = {(r["statistic"], r["step"]): (r["poor"], r["good"]) for r in sums}
    best, most = None, 0.0
    for i, name in enumerate(names):
        cuts = thresholds[name]
        steps = [counts.get((i, step), (0, 0)) for step in range(len(cuts) + 1)]
        up_to = list(accumulate(steps, lambda a, b: (a[0] + b[0], a[1] + b[1])))
        poor, good = up_to[-1]
        if not poor:
            return None
        for cut, (p, g) in zip(cuts, up_to):
            for above, inside, others in ((False, p, g), (True, poor - p, good - g)):
                gain = inside * (math.log2(inside / (inside + others)) - math.log2(poor / (poor + good))) if inside else 0
                if gain > most * (1 + 1e-9):
                    best, most = Condition(name, above, cut), gain
    return best


def _pruned(rule: Rule, others: DataFrame) -> tuple[Rule, float]:
    """The beginning of ``rule`` that does best on documents it was not grown from, and its share of poor ones there."""
    ends = range(1, len(rule) + 1)
    sums = others.agg(*[F.count_if(covers(rule[:end]) & (F.col("label") == label)).alias(f"{end}_{label}") for end in ends for label in (0, 1)]).first()
    share = lambda end: sums[f"{end}_0"] / max(1, sums[f"{end}_0"] + sums[f"{end}_1"])
    best = max(ends, key=lambda end: (share(end), sums[f"{end}_0"]))
    return rule[:best], share(best)


def learn_rules(examples: DataFrame) -> list[Rule]:
    """Rules for poor documents, in the order they were learnt.

    ``examples`` holds ``COUNTS``, ``label`` (1 good, 0 poor) and ``fold``.
    Without examples of both kinds there are no rules.
    """
    examples = write_shared(examples, "examples")
    thresholds = _thresholds(examples)
    grown_from, others = examples.where(F.col("fold") != CALIBRATION), examples.where(F.col("fold") == CALIBRATION)
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule: Rule = ()
        while len(rule) < MOST_CONDITIONS and (condition := _best_condition(grown_from.where(covers(rule)), thresholds)):
            rule += (condition,)
        if not rule:
            break
        rule, precision = _pruned(rule, others)
        if precision < LEAST_PRECISION:
            break
        rules.append(rule)
        grown_from, others = grown_from.where(~covers(rule)), others.where(~covers(rule))
    return rules


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``COUNTS``, ``base_failed``, ``rule`` and ``kept`` of every document.

    ``labels`` holds ``doc_id`` and ``quality``.  Documents that break the base
    rules are not kept; of the others, those that a learnt rule covers are not,
    and ``rule`` tells which.  Rules are learnt only from documents that the
    base rules leave.  Empty texts, and null ones, are too short.
    """
    counts = write_shared(count_texts(docs), "counts").withColumn("base_failed", breaks_base_rules())
    examples = counts.where(~F.col("base_failed")).join(training_labels(labels, "quality"), "doc_id").select(*COUNTS, "label", "fold")
    rule = F.when(~F.col("base_failed"), rejected_by(learn_rules(examples)))
    return counts.withColumn("rule", rule).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
