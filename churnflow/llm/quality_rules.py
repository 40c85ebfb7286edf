"""Quality rules learned from labelled documents.

Text statistics are computed for every document with built-in functions.  A decision list
that rejects poor documents is learned from the labelled ones by sequential covering and
becomes one Spark conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.common import materialise, spaced

SYMBOLS = "[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_EXTRA = ["n_marks", "n_lines"]
# What the rules test: a name and the value as an expression over the counts.
FEATURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "exclamations_per_word": "n_marks / n_words",
    "words_per_line": "n_words / n_lines",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs.doc_id`` with the counts of each whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in three-word windows found twice or more), and the counts of
    exclamation marks and of lines with a word.  A null or empty text has 0 everywhere.  One
    row comes out for each row that goes in; nothing is shuffled.

    Windows are compared by their 64-bit hashes.  Where a text has a repeated one, each hash
    gets the window's position in its low bits, as many as the text's length needs; once
    sorted, equal windows stand side by side.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(
        "doc_id", "text", F.split(spaced(F.col("text")), " ").alias("pieces"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = split.select(
        "doc_id", F.array_remove("pieces", "").alias("words"),
        (F.length("text") - F.size("pieces") + 1).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).cast("long").alias("n_marks"),
        F.size("lines").cast("long").alias("n_lines"))
    windows = counted.withColumn("windows", F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))))
    coded = windows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), *COUNTS[1:4], *_EXTRA,
        F.expr("shiftleft(1L, cast(ceil(log2(greatest(size(words), 2))) as int)) - 1").alias("low"),
        "windows").withColumn("coded", F.expr("""
            case when size(array_distinct(windows)) < size(windows)
                 then sort_array(transform(windows, (x, i) -> x & ~low | i)) end"""))
    # The repeated windows in text order; each adds the words that the one before left out.
    places = coded.withColumn("places", F.expr("""
        sort_array(transform(
            filter(coded, (x, i) -> (x ^ coalesce(get(coded, i + 1), ~x)) & ~low = 0
                                    or (x ^ coalesce(get(coded, i - 1), ~x)) & ~low = 0), x -> x & low))"""))
    repeated = F.expr("""
        aggregate(places, named_struct('n', 0L, 'end', 0L),
                  (s, p) -> named_struct('n', s.n + p + 3 - greatest(s.end, p), 'end', p + 3), s -> s.n)""")
    return places.select("doc_id", *COUNTS[:4], F.coalesce(repeated, F.lit(0)).alias("n_repeat_words"), *_EXTRA)


def with_features(stats: DataFrame) -> DataFrame:
    """The rule features beside the counts; 0 where a denominator is 0."""
    return stats.select("*", *[F.coalesce(F.expr(e.replace("/ ", "/ nullif(") + ", 0)" if "/" in e else e).cast("double"),
                                          F.lit(0.0)).alias(name) for name, e in FEATURES.items()])


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions that rejects a document."""

    conditions: tuple[Condition, ...]
    precision: float

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, [c.column() for c in self.conditions])

    def __str__(self) -> str:
        return " and ".join(f"{c.feature} {'>' if c.above else '<='} {c.threshold:.4g}" for c in self.conditions)


def _bin(value: Column, thresholds: list[float]) -> Column:
    """How many of the thresholds are below ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t < value))


def _splits(rows: list, thresholds: dict[str, list[float]]) -> dict[Condition, list[int]]:
    """Good and poor rows that each condition covers, of the growing and of the pruning part:
    [grow good, grow poor, prune good, prune poor], from counts by feature and bin."""
    bins: dict[str, dict[int, list[int]]] = {}
    for r in rows:
        cell = bins.setdefault(r.feature, {}).setdefault(r.bin, [0, 0, 0, 0])
        cell[2 * int(r.prune) + int(r.poor)] += r.n
    out = {}
    for feature, cells in bins.items():
        total = [sum(c[i] for c in cells.values()) for i in range(4)]
        for k, threshold in enumerate(thresholds[feature]):
            low = [sum(c[i] for b, c in cells.items() if b <= k) for i in range(4)]
            out[Condition(feature, False, threshold)] = low
            out[Condition(feature, True, threshold)] = [t - x for t, x in zip(total, low)]
    return out


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, n_bins: int = 40,
                min_precision: float = 0.8, min_rows: int = 3) -> list[Rule]:
    """An ordered list of rules that reject poor documents, learned from all labelled rows.

    ``labelled`` has the rule features and ``quality`` (1 good, 0 poor; other rows are left
    out).  Each rule grows on two thirds of the rows still uncovered by the condition with
    the best information gain, is cut back to the prefix that does best on the other third,
    and is kept while its precision there reaches ``min_precision``.  Every step is one Spark
    aggregate; only counts by feature and bin come to the driver.  Without poor rows the list
    is empty.
    """
    names = list(FEATURES)
    rows = materialise(labelled.where("quality in (0, 1)").select(
        *names, (F.col("quality") == 0).alias("poor"),
        (F.pmod(F.xxhash64(*names), F.lit(3)) == 0).alias("prune")), "labelled-statistics")
    shares = [(i + 1) / n_bins for i in range(n_bins - 1)]
    # Thresholds come from the poor and the good rows alike, so a rare kind of page has some.
    cuts = rows.groupBy("poor").agg(*[F.percentile_approx(n, shares, 2000).alias(n) for n in names]).collect()
    values = {n: sorted({float(v) for r in cuts for v in (r[n] or [])}) for n in names}
    thresholds = {n: [(a + b) / 2 for a, b in zip(v, v[1:])] for n, v in values.items()}
    thresholds = {n: t for n, t in thresholds.items() if t}
    if not thresholds:
        return []
    binned = F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"),
                 _bin(F.col(n), t).alias("bin"))
        for n, t in thresholds.items()])).alias("f")
    rules: list[Rule] = []
    left = rows
    while len(rules) < max_rules:
        chosen: list[tuple[Condition, list[int]]] = []
        covered = left
        while len(chosen) < max_conditions:
            counts = (covered.select("poor", "prune", binned).groupBy("poor", "prune", "f.feature", "f.bin")
                      .agg(F.count("*").alias("n")).collect())
            options = _splits(counts, thresholds)
            if not options:
                break
            some = next(iter(options.values()))
            opposite = options[Condition(next(iter(options)).feature, True, next(iter(options)).threshold)]
            good, poor = some[0] + opposite[0], some[1] + opposite[1]
            if poor == 0 or good == 0 and chosen:
                break

            def gain(n: list[int]) -> float:
                return n[1] * (math.log2((n[1] + 1) / (n[0] + n[1] + 2)) - math.log2((poor + 1) / (good + poor + 2)))

            best = max(options, key=lambda c: (gain(options[c]), c.feature, c.above, -c.threshold))
            if gain(options[best]) <= 0 or options[best][1] < min_rows:
                break
            chosen.append((best, options[best]))
            covered = covered.where(best.column())
        if not chosen:
            break
        worth = [(n[3] - n[2]) / (n[2] + n[3] + 1) for _, n in chosen]
        size = max(range(len(worth)), key=lambda i: (worth[i], -i)) + 1
        n = chosen[size - 1][1]
        precision = (n[1] + n[3]) / max(1, sum(n))
        if precision < min_precision:
            break
        rules.append(Rule(tuple(c for c, _ in chosen[:size]), precision))
        left = left.where(~rules[-1].column())
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a row, from 1; null when none does."""
    if not rules:
        return F.lit(None).cast("int")
    first, *rest = rules
    column = F.when(first.column(), 1)
    for i, rule in enumerate(rest, 2):
        column = column.when(rule.column(), i)
    return column


def apply_quality_rules(docs: DataFrame, labels: DataFrame, min_words: int = 50,
                        max_repeated_percent: int = 50) -> DataFrame:
    """Every document with its counts, ``base_failed``, ``kept`` and the rule that rejected it.

    A document fails the base rules with fewer than ``min_words`` words, or when more than
    ``max_repeated_percent`` of its words stand in repeated three-word windows.  ``labels``
    has ``doc_id`` and ``quality``; repeated labels count as often as they occur, null ones
    not at all.  Extra columns of either table are ignored.
    """
    stats = with_features(materialise(text_statistics(docs), "text-statistics"))
    rules = learn_rules(stats.join(labels.select("doc_id", "quality"), "doc_id"))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    return (stats.withColumn("base_failed", failed).withColumn("rule", rejected_by(rules))
            .select("doc_id", *COUNTS, "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))
