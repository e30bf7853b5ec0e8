"""Quality rules for documents: text statistics and a decision list learned from labels.

All statistics are built-in expressions over the whole text. The learned part
is an ordered list of threshold conjunctions, such as ``symbols_per_word >
0.4 and upper_share <= 0.1``, that a person can read and change.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objectloom.llm.components import rows_where, unused_prefix
from objectloom.llm.sampling import first_by_hash
from objectloom.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Statistics that rules may test; none of them changes with length alone.
FEATURES = ["symbols_per_word", "repeat_share", "upper_share", "mean_word", "dup_lines_per_word"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of five that occurs more than once."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = lambda e, other: F.coalesce(F.get(s, other)["h"] == e["h"], F.lit(False))
            return F.transform(s, lambda e, i: F.when(same(e, i - 1) | same(e, i + 1), e["i"]))

        def length(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

        return let(let(ordered, lambda s: F.sort_array(F.array_compact(repeats(s)))), length)

    def hashes(w: Column) -> Column:
        most = F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))
        return F.transform(F.slice(w, 1, most), lambda x, i: F.xxhash64(x, *(F.get(w, i + d) for d in range(1, WINDOW))))

    return let(hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``COUNTS`` and ``FEATURES`` of each whole text.

    Words are what white space separates. A null or empty text has no words
    and every statistic is 0. Columns of ``docs`` that have these names are replaced.
    """
    new = unused_prefix(docs)
    w, c = f"{new}w", f"{new}c"
    text = F.col(text_col)
    solid = F.translate(F.coalesce(text, F.lit("")), SPACE, "")
    whole = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    )
    chars = lambda s: F.struct(
        F.length(s).cast("long").alias("word_chars"),
        (F.length(s) - F.length(F.translate(s, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.regexp_count(s, F.lit(r"\p{Lu}")).alias("upper"),
    )
    counted = docs.withColumns(
        {w: let(split_words(text), whole), c: let(solid, chars), "n_dup_lines": repeated_lines(text).cast("long")}
    )
    words, n = F.greatest(F.col(f"{w}.n_words"), F.lit(1)), F.greatest(F.col(f"{c}.word_chars"), F.lit(1))
    return counted.withColumns(
        {
            "n_words": F.col(f"{w}.n_words"),
            "word_chars": F.col(f"{c}.word_chars"),
            "n_symbols": F.col(f"{c}.n_symbols"),
            "n_repeat_words": F.col(f"{w}.n_repeat_words"),
            "symbols_per_word": F.col(f"{c}.n_symbols") / words,
            "repeat_share": F.col(f"{w}.n_repeat_words") / words,
            "upper_share": F.col(f"{c}.upper") / n,
            "mean_word": F.col(f"{c}.word_chars") / words,
            "dup_lines_per_word": F.col("n_dup_lines") / words,
        }
    ).drop(w, c)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        c = F.col(self.feature)
        return c > self.threshold if self.above else c <= self.threshold

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.feature] > self.threshold if self.above else rows[self.feature] <= self.threshold


Rule = tuple[Condition, ...]


def holds(rule: Rule, rows: dict[str, np.ndarray], size: int) -> np.ndarray:
    found = np.ones(size, bool)
    for c in rule:
        found &= c.holds(rows)
    return found


def precision(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> float:
    """Share of bad rows among those the rule takes, drawn a little towards none."""
    taken = holds(rule, rows, len(bad))
    return (taken & bad).sum() / (taken.sum() + 1)


def grow(rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition that gains most information until no good row is taken."""
    rule: Rule = ()
    taken = np.ones(len(bad), bool)
    while (taken & ~bad).any() and len(rule) < 4:
        p0 = (taken & bad).sum() / taken.sum()
        best, gain = None, 0.0
        for feature, values in rows.items():
            order = np.argsort(values[taken], kind="stable")
            v, b = values[taken][order], bad[taken][order]
            cuts = np.flatnonzero(v[1:] > v[:-1])
            below, n = np.cumsum(b)[cuts], cuts + 1
            for above, hit, size in ((False, below, n), (True, b.sum() - below, len(v) - n)):
                gains = np.where(hit > 0, hit * (np.log2(np.maximum(hit, 1) / size) - np.log2(p0)), 0)
                if len(gains) and gains.max() > gain:
                    i = int(gains.argmax())
                    gain, best = float(gains[i]), Condition(feature, above, float((v[cuts[i]] + v[cuts[i] + 1]) / 2))
        if best is None:
            break
        rule = (*(c for c in rule if (c.feature, c.above) != (best.feature, best.above)), best)
        taken &= best.holds(rows)
    return rule


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.97, most_rules: int = 12) -> list[Rule]:
    """Sequential covering: grow a rule on two thirds of the rows, prune it on
    the rest, keep it if it takes almost only bad rows, and go on without the
    rows it takes."""
    rules: list[Rule] = []
    third = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), bool)
    while len(rules) < most_rules and (bad & left & ~third).sum() >= 5:
        part = lambda mask: ({k: v[mask] for k, v in rows.items()}, bad[mask])
        check = part(left & third)
        rule = grow(*part(left & ~third))
        while len(rule) > 1 and precision(rule[:-1], *check) >= precision(rule, *check):
            rule = rule[:-1]
        taken = holds(rule, rows, len(bad)) & left
        if not rule or (taken & bad).sum() < max(5, least_precision * taken.sum()):
            break
        rules.append(rule)
        left &= ~taken
    return rules


def base_failed() -> Column:
    """Under ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fit_rules(docs: DataFrame, labels: DataFrame, per_class: int = 5_000, id_col: str = "doc_id", text_col: str = "text") -> list[Rule]:
    """Learn which documents to reject from ``labels`` (``quality`` 0 is bad).

    Uses up to ``per_class`` labelled documents of each quality, chosen by hash
    of their id, and of these the ones that pass the base check. Without labels
    there are no rules.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, "quality").distinct()
    chosen = first_by_hash(usable, "quality", per_class, id_col).drop("n")
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)  # at most 2 * per_class ids
    # As a filter in Spark the base check would move before the join and read every text.
    known = text_statistics(sample, text_col).select("quality", *FEATURES, F.xxhash64(id_col).alias("h"), base_failed().alias("failed"))
    found = sorted((r for r in known.collect() if not r["failed"]), key=lambda r: r["h"])
    rows = {f: np.array([r[f] for r in found], float) for f in FEATURES}
    return learn_rules(rows, np.array([r["quality"] == 0 for r in found], bool))


def verdict(rules: list[Rule]) -> Column:
    """The rules in order as one conditional expression: the number of the first that fits, else 0."""
    found = F.lit(None).cast("int")
    for i, rule in enumerate(rules, 1):
        fits = F.lit(True)
        for c in rule:
            fits &= c.column()
        found = F.coalesce(found, F.when(fits, i))
    return F.coalesce(found, F.lit(0))


def judge_documents(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """``docs`` with their statistics, ``base_failed``, ``rule`` and ``kept``.

    ``rule`` is the number of the learned rule that rejects the document, else
    0. Null and empty texts fail the base check; repeated rows are judged each.
    Columns of ``docs`` that have these names are replaced; ``good_documents`` keeps them.
    """
    judged = text_statistics(docs, text_col).withColumns({"base_failed": base_failed(), "rule": verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def good_documents(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their own columns unchanged."""
    return rows_where("kept", docs, lambda d: judge_documents(d, rules, text_col), [*COUNTS, *FEATURES, "base_failed", "rule", "kept"])


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = fit_rules(docs, read_table(spark, data_dir, "labels"))
    return judge_documents(docs, rules).select("doc_id", *COUNTS, "base_failed", "kept", "rule")
