"""Text quality rules: fixed limits and a decision list learned from labels.

Statistics of each text are plain SQL expressions.  Sequential covering learns
from labelled documents an ordered list of rules, each a conjunction of
thresholds on these statistics; a text that meets any rule is rejected.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanmove.llm.columns import unused

SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, wherever the optimizer moves it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once in the array."""
    n = F.size(words)

    def windows(h: Column) -> Column:
        pairs = F.zip_with(h, F.slice(h, F.lit(2), n), lambda a, b: F.xxhash64(a, b))
        threes = F.zip_with(pairs, F.slice(h, F.lit(3), n), lambda a, b: F.xxhash64(a, b))
        return F.slice(threes, F.lit(1), F.greatest(n - 2, F.lit(0)))

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("window"), i.alias("at"))))

        def spans(s: Column) -> Column:
            """Positions of windows equal to the one before or after in sorted order."""
            same = F.zip_with(s, F.slice(s, F.lit(2), n),
                              lambda a, b: F.coalesce(a["window"] == b["window"], F.lit(False)))
            either = _let(same, lambda x: F.zip_with(x, F.concat(F.array(F.lit(False)), x), lambda a, b: a | b))
            marked = F.zip_with(s, either, lambda a, dup: F.when(dup, a["at"]))
            return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))

        def count(at: Column) -> Column:
            steps = F.zip_with(at, F.slice(at, F.lit(2), n),
                               lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
            return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

        return _let(_let(ordered, spans), count)

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def text_statistics(text: Column) -> Column:
    """A struct of the counts named in ``COUNTS``, each a long.

    ``n_words`` white-space separated words with ``word_chars`` code points;
    ``n_symbols`` characters of ``#*$%&|<>``; ``n_dup_lines`` lines with a word
    that equal an earlier line; ``n_repeat_words`` words in three-word windows
    found more than once; ``n_capitals`` letters A to Z; ``n_marks`` of ``!?``.
    All are 0 for NULL and empty texts.
    """
    whole = F.coalesce(text, F.lit(""))

    def kept_chars(unwanted: str) -> Column:
        return F.length(F.regexp_replace(whole, unwanted, ""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        values = (F.size(words), F.length(F.array_join(words, "")), kept_chars(r"[^#*$%&|<>]+"),
                  _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), _repeated_words(words),
                  kept_chars(r"[^A-Z]+"), kept_chars(r"[^!?]+"))
        return F.struct(*(v.cast("long").alias(name) for name, v in zip(COUNTS, values, strict=True)))

    return _let(F.array_remove(F.split(whole, SPACE), ""), counts)


def base_failed(counts: Column) -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (counts["n_words"] < 50) | (counts["n_repeat_words"] * 100 > counts["n_words"] * 50)


def shares(counts: Column) -> dict[str, Column]:
    """The learned rules' features: rates that do not depend on a text's length."""
    def per(count: str, of: str) -> Column:
        return F.coalesce(F.try_divide(counts[count].cast("double"), counts[of]), F.lit(0.0))

    return {"symbols": per("n_symbols", "word_chars"), "word_length": per("word_chars", "n_words"),
            "dup_lines": per("n_dup_lines", "n_words"), "repeats": per("n_repeat_words", "n_words"),
            "capitals": per("n_capitals", "word_chars"), "marks": per("n_marks", "word_chars")}


class Condition(NamedTuple):
    feature: int
    above: bool
    limit: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        return x[:, self.feature] > self.limit if self.above else x[:, self.feature] <= self.limit


Rule = tuple[Condition, ...]


def covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    return reduce(operator.and_, (c.holds(x) for c in rule), np.ones(len(x), bool))


def grow_rule(x: np.ndarray, bad: np.ndarray, cuts: int = 32) -> Rule:
    """Add the condition with the largest information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(x), bool)
    while bad[inside].any() and not bad[inside].all():
        before, best = np.log2(bad[inside].mean()), (1e-9, None, None)
        for feature in range(x.shape[1]):
            for limit in np.unique(np.quantile(x[inside, feature], np.linspace(0, 1, cuts + 1))):
                for above in (True, False):
                    condition = Condition(feature, above, float(limit))
                    now = inside & condition.holds(x)
                    hits = (bad & now).sum()
                    gain = hits * (np.log2(hits / now.sum()) - before) if hits else 0.0
                    if gain > best[0]:
                        best = gain, condition, now
        if best[1] is None:
            break
        rule, inside = (*rule, best[1]), best[2]
    return rule


def prune_rule(rule: Rule, x: np.ndarray, bad: np.ndarray) -> Rule:
    """The shortest start of the rule that does best on rows it was not grown on."""
    def worth(part: Rule) -> float:
        inside = covers(part, x)
        return (2.0 * bad[inside].sum() - inside.sum()) / max(1, inside.sum())

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth)


def learn_rules(x: np.ndarray, bad: np.ndarray, least_precision: float = 0.95,
                least_rows: int = 5) -> list[Rule]:
    """Sequential covering: learn a rule, take away the rows it covers, go on.

    Every third row is kept for pruning.  A rule that covers too few held-out
    rows or too many good ones is learned again with another third held out;
    learning ends when all three fail.
    """
    def sound_rule(held: np.ndarray) -> Rule:
        rule = grow_rule(x[~held], bad[~held])
        if rule:
            rule = prune_rule(rule, x[held], bad[held])
        checked = bad[held & covers(rule, x)]
        return rule if len(checked) >= least_rows and checked.mean() >= least_precision else ()

    rules: list[Rule] = []
    while bad.any():
        thirds = (np.arange(len(x)) % 3 == third for third in range(3))
        rule = next(filter(None, map(sound_rule, thirds)), None)
        if rule is None:
            break
        rules.append(rule)
        inside = covers(rule, x)
        x, bad = x[~inside], bad[~inside]
    return rules


def rejected_by(rules: list[Rule], counts: Column) -> Column:
    """The decision list as a conditional expression over the statistics."""
    features = list(shares(counts).values())
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        verdict = verdict.when(reduce(operator.and_, (
            features[c.feature] > c.limit if c.above else features[c.feature] <= c.limit for c in rule)), True)
    return verdict.otherwise(False)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000,
                      **learning) -> list[Rule]:
    """Learn which texts are of low quality from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``most_labelled`` labels are used, those with the smallest hashes of
    ``doc_id``, so that the sample is the same on every run.  Without labels of
    both kinds there is nothing to learn, and the list is empty.
    """
    sample = (labels.where("quality IN (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_labelled))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "quality", text_statistics(F.col("text")).alias("counts"))
            .select("doc_id", "quality", *shares(F.col("counts")).values()).collect())
    # An order that has nothing to do with the ids, for the split into two parts.
    rows.sort(key=lambda r: (r[0] * 2654435761 % 2**32, r))
    if not rows:
        return []
    return learn_rules(np.array([r[2:] for r in rows]), np.array([r[1] == 0 for r in rows]), **learning)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the statistics, ``base_failed`` and ``kept`` to every document.

    ``kept`` is false for texts that fail the fixed limits or that a learned
    rule rejects.  NULL and empty texts fail for want of words.  Every row
    stays; columns with the new names are replaced.
    """
    rules = fit_quality_rules(docs, labels)

    def verdict(counts: Column) -> Column:
        failed = base_failed(counts)
        return F.struct(*(counts[c].alias(c) for c in COUNTS), failed.alias("base_failed"),
                        (~failed & ~rejected_by(rules, counts)).alias("kept"))

    judged = unused(docs, "judged")
    return (docs.withColumn(judged, _let(text_statistics(F.col("text")), verdict))
            .withColumns({c: F.col(f"{judged}.{c}") for c in (*COUNTS, "base_failed", "kept")}).drop(judged))
