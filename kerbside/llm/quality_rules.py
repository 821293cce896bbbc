"""Quality rules for texts: measures and a threshold table, compiled into one projection.

Only built-in expressions are used.  Words are maximal runs of characters
other than space and the control characters tab to carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.common import let

_GAP = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "au aux ce dans de des du en est et la le les par pas pour que qui sur un une "
    "als auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "al con del el es las los no para se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when ``measure`` is null or within ``low`` and ``high``; None is no bound."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Bounds lie well outside of what prose in any of the four languages shows.
RULES = (
    Rule("word_length", 2, 15),
    Rule("symbol_ratio", high=0.15),
    Rule("stop_word_ratio", low=0.06),
    Rule("exclamation_ratio", high=0.3),
    Rule("dup_line_ratio", high=0.5),
)


def _same(windows: Column, k: Column, x: Column) -> Column:
    """Whether window ``k`` exists and equals ``x``."""
    return (k >= 0) & F.coalesce(F.get(windows, F.greatest(k, F.lit(0)))["h"] == x["h"], F.lit(False))


def _covered(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more.

    Sorted with their places, equal windows are neighbours; each repeated
    window adds the words that the one before it has not covered.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(placed, lambda s: F.aggregate(
        F.array_sort(F.transform(F.filter(s, lambda x, k: _same(s, k - 1, x) | _same(s, k + 1, x)), lambda x: x["i"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda t, i: F.struct(i.alias("last"), (t["n"] + F.least(F.lit(WINDOW), i - t["last"])).alias("n")),
        lambda t: t["n"],
    ))


def _counts(text: Column, words: Column) -> Column:
    """What a text and its words give at once; the arrays are for the steps after."""
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).alias("n_exclamations"),
        F.size(F.filter(words, lambda w: w.isin([*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]))).alias("n_stop_words"),
        F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"),
    )


def _repeats(counts: Column) -> Column:
    windows = F.when(counts["n_words"] >= WINDOW, F.transform(
        F.sequence(F.lit(0), (counts["n_words"] - WINDOW).cast("int")),
        lambda i: F.xxhash64(*(F.get(counts["hashes"], i + k) for k in range(WINDOW)))))
    return let(windows, lambda x: F.when(F.size(F.array_distinct(x)) < F.size(x), _covered(x)).otherwise(F.lit(0).cast("long")))


def _verdict(counts: Column, more: Column, rules: tuple[Rule, ...]) -> Column:
    n = F.nullif(counts["n_words"], F.lit(0))
    ratios = {
        "word_length": counts["word_chars"] / n, "symbol_ratio": counts["n_symbols"] / n, "stop_word_ratio": counts["n_stop_words"] / n,
        "exclamation_ratio": counts["n_exclamations"] / n, "dup_line_ratio": more["n_dup_lines"] / F.nullif(F.size(counts["lines"]), F.lit(0)),
    }
    passed = reduce(lambda a, b: a & b, (
        F.coalesce(ratios[r.measure].between(F.lit(float("-inf") if r.low is None else r.low), F.lit(float("inf") if r.high is None else r.high)), F.lit(True))
        for r in rules), F.lit(True))
    failed = (counts["n_words"] < 20) | (100 * more["n_repeat_words"] > 30 * counts["n_words"])
    return F.struct(
        *(counts[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_stop_words")),
        more["n_dup_lines"].alias("n_dup_lines"), more["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & passed).alias("kept"),
    )


def measured(docs: DataFrame, rules: tuple[Rule, ...] = RULES, into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into`` of all counts, ``base_failed`` and ``kept``.

    ``base_failed``: under 20 words, or more than 30 of 100 words repeat in
    windows of eight.  ``kept``: not that, and every rule passes.  A null text
    counts as an empty one, which fails.  An existing column of that name is
    replaced.

    Every step is bound once, so a filter on the result doesn't repeat it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, _GAP, -1), "")

    def more(counts: Column) -> Column:
        lines = counts["lines"]
        return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"), _repeats(counts).alias("n_repeat_words"))

    return docs.withColumn(into, let(words, lambda w: let(_counts(text, w), lambda c: let(more(c), lambda m: _verdict(c, m, rules)))))
