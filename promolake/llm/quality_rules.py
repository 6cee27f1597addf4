"""Rule-based quality filter: a threshold table compiled into one projection.

Every measure is a built-in column expression over the whole text, and the
table of limits becomes one boolean expression, so a new rule is a new row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of the four languages the corpus is meant to hold.
STOP_WORDS = {
    "en": ["the", "and", "of", "to", "in", "is", "that", "for", "with", "as", "be", "this"],
    "de": ["der", "die", "das", "und", "in", "den", "von", "zu", "mit", "ist", "auf", "nicht"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "del", "se", "las", "por", "con"],
}


@dataclass(frozen=True)
class Limit:
    """Keep a text only if ``measure`` lies within [low, high]; None is open."""

    measure: str
    low: float | None = None
    high: float | None = None


BASE_LIMITS = [
    Limit("n_words", low=50),
    Limit("repeat_word_ratio", high=0.5),
]
LIMITS = [
    Limit("mean_word_chars", low=2, high=15),
    Limit("symbol_ratio", high=0.3),
    Limit("shout_ratio", high=0.3),
    Limit("stop_word_ratio", low=0.02),
    Limit("dup_line_ratio", high=0.5),
]


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it many times inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text.

    Window hashes are sorted with their positions; equal neighbours give the
    repeated windows, and the gaps between their positions the words covered.
    """
    n = F.size(words)
    hashes = _let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2])))

    def starts(s: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        gaps = F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    def repeated(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_let(_let(placed, starts), covered))

    return F.when(n < 3, F.lit(0)).otherwise(_let(hashes, repeated))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios of each text; a null or blank text has zeros."""
    value = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(value, F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(value, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    stops = sorted({word for group in STOP_WORDS.values() for word in group})
    listed = df.withColumns({"__words": words, "__lines": lines})
    counted = listed.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": _repeat_words(F.col("__words")).cast("long"),
        "n_stop_words": F.size(F.filter("__words", lambda w: F.lower(w).isin(stops))).cast("long"),
        "n_shouts": (F.length(value) - F.length(F.translate(value, "!", ""))).cast("long"),
    }).drop("__words", "__lines")
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return counted.withColumns({
        "mean_word_chars": per_word("word_chars"),
        "symbol_ratio": per_word("n_symbols"),
        "shout_ratio": per_word("n_shouts"),
        "stop_word_ratio": per_word("n_stop_words"),
        "repeat_word_ratio": per_word("n_repeat_words"),
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    })


def compile_limits(limits: list[Limit]) -> Column:
    """One boolean column: all limits hold."""
    keep = F.lit(True)
    for limit in limits:
        if limit.low is not None:
            keep = keep & (F.col(limit.measure) >= limit.low)
        if limit.high is not None:
            keep = keep & (F.col(limit.measure) <= limit.high)
    return keep


def apply_rules(df: DataFrame, text: str = "text", base: list[Limit] = BASE_LIMITS,
                limits: list[Limit] = LIMITS) -> DataFrame:
    """Measures of every row with ``base_failed`` and ``kept``.

    Rows are judged one by one, so repeated rows get equal verdicts and an
    empty table stays empty. A column of the input that has the name of a
    measure is replaced.
    """
    return (measure(df, text).withColumn("base_failed", ~compile_limits(base))
            .withColumn("kept", ~F.col("base_failed") & compile_limits(limits)))
