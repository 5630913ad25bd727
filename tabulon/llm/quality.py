"""Quality rules whose cutoffs keep false rejections within a proven limit.

A rule rejects a document when some share of its text (symbols, repeated lines, ...) reaches a
cutoff. Labelled documents show how many good ones each cutoff would reject. A cutoff may be used
only if an exact binomial test rules out, for its stratum, a false-rejection rate above the limit;
the tests of all strata, rules and cutoffs together err with at most the given probability.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.words import WORD
from tabulon.session import materialize

SYMBOLS = r"[#*$%&|<>]"

# Words in a window that counts as repeated when the text holds it twice.
WINDOW = 5

# What a rule looks at, as a share between 0 and 1.
SHARES = {
    "symbols": "n_symbols / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "exclamations": "n_exclamations / word_chars",
    "capitals": "n_capitals / word_chars",
}
STEPS = 100

# A good document rejected weighs as much as this many poor ones let through.
GOOD_WEIGHT = 20


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the hash of each word's window."""
    def starts(by_hash: Column) -> Column:
        at = F.transform(by_hash, lambda e, i: F.when(
            e["h"].eqNullSafe(F.get(by_hash, i - 1)["h"]) | e["h"].eqNullSafe(F.get(by_hash, i + 1)["h"]), e["i"]))
        return F.sort_array(F.filter(at, lambda i: i.isNotNull()))

    def cover(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return _with(F.sort_array(pairs), lambda by_hash: _with(starts(by_hash), cover))


def measure(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, lang)`` with counts of each whole text in place of it: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``, ``n_repeat_words``, ``n_exclamations``
    and ``n_capitals``. A null text counts as empty. One row per row."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    words = docs.select(
        "doc_id", "lang", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"), F.regexp_count(text, F.lit("!")).alias("n_exclamations"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"))
    hashed = words.select(
        "*", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # The last words of a text start no whole window.
    windows = F.transform(
        F.slice("hashes", 1, F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)]))
    repeated = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered(F.col("windows"))).otherwise(0)
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_exclamations", "n_capitals"]
    return (hashed.select("doc_id", "lang", *counts, windows.alias("windows"))
            .select("doc_id", "lang", *[F.col(c).cast("bigint").alias(c) for c in counts],
                    repeated.cast("bigint").alias("n_repeat_words")))


def at_most(k: Column, n: Column, rate: float) -> Column:
    """Probability of at most ``k`` events in ``n`` trials of chance ``rate``, for ``k`` below the mean."""
    odds = math.log(rate / (1 - rate))
    first = F.struct(F.exp(n * math.log(1 - rate)).alias("sum"), (n * math.log(1 - rate)).alias("log"))

    def add(done: Column, i: Column) -> Column:
        log = done["log"] + F.log((n - i + 1) / i) + odds
        return F.struct((done["sum"] + F.exp(log)).alias("sum"), log.alias("log"))

    more = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(more, first, add, lambda done: done["sum"])


def safe_cutoffs(measured: DataFrame, labels: DataFrame, limit: float, error: float) -> DataFrame:
    """``(lang, cutoffs map<rule, step>)``: the best cutoff of each rule among those proven safe.

    ``labels(doc_id, quality)`` marks good documents with 1 and poor ones with 0. A stratum (language)
    or rule with too few labelled documents for a proof gets no cutoff and rejects nothing.
    """
    labels = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    shares = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), _step(name).alias("step")) for name in SHARES]))
    seen = (measured.join(labels, "doc_id").select("lang", "quality", shares.alias("s")).select("lang", "quality", "s.*")
            .groupBy("lang", "rule", "step").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("poor")))
    from_top = Window.partitionBy("lang", "rule").orderBy(F.desc("step"))
    whole = Window.partitionBy("lang", "rule")
    tried = materialize(
        seen.withColumn("n", F.sum("good").over(whole)).withColumn("good", F.sum("good").over(from_top))
        .withColumn("poor", F.sum("poor").over(from_top)).where("step > 0"), "cutoffs")
    tests = tried.count()
    proven = tried.where(F.col("good") < F.col("n") * limit).where(at_most(F.col("good"), F.col("n"), limit) <= error / max(tests, 1))
    gain = F.col("poor") - GOOD_WEIGHT * F.col("good")
    return (proven.where(gain > 0).groupBy("lang", "rule").agg(F.max_by("step", F.struct(gain, "step")).alias("step"))
            .groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias("cutoffs")))


def _step(rule: str) -> Column:
    above, below = SHARES[rule].split(" / ")
    return F.when(F.col(below) > 0, F.floor(F.col(above) * STEPS / F.col(below))).otherwise(0)


def apply_rules(docs: DataFrame, labels: DataFrame, limit: float = 0.01, error: float = 0.05) -> DataFrame:
    """The counts of ``measure`` with ``base_failed`` and ``kept``, one row per row of ``docs``.

    A document fails the base rules with under 10 words or over 20 % of its words in repeated
    windows; empty and null texts thus fail. The others are kept unless a rule of their language
    rejects them. Each rule rejects at most ``limit`` of the good documents of a language; all of
    this holds at once with probability ``1 - error``. A null language is a stratum of its own.
    """
    measured = materialize(measure(docs), "text-measures")
    cutoffs = safe_cutoffs(measured, labels, limit, error).withColumnRenamed("lang", "stratum")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rejected = F.lit(False)
    for rule in SHARES:
        rejected |= F.coalesce(_step(rule) >= F.col("cutoffs")[rule], F.lit(False))
    return (measured.join(F.broadcast(cutoffs), F.col("lang").eqNullSafe(F.col("stratum")), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~(failed | rejected)).drop("stratum", "cutoffs"))
