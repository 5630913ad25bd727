"""Personal data in whole texts, from fixed patterns and weakly supervised ones.

Every kind has a strict pattern, whose valid matches always count. Looser patterns propose further
spans. Labelers - the form of the span, a word list, the words before it - vote on each proposal
or abstain. Expectation-maximisation over the vote counts of the whole corpus estimates how far
each labeler can be trusted, without labelled data; the resulting probabilities then train a naive
Bayes classifier on features of the spans, which decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import materialize

LOCAL = "A-Za-z0-9._%+-"
# A match can only begin where a run of its first characters begins or the last match ended; saying
# so keeps the search linear in texts without white space.
STRICT = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Proposals: written-out addresses, phone numbers without a plus, and assigned secrets.
LOOSE = {
    "email_like": r"(?i)\b[a-z0-9._%+-]{1,64}+ ?[(\[{] ?at ?[)\]}] ?[a-z0-9-]{1,63}+"
                  r"(?: ?(?:[(\[{] ?dot ?[)\]}]|\.) ?[a-z0-9-]{1,63}+){1,4}+",
    "phone_like": r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
    "secret": r"(?i)(?<![a-z0-9])[a-z_-]{0,32}(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
              r" ?[=:] ?[\"']?[^\x20\x09-\x0D\"',;]{6,}+",
}
# A text needs this before a pattern is searched in it.
NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+", "email_like": "(?i)[(\\[{] ?at",
         "phone_like": "[0-9]", "secret": "[=:]"}

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Word list and context words of the labelers.
KNOWN = r"(?i)\.(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$|dot ?[)\]}] ?(?:com|org|net|edu|gov|io)$|" \
        r"(?:password|passwd|secret|token|key) ?[=:]"
CONTEXT = r"(?i)(?:mail|contact|write|reach|phone|tel|call|fax|mobile|cell|number|login|user|account|credential)" \
          r"[^\x20]{0,3}(?: [^\x20]{1,12}){0,2} ?$"
# The value of a secret follows its first = or :, so a long one is read once.
FORM = r"^[^\x20]+(?: ?[(\[{] ?at ?[)\]}] ?[a-z0-9-]+)|^\(?[2-9][0-9]{2}\)?[ .-]|" \
       r"^[^=:]*+[=:] ?[\"']?(?=\S*[0-9])(?=\S*[A-Za-z])\S{8,}$"
LABELERS = ("form", "known", "context")


def _luhn(digits: Column) -> Column:
    def value(d: Column, i: Column) -> Column:
        n = d.cast("int")
        twice = F.when(n > 4, 2 * n - 9).otherwise(2 * n)
        return F.when(i % 2 == 1, twice).otherwise(n)

    each = F.transform(F.split(F.reverse(digits), "(?!$)"), value)
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return (
        F.when(kind == "ip", found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True)
    )


def matches(docs: DataFrame) -> DataFrame:
    """``(row, kind, start, end, found, before)`` of every pattern's leftmost matches in
    ``docs(row, text)``, counted in characters, ``end`` exclusive; ``before`` is what precedes it."""
    def of(kind: str, pattern: str) -> Column:
        cut = F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"),
                           F.split("text", pattern).alias("gap"))
        rows = F.transform(F.filter(cut, lambda x: x["found"].isNotNull()), lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), x["found"].alias("found"), F.length(x["gap"]).alias("gap"),
            F.substring(x["gap"], -40, 40).alias("before")))
        return F.when(F.col("text").rlike(NEEDS[kind]), rows)

    found = F.concat(*[F.coalesce(of(k, p), F.array().cast(
        "array<struct<kind:string,i:int,found:string,gap:int,before:string>>")) for k, p in (STRICT | LOOSE).items()])
    in_text = Window.partitionBy("row", "kind").orderBy("i")
    return (
        docs.select("row", F.explode(found).alias("m")).select("row", "m.*")
        .withColumn("end", F.sum(F.col("gap") + F.length("found")).over(in_text))
        .select("row", "kind", (F.col("end") - F.length("found")).alias("start"), "end", "found", "before")
    )


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span is personal data for each combination of votes.

    ``patterns`` counts the spans of each combination (1 for, 0 against, -1 abstains), so its size
    depends on the number of labelers alone. Votes are independent given the truth; every labeler
    is taken to be right more often than not at the start, which settles which side is which.
    """
    width = len(patterns[0][0]) if patterns else 0
    prior, yes, no = 0.5, [0.8] * width, [0.2] * width
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes, _n in patterns:
            odds = math.log(prior / (1 - prior))
            for j, vote in enumerate(votes):
                if vote >= 0:
                    odds += math.log(yes[j] / no[j]) if vote else math.log((1 - yes[j]) / (1 - no[j]))
            chance[votes] = 1 / (1 + math.exp(-odds))
        total = sum(n for _, n in patterns)
        prior = (sum(chance[v] * n for v, n in patterns) + 1) / (total + 2)
        for j in range(width):
            cast = [(v, n) for v, n in patterns if v[j] >= 0]
            for rate, weight, start in ((yes, lambda v: chance[v], 4), (no, lambda v: 1 - chance[v], 1)):
                rate[j] = ((sum(weight(v) * n for v, n in cast if v[j]) + start)
                           / (sum(weight(v) * n for v, n in cast) + 5))
    return chance


def classify(proposed: DataFrame) -> DataFrame:
    """The rows of ``proposed`` (see ``matches``) that the trained classifier takes for personal data."""
    vote = {
        "form": F.when(F.col("found").rlike(FORM), 1).otherwise(0),
        "known": F.when(F.col("found").rlike(KNOWN), 1).when(F.col("kind") == "phone_like", -1).otherwise(0),
        "context": F.when(F.col("before").rlike(CONTEXT), 1).otherwise(-1),
    }
    features = {
        "f_kind": F.col("kind"),
        "f_length": F.least(F.floor(F.length("found") / 8), F.lit(8)).cast("string"),
        "f_digits": F.floor(4 * F.length(F.regexp_replace("found", "[^0-9]", "")) / F.length("found")).cast("string"),
        "f_votes": F.concat_ws(",", *[vote[x] for x in LABELERS]),
    }
    rows = materialize(proposed.select("row", "kind", "start", "end", *[c.cast("int").alias(x) for x, c in vote.items()],
                                       *[c.alias(x) for x, c in features.items()]), "proposed-spans")
    counts = [(tuple(r[x] for x in LABELERS), r["count"]) for r in rows.groupBy(*LABELERS).count().collect()]
    chance = F.lit(0.0)
    for votes, p in reliabilities(counts).items():
        same = F.lit(True)
        for name, v in zip(LABELERS, votes):
            same &= F.col(name) == v
        chance = F.when(same, F.lit(p)).otherwise(chance)
    # Feature values are few by construction, so their weights travel in the plan.
    each = F.explode(F.array(*[F.struct(F.lit(x).alias("name"), F.col(x).alias("value")) for x in features])).alias("f")
    sums = (rows.select(chance.alias("p"), each).groupBy("f.name", "f.value")
            .agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect())
    yes = sum(r["yes"] for r in sums) / len(features)
    no = sum(r["no"] for r in sums) / len(features)
    score = F.lit(math.log((yes + 1) / (no + 1)))
    for r in sums:
        weight = math.log((r["yes"] + 1) / (yes + 2)) - math.log((r["no"] + 1) / (no + 2))
        score += F.when(F.col(r["name"]) == r["value"], weight).otherwise(0.0)
    return rows.where(score > 0).select("row", "kind", "start", "end")


def find_private(docs: DataFrame) -> DataFrame:
    """``(row, base, spans)``: the personal data of ``docs(row, text)`` for rows that hold any.

    Both columns are arrays of ``(rank, start, end, kind)`` in that order of kinds and places: ``base``
    has the valid matches of the strict patterns, ``spans`` also those the classifier adds
    beside them. A null text counts as empty.
    """
    found = materialize(matches(docs.where("text IS NOT NULL").select("row", "text")), "pattern-matches")
    strict = F.col("kind").isin(*STRICT)
    base = found.where(strict).where(_valid(F.col("kind"), F.col("found"))).select("row", "kind", "start", "end")
    added = classify(found.where(~strict))
    rank = F.array_position(F.array(*[F.lit(k) for k in STRICT | LOOSE]), F.col("kind"))
    span = F.struct(rank.alias("rank"), "start", "end", "kind")
    both = base.withColumn("base", F.lit(True)).union(added.withColumn("base", F.lit(False)))
    grouped = both.groupBy("row").agg(F.sort_array(F.collect_list(F.when(F.col("base"), span))).alias("base"),
                                      F.collect_list(F.when(~F.col("base"), span)).alias("added"))
    apart = F.filter("added", lambda a: ~F.exists(
        "base", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))
    return grouped.select("row", "base", F.sort_array(F.concat("base", apart)).alias("spans"))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; spans that overlap an earlier one
    only lengthen it."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                  s["kind"].alias("kind"))))

    def add(done: Column, s: Column) -> Column:
        overlaps = s["start"] < done["at"]
        between = F.substring(text, done["at"].cast("int") + 1, (s["start"] - done["at"]).cast("int"))
        return F.struct(
            F.when(overlaps, done["out"]).otherwise(F.concat(done["out"], between, F.lit("<"), F.upper(s["kind"]), F.lit(">")))
            .alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))
    end = lambda done: F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, F.length(text)))
    return F.aggregate(by_place, start, add, end)
