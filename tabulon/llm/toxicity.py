"""Toxic documents by two smoothed character models of words.

One Kneser-Ney model is trained on the words of toxic documents, one on those of ordinary ones. Both
predict each character of a word from the four before it and fall back on the same pooled shorter
contexts, so a rare spelling that neither class explains is no evidence for either. A word's
evidence is the difference of its two log-likelihoods per character; a document is as toxic as its
most toxic word, however long the rest of it is.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import materialize

ORDER = 5
DISCOUNT = 0.75

# About so many labelled documents of each class train the models, which bounds their size.
CLASS_DOCUMENTS = 16_000

# A false alarm counts as much as this many toxic documents missed, as shares of their classes.
ALARM_WEIGHT = 3

# Evidence that parts the classes where too few examples are left to find it.
USUAL_CUTOFF = 1.0

# Words whose evidence a task keeps at hand.
KNOWN_WORDS = 500_000


def _words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def _spellings(word: str) -> list[str]:
    padded = " " * (ORDER - 1) + word + " "
    return [padded[i:i + ORDER] for i in range(len(word) + 1)]


def _count_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [Counter(), Counter()]
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update(_words(text))
        for toxic, words in enumerate(counts):
            found: Counter = Counter()
            for word, n in words.items():
                for x in _spellings(word):
                    found[x] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array([toxic] * len(found), pa.int32()),
                 pa.array(found.values(), pa.int64())], ["spelling", "toxic", "n"])


def log_ratios(spellings: list[str], toxic: list[int], ordinary: list[int]) -> tuple[dict[str, float], dict[str, float]]:
    """For each spelling, the log of its toxic over its ordinary probability, and the same for characters
    that no class has seen after a context."""
    # Shorter contexts: in how many longer ones has each been seen?
    shared: dict[str, float] = {"": 1 / 256}
    longer = set(spellings)
    kinds = []
    for _ in range(ORDER - 1):
        seen = Counter(x[1:] for x in longer)
        kinds.append(seen)
        longer = set(seen)
    for seen in reversed(kinds):
        total, width = Counter(), Counter()
        for x, n in seen.items():
            total[x[:-1]] += n
            width[x[:-1]] += 1
        for x, n in seen.items():
            h = x[:-1]
            shared[x] = ((n - DISCOUNT) + DISCOUNT * width[h] * shared[x[1:]]) / total[h]
    del kinds, longer
    contexts = {}
    for x, a, b in zip(spellings, toxic, ordinary):
        c = contexts.setdefault(x[:-1], [0, 0, 0, 0])
        c[0] += a
        c[1] += a > 0
        c[2] += b
        c[3] += b > 0

    def share(total: int, width: int) -> float:
        return DISCOUNT * width / total if total else 1.0

    ratios = {}
    for x, a, b in zip(spellings, toxic, ordinary):
        t, tw, o, ow = contexts[x[:-1]]
        below = shared[x[1:]]
        yes = max(a - DISCOUNT, 0) / max(t, 1) + share(t, tw) * below
        no = max(b - DISCOUNT, 0) / max(o, 1) + share(o, ow) * below
        ratios[x] = math.log(yes / no)
    return ratios, {h: math.log(share(t, tw) / share(o, ow)) for h, (t, tw, o, ow) in contexts.items()}


class Evidence:
    """Evidence of whole texts, from the ratios of ``log_ratios``."""

    def __init__(self, ratios: dict[str, float], unseen: dict[str, float]):
        self.ratios, self.unseen, self.known = ratios, unseen, {}

    def of_word(self, word: str) -> float:
        parts = _spellings(word)
        return sum(self.ratios[x] if x in self.ratios else self.unseen.get(x[:-1], 0.0) for x in parts) / len(parts)

    def of_text(self, text: str | None) -> float:
        words = _words(text)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in words.difference(self.known):
            self.known[word] = self.of_word(word)
        return max(map(self.known.__getitem__, words), default=0.0)


def best_cutoff(values: list[float], toxic: list[int], ordinary: list[int]) -> float:
    """Middle of the range of cutoffs that part the classes best; ``values`` ascend."""
    if not sum(toxic):
        return USUAL_CUTOFF
    caught = np.cumsum(toxic[::-1])[::-1] / sum(toxic)
    alarms = np.cumsum(ordinary[::-1])[::-1] / max(sum(ordinary), 1)
    i = int(np.argmax(caught - ALARM_WEIGHT * alarms))
    return (values[i] + values[i - 1]) / 2 if i else values[0]


def train(docs: DataFrame, labels: DataFrame) -> Callable[[list[str | None]], np.ndarray]:
    """A function that gives texts their toxicity from 0 to 1, learnt from ``docs(doc_id, text)`` whose
    ``labels(doc_id, toxic)`` are 0 or 1.

    At most about ``CLASS_DOCUMENTS`` labelled documents of each class are used, chosen by a hash of
    their id. Without toxic examples every text gets 0. A null or empty text counts as ordinary.
    """
    labels = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    size = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not size.get(1):
        return lambda texts: np.zeros(len(texts))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20))
    most = F.when(F.col("toxic") == 1, CLASS_DOCUMENTS / size[1]).otherwise(CLASS_DOCUMENTS / size.get(0, 1))
    chosen = materialize(
        # CLASS_DOCUMENTS bounds the labels drawn, so the texts stay where they are.
        docs.select("doc_id", "text").join(F.broadcast(labels.where(drawn < most * (1 << 20))), "doc_id")
        # One document in five tells where to cut, on words that the models have not counted.
        .select("text", "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("tuning")), "labelled")
    table = (chosen.where("NOT tuning").select("text", "toxic").mapInArrow(_count_spellings, "spelling string, toxic int, n bigint")
             .groupBy("spelling").agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
                                      F.sum(F.col("n") * (1 - F.col("toxic"))).alias("ordinary"))).toArrow()
    spark = docs.sparkSession
    ratios = spark.sparkContext.broadcast(log_ratios(*(table[c].to_pylist() for c in ("spelling", "toxic", "ordinary"))))
    del table

    def evidence(texts: list[str | None]) -> np.ndarray:
        # One per Python process and model, so that later batches find words already weighed.
        if getattr(ratios, "evidence", None) is None:
            ratios.evidence = Evidence(*ratios.value)
        return np.array([ratios.evidence.of_text(x) for x in texts])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.round(evidence(batch.column("text").to_pylist()), 2)
            yield pa.RecordBatch.from_arrays([pa.array(found), batch.column("toxic")], ["value", "toxic"])

    curve = (chosen.where("tuning").select("text", "toxic").mapInArrow(weigh, "value double, toxic int").groupBy("value")
             .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")).orderBy("value").collect())
    cutoff = best_cutoff(*([r[c] for r in curve] for c in ("value", "toxic", "ordinary")))
    return lambda texts: 1 / (1 + np.exp(-6 * (evidence(texts) - cutoff)))


def score_toxicity(docs: DataFrame, scorer: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """``(doc_id, score)``, one row per row of ``docs``, by the result of ``train``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scorer(batch.column("text").to_pylist()), pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, scorer: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` that score below one half, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scorer(batch.column("text").to_pylist()) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
