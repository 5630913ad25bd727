"""Likelihood of whole texts under a hidden Markov language model.

Hidden states stand for kinds of text, such as languages, and emit words. Every training word has
its own rate in every state. Frequent words are symbols of tables that each task holds; a rarer word
is emitted as a class (its last letter) and then drawn from that class by the state's own counts of
the word, which lie in a table joined by word and grow with the corpus.
Training gathers Baum-Welch counts from all partitions: first from one slice of the corpus after
another, each improving the tables of symbols at once, then twice from everything, for all words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.words import frequent, stored_counts, utf8
from tabulon.session import materialize

STATES = 8
SYMBOLS = 1 << 15
CLASSES = 27

# Words whose counts every task holds; all others are joined.
SHARED_WORDS = 1 << 17

# Training sees the corpus first in so many slices.
SLICES = 8

# Longer texts are worked on in pieces of so many tokens at once; what passes between pieces is computed exactly.
PIECE = 512

# Tokens that a task works on at once, about. A longer text is worked on alone.
TOKENS = 1 << 18

LETTERS = "abcdefghijklmnopqrstuvwxyz"

# A word's occurrences are split over the states in steps of 1 / UNIT, a byte each, eight states to a long. Its
# class's split weighs as much as PRIOR occurrences.
UNIT = 255
PRIOR = 1.0
SPLIT = [f"split{i}" for i in range(STATES // 8)]
SEEN = [f"seen{k}" for k in range(STATES)]


def _class(word: bytes) -> int:
    return word[-1] - 96 if 97 <= word[-1] <= 122 else 0


def _encode(vocabulary, end: int, log_class: np.ndarray):
    """Texts as symbols, with what their frequent words add to the scores and their other words."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, logs = vocabulary.value
        # The class of each word that tasks hold but that is no symbol.
        held = np.array([*map(_class, list(rank)[end:]), 0])
        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
            out = [[] for _ in range(8)]
            for text in utf8(batch.column("text")):
                words = text.lower().split()
                at = np.fromiter(map(rank.get, words, repeat(-1)), np.int64, len(words))
                known = at >= 0
                other = np.flatnonzero(~known | (at >= end))
                own, met = at[other] - end, known[other]
                rare = {}
                own[~met] = [rare.setdefault(words[i], -1 - len(rare)) for i in other[~met].tolist()]
                classes = np.where(met, held[own * met], np.array([*map(_class, rare), 0])[(-1 - own) * ~met])
                symbols = np.append(at, end)
                symbols[other] = end + 1 + classes
                of_class = logs[at[other[met]]].sum() - log_class[classes].sum()
                for column, x in zip(out, (symbols.astype(np.uint16).tobytes(), len(symbols), int(known.sum()),
                                           float(logs[at[known]].sum()), float(of_class), own.astype(np.int32).tobytes(),
                                           len(rare), list(rare))):
                    column.append(x)
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.int32(),
                     pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("row", "doc_id", "learn")] + [pa.array(x, k) for x, k in zip(out, kinds)],
                ["row", "doc_id", "learn", "symbols", "n_tokens", "n_known", "shared", "within", "own", "n_rare", "rare"])

    return encode


def _by_time(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place for each token that puts the first tokens of all texts first, then all second ones and so on, the
    longest text always first; where each of these steps begins; and each text's place in a step."""
    rank = np.empty_like(sizes)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max()), side="right")
    steps = np.concatenate([[0], np.cumsum(active)])
    time = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return steps[time] + np.repeat(rank, sizes), steps, rank


class Model:
    """Start, transition and emission probabilities; ``emit`` has a row per symbol."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.start, self.move, self.emit

    def _emitted(self, texts: list[np.ndarray], rates: tuple[np.ndarray, np.ndarray] | None, kind: type) -> np.ndarray:
        emitted = self.emit.astype(kind).take(np.concatenate(texts), axis=0)
        if rates is not None:
            emitted *= rates[1].take(rates[0], axis=0)
        return emitted

    def _forward(self, emitted: np.ndarray, steps: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scaled forward recursion: the states after each token and its scale, all by place."""
        kind = emitted.dtype
        states, scales = np.empty_like(emitted), np.empty((len(emitted), 1), kind)
        before, move, ones = start.astype(kind), self.move.astype(kind), np.ones((STATES, 1), kind)
        bounds = steps.tolist()
        for lo, hi in zip(bounds, bounds[1:]):
            a = emitted[lo:hi] * (before[:hi - lo] @ move if lo else before)
            scales[lo:hi] = scale = a @ ones
            before = np.divide(a, scale, out=states[lo:hi])
        return states, scales

    def log10(self, texts: list[np.ndarray], rates: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Likelihood of whole symbol sequences; for ``rates`` see ``Words``."""
        sizes = np.array([len(x) for x in texts])
        place, steps, _ = _by_time(sizes)
        emitted = np.empty((len(place), STATES))
        emitted[place] = self._emitted(texts, rates, np.float64)
        _, scales = self._forward(emitted, steps, self.start[None])
        return np.add.reduceat(np.log10(scales[place, 0]), np.cumsum(sizes) - sizes)

    def _passage(self, emitted: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each piece, up to a factor, the weight of ending in each state (columns) for each state of its first
        token (rows)."""
        place, steps, rank = _by_time(sizes)
        by_time = np.empty_like(emitted)
        by_time[place] = emitted / (emitted @ np.ones((STATES, 1), np.float32))
        move, out = self.move.astype(np.float32), np.empty((len(sizes), STATES, STATES), np.float32)
        a = np.tile(np.eye(STATES, dtype=np.float32), (len(sizes), 1, 1))
        bounds = steps.tolist()
        for t, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
            n = hi - lo
            if t:
                out[n:len(a)] = a[n:]
                a = (a[:n].reshape(-1, STATES) @ move).reshape(n, STATES, STATES)
            a *= by_time[lo:hi, None]
            if t % 4 == 3:
                a /= a.sum(axis=(1, 2), keepdims=True)
        out[:len(a)] = a
        return out[rank]

    def expected(self, texts: list[np.ndarray], rates: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
        """Expected starts, moves and emissions of each state, by the forward-backward recursion over whole
        texts, and the states' shares in each token."""
        whole = np.array([len(x) for x in texts])
        pieces = -(-whole // PIECE)
        last = np.cumsum(pieces) - 1
        first = last - pieces + 1
        sizes = np.full(last[-1] + 1, PIECE)
        sizes[last] = whole - (pieces - 1) * PIECE
        flat_emitted = self._emitted(texts, rates, np.float32)

        # What enters each piece from the left and the right, and the states that the piece before it ends in.
        start, after = np.tile(self.start, (len(sizes), 1)), np.ones((len(sizes), STATES), np.float32)
        before = np.zeros((len(sizes), STATES), np.float32)
        cut = np.repeat(pieces > 1, pieces)
        if cut.any():
            passage = dict(zip(np.flatnonzero(cut).tolist(), self._passage(flat_emitted[np.repeat(cut, sizes)], sizes[cut])))
            for i, end in zip(first[pieces > 1].tolist(), last[pieces > 1].tolist()):
                for j in range(i, end):
                    state = start[j] @ passage[j]
                    before[j + 1] = state / state.sum()
                    start[j + 1] = before[j + 1] @ self.move
                for j in range(end, i, -1):
                    state = self.move @ (passage[j] @ after[j])
                    after[j - 1] = state / state.sum()

        place, steps, rank = _by_time(sizes)
        order = np.argsort(rank)
        emitted = np.empty_like(flat_emitted)
        emitted[place] = flat_emitted
        del flat_emitted
        states, scales = self._forward(emitted, steps, start[order])
        emitted /= scales
        back, moves, ends = self.move.T.astype(np.float32), np.zeros((STATES, STATES)), after[order]
        ones = np.ones((STATES, 1), np.float32)
        bounds, done, ahead = steps.tolist(), 0, None
        for t in range(len(bounds) - 2, -1, -1):
            lo, hi = bounds[t], bounds[t + 1]
            after = ends[:hi - lo]
            # Pieces that end here meet what follows them, in the scale of their own states.
            if done < hi - lo:
                after[done:] /= (states[lo + done:hi] * after[done:]) @ ones
            if done:
                moves += states[lo:lo + done].T @ ahead
                after[:done] = ahead @ back
            ahead = emitted[lo:hi] * after
            states[lo:hi] *= after
            done = hi - lo
        moves += before[order].T @ ahead
        tokens, flat = states.take(place, axis=0), np.concatenate(texts)
        emissions = np.stack([np.bincount(flat, tokens[:, k], len(self.emit)) for k in range(STATES)], axis=1)
        return states[rank[first]].sum(axis=0), moves * self.move, emissions, tokens


class Words:
    """The states' own rates of words that are not symbols.

    A batch's words have places: first those that every task holds (``n`` and ``split``, by rank), then
    the joined ones of each text. ``rates`` gives a factor for each state's emission of the class.
    """

    def __init__(self, first_class: int, n: np.ndarray, split: np.ndarray, of_class: np.ndarray, scale: np.ndarray):
        self.first_class, self.n, self.split, self.of_class, self.scale = first_class, n, split, of_class, scale

    def tables(self) -> tuple:
        """What the constructor takes. Broadcasts hold only plain values, as executors may lack this package."""
        return self.first_class, self.n, self.split, self.of_class, self.scale

    @staticmethod
    def places(batch: pa.RecordBatch, held: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of each token that is not a symbol, its text, and where each text's joined words begin."""
        own = [np.frombuffer(x, np.int32) for x in batch.column("own").to_pylist()]
        begin = held + np.concatenate([[0], np.cumsum(batch.column("n_rare").to_numpy(), dtype=np.int64)])
        text = np.repeat(np.arange(len(own)), [len(x) for x in own])
        own = np.concatenate(own)
        return np.where(own >= 0, own, begin[text] - 1 - own), text, begin

    def rates(self, batch: pa.RecordBatch, flat: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
        """For each token of ``flat`` a row of factors, these rows, and for each joined token its text and
        the training count of its word."""
        place, text, begin = self.places(batch, len(self.n))
        n, split = np.zeros(begin[-1]), np.zeros((begin[-1], STATES), np.float32)
        n[:len(self.n)], split[:len(self.n)] = self.n, self.split
        met = batch.column("met")
        sizes = met.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        found = met.flatten()
        if len(found):
            at = np.repeat(begin[:-1], sizes) + found.field("i").to_numpy()
            n[at] = found.field("n").to_numpy()
            split[at] = unpacked([found.field(c).to_numpy() for c in SPLIT])
        own = np.flatnonzero(flat >= self.first_class)
        c, times = flat[own] - self.first_class, n[place][:, None]
        factors = np.ones((len(own) + 1, STATES), np.float32)
        factors[1:] = (times * split[place] + PRIOR * self.of_class[c]) / (times + PRIOR) * self.scale[c]
        row = np.zeros(len(flat), np.int32)
        row[own] = np.arange(1, len(own) + 1)
        joined = place >= len(self.n)
        return (row, factors), text[joined], n[place[joined]]


def unpacked(columns: list[np.ndarray]) -> np.ndarray:
    """Shares of the states from their packed columns."""
    return np.stack(columns, axis=1).astype("<i8").view("<u1").astype(np.float32) / UNIT


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch, texts of like length together, in portions of about ``TOKENS`` tokens."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("symbols")).to_numpy() // 2
        order = np.argsort(sizes, kind="stable")
        ends = np.cumsum(sizes[order])
        i = 0
        while i < len(order):
            most = TOKENS + (ends[i - 1] if i else 0)
            j = max(i + 1, int(np.searchsorted(ends, most, side="right")))
            yield batch.take(pa.array(order[i:j]))
            i = j


def _sequences(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16) for x in batch.column("symbols").to_pylist()]


def _gather(texts: DataFrame, model: Model, width: int, words: Words | None = None, vocabulary=None) -> tuple[np.ndarray, DataFrame | None]:
    """Baum-Welch counts of ``texts`` as one array: starts, moves, emissions. With a ``vocabulary`` also a
    table of each state's counts of every word that is not a symbol."""
    shared = texts.sparkSession.sparkContext.broadcast((model.tables(), words and words.tables()))
    size = STATES + STATES * STATES + width * STATES
    end = width - CLASSES - 1
    names = ["word", "n", *SEEN]

    def steps(x: np.ndarray) -> pa.Array:
        return pa.array(np.rint(UNIT * x).astype(np.int64))

    def rows(word: pa.Array, n: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(word), pa.int32()), word, pa.array(n.astype(np.int64)), *map(steps, seen)], ["place", *names])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, (tables, known) = np.zeros(size), shared.value
        words, model = known and Words(*known), Model(*tables)
        # Words that every task holds are summed up here, all others are passed on at once.
        held = len(vocabulary.value[0]) - end if vocabulary else 0
        sums_held = np.zeros((1 + STATES, held))
        for part in _portions(batches):
            flat = np.concatenate(sequences := _sequences(part))
            *sums, tokens = model.expected(sequences, words.rates(part, flat)[0] if words else None)
            total += np.concatenate([x.ravel() for x in sums])
            if vocabulary:
                place, _, begin = Words.places(part, held)
                word = part.column("rare").flatten().dictionary_encode()
                # One place for each word, whatever texts it is in.
                place = np.concatenate([np.arange(held), held + word.indices.to_numpy()]).astype(np.int64)[place]
                shares = tokens[flat > end].T
                seen = np.stack([np.bincount(place, x, held + len(word.dictionary)) for x in (np.ones(len(place)), *shares)])
                sums_held += seen[:, :held]
                yield rows(word.dictionary, seen[0, held:], seen[1:, held:])
        if vocabulary:
            met = np.flatnonzero(sums_held[0])
            yield rows(pa.array(list(vocabulary.value[0])[end:], pa.binary()).take(pa.array(met)), sums_held[0, met], sums_held[1:, met])
            places = len(total) // STATES
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(places), pa.int32()), pa.nulls(places, pa.binary()), pa.nulls(places, pa.int64()),
                 *[steps(x) for x in total.reshape(places, STATES).T]], ["place", *names])
        else:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()])], ["counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(size)
        for x in table["counts"]:
            total += np.frombuffer(x.as_buffer(), np.float32)
        return pa.table({"counts": pa.array([total.astype(np.float32).tobytes()])})

    if not vocabulary:
        parts = (texts.select("symbols").mapInArrow(count, "counts binary")
                 .groupBy(F.pmod(F.xxhash64("counts"), F.lit(16)).alias("part")).applyInArrow(add, "counts binary").collect())
        return sum((np.frombuffer(r["counts"], np.float32).astype(float) for r in parts), np.zeros(size)), None
    # Counts in whole steps take little room in the shuffle. The array travels along, a row for each place.
    found = materialize(
        texts.select("symbols", "own", "n_rare", "rare", *["met"] * bool(words))
        .mapInArrow(count, "place int, word binary, n bigint, " + ", ".join(f"{c} bigint" for c in SEEN))
        .groupBy("place", "word").agg(*[F.sum(c).alias(c) for c in ("n", *SEEN)]), "state-counts")
    total = np.zeros((size // STATES, STATES))
    for place, *row in found.where("place IS NOT NULL").select("place", *SEEN).collect():
        total[place] = row
    split = [F.least(F.round(F.col(c) / F.col("n")), F.lit(UNIT)).cast("bigint") for c in SEEN]
    packed = [reduce(Column.bitwiseOR, [F.shiftleft(x, 8 * j) for j, x in enumerate(split[8 * i:8 * i + 8])]).alias(c)
              for i, c in enumerate(SPLIT)]
    return total.ravel() / UNIT, found.where("word IS NOT NULL").select("word", "n", *packed)


def _class_of(word: Column) -> Column:
    return F.instr(F.lit(LETTERS), F.right(word.cast("string"), F.lit(1)))


def _words(table: DataFrame, vocabulary, least: int, end: int, log_class: np.ndarray) -> Words:
    """What every task needs of ``table(word, n, split...)``: the words of the vocabulary, which occur ``least``
    times or more, and sums that make each state's rates of a class add up to one."""
    rank = vocabulary.value[0]
    n, split = np.zeros(len(rank) - end), np.zeros((len(rank) - end, STATES), np.float32)
    held = table.where(F.col("n") >= least).collect()
    if held:
        at = [rank[bytes(r["word"])] - end for r in held]
        n[at], split[at] = [r["n"] for r in held], unpacked([np.array([r[c] for r in held]) for c in SPLIT])
    shares = [F.shiftrightunsigned(F.col(c), 8 * j).bitwiseAND(F.lit(UNIT)) / UNIT for c in SPLIT for j in range(8)]
    weight = (F.col("n") + 0.5) / (F.col("n") + PRIOR)
    sums = table.groupBy(_class_of(F.col("word")).alias("c")).agg(
        F.sum(weight).alias("weight"), F.array(*[F.sum(F.col("n") * x) for x in shares]).alias("seen"),
        F.array(*[F.sum(weight * F.col("n") * x) for x in shares]).alias("own")).collect()
    weights, seen, own = np.zeros((CLASSES, 1)), np.full((CLASSES, STATES), 1e-3), np.zeros((CLASSES, STATES))
    for r in sums:
        weights[r["c"]] = r["weight"]
        seen[r["c"]] += r["seen"]
        own[r["c"]] = r["own"]
    of_class = seen / seen.sum(axis=1, keepdims=True)
    # One more word stands for all that training did not meet.
    total = own + PRIOR * of_class * weights + 0.5 * of_class
    return Words(end + 1, n, split, of_class, 10 ** log_class[:, None] / total)


def _with_states(texts: DataFrame, table: DataFrame) -> DataFrame:
    """``texts`` with what ``table`` holds of the words that tasks do not hold themselves."""
    # After the join hardly two words of a text lie in one task, so they are gathered only where the text's words meet.
    met = (texts.select("row", F.posexplode("rare").alias("i", "word")).join(table, "word")
           .select("row", "i", "n", *SPLIT).repartition("row").groupBy("row").agg(F.collect_list(F.struct("i", "n", *SPLIT)).alias("met")))
    return texts.join(met, "row", "left")


def _slices(texts: DataFrame) -> list[DataFrame]:
    """The slices of ``texts``. A task gets as many texts of a slice as of the whole, if that leaves a task for each core:
    every task passes on counts of all symbols, however few texts it has."""
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // SLICES)
    return [texts.where(F.col("slice") == i).coalesce(tasks) for i in range(SLICES)]


def train(texts: DataFrame, usual: np.ndarray, vocabulary, least: int, log_class: np.ndarray) -> tuple[Model, Words, DataFrame]:
    """A model of ``texts``, with the states' rates of all words that are not symbols: what tasks hold of
    them and the whole table. ``usual`` has each symbol's share of the corpus."""
    width = len(usual)
    noise = np.random.default_rng(1).uniform(0.2, 1.8, (width, STATES))
    move = np.full((STATES, STATES), 0.05 / STATES) + 0.95 * np.eye(STATES)

    def model_of(counts: np.ndarray) -> Model:
        starts, moves = counts[:STATES] + 1e-3, counts[STATES:STATES + STATES * STATES].reshape(STATES, STATES) + 1e-3
        emissions = counts[STATES + STATES * STATES:].reshape(width, STATES)
        # The corpus-wide shares weigh as much as five tokens in a thousand, at least ten.
        emissions = emissions + usual[:, None] * np.maximum(10, 0.005 * emissions.sum(axis=0))
        return Model(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emissions / emissions.sum(axis=0))

    emit = usual[:, None] * noise
    model, counts = Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0)), None
    for i, part in enumerate(_slices(texts)):
        new, _ = _gather(part, model, width)
        counts = new if counts is None else counts + (new - counts) * (i + 1) ** -0.6
        if counts.any():
            model = model_of(counts)
    # The first pass gives every word rates of its own, the second lets them decide on the states.
    counts, table = _gather(texts, model, width, None, vocabulary)
    model, words = model_of(counts), _words(table, vocabulary, least, width - CLASSES - 1, log_class)
    counts, table = _gather(_with_states(texts, table), model, width, words, vocabulary)
    return model_of(counts), _words(table, vocabulary, least, width - CLASSES - 1, log_class), table


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``, one row per row of
    ``docs(doc_id, text)``; the model learns from rows where ``learn`` is true.

    Tokens are words, A-Z lower-cased, and one end. ``base_score`` is the smoothed unigram score,
    ``score`` the model's log10 probability. A null or empty text is just an end.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = stored_counts(rows.where("learn").select("text"), lower=True, name="training-words")
    ends = rows.where("learn").count()
    common = sorted(((-r["n"], bytes(r["word"])) for r in frequent(counts, SHARED_WORDS).collect()))
    end = min(SYMBOLS, len(common))
    by_class = counts.groupBy(_class_of(F.col("word")).alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens = sum(r["n"] for r in by_class) + ends
    words = sum(r["words"] for r in by_class) + (ends > 0)
    # What is left of each class once the symbols of their own are taken out.
    left = np.zeros((CLASSES, 2))
    for r in by_class:
        left[r["c"]] += r["n"], r["words"]
    for n, word in common[:end]:
        left[_class(word)] += n, -1
    log_class = np.log10(left[:, 0] + 0.5 * (left[:, 1] + 1))
    usual = np.concatenate([[-n for n, _ in common[:end]], [ends], left[:, 0]]) + 0.5

    logs = np.log10(np.array([-n for n, _ in common] + [ends]) + 0.5)
    shared = spark.sparkContext.broadcast(({w: i for i, (_, w) in enumerate(common)}, logs))
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = materialize(
        rows.mapInArrow(_encode(shared, end, log_class), f"row bigint, doc_id {kind}, learn boolean, symbols binary, "
                        "n_tokens bigint, n_known bigint, shared double, within double, own binary, n_rare int, rare array<binary>")
        .withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(SLICES))), "symbol-texts")
    model, words_held, table = train(texts.where("learn"), usual / usual.sum(), shared, -common[-1][0] if common else 1, log_class)
    tables = spark.sparkContext.broadcast((model.tables(), words_held.tables()))
    base = math.log10(tokens + 0.5 * (words + 1))
    end_known, end_log = int(ends > 0), float(logs[-1])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = Model(*tables.value[0]), Words(*tables.value[1])
        for batch in _portions(batches):
            sequences = _sequences(batch)
            rates, text, times = words.rates(batch, np.concatenate(sequences))
            n_tokens, n_known, shared, within = (batch.column(c).to_numpy() for c in ("n_tokens", "n_known", "shared", "within"))
            own = np.bincount(text, np.log10(times + 0.5), len(sequences))
            met = np.bincount(text, times > 0, len(sequences)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens"), pa.array(n_known + met + end_known),
                 pa.array(np.full(len(sequences), tokens, np.int64)), pa.array(shared + own + end_log - n_tokens * base),
                 pa.array(model.log10(sequences, rates) + within + own)],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (_with_states(texts, table).select("doc_id", "symbols", "n_tokens", "n_known", "shared", "within", "own", "n_rare", "met")
            .mapInArrow(score, f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"))
