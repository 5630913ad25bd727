"""Every operator on small tables made up for the test, odd rows included, against plain Python."""

import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulon.llm import markov
from tabulon.llm.html_text import extract_text, main_text, source_side
from tabulon.llm.markov import score_texts
from tabulon.llm.mixing import mix_sources
from tabulon.llm.packing import best_fit, pack
from tabulon.llm.private import find_private, joined, redact
from tabulon.llm.quality import apply_rules, at_most
from tabulon.llm.shingles import link_texts
from tabulon.llm.tokens import count_tokens
from tabulon.llm.toxicity import score_toxicity, train
from tabulon.llm.vectors import link_vectors

# Columns whose names the operators use themselves must not disturb them.
SCHEMA = "doc_id bigint, text string, lang string, source string, row string, n string, word string, size string"
LONG = " ".join(f"w{i * i % 977}" for i in range(30_000))
TEXTS = ["", None, " \n\t ", "one two", "ONE two", LONG, LONG + " end", "a b c d e f g h", "a b c d e f g h", "é ü ñ"]


def docs(spark, texts):
    rows = [(i, t, None if i % 3 else "en", f"s{i % 2}" if i % 4 else None, "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_token_counts_equal_whole_texts(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = TEXTS + ["it's <|endoftext|>x", "<|startoftext|> 12345 ..."]
    got = sorted(tuple(r) for r in count_tokens(docs(spark, texts), path).collect())
    assert got == [(i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    assert count_tokens(docs(spark, []), path).count() == 0


def test_shingle_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = list(TEXTS)
    for size in (12, 40, 90):
        base = [f"v{x}" for x in rng.integers(0, 5000, size)]
        for _ in range(12):
            copy = list(base)
            for at in rng.integers(0, size, rng.integers(0, 4)):
                copy[at] = f"z{rng.integers(0, 10**6)}"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = sorted(tuple(r) for r in link_texts(docs(spark, texts)).collect())
    assert got == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_no_texts_no_groups(spark):
    assert link_texts(docs(spark, [])).count() == 0


def test_vector_links(spark):
    nan, rng = float("nan"), np.random.default_rng(2)
    near = [[float(x) for x in np.r_[1, rng.normal(0, 0.2, 7)]] for _ in range(60)]
    rows = [(i, v, i % 2) for i, v in enumerate(near)] + [
        (60, near[0], 0), (61, None, 1), (62, [0.0] * 8, 1), (63, [nan] * 8, 1), (64, near[1], None), (65, [1.0, None], 1)]
    x = np.array(near + [near[0]], dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([i % 2 for i in range(60)] + [0])
    want = ((x @ x.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    assert [got[i]["n_links"] for i in range(61)] == want.tolist() and want.max() > 0
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(61, 66))


def test_mix_meets_targets_and_repeats_evenly(spark):
    sizes = spark.createDataFrame([(i, "abc"[i % 3] if i % 50 else None, i % 90) for i in range(900)], "row bigint, source string, size bigint")
    mix, targets = mix_sources(sizes, block=16)
    source = {r["row"]: r["source"] for r in sizes.collect()}
    taken, per_doc = Counter(), Counter()
    for r in mix.collect():
        taken[source[r["row"]]] += r["words"]
        per_doc[r["row"]] += r["words"]
    assert all(abs(taken[t["source"]] - t["target"]) < 1 for t in targets.collect())
    assert all(n <= 2 * (i % 90) for i, n in per_doc.items())
    assert mix_sources(sizes.limit(0))[0].count() == 0


def test_packing_places_every_token_once(spark):
    rows = [(i, (i * 7919) % 3000) for i in range(500)] + [(500, 20_000), (501, None), (502, 0)]
    got = pack(spark.createDataFrame(rows, "doc_id bigint, length bigint")).collect()
    assert sum(r["length"] for r in got) == sum(n or 0 for _, n in rows)
    ends = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and r["offset"] + r["length"] <= r["sequence_length"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert best_fit([300, 200], (512, 1024)) == ([0, 0], [0, 300], [512])


def test_private_spans_and_redaction(spark):
    # Made-up personal data.
    texts = ["mail a.b@c.org_z@w.org now", "ip 1.2.3.4.5.6.7.8 and 300.1.1.1", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "call +1 (555) 010-9999 ()", "é" * 30 + " x@y.de", None, "", "7" * 50_000]
    rows = docs(spark, texts).drop("row").withColumnRenamed("doc_id", "row")
    found = find_private(rows)
    got = {r["row"]: r["b"] for r in found.select("row", joined(F.col("base")).alias("b")).collect()}
    assert got == {0: "email:5:14,email:14:22", 1: "ip:3:10,ip:11:18", 2: "card:5:24", 3: "phone:5:22", 4: "email:31:37"}
    text = rows.join(found, "row").where("row = 4").select(redact(F.col("text"), F.col("spans"))).first()[0]
    assert text == "é" * 30 + " <EMAIL>"


def test_long_secrets_are_redacted_whole(spark):
    # Made-up secrets.
    values = ["a1B2" * size for size in (10, 64, 65, 300, 20_000)] + ["x7" + "=" * 200_000]
    rows = spark.createDataFrame([(i, f"login token={v} end") for i, v in enumerate(values)], "row bigint, text string")
    found = rows.join(find_private(rows), "row").select("row", redact(F.col("text"), F.col("spans"))).collect()
    assert sorted(tuple(r) for r in found) == [(i, "login <SECRET> end") for i in range(len(values))]


def test_quality_counts_and_binomial_bound(spark):
    n, k = 400, 3
    exact = sum(np.prod([(n - i) / (i + 1) for i in range(j)]) * 0.02**j * 0.98**(n - j) for j in range(k + 1))
    got = spark.range(1).select(at_most(F.lit(k).cast("bigint"), F.lit(n), 0.02)).first()[0]
    assert got == pytest.approx(exact)
    labels = spark.createDataFrame([(1, 1, 0), (3, None, 1)], "doc_id bigint, quality int, toxic int")
    rows = {r["doc_id"]: r for r in apply_rules(docs(spark, TEXTS + ["a b c d e f a b c d e\nx\nx"]), labels).collect()}
    assert [rows[i]["n_words"] for i in range(10)] == [len(words(t)) for t in TEXTS]
    assert rows[10]["n_repeat_words"] == 10 and rows[10]["n_dup_lines"] == 1 and not rows[10]["kept"]


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults share a stem, not their endings.
    rng = np.random.default_rng(3)
    plain = ["".join(rng.choice(list("aeioulmnrst"), 5)) for _ in range(300)]
    texts = [" ".join(rng.choice(plain, 30)) + (f" grobix{rng.choice(plain)[:2]}" if i % 4 == 0 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    table = docs(spark, texts + ["", None])
    got = {r["doc_id"]: r["score"] >= 0.5 for r in score_toxicity(table, train(table, labels)).collect()}
    right = sum(got[i] == (i % 4 == 0) for i in range(400, 600))
    assert right >= 195 and not got[600] and not got[601]
    assert {r["score"] for r in score_toxicity(table, train(table, labels.limit(0))).collect()} == {0.0}


def test_likelihood_beats_unigrams_on_held_out_texts(spark):
    # Two made-up languages.
    rng = np.random.default_rng(4)
    texts = [" ".join(f"{'ab'[i % 2]}{x}" for x in rng.zipf(1.5, 80) % 500) for i in range(400)] + ["", None]
    got = score_texts(docs(spark, texts), F.col("doc_id") % 5 != 1).collect()
    held = [r for r in got if r["doc_id"] % 5 == 1]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert all(r["score"] < 0 for r in got) and len(got) == 402


def test_states_know_words_beyond_the_shared_tables(spark, monkeypatch):
    # Two made-up languages whose words all end alike; tasks hold few of them.
    monkeypatch.setattr(markov, "SYMBOLS", 20)
    monkeypatch.setattr(markov, "SHARED_WORDS", 60)
    rng = np.random.default_rng(6)
    texts = [" ".join(f"{'ab'[i % 2]}{x}e" for x in rng.integers(0, 300, 60)) for i in range(600)]
    got = score_texts(docs(spark, texts), F.col("doc_id") % 5 != 1).collect()
    held = [r for r in got if r["doc_id"] % 5 == 1]
    gain = sum(r["score"] - r["base_score"] for r in held) / sum(r["n_tokens"] for r in held)
    # Knowing the language halves the words to choose from.
    assert 0.2 < gain < 0.35


def test_slices_of_a_text_table_take_few_tasks(spark):
    texts = spark.range(0, 640, 1, 64).select("id", (F.col("id") * 7 % markov.SLICES).alias("slice"))
    parts = markov._slices(texts)
    assert sorted(r["id"] for part in parts for r in part.collect()) == list(range(640))
    assert [{r["slice"] for r in part.collect()} for part in parts] == [{i} for i in range(markov.SLICES)]
    assert {part.rdd.getNumPartitions() for part in parts} == {64 // markov.SLICES}


def test_states_of_joined_words(spark):
    # Made-up words: one repeated within a text, one that the table lacks, and texts without any, also a repeated text.
    texts = spark.createDataFrame([(0, ["b", "a", "b"]), (1, []), (2, ["x"]), (3, None), (4, ["a"]), (5, ["a"])], "row bigint, rare array<string>")
    table = spark.createDataFrame([("a", 2, *[7] * len(markov.SPLIT)), ("b", 1, *[9] * len(markov.SPLIT))],
                                  "word string, n bigint, " + ", ".join(f"{c} bigint" for c in markov.SPLIT))
    got = {r["row"]: r["met"] and sorted((m["i"], m["n"], m[markov.SPLIT[0]]) for m in r["met"]) for r in markov._with_states(texts, table).collect()}
    assert got == {0: [(0, 1, 9), (1, 2, 7), (2, 1, 9)], 1: None, 2: None, 3: None, 4: [(0, 2, 7)], 5: [(0, 2, 7)]}


def test_tasks_work_on_a_bounded_number_of_tokens(monkeypatch):
    monkeypatch.setattr(markov, "TOKENS", 100)
    sizes = [1, 90, 250, 3, 60, 40, 1, 100, 7] * 20
    batch = pa.RecordBatch.from_arrays([pa.array([np.full(n, i, np.uint16).tobytes() for i, n in enumerate(sizes)])], ["symbols"])
    portions = [markov._sequences(x) for x in markov._portions(iter([batch, batch.slice(0, 0)]))]
    assert all(sum(map(len, texts)) <= 100 or len(texts) == 1 for texts in portions)
    assert sorted((int(x[0]), len(x)) for texts in portions for x in texts) == list(enumerate(sizes))
    assert len(portions) < sum(sizes) / 50


def test_expected_counts_equal_plain_recursion():
    rng = np.random.default_rng(7)
    k, width = markov.STATES, 12
    start, move, emit = rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.dirichlet(np.ones(width), k).T
    texts = [rng.integers(0, width, n).astype(np.uint16) for n in (3, 1000, 1, 40, 40, 512, 513, 3000)]
    starts, moves, emissions, likely = np.zeros(k), np.zeros((k, k)), np.zeros((width, k)), []
    for x in texts:
        ahead, behind = [start * emit[x[0]]], [np.ones(k)]
        total = np.log10(ahead[0].sum())
        ahead[0] /= ahead[0].sum()
        for w in x[1:]:
            a = ahead[-1] @ move * emit[w]
            total += np.log10(a.sum())
            ahead.append(a / a.sum())
        for w in x[:0:-1]:
            b = move @ (emit[w] * behind[-1])
            behind.append(b / b.sum())
        behind.reverse()
        for t, w in enumerate(x):
            state = ahead[t] * behind[t] / (ahead[t] @ behind[t])
            emissions[w] += state
            starts += state * (t == 0)
            if t:
                both = ahead[t - 1][:, None] * move * (emit[w] * behind[t])
                moves += both / both.sum()
        likely.append(total)
    model = markov.Model(start, move, emit)
    for got, want in zip(model.expected(texts), (starts, moves, emissions)):
        np.testing.assert_allclose(got, want, rtol=1e-3, atol=1e-3)
    none = np.zeros(sum(map(len, texts)), int), np.ones((1, k))
    np.testing.assert_allclose(model.log10(texts, none), likely)


def test_unigram_scores_equal_plain_python(spark):
    texts = TEXTS + ["a b c B", "new words only", "a a é"]
    train = [i for i in range(len(texts)) if i % 5 != 1]
    count = Counter(w for i in train for w in words(texts[i]) + ["<end>"])
    n, v = sum(count.values()), len(count)
    for r in score_texts(docs(spark, texts), F.col("doc_id") % 5 != 1).collect():
        tokens = words(texts[r["doc_id"]]) + ["<end>"]
        want = sum(np.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(count[w] > 0 for w in tokens), n)
        assert r["base_score"] == pytest.approx(want, rel=1e-9)


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>if (a < b) x('</p>')</script></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold</b>\n text.<p>Short."
            "</article><div class=comments><p>Nice post</p></div><footer>&copy; me</footer></body></html>")
    assert main_text(page) == "A & B\nFirst bold text.\nShort."
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id bigint, url string, html string")
    assert [r["text"] for r in extract_text(pages).orderBy("page_id").collect()][1:3] == ["", ""]


@pytest.mark.parametrize("layout", ["has-sidebar", "no-comments layout", "menu", "modal", "content with-related"])
def test_layout_names_keep_the_article(layout):
    page = (f"<body><div class='{layout}'><article><h1>Title</h1><p>First text.</p><h2 id='related-work'>Related work</h2><p>Second."
            "</p><section id=search><h2 id=search>Search</h2><p>Third.</p></section></article>"
            "<div class='related-posts'><article><p>Another page</p></article></div>"
            "<aside><article><p>Teaser</p></article></aside><div id='comments' class='comments-area'><article><p>Nice post</p>"
            "</article></div></div></body>")
    assert main_text(page) == "Title\nFirst text.\nRelated work\nSecond.\nSearch\nThird."


@pytest.mark.parametrize("page, text", [
    ("<body><h1>Title</h1><p>Short text here.</p><p>More.</p></body>", "Title\nShort text here.\nMore."),
    ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> hold.</p></article>", "Let x=1 hold."),
    ("<article><p title=don't>First.</p><p>It isn't last.</p></article>", "First.\nIt isn't last."),
    ("<article><p title='a > b' class=\"x\">First.</p><!-- > --><p>Last.</p></article>", "First.\nLast."),
    ("<article><p>Text.</p></article><!-- open > comment", "Text."),
])
def test_no_text_is_lost(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", "<!", "<a b='", '<p c="x> ', "</"])
def test_broken_tags_take_linear_time(part):
    start = time.process_time()
    main_text("<p>x</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 5


def test_minimum_cut_equals_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(60):
        prices = [int(x) for x in rng.integers(-9, 10, 7)]
        ties = [{} for _ in prices]
        for i in range(1, 7):
            for j in {i - 1, int(rng.integers(0, i))}:
                ties[i][j] = ties[j][i] = int(rng.integers(1, 8))
        edges = [(i, j, c) for i, t in enumerate(ties) for j, c in t.items() if j < i]

        def cost(side):
            return (sum(p for p, s in zip(prices, side) if p > 0 and not s) - sum(p for p, s in zip(prices, side) if p < 0 and s)
                    + sum(c for i, j, c in edges if side[i] != side[j]))

        best = min(cost([m >> i & 1 for i in range(7)]) for m in range(128))
        assert cost([int(x) for x in source_side(prices, ties)]) == best
