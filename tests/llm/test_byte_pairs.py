"""Ids and decoded texts against the tokenizer library on texts made up for the test."""

import json
import os
import random

from tokenizers import Tokenizer

from tabulon.llm.byte_pairs import PieceIds, decode_tokens, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, token_ids string, decoded int, source string"


def odd_texts(count: int) -> list[str]:
    rng = random.Random(3)
    with open(FILE, encoding="utf-8") as file:
        vocabulary = list(json.load(file)["model"]["vocab"])
    kinds = [
        lambda: "".join(rng.choice("ab") for _ in range(rng.randint(1, 40))),
        lambda: "".join(rng.choice("aehinst'0 1é\n") for _ in range(rng.randint(1, 40))),
        lambda: "".join(rng.choice(vocabulary).replace("</w>", "") for _ in range(3)),
        lambda: rng.choice(["<|endoftext|>", "a<|startoftext|>b", "<|endoftext|>>"]) + rng.choice(vocabulary),
        lambda: "".join(chr(rng.choice([rng.randint(33, 0xD7FF), rng.randint(0x1F300, 0x1F9FF), 32, 0x85, 0xA0, 0x301])) for _ in range(12)),
    ]
    return [rng.choice(kinds)() for _ in range(count)]


def test_ids_and_texts_equal_the_library(spark):
    whole = Tokenizer.from_file(FILE)
    texts = ["", None, " \n", "Hello  WORLD", "Hello  WORLD", "na" * 100_000, "it's " * 20_000, *odd_texts(3000)]
    docs = spark.createDataFrame([(i, t, "x", 1, "s") for i, t in enumerate(texts)], SCHEMA)
    got = sorted(tuple(r) for r in decode_tokens(encode_texts(docs, FILE), FILE).collect())
    ids = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r[1] for r in got] == ids
    assert [r[2] for r in got] == [whole.decode(i, skip_special_tokens=False) for i in ids]


def test_no_texts_and_null_ids(spark):
    assert encode_texts(spark.createDataFrame([], SCHEMA), FILE).count() == 0
    rows = spark.createDataFrame([(1, None), (2, []), (3, [49407, 320])], "doc_id int, token_ids array<int>")
    assert [r["decoded"] for r in decode_tokens(rows, FILE).orderBy("doc_id").collect()] == [None, "", "<|endoftext|> a</w>"]


def test_every_token_is_its_own_encoding():
    with open(FILE, encoding="utf-8") as file:
        text = file.read()
    ids = PieceIds(text)
    vocabulary = json.loads(text)["model"]["vocab"]
    for token, i in vocabulary.items():
        if token.endswith("</w>") and token != "</w>":
            assert ids.encode(token[:-4] + ids.word_end) == [i]
