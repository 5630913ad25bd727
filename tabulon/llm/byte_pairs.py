"""Byte-pair encoding of whole texts, prefix by prefix, and decoding.

A pair encoding merges the pair of lowest rank first. Two tokens that stand side by side in the
result are *compatible*: encoded alone, their joined characters give the same two tokens. The
reverse holds too, a row of tokens whose neighbours are all compatible is the encoding of its
characters. So every prefix of a word has exactly one possible last token, the one that ends there
and is compatible with the last token of the prefix before it. An automaton reports the tokens that
end at each character; the last tokens are stored as the word is read and followed back from its end.
Time grows with a word's length only, whatever the word.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tabulon.llm.words import utf8

# White-space pieces, words and pairs of tokens that a Python process remembers; of pieces, twice as many.
REMEMBERED = 250_000
# Stands for the end of a word, whose last character is a symbol of its own. Byte-level
# tokenizers write no line end into their symbols.
END = "\n"
# The last token of the empty prefix, which goes with every token.
START = -1
NEVER = 1 << 60


class Neighbours(dict):
    """Whether two tokens may stand side by side, by ``(left, right)`` ids; worked out when first asked for."""

    def __init__(self, model: dict):
        ids = model["vocab"]
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        self.rank: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair, token = (ids[a], ids[b]), ids[a + b]
            self.parts[token], self.made[token], self.rank[pair] = pair, rank, rank

    def __missing__(self, pair: tuple[int, int]) -> bool:
        self[pair] = found = pair[0] == START or self.stay_apart(*pair)
        return found

    def reachable(self, token: int) -> bool:
        """Whether a token's own characters are encoded as that token."""
        return token not in self.parts or self.stay_apart(*self.parts[token], self.made[token])

    def stay_apart(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether no merge of a rank below ``until`` joins characters of ``a`` with characters of ``b``.

        Goes back through the merges that made both tokens, latest first, and looks at the two
        symbols that met at the border then. They were joined if their own merge came before the one
        that took either of them away; of equal ranks the leftmost merge comes first.
        """
        a_gone = b_gone = until
        while True:
            joined = self.rank.get((a, b), NEVER)
            if joined < a_gone and joined <= b_gone and joined < until:
                return False
            a_made, b_made = self.made.get(a, -1), self.made.get(b, -1)
            if a_made < 0 and b_made < 0:
                return True
            if a_made > b_made:
                a, a_gone = self.parts[a][1], a_made
            else:
                b, b_gone = self.parts[b][0], b_made


class PieceIds(dict):
    """Ids of white-space pieces, as bytes of 32-bit integers; each piece is encoded when first asked for."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer, file = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
        model = file["model"]
        self.normalize = tokenizer.normalizer.normalize_str
        self.pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self.ascii_words = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.lower = self.normalize("A") == "a"
        self.special = {token["content"]: array("i", [token["id"]]).tobytes() for token in file["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.around_special = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})").split if longest_first else None
        self.fits = Neighbours(model)
        self.words: dict[str, bytes] = {}
        # Pieces last used before the newest ``REMEMBERED`` came in: frequent ones are taken back from here.
        self.older: dict[bytes, bytes] = {}
        suffix = model["end_of_word_suffix"] or ""
        self.word_end = END if suffix else ""
        self.tokens = ahocorasick.Automaton()
        self.size: dict[int, int] = {}
        for token, i in model["vocab"].items():
            if self.fits.reachable(i):
                whole = suffix and token.endswith(suffix) and token != suffix
                text = token[:-len(suffix)] + END if whole else token
                self.tokens.add_word(text, i)
                self.size[i] = len(text)
        self.tokens.make_automaton()

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        found = self.older.get(piece)
        if found is None:
            text = piece.decode()
            parts = self.around_special(text) if self.around_special else [text]
            found = b"".join(self.special.get(part) or self.plain(part) for part in parts)
        self[piece] = found
        return found

    def plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        for held in (self.words, self.fits):
            if len(held) > REMEMBERED:
                held.clear()
        ids = b""
        for word in self.split(text):
            known = self.words.get(word)
            if known is None:
                known = self.words[word] = array("i", self.encode(word + self.word_end)).tobytes()
            ids += known
        return ids

    def split(self, text: str) -> list[str]:
        """The words of a piece in the tokenizer's byte symbols. Of printable ASCII each character is its
        own symbol and only its case may change, which spares the library's calls."""
        if text.isascii() and text.isprintable():
            return self.ascii_words(text.lower() if self.lower else text)
        return [word for word, _ in self.pre_tokenize(self.normalize(text))]

    def encode(self, word: str) -> list[int]:
        """Ids of one word in the tokenizer's byte symbols."""
        size, fits = self.size, self.fits
        # By place of the prefix's last character; place -1 is that of the empty prefix.
        last = [None] * len(word) + [START]
        # The automaton names the tokens that end at a character one after the other, so each prefix
        # is settled before a token that follows it comes up.
        for end, token in self.tokens.iter(word):
            if last[end] is None and fits[last[end - size[token]], token]:
                last[end] = token
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last[end])
            end -= size[last[end]]
        return ids[::-1]


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, token_ids array<int>)``, one row per row of ``docs``, without begin or end tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file of a byte-level pair encoding that drops white
    space and splits words by a pattern; only the driver reads it. The strings of special tokens inside a text become those tokens.
    A null text counts as empty and has no ids. Repeated ids keep a row each; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast({"file": file.read()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A process keeps the broadcast value, so its next task finds the pieces encoded so far.
        held = tokenizer.value
        if "ids" not in held:
            held["ids"] = PieceIds(held["file"])
        ids = held["ids"]
        for batch in batches:
            found = [b"".join(map(ids.__getitem__, text.split())) for text in utf8(batch.column(1))]
            ends = np.cumsum([0] + [len(x) // 4 for x in found])
            values = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], [id_col, "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, token_ids array<int>")


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the texts of its ``token_ids``, special tokens included, joined by spaces.

    That is how a tokenizer without a decoder of its own writes tokens out. No ids give an empty text, null stays null.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = json.load(file)
    texts = {i: token for token, i in tokenizer["model"]["vocab"].items()}
    texts |= {token["id"]: token["content"] for token in tokenizer["added_tokens"]}
    shared = encoded.sparkSession.sparkContext.broadcast([texts.get(i) for i in range(max(texts) + 1)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value, pa.string())
        for batch in batches:
            ids = batch.column("token_ids")
            lists = pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values), mask=ids.is_null())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pc.binary_join(lists, " ")], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
