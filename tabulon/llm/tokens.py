"""Token counts of whole texts without tokenizing them whole.

The tokenizers meant here never join characters across white space, so a text's token count is
the sum over its white-space pieces. Each distinct piece of the corpus is tokenized once; the
documents bring only how often they hold each piece.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.words import frequent, utf8, word_counts
from tabulon.session import materialize

# Pieces whose counts every task holds; all others are joined.
SHARED_PIECES = 1 << 17


def _count_pieces(tokenizer_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            pieces = [x.decode() for x in batch.column("word").to_pylist()]
            found = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array([len(x) for x in found], pa.int64())],
                ["word", "n", "tokens"])

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_tokens)``, one row per row of ``docs``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that every machine can open. A null text
    counts as empty: 0 bytes, 0 tokens. Repeated ids keep a row each; other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))
    pieces = materialize(
        word_counts(rows.select("text"), lower=False).mapInArrow(
            _count_pieces(tokenizer_file), "word binary, n bigint, tokens bigint"), "piece-tokens")
    known = {bytes(r["word"]): r["tokens"] for r in frequent(pieces, SHARED_PIECES).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        for batch in batches:
            at, ids, words, counts, sizes = [], [], [], [], []
            for row, own, text in zip(batch.column("row").to_pylist(), batch.column("id").to_pylist(),
                                      utf8(batch.column("text"))):
                total = 0
                rest = []
                for word, n in Counter(text.split()).items():
                    if (t := tokens.get(word)) is None:
                        rest.append((word, n))
                    else:
                        total += t * n
                # The text's own row: a key with a space is no piece, so nothing joins it.
                at += [row] * (len(rest) + 1)
                words.append(b" %d" % row)
                ids += [own] + [None] * len(rest)
                counts.append(total)
                sizes.append(len(text))
                words += [w for w, _ in rest]
                counts += [n for _, n in rest]
                sizes += [None] * len(rest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(at, pa.int64()), pa.array(ids, batch.column("id").type), pa.array(words, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array(sizes, pa.int64())], ["row", "id", "word", "times", "n_bytes"])

    kind = rows.schema["id"].dataType.simpleString()
    held = rows.mapInArrow(per_text, f"row bigint, id {kind}, word binary, times bigint, n_bytes bigint")
    counted = (
        held.join(pieces.select("word", "tokens"), "word", "left")
        .groupBy("row").agg(F.max("id").alias(id_col), F.max("n_bytes").alias("n_bytes"),
                            F.sum(F.col("times") * F.coalesce("tokens", F.lit(1))).alias("n_tokens"))
    )
    return counted.drop("row")
