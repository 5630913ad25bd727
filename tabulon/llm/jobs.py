"""Jobs ``(spark, data_dir) -> DataFrame`` that apply the operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.byte_pairs import decode_tokens, encode_texts
from tabulon.llm.html_text import extract_text
from tabulon.llm.markov import score_texts
from tabulon.llm.mixing import mix_sources
from tabulon.llm.packing import pack
from tabulon.llm.private import STRICT, find_private, joined
from tabulon.llm.quality import apply_rules
from tabulon.llm.shingles import link_texts
from tabulon.llm.tokens import count_tokens
from tabulon.llm.toxicity import score_toxicity, train
from tabulon.llm.vectors import link_vectors
from tabulon.llm.words import n_words
from tabulon.session import materialize
from tabulon.sources.tables import read_table

# Texts longer than this many tokens do not fit one training sequence.
TOKEN_LIMIT = 2048


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
                                    n_words(F.col("text")).alias("size")), "document-sizes")
    mix, targets = mix_sources(sizes.select("row", "source", "size"))
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    own = F.col("s.source").eqNullSafe(F.col("t.source"))
    return (sizes.join(taken, "row", "left").alias("s").join(targets.alias("t"), own)
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors within each label."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds one training sequence."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document's token ids and of the text that they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return decode_tokens(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences; a token is a word."""
    docs = read_table(spark, data_dir, "documents")
    return pack(materialize(docs.select("doc_id", n_words(F.col("text")).alias("length")), "document-lengths"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document's whole text and whether the quality rules keep it."""
    found = apply_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept")


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    docs = read_table(spark, data_dir, "documents").withColumn("row", F.monotonically_increasing_id())
    found = find_private(docs)
    none = F.array().cast(found.schema["base"].dataType)

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return (docs.select("row", "doc_id").join(found, "row", "left")
            .select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))
            .select("doc_id", *[count(kind) for kind in STRICT],
                    F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids is held out: its labels are not learnt from."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scorer = train(docs, labels.where(~held_out))
    return score_toxicity(docs, scorer).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return link_texts(read_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document; a fifth of the ids is held out and not learnt from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
