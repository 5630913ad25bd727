"""From raw documents to packed training sequences, in five stages.

Each stage ``(spark, docs, data_dir) -> DataFrame`` works on all that the one before it kept. ``run``
writes every result as Parquet to the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.mixing import mix_sources
from tabulon.llm.packing import pack
from tabulon.llm.private import find_private, redact
from tabulon.llm.shingles import link_texts
from tabulon.llm.toxicity import train, without_toxic
from tabulon.llm.words import n_words
from tabulon.session import materialize
from tabulon.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the models of toxic and ordinary words do not take for toxic."""
    docs = docs.select(COLUMNS)
    return without_toxic(docs, train(docs, read_table(spark, data_dir, "labels")))


def drop_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id. Repeated rows of an id
    count as one; rows without an id all stay."""
    docs = docs.select(COLUMNS)
    first = link_texts(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(COLUMNS).union(
        docs.where("doc_id IS NULL"))


def redact_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), *COLUMNS)
    spans = find_private(rows).select("row", "spans")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("spans")))
    return (rows.join(spans, "row", "left").withColumn("text", text)
            .withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text")))
            .select(COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix reads them: not at all, once or twice. A document that the
    end of its source's share cuts is in if at least half of it is."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), *COLUMNS)
    sizes = materialize(rows.select("row", "source", n_words(F.col("text")).alias("size")), "document-sizes")
    taken, _ = mix_sources(sizes)
    times = (taken.groupBy("row", "pass").agg(F.sum("words").alias("words")).join(sizes, "row")
             .where("2 * words >= size").groupBy("row").agg(F.count("*").alias("times")))
    return rows.join(times, "row").withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's place in training sequences; a token is a word."""
    return pack(materialize(docs.select("doc_id", n_words(F.col("text")).alias("length")), "document-lengths"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_duplicates),
    ("personal data", redact_private),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
