"""From raw documents to training sequences, one stored stage after another.

Toxic documents go first, then lines that repeat an earlier one, then near
duplicates. What is left is put in an order that mixes its sources, and packed
into fixed-length sequences that follow that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import line_dedup, mixing, packing, simhash, toxicity
from salesmart.llm.common import stored, without
from salesmart.llm.queries import tokenizer_file
from salesmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, scores below 0.7."""
    scores = toxicity.score(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")))
    return without(docs, scores.where("score >= 0.7").select("doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen before; a document goes if nothing but blank lines is left of it."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = line_dedup.remove_repeated_lines(docs, keep=rest)
    left = left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs, shingle=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, stored in an order in which sources weigh the square root of their size."""
    return mixing.mix(docs, mixing.tempered_weights(docs)).orderBy("position").drop("position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each piece of each document, and its place in sequences of at most 2048 tokens.

    Sequences follow the order in which `docs` was stored, so they keep its mix
    of sources. Null and empty texts are a single end id.
    """
    return packing.pack_in_order(docs, tokenizer_file(), room=2048, end=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder; each starts from the stored result of the one before.

    With `output`, each result stays in a folder of that stage's name below it,
    which must not exist yet; packing.sequences turns the last into whole
    training sequences.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"), output)
    return docs
