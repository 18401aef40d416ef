"""Ready-to-run jobs over a folder that holds documents, pages, embeddings and labels as parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    exact_dedup,
    line_dedup,
    minhash,
    mixing,
    neighbours,
    packing,
    periodic_runs,
    quality,
    simhash,
    substring_dedup,
    toxicity,
    vector_codes,
    warc,
)
from salesmart.llm.common import stored
from salesmart.sources.tables import read_table


def tokenizer_file() -> str:
    """The byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC records and read back, with size and digest of what was read."""
    index = warc.index(spark, warc.write(read_table(spark, folder, "pages")))
    return warc.read(index).select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(warc.sha1_base32(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces placed in sequences of at most 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file(), room=2048, end=0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by three-word SimHash fingerprints that differ in at most two bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=2)


def similar_set_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by sets of two-word shingles that share at least four fifths of their union."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"), shingle=2, similar=80)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of 8 hex pairs for all vectors, what they lose by vector and label, and a digest of the codebooks."""
    table = read_table(spark, folder, "embeddings", ["vec_id", "label", "embedding"])
    codes, books = vector_codes.compress(table, parts=8, entries=16, rounds=6)
    codes = stored(codes, "vector-codes")
    # Read from a table, the sums are a side of their own, so Spark can split the rows of a very frequent label.
    sums = stored(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by equal text, and which of each group stays."""
    return exact_dedup.equal_texts(read_table(spark, folder, "documents"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the runs of 35 words that occur more than once, as counts and a digest of what is left."""
    left = substring_dedup.remove_repeats(read_table(spark, folder, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that equal an earlier line or nearly do: by one character, in long lines by two or three words."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"), edits=1)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix in which sources weigh the square root of their size."""
    docs = read_table(spark, folder, "documents", ["doc_id", "source"])
    return mixing.mix(docs, mixing.tempered_weights(docs)).select("doc_id", "source", "position")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns labels from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels; 0.7 and up is toxic."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    out = held_out(3, 1)
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(~out))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels; 0.3 and up is good."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    out = held_out(5, 0)
    model = quality.fit(docs, read_table(spark, folder, "labels").where(~out))
    scores = quality.score(docs, model)
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def periodic_stretches(docs: DataFrame) -> DataFrame:
    """For each document the number and longest of its periodic runs, with digests of all runs and of the collapsed text."""
    found = periodic_runs.periodic_runs(docs, least=6)
    ranked = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("back"), (-r.period).alias("brief")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.withColumn("longest", F.array_max(ranked)).withColumn("period", -F.col("longest.brief"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        "longest.length",
        "period",
        F.expr("1000 * longest.length div period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", listed), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
