"""The operators applied to the tables of a data folder.

Every function takes the session and the folder, reads whole tables and returns
one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncepair.llm import (
    attribution, credentials, digests, language, mixing, nearest, negatives, packing, repeated_lines,
    resampling, sharding, simhash, toxicity)

SHARDS = 40
MIX_WEIGHTS = (5.0, 2.0, 1.0)


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def vocabulary() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def repeating_weights(sources: list[str | None]) -> list[float]:
    """Weights 5, 2 and 1 in turn."""
    return [MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i in range(len(sources))]


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's target."""
    return mixing.words_taken(mixing.mix(_read(spark, sf_dir, "documents"), repeating_weights))


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text."""
    utf8 = F.coalesce("text", F.lit("")).cast("binary")
    docs = _read(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(utf8) + 16).cast("long").alias("size"),
        F.crc32(utf8).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by SimHash of 3-word shingles within 3 bits."""
    found = simhash.near_duplicates(_read(spark, sf_dir, "documents"), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds, by a checksum of its id."""
    digits = F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")
    return F.crc32(digits) % folds == fold


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on four fifths of the labelled ones."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _read(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_on(docs, labels.where(~_in_fold("doc_id", 5, 0)))
    return toxicity.score(docs, model).select(
        "doc_id", _in_fold("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document by trees counted on three quarters of them."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _read(spark, sf_dir, "documents").select("doc_id", F.col("lang").alias("label"))
    model = language.fit_on(docs, labels.where(~_in_fold("doc_id", 4, 2)))
    return language.identify(docs, model).select(
        "doc_id", _in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack(_read(spark, sf_dir, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def credential_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = credentials.scan(_read(spark, sf_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in credentials.KINDS),
        F.sha2(listed(F.filter("secrets", lambda x: x["kind"] != credentials.LEARNED)), 256)
        .alias("base_sha256"), listed("secrets").alias("spans"))


def _rounded(embeddings: DataFrame) -> DataFrame:
    """Embeddings as whole numbers in a column `vector`, without those that hold no finite numbers."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(usable).withColumn(
        "vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 best partners of every 50th vector, by inner product of the rounded vectors."""
    return nearest.top_k(_rounded(_read(spark, sf_dir, "embeddings")), "vec_id % 50 = 0", k=5)


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """For every 100th vector and its 5 best partners, the 10 best of other labels that are not too close."""
    return negatives.hard_negatives(_rounded(embeddings), "vec_id % 100 = 0")


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's importance for a draw of 5 in 100 that resembles the benchmark's texts."""
    return resampling.resample(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))


def unrepeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines of every document go because many others have them, and a digest of the rest."""
    kept = repeated_lines.drop_repeated_lines(_read(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def line_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every line of every document."""
    return attribution.section_tokens(_read(spark, sf_dir, "documents"), vocabulary())


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and their likeness."""
    return digests.compare_with_edits(_read(spark, sf_dir, "documents"))
