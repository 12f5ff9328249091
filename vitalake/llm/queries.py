"""Corpus jobs over a folder of Parquet tables; each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm import digests, language, mixing, personal_data, pieces, quality, repeated_text, shards, top_k
from vitalake.llm.common import documents, share_package, text_or_empty

#: Shares of the training mix: by domain, by language and, within a language, equal for all sources.
MIX = {
    "domain": {"web": 0.6, "reference": 0.25, "forum": 0.15},
    "language": {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15, "unknown": 0.01},
}
SHARDS = [f"shard-{i:03d}" for i in range(128)]


def domain() -> Column:
    """The domain that a source belongs to."""
    number = F.regexp_extract(F.coalesce("source", F.lit("")), "([0-9]+)$", 1)
    return F.when(number.rlike("^[0-9]$"), "web").when(number.rlike("^1[0-4]$"), "reference").when(number != "", "forum")


def model_path() -> str:
    """The SentencePiece model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mix as large as the corpus, each with the epoch it is drawn for."""
    tokens = pieces.token_count(text_or_empty(), pieces.read_model(model_path()))
    mixed = mixing.mix(documents(spark, folder), domain(), MIX, tokens=tokens)
    return mixed.select("doc_id", "lang", "source", "mix_epoch")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    counted = pieces.count_tokens(documents(spark, folder).select("doc_id", "text"), pieces.read_model(model_path()))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = pieces.encode_documents(documents(spark, folder).select("doc_id", "text"), pieces.read_model(model_path()))
    return coded.select("doc_id", "token_ids", "n_tokens", "restored")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return digests.compare_with_edits(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.with_language(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the pattern-based ones."""
    found = personal_data.find_personal_data(documents(spark, folder))
    base = F.filter("spans", lambda s: s["base"])
    # A second parameter of the filter's function would be the position in the array.
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    counts = {f"n_{kind}": number(i) for i, kind in enumerate(personal_data.KINDS)}
    digest = F.sha2(personal_data.listed(base), 256)
    return found.select("doc_id", *(c.alias(n) for n, c in counts.items()), digest.alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, which are listed by offset."""
    return repeated_text.without_repeats(documents(spark, folder)).select("doc_id", "text", "removed")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    placed = shards.place(documents(spark, folder), SHARDS)
    return placed.select("doc_id", "shard", F.octet_length(text_or_empty()).alias("n_bytes"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product."""
    share_package(spark)
    vectors = top_k.whole_numbers(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    score = quality.quality(F.col("text"), quality.fit(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
