"""Corpus jobs over a folder of Parquet tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe
from ledgerlens.llm.language import PER_LANGUAGE, LanguageModel, identify, train_language_model
from ledgerlens.llm.minhash import near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.pseudonyms import pseudonymize
from ledgerlens.llm.quality import PER_LABEL, quality_score, train_quality_model
from ledgerlens.llm.samples import balanced_sample, draw_balanced, fold
from ledgerlens.llm.score_lists import top_scores
from ledgerlens.llm.sharding import assign_shards
from ledgerlens.llm.tables import materialize
from ledgerlens.llm.vector_links import linked_vectors
from ledgerlens.sources import read_table


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and decoded texts."""
    path = tokenizer_path()
    docs = read_table(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by near-equal text: three-word shingles, similarity 0.85 or more."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words=3, threshold=Fraction(85, 100))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """A language model from texts with a known language outside fold 0 of 5."""
    rows = docs.where(fold("doc_id", 5) != 0).where("lang is not null and text is not null")
    sample, _ = balanced_sample(rows.select(F.col("doc_id").alias("id"), F.col("lang").alias("label"), "text"), PER_LANGUAGE)
    return train_language_model(sample)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    guess = docs.select("doc_id", identify(F.col("text"), fit_language_model(docs)).alias("guess"))
    return guess.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("guess.lang").alias("lang_pred"),
                        "guess.score", "guess.rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, by a model that never saw the labels of one third."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where("quality is not null").where(fold("doc_id", 3) != 1)
    drawn, counts = draw_balanced(labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")), PER_LABEL)
    # Written first, the few drawn labels have a known size, and the texts need no shuffle to meet them.
    sample = docs.select(F.col("doc_id").alias("id"), "text", F.col("n_chars").alias("length")).join(
        materialize(drawn, "drawn-labels"), "id")
    model = train_quality_model(sample.orderBy("id").toPandas(), counts)
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                         quality_score(F.col("text"), F.col("n_chars"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), 40)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced, and where it stood.

    The key comes from the setting ``ledgerlens.pseudonym.key``; without it the
    pseudonyms are reproducible by anyone and fit for trials only.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key(spark), found="replaced")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on."""
    return spark.conf.get("ledgerlens.pseudonym.key", "trial")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label linked at cosine 0.98 or more."""
    found = linked_vectors(read_table(spark, data_dir, "embeddings"), 0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-scoring embeddings for every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = top_scores(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens in as few training sequences of 2048 ids as can be."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), 2048)
    return packed.withColumnRenamed("id", "doc_id")
