"""From raw documents to training tokens, one written table after another.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run``
writes it below the cluster's shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe
from ledgerlens.llm.language import identify
from ledgerlens.llm.minhash import near_duplicates
from ledgerlens.llm.mixture import mix_documents
from ledgerlens.llm.pseudonyms import pseudonymize
from ledgerlens.llm.queries import fit_language_model, pseudonym_key, tokenizer_path
from ledgerlens.llm.tables import free_name, materialize
from ledgerlens.sources import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, those without any letter included."""
    return docs.where(~identify(F.col("text"), fit_language_model(docs))["rejected"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates: five-word shingles, similarity 0.8 or more.

    Documents without words, or with a null id, are in no group. Different texts
    that share an id are documents of their own. Of repeated rows with one id
    and text, one stays.
    """
    found = materialize(near_duplicates(docs), "near-duplicates")
    key = free_name(docs, "text_key")
    copies = found.where("not kept").select(F.col("id").alias("doc_id"), F.col("text_key").alias(key)).distinct()
    kept = docs.withColumn(key, F.xxhash64("text")).join(copies, ["doc_id", key], "left_anti")
    repeated = found.where("kept and id is not null").groupBy("id").count().where("count > 1")
    if not repeated.isEmpty():
        ids = repeated.select(F.col("id").alias("doc_id"))
        kept = kept.join(ids, "doc_id", "left_anti").unionByName(
            kept.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data and bring the text length up to date there."""
    found = free_name(docs, "replaced")
    new = pseudonymize(docs, pseudonym_key(spark), found=found)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        new = new.withColumn("n_chars", F.when(F.size(found) > 0, length).otherwise(F.col("n_chars")))
    return new.drop(found)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks."""
    return mix_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mixture, in the same order."""
    encoded = docs.select("doc_id", "source", bpe.encode(F.col("text"), tokenizer_path()).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", replace_personal_data),
    ("mixture", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
