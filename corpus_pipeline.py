"""Prepare a training corpus: drop toxic documents and copies, mix the sources, and encode the rest.

``run(spark, data_dir)`` applies the stages to the ``documents`` table. Each
stage is written to shared storage and read back as the next one's input, so a
failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehome.llm import byte_bpe, exact_dedup, jobs, mixing, near_dedup
from rehome.llm.staging import free_name, stage
from rehome.sources.tables import read_input


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the classifier doesn't take for toxic."""
    model = jobs.toxicity_model(docs, read_input(spark, data_dir, "labels"))
    return docs.where(model.score("text") < jobs.TOXIC_FROM)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose texts differ in white space at most."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix uses it, from not at all to three times."""
    size, copy = free_name(docs, "_size"), free_name(docs, "_copy")
    mixed = mixing.mix(docs.withColumn(size, jobs.count_words()), size, "source")
    return mixed.withColumn(copy, F.explode(F.array_repeat(F.lit(1), F.col("uses")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, packed as little-endian unsigned 32-bit integers, and their number."""
    vocabulary = byte_bpe.SharedVocabulary(spark, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "source", "text"), vocabulary)
    return encoded.withColumn("n_tokens", F.expr("octet_length(ids) div 4"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the last one's result."""
    docs = read_input(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), f"corpus_{name}")
    return docs
