"""The operators applied to the corpus tables of a data folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rehome.llm import (byte_bpe, exact_dedup, manifest, mixing, near_dedup, passages, personal_data, topk_search, toxicity,
                        url_filters, vector_codes, word_bpe)
from rehome.llm import token_files as token_file_format
from rehome.llm.staging import stage
from rehome.sources.tables import new_version, read_input, work_path


def count_words(text: str = "text") -> Column:
    """The number of words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    vocabulary = byte_bpe.SharedVocabulary(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    both = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, vocabulary), vocabulary)
    return both.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays of all that are equal but for white space."""
    marked = exact_dedup.mark_duplicates(read_input(spark, data_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its fingerprint and the first document of its near-duplicate group."""
    return near_dedup.near_duplicate_groups(read_input(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix in which sources weigh 1, 2, 3 in turn."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "source", count_words().alias("size"))
    mixed = mixing.mix(stage(docs, "document_sizes"), "size", "source")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken"))


TOXIC_FROM = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, kept from training to measure the scores."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(docs.where(~held_out()), labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the reviewed documents that are not held out."""
    docs = read_input(spark, data_dir, "documents")
    model = toxicity_model(docs, read_input(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the largest inner product in units of 1/1024."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_input(spark, data_dir, "embeddings").where(whole).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return topk_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of an earlier one, and a digest of the others."""
    cut = passages.remove_repeated_passages(read_input(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


#: Host, beginning of the path, and verdict.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the rules allow or block, aliases included."""
    pages = read_input(spark, data_dir, "pages")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    judged = url_filters.judge_pages(pages.select("page_id", "url"), rules, url_filters.alias_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def surrogate_key() -> bytes:
    """The secret from ``SURROGATE_KEY``. Without it surrogates are repeatable but can be guessed."""
    return os.environ.get("SURROGATE_KEY", "").encode()


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many places changed."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return personal_data.replace_personal_data(docs, surrogate_key())


END_OF_DOCUMENT = 2


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, and return place, length and checksum of each as read from them."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    root = work_path(spark, "llm", "token_files", new_version())
    token_file_format.write_token_files(read_input(spark, data_dir, "documents"), definition, root, END_OF_DOCUMENT)
    return token_file_format.read_token_files(spark, root).select(
        F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def verify_copies(docs: DataFrame, copy_col: str) -> DataFrame:
    """Check each document's copy against the manifest of all documents.

    ``copy_col`` holds the text as it was received. The result has the
    document's own digests and ``folded_root``, the dataset's digest as it
    follows from the copy and the document's proof; it equals ``root`` only if the copy is true.
    """
    digest = lambda text: manifest.row_digest("doc_id", "source", "lang", "n_chars", text)
    rows = docs.select("doc_id", "source", digest("text").alias("leaf"), digest(copy_col).alias("copy_leaf"))
    proven = manifest.prove_rows(rows, "source", ["doc_id"], "leaf")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.path_digest().alias("proof_sha256"),
        manifest.fold_path("copy_leaf").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's short code, and how far it is from what the code stands for, by itself and for its label."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = stage(read_input(spark, data_dir, "embeddings").where(finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 4096)).alias("vector")), "vectors")
    books = vector_codes.fit_codebooks(vectors)
    coded = stage(vector_codes.encode_vectors(vectors, books), "vector_codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def encode_documents_in_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's ids in a vocabulary of lower-case words, and of the decoded text."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        coder = word_bpe.SharedCoder(spark, file.read())
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    both = word_bpe.decode_ids(word_bpe.encode_texts(docs, coder), coder)
    return both.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
