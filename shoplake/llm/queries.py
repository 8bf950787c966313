"""Each operator over its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import byte_bpe, language_id, license_scan, near_dedup, packing, substring_dedup, topk_search, toxicity, whitening
from shoplake.llm.decontaminate import contaminated, find_benchmark
from shoplake.llm.ngrams import fold
from shoplake.llm.secret_scan import secret_spans, span_digests
from shoplake.sources.tables import read_table


def word_tokenizer(folder: str | None = None) -> str:
    """The JSON text of the word tokenizer in ``folder`` (by default ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def byte_ranks(folder: str | None = None) -> bytes:
    """The rank file of the byte-level vocabulary in ``folder`` (by default ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best other vectors for every hundredth vector, by integer inner product."""
    return topk_search.nearest_embeddings(read_table(spark, root, "embeddings"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside fold 0."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.train(documents, labels.where(fold(F.col("doc_id")) != 0))
    scored = documents.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"),
                              toxicity.toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets each document holds, and where."""
    found = read_table(spark, root, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    return found.select("doc_id", *span_digests(F.col("found")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence that each document is, and those that its lines grant."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    return substring_dedup.removal_digests(substring_dedup.remove_repeats(read_table(spark, root, "documents")))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in which items."""
    found = find_benchmark(read_table(spark, root, "documents").select("doc_id", "text"), F.col("text"), read_table(spark, root, "benchmark"))
    m = F.col("matches")
    return found.select("doc_id", m["n_words"].alias("n_words"), m["n_hit"].alias("n_hit"), F.size(m["items"]).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(m["items"], ","), 256).alias("items_sha256"), contaminated(m).alias("contaminated"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those outside fold 0."""
    documents = read_table(spark, root, "documents")
    model = language_id.train(documents.where(fold(F.col("doc_id")) != 0))
    found = documents.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), language_id.identify(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a CRC-32 of its token ids."""
    pieces = packing.pack(read_table(spark, root, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many byte-level tokens each document has, with digests of its ids and of the bytes that they decode to."""
    ranks = byte_ranks()
    ids = byte_bpe.encode(F.col("text"), ranks, spark)
    rows = read_table(spark, root, "documents").select("doc_id", ids.alias("ids"))
    return rows.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2(byte_bpe.decode(F.col("ids"), ranks, spark), 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the 32 axes along which the vectors vary most, each scaled to variance 1."""
    return whitening.whitened_components(read_table(spark, root, "embeddings"), scale=64, shift=1_000_000)
