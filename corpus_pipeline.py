"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table with the
columns of ``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import language_id, packing
from shoplake.llm.decontaminate import contaminated, find_benchmark
from shoplake.llm.near_dedup import near_duplicates
from shoplake.llm.queries import word_tokenizer
from shoplake.llm.secret_scan import redact
from shoplake.sources.store import saved
from shoplake.sources.tables import read_table


SURE = 0.9  # from this score on, the language of a text counts for more than the one that its document names


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and texts without a letter; identify the language of all others.

    Missing languages are filled in, and names that the text clearly contradicts are
    corrected; the last stage packs each language on its own. Where no document names
    a language there is nothing to learn from, and they stay null.
    """
    column = "found" + "_" * max(map(len, docs.columns))  # a name that no column has
    kept = docs.where(F.col("text").rlike(r"\p{L}")).withColumn(column, language_id.identify(F.col("text"), language_id.train(docs), spark))
    found = F.nullif(F.col(column)["lang_pred"], F.lit(language_id.UNDETERMINED))
    clear = F.when(F.col(column)["score"] >= SURE, found)
    return kept.withColumn("lang", F.coalesce(clear, F.col("lang"), found)).drop(column)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group; of equal rows, one."""
    others = saved(near_duplicates(docs).where("doc_id != class_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages cover a twentieth of the words or more."""
    matches = "matches" + "_" * max(map(len, docs.columns))  # a name that no column has
    found = find_benchmark(docs, F.col("text"), read_table(spark, sf_dir, "benchmark"), into=matches)
    return found.where(~contaminated(F.col(matches))).drop(matches)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside texts; every document stays."""
    clean = docs.withColumn("text", redact(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens, each of one language."""
    return packing.pack(docs, word_tokenizer(), group="lang")


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
