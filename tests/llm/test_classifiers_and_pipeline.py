"""Held-out accuracy of the classifiers, and what each pipeline stage keeps."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.llm import language_id, ngrams, queries, toxicity


def test_languages_held_out(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).where("held_out").join(documents, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_repeated_texts_leave_room_for_others(spark):
    # made-up texts: one page of a rare language is repeated more often than it has other pages
    rows = [("a", "copied page")] * 3000 + [("a", f"page {i}") for i in range(100)] + [(k, f"{k} page {i}") for k in "bcd" for i in range(2000)]
    languages, chosen = language_id.sample_texts(spark.createDataFrame(rows, "label string, text string"), 320)
    found = chosen.collect()
    assert languages == ["a", "b", "c", "d"] and len(set(found)) == len(found)
    assert {k: sum(r.label == k for r in found) for k in languages} == dict.fromkeys("abcd", 80)


def test_toxicity_held_out(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).where("toxic IS NOT NULL")
    found = queries.toxic_documents(spark, sf001).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_ngram_counts_cover_all_labels(spark):
    # made-up texts, with a null, an empty, a repeated and a very long one
    rows = [(0, "calm words"), (1, "rude words"), (1, "rude words"), (0, None), (0, ""), (1, "rude " * 100_000), (0, "day")]
    expected = {}
    for label, text in rows:
        for bucket in {*ngrams.ngram_buckets(text or "", toxicity.SIZES, toxicity.BITS).tolist(), 1 << toxicity.BITS}:
            expected.setdefault(bucket, [0, 0])[1 - label] += 1
    found = toxicity.class_counts(spark.createDataFrame(rows, "label int, text string").repartition(3)).collect()
    assert {r.bucket: [r.toxic, r.clean] for r in found} == expected


def test_rude_words_count_outside_the_sample(spark):
    # made-up documents: each has a word of its own, toxic ones share a word; extra columns have clashing names
    docs = spark.createDataFrame([(i, f"word{i} " + ("grobian" if i % 4 == 0 else "friendly"), 1, "x") for i in range(400)],
                                 "doc_id int, text string, label int, key string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"), F.lit("y").alias("text"))
    model = toxicity.train(docs, labels, sample_rows=60)
    scores = [model.score(t) for t in ("a grobian", "so friendly", "", None)]
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3] and all(0 <= s <= 1 for s in scores)


def test_models_without_anything_to_learn(spark):
    nothing = spark.createDataFrame([], "doc_id int, text string, lang string, toxic int")
    assert language_id.train(nothing).predict("words") == ("und", 0.0)
    assert toxicity.train(nothing, nothing).score(None) == 0.5


def test_missing_languages_are_filled_in(spark, sf001):
    # made-up documents in two languages
    texts = [("en", f"the house and the garden of number {i}") for i in range(40)] + [("de", f"das Haus und der Garten von Nummer {i}") for i in range(40)]
    rows = [*texts, (None, "the garden and the house"), (None, "der Garten und das Haus"), (None, "12 !"), (None, None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, lang string, text string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_languages(spark, docs, sf001).collect()}
    assert found == {i: lang for i, (lang, _) in enumerate(texts)} | {80: "en", 81: "de"}
    nameless = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id: r.lang for r in corpus_pipeline.keep_languages(spark, nameless, sf001).collect()} == dict.fromkeys(range(82))


def test_identified_languages_decide_which_texts_share_a_sequence(spark, sf001):
    # made-up texts; the last two name no language, the one before them names the wrong one
    texts = [("en", f"the house and the garden of number {i}") for i in range(40)] + [("de", f"das Haus und der Garten von Nummer {i}") for i in range(40)]
    texts += [("en", "das Haus und der Garten von Nummer 7 und der Garten von Nummer 8"), (None, "the garden and the house"), (None, "der Garten und das Haus")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id int, lang string, text string").coalesce(1)
    packed = corpus_pipeline.pack_sequences(spark, corpus_pipeline.keep_languages(spark, docs, sf001), sf001).collect()
    mates = {r.sequence_id: {s.doc_id for s in packed if s.sequence_id == r.sequence_id} for r in packed}
    english = {*range(40), 81}
    assert {r.doc_id for r in packed} == set(range(83)) and all(m <= english or not m & english for m in mates.values())


def test_pipeline_stages(spark, sf001):
    # made-up documents: a copy, an edited copy, no letters, a benchmark passage, a credential, nulls, a clashing column
    passage = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).first()["text"]
    words = " ".join(f"word{i} and more" for i in range(100))
    texts = [words, words, words + " end", "123 !!", None, passage, "my token = 0123456789abcdef0123456789abcdef here", "plain words"]
    docs = spark.createDataFrame([(i, t, "en", None, 5, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, matches string")
    docs = docs.union(docs.where("doc_id = 7"))
    left = [{0, 1, 2, 5, 6, 7}, {0, 5, 6, 7}, {0, 6, 7}, {0, 6, 7}]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, left, strict=False):
        columns = docs.columns
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns and {r.doc_id for r in docs.collect()} == expected
    assert docs.count() == 3 and docs.where("doc_id = 6").first()["text"] == "my [REDACTED] here"
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, sf001).collect()} == {0, 6, 7}
