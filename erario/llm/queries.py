"""Corpus queries over the tables of a folder: each takes ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import centroids, decontaminate, exact_dedup, filter_audit, language_id, licenses, mixing, ngram_join, quality, repeated_passages, secrets, token_files, warc
from erario.llm.shared import running_start
from erario.session import fresh_folder, stage


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def fold(parts: int) -> Column:
    """Which of ``parts`` groups a document belongs to, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn, by name.

    The mix is as long as the corpus. No source is repeated more than three
    times; what that leaves goes to the others by weight.
    """
    docs = documents(spark, root).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    docs, _ = stage(docs, "sizes")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("one"))
    ranked = running_start(sources, [F.col("source").isNull(), F.col("source")], "one", "rank").drop("one")
    weight = F.get(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("rank") % 3).cast("int"))
    weighed, _ = stage(ranked.withColumn("weight", weight), "sources")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    mix = mixing.mix_sources(docs, mixing.source_targets(weighed, total).select("source", "source_size", "target"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by fixed pattern and the places of all finds."""
    docs = documents(spark, root).select("doc_id", "text")
    table = secrets.train_markov(secrets.label_samples(docs))
    found = secrets.find_secrets(docs, table).select("doc_id", "secret_spans")
    fixed = F.filter("secret_spans", lambda s: s["kind"] < len(secrets.PATTERNS))
    return found.select(
        "doc_id", *(secrets.count_kind("secret_spans", name).alias(f"n_{name}") for name, *_ in secrets.PATTERNS),
        F.sha2(secrets.span_list(fixed), 256).alias("base_sha256"), secrets.span_list(F.col("secret_spans")).alias("spans"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the newest document (largest id) of the same text, which stays."""
    return exact_dedup.exact_duplicates(documents(spark, root), keep="largest")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = decontaminate.contamination(documents(spark, root).select("doc_id", "text"), items)
    hit = decontaminate.span_words("spans")
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def token_stream(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as one stream of token ids and list where each lies in it.

    The tokenizer defaults to the byte-level one in the folder that
    ``TOKENIZER_DIR`` names; the files go to a new folder in the shared one.
    """
    path = fresh_folder(spark, "tokens")
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(documents(spark, root), path, tokenizer_path)
    return token_files.token_index(spark, path)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, normalise the archives and read every record back."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    folder = fresh_folder(spark, "warc")
    warc.write_archives(pages, f"{folder}/streams")
    found = warc.read_records(warc.normalise_archives(spark, f"{folder}/streams", f"{folder}/records"))
    return found.select(
        warc.record_number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.record_number(F.col("refers_to")).alias("refers_to"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from models that learn from two thirds of them.

    A text with letters always gets the closest language; ``rejected`` tells
    whether even that one explains it badly.
    """
    docs = documents(spark, root).select("doc_id", "text", "lang")
    model = language_id.train_models(language_id.language_samples(docs.where(fold(3) != 1)))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score", "rejected").select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from a network that learns from three quarters of the labels."""
    docs = documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold(4) != 2)
    net = quality.train_network(*quality.labelled_texts(docs, labels, "quality"), passes=10)
    found = quality.score_quality(docs, net).select("row.doc_id", "score")
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents connected by links of at least 90% common three-word shingles."""
    return ngram_join.similar_texts(documents(spark, root))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the 50-byte strings that an earlier one holds."""
    return repeated_passages.remove_repeats(documents(spark, root)).drop("kept")


def centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every 64-dimensional embedding after three exact rounds with 16 centroids."""
    return centroids.centroid_clusters(spark.read.parquet(f"{root}/embeddings.parquet"))


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document, with the places of three fixed phrases."""
    found = licenses.find_licenses(documents(spark, root).select("doc_id", "text"))
    fixed = F.filter("mentions", lambda m: m["fixed"])
    starts = F.transform(fixed, lambda m: m["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(fixed).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), licenses.label_list(fixed).alias("base_labels"),
        licenses.label_list(F.col("mentions")).alias("labels"), "score")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, in all orders in which they may run."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return filter_audit.filter_interactions(filter_audit.failure_counts(documents(spark, root), labels))
