"""Corpus jobs of the form ``job(spark, root) -> DataFrame`` over the tables in folder ``root``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.llm import (
    decontamination, language_id, licence_scan, packing, pii, quality_classifier, quality_rules, simhash_dedup, substring_dedup, tokenizer_alignment, url_filter,
    web_archive,
)
from herdlake.session import fresh_dir
from herdlake.sources.tables import read_table

#: Quality score from which a document counts as good.
GOOD_FROM = 0.3


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash_dedup.simhash_components(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and how many items they come from."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep for training, by limits on repetition and learned quality rules."""
    docs = read_table(spark, root, "documents")
    trees = quality_rules.fit_quality_trees(docs, read_table(spark, root, "labels"))
    return quality_rules.judge_quality(docs, trees).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def _fold(folds: int) -> Column:
    """The fold of a document, from the digits of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, root, "documents")
    model = language_id.fit_languages(docs.where(_fold(4) != 2))
    texts = docs.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "text")
    return language_id.predict_languages(texts, model)


def packed_sequences(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens.

    ``ranks_path`` is a byte-level BPE vocabulary as ranks, by default ``byte_bpe_50k.tiktoken`` in
    ``$TOKENIZER_DIR``; its ids are those of the ``tokenizers`` file ``byte_bpe_50k.json`` beside it.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(read_table(spark, root, "documents"), ranks_path).withColumnRenamed("id", "doc_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    field = quality_classifier.fit_line_field(docs, read_table(spark, root, "labels").where(_fold(5) != 0))
    texts = docs.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "text")
    return quality_classifier.score_quality(texts, field).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the passages of 35 words or more that occur anywhere else."""
    found = substring_dedup.remove_repeats(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")


#: Which parts of the web to take or leave, whatever a host's reputation.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages to use, by rules for hosts and paths and by what they say about each host."""
    return url_filter.judge_pages(read_table(spark, root, "pages").select("page_id", "url"), PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.learn_context(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.array_sort(F.concat("base", "learned"))).alias("spans"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are a licence text, and which name their licence in a line."""
    found = licence_scan.scan_licences(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "digest", "licence", F.array_join("notices", ",").alias("notices"))


def archived_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every crawled page as its record in the WARC archives of the new ``folder`` tells: what was stored, and what refers to it."""
    folder, pages = folder or fresh_dir(spark, "web-archives"), read_table(spark, root, "pages")
    web_archive.write_archives(pages, folder)
    page_id = pages.schema["page_id"].dataType
    return web_archive.capture_index(spark, folder).select(
        F.col("id").cast(page_id).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(page_id).alias("refers_to"))


def aligned_tokenizers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Where a byte-level BPE and a SentencePiece tokenizer end tokens together in every document.

    ``folder`` holds ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``, by default ``$TOKENIZER_DIR``.
    """
    ranks, pieces = (os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return tokenizer_alignment.align_tokenizers(read_table(spark, root, "documents"), ranks, pieces).withColumnRenamed("id", "doc_id")
