"""Jobs that run the text operators over a folder of tables, one row per document, page or conversation.

Texts and spans stay with the operators; the jobs return ids, counts and hashes, which are
small enough to store for every document and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import (
    decontamination, exact_dedup, filter_audit, line_dedup, lm_scoring, mixing, quality, simhash, source_divergence, substring_dedup,
    toxicity, url_filter,
)
from keyline.sources.tables import read_table

EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The model for ``documents``, trained without the held-out labels."""
    return toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, with the held-out rows marked for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model, keep=[F.col("doc_id")]).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its group of near copies."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier line, and a hash of the text that remains."""
    kept = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", F.size("removed_lines").cast("long").alias("n_removed"), "removed_lines",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("kept_chars"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL, with the rule that decided, if any."""
    return url_filter.judge(read_table(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")


def mark_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the copy that stays, the size of its group and a hash of the text."""
    found = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "sha256": "text_sha256"})


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix weighted by source takes."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also stands in an earlier one, and a hash of the bytes that remain."""
    found = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts the words of each document."""
    return lm_scoring.lm_scores(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark windows, and of how many items."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def held_out_for_quality(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id, whose labels the quality model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document's text is, with the held-out rows marked for evaluation."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.fit(docs, labels.where(~held_out_for_quality(F.col("doc_id"))))
    return quality.score(docs, model, keep=[F.col("doc_id")]).select(
        "row.doc_id", held_out_for_quality(F.col("row.doc_id")).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality filter removes in every order of the filters, per language."""
    return filter_audit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that set each one apart."""
    return source_divergence.divergence(read_table(spark, data_dir, "documents"))
