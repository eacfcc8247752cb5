"""Clean and mix a corpus of documents for language-model training.

Each stage takes the documents that the one before it kept, and its decisions take effect: toxic
documents go, repeated lines are cut, one document of each group of near copies stays, documents with
benchmark text go, and sources are mixed by weight. Stages are written as Parquet in between, so
a lost executor recomputes one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyline.llm import decontamination, jobs, line_dedup, mixing, simhash, toxicity
from keyline.session import materialize
from keyline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, read_table(spark, data_dir, "labels")))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return line_dedup.cut_repeated_lines(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix itself: a document that is taken twice gives two rows, numbered by ``repeat``."""
    return mixing.take_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near copies", keep_one_near_copy),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
