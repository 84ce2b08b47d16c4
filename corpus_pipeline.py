"""Turn raw documents into a training mix, stage by stage.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next one starts, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, language_id, line_dedup, mixing, simhash
from touchline.llm.tables import read_table, stored


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars counting the changed text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those unlike every learnt language."""
    learnable = docs.where(F.col("doc_id").isNotNull() & ~language_id.held_out(docs))
    judged = docs.select("*", language_id.predict(F.col("text"), docs, language_id.train(learnable)).alias("_language"))
    return judged.where("_language.accepted").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of lines that another document has first; drop documents left without a word."""
    cut = line_dedup.remove_repeated_lines(docs)
    return _with_text(docs, cut.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_difference=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents that are mostly such passages."""
    return _with_text(docs, decontamination.remove_benchmark_passages(docs, read_table(spark, folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents so that each source has its share of words; ``taken`` counts repeats."""
    size = mixing.word_count(F.col("text"))
    return mixing.mix_sources(docs, size, mixing.prose_weight(F.col("text"), size)).where("taken > 0")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", cut_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-pipeline")
    return docs
