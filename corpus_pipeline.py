"""Turns a raw document corpus into token sequences fit for training.

Each stage reads what the one before it kept and writes its result as Parquet in
the shared folder, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabload.llm.decontaminate import find_benchmark_passages
from tabload.llm.language import UNKNOWN, identify_languages, learn_languages
from tabload.llm.ngram_join import similar_documents
from tabload.llm.passages import remove_passages, repeated_passages
from tabload.llm.pieces import encode_texts, load_transducer
from tabload.llm.storage import SharedTables
from tabload.sources.tables import read_input


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents but for those in ``ids``, which are found first, as few ids then need no shuffle of the texts."""
    return docs.join(SharedTables(docs.sparkSession).save(ids), "doc_id", "left_anti").select(docs.columns)


def _in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose texts go to Python 2 MB at a time; the session keeps that setting, as its caller computes the rows."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
    return docs


def keep_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents without a language: null texts and texts without letters."""
    found = identify_languages(docs, learn_languages(docs))
    return _without(docs, found.where(F.col("language") == UNKNOWN).select("doc_id"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, similar_documents(docs).where("component_id <> doc_id").select("doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave passages that repeat across documents only where they come first."""
    left = remove_passages(docs, repeated_passages(docs)).withColumn("n_chars", F.length("text").cast("long"))
    return _in_small_batches(left.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return _without(docs, find_benchmark_passages(docs, read_input(spark, folder, "benchmark")).select("doc_id").distinct())


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text as piece ids, with the text that they spell."""
    return _in_small_batches(encode_texts(docs, load_transducer(), spelt=True))


STAGES = [
    ("language", keep_language),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    tables = SharedTables(spark)
    docs = read_input(spark, folder, "documents")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, folder))
    return docs
