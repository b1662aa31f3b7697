"""Ready-made jobs over a folder of corpus tables, ``<folder>/<name>.parquet``.

Each takes the session and the folder, runs one operator over the whole table with
production settings, and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabload.llm.centroids import cluster_vectors
from tabload.llm.decontaminate import find_benchmark_passages
from tabload.llm.html_text import extract_main_text
from tabload.llm.language import identify_languages, learn_languages
from tabload.llm.licenses import scan_licenses
from tabload.llm.ngram_join import similar_documents
from tabload.llm.passages import repeated_passages
from tabload.llm.pieces import encode_texts, load_transducer
from tabload.llm.quality import learn_quality, score_quality
from tabload.llm.top_products import largest_products
from tabload.llm.url_filter import judge_urls
from tabload.llm.vector_codes import compress_vectors
from tabload.llm.vector_dedup import similar_vectors
from tabload.sources.tables import read_input

#: Which hosts and folders to leave out or keep.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Documents with at least this quality score are predicted to be good.
GOOD_QUALITY = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, from which no model learns."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by sets of three-word shingles with a Jaccard similarity of 0.9 or more."""
    return similar_documents(read_input(spark, folder, "documents"), size=3, percent=90)


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document also has."""
    return repeated_passages(read_input(spark, folder, "documents"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_input(spark, folder, "documents"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = read_input(spark, folder, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "spans")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, and the text that they spell."""
    return encode_texts(read_input(spark, folder, "documents"), load_transducer(), spelt=True)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on the URL of every page."""
    return judge_urls(read_input(spark, folder, "pages"), URL_RULES)


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings grouped by a cosine of 0.95 or more."""
    return similar_vectors(read_input(spark, folder, "embeddings"))


def predict_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from labelled documents that are not held out."""
    docs = read_input(spark, folder, "documents")
    model = learn_quality(docs, read_input(spark, folder, "labels").where(~held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Places where documents hold an item of the benchmark."""
    return find_benchmark_passages(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_input(spark, folder, "pages"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codebook numbers, with what the code loses."""
    return compress_vectors(read_input(spark, folder, "embeddings"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the largest inner products."""
    vectors = read_input(spark, folder, "embeddings")
    return largest_products(vectors.where("vec_id % 100 = 0"), vectors)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the nearest of 40 centroids."""
    return cluster_vectors(read_input(spark, folder, "embeddings"))
