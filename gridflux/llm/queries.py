"""The corpus operators with production parameters, each over a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.decontamination import find_leaks
from gridflux.llm.exact_dedup import exact_duplicates
from gridflux.llm.histogram_packing import pack_by_histogram
from gridflux.llm.html_text import extract_text
from gridflux.llm.near_dedup import near_duplicates
from gridflux.llm.packing import pack_documents
from gridflux.llm.personal_data import find_personal_data
from gridflux.llm.phrases import find_phrases
from gridflux.llm.quality import fit_quality, score_quality
from gridflux.llm.repeats import remove_repeats
from gridflux.llm.url_rules import judge_urls

#: Which parts of the crawl are wanted: all of .com but the English pages of example.com, save its www host, and two blocked sections of .net.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """Whether a document's label is kept for testing: one id in three, by its checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary())


def tightly_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens, planned over the histogram of lengths."""
    return pack_by_histogram(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages URL_RULES admit."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score_quality(docs, fit_quality(docs, training_labels(spark, folder)))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 closest-knit phrases of two and three words in each language."""
    return find_phrases(spark.read.parquet(f"{folder}/documents.parquet"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that earlier ones hold."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
