"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept: documents of low quality go, then
exact copies, near copies and documents that hold benchmark items; the rest is
packed. Every stage is a function of (spark, docs, folder), and its result is
written before the next one reads it. Rows without a `doc_id` pass the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.decontamination import find_leaks
from gridflux.llm.exact_dedup import exact_duplicates
from gridflux.llm.near_dedup import near_duplicates
from gridflux.llm.packing import pack_documents
from gridflux.llm.quality import fit_quality, score_quality
from gridflux.llm.queries import training_labels, vocabulary
from gridflux.llm.store import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = fit_quality(spark.read.parquet(f"{folder}/documents.parquet"), training_labels(spark, folder))
    return _without(docs, score_quality(docs, model).where("predicted = 0"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return _without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of text in sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
