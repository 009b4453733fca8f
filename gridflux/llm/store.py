"""Intermediate tables in the shared folder, which survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflux.session import run_folder


class Scratch:
    """One run's intermediate tables, written to the folder that all executors share.

    A table that is read again comes from these files instead of being computed
    again, and a lost executor costs only its own tasks.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
