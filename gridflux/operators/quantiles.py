"""Exact quantiles of columns with very many distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflux import session


def ranked_values(values: DataFrame) -> DataFrame:
    """(metric, value, n, before): how often each value occurs, and how many values of its metric are smaller.

    The counts are range-partitioned by value and written once with the number of
    their range, because ranges drawn again could differ. Running counts inside a
    range, plus what the ranges before it hold, give the ranks, so no task sees more
    than its range.
    """
    path = f"{session.run_folder(values.sparkSession, 'quantiles')}/counts"
    counts = values.groupBy("metric", "value").agg(F.count("*").alias("n"))
    counts.repartitionByRange("metric", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    counts = values.sparkSession.read.schema("metric string, value double, n bigint, part int").parquet(path)

    def earlier(order: str, *keys: str):
        return F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = counts.groupBy("metric", "part").agg(F.sum("n").alias("n")).select("metric", "part", earlier("part", "metric").alias("offset"))
    return counts.withColumn("inside", earlier("value", "metric", "part")).join(parts, ["metric", "part"]).select(
        "metric", "value", "n", (F.col("offset") + F.col("inside")).alias("before"))


def exact_quantiles(ranked: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """One row per metric with each named quantile, interpolated between the two values around position q * (count - 1)."""
    totals = ranked.groupBy("metric").agg(F.sum("n").alias("total"))

    def at(position: F.Column) -> F.Column:
        """The value at a position counted from 0."""
        return F.max(F.when((F.col("before") <= position) & (position < F.col("before") + F.col("n")), F.col("value")))

    picked = []
    for name, q in quantiles.items():
        position = F.lit(q) * (F.col("total") - 1)
        picked += [at(F.floor(position)).alias(f"{name}_low"), at(F.ceil(position)).alias(f"{name}_high"),
                   F.max(position - F.floor(position)).alias(f"{name}_part")]
    found = ranked.join(totals, "metric").groupBy("metric").agg(*picked)
    return found.select("metric", *[
        (F.col(f"{name}_low") + (F.col(f"{name}_high") - F.col(f"{name}_low")) * F.col(f"{name}_part")).alias(name) for name in quantiles])
