"""Readers of the landed tables.

Each table is one Parquet dataset `<folder>/<name>.parquet`. Reads declare the
schema and select only what a job needs; Catalyst prunes the rest (nested
fields included) and pushes filters into the scan.
"""

from __future__ import annotations

import os
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux import session
from gridflux.sources import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The raw facility catalogue, one row per catalogue record."""
    return read_table(spark, folder, "plant_catalogue", schemas.PLANT_CATALOGUE)


def window_file_suffix(start: date, end: date) -> str:
    return f"__{start:%Y%m%d}_{end:%Y%m%d}.json"


def names_window(start: date, end: date) -> Column:
    """Whether `batch_file` names a landed file of this window."""
    return F.col("batch_file").startswith("batch_") & F.col("batch_file").endswith(window_file_suffix(start, end))


def window_bounds(start: date, end: date, days: int) -> list[tuple[date, date]]:
    """The landing windows of a range: one every `days` days from its start, the last cut at its end."""
    starts = range(start.toordinal(), end.toordinal(), days)
    return [(date.fromordinal(first), min(date.fromordinal(first + days), end)) for first in starts]


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All landed unit readings; the session's shuffles are dealt out to suit their size."""
    session.spread_shuffles(spark, table_bytes(spark, folder, "unit_readings"))
    return read_table(spark, folder, "unit_readings", schemas.UNIT_READINGS)


def read_series(spark: SparkSession, folder: str, windows: list[tuple[date, date]]) -> DataFrame:
    """Unit readings landed for the given windows only.

    Files are named `batch_*__<start>_<end>.json`. The name filter runs in the
    Parquet scan, but a suffix cannot skip row groups: a history of many windows
    should be landed in one folder per window.
    """
    df = read_readings(spark, folder)
    return df.where(reduce(or_, [names_window(*window) for window in windows], F.lit(False)))


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'folder', 'file' or None if nothing is there, as the path's own file system says."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(jpath):
        return None
    return "folder" if store.getFileStatus(jpath).isDirectory() else "file"


def table_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """Bytes of a table's files; 0 where none has landed."""
    path = table_path(folder, name)
    if path_kind(spark, path) is None:
        return 0
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(jpath).getLength()


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders below `path` whose write ended, as Spark's marker file says."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(path, "*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def read_market(spark: SparkSession, folder: str) -> DataFrame:
    """Raw market points; none where no market file has landed."""
    if path_kind(spark, table_path(folder, "market_series")) is None:
        return spark.createDataFrame([], schemas.MARKET_SERIES)
    return read_table(spark, folder, "market_series", schemas.MARKET_SERIES)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_messages", schemas.FEED_MESSAGES)


def read_census(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_census", schemas.STATION_CENSUS)


def read_marks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "publish_marks", schemas.PUBLISH_MARKS)


def stream_table(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A table read as a file stream: every Parquet file of `<folder>/<name>.parquet`.

    A dataset written as a directory streams file by file; a single file is
    picked from its parent folder with a glob filter.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path_kind(spark, path) == "folder":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
