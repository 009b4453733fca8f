"""Energy and emissions per hour, kept current from the change-only feed.

A facility's record holds until its next one, so silence means unchanged output.
Each micro-batch adds its records and then works out again all hours from the
earliest day that they touch: only today's while the feed is on time, more when
records come late or correct earlier ones. Per micro-batch N it writes

    records/batch=N/day=D   records that counted, by the day of their event
    opening/batch=N/day=D   the record of each facility that holds as day D begins
    hourly/batch=N/day=D    the hours of day D

A day's newest version is the one in force. A version is worked out from earlier
ones and its own records only, so a micro-batch that runs again after a failure
changes nothing.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflux import session
from gridflux.config import DEFAULT, GridConfig
from gridflux.functions import expressions as X
from gridflux.functions.joins import bounded
from gridflux.operators import feed as FD
from gridflux.plans.build import Grid
from gridflux.sources import schemas, tables
from gridflux.streaming.consumer import run_consumer

VERSION = ", batch long, day date"
RECORDS = "facility_code string, event_time timestamp, arrival_seq long, power_mw double, emissions_tco2e double"
HOURLY = ("hour_start timestamp, network_region string, fuel_group string, n_facilities long, energy_mwh double, "
          "emissions_tco2e double")
SITES = "facility_code string, network_region string, fuel_group string"


def held_spans(records: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """The time `held_from` to `held_to` in which each record is its facility's latest, within the given bounds."""
    following = F.lead("event_time").over(Window.partitionBy("facility_code").orderBy("event_time"))
    return records.select("*", F.greatest("event_time", F.lit(since)).alias("held_from"), F.coalesce(following, F.lit(until)).alias("held_to"))


def hourly_energy(spans: DataFrame, sites: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Energy and emissions of held records per hour, region and fuel group."""
    hour = F.expr("interval 1 hour")
    last = F.date_trunc("hour", F.col("held_to") - F.expr("interval 1 microsecond"))
    hours = spans.where("held_to > held_from").select("*", F.explode(F.sequence(F.date_trunc("hour", "held_from"), last, hour)).alias("hour_start"))
    micros = F.unix_micros(F.least("held_to", F.col("hour_start") + hour)) - F.unix_micros(F.greatest("held_from", "hour_start"))
    held = micros / F.lit(3.6e9)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    per_site = hours.groupBy("facility_code", "hour_start").agg(
        total(F.col("power_mw") * held).alias("mwh"), total(F.col("emissions_tco2e") * held * F.lit(cfg.intervals_per_hour)).alias("t"))
    return per_site.join(bounded(sites, cfg), "facility_code").groupBy("hour_start", "network_region", "fuel_group").agg(
        F.count("*").alias("n_facilities"), F.sum("mwh").alias("energy_mwh"), F.sum("t").alias("emissions_tco2e"))


class HourlyJob:
    """The hourly table under `root`, for records of `sites` with an event time in [start, end)."""

    def __init__(self, spark: SparkSession, root: str, sites: DataFrame, start: datetime, end: datetime, cfg: GridConfig = DEFAULT):
        self.spark, self.root, self.start, self.end, self.cfg = spark, root, start, end, cfg
        self.written: list[tuple] = []  # (micro-batch, first day) of this run's versions
        # A restarted job keeps the sites that its earlier hours were worked out with.
        path = os.path.join(root, "sites")
        if tables.path_kind(spark, os.path.join(path, "_SUCCESS")) is None:
            sites.write.mode("overwrite").parquet(path)
        self.sites = spark.read.schema(SITES).parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._drop_outdated(batch_id)
        decoded = FD.decode(batch.select("arrival_seq", "received_at", "value"))
        counted = decoded.where((F.col("event_time") >= F.lit(self.start)) & (F.col("event_time") < F.lit(self.end)))
        self._write(_newest(counted.join(bounded(self.sites, self.cfg), "facility_code", "left_semi")), "records", batch_id, "event_time")
        first = self._read("records", RECORDS).where(F.col("batch") == batch_id).agg(F.min("day")).first()[0]
        if first is None:
            return
        earlier = F.col("batch") < batch_id
        # The latest day is open: its last records hold for longer as time goes on.
        latest = self._read("hourly", HOURLY).where(earlier).agg(F.max("day")).first()[0]
        first = min(first, latest or first)
        records = _newest(self._read("records", RECORDS).where((F.col("batch") <= batch_id) & (F.col("day") >= F.lit(first))))
        until = records.agg(F.max("event_time")).first()[0].astimezone(timezone.utc) + timedelta(minutes=self.cfg.interval_minutes)
        opening = _in_force(self._read("opening", RECORDS).where(earlier & (F.col("day") == F.lit(first))))
        midnight = datetime(first.year, first.month, first.day, tzinfo=timezone.utc)
        spans = held_spans(records.unionByName(opening.select(*records.columns)), midnight, until)

        begins, ends = F.to_date("held_from"), F.to_date("held_to")
        overnight = spans.where(begins < ends).select(*records.columns, F.explode(F.sequence(F.date_add(begins, 1), ends)).alias("day"))
        self._write(overnight, "opening", batch_id)
        self._write(hourly_energy(spans, self.sites, self.cfg), "hourly", batch_id, "hour_start")
        self.written.append((batch_id, first))

    def hourly(self) -> DataFrame:
        """The table as of the last finished micro-batch."""
        base = os.path.join(self.root, "hourly")
        finished = tables.finished_folders(self.spark, base)
        if not finished:
            return self.spark.createDataFrame([], HOURLY)
        return _in_force(self.spark.read.schema(HOURLY + VERSION).option("basePath", base).parquet(*finished)).drop("batch", "day")

    def _read(self, table: str, schema: str) -> DataFrame:
        path = os.path.join(self.root, table)
        if tables.path_kind(self.spark, path) is None:
            return self.spark.createDataFrame([], schema + VERSION)
        return self.spark.read.schema(schema + VERSION).parquet(path)

    def _write(self, rows: DataFrame, table: str, batch_id: int, time: str | None = None) -> None:
        rows = rows.withColumn("day", F.to_date(time)) if time else rows
        rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(os.path.join(self.root, table, f"batch={batch_id}"))

    def _drop_outdated(self, batch_id: int) -> None:
        """Remove versions of this run whose days all have a newer one; no micro-batch before this one runs again."""
        self.written = [version for version in self.written if version[0] < batch_id]
        for i, (old, first) in reversed(list(enumerate(self.written))):
            if any(later <= first for _, later in self.written[i + 1:]):
                del self.written[i]
                for table in ("opening", "hourly"):
                    path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, table, f"batch={old}"))
                    path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def _newest(rows: DataFrame) -> DataFrame:
    """Of the records of one facility and event time, the last to arrive."""
    record = F.struct("arrival_seq", "power_mw", "emissions_tco2e")
    return rows.groupBy("facility_code", "event_time").agg(F.max_by(record, "arrival_seq").alias("r")).select("facility_code", "event_time", "r.*")


def _in_force(versions: DataFrame) -> DataFrame:
    """Of each day's versions, the newest."""
    newest = versions.groupBy("day").agg(F.max("batch").alias("batch"))
    return versions.join(F.broadcast(newest), ["day", "batch"])  # one row per day


def keep_hourly(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, max_files: int | None = None, root: str | None = None) -> HourlyJob:
    """Follow the feed of `folder` to its end; with the `root` of an earlier run, go on from there."""
    g = Grid(spark, folder, cfg)
    root = root or session.run_folder(spark, "hourly")
    sites = g.dim.select("facility_code", "network_region", X.fuel_group("fueltech_id").alias("fuel_group"))
    job = HourlyJob(spark, root, sites, g.start, g.end, g.cfg)
    stream = tables.stream_table(spark, folder, "feed_messages", schemas.FEED_MESSAGES, max_files)
    run_consumer(spark, stream, job, os.path.join(root, "checkpoint")).awaitTermination()
    return job


def live_energy_hourly(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Hourly energy and emissions per region and fuel group, hours before the daily batch has them."""
    return keep_hourly(spark, folder, cfg).hourly()
