"""The consumer job: decode the live feed and keep its state tables current.

Structured Streaming reads the feed; each micro-batch (in `foreachBatch`)
writes its results under its own batch id:

    decoded/batch=N      typed records          quarantine/batch=N   malformed messages
    latest/batch=N       latest record per facility (state version N)
    intervals/batch=N    the rolling interval list (state version N)
    history/batch=N      last record per (interval, facility) in that list
    appended/batch=N     observations appended to the fact in batch N
    fact_end/batch=N     the last obs_id after batch N
    counters/batch=N     received, decode errors, last accepted arrival

Version N is computed from version N-1 and batch N only, so a retried or
replayed batch rewrites the same folders and changes nothing, and the state
never accumulates lineage. Of the state tables only the last two versions stay;
older ones go as soon as no replay can need them. The stream's checkpoint makes a restart resume at
the first uncommitted batch.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflux import session
from gridflux.config import DEFAULT, GridConfig
from gridflux.functions.joins import bounded
from gridflux.operators import feed as FD
from gridflux.operators import live as L
from gridflux.operators import warehouse
from gridflux.plans.build import Grid
from gridflux.sources import schemas, tables

DECODED = T.StructType([
    T.StructField("arrival_seq", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("event_time_text", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in ("facility_code", "facility_name", "network_id", "network_region",
                                                   "fueltech_id")],
    *[T.StructField(c, T.DoubleType()) for c in ("capacity_registered_mw", "lat", "lon", "power_mw",
                                                   "emissions_tco2e")],
    T.StructField("interval", T.StringType()), T.StructField("published_at", T.StringType()),
])
INTERVALS = T.StructType([T.StructField("event_time_text", T.StringType()), T.StructField("added_seq", T.LongType())])
COUNTERS = T.StructType([
    T.StructField("received", T.LongType()), T.StructField("decode_errors", T.LongType()),
    T.StructField("last_seq", T.LongType()), T.StructField("last_event_time", T.TimestampType()),
])
FACT_END = "obs_id bigint"
QUARANTINE = T.StructType([T.StructField("arrival_seq", T.LongType()), T.StructField("received_at", T.TimestampType()),
                           T.StructField("value", T.StringType())])


def _version(root: str, table: str, batch_id: int) -> str:
    return os.path.join(root, table, f"batch={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _before(spark: SparkSession, root: str, table: str, batch_id: int, schema) -> DataFrame:
    """A table's state before a micro-batch; only the first one starts from nothing."""
    path = _version(root, table, batch_id - 1)
    if batch_id and not _exists(spark, path):
        raise FileNotFoundError(f"the state that micro-batch {batch_id} builds on is gone: {path}")
    return _read(spark, path, schema)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _all_batches(spark: SparkSession, root: str, table: str, schema, before: int | None = None) -> DataFrame:
    """Union of a table's batch folders (optionally only those before a batch id)."""
    base = os.path.join(root, table)
    if not _exists_dir(spark, base):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])).parquet(base)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.drop("batch")


def _exists_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def advance_intervals(prev: DataFrame, rows: DataFrame, n: int) -> DataFrame:
    """Apply rows (arrival order) to the bounded interval list; return the new list.

    A row whose interval is not listed adds it (with the row's arrival_seq);
    when the list then holds more than n intervals, the earliest added leaves.
    The list is a strictly sequential structure, so the update runs as one
    ordered task with the previous list (at most n entries) as its starting state.
    A row of the same interval as the row before it changes nothing; those are
    dropped first, in parallel, which leaves little more than one row per interval.
    """
    start = [(r["event_time_text"], r["added_seq"]) for r in prev.orderBy("added_seq").collect()]

    def run(batches):
        from collections import OrderedDict

        listed = OrderedDict(start)
        for pdf in batches:
            for text, seq in zip(pdf["event_time_text"], pdf["arrival_seq"]):
                if text not in listed:
                    listed[text] = int(seq)
                    while len(listed) > n:
                        listed.popitem(last=False)
        yield pd.DataFrame({"event_time_text": list(listed.keys()),
                            "added_seq": pd.Series(list(listed.values()), dtype="int64")})

    def turns(batches):
        last = None
        for pdf in batches:
            new = pdf["event_time_text"] != pdf["event_time_text"].shift(fill_value=last)
            last = pdf["event_time_text"].iloc[-1] if len(pdf) else last
            yield pdf[new]

    narrow = rows.select("arrival_seq", "event_time_text")
    ordered = narrow.repartitionByRange("arrival_seq").sortWithinPartitions("arrival_seq").mapInPandas(turns, narrow.schema)
    return ordered.repartition(1).sortWithinPartitions("arrival_seq").mapInPandas(run, INTERVALS)


def history_records(prev_records: DataFrame, rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Last record per (interval, facility) since each listed interval's latest addition."""
    cand = prev_records.unionByName(rows.select(*FD.DECODED_COLUMNS))
    kept = cand.join(F.broadcast(intervals), "event_time_text").where(F.col("arrival_seq") >= F.col("added_seq"))
    return FD.latest_state_by(kept, ["event_time_text", "facility_code"])


class ConsumerJob:
    """State of one consumer run: its output root and the facility lookup; without a base fact nothing is appended."""

    def __init__(self, spark: SparkSession, root: str, facilities: DataFrame | None = None, base_fact: DataFrame | None = None,
                 n: int = 288, cfg: GridConfig = DEFAULT):
        self.spark, self.root, self.n, self.cfg = spark, root, n, cfg
        self.base_fact = base_fact
        self.versions: list[int] = []  # written by this run, oldest first
        if base_fact is None:
            return
        ids_path = os.path.join(root, "facility_ids")
        # A restarted job keeps the lookup its earlier batches used.
        if not _exists(spark, ids_path):
            _write(facilities.select("facility_code", "facility_id"), ids_path)
        self.ids = spark.read.parquet(ids_path)
        stats = base_fact.agg(F.coalesce(F.max("obs_id"), F.lit(0)).alias("m")).first()
        self.base_max = int(stats["m"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, root = self.spark, self.root
        messages = batch.select("arrival_seq", "received_at", "value")
        decoded_path = _version(root, "decoded", batch_id)
        _write(FD.decode(messages), decoded_path)
        _write(FD.quarantine(messages), _version(root, "quarantine", batch_id))
        rows = spark.read.schema(DECODED).parquet(decoded_path)

        c = FD.counters(messages).select(
            "received", "decode_errors",
            F.lit(None).cast("long").alias("last_seq"), "last_event_time",
        )
        last = rows.agg(F.max("arrival_seq").alias("s")).first()["s"]
        _write(c.withColumn("last_seq", F.lit(last).cast("long")), _version(root, "counters", batch_id))

        prev_latest = _before(spark, root, "latest", batch_id, DECODED)
        latest = FD.latest_state(prev_latest.unionByName(rows))
        _write(latest, _version(root, "latest", batch_id))

        timed = rows.where(F.col("event_time_text").isNotNull())
        prev_list = _before(spark, root, "intervals", batch_id, INTERVALS)
        new_list_path = _version(root, "intervals", batch_id)
        _write(advance_intervals(prev_list, timed, self.n), new_list_path)
        new_list = spark.read.schema(INTERVALS).parquet(new_list_path)
        prev_hist = _before(spark, root, "history", batch_id, DECODED)
        _write(history_records(prev_hist, timed, new_list), _version(root, "history", batch_id))

        if self.base_fact is not None:
            self._append(rows, batch_id)
        self._drop_old(batch_id)

    def _drop_old(self, batch_id: int) -> None:
        """Remove state versions of this run that neither a reader nor a replay of this batch needs."""
        if batch_id not in self.versions:
            self.versions.append(batch_id)
        while self.versions[0] < batch_id - 1:
            old = self.versions.pop(0)
            for table in ("latest", "intervals", "history", "fact_end"):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(_version(self.root, table, old))
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def _append(self, rows: DataFrame, batch_id: int) -> None:
        """Insert-if-absent into the observation fact; the first write of a key wins."""
        spark, root = self.spark, self.root
        cand = rows.where(F.col("event_time").isNotNull()).join(bounded(self.ids, self.cfg), "facility_code")
        first = cand.groupBy("facility_id", F.col("event_time").alias("interval_ts")).agg(
            F.min_by(F.struct("arrival_seq", "power_mw", "emissions_tco2e"), "arrival_seq").alias("r"))
        earlier = _all_batches(spark, root, "appended", schemas.FACILITY_POWER_EMISSIONS, before=batch_id)
        span = first.agg(F.min("interval_ts").alias("lo"), F.max("interval_ts").alias("hi"))
        lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
        # Only existing keys inside the batch's time span can collide; the filter
        # reaches the fact's Parquet scan.
        existing = self.base_fact.select("facility_id", "interval_ts").unionByName(
            earlier.select("facility_id", "interval_ts")).where(F.col("interval_ts").between(lo, hi))
        new = first.join(existing, ["facility_id", "interval_ts"], "left_anti")
        end = _before(spark, root, "fact_end", batch_id, FACT_END).first()
        offset = end["obs_id"] if end else self.base_max
        numbered = warehouse.gapless_ids(
            new.select("facility_id", "interval_ts", F.col("r.arrival_seq").alias("arrival_seq"),
                       F.col("r.power_mw").alias("power_mw"), F.col("r.emissions_tco2e").alias("emissions_tco2e")),
            F.floor(F.col("arrival_seq") / F.lit(1 << 20)), ["arrival_seq"], "obs_id", offset, self.cfg)
        path = _version(root, "appended", batch_id)
        _write(numbered.select("obs_id", "facility_id", "interval_ts", "power_mw", "emissions_tco2e"), path)
        added = spark.read.schema(schemas.FACILITY_POWER_EMISSIONS).parquet(path).count()
        _write(spark.createDataFrame([(offset + added,)], FACT_END), _version(root, "fact_end", batch_id))

    # -- final views ---------------------------------------------------------------------
    def last_batch(self) -> int:
        base = os.path.join(self.root, "latest")
        if not _exists_dir(self.spark, base):
            return -1
        ids = self.spark.read.schema(T.StructType([T.StructField("batch", T.LongType())] + DECODED.fields)).parquet(
            base).select("batch").distinct().agg(F.max("batch")).first()[0]
        return -1 if ids is None else int(ids)

    def decoded(self) -> DataFrame:
        return _all_batches(self.spark, self.root, "decoded", DECODED)

    def quarantined(self) -> DataFrame:
        return _all_batches(self.spark, self.root, "quarantine", QUARANTINE)

    def counters(self) -> DataFrame:
        c = _all_batches(self.spark, self.root, "counters", COUNTERS)
        return c.agg(
            F.coalesce(F.sum("received"), F.lit(0)).cast("long").alias("received"),
            F.coalesce(F.sum("decode_errors"), F.lit(0)).cast("long").alias("decode_errors"),
            F.max_by("last_event_time", "last_seq").alias("last_event_time"),
        )

    def latest(self) -> DataFrame:
        return _read(self.spark, _version(self.root, "latest", self.last_batch()), DECODED)

    def history(self) -> DataFrame:
        return _read(self.spark, _version(self.root, "history", self.last_batch()), DECODED)

    def intervals(self) -> DataFrame:
        return _read(self.spark, _version(self.root, "intervals", self.last_batch()), INTERVALS)

    def appended(self) -> DataFrame:
        return _all_batches(self.spark, self.root, "appended", schemas.FACILITY_POWER_EMISSIONS)


def run_consumer(spark: SparkSession, stream: DataFrame, job: ConsumerJob, checkpoint: str,
                 available_now: bool = True):
    """Start the consumer stream over `stream` (arrival_seq, received_at, value)."""
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def consume_folder(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, n: int = 288,
                   max_files: int | None = None, root: str | None = None, append: bool = True) -> ConsumerJob:
    """Run the consumer over the feed table of `folder` to its end; return the job's state.

    Without `append` only the feed is read, and no observation is added to the fact.
    """
    g = Grid(spark, folder, cfg)
    root = root or session.run_folder(spark, "consumer")
    job = ConsumerJob(spark, root, n=n, cfg=cfg)
    if append:
        base = os.path.join(root, "base_fact")
        # The base fact is landed once per job; a restart continues from the same one.
        if not _exists(spark, base):
            g.staged()  # numbering reads the contract twice
            _write(warehouse.observation_table(g.contract, g.facilities, cfg=g.cfg, max_intervals=g.max_intervals), base)
        job = ConsumerJob(spark, root, g.facilities, spark.read.schema(schemas.FACILITY_POWER_EMISSIONS).parquet(base), n, g.cfg)
    stream = tables.stream_table(spark, folder, "feed_messages", schemas.FEED_MESSAGES, max_files)
    q = run_consumer(spark, stream, job, os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return job


# -- registered queries -----------------------------------------------------------------------

def decode_events(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return consume_folder(spark, folder, cfg, append=False).decoded()


def stream_counters(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return consume_folder(spark, folder, cfg, append=False).counters()


def latest_state(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return consume_folder(spark, folder, cfg, append=False).latest()


def rolling_history(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, n: int = 288) -> DataFrame:
    return consume_folder(spark, folder, cfg, n, append=False).history()


def append_observations(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return consume_folder(spark, folder, cfg).appended()


def live_mix_trend(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, regions=(), fuels=()) -> DataFrame:
    return L.live_mix_trend(consume_folder(spark, folder, cfg, append=False).history(), regions, fuels)


def live_intensity_trend(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, regions=(), fuels=()) -> DataFrame:
    return L.live_intensity_trend(consume_folder(spark, folder, cfg, append=False).history(), regions, fuels, cfg)


def live_consumer(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Final figures of a consumer run over the whole feed."""
    job = consume_folder(spark, folder, cfg)
    return figures(job)


def figures(job: ConsumerJob) -> DataFrame:
    c = job.counters()
    n_latest = job.latest().select(F.count(F.lit(1))).scalar()
    n_int = job.history().select(F.count_distinct("event_time_text")).scalar()
    n_app = job.appended().select(F.count(F.lit(1))).scalar()
    return c.select("received", "decode_errors", "last_event_time",
                    n_latest.alias("n_latest"), n_int.alias("n_history_intervals"), n_app.alias("n_appended"))
