"""The producer job: stream contract rows, keep only changes, publish them as messages.

Change detection is stateful per facility (`applyInPandasWithState`): the
state holds the facility's last interval and its (power, emissions), so a
restart continues from the checkpointed state instead of re-sending every
facility. Rows of a facility no newer than its state are not emitted and are
counted. The sink (`foreachBatch`) writes the batch's messages and one resume
mark per interval under the batch id, which makes a replayed batch harmless.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridflux import session
from gridflux.config import DEFAULT, GridConfig
from gridflux.operators import changes as C
from gridflux.plans.build import Grid
from gridflux.sources import schemas, tables
from gridflux.streaming.consumer import _all_batches, _exists_dir, _write

CHANGE_OUT = T.StructType(schemas.CONTRACT.fields + [T.StructField("stale", T.BooleanType())])
CHANGE_STATE = T.StructType([
    T.StructField("last_ts", T.TimestampType()), T.StructField("power_mw", T.DoubleType()),
    T.StructField("emissions_tco2e", T.DoubleType()),
])
MESSAGES = T.StructType([
    T.StructField("interval_ts", T.TimestampType()), T.StructField("facility_code", T.StringType()),
    T.StructField("value", T.StringType()),
])
MARKS = T.StructType([
    T.StructField("last_event_ts", T.StringType()), T.StructField("messages_published_total", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def _same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact equality where NaN (a NULL reading) equals NaN."""
    return (a == b) | (np.isnan(a) & np.isnan(b))


def _detect(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit a facility's changed rows; mark rows no newer than the state as stale."""
    pdf = pd.concat(list(pdfs), ignore_index=True)
    if not pdf["interval_ts"].is_monotonic_increasing:
        pdf = pdf.sort_values("interval_ts", kind="stable")
    if state.exists:
        last_ts, p0, e0 = state.get
        p0 = np.nan if p0 is None else p0
        e0 = np.nan if e0 is None else e0
    else:
        last_ts, p0, e0 = None, None, None
    ts = pdf["interval_ts"].to_numpy()
    stale = np.zeros(len(pdf), dtype=bool)
    if last_ts is not None:
        stale = ts <= np.datetime64(last_ts)
    stale[1:] |= ts[1:] == ts[:-1]
    sent = stale.copy()
    fresh = np.flatnonzero(~stale)
    p = pdf["power_mw"].to_numpy("float64")[fresh]
    e = pdf["emissions_tco2e"].to_numpy("float64")[fresh]
    if len(fresh):
        prev_p = np.concatenate([[np.nan if p0 is None else p0], p[:-1]])
        prev_e = np.concatenate([[np.nan if e0 is None else e0], e[:-1]])
        changed = ~(_same(p, prev_p) & _same(e, prev_e))
        if p0 is None:
            changed[0] = True
        state.update((pdf["interval_ts"].iloc[fresh[-1]].to_pydatetime(),
                      None if np.isnan(p[-1]) else float(p[-1]),
                      None if np.isnan(e[-1]) else float(e[-1])))
        sent[fresh[changed]] = True
    out = pdf[sent]
    out.insert(len(out.columns), "stale", stale[sent])
    yield out[[f.name for f in CHANGE_OUT.fields]]


def stream_change_rows(contract_stream: DataFrame) -> DataFrame:
    """Changed contract rows (stale=False) and rows no newer than the state (stale=True)."""
    return contract_stream.groupBy("facility_code").applyInPandasWithState(
        _detect, CHANGE_OUT, CHANGE_STATE, "append", GroupStateTimeout.NoTimeout)


def publish_in_order(spark: SparkSession, rows: DataFrame, root: str, published_at: str | None = None,
                     max_files: int | None = None, cfg: GridConfig = DEFAULT) -> None:
    """Land contract rows day by day and run change detection after each day.

    File sources order files by modification time, which says nothing about rows
    written in parallel, so a day lands only when the stream has taken the day
    before. Within a day each facility lies in one file. A `root` that an earlier
    run has used goes on from its state: what has landed is taken first, and only
    later intervals land. A day that a lost run had landed in part lands again
    whole; rows the stream has seen are no newer than its state and so not sent
    twice.
    """
    source = os.path.join(root, "source")
    whole = tables.finished_folders(spark, source)
    if _exists_dir(spark, source):
        run_changes(spark, source, root, published_at, max_files, cfg)
    if whole:
        landed = spark.read.schema(schemas.CONTRACT).parquet(*whole).agg(F.max("interval_ts")).first()[0]
        rows = rows.where(F.col("interval_ts") > F.lit(landed)) if landed else rows
    staged = session.run_folder(spark, "staged")
    rows.select(*schemas.CONTRACT_COLUMNS, F.to_date("interval_ts").alias("day")).write.partitionBy("day").parquet(staged)
    rows = spark.read.schema(T.StructType([*schemas.CONTRACT.fields, T.StructField("day", T.DateType())])).parquet(staged)
    for (day,) in rows.select("day").distinct().orderBy("day").collect():  # as many as the range has days
        rows.where(F.col("day") == F.lit(day)).drop("day").repartition("facility_code").write.parquet(
            os.path.join(source, f"{day}-{uuid.uuid4().hex[:8]}"))
        run_changes(spark, source, root, published_at, max_files, cfg)


def run_changes(spark: SparkSession, source: str, root: str, published_at: str | None = None,
                max_files: int | None = None, cfg: GridConfig = DEFAULT):
    """Stream the new contract files under `source` through change detection into `root`.

    With `published_at`, changed rows are also encoded as messages and a resume
    mark is saved per interval (running total of messages).
    """
    reader = spark.readStream.schema(schemas.CONTRACT).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    detected = stream_change_rows(reader.parquet(source))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # each use would run the change detection again
        try:
            publish(batch, batch_id)
        finally:
            batch.unpersist()

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.where(~F.col("stale")).select(*schemas.CONTRACT_COLUMNS)
        _write(changed, os.path.join(root, "changes", f"batch={batch_id}"))
        stale = batch.where("stale").agg(F.count(F.lit(1)).alias("stale_rows"))
        _write(stale, os.path.join(root, "stale", f"batch={batch_id}"))
        if published_at is None:
            return
        msgs = C.encode_events(spark.read.parquet(os.path.join(root, "changes", f"batch={batch_id}")),
                               published_at, cfg)
        _write(msgs.orderBy("interval_ts", "facility_code"), os.path.join(root, "messages", f"batch={batch_id}"))
        last = _all_batches(spark, root, "marks", MARKS, before=batch_id).agg(F.max("messages_published_total")).first()[0]
        per = spark.read.schema(MESSAGES).parquet(os.path.join(root, "messages", f"batch={batch_id}")).groupBy(
            "interval_ts").agg(F.count(F.lit(1)).alias("n"))
        # One row per interval of the batch.
        running = Window.orderBy("interval_ts").rowsBetween(Window.unboundedPreceding, 0)
        marks = per.select(
            F.date_format("interval_ts", "yyyy-MM-dd'T'HH:mm:ssxxx").alias("last_event_ts"),
            (F.lit(last or 0) + F.sum("n").over(running)).cast("long").alias("messages_published_total"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        _write(marks, os.path.join(root, "marks", f"batch={batch_id}"))

    q = (detected.writeStream.foreachBatch(sink).option("checkpointLocation", os.path.join(root, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def stream_changes(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, max_files: int | None = None,
                   root: str | None = None) -> DataFrame:
    """The contract streamed day by day through stateful change detection; the emitted rows.

    Give the `root` of an earlier run to go on from its state.
    """
    g = Grid(spark, folder, cfg)
    root = root or session.run_folder(spark, "changes")
    publish_in_order(spark, g.contract, root, None, max_files, g.cfg)
    return _all_batches(spark, root, "changes", schemas.CONTRACT)


def change_feed_producer(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT,
                         published_at: str = "2026-05-19T00:00:00+00:00", max_files: int | None = None,
                         root: str | None = None) -> DataFrame:
    """Publish the change-only messages of the rows after the resume mark; all of them in order.

    Give the `root` of an earlier run to go on after its last interval.
    """
    g = Grid(spark, folder, cfg)
    root = root or session.run_folder(spark, "producer")
    new = C.new_since_mark(g.contract, tables.read_marks(spark, folder), g.max_intervals, None, g.cfg)
    publish_in_order(spark, new, root, published_at, max_files, g.cfg)
    msgs = _all_batches(spark, root, "messages", MESSAGES)
    return C.number_in_order(msgs, "seq", g.max_intervals, g.cfg).select("seq", "interval_ts", "facility_code", "value")
