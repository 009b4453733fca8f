"""Streams against their batch twins and brute-force restatements.

The feed is re-landed as several files so the consumer sees several
micro-batches; results must not depend on the split, on a restart, or on a
replayed batch.
"""

from __future__ import annotations

import os
import tempfile
from collections import OrderedDict
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridflux.operators import changes
from gridflux.operators import feed as FD
from gridflux.operators import timejoin as TJ
from gridflux.plans import build, feed
from gridflux.sources import schemas, tables
from gridflux.streaming import consumer, producer

OTHER_TABLES = ("plant_catalogue", "unit_readings", "market_series", "station_census", "publish_marks")


def _split_feed(spark, src: str, parts: int) -> str:
    """A fresh folder whose feed is `parts` files in arrival order; other tables linked."""
    out = tempfile.mkdtemp(prefix="gridflux-feed-")
    for t in OTHER_TABLES:
        os.symlink(tables.table_path(src, t), tables.table_path(out, t))
    msgs = tables.read_feed(spark, src)
    cuts = msgs.approxQuantile("arrival_seq", [i / parts for i in range(1, parts)], 0.0)
    bounds = [float("-inf")] + cuts + [float("inf")]
    # Files land one after another, as a live feed's would; the file source
    # takes them in landing order.
    for lo, hi in zip(bounds, bounds[1:]):
        part = msgs.where((F.col("arrival_seq") > lo) & (F.col("arrival_seq") <= hi))
        part.coalesce(1).sortWithinPartitions("arrival_seq").write.mode("append").parquet(
            tables.table_path(out, "feed_messages"))
    return out


def _figures(job):
    return consumer.figures(job).collect()[0].asDict()


def _rows(df, key):
    return sorted(map(tuple, df.orderBy(*key).collect()))


@pytest.fixture(scope="module")
def one_batch(spark, sf001):
    return consumer.consume_folder(spark, sf001)


def test_split_feed_gives_same_state(spark, sf001, one_batch):
    split = _split_feed(spark, sf001, 4)
    job = consumer.consume_folder(spark, split, max_files=1)
    assert _figures(job) == _figures(one_batch)
    assert _rows(job.latest(), ["facility_code"]) == _rows(one_batch.latest(), ["facility_code"])
    key = ["event_time_text", "facility_code"]
    assert _rows(job.history(), key) == _rows(one_batch.history(), key)
    assert _rows(job.appended(), ["obs_id"]) == _rows(one_batch.appended(), ["obs_id"])


def test_restart_and_replay(spark, sf001, one_batch):
    split = _split_feed(spark, sf001, 4)
    root = tempfile.mkdtemp(prefix="gridflux-consumer-")
    job = consumer.consume_folder(spark, split, max_files=1, root=root)
    first = _figures(job)
    # A second run on the same checkpoint finds nothing new and changes nothing.
    again = consumer.consume_folder(spark, split, max_files=1, root=root)
    assert _figures(again) == first == _figures(one_batch)
    # The last micro-batch once more, under its own id, as after a failure before its commit.
    last = job.last_batch()
    seqs = [r.arrival_seq for t in ("decoded", "quarantine") for r in spark.read.parquet(os.path.join(root, t, f"batch={last}")).collect()]
    before = _rows(job.appended(), ["obs_id"]), _rows(job.history(), ["event_time_text", "facility_code"])
    job.process(tables.read_feed(spark, split).where(F.col("arrival_seq") >= min(seqs)), last)
    assert _figures(job) == first
    assert (_rows(job.appended(), ["obs_id"]), _rows(job.history(), ["event_time_text", "facility_code"])) == before


def test_rolling_history_matches_simulation(spark, sf001, one_batch):
    rows = FD.decode(tables.read_feed(spark, sf001)).where(F.col("event_time_text").isNotNull()).toPandas()
    rows = rows.sort_values("arrival_seq")
    n = 288
    listed: OrderedDict = OrderedDict()
    records: dict = {}
    for r in rows.itertuples(index=False):
        if r.event_time_text not in listed:
            listed[r.event_time_text] = True
            records[r.event_time_text] = {}
            while len(listed) > n:
                gone, _ = listed.popitem(last=False)
                records.pop(gone)
        records[r.event_time_text][r.facility_code] = r.arrival_seq
    want = sorted((t, f, s) for t, fs in records.items() for f, s in fs.items())
    got = sorted((r.event_time_text, r.facility_code, r.arrival_seq) for r in one_batch.history().collect())
    assert got == want


def test_appends_match_brute_force(spark, sf001, one_batch):
    g = build.Grid(spark, sf001)
    ids = {r.facility_code: r.facility_id for r in g.facilities.select("facility_code", "facility_id").collect()}
    base = g.observation_table.toPandas()
    seen = set(zip(base.facility_id, base.interval_ts))
    nxt = int(base.obs_id.max())
    rows = FD.decode(tables.read_feed(spark, sf001)).toPandas().sort_values("arrival_seq")
    want = []
    for r in rows.itertuples(index=False):
        if r.facility_code not in ids or pd.isna(r.event_time):
            continue
        k = (ids[r.facility_code], r.event_time)
        if k in seen:
            continue
        seen.add(k)
        nxt += 1
        want.append((nxt, k[0], k[1]))
    got = [(r.obs_id, r.facility_id, pd.Timestamp(r.interval_ts)) for r in one_batch.appended().orderBy("obs_id").collect()]
    assert got == [(a, b, pd.Timestamp(c)) for a, b, c in want]


def test_stream_changes_equal_batch(spark, sf001):
    streamed = producer.stream_changes(spark, sf001)
    batch = feed.changed_rows(spark, sf001)
    key = ["interval_ts", "facility_code"]
    assert _rows(streamed, key) == _rows(batch, key)


def test_producer_publishes_changes_after_mark(spark, sf001):
    msgs = producer.change_feed_producer(spark, sf001)
    new = feed.new_since_mark(spark, sf001)
    n_new_changes = feed.C.changed_rows(new.drop("seq")).count()
    got = msgs.orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, len(got) + 1))
    assert len(got) == n_new_changes
    keys = [(r.interval_ts, r.facility_code) for r in got]
    assert keys == sorted(keys)


def test_market_asof_matches_merge_asof(spark, sf001):
    g = build.Grid(spark, sf001)
    probes = FD.event_probes(FD.decode(tables.read_feed(spark, sf001)))
    got = TJ.market_asof(probes, g.market).toPandas().sort_values("probe_ts").reset_index(drop=True)
    m = g.market.toPandas().sort_values(["interval_ts", "network_region"])
    m = m.groupby("interval_ts").tail(1).rename(columns={"interval_ts": "market_ts"})
    p = probes.toPandas().sort_values("probe_ts")
    want = pd.merge_asof(p, m, left_on="probe_ts", right_on="market_ts", direction="backward").reset_index(drop=True)
    assert list(got.probe_ts) == list(want.probe_ts)
    assert list(got.market_ts.fillna(pd.Timestamp(0))) == list(want.market_ts.fillna(pd.Timestamp(0)))
    assert list(got.network_region.fillna("-")) == list(want.network_region.fillna("-"))


def test_market_trailing_matches_brute_force(spark, sf001):
    g = build.Grid(spark, sf001)
    probes = FD.event_probes(FD.decode(tables.read_feed(spark, sf001))).toPandas()
    m = g.market.toPandas()
    got = TJ.market_trailing(spark.createDataFrame(probes), g.market).count()
    six = pd.Timedelta(hours=6)
    want = sum(int(((m.interval_ts >= p - six) & (m.interval_ts <= p)).sum()) for p in probes.probe_ts)
    assert got == want


def test_changes_streamed_over_days_and_a_restart(spark, tmp_path):
    """A site's rows over seven days, the last three only landing after a restart."""
    start = datetime(2026, 5, 12)
    rows = [(start + timedelta(hours=3 * k), f"F{f}", None, "NSW1", "wind", 1.0, None, None, float(k * (f + 1) // 3), None if k % 5 else 1.0)
            for k in range(56) for f in range(6)]
    df = spark.createDataFrame(rows, schemas.CONTRACT)
    want = _rows(changes.changed_rows(df), ["interval_ts", "facility_code"])
    whole, halted = str(tmp_path / "whole"), str(tmp_path / "halted")
    producer.publish_in_order(spark, df, whole, "now")
    producer.publish_in_order(spark, df.where(F.col("interval_ts") < F.lit(start + timedelta(days=4, hours=7))), halted, "now", max_files=1)
    producer.publish_in_order(spark, df, halted, "now")
    sent = [_rows(spark.read.parquet(f"{root}/messages").drop("batch"), ["interval_ts", "facility_code"]) for root in (whole, halted)]
    assert sent[0] == sent[1] and len(sent[0]) == len(want)
    assert _rows(spark.read.parquet(f"{halted}/changes").select(*schemas.CONTRACT_COLUMNS), ["interval_ts", "facility_code"]) == want


def test_a_day_that_landed_in_part_is_sent_whole(spark, tmp_path):
    """A made-up run is lost while it lands its second day: some facilities' files are there, and no marker of success."""
    start = datetime(2026, 5, 12)
    rows = [(start + timedelta(hours=6 * k), f"F{f}", None, "NSW1", "wind", 1.0, None, None, float(k), None) for k in range(8) for f in range(8)]
    df = spark.createDataFrame(rows, schemas.CONTRACT)
    root = str(tmp_path / "lost")
    producer.publish_in_order(spark, df.where("interval_ts < '2026-05-13'"), root, "now")
    part = f"{root}/source/2026-05-13-lost"
    df.where("interval_ts >= '2026-05-13' and facility_code < 'F3'").write.parquet(part)
    os.remove(f"{part}/_SUCCESS")
    producer.publish_in_order(spark, df, root, "now")
    sent = _rows(spark.read.parquet(f"{root}/messages").select("interval_ts", "facility_code"), ["interval_ts", "facility_code"])
    assert sent == _rows(df.select("interval_ts", "facility_code"), ["interval_ts", "facility_code"])
    marks = spark.read.parquet(f"{root}/marks").orderBy("batch", "last_event_ts").collect()
    assert marks[-1].messages_published_total == len(sent) == 64


def test_only_two_versions_of_the_state_stay(spark, sf001):
    job = consumer.consume_folder(spark, _split_feed(spark, sf001, 4), max_files=1, append=False)
    assert sorted(f for f in os.listdir(f"{job.root}/latest") if f.startswith("batch")) == ["batch=2", "batch=3"]
    assert not os.path.exists(f"{job.root}/appended")
