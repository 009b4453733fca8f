"""The live hourly table, by a plain loop over the same records, however the feed arrives."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from compare import diff
from gridflux.operators import feed as FD
from gridflux.plans.build import Grid
from gridflux.sources import schemas, tables
from gridflux.streaming import hourly

START, END = (datetime(2026, 5, day, tzinfo=timezone.utc) for day in (12, 19))
HOUR = timedelta(hours=1)


def _by_loop(records, sites):
    """`records` are (arrival_seq, code, time, power, emissions), times in UTC without a zone."""
    sent = defaultdict(dict)
    for _, code, time, power, emissions in sorted(records, key=lambda r: r[0]):
        if code in sites and time and START <= time.replace(tzinfo=timezone.utc) < END:
            sent[code][time] = power or 0.0, emissions or 0.0
    end = max(t for times in sent.values() for t in times) + timedelta(minutes=5)
    cells = defaultdict(lambda: [set(), 0.0, 0.0])
    for code, times in sent.items():
        order = sorted(times)
        for time, after in zip(order, order[1:] + [end]):
            at = time
            while at < after:
                hour = at.replace(minute=0, second=0, microsecond=0)
                to = min(after, hour + HOUR)
                cell = cells[hour, *sites[code]]
                cell[0].add(code)
                cell[1] += times[time][0] * ((to - at) / HOUR)
                cell[2] += times[time][1] * ((to - at) / timedelta(minutes=5))
                at = to
    return sorted((*key, len(codes), mwh, t) for key, (codes, mwh, t) in cells.items())


def _rows(job):
    return sorted(tuple(r) for r in job.hourly().collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_hours_of_the_feed_are_those_of_a_plain_loop(spark, data_root, name):
    folder = os.path.join(data_root, name)
    records = FD.decode(tables.read_feed(spark, folder)).select("arrival_seq", "facility_code", "event_time", "power_mw", "emissions_tco2e")
    group = hourly.X.fuel_group("fueltech_id")
    sites = {r[0]: (r[1], r[2]) for r in Grid(spark, folder).dim.select("facility_code", "network_region", group).collect()}
    want = _by_loop([tuple(r) for r in records.collect()], sites)
    assert len(want) > 10 and diff(_rows(hourly.keep_hourly(spark, folder)), want, rel=1e-9) == []


def test_a_feed_in_pieces_and_a_restart_give_the_same_hours(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    whole = _rows(hourly.keep_hourly(spark, folder))
    os.symlink(tables.table_path(folder, "plant_catalogue"), tables.table_path(tmp_path, "plant_catalogue"))
    feed, root = tables.read_feed(spark, folder), str(tmp_path / "state")
    for turn in (2, 0, 1):  # out of order, so that most records come late; the job starts anew each time
        part = feed.where(F.pmod(F.xxhash64("arrival_seq"), F.lit(3)) == turn)
        part.coalesce(1).write.mode("append").parquet(tables.table_path(tmp_path, "feed_messages"))
        job = hourly.keep_hourly(spark, str(tmp_path), max_files=1, root=root)
    assert diff(_rows(job), whole, rel=1e-9) == []
    assert diff(_rows(hourly.keep_hourly(spark, str(tmp_path), root=root)), whole, rel=1e-9) == []  # nothing new


def _messages(spark, records):
    """Made-up messages of the feed."""
    text = lambda r: json.dumps({"facility_code": r[1], "event_time": f"{r[2].isoformat()}Z", "power_mw": r[3], "emissions_tco2e": r[4]})
    return spark.createDataFrame([(r[0], END, text(r)) for r in records], schemas.FEED_MESSAGES)


def test_late_corrected_and_repeated_batches_revise_the_hours(spark, tmp_path):
    at = lambda day, hour, minute=0: datetime(2026, 5, day, hour, minute)
    batches = [
        [(1, "A", at(13, 22, 50), 60.0, 1.0), (2, "B", at(13, 23), -12.0, None), (3, "?", at(13, 1), 9.0, 9.0)],
        [(4, "A", at(15, 0), 30.0, 2.0), (5, "B", at(15, 0, 5), 24.0, 0.0)],          # silence for a day, then midnight
        [(6, "A", at(18, 23, 55), 5.0, 1.0), (7, "A", at(19, 0), 5.0, 1.0)],           # the window ends at midnight
        [(8, "B", at(14, 12, 30), None, 3.0), (9, "A", at(15, 0), 90.0, None)],        # late, and a correction
        [(10, "?", at(14, 0), 1.0, 1.0)],                                              # nothing that counts
        [(11, "B", at(12, 5), 7.0, 1.0)],                                              # before everything else
        [(12, "B", at(18, 1), 1.0, 1.0)],
    ]
    sites = {"A": ("NSW1", "Coal"), "B": ("NSW1", "Coal")}
    job = hourly.HourlyJob(spark, str(tmp_path), spark.createDataFrame([(c, *s) for c, s in sites.items()], hourly.SITES), START, END)
    assert job.hourly().count() == 0
    for n, batch in enumerate(batches):
        job.process(_messages(spark, batch), n)
        if n == 3:  # once more, as after a failure before its commit, by a job that knows only the folder
            job = hourly.HourlyJob(spark, str(tmp_path), job.sites, START, END)
            job.process(_messages(spark, batch), n)
        assert diff(_rows(job), _by_loop(sum(batches[:n + 1], []), sites), rel=1e-9) == [], n
    days = job.spark.read.parquet(str(tmp_path / "hourly")).groupBy("day").agg(F.count_distinct("batch").alias("n"))
    assert days.agg(F.max("n")).first()[0] <= 4  # outdated versions go
