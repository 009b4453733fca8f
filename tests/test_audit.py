"""The feed held against the batch contract, by a plain loop over the same records."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from compare import diff
from gridflux.operators import audit
from gridflux.operators import feed as FD
from gridflux.plans.audit import feed_reconciliation, reading_ledger
from gridflux.plans.build import Grid
from gridflux.sources import tables


def _by_loop(messages, batch):
    sent, counts, compared = defaultdict(dict), defaultdict(int), defaultdict(list)
    for _, code, time, power in sorted(messages, key=lambda m: m[0]):
        counts[code] += 1
        if time:
            sent[code][time] = power  # the last to arrive stays
    for code, time, power in batch:
        compared[code] += []
        held = [sent[code][t] for t in sorted(sent[code]) if t <= time][-1:]
        if held and held[0] is not None and power is not None:
            compared[code].append((held[0], power))
    rows = []
    for code in {*counts, *compared}:
        pairs = compared[code]
        gaps = [abs(a - b) if abs(a - b) >= 1e-6 else 0.0 for a, b in pairs]
        sums = [sum(a for a, _ in pairs) / 12, sum(b for _, b in pairs) / 12, sum(gaps) / len(pairs)] if pairs else [None] * 3
        rows.append((code, counts[code], len(pairs), *sums))
    return sorted(rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_reconciliation_is_that_of_a_plain_loop(spark, data_root, name):
    folder = os.path.join(data_root, name)
    messages = FD.decode(tables.read_feed(spark, folder)).select("arrival_seq", "facility_code", "event_time", "power_mw").collect()
    batch = Grid(spark, folder).contract.where("interval_ts >= '2026-05-17 12:00:00'").select("facility_code", "interval_ts", "power_mw")
    decoded = spark.createDataFrame(messages, "arrival_seq long, facility_code string, event_time timestamp, power_mw double")
    got = sorted(tuple(r) for r in audit.feed_reconciliation(decoded.repartition(7), batch).collect())
    assert len(got) > 5 and diff(got, _by_loop(messages, batch.collect()), rel=1e-9) == []


def test_a_record_holds_over_days_and_nulls_hold_too(spark):
    """A made-up feed of one site: silence for two days, a correction, then a null."""
    at = lambda day, hour: datetime(2026, 5, day, hour)
    decoded = spark.createDataFrame([
        (3, "S", at(12, 1), 5.0), (1, "S", at(12, 1), 4.0), (2, "S", at(15, 6), None), (4, "S", None, 9.0), (5, "T", at(12, 0), 1.0)],
        "arrival_seq long, facility_code string, event_time timestamp, power_mw double")
    contract = spark.createDataFrame([
        ("S", at(12, 0), 5.0), ("S", at(12, 1), 5.0), ("S", at(14, 23), 8.0), ("S", at(15, 6), 3.0), ("U", at(12, 0), 2.0)],
        "facility_code string, interval_ts timestamp, power_mw double")
    got = sorted(tuple(r) for r in audit.feed_reconciliation(decoded, contract).collect())
    assert diff(got, [("S", 4, 2, 10 / 12, 13 / 12, 1.5), ("T", 1, 0, None, None, None), ("U", 0, 0, None, None, None)]) == []


def test_every_facility_and_every_point_is_accounted_for(spark, sf001):
    known = {r[0] for r in Grid(spark, sf001).contract.select("facility_code").distinct().collect()}
    assert known <= {r.facility_code for r in feed_reconciliation(spark, sf001).collect()}
    assert sum(r.n_points for r in reading_ledger(spark, sf001).collect()) == spark.read.parquet(f"{sf001}/unit_readings.parquet").count()


def test_different_instants_of_a_series_are_counted_by_block(spark):
    """Made-up points: eight hours of one series, two of them sent again, and two instants between intervals, one sent twice."""
    start = datetime(2026, 5, 12)
    minutes = [5 * k for k in range(96)] + [0, 475] + [7, 8, 8]
    judged = spark.createDataFrame([("f", None, "u", "power_mw", start + timedelta(minutes=m)) for m in minutes] + [("f", "bad_time", "u", "power_mw", None)] * 3,
                                   "batch_file string, outcome string, unit_code string, metric string, ts timestamp")
    blocks = audit.points_by_block(judged).collect()
    accepted = [r for r in blocks if r.outcome is None]
    assert (sum(r.n for r in accepted), sum(r.used for r in accepted)) == (101, 98)
    assert len(accepted) <= 3 + 2 and [r.n for r in blocks if r.outcome] == [3]
