"""Live views on small tables with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from gridflux.operators import live

NOON = datetime(2026, 5, 14, 12)
STEP = timedelta(minutes=5)


@pytest.fixture(scope="module")
def snapshot(spark):
    """Made-up latest records: one placed by the catalogue, one that nothing places."""
    latest = spark.createDataFrame([
        ("WF", "Wind", "SA1", "wind", -34.0, 138.0, 30.0, None, NOON), ("CP", "Coal", "NSW1", "coal_black", None, 151.0, 70.0, 5.5, NOON),
        ("BT", "Battery", "SA1", "battery_charging", -34.0, 138.5, -20.0, None, NOON), ("XX", "Lost", "QLD1", "wind", None, None, 500.0, None, NOON),
    ], "facility_code string, facility_name string, network_region string, fueltech_id string, lat double, lon double, power_mw double, "
       "emissions_tco2e double, event_time timestamp")
    facilities = spark.createDataFrame([("CP", -33.0, 150.0), ("WF", 0.0, 0.0), ("XX", None, 1.0)], "facility_code string, lat double, lon double")
    return live.live_snapshot(latest, facilities)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_snapshot_places_facilities(snapshot):
    assert {r.facility_code: (r.lat, r.lon) for r in snapshot.collect()} == {"WF": (-34.0, 138.0), "CP": (-33.0, 150.0), "BT": (-34.0, 138.5)}


def test_kpis(spark, snapshot):
    market = spark.createDataFrame([(88.0, 7000.0)], "price double, demand double")
    assert _rows(live.live_kpis(snapshot, market)) == [(100.0, 5.5, 3, 30.0, 88.0, 7000.0)]
    assert _rows(live.live_kpis(snapshot.limit(0), market.limit(0))) == [(0.0, 0.0, 0, 0.0, None, None)]


def test_groups_and_ranks(snapshot):
    assert _rows(live.live_by_fuel(snapshot)) == [("coal_black", 70.0), ("wind", 30.0)]
    assert _rows(live.live_by_region(snapshot)) == [("SA1", 30.0), ("NSW1", 70.0)]
    assert _rows(live.live_by_region(snapshot, "emissions_tco2e")) == [("SA1", 0.0), ("NSW1", 5.5)]
    ranks = lambda **how: [(r["rank"], r.facility_code, r.value) for r in live.live_top(snapshot, **how).collect()]
    assert ranks() == [(1, "CP", 70.0), (2, "WF", 30.0), (3, "BT", -20.0)]
    assert ranks(metric="emissions_tco2e", k=2) == [(1, "CP", 5.5), (2, "BT", None)]


def test_trends(spark):
    history = spark.createDataFrame([
        (NOON, "SA1", "wind", 24.0, None), (NOON, "NSW1", "coal_black", -5.0, None), (NOON + STEP, "NSW1", "coal_black", 12.0, 6.0),
        (NOON + 2 * STEP, "SA1", "wind", None, 3.0), (None, "SA1", "wind", 99.0, 9.0),
    ], "event_time timestamp, network_region string, fueltech_id string, power_mw double, emissions_tco2e double")
    mix = {(r.interval_ts, r.fuel_group): r.mw for r in live.live_mix_trend(history).collect()}
    assert mix == {(NOON, "Wind"): 24.0, (NOON, "Coal"): 0.0, (NOON + STEP, "Wind"): 0.0, (NOON + STEP, "Coal"): 12.0,
                   (NOON + 2 * STEP, "Wind"): 0.0, (NOON + 2 * STEP, "Coal"): 0.0}
    assert sorted(_rows(live.live_intensity_trend(history))) == [(NOON, 24.0, 0.0, 2.0, 0.0), (NOON + STEP, 12.0, 6.0, 1.0, 6.0)]
    assert _rows(live.live_intensity_trend(history, regions=["SA1"])) == [(NOON, 24.0, 0.0, 2.0, 0.0)]
