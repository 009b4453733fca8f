"""Operator cases on small hand-built inputs, including odd rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridflux.functions import expressions as X
from gridflux.operators import changes, feed, ingest
from gridflux.plans import jobs
from gridflux.sources import schemas, tables

UTC = timezone.utc


def _listed(spark):
    """A made-up pumped-hydro site of three turbines and a gas peaker."""
    sites = [("HILLTOP", "Hilltop\nPumped Hydro", "TAS1", -42.2, 146.4, [("HT1", "hydro", 40.0), ("HT2", "hydro", 42.5), ("HTP", "pumps", 30.0)]),
             ("QUARRY", "Quarry Peaker", "QLD1", -26.9, 151.2, [("QP", "gas_ocgt", 75.0)])]
    rows = [(k, n, site, name, "NEM", region, lat, lon, unit, fuel, "operating", capacity, "GENERATOR")
            for k, (site, name, region, lat, lon, units) in enumerate(sites) for n, (unit, fuel, capacity) in enumerate(units)]
    return spark.createDataFrame(rows, "record_pos long, unit_pos int, facility_code string, facility_name string, network_id string, "
                                       "network_region string, lat double, lon double, unit_code string, fueltech_id string, "
                                       "status_id string, capacity_registered_mw double, dispatch_type string")


def _totals(spark, *points):
    """{(interval, site): (power, emissions)} of points (time, site, metric, text)."""
    sent = spark.createDataFrame([(t, site, "any", metric, text) for t, site, metric, text in points],
                                 "interval_text string, facility_code string, unit_code string, metric string, value_text string")
    df = ingest.consolidate(sent, _listed(spark))
    assert tuple(df.columns) == schemas.CONTRACT_COLUMNS
    return {(r.interval_ts, r.facility_code): (r.power_mw, r.emissions_tco2e) for r in df.collect()}


NOON = "2026-05-14T12:00:00Z"


def test_sums_lose_no_digits(spark):
    at = lambda site: (datetime(2026, 5, 14, 12), site)
    got = _totals(spark, (NOON, "HILLTOP", "power", "0.1"), (NOON, "HILLTOP", "power_mw", "0.2"), (NOON, "HILLTOP", "POWER", "-0.000000000000125"),
                  (NOON, "QUARRY", "power", "1e25"), (NOON, "QUARRY", "co2_emissions", "0.00000000012"))
    assert got == {at("HILLTOP"): (0.299999999999875, None), at("QUARRY"): (1e25, 1.2e-10)}
    assert _totals(spark) == {}


def test_text_that_is_no_number(spark):
    texts = ["12d", "0x1p3", "Infinity", "-inf", "NaN", "", " ", "1,5", "1e999", None]
    assert _totals(spark, *[(NOON, "QUARRY", "power", t) for t in texts]) == {}
    df = spark.createDataFrame([(t,) for t in ("7", "+.5", "3.", "-2E-1", " 4 ")], "t string")
    assert [r.v for r in df.select(X.parse_number("t").alias("v")).collect()] == [7.0, 0.5, 3.0, -0.2, 4.0]


def test_only_the_half_open_window_counts(spark):
    times = {"2026-05-11T23:59:59Z": 0, "2026-05-12T10:00:00+10:00": 1, "2026-05-18T23:55:00Z": 1, "2026-05-19T10:00:00+10:00": 0, "2026-05-14": 0}
    assert len(_totals(spark, *[(t, "QUARRY", "power", "1") for t in times])) == sum(times.values())


GOOD = {"interval_ts": datetime(2026, 5, 14, 12), "facility_code": "HILLTOP", "facility_name": "Hilltop", "network_region": "TAS1", "fueltech_id": "hydro",
        "capacity_registered_mw": 82.5, "lat": -42.2, "lon": 146.4, "power_mw": -3.0, "emissions_tco2e": None}


def test_csv_keeps_every_value(spark, tmp_path):
    rows = [(datetime(2026, 5, 14, 12, 0, 0, 123456), name, None, "", 'a "b", c\\', 1.5, None, 0.1, 1e25, 1e-12) for name in (" two\nlines ", "é", "\\")]
    df = spark.createDataFrame(rows, schemas.CONTRACT)
    jobs.write_csv(df, str(tmp_path / "out"))
    assert sorted(jobs.read_csv(spark, str(tmp_path / "out"), schemas.CONTRACT).collect()) == sorted(df.collect())


def test_file_names_past_a_thousand_batches(spark):
    units = spark.createDataFrame([(f"F{k:05}", "operating", "NEM") for k in range(1002)], "facility_code string, status_id string, network_id string")
    landed = spark.createDataFrame([("batch_1000__20260512_20260519.json",)], "batch_file string")
    names = {r.file_name for r in jobs.fetch_plan(units, landed, tables.window_bounds(date(2026, 5, 12), date(2026, 5, 19), 7), 1).collect()}
    assert len(names) == 1001 and {"batch_000__20260512_20260519.json", "batch_1001__20260512_20260519.json"} <= names


def test_only_one_json_object_is_a_message(spark):
    """Message texts are made up, most of them broken on purpose."""
    good = '{"facility_code":"A","power_mw":1.5}'
    texts = [good, f" \t\r\n{good}\n", good + " trailing", good + good, f"{good},{good}", "{'facility_code':'A'}", good[:-3], "[1]", "7", "null", ""]
    df = spark.createDataFrame([(k, datetime(2026, 5, 14), t) for k, t in enumerate(texts)], schemas.FEED_MESSAGES)
    assert sorted(r.arrival_seq for r in feed.quarantine(df).collect()) == list(range(2, len(texts)))
    assert [(r.facility_code, r.power_mw) for r in feed.decode(df).collect()] == [("A", 1.5)] * 2


def test_gaps_and_traffic(spark):
    start, five = datetime(2026, 5, 14), timedelta(minutes=5)
    rows = [GOOD | {"interval_ts": start + k * five, "facility_code": f, "power_mw": p} for f, k, p in
            (("A", 0, 1.0), ("A", 1, 1.0), ("A", 4, None), ("B", 0, 2.0), ("Z", 2, 1.0))]
    df = spark.createDataFrame([tuple(r[n] for n in schemas.CONTRACT_COLUMNS) for r in rows], schemas.CONTRACT)
    sites = spark.createDataFrame([("A",), ("B",), ("C",)], "facility_code string")
    utc = lambda t: t.replace(tzinfo=UTC)
    gaps = changes.facility_gaps(df, sites, utc(start), utc(start + 6 * five)).collect()
    assert sorted((r.facility_code, (r.gap_start - start) // five, (r.gap_end - start) // five, r.n_intervals) for r in gaps) == [
        ("A", 2, 4, 2), ("A", 5, 6, 1), ("B", 1, 6, 5), ("C", 0, 6, 6)]
    traffic = {(r.interval_ts - start) // five: (r.emitted, r.skipped) for r in changes.change_summary_by_region(df).collect()}
    assert traffic == {0: (2, 0), 1: (0, 1), 2: (1, 0), 4: (1, 0)}


def test_missing_coordinates_take_region_centroid(spark):
    attrs = spark.createDataFrame([("AAA", "NSW1", None, None), ("BBB", "SA1", -34.9, 138.6), ("CCC", "WEM", 0.0, 1.0)],
                                  "facility_code string, network_region string, lat double, lon double")
    out = {r.facility_code: r for r in ingest.geocoded_facilities(attrs).collect()}
    assert (out["AAA"].lat, out["AAA"].lon, out["AAA"].state, out["AAA"].geocode_source) == (
        -32.16, 147.02, "NSW", "region_centroid")
    assert out["BBB"].geocode_source == "api"
    assert (out["CCC"].lat, out["CCC"].lon, out["CCC"].state) == (None, None, None)


def test_catalogue_fallbacks(spark):
    # Made-up catalogue records exercising every alternative key.
    raw = spark.createDataFrame([
        (0, "", "FC0", "Zero", None, "NSW1", None, {"lat": 0.0, "latitude": -30.0, "lng": None, "longitude": 0.0, "lon": 150.0}, []),
        (1, None, None, "Nobody", "NEM", "SA1", None, None, None),
        (2, "C2", None, "Two", "WEM", "WEM", None, None,
         [{"code": "U1", "fueltech_id": "gas_ocgt", "status_id": " operating", "capacity_registered": None,
           "dispatch_type": None, "emissions_factor_co2": None}]),
    ], schemas.PLANT_CATALOGUE)
    rows = {r.facility_code: r for r in ingest.catalogue_units(raw).collect()}
    assert set(rows) == {"FC0", "C2"}
    z = rows["FC0"]
    assert (z.network_id, z.lat, z.lon, z.unit_pos, z.unit_code) == ("NEM", -30.0, 150.0, None, None)
    assert rows["C2"].unit_pos == 0 and rows["C2"].network_id == "WEM"
    ops = {r.facility_code for r in ingest.operating_facilities(ingest.catalogue_units(raw)).collect()}
    assert ops == {"FC0"}


def test_unit_code_from_series_name(spark):
    readings = spark.createDataFrame([
        ("f", "power", "MW", "power_BW_01", {"unit_code": "", "unit": None, "network_region": None, "region": None},
         ["2026-05-12T00:00:00Z", "1"]),
        ("f", "power", "MW", "nounderscore", None, ["2026-05-12T00:00:00Z", "1"]),
        ("f", "power", "MW", "power_X", None, ["2026-05-12T00:00:00Z"]),
        ("f", "power", "MW", "power_Y", None, None),
        ("f", "power", "MW", "power_Z", None, ["2026-05-12T00:00:00Z", None]),
    ], schemas.UNIT_READINGS)
    assert [r.unit_code for r in ingest.series_points(readings).collect()] == ["BW_01"]


def test_fuel_rules(spark):
    df = spark.createDataFrame([(f,) for f in ("coal_black", "Gas_ccgt", "pumps", "battery_charging", "solar",
                                               "distillate", "nuclear", None)], "f string")
    got = {r.f: (r.c, r.g, r.live) for r in df.select(
        "f", X.fuel_category("f").alias("c"), X.fuel_group("f").alias("g"), X.live_clean("f").alias("live")).collect()}
    assert got["coal_black"] == ("Fossil", "Coal", False)
    assert got["Gas_ccgt"][:2] == ("Fossil", "Other")
    assert got["pumps"] == ("Renewable", "Storage", True)
    assert got["battery_charging"][:2] == ("Storage", "Storage")
    assert got["solar"] == ("Other", "Solar", True)
    assert got["distillate"][:2] == ("Fossil", "Distillate")
    assert got["nuclear"][:2] == ("Other", "Other")
    assert got[None][1] == "Other"


def test_iso_instants(spark):
    df = spark.createDataFrame([(t,) for t in ("2026-05-16T00:15:00+10:00", "2026-05-12T00:00:00Z", "2026", "now",
                                               "", "2026-05-12T00:00:00", "2026-13-01T00:00:00Z")], "t string")
    got = [r.v for r in df.select(X.parse_instant("t").alias("v")).collect()]
    assert got == [datetime(2026, 5, 15, 14, 15), datetime(2026, 5, 12), None, None, None, None, None]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-1.0,), (None,), (2.0,)], "v double")
    assert [r.c for r in df.select(X.clip0("v").alias("c")).collect()] == [0.0, None, 2.0]
