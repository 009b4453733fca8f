"""Facilities and census stations linked nearest first, by sorting all pairs."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest

from compare import diff
from gridflux.operators import analytics, census
from gridflux.plans.build import Grid
from gridflux.sources import schemas, tables

STATS = "facility_code string, fuel_group string, lat double, lon double, energy_mwh double"


def _by_sorting(stats, listed):
    inside = lambda r: r.lat is not None and r.lon is not None and -44 <= r.lat <= -9 and 112 <= r.lon <= 154.5
    last = lambda r: [(v is not None, v) for v in (r.reporting_year, r.production_mwh, r.primary_fuel, r.lat, r.lon)]
    stations = {}
    for r in listed:
        if r.grid == "NEM" and inside(r) and (r.station_name not in stations or last(r) > last(stations[r.station_name])):
            stations[r.station_name] = r
    names = {"diesel": "distillate", "battery": "storage"}
    point = lambda r: pd.DataFrame({"lat": [r.lat], "lon": [r.lon]})
    pairs = []
    for f in filter(inside, stats):
        for s in stations.values():
            fuel = s.primary_fuel and s.primary_fuel.strip(" ").lower()
            if names.get(fuel, fuel) == f.fuel_group.lower():
                pairs.append((float(census.distance_km(point(f), point(s))[0, 0]), f.facility_code, s.station_name, f, s))
    used, links = set(), []
    for km, code, name, f, s in sorted(pairs, key=lambda p: p[:3]):
        if ("site", code) not in used and ("station", name) not in used:
            used |= {("site", code), ("station", name)}
            links.append((code, name, km, s.reporting_year, s.production_mwh, f.energy_mwh))
    return sorted(links)


def _links(stats, listed):
    return sorted(tuple(r) for r in census.census_links(stats, listed).collect())


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_links_of_the_census_are_those_of_sorting_all_pairs(spark, data_root, name):
    folder = os.path.join(data_root, name)
    # Week's energy is left out here: it does not decide a link.
    none = spark.createDataFrame([], "facility_id int, interval_ts timestamp, power_mw double, energy_mwh double, emissions_tco2e double")
    stats, listed = analytics.facility_stats(Grid(spark, folder).dim, none), tables.read_census(spark, folder)
    got = _links(stats, listed)
    assert got and diff(got, _by_sorting(stats.collect(), listed.collect()), rel=1e-9) == []


def test_crowded_places_ties_and_several_blocks(spark, monkeypatch):
    """Made-up sites on a coarse grid, so that many distances are equal."""
    monkeypatch.setattr(census, "BLOCK", 7)
    draw = random.Random(5)
    place = lambda: (-30.0 - draw.randrange(4), 140.0 + draw.randrange(4))
    sites = [(f"F{i:02}", draw.choice(["Wind", "Distillate", "Storage"]), *place(), None) for i in range(60)]
    listed = [(f"S{i % 40:02}", "NSW", draw.choice([" wind", "DIESEL ", "Battery", None]), draw.choice(["NEM", "NEM", "WEM"]),
               draw.choice(["2023", "2024", None]), draw.choice([1.0, None]), 0.0, 0.0, *place()) for i in range(70)]
    sites += [("G1", "Wind", None, 140.0, 1.0), ("G2", "Wind", 52.0, 5.0, 1.0)]
    stats, table = spark.createDataFrame(sites, STATS), spark.createDataFrame(listed, schemas.STATION_CENSUS)
    got = _links(stats, table)
    assert len(got) > 15 and diff(got, _by_sorting(stats.collect(), table.collect())) == []
    rows = pd.DataFrame(sites, columns=["facility_code", "fuel", "lat", "lon", "week_mwh"])
    stations = pd.DataFrame(listed)[[0, 8, 9]].set_axis(["station_name", "lat", "lon"], axis=1).assign(reporting_year="", annual_mwh=0.0, fuel="")
    stations = stations.drop_duplicates("station_name")
    assert len(census._link(rows[:60], stations)) == len(stations)  # one side is used up, in blocks


def test_empty_sides_have_no_links(spark):
    assert _links(spark.createDataFrame([], STATS), spark.createDataFrame([], schemas.STATION_CENSUS)) == []


def test_a_degree_of_latitude_is_111_km():
    points = pd.DataFrame({"lat": [-33.0, -34.0], "lon": [151.0, 151.0]})
    assert census.distance_km(points, points)[0].tolist() == pytest.approx([0.0, 6371 * 3.141592653589793 / 180])
