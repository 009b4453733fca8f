"""Dashboard measures on small tables with results worked out by hand, and how often queries read the readings."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridflux.operators import analytics, profile
from gridflux.plans import dashboard
from gridflux.plans import profile as profiles
from gridflux.sources import schemas

START = datetime(2026, 5, 14)


@pytest.fixture(scope="module")
def activity(spark):
    """Made-up facilities: a wind farm, a coal plant, a battery that lost energy and an idle solar farm."""
    sites = spark.createDataFrame([
        (1, "WF", "Wind", "SA1", "SA", "wind", "Other", 10.0), (2, "CP", "Coal", "NSW1", "NSW", "coal_black", "Fossil", 100.0),
        (3, "BT", "Battery", "SA1", "SA", "battery_charging", "Storage", 0.0), (4, "SF", "Sun", "QLD1", "QLD", "solar_utility", "Other", 5.0),
    ], "facility_id int, facility_code string, facility_name string, network_region string, state string, fueltech_id string, "
       "fuel_category string, capacity_registered_mw double").selectExpr("*", "0D lat", "0D lon")
    hour = timedelta(hours=1)
    fact = spark.createDataFrame([
        (1, START, 12.0, 10.0, None), (1, START + hour, 12.0, 20.0, 0.0), (2, START + 2 * hour, 840.0, 70.0, 63.0), (3, START, -240.0, -20.0, None),
    ], "facility_id int, interval_ts timestamp, power_mw double, energy_mwh double, emissions_tco2e double")
    return analytics.facility_activity(sites, fact)


def test_grid_kpis(activity):
    row = analytics.grid_kpis(activity).first()
    assert tuple(row) == (80.0, 63.0, 63 / 80, 30 / 80, 70 / 80, 2, 4, 3, 1)
    assert tuple(analytics.grid_kpis(activity.limit(0)).first())[5:] == (0, 0, 0, 0)


def test_mix_summary(activity):
    got = {r.label: tuple(r)[1:] for r in analytics.mix_summary(activity).collect()}
    assert got == {
        "Wind": ("group", 0.03, 37.5, 0.0, 0.0), "Coal": ("group", 0.07, 87.5, 0.063, 100.0), "Storage": ("group", -0.02, -25.0, None, None),
        "Renewables": ("subtotal", 0.03, 37.5, 0.0, 0.0), "Fossils": ("subtotal", 0.07, 87.5, 0.063, 100.0)}


def test_capacity_factor(activity):
    got = {r.facility_code: r.capacity_factor for r in analytics.capacity_factor(activity).collect()}
    assert got == {"WF": 30 / (10 * 2), "CP": 70 / (100 * 2), "BT": None, "SF": None}


def test_top_share(activity):
    share = lambda **how: analytics.top_share(activity, **how).first().share_pct
    assert (share(k=1), share(k=2), share(k=9), share(metric="emissions_tco2e", k=1)) == (87.5, 125.0, 100.0, 100.0)


def test_groups_that_never_occur_get_no_zeros(spark):
    rows = [(START, "wind", 2000.0), (START + timedelta(hours=1), "coal_black", None), (START + timedelta(hours=1), "wind", -500.0)]
    fact = spark.createDataFrame(rows, "interval_local timestamp, fueltech_id string, energy_mwh double")
    got = {(r.hour_local.hour, r.fuel_group): r.gwh for r in analytics.hourly_generation(fact).collect()}
    assert got == {(0, "Wind"): 2.0, (0, "Coal"): 0.0, (1, "Wind"): -0.5, (1, "Coal"): 0.0}
    extremes = analytics.generation_extremes(analytics.hourly_generation(fact)).first()
    assert tuple(extremes) == (1.0, 0.0, 0.0, 2.0)


def test_facility_counts_keep_the_most_common_fuels(spark):
    rows = [("A", "SA1", "wind"), ("A", "SA1", "wind"), ("B", "SA1", "wind"), ("C", None, "hydro"), ("D", "TAS1", "coal_black"), ("E", "TAS1", None)]
    contract = spark.createDataFrame(rows, "facility_code string, network_region string, fueltech_id string")
    got = sorted(tuple(r) for r in profile.facility_counts(contract, top_fuels=2).collect())
    assert got == [("fueltech_id", "coal_black", 1, 1), ("fueltech_id", "wind", 2, 3), ("network_region", "SA1", 2, 3), ("network_region", "TAS1", 2, 2)]


@pytest.mark.parametrize("query", [
    dashboard.grid_kpis, dashboard.mix_summary, dashboard.capacity_factor, dashboard.top_share, dashboard.hourly_generation,
    dashboard.generation_extremes, dashboard.average_day, profiles.facility_counts, profiles.diurnal_mean_power,
    lambda spark, folder: dashboard.facility_series(spark, folder, code="ANY")])
def test_readings_are_scanned_once(spark, data_root, query):
    plan = query(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert sum("FileScan" in line and "batch_file" in line for line in plan.splitlines()) == 1
    assert "batch_file" in schemas.UNIT_READINGS.simpleString()


def test_histogram_reads_the_readings_once(spark, data_root):
    bins = profiles.metric_histogram(spark, os.path.join(data_root, "sf0.001"))
    assert len(bins.collect()) == 120
    ran = bins._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "batch_file" in line for line in ran.splitlines()) == 1


def _rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_ranked_facilities(activity):
    assert _rows(analytics.top_facilities(activity)) == [(1, "CP", "Coal", "Coal", 70.0), (2, "WF", "Wind", "Wind", 30.0)]
    assert _rows(analytics.top_facilities(activity, "emissions_tco2e", 1), "facility_code", "value") == [("CP", 63.0)]
    listed = lambda **by: [r.facility_code for r in analytics.facility_listing(activity, **by).orderBy("rank").collect()]
    assert listed() == ["CP", "WF", "SF", "BT"] and listed(by="energy_mwh") == ["CP", "WF", "BT", "SF"]


def test_search_and_totals(activity):
    found = lambda **how: sorted(r.facility_code for r in analytics.facility_search(activity, **how).collect())
    assert found(pattern="^[ws]") == ["SF", "WF"] and found(pattern="^[ws]", include_idle=False) == ["WF"]
    assert found(regions=["SA1"]) == ["BT", "WF"] and found(regions=["SA1"], groups=["Wind", "Coal"]) == ["WF"]
    assert _rows(analytics.selection_totals(analytics.facility_search(activity))) == [(4, 3, 115.0)]
    assert _rows(analytics.selection_totals(activity.limit(0))) == [(0, 0, 0.0)]


def test_missing_points_become_the_regions_centre(activity):
    placed = analytics.serving_facility_map(activity.withColumn("lat", F.when(F.col("facility_code") != "WF", -30.0)).withColumn("lon", F.lit(140.0)))
    got = {r.facility_code: (r.lat, r.lon, r.geocode_source) for r in placed.collect()}
    assert got["WF"] == (-34.29, 135.71, "region centroid") and got["CP"] == (-30.0, 140.0, "API catalogue")


def test_technologies_and_regions_compared(spark):
    fact = spark.createDataFrame([("coal_black", 1500.0, 1300.0), ("coal_black", 500.0, 500.0), ("wind", 3000.0, 0.0), ("gas_ocgt", 500.0, 200.0)],
                                 "fueltech_id string, energy_mwh double, emissions_tco2e double")
    assert _rows(analytics.technology_intensity(fact)) == [
        ("coal_black", "Coal", 2000.0, 0.9, pytest.approx(0.9 / (2000 / 5500))), ("wind", "Wind", 3000.0, 0.0, 0.0)]
    regions = spark.createDataFrame([("VIC1", 0.8, 10.0), ("TAS1", 0.2, 5.0), ("NSW1", None, 20.0)],
                                    "network_region string, intensity_tco2e_mwh double, energy_mwh double")
    assert _rows(analytics.region_comparison(regions)) == [(pytest.approx(4.0), "NSW1", 20.0)]
    assert _rows(analytics.region_comparison(regions.where("network_region <> 'TAS1'"))) == [(0.0, "NSW1", 20.0)]


def test_average_day(spark):
    day, next_day = START.date(), (START + timedelta(days=1)).date()
    fact = spark.createDataFrame([
        (10, day, "solar_utility", 30.0), (10, next_day, "solar_utility", 50.0), (11, day, "solar_utility", 60.0), (10, day, "coal_black", 20.0)],
        "local_hour int, interval_date date, fueltech_id string, energy_mwh double")
    got = {(r.local_hour, r.fuel_group): tuple(r)[2:] for r in analytics.average_day(fact).collect()}
    assert got == {(10, "Solar"): (40.0, 60.0, 11), (11, "Solar"): (60.0, 60.0, 11), (10, "Coal"): (20.0, 60.0, 11), (11, "Coal"): (0.0, 60.0, 11)}


def test_series_of_one_facility(spark):
    fact = spark.createDataFrame([("A", START, 10.0, None), ("A", START + timedelta(hours=1), 20.0, 0.5), ("B", START, 99.0, 9.0)],
                                 "facility_code string, interval_local timestamp, power_mw double, emissions_tco2e double")
    fact = fact.withColumn("interval_ts", F.col("interval_local")).withColumn("facility_name", F.lit("Site"))
    got = analytics.facility_series(fact, "A").orderBy("interval_local").collect()
    assert [(r.power_mw, r.emissions_tco2e, r.avg_power_mw, r.total_emissions_tco2e) for r in got] == [(10.0, None, 15.0, 0.5), (20.0, 0.5, 15.0, 0.5)]


def test_profile_histogram_and_typical_day(spark):
    contract = spark.createDataFrame([
        ("A", START, "SA1", "wind", -5.0, None), ("A", START + timedelta(days=1), "SA1", "wind", 10.0, None), ("B", START, None, "distillate", 60.0, None)],
        "facility_code string, interval_ts timestamp, network_region string, fueltech_id string, power_mw double, emissions_tco2e double")
    geocoded = spark.createDataFrame([("A", "api"), ("B", "region_centroid"), ("C", "api")], "facility_code string, geocode_source string")
    assert _rows(profile.dataset_profile(contract, geocoded)) == [(3, START, START + timedelta(days=1), 2, 1, 2, 1, 1)]
    bins = profile.metric_histogram(contract).collect()
    assert len(bins) == 60 and {(r.bin, r.lower, r.upper, r["count"]) for r in bins if r["count"]} == {(0, 0, 1, 1), (10, 10, 11, 1), (59, 59, 60, 1)}
    typical = {(r.hour, r.fuel_group): r.mean_power_mw for r in profile.diurnal_mean_power(contract).collect()}
    assert typical == {(10, "Wind"): 2.5, (10, "Other"): 60.0}  # midnight UTC is ten o'clock in Sydney
