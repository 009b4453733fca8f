"""Consumed carbon and the daily climb, by plain loops over the fact and the market."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime
from itertools import combinations
from zoneinfo import ZoneInfo

import pytest

from compare import diff
from gridflux.config import DEFAULT
from gridflux.operators import balance
from gridflux.plans.build import Grid

UTC = ZoneInfo("UTC")


def _inputs(spark, folder):
    g = Grid(spark, folder)
    return (g.fact.select("interval_ts", "network_region", "fueltech_id", "power_mw", "energy_mwh", "emissions_tco2e", "fuel_category").toPandas(),
            g.stg_market.toPandas(), g)


def _consumed(fact, market):
    made = defaultdict(lambda: [0.0, 0.0])
    for r in fact.fillna({"energy_mwh": 0.0, "emissions_tco2e": 0.0}).itertuples():
        made[r.interval_ts, r.network_region][0] += r.energy_mwh
        made[r.interval_ts, r.network_region][1] += r.emissions_tco2e
    asked = {(r.interval_ts, r.network_region): max(r.demand_mw, 0) / 12 for r in market.dropna(subset="demand_mw").itertuples()}
    sums = {region: [0, 0.0, 0.0, 0.0, 0.0] for region in DEFAULT.regions}
    for ts in {t for t, _ in asked}:
        if any((ts, region) not in asked for region in sums):
            continue
        rows = {region: (*made[ts, region], asked[ts, region]) for region in sums}
        out = [(g - d, (g - d) * e / g) for g, e, d in rows.values() if g > d] or [(g, e) for g, e, _ in rows.values()]
        energy = sum(x for x, _ in out)
        if energy <= 0:
            continue
        pool = sum(t for _, t in out) / energy
        for region, (g, e, d) in rows.items():
            for i, v in enumerate([1, g, d, e, e * d / g if g > d else e + (d - g) * pool]):
                sums[region][i] += v
    return sorted((r, n, g, d, e / g if g > 0 else None, c / d if d > 0 else None) for r, (n, g, d, e, c) in sums.items())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_consumed_carbon_is_that_of_a_plain_loop(spark, data_root, name):
    fact, market, g = _inputs(spark, os.path.join(data_root, name))
    got = sorted(tuple(r) for r in balance.consumption_intensity(g.fact, g.stg_market, g.cfg).collect())
    assert len(got) == 5 and diff(got, _consumed(fact, market), rel=1e-9) == []


def test_imports_carry_the_carbon_of_exports(spark):
    """One made-up interval: coal in VIC1 feeds NSW1; another lacks a demand and is left out."""
    at = [datetime(2026, 5, 12, h) for h in (0, 1)]
    fact = spark.createDataFrame(
        [(at[0], "VIC1", 20.0, 18.0), (at[0], "NSW1", 5.0, 0.0), (at[0], "TAS1", None, None), (at[1], "VIC1", 9.0, 9.0)],
        "interval_ts timestamp, network_region string, energy_mwh double, emissions_tco2e double")
    asked = {"VIC1": 120.0, "NSW1": 120.0, "TAS1": -5.0, "QLD1": 0.0, "SA1": 0.0}
    market = spark.createDataFrame([(at[0], r, 1.0, d) for r, d in asked.items()] + [(at[1], "VIC1", 1.0, 12.0)],
                                   "interval_ts timestamp, network_region string, price_aud_mwh double, demand_mw double")
    got = {r.network_region: tuple(r)[1:] for r in balance.consumption_intensity(fact, market).collect()}
    assert got["VIC1"] == pytest.approx((1, 20.0, 10.0, 0.9, 0.9)) and got["NSW1"] == pytest.approx((1, 5.0, 10.0, 0.0, 0.45))
    assert got["TAS1"] == got["SA1"] == (1, 0.0, 0.0, None, None)


def _ramps(spark, fact, market):
    groups = {f: spark.range(1).select(balance.X.fuel_group(balance.F.lit(f))).first()[0] for f in fact.fueltech_id.unique()}
    network = market[market.network_region == "NEM"].set_index("interval_ts")
    power, known = defaultdict(lambda: defaultdict(float)), set()
    for r in fact.dropna(subset="power_mw").itertuples():
        power[r.interval_ts][groups[r.fueltech_id]] += r.power_mw
        known.add(r.interval_ts)
    days = defaultdict(list)
    for ts in sorted(known & set(network.dropna(subset="demand_mw").index)):
        day = ts.replace(tzinfo=UTC).astimezone(ZoneInfo("Australia/Sydney")).date()
        days[day].append((ts, round(network.demand_mw[ts] - power[ts]["Wind"] - power[ts]["Solar"], 6)))
    price = lambda ts: None if network.price_aud_mwh.isna()[ts] else network.price_aud_mwh[ts]
    rows = []
    for day, points in days.items():
        rise, _, _, a, b = max(((round(y - x, 6), -a.value, -b.value, a, b) for (a, x), (b, y) in combinations(points, 2)), default=[0] * 5)
        if rise > 0:
            rows += [(day, g, a.to_pydatetime(), b.to_pydatetime(), rise, price(a), price(b), round(power[b][g] - power[a][g], 6))
                     for g in set(groups.values())]
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_climbs_are_those_of_a_plain_loop(spark, data_root, name):
    fact, market, g = _inputs(spark, os.path.join(data_root, name))
    got = sorted((tuple(r) for r in balance.ramp_supply(g.fact, g.stg_market, g.cfg).collect()), key=lambda r: r[:2])
    assert got and diff(got, _ramps(spark, fact, market), rel=1e-9) == []


def test_equal_climbs_take_the_earliest_and_falling_days_none(spark):
    """Made-up days in Sydney: two equal climbs of 30 MW on the first, a fall on the second."""
    at = lambda day, hour: datetime(2026, 5, day, hour)
    demand = {at(12, 0): 50.0, at(12, 1): 80.0, at(12, 2): 50.0, at(12, 3): 80.0, at(13, 0): 9.0, at(13, 1): 8.0}
    fact = spark.createDataFrame([(ts, "gas_ccgt", d) for ts, d in demand.items()] + [(at(13, 1), "hydro", None)],
                                 "interval_ts timestamp, fueltech_id string, power_mw double")
    market = spark.createDataFrame([(ts, "NEM", None, d) for ts, d in demand.items()],
                                   "interval_ts timestamp, network_region string, price_aud_mwh double, demand_mw double")
    got = sorted(tuple(r)[1:] for r in balance.ramp_supply(fact, market).collect())
    assert got == [("Gas", at(12, 0), at(12, 1), 30.0, None, None, 30.0), ("Hydro", at(12, 0), at(12, 1), 30.0, None, None, 0.0)]
