"""Links between the market's facilities and the stations of the annual census, which share no code."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, GridConfig
from gridflux.functions import expressions as X

EARTH_RADIUS_KM = 6371.0
#: Census fuels that the fuel groups call by another name.
CENSUS_FUELS = {"diesel": "distillate", "battery": "storage"}
LINKS = ("facility_code string, station_name string, distance_km double, reporting_year string, annual_mwh double, "
         "week_mwh double")
#: Facilities whose distances to all stations of their fuel are in memory at once.
BLOCK = 1024


def census_links(stats: DataFrame, census: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Facilities and stations of one fuel linked nearest first, each at most once, however far apart.

    Both sides list sites, not readings: a fuel's sites fit one task. Sites without
    a plausible point or a fuel have no link. A station listed more than once counts
    as in its latest year.
    """
    sites = stats.where(X.in_box("lat", "lon", cfg)).select(
        F.lower("fuel_group").alias("fuel"), "facility_code", "lat", "lon", F.col("energy_mwh").alias("week_mwh"))
    row = F.struct("reporting_year", "production_mwh", "primary_fuel", "lat", "lon")
    listed = census.where((F.col("grid") == cfg.network_default) & X.in_box("lat", "lon", cfg))
    latest = listed.groupBy("station_name").agg(F.max(row).alias("r")).select("station_name", "r.*")
    fuel = F.lower(F.trim("primary_fuel"))
    stations = latest.where(fuel.isNotNull()).select(
        fuel.alias("fuel"), "station_name", "lat", "lon", "reporting_year", F.col("production_mwh").alias("annual_mwh")
    ).replace(CENSUS_FUELS, subset=["fuel"])
    return sites.groupBy("fuel").cogroup(stations.groupBy("fuel")).applyInPandas(_link, LINKS)


def _link(sites: pd.DataFrame, stations: pd.DataFrame) -> pd.DataFrame:
    """Link every pair that is nearest both ways, and go on with the rest until one side is used up.

    This gives the links that taking all pairs by distance would, without holding
    them. In order of name the first of equal distances is the one that counts.
    """
    sites, stations = sites.sort_values("facility_code"), stations.sort_values("station_name")
    linked = []
    while len(sites) and len(stations):
        there, km, back = _nearest(sites, stations)
        mutual = np.flatnonzero(back[there] == np.arange(len(sites)))
        pairs = sites.iloc[mutual].reset_index(drop=True).join(
            stations.iloc[there[mutual]].reset_index(drop=True), rsuffix="_station")
        linked.append(pairs.assign(distance_km=km[mutual]))
        sites = sites.drop(sites.index[mutual])
        stations = stations.drop(stations.index[there[mutual]])
    columns = [field.split()[0] for field in LINKS.split(", ")]
    return pd.concat(linked)[columns] if linked else pd.DataFrame(columns=columns)


def _nearest(sites: pd.DataFrame, stations: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per site its nearest station and the distance, and per station its nearest site."""
    there, km = np.empty(len(sites), int), np.empty(len(sites))
    back, closest = np.zeros(len(stations), int), np.full(len(stations), np.inf)
    for at in range(0, len(sites), BLOCK):
        gaps = distance_km(sites.iloc[at:at + BLOCK], stations)
        part = slice(at, at + len(gaps))
        there[part] = gaps.argmin(axis=1)
        km[part] = gaps.min(axis=1)
        nearer = gaps.min(axis=0) < closest
        back[nearer] = at + gaps.argmin(axis=0)[nearer]
        closest = np.minimum(closest, gaps.min(axis=0))
    return there, km, back


def distance_km(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Great-circle distances between all points of two small tables, to a micrometre so that equal ones tie."""
    lat_a, lon_a, lat_b, lon_b = (np.radians(t[c].to_numpy(float)) for t in (a, b) for c in ("lat", "lon"))
    lat_a, lon_a = lat_a[:, None], lon_a[:, None]
    h = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return np.round(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1))), 9)
