"""Dashboard queries: facility performance, mixes, daily patterns and the market.

Each function takes (spark, folder) and returns a DataFrame without running it; only a series
of the largest facility writes the contract to the shared folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflux.config import DEFAULT, GridConfig
from gridflux.operators import analytics as A
from gridflux.operators import census, marts
from gridflux.plans.build import Grid
from gridflux.sources import tables


def _stats(g: Grid) -> DataFrame:
    return A.facility_stats(g.dim, g.fact, g.cfg)


def window_extent(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return A.window_extent(Grid(spark, folder, cfg).fact)


def facility_stats(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return _stats(Grid(spark, folder, cfg))


def capacity_factor(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    g = Grid(spark, folder, cfg)
    return A.capacity_factor(A.facility_activity(g.dim, g.fact, g.cfg))


def fuel_group_mix(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return A.fuel_group_mix(Grid(spark, folder, cfg).fact)


def grid_kpis(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return A.grid_kpis(_stats(Grid(spark, folder, cfg)))


def mix_summary(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return A.mix_summary(_stats(Grid(spark, folder, cfg)))


def hourly_generation(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return A.hourly_generation(Grid(spark, folder, cfg).fact)


def generation_extremes(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return A.generation_extremes(A.hourly_generation(Grid(spark, folder, cfg).fact))


def average_day(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return A.average_day(Grid(spark, folder, cfg).fact)


def technology_intensity(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, min_mwh: float = 1000.0) -> DataFrame:
    return A.technology_intensity(Grid(spark, folder, cfg).fact, min_mwh)


def market_stats(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return A.market_stats(Grid(spark, folder, cfg).stg_market)


def region_comparison(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return A.region_comparison(marts.region_intensity(Grid(spark, folder, cfg).fact))


def top_facilities(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, metric: str = "energy_mwh",
                   k: int = 15) -> DataFrame:
    return A.top_facilities(_stats(Grid(spark, folder, cfg)), metric, k)


def top_share(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, metric: str = "energy_mwh",
              k: int = 5) -> DataFrame:
    return A.top_share(_stats(Grid(spark, folder, cfg)), metric, k)


def facility_listing(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT,
                     by: str = "capacity_registered_mw") -> DataFrame:
    return A.facility_listing(_stats(Grid(spark, folder, cfg)), by)


def serving_facility_map(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    g = Grid(spark, folder, cfg)
    return A.serving_facility_map(_stats(g), g.cfg)


def facility_search(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, pattern: str = "", regions=(),
                    groups=(), include_idle: bool = True) -> DataFrame:
    return A.facility_search(_stats(Grid(spark, folder, cfg)), pattern, regions, groups, include_idle)


def selection_totals(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return A.selection_totals(A.facility_search(_stats(Grid(spark, folder, cfg))))


def facility_series(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, code: str | None = None) -> DataFrame:
    """One facility's series; by default the largest facility by energy."""
    g = Grid(spark, folder, cfg)
    if code is not None:
        return A.facility_series(g.fact, code)
    g.staged()  # read twice: to find the facility, then for its rows
    return A.facility_series(g.fact, A.top_facilities(_stats(g), "energy_mwh", 1))


def census_stations(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, states=(), fuels=()) -> DataFrame:
    return A.census_stations(tables.read_census(spark, folder), states, fuels)


def census_links(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """The market's facilities beside their stations of the annual census: a week's energy next to a year's."""
    g = Grid(spark, folder, cfg)
    return census.census_links(_stats(g), tables.read_census(spark, folder), g.cfg)
