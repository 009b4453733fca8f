"""Batch queries over a folder of landed tables: ingest, warehouse and marts.

Each function takes (spark, folder) and returns a DataFrame without running it; those that
number observations write the contract to the shared folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, GridConfig
from gridflux.functions import expressions as X
from gridflux.operators import ingest, marts
from gridflux.plans.build import Grid


def catalogue_units(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """One row per catalogue unit with resolved code, coordinates and network."""
    return Grid(spark, folder, cfg).units


def operating_facilities(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Facility codes worth requesting readings for."""
    return ingest.operating_facilities(Grid(spark, folder, cfg).units)


def raw_observations(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Long readings of the window's files, attributed to facilities."""
    return Grid(spark, folder, cfg).raw_observations


def unmapped_units(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Unit codes in the window's readings unknown to the catalogue."""
    g = Grid(spark, folder, cfg)
    return ingest.unmapped_units(g.readings, g.units, cfg)


def facility_attributes(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """One attribute row per facility."""
    return Grid(spark, folder, cfg).attributes


def geocoded_facilities(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """State and validated coordinates per facility."""
    return ingest.geocoded_facilities(Grid(spark, folder, cfg).attributes, cfg)


def consolidated_rows(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """The contract rows of the configured window (not gated, not written)."""
    return Grid(spark, folder, cfg).contract


def market_rows(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """The wide market table (not written)."""
    return Grid(spark, folder, cfg).market


def fuel_classification(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Every catalogue fuel under the warehouse, dashboard and live rule sets."""
    fuels = Grid(spark, folder, cfg).units.where(F.col("fueltech_id").isNotNull()).select("fueltech_id").distinct()
    return fuels.select(
        "fueltech_id",
        X.fuel_category("fueltech_id").alias("category"),
        X.is_renewable("fueltech_id").alias("is_renewable"),
        X.fuel_group("fueltech_id").alias("fuel_group"),
        X.live_clean("fueltech_id").alias("live_clean"),
    )


def fuel_type_table(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return Grid(spark, folder, cfg).fuel_types


def facility_table(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return Grid(spark, folder, cfg).facilities


def observation_table(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return Grid(spark, folder, cfg).staged().observation_table


def stg_market(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return Grid(spark, folder, cfg).stg_market


def dim_facility(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return Grid(spark, folder, cfg).dim


def facility_interval_fact(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return Grid(spark, folder, cfg).staged().fact_with_ids


def fuel_mix_daily(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return marts.fuel_mix_daily(Grid(spark, folder, cfg).fact)


def region_intensity(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Which region's electricity is the most carbon-intensive."""
    return marts.region_intensity(Grid(spark, folder, cfg).fact)


def diurnal_profile(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return marts.diurnal_profile(Grid(spark, folder, cfg).fact)


def category_totals(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    g = Grid(spark, folder, cfg)
    return marts.category_totals(g.observations, g.facilities, g.fuel_types, cfg)
