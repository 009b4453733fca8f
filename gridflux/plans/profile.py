"""Profile queries over the consolidated contract.

Each function takes (spark, folder) and returns a DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflux.config import DEFAULT, GridConfig
from gridflux.operators import ingest
from gridflux.operators import profile as P
from gridflux.plans.build import Grid


def dataset_profile(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    g = Grid(spark, folder, cfg)
    return P.dataset_profile(g.contract, ingest.geocoded_facilities(g.attributes, g.cfg), g.cfg)


def missingness(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return P.missingness(Grid(spark, folder, cfg).contract)


def describe_metrics(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return P.describe_metrics(Grid(spark, folder, cfg).contract)


def approx_metric_quartiles(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return P.approx_metric_quartiles(Grid(spark, folder, cfg).contract)


def facility_counts(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return P.facility_counts(Grid(spark, folder, cfg).contract)


def metric_histogram(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return P.metric_histogram(Grid(spark, folder, cfg).contract)


def gross_fuel_mix(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return P.gross_fuel_mix(Grid(spark, folder, cfg).contract)


def gross_region_totals(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return P.gross_region_totals(Grid(spark, folder, cfg).contract)


def gross_fuel_intensity(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return P.gross_fuel_intensity(Grid(spark, folder, cfg).contract)


def diurnal_mean_power(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return P.diurnal_mean_power(Grid(spark, folder, cfg).contract)


def thermal_correlation(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return P.thermal_correlation(Grid(spark, folder, cfg).contract)
