"""Queries that set supply against demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflux.config import DEFAULT, GridConfig
from gridflux.operators import balance
from gridflux.plans.build import Grid


def consumption_intensity(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """How clean the electricity is that each region consumes, imports included."""
    g = Grid(spark, folder, cfg)
    return balance.consumption_intensity(g.fact, g.stg_market, g.cfg)


def ramp_supply(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Each day's largest climb in the demand left after wind and solar, and which fuels met it."""
    g = Grid(spark, folder, cfg)
    return balance.ramp_supply(g.fact, g.stg_market, g.cfg)
