"""Queries that check the landed data against itself and value it at market prices."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from gridflux.config import DEFAULT, GridConfig
from gridflux.operators import audit, value
from gridflux.operators import feed as FD
from gridflux.plans.build import Grid
from gridflux.sources import tables


def reading_ledger(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """What became of every delivered point, per landed file."""
    g = Grid(spark, folder, cfg)
    landed = tables.read_readings(spark, folder)
    named = reduce(or_, [tables.names_window(*window) for window in g.windows])
    return audit.reading_ledger(landed, named, g.units, g.start, g.end, g.cfg)


def emissions_audit(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Reported emissions against those modelled from output and emission factors."""
    g = Grid(spark, folder, cfg)
    return audit.emissions_audit(g.unit_readings, g.cfg)


def feed_reconciliation(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Whether the live feed reproduces the batch contract, facility by facility."""
    g = Grid(spark, folder, cfg).staged()
    return audit.feed_reconciliation(FD.decode(tables.read_feed(spark, folder)), g.contract, g.cfg)


def generation_value(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """What each technology's output was worth at its region's spot price."""
    g = Grid(spark, folder, cfg)
    return value.generation_value(g.fact, g.stg_market)


def storage_value(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """What storage paid to charge and earned by discharging."""
    g = Grid(spark, folder, cfg)
    return value.storage_value(g.unit_readings, g.dim, g.stg_market, g.cfg)
