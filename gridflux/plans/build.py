"""Assembles the shared layers of a grid job from a folder of landed tables.

`Grid(spark, folder)` builds every layer lazily and once: catalogue units,
readings, the contract, the warehouse tables, the marts. Nothing runs until a
query asks for rows, and Catalyst sees one plan from the scans to the answer,
so filters and column pruning reach the Parquet readers of each query.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux import session
from gridflux.config import DEFAULT, GridConfig
from gridflux.functions.joins import bounded
from gridflux.operators import ingest, marts, warehouse
from gridflux.sources import schemas, tables


class Grid:
    """Lazily built layers of one job over the tables in `folder`."""

    def __init__(self, spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT,
                 start=None, end=None):
        self.spark = session.prepare(spark)
        self.folder = folder
        self.base_cfg = cfg
        self.start = cfg.window_start if start is None else start
        self.end = cfg.window_end if end is None else end

    @cached_property
    def cfg(self) -> GridConfig:
        """Settings with the dimension bound proven from the catalogue.

        Every facility or unit dimension has at most one row per catalogue unit
        row, so one small aggregate over the catalogue bounds them all.
        """
        if self.base_cfg.dimension_rows is not None:
            return self.base_cfg
        n = self.catalogue.select(F.sum(F.greatest(F.size("units"), F.lit(1)))).first()[0]
        return replace(self.base_cfg, dimension_rows=int(n or 0))

    @cached_property
    def max_intervals(self) -> int:
        return warehouse.interval_count(self.start, self.end, self.base_cfg)

    def staged(self) -> Grid:
        """Write the contract once to the shared folder; every layer built from now on reads it from there.

        For jobs that need the contract more than once: column pruning makes each
        use a plan of its own, so all would parse and add up the readings again.
        """
        path = f"{session.run_folder(self.spark, 'staging')}/contract"
        self.contract.write.parquet(path)
        self.contract = self.spark.read.schema(schemas.CONTRACT).parquet(path)
        return self

    # -- landed inputs ---------------------------------------------------------
    @cached_property
    def windows(self):
        return tables.window_bounds(self.start.date(), self.end.date(), self.cfg.fetch_window_days)

    @cached_property
    def catalogue(self) -> DataFrame:
        return tables.read_catalogue(self.spark, self.folder)

    @cached_property
    def readings(self) -> DataFrame:
        return tables.read_series(self.spark, self.folder, self.windows)

    @cached_property
    def market_raw(self) -> DataFrame:
        return tables.read_market(self.spark, self.folder)

    # -- ingest ------------------------------------------------------------------
    @cached_property
    def units(self) -> DataFrame:
        return ingest.catalogue_units(self.catalogue, self.cfg)

    @cached_property
    def listed_units(self) -> DataFrame:
        """Catalogue units with their emission factors."""
        return ingest.listed_units(self.catalogue, self.cfg)

    @cached_property
    def unit_readings(self) -> DataFrame:
        """The window's accepted points, each with the fuel and emission factor of the listing that gives its facility."""
        listing = ingest.unit_facility_map(self.listed_units, "fueltech_id", "emissions_factor_co2")
        placed = ingest.series_points(self.readings).join(bounded(listing, self.cfg), "unit_code")
        return ingest.facility_readings(placed, self.start, self.end, self.cfg, ("unit_code", "fueltech_id", "emissions_factor_co2"))

    @cached_property
    def attributes(self) -> DataFrame:
        return ingest.facility_attributes(self.units)

    @cached_property
    def raw_observations(self) -> DataFrame:
        return ingest.raw_observations(self.readings, self.units, self.cfg)

    @cached_property
    def contract(self) -> DataFrame:
        return ingest.consolidate(self.raw_observations, self.units, self.start, self.end, self.cfg)

    @cached_property
    def market(self) -> DataFrame:
        return ingest.market_wide(self.market_raw)

    # -- warehouse -----------------------------------------------------------------
    @cached_property
    def fuel_types(self) -> DataFrame:
        return warehouse.fuel_type_table(self.attributes)

    @cached_property
    def facilities(self) -> DataFrame:
        return warehouse.facility_table(self.attributes, self.fuel_types, self.cfg)

    @cached_property
    def observations(self) -> DataFrame:
        """Observation rows without ids, for aggregates that never read obs_id."""
        return warehouse.observations(self.contract, self.facilities, self.cfg)

    @cached_property
    def observation_table(self) -> DataFrame:
        return warehouse.observation_table(self.contract, self.facilities, cfg=self.cfg,
                                           max_intervals=self.max_intervals)

    # -- marts -------------------------------------------------------------------------
    @cached_property
    def stg_facilities(self) -> DataFrame:
        return marts.stg_facilities(self.facilities, self.fuel_types, self.cfg)

    @cached_property
    def dim(self) -> DataFrame:
        return marts.dim_facility(self.stg_facilities)

    @cached_property
    def stg_power_emissions(self) -> DataFrame:
        return marts.stg_power_emissions(self.observation_table, self.cfg)

    @cached_property
    def fact_with_ids(self) -> DataFrame:
        return marts.facility_interval_fact(self.stg_power_emissions, self.dim, self.cfg)

    @cached_property
    def fact(self) -> DataFrame:
        """The analytical fact without obs_id: same rows, no numbering work."""
        stg = marts.stg_power_emissions(self.observations, self.cfg)
        return marts.facility_interval_fact(stg, self.dim, self.cfg)

    @cached_property
    def stg_market(self) -> DataFrame:
        return marts.stg_market(self.market)
