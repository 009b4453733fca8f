"""The model layer: staging views, the analytical fact and its aggregate marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, GridConfig
from gridflux.functions import expressions as X
from gridflux.functions.joins import bounded

DIM_COLUMNS = (
    "facility_id", "facility_code", "facility_name", "state", "network_region", "fueltech_id",
    "fuel_category", "is_renewable", "capacity_registered_mw", "lat", "lon",
)


def stg_facilities(facilities: DataFrame, fuels: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Facilities of the market regions with fuel name, category and renewable flag."""
    f = fuels.select("fuel_id", F.col("fuel_name").alias("fueltech_id"),
                     F.col("category").alias("fuel_category"), "is_renewable")
    return facilities.where(F.col("network_region").isin(*cfg.regions)).join(
        bounded(f, cfg), "fuel_id", "left"
    ).select(*DIM_COLUMNS, "grid_connected", "fuel_id")


def dim_facility(stg: DataFrame) -> DataFrame:
    return stg.select(*DIM_COLUMNS)


def stg_power_emissions(obs: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Observations with Sydney wall-clock time and hour, UTC date and energy.

    Energy uses a double factor (5/60 as a decimal literal would round).
    """
    local = X.local_time("interval_ts", cfg)
    return obs.select(
        "*",
        local.alias("interval_local"),
        F.to_date(F.from_utc_timestamp("interval_ts", cfg.date_zone)).alias("interval_date"),
        F.hour(local).alias("local_hour"),
        (F.col("power_mw") * F.lit(cfg.hours_per_interval)).alias("energy_mwh"),
    )


FACT_COLUMNS = (
    "obs_id", "interval_ts", "interval_local", "interval_date", "local_hour", "facility_id",
    "facility_code", "facility_name", "network_region", "state", "fueltech_id", "fuel_category",
    "is_renewable", "capacity_registered_mw", "lat", "lon", "power_mw", "energy_mwh",
    "emissions_tco2e", "intensity_tco2e_mwh",
)


def facility_interval_fact(stg_obs: DataFrame, dim: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Observations joined to the region-filtered dimension (inner), with intensity.

    `stg_obs` may lack `obs_id` (aggregate-only uses), then it is left out.
    """
    d = dim.drop("facility_code") if "facility_code" in stg_obs.columns else dim
    joined = stg_obs.join(bounded(d, cfg), "facility_id", "inner")
    cols = [c for c in FACT_COLUMNS if c != "intensity_tco2e_mwh" and c in joined.columns]
    return joined.select(*cols, X.safe_ratio("emissions_tco2e", "energy_mwh").alias("intensity_tco2e_mwh"))


def fuel_mix_daily(fact: DataFrame) -> DataFrame:
    """Per UTC date and fuel: rows, facilities, energy, emissions, intensity."""
    return fact.groupBy("interval_date", "fuel_category", "fueltech_id", "is_renewable").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.count_distinct("facility_id").alias("n_facilities"),
        F.sum("energy_mwh").alias("energy_mwh"),
        F.sum("emissions_tco2e").alias("emissions_tco2e"),
    ).withColumn("intensity_tco2e_mwh", X.safe_ratio("emissions_tco2e", "energy_mwh"))


def region_intensity(fact: DataFrame) -> DataFrame:
    """Per region: facilities, energy, emissions, intensity and renewable share,
    ordered by energy, largest first."""
    agg = fact.groupBy("network_region", "state").agg(
        F.count_distinct("facility_id").alias("n_facilities"),
        F.sum("energy_mwh").alias("energy_mwh"),
        F.sum("emissions_tco2e").alias("emissions_tco2e"),
        F.sum(F.when(F.col("is_renewable"), F.col("energy_mwh"))).alias("_renewable_mwh"),
    )
    total = F.col("energy_mwh")
    return agg.select(
        "network_region",
        "state",
        "n_facilities",
        "energy_mwh",
        (total / F.lit(1e6)).alias("energy_twh"),
        "emissions_tco2e",
        X.safe_ratio("emissions_tco2e", "energy_mwh").alias("intensity_tco2e_mwh"),
        F.when((total != 0), F.coalesce(F.col("_renewable_mwh"), F.lit(0.0)) / total).alias("renewable_share"),
    ).orderBy(F.col("energy_mwh").desc_nulls_last(), "network_region")


def diurnal_profile(fact: DataFrame) -> DataFrame:
    """Per Sydney hour and category: rows, mean power, energy and emissions."""
    return fact.groupBy("local_hour", "fuel_category").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.avg("power_mw").alias("avg_power_mw"),
        F.sum("energy_mwh").alias("energy_mwh"),
        F.sum("emissions_tco2e").alias("emissions_tco2e"),
    )


def category_totals(obs: DataFrame, facilities: DataFrame, fuels: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Per warehouse category straight from the loaded tables (all regions)."""
    fac = bounded(facilities.select("facility_id", "fuel_id"), cfg)
    fu = bounded(fuels.select("fuel_id", "category"), cfg)
    joined = obs.join(fac, "facility_id").join(fu, "fuel_id")
    return joined.groupBy("category").agg(
        F.count_distinct("facility_id").alias("facilities"),
        F.round(F.sum("power_mw") / F.lit(cfg.intervals_per_hour), 1).alias("approx_energy_mwh"),
        F.round(F.sum("emissions_tco2e"), 1).alias("total_emissions_tco2e"),
    ).orderBy(F.col("total_emissions_tco2e").desc_nulls_last(), "category")


def stg_market(market: DataFrame) -> DataFrame:
    """Market rows carrying a price or a demand, with unit-named columns."""
    return market.where(F.col("price").isNotNull() | F.col("demand").isNotNull()).select(
        "interval_ts", "network_region",
        F.col("price").alias("price_aud_mwh"), F.col("demand").alias("demand_mw"),
    )
