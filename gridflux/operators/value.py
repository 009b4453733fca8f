"""What electricity was worth: energy valued at the spot price of its own region and interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, GridConfig
from gridflux.functions import expressions as X


def _priced(rows: DataFrame, stg_market: DataFrame) -> DataFrame:
    """Rows with the price of their interval and region, NULL if there is none; never a neighbour's or the network's."""
    return rows.join(stg_market.select("interval_ts", "network_region", "price_aud_mwh"), ["interval_ts", "network_region"], "left")


def _total(value, when=None) -> F.Column:
    return F.coalesce(F.sum(value if when is None else F.when(when, value)), F.lit(0.0))


def generation_value(fact: DataFrame, stg_market: DataFrame) -> DataFrame:
    """Per region and fuel: energy, what it earned, and the price it earned on average.

    Charging costs money and negative prices turn the sign.
    """
    energy, price = F.col("energy_mwh"), F.col("price_aud_mwh")
    sold = _priced(fact.select("interval_ts", "network_region", "fueltech_id", "energy_mwh"), stg_market)
    return sold.groupBy("network_region", "fueltech_id").agg(
        _total(energy).alias("energy_mwh"), _total(energy, price.isNotNull()).alias("priced_mwh"), _total(energy * price).alias("revenue_aud"),
        _total(energy, (energy > 0) & (price < 0)).alias("negative_price_mwh"),
    ).select("network_region", "fueltech_id", "energy_mwh", "priced_mwh", "revenue_aud",
             X.safe_ratio("revenue_aud", "priced_mwh").alias("volume_weighted_price"), "negative_price_mwh")


def storage_value(points: DataFrame, dim: DataFrame, stg_market: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Per facility: what its batteries and pumps paid to charge and earned by discharging.

    `points` are accepted readings of single units with their `fueltech_id`, so that
    a battery at a solar farm counts, and charging is never netted against another
    unit's discharging.
    """
    stored = points.where((F.col("metric") == "power_mw") & (X.fuel_group("fueltech_id") == "Storage"))
    stored = stored.join(dim.select("facility_code", "network_region"), "facility_code")
    value, price = F.col("value"), F.col("price_aud_mwh")
    energy = F.abs(value) * F.lit(cfg.hours_per_interval)
    return _priced(stored, stg_market).groupBy("facility_code").agg(
        _total(energy, value < 0).alias("charged_mwh"), _total(energy, value > 0).alias("discharged_mwh"),
        _total(energy, price.isNull()).alias("unpriced_mwh"), _total(energy * price, value < 0).alias("charging_cost_aud"),
        _total(energy * price, value > 0).alias("discharging_revenue_aud"),
    ).withColumn("margin_aud", F.col("discharging_revenue_aud") - F.col("charging_cost_aud"))
