"""Live views over the feed's latest state and rolling history.

These run over the state tables the consumer keeps (one row per facility, or
per interval and facility for at most the history length), so each is a small
aggregation; the facility dimension joins in by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, GridConfig
from gridflux.functions import expressions as X
from gridflux.functions.joins import bounded


def _filters(df: DataFrame, regions=(), fuels=()) -> DataFrame:
    if regions:
        df = df.where(F.col("network_region").isin(*regions))
    if fuels:
        df = df.where(F.col("fueltech_id").isin(*fuels))
    return df


def live_snapshot(latest: DataFrame, facilities: DataFrame, regions=(), fuels=(), cfg: GridConfig = DEFAULT) -> DataFrame:
    """Latest records placed on the map: a missing coordinate takes both from the
    catalogue; still unplaced rows are dropped; optional region and fuel filters."""
    cat = facilities.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "facility_code", F.col("lat").alias("_clat"), F.col("lon").alias("_clon"))
    joined = latest.join(bounded(cat, cfg), "facility_code", "left")
    missing = F.col("lat").isNull() | F.col("lon").isNull()
    placed = joined.select(
        "facility_code", "facility_name", "network_region", "fueltech_id",
        F.when(missing, F.col("_clat")).otherwise(F.col("lat")).alias("lat"),
        F.when(missing, F.col("_clon")).otherwise(F.col("lon")).alias("lon"),
        "power_mw", "emissions_tco2e", "event_time",
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return _filters(placed, regions, fuels)


def live_kpis(snapshot: DataFrame, market_now: DataFrame) -> DataFrame:
    """Clipped generation, emissions, facilities shown, clean share, price and demand now.

    `market_now` holds at most one row (the market in force at the latest event).
    """
    gen = X.clip0_or_zero("power_mw")
    agg = snapshot.agg(
        F.sum(gen).alias("g"),
        F.sum(F.coalesce(F.col("emissions_tco2e"), F.lit(0.0))).alias("e"),
        F.count(F.lit(1)).alias("n_facilities"),
        F.sum(F.when(X.live_clean("fueltech_id"), gen).otherwise(F.lit(0.0))).alias("c"),
    )
    price = market_now.select("price").scalar()
    demand = market_now.select("demand").scalar()
    g = F.coalesce(F.col("g"), F.lit(0.0))
    return agg.select(
        g.alias("generation_mw"),
        F.coalesce(F.col("e"), F.lit(0.0)).alias("emissions_tco2e"),
        "n_facilities",
        F.when(g == 0, F.lit(0.0)).otherwise(F.col("c") * 100.0 / g).alias("clean_share_pct"),
        price.alias("price"), demand.alias("demand"),
    )


def live_by_fuel(snapshot: DataFrame, metric: str = "power_mw") -> DataFrame:
    """Clipped metric per fuel, positive totals only, largest first."""
    per = snapshot.where(F.col("fueltech_id").isNotNull()).groupBy("fueltech_id").agg(
        F.sum(X.clip0_or_zero(metric)).alias("value"))
    return per.where(F.col("value") > 0).orderBy(F.col("value").desc(), "fueltech_id")


def live_by_region(snapshot: DataFrame, metric: str = "power_mw") -> DataFrame:
    """Clipped metric per region, zeros kept, smallest first."""
    per = snapshot.where(F.col("network_region").isNotNull()).groupBy("network_region").agg(
        F.sum(X.clip0_or_zero(metric)).alias("value"))
    return per.orderBy("value", "network_region")


def live_top(snapshot: DataFrame, metric: str = "power_mw", k: int = 8) -> DataFrame:
    """The k facilities with the largest unclipped metric, NULLs after numbers."""
    order = [F.col(metric).desc_nulls_last(), F.col("facility_code")]
    top = snapshot.orderBy(*order).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "facility_code", "facility_name", "fueltech_id",
                      "network_region", F.col(metric).alias("value"))


def _history_rows(history: DataFrame, regions=(), fuels=()) -> DataFrame:
    return _filters(history.where(F.col("event_time").isNotNull()), regions, fuels)


def live_mix_trend(history: DataFrame, regions=(), fuels=()) -> DataFrame:
    """Clipped MW per interval and fuel group over the received records, 0 for gaps."""
    from gridflux.operators.analytics import _zero_filled

    rows = _history_rows(history, regions, fuels)
    cells = rows.groupBy(F.col("event_time").alias("interval_ts"), X.fuel_group("fueltech_id").alias("fuel_group")).agg(
        F.sum(X.clip0_or_zero("power_mw")).alias("mw"))
    return _zero_filled(cells, "interval_ts", "mw")


def live_intensity_trend(history: DataFrame, regions=(), fuels=(), cfg: GridConfig = DEFAULT) -> DataFrame:
    """Per interval: clipped MW, emissions, energy (MW / 12) and intensity; zero-energy intervals dropped."""
    rows = _history_rows(history, regions, fuels)
    per = rows.groupBy(F.col("event_time").alias("interval_ts")).agg(
        F.sum(X.clip0_or_zero("power_mw")).alias("power_mw"),
        F.sum(F.coalesce(F.col("emissions_tco2e"), F.lit(0.0))).alias("emissions_tco2e"),
    ).withColumn("energy_mwh", F.col("power_mw") / F.lit(cfg.intervals_per_hour))
    return per.where(F.col("energy_mwh") != 0).withColumn(
        "intensity", F.col("emissions_tco2e") / F.col("energy_mwh"))
