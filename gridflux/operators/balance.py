"""Supply against demand: whose carbon a region consumes, and what carries the day's steepest climb."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, GridConfig
from gridflux.functions import expressions as X

#: Exact to a watt, so that equal climbs tie whatever the order of the sums.
MW = "decimal(28,6)"


def consumption_intensity(fact: DataFrame, stg_market: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Carbon intensity of what each region consumes, beside that of what it generates.

    A region that generates more than it needs exports the rest at its own
    intensity; the others import from the pool of all exports, or, where none
    exports, from the mix of the whole grid. Intervals without the demand of every
    region are left out. Every configured region has a row.
    """
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    produced = fact.groupBy("interval_ts", "network_region").agg(total("energy_mwh").alias("g"), total("emissions_tco2e").alias("e"))
    asked = stg_market.where(F.col("network_region").isin(*cfg.regions) & F.col("demand_mw").isNotNull()).select(
        "interval_ts", "network_region", (X.clip0("demand_mw") * F.lit(cfg.hours_per_interval)).alias("d"))
    both = asked.join(produced, ["interval_ts", "network_region"], "left").fillna(0.0, ["g", "e"])

    g, e, d = F.col("g"), F.col("e"), F.col("d")
    exported = F.when(g > d, g - d)
    # One entry per region, so an interval's list never grows.
    grid = both.groupBy("interval_ts").agg(
        F.collect_list(F.struct("network_region", "g", "e", "d")).alias("regions"), F.count(exported).alias("exporters"),
        F.sum(exported).alias("x_mwh"), F.sum(exported * e / g).alias("x_t"), F.sum(g).alias("all_mwh"), F.sum(e).alias("all_t"))
    pool = lambda c: F.when(F.col("exporters") > 0, F.col(f"x_{c}")).otherwise(F.col(f"all_{c}"))
    counted = grid.where((F.size("regions") == len(cfg.regions)) & (pool("mwh") > 0)).select(
        (pool("t") / pool("mwh")).alias("pool"), F.inline("regions"))
    consumed = F.when(g > d, e * d / g).otherwise(e + (d - g) * F.col("pool"))
    sums = counted.groupBy("network_region").agg(
        F.count("*").alias("n"), F.sum(g).alias("g"), F.sum(d).alias("d"), F.sum(e).alias("e"), F.sum(consumed).alias("c"))
    regions = fact.sparkSession.createDataFrame([(r,) for r in cfg.regions], "network_region string")
    return regions.join(sums, "network_region", "left").select(
        "network_region", F.coalesce("n", F.lit(0)).cast("long").alias("n_intervals"),
        F.coalesce("g", F.lit(0.0)).alias("generation_mwh"), F.coalesce("d", F.lit(0.0)).alias("demand_mwh"),
        X.safe_ratio("e", "g").alias("production_intensity"), X.safe_ratio("c", "d").alias("consumption_intensity"))


def ramp_supply(fact: DataFrame, stg_market: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Per local date, the largest climb of the demand that wind and solar leave, and each fuel group's part in it.

    The climb runs from any interval to any later one of the date; of equal ones the
    earliest start counts, then the earliest end. A date whose demand only falls has
    no row.
    """
    groups = fact.groupBy("interval_ts", X.fuel_group("fueltech_id").alias("fuel_group")).agg(F.sum("power_mw").alias("mw"))
    mw = F.col("mw")
    # At most nine fuel groups an interval.
    supply = groups.groupBy("interval_ts").agg(
        F.map_from_entries(F.collect_list(F.struct("fuel_group", F.coalesce(mw, F.lit(0.0)).alias("mw")))).alias("supply"),
        F.count(mw).alias("known"), F.coalesce(F.sum(F.when(F.col("fuel_group").isin("Wind", "Solar"), mw)), F.lit(0.0)).alias("free"))
    network = stg_market.where(F.col("network_region") == cfg.network_default).select("interval_ts", "demand_mw", "price_aud_mwh")
    left = F.when(F.col("known") > 0, F.col("demand_mw") - F.col("free")).cast(MW)
    points = supply.join(network, "interval_ts", "left").select(
        F.to_date(X.local_time("interval_ts", cfg)).alias("local_date"), "interval_ts", left.alias("left_mw"),
        F.struct(F.col("interval_ts").alias("ts"), F.col("price_aud_mwh").alias("price"), "supply").alias("at"))

    # A date has one row per interval.
    before = Window.partitionBy("local_date").orderBy("interval_ts").rowsBetween(Window.unboundedPreceding, -1)
    lowest = F.when(F.col("left_mw").isNotNull(), F.struct("left_mw", "interval_ts"))
    climbs = points.select("*", F.min(lowest).over(before).alias("low"), F.min_by("at", lowest).over(before).alias("start"))
    rise = F.col("left_mw") - F.col("low.left_mw")
    rank = F.when(rise > 0, F.struct(rise.alias("rise"), -F.unix_micros("low.interval_ts"), -F.unix_micros("interval_ts")))
    days = climbs.groupBy("local_date").agg(
        F.max(rank)["rise"].alias("ramp_mw"), F.max_by(F.struct("start", F.col("at").alias("end")), rank).alias("ramp"),
        F.array_distinct(F.flatten(F.collect_set(F.map_keys("at.supply")))).alias("groups"))
    # One row per date: the groups of the whole fact, read off the dates.
    everywhere = F.array_distinct(F.flatten(F.collect_set("groups").over(Window.partitionBy())))
    rows = days.withColumn("groups", everywhere).where("ramp_mw is not null").select("*", F.explode("groups").alias("fuel_group"))
    power = lambda end: F.coalesce(F.try_element_at(F.col(f"ramp.{end}.supply"), F.col("fuel_group")), F.lit(0.0))
    return rows.select(
        "local_date", "fuel_group", F.col("ramp.start.ts").alias("ramp_start"), F.col("ramp.end.ts").alias("ramp_end"),
        F.col("ramp_mw").cast("double").alias("ramp_mw"), F.col("ramp.start.price").alias("price_start"),
        F.col("ramp.end.price").alias("price_end"), (power("end") - power("start")).cast(MW).cast("double").alias("supplied_mw"))
