"""Dashboard analytics over the fact, the facility dimension and the market.

Each figure is one declarative aggregation over the fact; results that rank or
zero-fill work on the aggregated cells (bounded by hours x fuel groups, or by
the facility count), never on fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, FOSSIL_GROUPS, MIX_GROUP_ORDER, RENEWABLE_GROUPS, GridConfig
from gridflux.functions import expressions as X
from gridflux.functions.joins import bounded

ALL_GROUPS = ("Coal", "Gas", "Solar", "Wind", "Hydro", "Storage", "Bioenergy", "Distillate", "Other")


def window_extent(fact: DataFrame) -> DataFrame:
    """First and last interval, rows, hours (last - first, at least 1) and days."""
    agg = fact.agg(
        F.min("interval_ts").alias("t0"), F.max("interval_ts").alias("t1"), F.count(F.lit(1)).alias("n_rows")
    )
    secs = F.unix_micros("t1") - F.unix_micros("t0")
    return agg.select(
        "t0", "t1", "n_rows",
        F.greatest(secs / F.lit(3.6e9), F.lit(1.0)).alias("hours"),
        F.greatest(F.bround(secs / F.lit(8.64e10), 0), F.lit(1.0)).cast("int").alias("days"),
    )


def facility_stats(dim: DataFrame, fact: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Per facility of the dimension, idle ones included (n_obs 0, measures NULL)."""
    return facility_activity(dim, fact, cfg).drop("first_interval", "last_interval")


def facility_activity(dim: DataFrame, fact: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """The facility statistics with each facility's first and last interval.

    The fact is aggregated first (partial aggregation map-side), then the
    facility-sized result is joined to the dimension. Grid-wide figures are
    derived from this small table, so they too read the fact once.
    """
    per = fact.groupBy("facility_id").agg(
        F.min("interval_ts").alias("first_interval"),
        F.max("interval_ts").alias("last_interval"),
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("power_mw").alias("avg_power_mw"),
        F.max("power_mw").alias("peak_power_mw"),
        F.sum("energy_mwh").alias("energy_mwh"),
        F.sum("emissions_tco2e").alias("emissions_tco2e"),
    )
    joined = dim.join(bounded(per, cfg), "facility_id", "left")
    return joined.select(
        "facility_code", "facility_name", "network_region", "state", "fueltech_id",
        X.fuel_group("fueltech_id").alias("fuel_group"),
        "fuel_category", "capacity_registered_mw", "lat", "lon",
        F.coalesce(F.col("n_obs"), F.lit(0)).cast("long").alias("n_obs"),
        "avg_power_mw", "peak_power_mw", "energy_mwh", "emissions_tco2e",
        X.safe_ratio("emissions_tco2e", "energy_mwh").alias("intensity"),
        "first_interval", "last_interval",
    )


def capacity_factor(activity: DataFrame) -> DataFrame:
    """energy / (capacity x hours between the grid's first and last interval, at least 1);
    NULL unless capacity > 0 and energy known."""
    # One row per facility: the grid's extent is a window over this catalogue-sized table.
    every = Window.partitionBy()
    micros = F.unix_micros(F.max("last_interval").over(every)) - F.unix_micros(F.min("first_interval").over(every))
    hours = F.greatest(micros / F.lit(3.6e9), F.lit(1.0))
    cap = F.col("capacity_registered_mw")
    return activity.select(
        "facility_code", "capacity_registered_mw", "energy_mwh",
        F.when(cap > 0, F.col("energy_mwh") / (cap * hours)).alias("capacity_factor"),
    )


def fuel_group_mix(fact: DataFrame) -> DataFrame:
    """Energy and emissions per dashboard fuel group, largest energy first."""
    return fact.groupBy(X.fuel_group("fueltech_id").alias("fuel_group")).agg(
        F.sum("energy_mwh").alias("energy_mwh"), F.sum("emissions_tco2e").alias("emissions_tco2e")
    ).orderBy(F.col("energy_mwh").desc_nulls_last(), "fuel_group")


def _share(part: Column, total: Column) -> Column:
    return F.when(total == 0, F.lit(0.0)).otherwise(part / total)


def grid_kpis(stats: DataFrame) -> DataFrame:
    """One row of headline measures, summed from the facility statistics.

    A region counts once one of its facilities has an observation.
    """
    g, energy, active = F.col("fuel_group"), F.col("energy_mwh"), F.col("n_obs") > 0
    agg = stats.agg(
        F.sum(energy).alias("total_energy_mwh"),
        F.sum("emissions_tco2e").alias("total_emissions_tco2e"),
        F.sum(F.when(g.isin(*RENEWABLE_GROUPS), energy)).alias("_ren"),
        F.sum(F.when(g.isin(*FOSSIL_GROUPS), energy)).alias("_fos"),
        F.count_distinct(F.when(active, F.struct("network_region", "state"))).alias("n_regions"),
        F.count(F.lit(1)).alias("n_facilities"),
        F.count_if(active).alias("n_generating"),
        F.count_if(~active).alias("n_idle"),
    )
    e = F.col("total_energy_mwh")
    return agg.select(
        "total_energy_mwh", "total_emissions_tco2e",
        _share(F.col("total_emissions_tco2e"), e).alias("intensity"),
        _share(F.coalesce(F.col("_ren"), F.lit(0.0)), e).alias("renewable_share"),
        _share(F.coalesce(F.col("_fos"), F.lit(0.0)), e).alias("fossil_share"),
        "n_regions", "n_facilities", "n_generating", "n_idle",
    )


def mix_summary(stats: DataFrame) -> DataFrame:
    """Group rows (present groups but Other) plus Renewables and Fossils subtotals,
    with GWh, kt and percent shares of the grid totals."""
    mix = stats.where("n_obs > 0").groupBy("fuel_group").agg(
        F.sum("energy_mwh").alias("energy_mwh"), F.sum("emissions_tco2e").alias("emissions_tco2e"))
    row = lambda label, kind, energy, emissions: F.struct(
        label.alias("label"), F.lit(kind).alias("row_kind"), energy.alias("energy_mwh"), emissions.alias("emissions_tco2e"))
    group = F.when(F.col("fuel_group").isin(*MIX_GROUP_ORDER),
                   row(F.col("fuel_group"), "group", F.col("energy_mwh"), F.col("emissions_tco2e")))
    klass = (F.when(F.col("fuel_group").isin(*RENEWABLE_GROUPS), "Renewables")
             .when(F.col("fuel_group").isin(*FOSSIL_GROUPS), "Fossils"))
    # Both subtotals stand even where no group belongs to them.
    total = lambda label, c: F.coalesce(F.sum(F.when(klass == label, F.col(c))), F.lit(0.0))
    # There are at most nine groups, so all rows of the answer fit one array.
    rows = mix.agg(
        F.sum("energy_mwh").alias("e_tot"), F.sum("emissions_tco2e").alias("m_tot"), F.collect_list(group).alias("groups"),
        F.array(*[row(F.lit(label), "subtotal", total(label, "energy_mwh"), total(label, "emissions_tco2e"))
                  for label in ("Renewables", "Fossils")]).alias("subtotals"),
    ).select("e_tot", "m_tot", F.inline(F.concat("groups", "subtotals")))
    e_tot, m_tot = F.col("e_tot"), F.col("m_tot")
    return rows.select(
        "label", "row_kind",
        (F.col("energy_mwh") / 1000.0).alias("energy_gwh"),
        F.try_divide(F.col("energy_mwh") * 100.0, e_tot).alias("energy_pct"),
        (F.col("emissions_tco2e") / 1000.0).alias("emissions_kt"),
        F.when(m_tot == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("emissions_tco2e") * 100.0, m_tot))
        .alias("emissions_pct"),
    )


def _zero_filled(cells: DataFrame, key: str, value: str) -> DataFrame:
    """(key, fuel_group, value) for every key present x every group present, 0 for gaps.

    The cells are pivoted over the fixed group vocabulary (one row per key),
    unpivoted back, and kept only for groups that occur anywhere. Presence is
    read off the pivoted cells themselves, so the fact is aggregated once.
    """
    known = cells.withColumn(value, F.coalesce(F.col(value), F.lit(0.0)))
    wide = known.groupBy(key).pivot("fuel_group", list(ALL_GROUPS)).agg(F.first(value))
    long = wide.unpivot([key], list(ALL_GROUPS), "fuel_group", value)
    present = F.count(value).over(Window.partitionBy("fuel_group")) > 0
    return long.withColumn("_present", present).where("_present").select(
        key, "fuel_group", F.coalesce(F.col(value), F.lit(0.0)).alias(value)
    )


def hourly_generation(fact: DataFrame) -> DataFrame:
    """GWh per Sydney clock hour and fuel group, signed, zero where a group sent nothing."""
    hour_local = F.date_trunc("hour", F.col("interval_local")).cast("timestamp_ntz")
    cells = fact.groupBy(hour_local.alias("hour_local"), X.fuel_group("fueltech_id").alias("fuel_group")).agg(
        (F.coalesce(F.sum("energy_mwh"), F.lit(0.0)) / 1000.0).alias("gwh")
    )
    return _zero_filled(cells, "hour_local", "gwh")


def generation_extremes(hourly: DataFrame) -> DataFrame:
    """Mean clipped hourly total; solar peak, coal floor and wind peak (0 when absent)."""
    g, v = F.col("fuel_group"), F.col("gwh")
    per_hour = hourly.groupBy("hour_local").agg(
        F.sum(F.greatest(v, F.lit(0.0))).alias("total"),
        F.max(F.when(g == "Solar", v)).alias("solar"),
        F.min(F.when(g == "Coal", v)).alias("coal"),
        F.max(F.when(g == "Wind", v)).alias("wind"),
    )
    return per_hour.agg(
        F.avg("total").alias("avg_total_gw"),
        F.coalesce(F.max("solar"), F.lit(0.0)).alias("solar_max_gw"),
        F.coalesce(F.min("coal"), F.lit(0.0)).alias("coal_min_gw"),
        F.coalesce(F.max("wind"), F.lit(0.0)).alias("wind_max_gw"),
    )


def average_day(fact: DataFrame) -> DataFrame:
    """Energy per Sydney hour of day and group over the dates seen in each cell."""
    cells = fact.groupBy("local_hour", X.fuel_group("fueltech_id").alias("fuel_group")).agg(
        (F.sum("energy_mwh") / F.count_distinct("interval_date")).alias("mwh_per_hour")
    )
    filled = _zero_filled(cells, "local_hour", "mwh_per_hour")
    # At most 24 hours x 9 groups: one small partition computes the day-wide figures.
    every = Window.partitionBy()
    clipped_hour = F.sum(F.greatest(F.col("mwh_per_hour"), F.lit(0.0))).over(Window.partitionBy("local_hour"))
    n_hours = F.size(F.collect_set("local_hour").over(every))
    solar_key = F.when(F.col("fuel_group") == "Solar", F.struct(F.col("mwh_per_hour"), -F.col("local_hour")))
    out = filled.withColumn("_hour_total", clipped_hour).withColumn(
        "_first", F.row_number().over(Window.partitionBy("local_hour").orderBy("fuel_group")) == 1
    )
    return out.select(
        "local_hour", "fuel_group", "mwh_per_hour",
        (F.sum(F.when(F.col("_first"), F.col("_hour_total"))).over(every) / n_hours).alias("avg_total_mwh_h"),
        F.coalesce(F.max_by("local_hour", solar_key).over(every), F.lit(12)).alias("solar_peak_hour"),
    )


def technology_intensity(fact: DataFrame, min_mwh: float = 1000.0) -> DataFrame:
    """Fuels generating more than `min_mwh`, their intensity and its ratio to the grid's."""
    per = fact.groupBy("fueltech_id", X.fuel_group("fueltech_id").alias("fuel_group")).agg(
        F.sum("energy_mwh").alias("energy_mwh"), F.sum("emissions_tco2e").alias("emissions_tco2e")
    )
    # The per-fuel table is tiny; its grand totals are the grid's.
    every = Window.partitionBy()
    e_all, m_all = F.sum("energy_mwh").over(every), F.sum("emissions_tco2e").over(every)
    grid = F.when(e_all == 0, F.lit(0.0)).otherwise(m_all / e_all)
    with_grid = per.withColumn("_grid", grid)
    kept = with_grid.where(F.col("energy_mwh") > min_mwh)
    intensity = F.col("emissions_tco2e") / F.col("energy_mwh")
    return kept.select(
        "fueltech_id", "fuel_group", "energy_mwh", intensity.alias("intensity"),
        F.when(F.col("_grid") != 0, intensity / F.col("_grid")).alias("ratio_to_grid"),
    ).orderBy(F.col("intensity").desc_nulls_last(), "fueltech_id")


def market_stats(stg: DataFrame) -> DataFrame:
    """Means and extremes of demand and price with the earliest time of each extreme."""
    d, p, ts = F.col("demand_mw"), F.col("price_aud_mwh"), F.col("interval_ts")
    return stg.agg(
        F.avg(d).alias("demand_mean"), F.min(d).alias("demand_min"), F.max(d).alias("demand_max"),
        F.avg(p).alias("price_mean"), F.min(p).alias("price_min"), F.max(p).alias("price_max"),
        F.min_by(ts, F.when(d.isNotNull(), F.struct(d, ts))).alias("demand_min_at"),
        F.min_by(ts, F.when(d.isNotNull(), F.struct(-d, ts))).alias("demand_max_at"),
        F.min_by(ts, F.when(p.isNotNull(), F.struct(-p, ts))).alias("price_max_at"),
    )


def region_comparison(region: DataFrame, a: str = "VIC1", b: str = "TAS1") -> DataFrame:
    """Intensity ratio of two regions and the largest producing region."""
    r, i, e = F.col("network_region"), F.col("intensity_tco2e_mwh"), F.col("energy_mwh")
    agg = region.agg(
        F.max(F.when(r == a, i)).alias("_ia"), F.max(F.when(r == b, i)).alias("_ib"),
        F.max(r == a).alias("_ha"), F.max(r == b).alias("_hb"),
        F.min_by(r, F.when(e.isNotNull(), F.struct(-e, r))).alias("top_region"),
        F.max(e).alias("top_energy_mwh"),
    )
    ia, ib = F.col("_ia"), F.col("_ib")
    present = F.coalesce(F.col("_ha"), F.lit(False)) & F.coalesce(F.col("_hb"), F.lit(False))
    ratio = F.when(~present | (ib == 0), F.lit(0.0)).otherwise(ia / ib)
    return agg.select(ratio.cast("double").alias("vic_tas_ratio"), "top_region", "top_energy_mwh")


def top_facilities(stats: DataFrame, metric: str = "energy_mwh", k: int = 15) -> DataFrame:
    """The k facilities with the largest positive metric, ranked 1..k."""
    v = F.col(metric)
    top = stats.where(v > 0).orderBy(v.desc(), "facility_code").limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(v.desc(), F.col("facility_code")))
    return top.select(rank.cast("int").alias("rank"), "facility_code", "facility_name", "fuel_group",
                      v.alias("value"))


def top_share(stats: DataFrame, metric: str = "energy_mwh", k: int = 5) -> DataFrame:
    """Percent of the signed all-facility total held by the k largest values."""
    v = F.col(metric)
    # A rank over one row per facility, bounded by the catalogue.
    place = F.row_number().over(Window.orderBy(v.desc()))
    ranked = stats.where(v.isNotNull()).select(v.alias("v"), place.alias("place"))
    agg = ranked.agg(F.sum(F.when(F.col("place") <= k, F.col("v"))).alias("t"), F.sum("v").alias("a"))
    return agg.select(
        F.lit(metric).alias("metric"), F.lit(k).cast("int").alias("k"),
        F.when(F.col("a") != 0, F.col("t") / F.col("a") * 100.0).alias("share_pct"),
    )


def facility_listing(stats: DataFrame, by: str = "capacity_registered_mw") -> DataFrame:
    """Every facility ranked by the chosen column, largest first, NULLs last.

    A global rank over the facility table: bounded by the catalogue, it fits
    one ordered partition.
    """
    rank = F.row_number().over(Window.orderBy(F.col(by).desc_nulls_last(), F.col("facility_code")))
    return stats.select(rank.cast("int").alias("rank"), "facility_code", "facility_name", "network_region",
                        "fueltech_id", "capacity_registered_mw", "energy_mwh")


def serving_facility_map(stats: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Every facility placed: missing points become the region centroid, others kept as is."""
    lat, lon = F.col("lat"), F.col("lon")
    missing = lat.isNull() | lon.isNull()
    c_lat, c_lon = X.region_centroid("network_region", cfg)
    return stats.select(
        "facility_code", "network_region",
        F.when(missing, c_lat).otherwise(lat).alias("lat"),
        F.when(missing, c_lon).otherwise(lon).alias("lon"),
        F.when(missing, F.lit("region centroid")).otherwise(F.lit("API catalogue")).alias("geocode_source"),
    )


def facility_search(stats: DataFrame, pattern: str = "", regions=(), groups=(), include_idle: bool = True) -> DataFrame:
    """Facilities matching a case-insensitive name regex, region and group lists, idle switch."""
    cond = F.lit(True)
    if pattern:
        cond = cond & F.coalesce(F.col("facility_name").rlike("(?i)" + pattern), F.lit(False))
    if regions:
        cond = cond & F.col("network_region").isin(*regions)
    if groups:
        cond = cond & F.col("fuel_group").isin(*groups)
    if not include_idle:
        cond = cond & (F.col("n_obs") > 0)
    return stats.where(cond).select("facility_code", "facility_name", "network_region", "fuel_group",
                                    "capacity_registered_mw", "n_obs", "energy_mwh")


def selection_totals(selection: DataFrame) -> DataFrame:
    """How many facilities, how many generated, and their registered capacity."""
    return selection.agg(
        F.count(F.lit(1)).alias("n_facilities"),
        F.count_if(F.col("n_obs") > 0).alias("n_generating"),
        F.coalesce(F.sum("capacity_registered_mw"), F.lit(0.0)).alias("capacity_mw"),
    )


def facility_series(fact: DataFrame, code: str | DataFrame) -> DataFrame:
    """One facility's local-time series with its mean power, total emissions and
    whether it emitted at all. `code` is the facility's code, which filters the
    fact directly, or one row that holds it, which is broadcast."""
    if isinstance(code, str):
        rows = fact.where(F.col("facility_code") == code)
    else:
        rows = fact.join(F.broadcast(code.select("facility_code")), "facility_code", "left_semi")
    every = Window.partitionBy("facility_code")
    return rows.select(
        "interval_local", "power_mw", "emissions_tco2e",
        F.avg("power_mw").over(every).alias("avg_power_mw"),
        F.sum("emissions_tco2e").over(every).alias("total_emissions_tco2e"),
        F.coalesce(F.max(F.abs(F.col("emissions_tco2e")) > 0).over(every), F.lit(False)).alias("any_emissions"),
    ).orderBy("interval_local")


def census_stations(census: DataFrame, states=(), fuels=()) -> DataFrame:
    """Census rows filtered by states and fuels, ranked by production (NULLs last)."""
    cond = F.lit(True)
    if states:
        cond = cond & F.col("state").isin(*states)
    if fuels:
        cond = cond & F.col("primary_fuel").isin(*fuels)
    rank = F.row_number().over(Window.orderBy(
        F.col("production_mwh").desc_nulls_last(), F.col("station_name"), F.col("reporting_year")))
    return census.where(cond).select(
        rank.cast("int").alias("rank"), "station_name", "state", "primary_fuel", "grid", "reporting_year",
        "production_mwh", "emissions_tco2e", "intensity_tco2e_mwh",
    )
