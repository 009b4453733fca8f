"""From the landed catalogue and series to the facility-by-interval contract.

The catalogue is small (one row per unit) and is broadcast after a size check;
the readings are the big input and flow through one partial-then-final
aggregation keyed by (interval, facility), so a facility with very many units
is summed map-side before anything shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, GridConfig
from gridflux.functions import expressions as X
from gridflux.functions.joins import bounded
from gridflux.sources.schemas import CONTRACT_COLUMNS

# Sums of this type are exact and so do not depend on their order.
EXACT_SUM = "decimal(28,18)"
# So are sums of whole millionths, which cost far less. Values below this bound can
# be added up some ninety million times before a long is full.
MILLIONTHS_BELOW = 1e5


def catalogue_units(raw: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """The units of the catalogue without their emission factors."""
    return listed_units(raw, cfg).drop("emissions_factor_co2")


def listed_units(raw: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """One row per unit of each catalogue record; records without units keep one row.

    The code falls back from `code` to `facility_code` (empty counts as
    missing; records with neither are dropped). Coordinates come from the first
    non-missing of the alternative keys, where 0 counts as missing.
    """
    loc = F.col("location")
    code = F.coalesce(X.blank_to_null("code"), X.blank_to_null("facility_code"))
    lat = F.coalesce(X.zero_to_null(loc["lat"]), loc["latitude"])
    lon = F.coalesce(X.zero_to_null(loc["lng"]), X.zero_to_null(loc["longitude"]), loc["lon"])
    records = raw.select(
        "record_pos",
        code.alias("facility_code"),
        F.col("name").alias("facility_name"),
        F.coalesce(X.blank_to_null("network_id"), F.lit(cfg.network_default)).alias("network_id"),
        "network_region",
        lat.alias("lat"),
        lon.alias("lon"),
        "units",
    ).where(F.col("facility_code").isNotNull())
    u = F.col("unit")
    return records.select(
        "*", F.posexplode_outer("units").alias("unit_pos", "unit")
    ).select(
        "record_pos",
        F.col("unit_pos").cast("int").alias("unit_pos"),
        "facility_code",
        "facility_name",
        "network_id",
        "network_region",
        "lat",
        "lon",
        u["code"].alias("unit_code"),
        u["fueltech_id"].alias("fueltech_id"),
        u["status_id"].alias("status_id"),
        u["capacity_registered"].alias("capacity_registered_mw"),
        u["dispatch_type"].alias("dispatch_type"),
        u["emissions_factor_co2"].alias("emissions_factor_co2"),
    )


def operating_facilities(units: DataFrame) -> DataFrame:
    """Codes with a unit whose status is operating (any case), empty or unknown."""
    status = F.lower(F.col("status_id"))
    ok = status.isNull() | (status == "") | (status == "operating")
    return units.where(ok).select("facility_code").distinct()


def _order_key() -> F.Column:
    return F.struct(F.col("record_pos"), F.coalesce(F.col("unit_pos"), F.lit(-1)))


def unit_facility_map(units: DataFrame, *more: str) -> DataFrame:
    """unit_code -> facility_code, and `more` columns, of its first catalogue listing."""
    first = F.min_by(F.struct("facility_code", *more), _order_key()).alias("first")
    known = units.where(F.col("unit_code").isNotNull() & F.col("facility_code").isNotNull())
    return known.groupBy("unit_code").agg(first).select("unit_code", "first.*")


def point_unit() -> F.Column:
    """The unit code of a series: from the result's columns, else its name after the first underscore."""
    rc = F.col("result_columns")
    after = F.when(F.instr("result_name", "_") > 0, F.expr("substr(result_name, instr(result_name, '_') + 1)"))
    return F.coalesce(X.blank_to_null(rc["unit_code"]), X.blank_to_null(rc["unit"]), X.blank_to_null(after))


def usable_point() -> F.Column:
    """Whether a delivered point has two elements and a value."""
    p = F.col("point")
    return F.coalesce((F.size(p) >= 2) & F.get(p, 1).isNotNull(), F.lit(False))


def series_points(readings: DataFrame) -> DataFrame:
    """Usable points of landed series with a unit code: (interval_text, unit_code, metric, value_text)."""
    return readings.where(usable_point()).select(
        F.get("point", 0).alias("interval_text"), point_unit().alias("unit_code"), F.col("block_metric").alias("metric"),
        F.get("point", 1).alias("value_text"),
    ).where("unit_code is not null")


def raw_observations(readings: DataFrame, units: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Long readings attributed to facilities; points of unknown units are dropped."""
    mapping = bounded(unit_facility_map(units), cfg)
    return series_points(readings).join(mapping, "unit_code", "inner").select(
        "interval_text", "facility_code", "unit_code", "metric", "value_text"
    )


def unmapped_units(readings: DataFrame, units: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Distinct unit codes of usable points that no catalogue unit carries."""
    known = bounded(unit_facility_map(units).select("unit_code"), cfg)
    return series_points(readings).select("unit_code").join(known, "unit_code", "left_anti").distinct()


def facility_attributes(units: DataFrame) -> DataFrame:
    """One attribute row per facility: first non-null name, region and point per
    column, modal fuel (ties to the smallest name), summed capacity (0 if none)."""
    key = _order_key()

    def first_non_null(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), key)).alias(c)

    return units.groupBy("facility_code").agg(
        first_non_null("facility_name"),
        first_non_null("network_region"),
        F.mode("fueltech_id", deterministic=True).alias("fueltech_id"),
        F.coalesce(F.sum("capacity_registered_mw"), F.lit(0.0)).alias("capacity_registered_mw"),
        first_non_null("lat"),
        first_non_null("lon"),
    )


def geocode(facilities: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """State and validated coordinates: points outside the box, or incomplete,
    become the region centroid (NULL for unknown regions)."""
    valid = X.in_box("lat", "lon", cfg)
    c_lat, c_lon = X.region_centroid("network_region", cfg)
    return facilities.select(
        "*",
        X.region_state("network_region", cfg).alias("state"),
        F.when(valid, F.col("lat")).otherwise(c_lat).alias("geo_lat"),
        F.when(valid, F.col("lon")).otherwise(c_lon).alias("geo_lon"),
        F.when(valid, F.lit("api")).otherwise(F.lit("region_centroid")).alias("geocode_source"),
    )


def geocoded_facilities(facilities: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    return geocode(facilities, cfg).select(
        "facility_code", "network_region", "state",
        F.col("geo_lat").alias("lat"), F.col("geo_lon").alias("lon"), "geocode_source",
    )


def metric_column(name, cfg: GridConfig = DEFAULT) -> F.Column:
    """The contract column that a landed metric name feeds, NULL for other metrics."""
    aliases = F.create_map(*[x for k, v in cfg.metric_aliases.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(aliases, F.lower(name))


def facility_readings(long: DataFrame, start, end, cfg: GridConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings in [start, end): (interval_ts, facility_code, metric, value) and the columns to `keep`.

    Bad timestamps, values and unknown metrics are dropped here, before any
    shuffle, so the later aggregation only sees rows it keeps.
    """
    typed = F.struct(
        X.parse_instant("interval_text").alias("interval_ts"),
        F.col("facility_code"),
        metric_column("metric", cfg).alias("metric"),
        X.read_number("value_text").alias("value"),
        *keep,
    )
    # The one-element `inline` evaluates the parse once per reading: filters on
    # generated columns stay above the generator, where Catalyst would
    # otherwise copy the parse into every pushed-down predicate.
    return long.select(F.inline(F.array(typed))).where(
        (F.col("interval_ts") >= F.lit(start))
        & (F.col("interval_ts") < F.lit(end))
        & X.finite("value")
        & F.col("metric").isNotNull()
        & F.col("facility_code").isNotNull()
    )


def exact_totals(readings: DataFrame) -> DataFrame:
    """Units summed to facilities, one row per interval and facility, in a form that can be added up further.

    Repeated points are added, not deduplicated. Values are summed as decimals, so
    a total is the same however its readings are split across partitions or
    arrive; change detection compares totals exactly. Values of up to six decimal
    places, nearly all, are counted in whole millionths instead. The rare value that
    the decimal type cannot hold without loss is summed apart, as a double.
    """
    value = F.col("value")
    millionths = F.rint(value * 1e6)
    short = (F.abs(value) < MILLIONTHS_BELOW) & (millionths / 1e6 == value)
    exact = value.try_cast(EXACT_SUM)
    fits = F.coalesce(exact.cast("double") == value, F.lit(False))
    parts = (("millionths", short, millionths.cast("long")), ("exact", ~short & fits, exact), ("rest", ~short & ~fits, value))
    return readings.groupBy("interval_ts", "facility_code").agg(*[
        F.sum(F.when((F.col("metric") == metric) & held, part)).alias(f"{metric}_{name}")
        for metric in ("power_mw", "emissions_tco2e") for name, held, part in parts])


def add_totals(totals: DataFrame) -> DataFrame:
    """Exact totals of several deliveries added up."""
    sums = [c for c in totals.columns if c.endswith(("_millionths", "_exact", "_rest"))]
    return totals.groupBy("interval_ts", "facility_code").agg(*[F.sum(c).alias(c) for c in sums])


def facility_intervals(totals: DataFrame) -> DataFrame:
    """Power and emissions from exact totals, converted to doubles once; a metric without a reading is NULL."""
    def total(metric: str) -> F.Column:
        millionths, exact, rest = (F.col(f"{metric}_{part}") for part in ("millionths", "exact", "rest"))
        short = (millionths.cast("decimal(19,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast("decimal(31,18)")
        long = exact.cast("decimal(37,18)")
        # Below 2**53 the count is a double without loss, and one division rounds as the decimal would.
        held = F.when(exact.isNull() & (F.abs(millionths) < 1 << 53), millionths.cast("double") / 1e6).otherwise(
            F.coalesce(short + long, short, long).cast("double"))
        return F.coalesce(held + rest, held, rest).alias(metric)

    return totals.select("interval_ts", "facility_code", total("power_mw"), total("emissions_tco2e"))


def contract_dimension(units: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Per-facility contract attributes: rolled-up names and fuel, geocoded point."""
    geo = geocode(facility_attributes(units), cfg)
    return geo.select(
        "facility_code", "facility_name", "network_region", "fueltech_id", "capacity_registered_mw",
        F.col("geo_lat").alias("lat"), F.col("geo_lon").alias("lon"),
    )


def consolidate(long: DataFrame, units: DataFrame, start=None, end=None, cfg: GridConfig = DEFAULT) -> DataFrame:
    """The facility-by-interval contract, in contract column order (unsorted)."""
    start = cfg.window_start if start is None else start
    end = cfg.window_end if end is None else end
    return contract_rows(exact_totals(facility_readings(long, start, end, cfg)), units, cfg)


def contract_rows(totals: DataFrame, units: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Exact totals as contract rows, with the attributes of their facilities."""
    dim = bounded(contract_dimension(units, cfg), cfg)
    return facility_intervals(totals).join(dim, "facility_code", "left").select(*CONTRACT_COLUMNS)


def market_wide(raw: DataFrame) -> DataFrame:
    """Market points pivoted to (interval, region) with mean price and demand.

    The result's metric overrides the block's; a series without a region is
    network-wide ('NEM'). Missing values (NaN, text) do not count.
    """
    rc = F.col("result_columns")
    p = F.col("point")
    metric = F.coalesce(X.blank_to_null("result_metric"), F.col("block_metric"))
    region = F.coalesce(X.blank_to_null(rc["network_region"]), X.blank_to_null(rc["region"]), F.lit("NEM"))
    points = raw.where(p.isNotNull() & (F.size(p) >= 2) & F.get(p, 1).isNotNull()).select(
        X.parse_instant(F.get(p, 0)).alias("interval_ts"),
        region.alias("network_region"),
        metric.alias("metric"),
        X.parse_number(F.get(p, 1)).alias("value"),
    ).where(
        F.col("interval_ts").isNotNull() & F.col("value").isNotNull() & F.col("metric").isin("price", "demand")
    )
    m, v = F.col("metric"), F.col("value")
    return points.groupBy("interval_ts", "network_region").agg(
        F.avg(F.when(m == "price", v)).alias("price"),
        F.avg(F.when(m == "demand", v)).alias("demand"),
    )
