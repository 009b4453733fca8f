"""The star schema: fuel and facility dimensions and the observation fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, GridConfig
from gridflux.functions import expressions as X
from gridflux.functions.joins import bounded


def gapless_ids(df: DataFrame, bucket: Column, order: list[str], name: str, offset: Column | int = 0,
                cfg: GridConfig = DEFAULT, max_buckets: int | None = None) -> DataFrame:
    """Number rows 1..n (plus `offset`) without gaps in `order`.

    `bucket` must be monotone in `order` (every row of a smaller bucket comes
    first). Rows are numbered inside their bucket, which shuffles on the bucket
    only; the per-bucket counts (one row per bucket, so as small as the number
    of buckets) give each bucket its starting offset. No window ever sees the
    whole table in one partition. `max_buckets`, when known, bounds the offset
    table, which is then broadcast if small; else Spark decides by its size.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # A running sum over the small bucket table; its single partition holds one
    # row per bucket, not the fact.
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_bucket").orderBy(*order)
    numbered = tagged.withColumn("_rn", F.row_number().over(within))
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return (
        numbered.join(offsets if max_buckets is None else bounded(offsets, cfg, max_buckets), "_bucket")
        .withColumn(name, (off + F.col("_start") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_start", "_rn")
    )


def interval_count(start, end, cfg: GridConfig = DEFAULT) -> int:
    """Number of intervals in [start, end); bounds any per-interval table of a trimmed fact."""
    return int((end - start).total_seconds() // (cfg.interval_minutes * 60)) + 1


def fuel_type_table(attrs: DataFrame) -> DataFrame:
    """Distinct modal fuels numbered 1..n by name, with renewable flag and category.

    The fuel vocabulary is tiny and bounded, so one ordered window over it is cheap.
    """
    fuels = attrs.where(F.col("fueltech_id").isNotNull()).select(F.col("fueltech_id").alias("fuel_name")).distinct()
    return fuels.select(
        F.row_number().over(Window.orderBy("fuel_name")).cast("int").alias("fuel_id"),
        "fuel_name",
        X.is_renewable("fuel_name").alias("is_renewable"),
        X.fuel_category("fuel_name").alias("category"),
    )


def facility_table(attrs: DataFrame, fuels: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Facility dimension: ids 1..n in code order, state, fuel id, point geometry."""
    fuel_ids = bounded(fuels.select(F.col("fuel_name").alias("fueltech_id"), "fuel_id"), cfg)
    joined = attrs.join(fuel_ids, "fueltech_id", "left")
    # Codes bucket by their first two characters, which is monotone in code order.
    numbered = gapless_ids(joined, F.substring("facility_code", 1, 2), ["facility_code"], "facility_id", cfg=cfg,
                           max_buckets=cfg.dimension_rows)
    lat, lon = F.col("lat"), F.col("lon")
    return numbered.select(
        F.col("facility_id").cast("int").alias("facility_id"),
        "facility_code",
        "facility_name",
        X.region_state("network_region", cfg).alias("state"),
        "network_region",
        F.lit(True).alias("grid_connected"),
        "lat",
        "lon",
        F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat"))).alias("geom"),
        "fuel_id",
        "capacity_registered_mw",
        F.lit(None).cast("int").alias("corporation_id"),
    )


def geom_wkt(df: DataFrame) -> Column:
    """WKT text of the point geometry, e.g. for export to a spatial store."""
    g = df["geom"]
    return F.when(g.isNotNull(), F.format_string("POINT (%s %s)", g["lon"], g["lat"]))


def observations(contract: DataFrame, facilities: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Contract rows keyed by facility id (unknown facilities dropped), without ids."""
    ids = bounded(facilities.select("facility_code", "facility_id"), cfg)
    return contract.join(ids, "facility_code", "inner").select(
        "facility_id", "facility_code", "interval_ts", "power_mw", "emissions_tco2e"
    )


def observation_table(contract: DataFrame, facilities: DataFrame, offset: Column | int = 0,
                      cfg: GridConfig = DEFAULT, max_intervals: int | None = None) -> DataFrame:
    """The observation fact with gapless obs_id in (interval, facility code) order.

    Rows are numbered per interval; the offsets table has one row per interval,
    at most `max_intervals` (by default the configured window's interval count).
    """
    if max_intervals is None:
        max_intervals = interval_count(cfg.window_start, cfg.window_end, cfg)
    obs = observations(contract, facilities, cfg)
    numbered = gapless_ids(obs, F.col("interval_ts"), ["facility_code"], "obs_id", offset, cfg, max_intervals)
    return numbered.select("obs_id", "facility_id", "interval_ts", "power_mw", "emissions_tco2e")
