"""Time joins between live event times and the market series.

Spark has no public as-of or range join, and a range condition alone plans as
a nested loop. Both joins here are bucketed equi-joins: each side is keyed by
the time buckets it covers (days for the as-of ranges, hours for the trailing
window), joined on the bucket, then filtered exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def market_asof(probes: DataFrame, market: DataFrame) -> DataFrame:
    """For each probe time, the last market row at or before it (region ignored).

    Several regions at one time resolve to the greatest region name. Each
    market time is valid until the next one; the last stays valid through the
    latest probe. Ranges are exploded into the UTC days they touch and joined
    to the probe's day, so the join is an equi-join plus a range filter.
    """
    per_ts = market.groupBy("interval_ts").agg(
        F.max_by(F.struct("network_region", "price", "demand"), "network_region").alias("m")
    )
    # One row per market interval: the ordered window runs over that small table.
    nxt = F.lead("interval_ts").over(Window.orderBy("interval_ts"))
    last_probe = probes.agg(F.max("probe_ts").alias("p")).scalar()
    ranges = per_ts.select(
        F.col("interval_ts").alias("market_ts"), "m", nxt.alias("valid_to"),
    ).select(
        "*",
        F.explode(F.sequence(
            F.to_date("market_ts"),
            F.greatest(F.to_date("market_ts"), F.to_date(F.coalesce(F.col("valid_to"), last_probe))),
        )).alias("day"),
    )
    p = probes.select("probe_ts", F.to_date("probe_ts").alias("day"))
    joined = p.join(
        ranges,
        (p["day"] == ranges["day"]) & (p["probe_ts"] >= ranges["market_ts"])
        & (ranges["valid_to"].isNull() | (p["probe_ts"] < ranges["valid_to"])),
        "left",
    )
    return joined.select(
        "probe_ts", "market_ts",
        F.col("m.network_region").alias("network_region"), F.col("m.price").alias("price"),
        F.col("m.demand").alias("demand"),
    )


def market_trailing(probes: DataFrame, market: DataFrame, hours: int = 6) -> DataFrame:
    """All market rows with interval_ts in [probe - hours, probe], both ends inclusive.

    Each probe is exploded into the hour buckets its window touches (hours + 1
    of them) and equi-joined to the market rows of those hours.
    """
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    start = F.col("probe_ts") - span
    p = probes.select(
        "probe_ts",
        F.explode(F.sequence(
            F.unix_seconds(F.date_trunc("hour", start)),
            F.unix_seconds(F.date_trunc("hour", F.col("probe_ts"))),
            F.lit(3600).cast("long"),
        )).alias("bucket"),
    )
    m = market.select("*", F.unix_seconds(F.date_trunc("hour", "interval_ts")).alias("bucket"))
    joined = p.join(m, "bucket").where(
        (F.col("interval_ts") >= F.col("probe_ts") - span) & (F.col("interval_ts") <= F.col("probe_ts"))
    )
    return joined.select("probe_ts", "interval_ts", "network_region", "price", "demand")


def held_values(probes: DataFrame, records: DataFrame, keys: list[str]) -> DataFrame:
    """Every probe with the `record` of the same keys that is in force at its `ts`: the last at or before it, else NULL.

    `records` has at most one row per keys and `ts`, with a non-null `record`. Rows
    meet by keys and UTC day, and one more join brings in what each day starts with,
    so no task needs more than one day of a key.
    """
    day = F.to_date("ts").alias("day")
    named = [c for c in probes.columns if c not in (*keys, "ts")]
    both = probes.select(*keys, "ts", day, F.struct(*named).alias("probe")).unionByName(
        records.select(*keys, "ts", day, "record"), allowMissingColumns=True)
    # A record of the same instant comes first.
    order = ["ts", F.col("probe").isNotNull()]
    within = Window.partitionBy(*keys, "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    held = both.select(*keys, "ts", "day", "probe", F.last("record", ignorenulls=True).over(within).alias("today")).where("probe is not null")
    days = both.groupBy(*keys, "day").agg(F.max_by("record", F.when(F.col("record").isNotNull(), F.col("ts"))).alias("last"))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "day", F.last("last", ignorenulls=True).over(before).alias("carried"))
    return held.join(carried, [*keys, "day"]).select(*keys, "ts", "probe.*", F.coalesce("today", "carried").alias("record"))
