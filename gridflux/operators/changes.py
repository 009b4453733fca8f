"""Change-only extracts of the contract and the messages of the live feed.

A facility's rows are compared with its previous row through a window
partitioned by facility and ordered by time. The contract holds one row per
(interval, facility), so a partition holds at most one row per interval of the
range, however many units or readings the facility has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, GridConfig
from gridflux.functions import expressions as X
from gridflux.operators.warehouse import gapless_ids
from gridflux.sources.schemas import CONTRACT_COLUMNS


def _differs(prev: Column, cur: Column) -> Column:
    """Exact, NULL-aware difference: NULL equals NULL and differs from any number."""
    return ~prev.eqNullSafe(cur)


def flag_changes(contract: DataFrame) -> DataFrame:
    """The contract with `changed`: first row of a facility, or power or emissions differ."""
    w = Window.partitionBy("facility_code").orderBy("interval_ts")
    prev = F.lag(F.struct("power_mw", "emissions_tco2e")).over(w)
    first = F.row_number().over(w) == 1
    changed = first | _differs(prev["power_mw"], F.col("power_mw")) | _differs(
        prev["emissions_tco2e"], F.col("emissions_tco2e"))
    return contract.withColumn("changed", changed)


def changed_rows(contract: DataFrame) -> DataFrame:
    return flag_changes(contract).where("changed").select(*CONTRACT_COLUMNS)


def change_summary(contract: DataFrame) -> DataFrame:
    """Per interval: rows emitted and skipped by the change-only feed, running total emitted."""
    per = flag_changes(contract).groupBy("interval_ts").agg(
        F.count_if("changed").alias("emitted"), F.count_if(~F.col("changed")).alias("skipped")
    )
    # One row per interval: the running total is a window over that small table.
    running = Window.orderBy("interval_ts").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("interval_ts", "emitted", "skipped", F.sum("emitted").over(running).alias("running_emitted"))


def change_summary_by_region(contract: DataFrame) -> DataFrame:
    """Per interval and region: rows emitted and skipped by the change-only feed."""
    return flag_changes(contract).groupBy("interval_ts", "network_region").agg(
        F.count_if("changed").alias("emitted"), F.count_if(~F.col("changed")).alias("skipped"))


def facility_gaps(contract: DataFrame, facilities: DataFrame, start, end, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Each facility's unbroken stretches of [start, end) without a reading.

    A stretch lies between two neighbouring readings, so the window's edges join
    the readings as marks and no row per missing interval is ever made.
    """
    step = cfg.interval_minutes * 60
    place = F.floor((F.unix_seconds("interval_ts") - F.unix_seconds(F.lit(start))) / step)
    length = int((end - start).total_seconds()) // step
    seen = contract.select("facility_code", place.alias("place")).where((F.col("place") >= 0) & (F.col("place") < length))
    edges = facilities.select("facility_code").distinct()
    marks = seen.join(edges, "facility_code", "left_semi").distinct().union(
        edges.select("facility_code", F.explode(F.array(F.lit(-1), F.lit(length)).cast("array<bigint>"))))
    before = F.lag("place").over(Window.partitionBy("facility_code").orderBy("place"))
    at = lambda place: F.timestamp_seconds(F.unix_seconds(F.lit(start)) + place * step)
    return marks.withColumn("before", before).where("place > before + 1").select(
        "facility_code", at(F.col("before") + 1).alias("gap_start"), at(F.col("place")).alias("gap_end"),
        (F.col("place") - F.col("before") - 1).alias("n_intervals"))


def encode_events(contract: DataFrame, published_at: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Contract rows as 13-field JSON messages; missing values are explicit nulls."""
    msg = F.struct(
        X.iso_utc_text("interval_ts").alias("event_time"),
        "facility_code", "facility_name",
        F.lit(cfg.network_default).alias("network_id"),
        "network_region", "fueltech_id", "capacity_registered_mw", "lat", "lon", "power_mw", "emissions_tco2e",
        F.lit(f"{cfg.interval_minutes}m").alias("interval"),
        F.lit(published_at).alias("published_at"),
    )
    return contract.select("interval_ts", "facility_code",
                           F.to_json(msg, {"ignoreNullFields": "false"}).alias("value"))


def resume_mark(marks: DataFrame) -> Column:
    """The saved resume mark as a scalar: last_event_ts of the latest save, parsed; NULL if unreadable."""
    latest = marks.agg(F.max_by("last_event_ts", "saved_seq").alias("t"))
    return latest.select(X.parse_instant("t")).scalar()


def number_in_order(rows: DataFrame, name: str, max_intervals: int, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Gapless 1..n in (interval_ts, facility_code) order, numbered per interval."""
    return gapless_ids(rows, F.col("interval_ts"), ["facility_code"], name, 0, cfg, max_intervals)


def new_since_mark(contract: DataFrame, marks: DataFrame, max_intervals: int, limit: int | None = None,
                   cfg: GridConfig = DEFAULT) -> DataFrame:
    """Rows strictly after the resume mark, numbered in publishing order, optionally the first `limit`."""
    mark = resume_mark(marks)
    new = contract.where(mark.isNull() | (F.col("interval_ts") > mark))
    numbered = number_in_order(new, "seq", max_intervals, cfg)
    if limit is not None:
        numbered = numbered.where(F.col("seq") <= limit)
    return numbered.select("seq", *CONTRACT_COLUMNS)


def change_feed(new_rows: DataFrame, published_at: str, max_intervals: int, cfg: GridConfig = DEFAULT) -> DataFrame:
    """The change-only messages of the new rows, numbered in publishing order."""
    changed = changed_rows(new_rows.select(*CONTRACT_COLUMNS))
    encoded = encode_events(changed, published_at, cfg)
    numbered = number_in_order(encoded, "seq", max_intervals, cfg)
    return numbered.select("seq", "interval_ts", "facility_code", "value")
