"""Accounts of the landed data: what became of every point, and whether units, feed and batch agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, GridConfig
from gridflux.functions import expressions as X
from gridflux.functions.joins import bounded
from gridflux.operators import ingest
from gridflux.operators.timejoin import held_values

#: Megawatts below which two readings of one facility count as the same.
SAME_MW = 1e-6


def reading_ledger(readings: DataFrame, named: F.Column, units: DataFrame, start, end, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Points per landed file and outcome: used, repeated, or the first reason to leave them out.

    `readings` are all landed points and `named` says which files belong to the
    window. Of points of one file with the same unit, metric and instant one is
    used and the others are repeated; they are added into the contract all the
    same. The counts of a file add up to its points.
    """
    known = ingest.unit_facility_map(units)
    points = readings.select(
        "batch_file", named.alias("named"), ingest.usable_point().alias("usable"), ingest.point_unit().alias("unit_code"),
        F.get("point", 0).alias("time_text"), F.get("point", 1).alias("value_text"), F.col("block_metric").alias("metric_text"))
    points = points.join(bounded(known, cfg), "unit_code", "left")
    # Parsed behind a one-element generator, so that each text is read once.
    typed = F.struct("batch_file", "named", "usable", "unit_code", "facility_code", X.parse_instant("time_text").alias("ts"),
                     X.read_number("value_text").alias("value"), ingest.metric_column("metric_text", cfg).alias("metric"))
    ts = F.col("ts")
    outcome = (
        F.when(~F.coalesce(F.col("named"), F.lit(False)), "other_window")
        .when(~F.col("usable"), "bad_point")
        .when(F.col("unit_code").isNull(), "no_unit")
        .when(F.col("facility_code").isNull(), "unknown_unit")
        .when(ts.isNull(), "bad_time")
        .when((ts < F.lit(start)) | (ts >= F.lit(end)), "outside_window")
        .when(~X.finite("value"), "bad_value")
        .when(F.col("metric").isNull(), "other_metric")
    )
    judged = points.select(F.inline(F.array(typed))).select("batch_file", outcome.alias("outcome"), "unit_code", "metric", "ts")
    counts = points_by_block(judged, cfg)
    kinds = F.when(F.col("outcome").isNotNull(), F.array(F.struct("outcome", "n"))).otherwise(F.array(
        F.struct(F.lit("used").alias("outcome"), F.col("used").alias("n")),
        F.struct(F.lit("repeated").alias("outcome"), (F.col("n") - F.col("used")).alias("n"))))
    return counts.select("batch_file", F.inline(kinds)).where("n > 0").groupBy("batch_file", "outcome").agg(F.sum("n").alias("n_points"))


def points_by_block(judged: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Points per file and outcome, accepted ones (without outcome) by series and block of 64 intervals.

    `used` counts different instants by one bit for each interval, so a series takes
    one row for five hours, not one a point. An instant between intervals has a row of its own.
    """
    accepted, step, micros = F.col("outcome").isNull(), cfg.interval_minutes * 60_000_000, F.unix_micros("ts")
    interval = F.floor(micros / step).cast("long")
    between = F.when(micros % step != 0, micros).alias("between")
    place = F.when(accepted, F.struct("unit_code", "metric", F.shiftright(interval, 6).alias("block"), between)).alias("place")
    bit = F.when(accepted, F.call_function("shiftleft", F.lit(1).cast("long"), interval.bitwiseAND(F.lit(63)).cast("int")))
    return judged.groupBy("batch_file", "outcome", place).agg(
        F.count("*").alias("n"), F.bit_count(F.bit_or(bit)).cast("long").alias("used"))


def emissions_audit(points: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Reported emissions per facility beside those that its units' output and emission factors suggest.

    `points` are accepted readings of single units with `emissions_factor_co2`.
    """
    value, factor = F.col("value"), F.col("emissions_factor_co2")
    modelled = F.when(F.col("metric") == "power_mw", X.clip0(value) * F.lit(cfg.hours_per_interval) * factor)
    return points.groupBy("facility_code").agg(
        F.sum(modelled).alias("modelled_tco2e"),
        F.sum(F.when(F.col("metric") == "emissions_tco2e", value)).alias("reported_tco2e"),
    ).withColumn("ratio", X.safe_ratio("reported_tco2e", "modelled_tco2e"))


def feed_reconciliation(decoded: DataFrame, contract: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Per facility, the power that the change-only feed holds at each contract interval against the contract's own.

    A message holds until the facility's next event time; of several for one event
    time the last to arrive counts, so the result does not depend on how late or in
    what pieces the feed came.
    """
    sent = decoded.groupBy("facility_code", F.col("event_time").alias("ts")).agg(
        F.count("*").alias("n"), F.max_by(F.struct("power_mw"), "arrival_seq").alias("record"))
    messages = sent.groupBy("facility_code").agg(F.sum("n").alias("n_messages"))
    batch = contract.select("facility_code", F.col("interval_ts").alias("ts"), F.col("power_mw").alias("batch"))
    held = held_values(batch, sent.where("ts is not null").select("facility_code", "ts", "record"), ["facility_code"])
    feed = F.col("record.power_mw")
    both = F.col("batch").isNotNull() & feed.isNotNull()
    gap = F.abs(F.col("batch") - feed)
    hours = F.lit(cfg.hours_per_interval)
    compared = held.groupBy("facility_code").agg(
        F.count_if(both).alias("n_compared"), (F.sum(F.when(both, feed)) * hours).alias("feed_mwh"),
        (F.sum(F.when(both, F.col("batch"))) * hours).alias("batch_mwh"),
        F.avg(F.when(both, F.when(gap < SAME_MW, 0.0).otherwise(gap))).alias("mean_abs_diff_mw"))
    none = F.lit(0).cast("bigint")
    return messages.join(compared, "facility_code", "full").select(
        "facility_code", F.coalesce("n_messages", none).alias("n_messages"), F.coalesce("n_compared", none).alias("n_compared"),
        "feed_mwh", "batch_mwh", "mean_abs_diff_mw")
