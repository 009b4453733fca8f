"""Forecasts of five-minute series from what they did at the same time of earlier days."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, GridConfig

#: Days looked back on, and the last of them on which the width of the surroundings is tried out.
DAYS, TRIAL_DAYS = 7, 2
#: How many intervals before and after the time of day may count as the same time.
WIDTHS = (0, 3, 6, 12)


def network_series(fact: DataFrame, stg_market: DataFrame) -> DataFrame:
    """(series, ts, value): the network's price, and its emissions per megawatt-hour."""
    energy = F.sum("energy_mwh")
    intensity = fact.groupBy(F.col("interval_ts").alias("ts")).agg(F.when(energy > 0, F.sum("emissions_tco2e") / energy).alias("value"))
    price = stg_market.where("network_region = 'NEM'").select(F.col("interval_ts").alias("ts"), F.col("price_aud_mwh").alias("value"))
    return price.withColumn("series", F.lit("price")).unionByName(intensity.withColumn("series", F.lit("intensity"))).where("value is not null")


def day_ahead(spark: SparkSession, series: DataFrame, cutoff: datetime, cfg: GridConfig = DEFAULT) -> DataFrame:
    """(series, ts, forecast, width) for each interval of the day from `cutoff`, from earlier values only.

    A forecast is the median of the values at the same time of the last DAYS days,
    those within `width` intervals of it included. A median shrugs off price spikes.
    The width is fitted for each series: the one that would have foretold the last
    TRIAL_DAYS days best, each from the days before it. A series without any value at
    a time falls back on its median, and one without values on 0.
    """
    step = timedelta(minutes=cfg.interval_minutes)
    known = series.where(F.col("ts") < F.lit(cutoff))
    slots = spark.range(int(timedelta(days=1) / step)).select(F.col("id").cast("int").alias("slot"))
    origins = F.explode(F.array(*[F.lit(cutoff - timedelta(days=d)) for d in range(TRIAL_DAYS + 1)])).alias("origin")
    minutes = lambda count: F.make_dt_interval(mins=count * cfg.interval_minutes)
    names = spark.createDataFrame([("price",), ("intensity",)], "series string")
    targets = slots.select("slot", origins).withColumn("ts", F.col("origin") + minutes(F.col("slot"))).crossJoin(F.broadcast(names))

    # Each target meets at most DAYS * (2 * width + 1) values, by their exact times.
    days, around = F.explode(F.sequence(F.lit(1), F.lit(DAYS))), F.explode(F.sequence(F.lit(-max(WIDTHS)), F.lit(max(WIDTHS))))
    wanted = targets.withColumn("day", days).withColumn("away", around).withColumn(
        "past_ts", F.col("ts") - F.make_dt_interval(days=F.col("day")) + minutes(F.col("away"))).where("past_ts < origin")
    past = known.select("series", F.col("ts").alias("past_ts"), F.col("value").alias("past"))
    medians = F.array(*[F.struct(F.lit(w).alias("width"), F.median(F.when(F.abs("away") <= w, F.col("past"))).alias("forecast")) for w in WIDTHS])
    told = wanted.join(past, ["series", "past_ts"], "left").groupBy("series", "origin", "ts").agg(medians.alias("told")).select(
        "series", "origin", "ts", F.inline("told"))

    trial = told.join(known, ["series", "ts"]).groupBy("series", "width").agg(F.avg(F.abs(F.col("forecast") - F.col("value"))).alias("error"))
    best = trial.where("error is not null").groupBy("series").agg(F.min_by("width", F.struct("error", "width")).alias("best"))
    usual = known.groupBy("series").agg(F.percentile_approx("value", 0.5).alias("usual"))
    ahead = told.where(F.col("origin") == F.lit(cutoff)).join(best, "series", "left").where(
        F.col("width") == F.coalesce("best", F.lit(WIDTHS[0])))
    return ahead.join(usual, "series", "left").select("series", "ts", F.coalesce("forecast", "usual", F.lit(0.0)).alias("forecast"), "width")


def load_shift(told: DataFrame, series: DataFrame) -> DataFrame:
    """Both forecasts side by side with what came, and whether load should move there: where both are below their day's mean."""
    both = told.join(series, ["series", "ts"], "left").groupBy(F.col("ts").alias("interval_ts")).agg(*[
        F.max(F.when(F.col("series") == name, F.col(column))).alias(f"{name}_{kind}")
        for column, kind in (("forecast", "forecast"), ("value", "actual")) for name in ("price", "intensity")])
    day = Window.partitionBy()  # the intervals of one day
    below = [F.col(c) < F.avg(c).over(day) for c in ("price_forecast", "intensity_forecast")]
    return both.select("interval_ts", "price_forecast", "intensity_forecast", (below[0] & below[1]).alias("shift_load"),
                       "price_actual", "intensity_actual")


def forecast_errors(told: DataFrame, series: DataFrame) -> DataFrame:
    """Per series the mean absolute error of the forecast and of repeating the day before, over the intervals that have both."""
    before = series.select("series", (F.col("ts") + F.make_dt_interval(days=F.lit(1))).alias("ts"), F.col("value").alias("yesterday"))
    met = told.join(series, ["series", "ts"]).join(before, ["series", "ts"])
    return met.groupBy("series", "width").agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("forecast") - F.col("value"))).alias("forecast_error"),
        F.avg(F.abs(F.col("yesterday") - F.col("value"))).alias("repeated_day_error"))
