"""The forecast mart: when electricity will be cheap and clean."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridflux import session
from gridflux.config import DEFAULT, GridConfig
from gridflux.operators import forecast
from gridflux.plans.build import Grid


def load_shift_forecast(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT,
                        cutoff: datetime = datetime(2026, 5, 18, tzinfo=timezone.utc), out: str | None = None) -> DataFrame:
    """Price and emission intensity for the 24 hours from `cutoff`, and when to shift load.

    Writes the mart `load_shift_forecast` and, beside it, `forecast_errors`: how far
    both forecasts and a repeat of the day before were off. Returns the mart.
    """
    g = Grid(spark, folder, cfg)
    out = out or session.run_folder(spark, "forecast")
    forecast.network_series(g.fact, g.stg_market).write.parquet(f"{out}/network_series")
    series = spark.read.parquet(f"{out}/network_series")
    forecast.day_ahead(spark, series, cutoff, g.cfg).write.parquet(f"{out}/day_ahead")
    told = spark.read.parquet(f"{out}/day_ahead")
    forecast.forecast_errors(told, series).write.parquet(f"{out}/forecast_errors")
    forecast.load_shift(told, series).write.parquet(f"{out}/load_shift_forecast")
    return spark.read.parquet(f"{out}/load_shift_forecast")
