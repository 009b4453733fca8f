"""Feed queries: change-only extracts, message encoding, decoding and live views.

The batch forms here compute over whole tables; `gridflux.streaming` runs the
same operators as Structured Streaming jobs with checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflux.config import DEFAULT, GridConfig
from gridflux.operators import changes as C
from gridflux.operators import feed as FD
from gridflux.operators import ingest
from gridflux.operators import live as L
from gridflux.operators import timejoin as TJ
from gridflux.plans.build import Grid
from gridflux.sources import tables

# Publication time stamped on encoded messages when the caller gives none.
DEFAULT_PUBLISHED_AT = "2026-05-19T00:00:00+00:00"


def changed_rows(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return C.changed_rows(Grid(spark, folder, cfg).contract)


def change_summary(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    return C.change_summary(Grid(spark, folder, cfg).contract)


def change_summary_by_region(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Live traffic per interval and region, to size the feed."""
    return C.change_summary_by_region(Grid(spark, folder, cfg).contract)


def facility_gap_report(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Outages and late batches: stretches without readings of every operating facility."""
    g = Grid(spark, folder, cfg)
    return C.facility_gaps(g.contract, ingest.operating_facilities(g.units), g.start, g.end, g.cfg)


def encode_events(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT,
                  published_at: str = DEFAULT_PUBLISHED_AT) -> DataFrame:
    return C.encode_events(Grid(spark, folder, cfg).contract, published_at, cfg)


def new_since_mark(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, limit: int | None = None) -> DataFrame:
    g = Grid(spark, folder, cfg)
    return C.new_since_mark(g.contract, tables.read_marks(spark, folder), g.max_intervals, limit, g.cfg)


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """The feed decoded in batch (the streaming job applies the same operator)."""
    return FD.decode(tables.read_feed(spark, folder))


def latest_state(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    Grid(spark, folder, cfg)
    return FD.latest_state(decoded(spark, folder))


def _snapshot(g: Grid, regions=(), fuels=()) -> DataFrame:
    return L.live_snapshot(FD.latest_state(decoded(g.spark, g.folder)), g.facilities, regions, fuels, g.cfg)


def live_snapshot(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, regions=(), fuels=()) -> DataFrame:
    return _snapshot(Grid(spark, folder, cfg), regions, fuels)


def market_asof(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    g = Grid(spark, folder, cfg)
    return TJ.market_asof(FD.event_probes(decoded(spark, folder)), g.market)


def market_trailing(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, hours: int = 6) -> DataFrame:
    g = Grid(spark, folder, cfg)
    return TJ.market_trailing(FD.event_probes(decoded(spark, folder)), g.market, hours)


def _market_now(g: Grid) -> DataFrame:
    """The market row in force at the latest accepted arrival's event time (at most one row)."""
    from pyspark.sql import functions as F

    last = FD.counters(tables.read_feed(g.spark, g.folder)).where(F.col("last_event_time").isNotNull()).select(
        F.col("last_event_time").alias("probe_ts"))
    return TJ.market_asof(last, g.market)


def live_kpis(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    g = Grid(spark, folder, cfg)
    return L.live_kpis(_snapshot(g), _market_now(g))


def live_by_fuel(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, metric: str = "power_mw") -> DataFrame:
    return L.live_by_fuel(_snapshot(Grid(spark, folder, cfg)), metric)


def live_by_region(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, metric: str = "power_mw") -> DataFrame:
    return L.live_by_region(_snapshot(Grid(spark, folder, cfg)), metric)


def live_top(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, metric: str = "power_mw",
             k: int = 8) -> DataFrame:
    return L.live_top(_snapshot(Grid(spark, folder, cfg)), metric, k)
