"""A history of many weeks kept current: each landed window is folded in once, and only the dates it touches are rewritten."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux import session
from gridflux.config import DEFAULT, GridConfig
from gridflux.operators import ingest, marts, quality, warehouse
from gridflux.plans.build import Grid
from gridflux.sources import tables

LEDGER = "fold bigint, window_start date, window_end date, run string, dates array<date>"
INTERVALS = ("interval_ts timestamp, facility_code string, "
             "power_mw_millionths bigint, power_mw_exact decimal(38,18), power_mw_rest double, "
             "emissions_tco2e_millionths bigint, emissions_tco2e_exact decimal(38,18), emissions_tco2e_rest double")
MIX = ("interval_date date, fuel_category string, fueltech_id string, is_renewable boolean, n_observations bigint, "
       "n_facilities bigint, energy_mwh double, emissions_tco2e double, intensity_tco2e_mwh double")


class History:
    """Interval totals and the daily fuel mix under `root`, by UTC date.

    Every fold writes the dates that its window touches, whole, into a folder of its
    own, and then one row of the ledger that says so. The newest row naming a date
    says which folder holds it. Folders without a row, left by a run that stopped
    halfway, are never read, so such a run is simply repeated. Totals stay exact
    decimals, so the history equals one build over all its windows. One job at a
    time may fold.
    """

    def __init__(self, spark: SparkSession, root: str, start: datetime, end: datetime, cfg: GridConfig = DEFAULT):
        self.spark, self.root, self.start, self.end, self.cfg = session.prepare(spark), root.rstrip("/"), start, end, cfg

    def folds(self) -> list:
        """The ledger, oldest row first: one row per folded window."""
        path = f"{self.root}/ledger"
        if tables.path_kind(self.spark, path) is None:
            return []
        return sorted(self.spark.read.schema(LEDGER).parquet(path).collect(), key=lambda row: row["fold"])

    def _read(self, kind: str, schema: str, dates: set[date] | None = None) -> DataFrame:
        """The current rows of these dates, or of all."""
        run = {day: fold["run"] for fold in self.folds() for day in fold["dates"]}
        paths = [f"{self.root}/{kind}/{run[day]}/date={day}" for day in sorted(run) if dates is None or day in dates]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, kind: str, run: str) -> None:
        rows.hint("rebalance", "date").write.partitionBy("date").parquet(f"{self.root}/{kind}/{run}")

    def fold(self, folder: str, window: tuple[date, date]) -> bool:
        """Add one window's landed files; False, with nothing changed, if they are in already.

        Raises quality.GateFailed before anything is written to the history when
        the touched dates, old rows and new together, fail an error check.
        """
        folds = self.folds()
        if any((f["window_start"], f["window_end"]) == window for f in folds):
            return False
        g = Grid(self.spark, folder, self.cfg, self.start, self.end)
        points = ingest.raw_observations(tables.read_series(self.spark, folder, [window]), g.units, g.cfg)
        staging = session.run_folder(self.spark, "history")
        ingest.exact_totals(ingest.facility_readings(points, self.start, self.end, g.cfg)).write.parquet(f"{staging}/arrived")
        new = self.spark.read.schema(INTERVALS).parquet(f"{staging}/arrived")
        day = F.to_date("interval_ts")
        dates = {row[0] for row in new.select(day).distinct().collect()}  # at most the days of the range

        run = f"{window[0]:%Y%m%d}-{uuid.uuid4().hex[:12]}"
        if dates:
            ingest.add_totals(new.unionByName(self._read("intervals", INTERVALS, dates))).write.parquet(f"{staging}/totals")
            totals = self.spark.read.schema(INTERVALS).parquet(f"{staging}/totals")  # for the gate and the history
            quality.assert_gate(quality.quality_gate(ingest.contract_rows(totals, g.units, g.cfg), self.start, self.end, g.cfg))
            self._write(totals.withColumn("date", day), "intervals", run)
            written = self.spark.read.schema(f"{INTERVALS}, date date").parquet(f"{self.root}/intervals/{run}").drop("date")
            self._write(self._mix(g, written).withColumn("date", F.col("interval_date")), "mix", run)
        self._record(len(folds) + 1, window, run, sorted(dates))
        return True

    def _mix(self, g: Grid, totals: DataFrame) -> DataFrame:
        seen = warehouse.observations(ingest.contract_rows(totals, g.units, g.cfg), g.facilities, g.cfg)
        return marts.fuel_mix_daily(marts.facility_interval_fact(marts.stg_power_emissions(seen, g.cfg), g.dim, g.cfg))

    def _record(self, fold: int, window: tuple[date, date], run: str, dates: list[date]) -> None:
        self.spark.createDataFrame([(fold, *window, run, dates)], LEDGER).coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")

    def daily_mix(self) -> DataFrame:
        """Energy, emissions and facilities per date and fuel, as far as windows are folded in."""
        return self._read("mix", MIX)


def incremental_history(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT,
                        start: datetime = datetime(2026, 5, 5, tzinfo=timezone.utc),
                        end: datetime = datetime(2026, 5, 19, tzinfo=timezone.utc), root: str | None = None) -> DataFrame:
    """The daily fuel mix of a range after its windows were folded in one by one, oldest first.

    With the `root` of an earlier run only windows that are not in it yet are read.
    """
    history = History(spark, root or session.run_folder(spark, "history"), start, end, cfg)
    for window in tables.window_bounds(start.date(), end.date(), cfg.fetch_window_days):
        history.fold(folder, window)
    return history.daily_mix()
