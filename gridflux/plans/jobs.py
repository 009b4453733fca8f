"""Jobs that write: the gated contract export, the market export, the warehouse,
the model layer, their checks, the daily refresh and range backfills.

Outputs are always replaced, never appended, so a rerun is harmless. The
query functions of (spark, folder) write under a fresh run folder inside the
shared checkpoint root and return what was written, read back from storage.
"""

from __future__ import annotations

import logging
import os
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflux import session
from gridflux.config import DEFAULT, GridConfig
from gridflux.operators import analytics as A
from gridflux.operators import ingest, marts, quality, warehouse
from gridflux.plans.build import Grid
from gridflux.sources import schemas, tables

_log = logging.getLogger(__name__)

WAREHOUSE_TABLES = {
    "FUEL_TYPE": schemas.FUEL_TYPE,
    "FACILITY": schemas.FACILITY,
    "FACILITY_POWER_EMISSIONS": schemas.FACILITY_POWER_EMISSIONS,
    "MARKET_PRICE_DEMAND": schemas.MARKET_PRICE_DEMAND,
    "CORPORATION": schemas.CORPORATION,
    "NGER_REPORT": schemas.NGER_REPORT,
    "LSRE_STATION": schemas.LSRE_STATION,
    "ABS_REGION": schemas.ABS_REGION,
    "ABS_INDICATOR": schemas.ABS_INDICATOR,
}
MART_TABLES = ("dim_facility", "fct_facility_interval", "agg_fuel_mix_daily", "agg_region_intensity",
               "agg_diurnal_profile")
STAGING_VIEWS = ("stg_facilities", "stg_power_emissions", "stg_market")


# -- exports ---------------------------------------------------------------------------------

# Values are kept exactly: spaces, line breaks, quotes, microseconds, and empty text apart from NULL.
# Values may hold line breaks, so a file is read by one task whether it is compressed or not.
_CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True,
                "escape": '"', "nullValue": "\\N", "compression": "gzip", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV dataset."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path)


def gated_contract(g: Grid) -> tuple[DataFrame, list]:
    """The contract computed once into a staging table in the shared folder, then gated.

    The staging table cuts the lineage, so the gate, the export and the
    warehouse all read the same rows without recomputing them. Raises
    quality.GateFailed, before any export or table is written, when an error
    check fails.
    """
    staging = os.path.join(session.run_folder(g.spark, "staging"), "contract")
    g.contract.write.mode("overwrite").parquet(staging)
    contract = g.spark.read.schema(schemas.CONTRACT).parquet(staging)
    report = quality.quality_gate(contract, g.start, g.end, g.cfg)
    return contract, quality.assert_gate(report)


def export_contract(contract: DataFrame, path: str) -> None:
    """The ten contract columns in order, sorted by interval then facility."""
    write_csv(contract.select(*schemas.CONTRACT_COLUMNS).orderBy("interval_ts", "facility_code"), path)


def _out(spark: SparkSession, job: str) -> str:
    return session.run_folder(spark, job)


def consolidated_contract(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Raw catalogue and series to the gated contract, exported as CSV; returns the exported rows."""
    g = Grid(spark, folder, cfg)
    out = out or os.path.join(_out(spark, "contract"), "contract.csv")
    contract, _ = gated_contract(g)
    export_contract(contract, out)
    return contract.select(*schemas.CONTRACT_COLUMNS)


def quality_gate_report(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    g = Grid(spark, folder, cfg).staged()
    return quality.quality_gate(g.contract, g.start, g.end, g.cfg)


def market_wide(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """The wide market table, exported as CSV; returns the export."""
    g = Grid(spark, folder, cfg)
    out = out or os.path.join(_out(spark, "market"), "market.csv")
    write_csv(g.market.orderBy("interval_ts", "network_region"), out)
    return read_csv(spark, out, schemas.MARKET)


def range_backfill(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT,
                   start: datetime = datetime(2026, 5, 5, tzinfo=timezone.utc),
                   end: datetime = datetime(2026, 5, 19, tzinfo=timezone.utc), out: str | None = None) -> DataFrame:
    """One contract over a range of several 7-day windows, gated with the range as window."""
    g = Grid(spark, folder, cfg, start=start, end=end)
    out = out or os.path.join(_out(spark, "backfill"), "contract.csv")
    contract, _ = gated_contract(g)
    export_contract(contract, out)
    return contract.select(*schemas.CONTRACT_COLUMNS)


# -- fetch planning --------------------------------------------------------------------------

def fetch_plan(units: DataFrame, landed: DataFrame, windows: list[tuple[date, date]], batch_size: int,
               cfg: GridConfig = DEFAULT) -> DataFrame:
    """(window, batch) files not yet landed, with the batch's sorted codes.

    Codes are numbered in sorted order with per-prefix offsets, cut into
    batches of `batch_size` (each batch collects at most that many codes), and
    every batch is paired with the requested windows by a generator.
    """
    codes = ingest.operating_facilities(units)
    numbered = warehouse.gapless_ids(codes, F.substring("facility_code", 1, 2), ["facility_code"], "_pos", cfg=cfg)
    batches = numbered.groupBy(((F.col("_pos") - 1) / batch_size).cast("int").alias("batch_index")).agg(
        F.array_sort(F.collect_list("facility_code")).alias("facility_codes"))
    wins = F.array(*[F.struct(F.lit(s).alias("window_start"), F.lit(e).alias("window_end")) for s, e in windows])
    plan = batches.select("batch_index", "facility_codes", F.explode(wins).alias("w")).select(
        F.col("w.window_start").alias("window_start"), F.col("w.window_end").alias("window_end"),
        F.col("batch_index").cast("int").alias("batch_index"),
        F.concat(F.lit("batch_"), F.format_string("%03d", "batch_index"), F.lit("__"),
                 F.date_format("w.window_start", "yyyyMMdd"), F.lit("_"), F.date_format("w.window_end", "yyyyMMdd"),
                 F.lit(".json")).alias("file_name"),
        "facility_codes",
    )
    have = landed.select(F.col("batch_file").alias("file_name")).distinct()
    return plan.join(have, "file_name", "left_anti").select(
        "window_start", "window_end", "batch_index", "file_name", "facility_codes")


def fetch_plan_gaps(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    g = Grid(spark, folder, cfg)
    landed = tables.read_table(spark, folder, "unit_readings", schemas.UNIT_READINGS)
    return fetch_plan(g.units, landed, g.windows, cfg.fetch_batch_size, g.cfg)


# -- warehouse and models ----------------------------------------------------------------------

def _count(spark: SparkSession, path: str, schema) -> int:
    return spark.read.schema(schema).parquet(path).count()


def load_warehouse(g: Grid, contract: DataFrame, out: str) -> DataFrame:
    """Recreate the nine tables under `out`, fill four, return (table_name, row_count)."""
    spark = g.spark
    facilities = g.facilities
    filled = {
        "FUEL_TYPE": g.fuel_types,
        "FACILITY": facilities,
        "FACILITY_POWER_EMISSIONS": warehouse.observation_table(contract, facilities, cfg=g.cfg,
                                                                max_intervals=g.max_intervals),
        "MARKET_PRICE_DEMAND": g.market,
    }
    counts = []
    for name, schema in WAREHOUSE_TABLES.items():
        path = os.path.join(out, name)
        df = filled.get(name)
        if df is None:
            df = spark.createDataFrame([], schema)
        else:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if name == "FACILITY_POWER_EMISSIONS":
            df = df.sortWithinPartitions("interval_ts")
        df.write.mode("overwrite").parquet(path)
        counts.append((name, _count(spark, path, schema)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_warehouse(spark: SparkSession, out: str) -> dict:
    return {n: spark.read.schema(s).parquet(os.path.join(out, n)) for n, s in WAREHOUSE_TABLES.items()}


def staging_views(wh: dict, cfg: GridConfig = DEFAULT) -> dict:
    """The three staging views over the loaded warehouse, registered as temp views."""
    views = {
        "stg_facilities": marts.stg_facilities(wh["FACILITY"], wh["FUEL_TYPE"], cfg),
        "stg_power_emissions": marts.stg_power_emissions(wh["FACILITY_POWER_EMISSIONS"], cfg),
        "stg_market": marts.stg_market(wh["MARKET_PRICE_DEMAND"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def build_marts(spark: SparkSession, wh: dict, out: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Expose the staging views, write the five marts under `out`; return (model, kind, row_count)."""
    views = staging_views(wh, cfg)
    dim = marts.dim_facility(views["stg_facilities"])
    fct = marts.facility_interval_fact(views["stg_power_emissions"], dim, cfg)
    built = {
        "dim_facility": dim,
        "fct_facility_interval": fct,
    }
    rows = [(v, "view", views[v].count()) for v in STAGING_VIEWS]
    for name, df in built.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    fact = spark.read.parquet(os.path.join(out, "fct_facility_interval"))
    aggs = {
        "agg_fuel_mix_daily": marts.fuel_mix_daily(fact),
        "agg_region_intensity": marts.region_intensity(fact),
        "agg_diurnal_profile": marts.diurnal_profile(fact),
    }
    for name, df in aggs.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    for name in MART_TABLES:
        rows.append((name, "table", spark.read.parquet(os.path.join(out, name)).count()))
    return spark.createDataFrame(rows, "model string, kind string, row_count bigint")


def read_marts(spark: SparkSession, out: str) -> dict:
    return {n: spark.read.parquet(os.path.join(out, n)) for n in MART_TABLES}


def warehouse_load(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Full refresh of the warehouse from the landed files (contract gated first)."""
    g = Grid(spark, folder, cfg)
    contract, _ = gated_contract(g)
    return load_warehouse(g, contract, out or _out(spark, "warehouse"))


def warehouse_dictionary(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Load the warehouse, then describe every column of its tables: place, type and how many values it holds."""
    out = out or _out(spark, "warehouse")
    warehouse_load(spark, folder, cfg, out)
    return describe_tables(read_warehouse(spark, out))


def describe_tables(loaded: dict[str, DataFrame]) -> DataFrame:
    """One row per column of the named tables; each table is read once, for all its columns."""
    described = []
    for name, table in loaded.items():
        filled = table.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in table.columns])
        columns = [F.struct(F.lit(name).alias("table_name"), F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                            F.lit(kind).alias("data_type"), F.col(f"`{c}`").alias("n_filled"))
                   for i, (c, kind) in enumerate(table.dtypes, 1)]
        described.append(filled.select(F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, described)


def _warehouse_and_marts(spark: SparkSession, folder: str, cfg: GridConfig) -> tuple[Grid, str, str, DataFrame, DataFrame]:
    g = Grid(spark, folder, cfg)
    root = _out(spark, "models")
    wh_dir, mart_dir = os.path.join(root, "warehouse"), os.path.join(root, "marts")
    contract, _ = gated_contract(g)
    loaded = load_warehouse(g, contract, wh_dir)
    built = build_marts(spark, read_warehouse(spark, wh_dir), mart_dir, g.cfg)
    return g, wh_dir, mart_dir, loaded, built


def marts_refresh(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Load the warehouse, then build the model layer over it; report each model object."""
    return _warehouse_and_marts(spark, folder, cfg)[4]


def source_checks(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    g = Grid(spark, folder, cfg)
    out = _out(spark, "warehouse")
    contract, _ = gated_contract(g)
    load_warehouse(g, contract, out)
    return quality.source_checks(read_warehouse(spark, out))


def staging_checks(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    g = Grid(spark, folder, cfg)
    out = _out(spark, "warehouse")
    contract, _ = gated_contract(g)
    load_warehouse(g, contract, out)
    return quality.staging_checks(staging_views(read_warehouse(spark, out), g.cfg), g.cfg)


def mart_checks(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT) -> DataFrame:
    g, _, mart_dir, _, _ = _warehouse_and_marts(spark, folder, cfg)
    return quality.mart_checks(read_marts(spark, mart_dir), g.start, g.end, g.cfg)


def daily_refresh(spark: SparkSession, folder: str, cfg: GridConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """The scheduled refresh: gate, exports, warehouse, models, then the model checks.

    Returns (object_name, row_count) for every produced object. A failed gate
    raises before anything is written. Failed model checks are logged as a warning
    and stand in the `checks` table beside the models.
    """
    g = Grid(spark, folder, cfg)
    root = out or _out(spark, "daily")
    contract, _ = gated_contract(g)
    contract_path = os.path.join(root, "export", "contract.csv")
    market_path = os.path.join(root, "export", "market.csv")
    export_contract(contract, contract_path)
    write_csv(g.market.orderBy("interval_ts", "network_region"), market_path)
    wh_dir, mart_dir = os.path.join(root, "warehouse"), os.path.join(root, "marts")
    loaded = load_warehouse(g, contract, wh_dir)
    wh = read_warehouse(spark, wh_dir)
    built = build_marts(spark, wh, mart_dir, g.cfg)
    checks = quality.union_checks([
        quality.source_checks(wh),
        quality.staging_checks(staging_views(wh, g.cfg), g.cfg),
        quality.mart_checks(read_marts(spark, mart_dir), g.start, g.end, g.cfg),
    ])
    checks_path = os.path.join(root, "checks")
    checks.write.mode("overwrite").parquet(checks_path)
    for c in spark.read.parquet(checks_path).where("not passed").collect():  # at most one row per declared check
        _log.warning("%s.%s fails %s: %d", c["object_name"], c["column_name"], c["check_name"], c["failures"])
    exports = spark.createDataFrame([
        ("contract", read_csv(spark, contract_path, schemas.CONTRACT).count()),
        ("market", read_csv(spark, market_path, schemas.MARKET).count()),
    ], "object_name string, row_count bigint")
    return exports.unionByName(loaded.withColumnRenamed("table_name", "object_name")).unionByName(
        built.select(F.col("model").alias("object_name"), "row_count"))
