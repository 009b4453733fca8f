"""The warehouse, its models and their declared checks on made-up tables small enough to count by hand."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import functions as F
from gridflux.plans import jobs
from landed import land

NAMED = "20260512_20260519"
READINGS = [(NAMED, "W1", "2026-05-12T00:00:00Z", "12"), (NAMED, "F1", "2026-05-12T00:00:00Z", "24"), (NAMED, "W1", "2026-05-13T00:00:00Z", "6")]


def test_warehouse_and_models_hold_what_has_landed(spark, tmp_path):
    land(spark, tmp_path, READINGS)
    loaded = {r.table_name: r.row_count for r in jobs.warehouse_load(spark, str(tmp_path)).collect()}
    assert loaded == {"FUEL_TYPE": 2, "FACILITY": 2, "FACILITY_POWER_EMISSIONS": 3, "MARKET_PRICE_DEMAND": 0, "CORPORATION": 0,
                      "NGER_REPORT": 0, "LSRE_STATION": 0, "ABS_REGION": 0, "ABS_INDICATOR": 0}
    built = {r.model: (r.kind, r.row_count) for r in jobs.marts_refresh(spark, str(tmp_path)).collect()}
    assert built == {"stg_facilities": ("view", 2), "stg_power_emissions": ("view", 3), "stg_market": ("view", 0), "dim_facility": ("table", 2),
                     "fct_facility_interval": ("table", 3), "agg_fuel_mix_daily": ("table", 3), "agg_region_intensity": ("table", 2),
                     "agg_diurnal_profile": ("table", 2)}
