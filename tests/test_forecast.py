"""Forecasts know nothing of the future and beat a repeat of the day before; quantiles are exact."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from gridflux.operators.forecast import day_ahead
from gridflux.operators.quantiles import exact_quantiles, ranked_values
from gridflux.plans.forecast import load_shift_forecast

CUTOFF = datetime(2026, 5, 18, tzinfo=timezone.utc)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_errors_are_below_those_of_the_repeated_day(spark, data_root, tmp_path, name):
    rows = load_shift_forecast(spark, os.path.join(data_root, name), out=str(tmp_path)).collect()
    assert len({r.interval_ts for r in rows}) == len(rows) == 288
    assert all(None not in (r.price_forecast, r.intensity_forecast, r.shift_load) for r in rows)
    price, intensity = (np.mean([r[c] for r in rows]) for c in ("price_forecast", "intensity_forecast"))
    assert all(r.shift_load == (r.price_forecast < price and r.intensity_forecast < intensity) for r in rows)
    errors = spark.read.parquet(f"{tmp_path}/forecast_errors").collect()
    assert {e.series for e in errors} == {"price", "intensity"}
    assert all(e.n > 100 and e.forecast_error <= e.repeated_day_error for e in errors)


def test_later_values_change_no_forecast(spark):
    """A made-up price that follows the hour, with a spike each morning, and no intensity at all."""
    times = [CUTOFF + timedelta(minutes=5 * k) for k in range(-4 * 288, 288)]
    series = lambda later: spark.createDataFrame(
        [("price", t, later if t >= CUTOFF else 900.0 if (t.day, t.hour) == (16, 7) else float(t.hour)) for t in times],
        "series string, ts timestamp, value double")
    told = [sorted(tuple(r) for r in day_ahead(spark, series(later), CUTOFF).collect()) for later in (1.0, -500.0)]
    assert told[0] == told[1] and len(told[0]) == 2 * 288
    assert all(value == (ts.hour if name == "price" else 0.0) for name, ts, value, _ in told[0])


def test_quantiles_equal_those_of_the_sorted_values(spark):
    rng = random.Random(8)
    values = {"a": [rng.choice([0.0, -1.5, rng.random(), 7.0]) for _ in range(997)], "b": [3.0], "c": [1.0, 2.0]}
    table = spark.createDataFrame([(m, v) for m, vs in values.items() for v in vs], "metric string, value double")
    quantiles = {"least": 0.0, "low": 0.1, "mid": 0.5, "high": 0.75, "most": 1.0}
    found = {r.metric: list(r)[1:] for r in exact_quantiles(ranked_values(table.repartition(5)), quantiles).collect()}
    assert found == {m: pytest.approx(np.quantile(vs, list(quantiles.values())).tolist()) for m, vs in values.items()}
