"""The incremental history equals one build, whatever is repeated or halted."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest

from compare import diff, spark_rows
from landed import land
from gridflux.operators import marts
from gridflux.plans.build import Grid
from gridflux.plans.history import History, incremental_history

START, END = datetime(2026, 5, 5, tzinfo=timezone.utc), datetime(2026, 5, 19, tzinfo=timezone.utc)
OLDER, NEWER = (date(2026, 5, 5), date(2026, 5, 12)), (date(2026, 5, 12), date(2026, 5, 19))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equals_one_build_over_both_windows(spark, data_root, name):
    folder = os.path.join(data_root, name)
    columns, got = spark_rows(incremental_history(spark, folder))
    wanted_columns, wanted = spark_rows(marts.fuel_mix_daily(Grid(spark, folder, start=START, end=END).fact))
    assert columns == wanted_columns
    assert got and diff(got, wanted, rel=1e-12) == []


def test_a_later_window_rewrites_only_the_dates_it_touches(spark, tmp_path, monkeypatch):
    older, newer = "20260505_20260512", "20260512_20260519"
    land(spark, tmp_path, [
        (older, "W1", "2026-05-06T00:00:00Z", "12"), (older, "W1", "2026-05-11T00:00:00Z", "0.1"), (older, "F1", "2026-05-04T00:00:00Z", "9"),
        (newer, "W1", "2026-05-11T00:00:00Z", "0.2"), (newer, "F1", "2026-05-11T00:05:00Z", "24"), (newer, "F1", "2026-05-12T00:00:00Z", "36")])
    history = History(spark, str(tmp_path / "history"), START, END)
    assert history.daily_mix().count() == 0
    assert history.fold(str(tmp_path), OLDER)
    day = lambda n: date(2026, 5, n)
    mix = lambda: sorted((r.interval_date, r.fueltech_id, r.n_observations, r.n_facilities, round(r.energy_mwh, 9)) for r in history.daily_mix().collect())
    before = [(day(6), "wind", 1, 1, 1.0), (day(11), "wind", 1, 1, round(0.1 / 12, 9))]
    assert mix() == before

    with monkeypatch.context() as halted:  # everything is written but the ledger
        halted.setattr(History, "_record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.fold(str(tmp_path), NEWER)
    assert mix() == before
    assert history.fold(str(tmp_path), NEWER)
    after = [(day(6), "wind", 1, 1, 1.0), (day(11), "gas_ocgt", 1, 1, 2.0), (day(11), "wind", 1, 1, 0.025), (day(12), "gas_ocgt", 1, 1, 3.0)]
    assert mix() == after
    assert not history.fold(str(tmp_path), NEWER) and not history.fold(str(tmp_path), OLDER)
    assert mix() == after
    assert [f["dates"] for f in history.folds()] == [[day(6), day(11)], [day(11), day(12)]]
