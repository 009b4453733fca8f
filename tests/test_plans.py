"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import tempfile

from landed import land

from gridflux import session
from gridflux.config import DEFAULT
from gridflux.operators import feed as FD
from gridflux.operators import ingest, warehouse
from gridflux.operators import timejoin as TJ
from gridflux.plans import audit, batch, build, dashboard, jobs
from gridflux.sources import schemas, tables
from gridflux.streaming import consumer, producer


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(qe, "formatted")


def test_batch_plans_have_no_python(spark, sf001):
    for q in (batch.region_intensity, dashboard.facility_stats, dashboard.hourly_generation):
        text = _plan(q(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_reading_scan_prunes_and_pushes(spark, sf001):
    g = build.Grid(spark, sf001)
    text = _plan(g.raw_observations)
    assert "StringEndsWith(batch_file,__20260512_20260519.json)" in text
    readings_scan = [line for line in text.splitlines() if line.startswith("ReadSchema:") and "point" in line]
    # Only the columns the readings need are read (no block_unit).
    assert readings_scan and all("block_unit" not in line for line in readings_scan)


def test_time_joins_are_equi_joins(spark, sf001):
    g = build.Grid(spark, sf001)
    probes = FD.event_probes(FD.decode(tables.read_feed(spark, sf001)))
    for df in (TJ.market_asof(probes, g.market), TJ.market_trailing(probes, g.market)):
        text = _plan(df)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_fact_aggregates_broadcast_dimensions(spark, sf001):
    text = _plan(batch.region_intensity(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "CartesianProduct" not in text


def test_series_of_the_largest_facility_adds_readings_up_once(spark, tmp_path):
    """Made-up readings of two facilities."""
    folder = _two_facilities(spark, tmp_path)
    series = dashboard.facility_series(spark, folder)
    assert not _reads_readings(series)
    assert [row["power_mw"] for row in series.collect()] == [7.0, 8.0]


def test_numbered_observations_add_readings_up_once(spark, tmp_path):
    """Made-up readings of two facilities."""
    folder = _two_facilities(spark, tmp_path)
    numbered, fact = batch.observation_table(spark, folder), batch.facility_interval_fact(spark, folder)
    assert not _reads_readings(numbered) and not _reads_readings(fact)
    expected = [(1, 7.0), (2, 2.0), (3, 8.0)]
    assert sorted((row["obs_id"], row["power_mw"]) for row in numbered.collect()) == expected
    assert sorted((row["obs_id"], row["power_mw"]) for row in fact.collect()) == expected


def test_reconciliation_adds_readings_up_once(spark, tmp_path):
    """Made-up readings of two facilities, and a feed that sent nothing."""
    folder = _two_facilities(spark, tmp_path)
    spark.createDataFrame([], schemas.FEED_MESSAGES).write.parquet(f"{folder}/feed_messages.parquet")
    compared = audit.feed_reconciliation(spark, folder)
    assert not _reads_readings(compared)
    assert sorted((row["facility_code"], row["n_compared"]) for row in compared.collect()) == [("FLAME", 0), ("WINDY", 0)]


def _two_facilities(spark, tmp_path) -> str:
    window = "20260512_20260519"
    land(spark, str(tmp_path), [(window, "F1", "2026-05-12T00:00:00Z", "7"), (window, "F1", "2026-05-12T00:05:00Z", "8"),
                                (window, "W1", "2026-05-12T00:00:00Z", "2")])
    return str(tmp_path)


def _reads_readings(df) -> bool:
    return any("unit_readings" in file for file in df.inputFiles())


def test_scan_tasks_are_bounded_and_a_smaller_bound_stays(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for given, kept in (("128m", session.MAX_SPLIT_BYTES), ("1m", 1 << 20)):
            spark.conf.set(key, given)
            assert session.split_bytes(session.prepare(spark)) == kept
    finally:
        spark.conf.set(key, before)


def test_merged_shuffle_partitions_are_bounded_and_a_smaller_bound_stays(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    try:
        for given, kept in (("64m", session.MAX_SPLIT_BYTES), ("1m", 1 << 20)):
            spark.conf.set(key, given)
            assert session.split_bytes(session.prepare(spark), key) == kept
    finally:
        spark.conf.set(key, before)


def test_shuffle_tasks_are_bounded_and_a_higher_number_stays(spark):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    try:
        for given, n_bytes, kept in (("4", 100 * session.MAX_SPLIT_BYTES, "100"), ("400", 100 * session.MAX_SPLIT_BYTES, "400"), ("4", 1, "4")):
            spark.conf.set(key, given)
            session.spread_shuffles(spark, n_bytes)
            assert spark.conf.get(key) == kept
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def test_numbers_are_read_once_and_totals_stay_exact(spark):
    """Made-up values of few and many decimal places, and some beyond any decimal."""
    texts = ["0.1", "0.2", "-0.000001", "0.1234567890123", "123456789.5", "1e999", "NaN", "1e300"]
    wanted = {"short": 0.299999, "long": 0.1234567890123 + 0.25, "large": 123456789.6, "huge": 1e300}
    given = {"short": texts[:3], "long": [texts[3], "0.25"], "large": [texts[4], "0.1", texts[5], texts[6]], "huge": [texts[7], "0.1"]}
    long = spark.createDataFrame([("2026-05-12T00:00:00Z", place, "power", text) for place, all_of in given.items() for text in all_of],
                                 "interval_text string, facility_code string, metric string, value_text string")
    readings = ingest.facility_readings(long, DEFAULT.window_start, DEFAULT.window_end)
    assert readings._jdf.queryExecution().optimizedPlan().toString().count("RLIKE(value_text") == 1
    totals = ingest.exact_totals(readings)
    for summed in (totals, ingest.add_totals(totals)):
        got = {r["facility_code"]: (r["power_mw"], r["emissions_tco2e"]) for r in ingest.facility_intervals(summed).collect()}
        assert got == {place: (value, None) for place, value in wanted.items()}


def test_live_job_adds_readings_up_once(spark, tmp_path, monkeypatch):
    """Made-up readings of two facilities, and a feed that sent nothing."""
    folder = _two_facilities(spark, tmp_path)
    spark.createDataFrame([], schemas.FEED_MESSAGES).write.parquet(f"{folder}/feed_messages.parquet")
    numbered, given = warehouse.observation_table, []
    monkeypatch.setattr(warehouse, "observation_table", lambda contract, *a, **b: given.append(contract) or numbered(contract, *a, **b))
    consumer.consume_folder(spark, folder)
    assert given and not any(_reads_readings(contract) for contract in given)


def test_exports_are_compressed(spark, tmp_path):
    """Made-up readings of two facilities."""
    folder = _two_facilities(spark, tmp_path)
    rows = jobs.consolidated_contract(spark, folder, out=str(tmp_path / "contract.csv"))
    assert list((tmp_path / "contract.csv").glob("*.csv.gz")) and not list((tmp_path / "contract.csv").glob("*.csv"))
    assert sorted(jobs.read_csv(spark, str(tmp_path / "contract.csv"), schemas.CONTRACT).collect()) == sorted(rows.collect())


def test_each_streamed_day_is_read_alone_and_compared_once(spark, tmp_path, monkeypatch):
    """Made-up readings of one wind farm on two days."""
    window = "20260512_20260519"
    land(spark, str(tmp_path), [(window, "W1", "2026-05-12T00:00:00Z", "7"), (window, "W1", "2026-05-13T00:00:00Z", "8")])
    monkeypatch.setattr(session, "run_folder", lambda _, job: str(tmp_path / job))
    detect, calls = producer._detect, str(tmp_path)

    def counted(key, rows, state):
        tempfile.mkstemp(suffix=".call", dir=calls)
        return detect(key, rows, state)

    monkeypatch.setattr(producer, "_detect", counted)
    assert producer.stream_changes(spark, str(tmp_path)).count() == 2
    assert sorted(day.name for day in (tmp_path / "staged").glob("day=*")) == ["day=2026-05-12", "day=2026-05-13"]
    assert len(list(tmp_path.glob("*.call"))) == 2
