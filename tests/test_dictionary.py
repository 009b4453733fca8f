"""The data dictionary of the loaded warehouse."""

from __future__ import annotations

from gridflux.plans import jobs
from gridflux.sources import schemas


def test_columns_are_counted_in_place(spark):
    tables = {
        "SITES": spark.createDataFrame([(1, (2.0, None)), (2, None), (None, None)], "id int, geom struct<lon:double,lat:double>"),
        "EMPTY": spark.createDataFrame([], schemas.CORPORATION),
    }
    assert sorted(tuple(r) for r in jobs.describe_tables(tables).collect()) == [
        ("EMPTY", 1, "corporation_id", "int", 0), ("EMPTY", 2, "reporting_entity", "string", 0),
        ("SITES", 1, "id", "int", 2), ("SITES", 2, "geom", "struct<lon:double,lat:double>", 1)]


def test_every_table_of_the_warehouse_is_described(spark, odd, tmp_path):
    rows = jobs.warehouse_dictionary(spark, odd, out=str(tmp_path / "warehouse")).collect()
    loaded = jobs.read_warehouse(spark, str(tmp_path / "warehouse"))
    assert {(r.table_name, r.position): r.column_name for r in rows} == {
        (name, i): c for name, schema in jobs.WAREHOUSE_TABLES.items() for i, c in enumerate(schema.names, 1)}
    filled = {(r.table_name, r.column_name): r.n_filled for r in rows}
    assert filled["FACILITY_POWER_EMISSIONS", "obs_id"] == loaded["FACILITY_POWER_EMISSIONS"].count() > 0
    assert filled["FACILITY", "geom"] == loaded["FACILITY"].where("lat is not null and lon is not null").count()
    assert filled["FACILITY", "corporation_id"] == filled["NGER_REPORT", "fuel_id"] == 0
