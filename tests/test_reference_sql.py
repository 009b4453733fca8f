"""Each query with a reference statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from compare import diff, duck, duck_rows, spark_rows
from gridflux import reference_sql
from gridflux.plans import audit, batch, dashboard, feed, jobs, profile

QUERIES = {
    "catalogue_units": batch.catalogue_units,
    "operating_facilities": batch.operating_facilities,
    "raw_observations": batch.raw_observations,
    "unmapped_units": batch.unmapped_units,
    "facility_attributes": batch.facility_attributes,
    "geocoded_facilities": batch.geocoded_facilities,
    "consolidated_contract": jobs.consolidated_contract,
    "market_wide": jobs.market_wide,
    "stg_market": batch.stg_market,
    "fuel_classification": batch.fuel_classification,
    "fuel_type_table": batch.fuel_type_table,
    "observation_table": batch.observation_table,
    "dim_facility": batch.dim_facility,
    "facility_interval_fact": batch.facility_interval_fact,
    "fuel_mix_daily": batch.fuel_mix_daily,
    "region_intensity": batch.region_intensity,
    "diurnal_profile": batch.diurnal_profile,
    "category_totals": batch.category_totals,
    "window_extent": dashboard.window_extent,
    "facility_stats": dashboard.facility_stats,
    "fuel_group_mix": dashboard.fuel_group_mix,
    "market_stats": dashboard.market_stats,
    "gross_region_totals": profile.gross_region_totals,
    "gross_fuel_intensity": profile.gross_fuel_intensity,
    "gross_fuel_mix": profile.gross_fuel_mix,
    "thermal_correlation": profile.thermal_correlation,
    "describe_metrics": profile.describe_metrics,
    "facility_counts": profile.facility_counts,
    "missingness": profile.missingness,
    "changed_rows": feed.changed_rows,
    "change_summary": feed.change_summary,
    "census_stations": dashboard.census_stations,
    "reading_ledger": audit.reading_ledger,
    "emissions_audit": audit.emissions_audit,
    "generation_value": audit.generation_value,
    "storage_value": audit.storage_value,
}


def test_every_statement_has_a_query():
    assert set(reference_sql.all_queries()) == set(QUERIES)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, data_root, folder_name, name):
    import os

    folder = os.path.join(data_root, folder_name)
    got_cols, got = spark_rows(QUERIES[name](spark, folder))
    want_cols, want = duck_rows(duck(folder), reference_sql.all_queries()[name])
    assert got_cols == want_cols
    assert diff(got, want) == []
