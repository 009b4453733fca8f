"""A small made-up folder of landed tables."""

from __future__ import annotations


def land(spark, folder, readings):
    """A made-up wind farm and gas plant, and readings (window file, unit, time, megawatts)."""
    units = lambda code, fuel: [(code, fuel, "operating", 50.0, "GENERATOR", None)]
    spark.createDataFrame(
        [(1, "WINDY", "Windy", "SA1", units("W1", "wind")), (2, "FLAME", "Flame", "VIC1", units("F1", "gas_ocgt"))],
        "record_pos long, code string, name string, network_region string, units array<struct<code string, fueltech_id string, "
        "status_id string, capacity_registered double, dispatch_type string, emissions_factor_co2 double>>",
    ).write.parquet(f"{folder}/plant_catalogue.parquet")
    spark.createDataFrame([(f"batch_000__{w}.json", "power", f"power_{u}", [t, v]) for w, u, t, v in readings],
                          "batch_file string, block_metric string, result_name string, point array<string>",
                          ).write.parquet(f"{folder}/unit_readings.parquet")
