"""Declared schemas of the landed tables and of the products the jobs write.

Every read declares its schema, so a drifting source fails loudly instead of
being re-inferred, and nested fields can be pruned at the scan.
"""

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOCATION = _struct(("lat", _D), ("latitude", _D), ("lng", _D), ("longitude", _D), ("lon", _D))
UNIT = _struct(
    ("code", _S), ("fueltech_id", _S), ("status_id", _S), ("capacity_registered", _D),
    ("dispatch_type", _S), ("emissions_factor_co2", _D),
)

PLANT_CATALOGUE = _struct(
    ("record_pos", _L), ("code", _S), ("facility_code", _S), ("name", _S), ("network_id", _S),
    ("network_region", _S), ("description", _S), ("location", LOCATION), ("units", T.ArrayType(UNIT)),
)

UNIT_READINGS = _struct(
    ("batch_file", _S), ("block_metric", _S), ("block_unit", _S), ("result_name", _S),
    ("result_columns", _struct(("unit_code", _S), ("unit", _S), ("network_region", _S), ("region", _S))),
    ("point", T.ArrayType(_S)),
)

MARKET_SERIES = _struct(
    ("batch_file", _S), ("block_metric", _S), ("block_unit", _S), ("result_metric", _S),
    ("result_columns", _struct(("network_region", _S), ("region", _S))),
    ("point", T.ArrayType(_S)),
)

FEED_MESSAGES = _struct(("arrival_seq", _L), ("received_at", T.TimestampType()), ("value", _S))

STATION_CENSUS = _struct(
    ("station_name", _S), ("state", _S), ("primary_fuel", _S), ("grid", _S), ("reporting_year", _S),
    ("production_mwh", _D), ("emissions_tco2e", _D), ("intensity_tco2e_mwh", _D), ("lat", _D), ("lon", _D),
)

PUBLISH_MARKS = _struct(
    ("saved_seq", _L), ("last_event_ts", _S), ("messages_published_total", _L), ("updated_at", _S),
)

# The 13-field live-feed message, as sent; numbers are decoded leniently.
FEED_MESSAGE_JSON = _struct(
    ("event_time", _S), ("facility_code", _S), ("facility_name", _S), ("network_id", _S),
    ("network_region", _S), ("fueltech_id", _S), ("capacity_registered_mw", _S), ("lat", _S),
    ("lon", _S), ("power_mw", _S), ("emissions_tco2e", _S), ("interval", _S), ("published_at", _S),
)

CONTRACT_COLUMNS = (
    "interval_ts", "facility_code", "facility_name", "network_region", "fueltech_id",
    "capacity_registered_mw", "lat", "lon", "power_mw", "emissions_tco2e",
)
CONTRACT = _struct(
    ("interval_ts", T.TimestampType()), ("facility_code", _S), ("facility_name", _S),
    ("network_region", _S), ("fueltech_id", _S), ("capacity_registered_mw", _D), ("lat", _D),
    ("lon", _D), ("power_mw", _D), ("emissions_tco2e", _D),
)

MARKET = _struct(("interval_ts", T.TimestampType()), ("network_region", _S), ("price", _D), ("demand", _D))

FUEL_TYPE = T.StructType([
    T.StructField("fuel_id", _I, False), T.StructField("fuel_name", _S, True),
    T.StructField("is_renewable", T.BooleanType(), True), T.StructField("category", _S, True),
])

GEOM = _struct(("lon", _D), ("lat", _D))
FACILITY = _struct(
    ("facility_id", _I), ("facility_code", _S), ("facility_name", _S), ("state", _S),
    ("network_region", _S), ("grid_connected", T.BooleanType()), ("lat", _D), ("lon", _D),
    ("geom", GEOM), ("fuel_id", _I), ("capacity_registered_mw", _D), ("corporation_id", _I),
)

FACILITY_POWER_EMISSIONS = _struct(
    ("obs_id", _L), ("facility_id", _I), ("interval_ts", T.TimestampType()), ("power_mw", _D),
    ("emissions_tco2e", _D),
)
MARKET_PRICE_DEMAND = MARKET

# Tables the warehouse creates but no job fills yet; kept so downstream readers
# find them with a stable shape.
CORPORATION = _struct(("corporation_id", _I), ("reporting_entity", _S))
NGER_REPORT = _struct(
    ("report_id", _I), ("facility_id", _I), ("fuel_id", _I), ("reporting_year", _S), ("fy_start", _I),
    ("electricity_prod_mwh", _D), ("scope1_emissions_tco2e", _D), ("scope2_emissions_tco2e", _D),
    ("total_emissions_tco2e", _D), ("emission_intensity_tco2e", _D),
)
LSRE_STATION = _struct(
    ("station_id", _I), ("station_name", _S), ("state", _S), ("fuel_source", _S), ("accredited_capacity_mw", _D),
    ("status", _S), ("accreditation_date", T.DateType()), ("registration_number", _S),
)
ABS_REGION = _struct(("region_id", _I), ("state", _S), ("region_name", _S))
ABS_INDICATOR = _struct(("indicator_id", _I), ("region_id", _I), ("data_item", _S), ("year", _I), ("value", _D))

QUALITY_REPORT = _struct(
    ("check_name", _S), ("passed", T.BooleanType()), ("severity", _S), ("gate_ok", T.BooleanType()),
    ("detail", _S),
)

MODEL_CHECK = _struct(
    ("object_name", _S), ("column_name", _S), ("check_name", _S), ("failures", _L),
    ("passed", T.BooleanType()),
)
