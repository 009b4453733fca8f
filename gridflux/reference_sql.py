"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each query runs over the landed tables registered as views under their own
names. The statements restate the rules independently of the Spark jobs and
serve the tests as an oracle; the jobs never run them. Timestamps are returned
as UTC wall-clock values, floats unrounded.
"""

from __future__ import annotations

ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"
WINDOW_START = "TIMESTAMP '2026-05-12 00:00:00'"
WINDOW_END = "TIMESTAMP '2026-05-19 00:00:00'"


def _ts(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match({text}, '{ISO}') "
            f"THEN (TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)")


def _num(text: str) -> str:
    return f"(CASE WHEN isnan(TRY_CAST({text} AS DOUBLE)) THEN NULL ELSE TRY_CAST({text} AS DOUBLE) END)"


# Catalogue units, unit mapping, readings, contract and dimensions, as CTEs.
BASE_CTES = f"""
cat AS (
  SELECT *, coalesce(nullif(code, ''), nullif(facility_code, '')) AS fc,
         greatest(coalesce(len(units), 0), 1) AS n_slots
  FROM plant_catalogue
),
slots AS (
  SELECT *, unnest(generate_series(1, n_slots)) AS i FROM cat WHERE fc IS NOT NULL
),
catalogue_units AS (
  SELECT record_pos,
         CASE WHEN coalesce(len(units), 0) = 0 THEN NULL ELSE CAST(i - 1 AS INTEGER) END AS unit_pos,
         fc AS facility_code, name AS facility_name,
         coalesce(nullif(network_id, ''), 'NEM') AS network_id, network_region,
         coalesce(nullif(location.lat, 0), location.latitude) AS lat,
         coalesce(nullif(location.lng, 0), nullif(location.longitude, 0), location.lon) AS lon,
         units[i].code AS unit_code, units[i].fueltech_id AS fueltech_id, units[i].status_id AS status_id,
         units[i].capacity_registered AS capacity_registered_mw, units[i].dispatch_type AS dispatch_type
  FROM slots
),
unit_map AS (
  SELECT unit_code, first(facility_code ORDER BY record_pos, coalesce(unit_pos, -1)) AS facility_code
  FROM catalogue_units WHERE unit_code IS NOT NULL GROUP BY unit_code
),
points AS (
  SELECT point[1] AS interval_text,
         coalesce(nullif(result_columns.unit_code, ''), nullif(result_columns.unit, ''),
                  CASE WHEN strpos(result_name, '_') > 0
                       THEN nullif(substr(result_name, strpos(result_name, '_') + 1), '') END) AS unit_code,
         block_metric AS metric, point[2] AS value_text
  FROM unit_readings
  WHERE starts_with(batch_file, 'batch_') AND ends_with(batch_file, '__20260512_20260519.json')
    AND point IS NOT NULL AND len(point) >= 2 AND point[2] IS NOT NULL
),
raw_observations AS (
  SELECT p.interval_text, m.facility_code, p.unit_code, p.metric, p.value_text
  FROM points p JOIN unit_map m ON p.unit_code = m.unit_code
),
typed AS (
  SELECT {_ts('interval_text')} AS interval_ts, facility_code,
         CASE lower(metric) WHEN 'power' THEN 'power_mw' WHEN 'power_mw' THEN 'power_mw'
              WHEN 'emissions' THEN 'emissions_tco2e' WHEN 'emissions_tco2e' THEN 'emissions_tco2e'
              WHEN 'co2_emissions' THEN 'emissions_tco2e' END AS m,
         {_num('value_text')} AS v
  FROM raw_observations
),
wide AS (
  SELECT interval_ts, facility_code,
         CAST(sum(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 18))) FILTER (WHERE m = 'power_mw') AS DOUBLE) AS power_mw,
         CAST(sum(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 18))) FILTER (WHERE m = 'emissions_tco2e') AS DOUBLE) AS emissions_tco2e
  FROM typed
  WHERE interval_ts >= {WINDOW_START} AND interval_ts < {WINDOW_END} AND v IS NOT NULL AND m IS NOT NULL
  GROUP BY interval_ts, facility_code
),
fuel_counts AS (
  SELECT facility_code, fueltech_id, count(*) AS n FROM catalogue_units
  WHERE fueltech_id IS NOT NULL GROUP BY ALL
),
modal AS (
  SELECT facility_code, first(fueltech_id ORDER BY n DESC, fueltech_id) AS fueltech_id
  FROM fuel_counts GROUP BY facility_code
),
facility_attributes AS (
  SELECT u.facility_code,
         first(facility_name ORDER BY record_pos, coalesce(unit_pos, -1)) FILTER (WHERE facility_name IS NOT NULL) AS facility_name,
         first(network_region ORDER BY record_pos, coalesce(unit_pos, -1)) FILTER (WHERE network_region IS NOT NULL) AS network_region,
         any_value(md.fueltech_id) AS fueltech_id,
         coalesce(sum(capacity_registered_mw), 0.0) AS capacity_registered_mw,
         first(lat ORDER BY record_pos, coalesce(unit_pos, -1)) FILTER (WHERE lat IS NOT NULL) AS lat,
         first(lon ORDER BY record_pos, coalesce(unit_pos, -1)) FILTER (WHERE lon IS NOT NULL) AS lon
  FROM catalogue_units u LEFT JOIN modal md ON u.facility_code = md.facility_code
  GROUP BY u.facility_code
),
centroids(network_region, state, c_lat, c_lon) AS (
  VALUES ('NSW1', 'NSW', -32.16, 147.02), ('QLD1', 'QLD', -22.58, 144.43), ('VIC1', 'VIC', -36.85, 144.28),
         ('SA1', 'SA', -34.29, 135.71), ('TAS1', 'TAS', -42.02, 146.60)
),
geocoded AS (
  SELECT a.*, c.state,
         coalesce(a.lat BETWEEN -44 AND -9 AND a.lon BETWEEN 112 AND 154.5, false) AS valid,
         c.c_lat, c.c_lon
  FROM facility_attributes a LEFT JOIN centroids c ON a.network_region = c.network_region
),
contract AS (
  SELECT w.interval_ts, w.facility_code, g.facility_name, g.network_region, g.fueltech_id,
         g.capacity_registered_mw,
         CASE WHEN g.valid THEN g.lat ELSE g.c_lat END AS lat,
         CASE WHEN g.valid THEN g.lon ELSE g.c_lon END AS lon,
         w.power_mw, w.emissions_tco2e
  FROM wide w LEFT JOIN geocoded g ON w.facility_code = g.facility_code
),
fuel_type AS (
  SELECT CAST(row_number() OVER (ORDER BY fueltech_id) AS INTEGER) AS fuel_id, fueltech_id AS fuel_name,
         fueltech_id IN ('solar_utility', 'solar_rooftop', 'wind', 'hydro', 'pumps', 'bioenergy_biomass',
                         'bioenergy_biogas') AS is_renewable,
         CASE WHEN lower(fueltech_id) LIKE 'coal%' OR lower(fueltech_id) LIKE 'gas%' OR lower(fueltech_id) LIKE 'distillate%' THEN 'Fossil'
              WHEN lower(fueltech_id) IN ('solar_utility', 'solar_rooftop', 'wind', 'hydro', 'pumps', 'bioenergy_biomass', 'bioenergy_biogas') THEN 'Renewable'
              WHEN lower(fueltech_id) LIKE 'battery%' THEN 'Storage' ELSE 'Other' END AS category
  FROM (SELECT DISTINCT fueltech_id FROM facility_attributes WHERE fueltech_id IS NOT NULL)
),
facility AS (
  SELECT CAST(row_number() OVER (ORDER BY a.facility_code) AS INTEGER) AS facility_id, a.facility_code,
         a.facility_name, c.state, a.network_region, true AS grid_connected, a.lat, a.lon, f.fuel_id,
         a.capacity_registered_mw, a.fueltech_id
  FROM facility_attributes a LEFT JOIN fuel_type f ON a.fueltech_id = f.fuel_name
  LEFT JOIN centroids c ON a.network_region = c.network_region
),
observation AS (
  SELECT row_number() OVER (ORDER BY k.interval_ts, k.facility_code) AS obs_id, f.facility_id, k.interval_ts,
         k.power_mw, k.emissions_tco2e, k.facility_code
  FROM contract k JOIN facility f ON k.facility_code = f.facility_code
),
dim AS (
  SELECT f.facility_id, f.facility_code, f.facility_name, f.state, f.network_region, t.fuel_name AS fueltech_id,
         t.category AS fuel_category, t.is_renewable, f.capacity_registered_mw, f.lat, f.lon
  FROM facility f LEFT JOIN fuel_type t ON f.fuel_id = t.fuel_id
  WHERE f.network_region IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')
),
fact AS (
  SELECT o.obs_id, o.interval_ts,
         timezone('Australia/Sydney', timezone('UTC', o.interval_ts)) AS interval_local,
         CAST(o.interval_ts AS DATE) AS interval_date,
         CAST(hour(timezone('Australia/Sydney', timezone('UTC', o.interval_ts))) AS INTEGER) AS local_hour,
         d.facility_id, d.facility_code, d.facility_name, d.network_region, d.state, d.fueltech_id,
         d.fuel_category, d.is_renewable, d.capacity_registered_mw, d.lat, d.lon, o.power_mw,
         o.power_mw * (5.0::DOUBLE / 60.0::DOUBLE) AS energy_mwh, o.emissions_tco2e,
         CASE WHEN o.power_mw * (5.0::DOUBLE / 60.0::DOUBLE) > 0
              THEN o.emissions_tco2e / (o.power_mw * (5.0::DOUBLE / 60.0::DOUBLE)) END AS intensity_tco2e_mwh
  FROM observation o JOIN dim d ON o.facility_id = d.facility_id
),
market_points AS (
  SELECT {_ts('point[1]')} AS interval_ts,
         coalesce(nullif(result_columns.network_region, ''), nullif(result_columns.region, ''), 'NEM') AS network_region,
         coalesce(nullif(result_metric, ''), block_metric) AS metric,
         {_num('point[2]')} AS v
  FROM market_series WHERE point IS NOT NULL AND len(point) >= 2 AND point[2] IS NOT NULL
),
market AS (
  SELECT interval_ts, network_region,
         avg(v) FILTER (WHERE metric = 'price') AS price, avg(v) FILTER (WHERE metric = 'demand') AS demand
  FROM market_points
  WHERE interval_ts IS NOT NULL AND v IS NOT NULL AND metric IN ('price', 'demand')
  GROUP BY ALL
),
fuel_group_of AS (
  SELECT DISTINCT fueltech_id,
         CASE WHEN fueltech_id LIKE 'coal%' THEN 'Coal' WHEN fueltech_id LIKE 'gas%' THEN 'Gas'
              WHEN fueltech_id LIKE 'solar%' THEN 'Solar' WHEN fueltech_id LIKE 'wind%' THEN 'Wind'
              WHEN fueltech_id = 'hydro' THEN 'Hydro'
              WHEN fueltech_id LIKE 'battery%' OR fueltech_id = 'pumps' THEN 'Storage'
              WHEN fueltech_id LIKE 'bioenergy%' THEN 'Bioenergy' WHEN fueltech_id = 'distillate' THEN 'Distillate'
              ELSE 'Other' END AS fuel_group
  FROM catalogue_units
)
"""


def _q(body: str) -> str:
    return "WITH " + BASE_CTES.strip() + "\n" + body


def _group(col: str) -> str:
    return (f"CASE WHEN {col} LIKE 'coal%' THEN 'Coal' WHEN {col} LIKE 'gas%' THEN 'Gas' "
            f"WHEN {col} LIKE 'solar%' THEN 'Solar' WHEN {col} LIKE 'wind%' THEN 'Wind' "
            f"WHEN {col} = 'hydro' THEN 'Hydro' WHEN {col} LIKE 'battery%' OR {col} = 'pumps' THEN 'Storage' "
            f"WHEN {col} LIKE 'bioenergy%' THEN 'Bioenergy' WHEN {col} = 'distillate' THEN 'Distillate' "
            f"ELSE 'Other' END")


CATALOGUE_UNITS_SQL = _q("SELECT * FROM catalogue_units")
OPERATING_FACILITIES_SQL = _q("""
SELECT DISTINCT facility_code FROM catalogue_units
WHERE status_id IS NULL OR status_id = '' OR lower(status_id) = 'operating'""")
RAW_OBSERVATIONS_SQL = _q("SELECT * FROM raw_observations")
UNMAPPED_UNITS_SQL = _q("""
SELECT DISTINCT unit_code FROM points
WHERE unit_code IS NOT NULL AND unit_code NOT IN (SELECT unit_code FROM unit_map)""")
FACILITY_ATTRIBUTES_SQL = _q("""
SELECT facility_code, facility_name, network_region, fueltech_id, capacity_registered_mw, lat, lon
FROM facility_attributes""")
GEOCODED_FACILITIES_SQL = _q("""
SELECT facility_code, network_region, state,
       CASE WHEN valid THEN lat ELSE c_lat END AS lat, CASE WHEN valid THEN lon ELSE c_lon END AS lon,
       CASE WHEN valid THEN 'api' ELSE 'region_centroid' END AS geocode_source
FROM geocoded""")
CONSOLIDATED_CONTRACT_SQL = _q("SELECT * FROM contract")
MARKET_WIDE_SQL = _q("SELECT * FROM market")
STG_MARKET_SQL = _q("""
SELECT interval_ts, network_region, price AS price_aud_mwh, demand AS demand_mw FROM market
WHERE price IS NOT NULL OR demand IS NOT NULL""")
FUEL_CLASSIFICATION_SQL = _q(f"""
SELECT DISTINCT fueltech_id,
       CASE WHEN lower(fueltech_id) LIKE 'coal%' OR lower(fueltech_id) LIKE 'gas%' OR lower(fueltech_id) LIKE 'distillate%' THEN 'Fossil'
            WHEN lower(fueltech_id) IN ('solar_utility', 'solar_rooftop', 'wind', 'hydro', 'pumps', 'bioenergy_biomass', 'bioenergy_biogas') THEN 'Renewable'
            WHEN lower(fueltech_id) LIKE 'battery%' THEN 'Storage' ELSE 'Other' END AS category,
       fueltech_id IN ('solar_utility', 'solar_rooftop', 'wind', 'hydro', 'pumps', 'bioenergy_biomass', 'bioenergy_biogas') AS is_renewable,
       {_group('fueltech_id')} AS fuel_group,
       fueltech_id IN ('solar_utility', 'solar_rooftop', 'solar', 'wind', 'hydro', 'bioenergy_biomass', 'bioenergy_biogas', 'pumps') AS live_clean
FROM catalogue_units WHERE fueltech_id IS NOT NULL""")
FUEL_TYPE_TABLE_SQL = _q("SELECT * FROM fuel_type")
OBSERVATION_TABLE_SQL = _q("SELECT obs_id, facility_id, interval_ts, power_mw, emissions_tco2e FROM observation")
DIM_FACILITY_SQL = _q("SELECT * FROM dim")
FACILITY_INTERVAL_FACT_SQL = _q("SELECT * FROM fact")
FUEL_MIX_DAILY_SQL = _q("""
SELECT interval_date, fuel_category, fueltech_id, is_renewable, count(*) AS n_observations,
       count(DISTINCT facility_id) AS n_facilities, sum(energy_mwh) AS energy_mwh,
       sum(emissions_tco2e) AS emissions_tco2e,
       CASE WHEN sum(energy_mwh) > 0 THEN sum(emissions_tco2e) / sum(energy_mwh) END AS intensity_tco2e_mwh
FROM fact GROUP BY ALL""")
REGION_INTENSITY_SQL = _q("""
SELECT network_region, state, count(DISTINCT facility_id) AS n_facilities, sum(energy_mwh) AS energy_mwh,
       sum(energy_mwh) / 1e6 AS energy_twh, sum(emissions_tco2e) AS emissions_tco2e,
       CASE WHEN sum(energy_mwh) > 0 THEN sum(emissions_tco2e) / sum(energy_mwh) END AS intensity_tco2e_mwh,
       CASE WHEN sum(energy_mwh) <> 0
            THEN coalesce(sum(energy_mwh) FILTER (WHERE is_renewable), 0) / sum(energy_mwh) END AS renewable_share
FROM fact GROUP BY ALL""")
DIURNAL_PROFILE_SQL = _q("""
SELECT local_hour, fuel_category, count(*) AS n_observations, avg(power_mw) AS avg_power_mw,
       sum(energy_mwh) AS energy_mwh, sum(emissions_tco2e) AS emissions_tco2e
FROM fact GROUP BY ALL""")
CATEGORY_TOTALS_SQL = _q("""
SELECT t.category, count(DISTINCT o.facility_id) AS facilities,
       round(sum(o.power_mw) / 12, 1) AS approx_energy_mwh, round(sum(o.emissions_tco2e), 1) AS total_emissions_tco2e
FROM observation o JOIN facility f ON o.facility_id = f.facility_id JOIN fuel_type t ON f.fuel_id = t.fuel_id
GROUP BY t.category""")
WINDOW_EXTENT_SQL = _q("""
SELECT min(interval_ts) AS t0, max(interval_ts) AS t1, count(*) AS n_rows,
       greatest(epoch(max(interval_ts) - min(interval_ts)) / 3600.0, 1.0) AS hours,
       CAST(greatest(round_even(epoch(max(interval_ts) - min(interval_ts)) / 86400.0, 0), 1) AS INTEGER) AS days
FROM fact""")
FACILITY_STATS_SQL = _q(f"""
SELECT d.facility_code, d.facility_name, d.network_region, d.state, d.fueltech_id,
       {_group('d.fueltech_id')} AS fuel_group, d.fuel_category, d.capacity_registered_mw, d.lat, d.lon,
       coalesce(s.n_obs, 0) AS n_obs, s.avg_power_mw, s.peak_power_mw, s.energy_mwh, s.emissions_tco2e,
       CASE WHEN s.energy_mwh > 0 THEN s.emissions_tco2e / s.energy_mwh END AS intensity
FROM dim d LEFT JOIN (
  SELECT facility_id, count(*) AS n_obs, avg(power_mw) AS avg_power_mw, max(power_mw) AS peak_power_mw,
         sum(energy_mwh) AS energy_mwh, sum(emissions_tco2e) AS emissions_tco2e
  FROM fact GROUP BY facility_id) s ON d.facility_id = s.facility_id""")
FUEL_GROUP_MIX_SQL = _q(f"""
SELECT {_group('fueltech_id')} AS fuel_group, sum(energy_mwh) AS energy_mwh, sum(emissions_tco2e) AS emissions_tco2e
FROM fact GROUP BY 1""")
MARKET_STATS_SQL = _q("""
SELECT avg(demand) AS demand_mean, min(demand) AS demand_min, max(demand) AS demand_max,
       avg(price) AS price_mean, min(price) AS price_min, max(price) AS price_max,
       first(interval_ts ORDER BY demand, interval_ts) FILTER (WHERE demand IS NOT NULL) AS demand_min_at,
       first(interval_ts ORDER BY demand DESC, interval_ts) FILTER (WHERE demand IS NOT NULL) AS demand_max_at,
       first(interval_ts ORDER BY price DESC, interval_ts) FILTER (WHERE price IS NOT NULL) AS price_max_at
FROM market WHERE price IS NOT NULL OR demand IS NOT NULL""")
GROSS_REGION_TOTALS_SQL = _q("""
SELECT network_region, e AS energy_mwh, m AS emissions_tco2e, facilities,
       CASE WHEN e = 0 THEN 0.0 ELSE m / e END AS intensity
FROM (SELECT network_region, coalesce(sum(greatest(power_mw, 0)), 0) / 12.0 AS e,
             coalesce(sum(emissions_tco2e), 0) AS m, count(DISTINCT facility_code) AS facilities
      FROM contract WHERE network_region IS NOT NULL GROUP BY network_region)""")
GROSS_FUEL_INTENSITY_SQL = _q("""
SELECT fueltech_id, e AS energy_mwh, m AS emissions_tco2e, CASE WHEN e = 0 THEN 0.0 ELSE m / e END AS intensity
FROM (SELECT fueltech_id, coalesce(sum(greatest(power_mw, 0)), 0) / 12.0 AS e,
             coalesce(sum(emissions_tco2e), 0) AS m
      FROM contract WHERE fueltech_id IS NOT NULL GROUP BY fueltech_id)
ORDER BY intensity DESC, fueltech_id LIMIT 12""")
GROSS_FUEL_MIX_SQL = _q("""
SELECT fueltech_id, e AS energy_mwh, m AS emissions_tco2e, e * 100.0 / sum(e) OVER () AS energy_share_pct,
       m * 100.0 / sum(m) OVER () AS emissions_share_pct
FROM (SELECT fueltech_id, coalesce(sum(greatest(power_mw, 0)), 0) / 12.0 AS e,
             coalesce(sum(emissions_tco2e), 0) AS m
      FROM contract WHERE fueltech_id IS NOT NULL GROUP BY fueltech_id)
ORDER BY energy_mwh DESC, fueltech_id LIMIT 10""")
THERMAL_CORRELATION_SQL = _q("""
SELECT count(*) AS n,
       CASE WHEN stddev_samp(p) * stddev_samp(e) > 0 THEN covar_samp(p, e) / (stddev_samp(p) * stddev_samp(e)) END AS r
FROM (SELECT CASE WHEN power_mw IS NOT NULL AND emissions_tco2e IS NOT NULL THEN power_mw END AS p,
             CASE WHEN power_mw IS NOT NULL AND emissions_tco2e IS NOT NULL THEN emissions_tco2e END AS e
      FROM contract
      WHERE fueltech_id LIKE 'coal%' OR fueltech_id LIKE 'gas%' OR fueltech_id LIKE 'distillate%')""")
DESCRIBE_METRICS_SQL = _q("""
SELECT metric, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT 'power_mw' AS metric, power_mw AS v FROM contract
      UNION ALL SELECT 'emissions_tco2e', emissions_tco2e FROM contract)
WHERE v IS NOT NULL GROUP BY metric""")
FACILITY_COUNTS_SQL = _q("""
SELECT 'network_region' AS dimension, network_region AS value, count(DISTINCT facility_code) AS n_facilities,
       count(*) AS n_rows
FROM contract WHERE network_region IS NOT NULL GROUP BY network_region
UNION ALL
SELECT * FROM (
  SELECT 'fueltech_id', fueltech_id, count(DISTINCT facility_code) AS nf, count(*)
  FROM contract WHERE fueltech_id IS NOT NULL GROUP BY fueltech_id ORDER BY nf DESC, fueltech_id LIMIT 15)""")
MISSINGNESS_SQL = _q("""
SELECT column_name, null_pct FROM (
  SELECT 100.0 * avg(CASE WHEN interval_ts IS NULL THEN 1.0 ELSE 0.0 END) AS interval_ts,
         100.0 * avg(CASE WHEN facility_code IS NULL THEN 1.0 ELSE 0.0 END) AS facility_code,
         100.0 * avg(CASE WHEN facility_name IS NULL THEN 1.0 ELSE 0.0 END) AS facility_name,
         100.0 * avg(CASE WHEN network_region IS NULL THEN 1.0 ELSE 0.0 END) AS network_region,
         100.0 * avg(CASE WHEN fueltech_id IS NULL THEN 1.0 ELSE 0.0 END) AS fueltech_id,
         100.0 * avg(CASE WHEN capacity_registered_mw IS NULL THEN 1.0 ELSE 0.0 END) AS capacity_registered_mw,
         100.0 * avg(CASE WHEN lat IS NULL THEN 1.0 ELSE 0.0 END) AS lat,
         100.0 * avg(CASE WHEN lon IS NULL THEN 1.0 ELSE 0.0 END) AS lon,
         100.0 * avg(CASE WHEN power_mw IS NULL THEN 1.0 ELSE 0.0 END) AS power_mw,
         100.0 * avg(CASE WHEN emissions_tco2e IS NULL THEN 1.0 ELSE 0.0 END) AS emissions_tco2e
  FROM contract) UNPIVOT (null_pct FOR column_name IN (interval_ts, facility_code, facility_name, network_region,
    fueltech_id, capacity_registered_mw, lat, lon, power_mw, emissions_tco2e))""")
CHANGED_ROWS_SQL = _q("""
SELECT interval_ts, facility_code, facility_name, network_region, fueltech_id, capacity_registered_mw, lat, lon,
       power_mw, emissions_tco2e
FROM (SELECT *, row_number() OVER w AS rn, lag(power_mw) OVER w AS pp, lag(emissions_tco2e) OVER w AS pe
      FROM contract WINDOW w AS (PARTITION BY facility_code ORDER BY interval_ts))
WHERE rn = 1 OR pp IS DISTINCT FROM power_mw OR pe IS DISTINCT FROM emissions_tco2e""")
CHANGE_SUMMARY_SQL = _q("""
SELECT interval_ts, emitted, skipped, sum(emitted) OVER (ORDER BY interval_ts) AS running_emitted
FROM (SELECT interval_ts, count(*) FILTER (WHERE changed) AS emitted, count(*) FILTER (WHERE NOT changed) AS skipped
      FROM (SELECT interval_ts,
                   row_number() OVER w = 1 OR lag(power_mw) OVER w IS DISTINCT FROM power_mw
                   OR lag(emissions_tco2e) OVER w IS DISTINCT FROM emissions_tco2e AS changed
            FROM contract WINDOW w AS (PARTITION BY facility_code ORDER BY interval_ts))
      GROUP BY interval_ts)""")
CENSUS_STATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY production_mwh DESC NULLS LAST, station_name, reporting_year) AS INTEGER) AS rank,
       station_name, state, primary_fuel, grid, reporting_year, production_mwh, emissions_tco2e, intensity_tco2e_mwh
FROM station_census"""


# Every landed point with its unit's first listing, and the accepted ones of the window.
_UNIT_POINTS = f"""
, listing AS (
  SELECT c.code AS unit_code, first(struct_pack(fc := k.fc, fuel := c.fueltech_id, factor := c.emissions_factor_co2)
                                    ORDER BY k.record_pos, k.i) AS l
  FROM (SELECT *, units[i] AS c FROM slots) k WHERE c.code IS NOT NULL GROUP BY c.code
),
landed AS (
  SELECT batch_file, point, {_ts('point[1]')} AS ts, {_num('point[2]')} AS v,
         regexp_matches(batch_file, '^batch_.*__20260512_20260519[.]json$') AS named,
         coalesce(nullif(result_columns.unit_code, ''), nullif(result_columns.unit, ''),
                  nullif(regexp_extract(result_name, '^[^_]*_((.|\\n)*)$', 1), '')) AS unit,
         CASE WHEN lower(block_metric) IN ('power', 'power_mw') THEN 'power'
              WHEN lower(block_metric) IN ('emissions', 'emissions_tco2e', 'co2_emissions') THEN 'emissions' END AS m
  FROM unit_readings
),
judged AS (
  SELECT landed.*, l.fc AS facility_code, l.fuel, l.factor,
         CASE WHEN NOT named THEN 'other_window' WHEN point IS NULL OR len(point) < 2 OR point[2] IS NULL THEN 'bad_point'
              WHEN unit IS NULL THEN 'no_unit' WHEN l IS NULL THEN 'unknown_unit' WHEN ts IS NULL THEN 'bad_time'
              WHEN ts < {WINDOW_START} OR ts >= {WINDOW_END} THEN 'outside_window' WHEN v IS NULL THEN 'bad_value'
              WHEN m IS NULL THEN 'other_metric' ELSE 'used' END AS outcome
  FROM landed LEFT JOIN listing ON unit = unit_code
)
"""
READING_LEDGER_SQL = _q(_UNIT_POINTS + """
SELECT batch_file, CASE WHEN outcome = 'used' AND nth > 1 THEN 'repeated' ELSE outcome END AS outcome, count(*) AS n_points
FROM (SELECT *, row_number() OVER (PARTITION BY batch_file, outcome, unit, m, ts) AS nth FROM judged) GROUP BY ALL""")
EMISSIONS_AUDIT_SQL = _q(_UNIT_POINTS + """
SELECT facility_code, modelled_tco2e, reported_tco2e,
       CASE WHEN modelled_tco2e > 0 THEN reported_tco2e / modelled_tco2e END AS ratio
FROM (SELECT facility_code, sum(greatest(v, 0) / 12 * factor) FILTER (WHERE m = 'power' AND factor IS NOT NULL) AS modelled_tco2e,
             sum(v) FILTER (WHERE m = 'emissions') AS reported_tco2e
      FROM judged WHERE outcome = 'used' GROUP BY facility_code)""")
GENERATION_VALUE_SQL = _q("""
SELECT network_region, fueltech_id, coalesce(sum(energy_mwh), 0) AS energy_mwh,
       coalesce(sum(energy_mwh) FILTER (WHERE price IS NOT NULL), 0) AS priced_mwh,
       coalesce(sum(energy_mwh * price), 0) AS revenue_aud,
       CASE WHEN sum(energy_mwh) FILTER (WHERE price IS NOT NULL) > 0
            THEN sum(energy_mwh * price) / sum(energy_mwh) FILTER (WHERE price IS NOT NULL) END AS volume_weighted_price,
       coalesce(sum(energy_mwh) FILTER (WHERE energy_mwh > 0 AND price < 0), 0) AS negative_price_mwh
FROM fact LEFT JOIN market USING (interval_ts, network_region) GROUP BY ALL""")
STORAGE_VALUE_SQL = _q(_UNIT_POINTS + """
SELECT *, discharging_revenue_aud - charging_cost_aud AS margin_aud FROM (
  SELECT facility_code, coalesce(sum(-v) FILTER (WHERE v < 0), 0) / 12 AS charged_mwh,
         coalesce(sum(v) FILTER (WHERE v > 0), 0) / 12 AS discharged_mwh,
         coalesce(sum(abs(v)) FILTER (WHERE price IS NULL), 0) / 12 AS unpriced_mwh,
         coalesce(sum(-v * price) FILTER (WHERE v < 0), 0) / 12 AS charging_cost_aud,
         coalesce(sum(v * price) FILTER (WHERE v > 0), 0) / 12 AS discharging_revenue_aud
  FROM judged JOIN dim USING (facility_code) LEFT JOIN market ON ts = market.interval_ts AND dim.network_region = market.network_region
  WHERE outcome = 'used' AND m = 'power' AND (fuel LIKE 'battery%' OR fuel = 'pumps') GROUP BY facility_code)""")


def all_queries() -> dict[str, str]:
    return {
        "catalogue_units": CATALOGUE_UNITS_SQL,
        "operating_facilities": OPERATING_FACILITIES_SQL,
        "raw_observations": RAW_OBSERVATIONS_SQL,
        "unmapped_units": UNMAPPED_UNITS_SQL,
        "facility_attributes": FACILITY_ATTRIBUTES_SQL,
        "geocoded_facilities": GEOCODED_FACILITIES_SQL,
        "consolidated_contract": CONSOLIDATED_CONTRACT_SQL,
        "market_wide": MARKET_WIDE_SQL,
        "stg_market": STG_MARKET_SQL,
        "fuel_classification": FUEL_CLASSIFICATION_SQL,
        "fuel_type_table": FUEL_TYPE_TABLE_SQL,
        "observation_table": OBSERVATION_TABLE_SQL,
        "dim_facility": DIM_FACILITY_SQL,
        "facility_interval_fact": FACILITY_INTERVAL_FACT_SQL,
        "fuel_mix_daily": FUEL_MIX_DAILY_SQL,
        "region_intensity": REGION_INTENSITY_SQL,
        "diurnal_profile": DIURNAL_PROFILE_SQL,
        "category_totals": CATEGORY_TOTALS_SQL,
        "window_extent": WINDOW_EXTENT_SQL,
        "facility_stats": FACILITY_STATS_SQL,
        "fuel_group_mix": FUEL_GROUP_MIX_SQL,
        "market_stats": MARKET_STATS_SQL,
        "gross_region_totals": GROSS_REGION_TOTALS_SQL,
        "gross_fuel_intensity": GROSS_FUEL_INTENSITY_SQL,
        "gross_fuel_mix": GROSS_FUEL_MIX_SQL,
        "thermal_correlation": THERMAL_CORRELATION_SQL,
        "describe_metrics": DESCRIBE_METRICS_SQL,
        "facility_counts": FACILITY_COUNTS_SQL,
        "missingness": MISSINGNESS_SQL,
        "changed_rows": CHANGED_ROWS_SQL,
        "change_summary": CHANGE_SUMMARY_SQL,
        "census_stations": CENSUS_STATIONS_SQL,
        "reading_ledger": READING_LEDGER_SQL,
        "emissions_audit": EMISSIONS_AUDIT_SQL,
        "generation_value": GENERATION_VALUE_SQL,
        "storage_value": STORAGE_VALUE_SQL,
    }
