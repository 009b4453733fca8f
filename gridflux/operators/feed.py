"""Decoding the live feed and the batch views over decoded records.

`decode` and `quarantine` work on batch and streaming DataFrames alike; the
streaming jobs in `gridflux.streaming` apply them to a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflux.functions import expressions as X
from gridflux.sources.schemas import FEED_MESSAGE_JSON

_CORRUPT = "_corrupt"
_PARSE_SCHEMA = T.StructType([
    T.StructField("sent", T.ArrayType(FEED_MESSAGE_JSON)), T.StructField("end", T.IntegerType()), T.StructField(_CORRUPT, T.StringType())])

DECODED_COLUMNS = (
    "arrival_seq", "received_at", "event_time", "event_time_text", "facility_code", "facility_name",
    "network_id", "network_region", "fueltech_id", "capacity_registered_mw", "lat", "lon", "power_mw",
    "emissions_tco2e", "interval", "published_at",
)


def parsed(messages: DataFrame) -> DataFrame:
    """Messages with the parsed JSON object `m` and a `malformed` flag.

    A value is malformed when it is not a JSON object: it fails to parse, is
    truncated, or is another JSON type. Numbers are parsed from the sent text.
    """
    # The parser stops after one value, so the text is parsed inside an object: what follows the message then breaks it.
    whole = F.from_json(F.concat(F.lit('{"sent":['), "value", F.lit('],"end":1}')), _PARSE_SCHEMA, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"})
    with_m = messages.select("arrival_seq", "received_at", "value", whole.alias("w"))
    bad = (~F.col("value").rlike(r"^[ \t\r\n]*\{") | F.col(f"w.{_CORRUPT}").isNotNull() | (F.size("w.sent") != 1)
           | F.get("w.sent", F.lit(0)).isNull() | F.col("w.end").isNull())
    return with_m.select("arrival_seq", "received_at", "value", F.get("w.sent", F.lit(0)).alias("m"),
                         F.coalesce(bad, F.lit(True)).alias("malformed"))


def _typed(df: DataFrame) -> DataFrame:
    m = F.col("m")
    return df.select(
        "arrival_seq", "received_at",
        X.parse_instant(m["event_time"]).alias("event_time"),
        m["event_time"].alias("event_time_text"),
        m["facility_code"].alias("facility_code"),
        m["facility_name"].alias("facility_name"),
        m["network_id"].alias("network_id"),
        m["network_region"].alias("network_region"),
        m["fueltech_id"].alias("fueltech_id"),
        X.parse_number(m["capacity_registered_mw"]).alias("capacity_registered_mw"),
        X.parse_number(m["lat"]).alias("lat"),
        X.parse_number(m["lon"]).alias("lon"),
        X.parse_number(m["power_mw"]).alias("power_mw"),
        X.parse_number(m["emissions_tco2e"]).alias("emissions_tco2e"),
        m["interval"].alias("interval"),
        m["published_at"].alias("published_at"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Typed records of well-formed messages that carry a facility code."""
    p = parsed(messages)
    ok = ~F.col("malformed") & (F.coalesce(F.col("m.facility_code"), F.lit("")) != "")
    return _typed(p.where(ok))


def quarantine(messages: DataFrame) -> DataFrame:
    """Malformed messages with their arrival_seq and text, set aside for inspection."""
    return parsed(messages).where("malformed").select("arrival_seq", "received_at", "value")


def counters(messages: DataFrame) -> DataFrame:
    """Accepted messages, decode errors and the event time of the latest accepted arrival."""
    p = parsed(messages)
    accepted = ~F.col("malformed") & (F.coalesce(F.col("m.facility_code"), F.lit("")) != "")
    return p.agg(
        F.count_if(accepted).alias("received"),
        F.count_if("malformed").alias("decode_errors"),
        F.max_by(F.when(accepted, X.parse_instant(F.col("m.event_time"))),
                 F.when(accepted, F.col("arrival_seq"))).alias("last_event_time"),
    )


def latest_state_by(decoded: DataFrame, keys: list[str]) -> DataFrame:
    """The last-arrived record per key (arrival_seq is unique per message)."""
    rec = F.struct(*DECODED_COLUMNS)
    return decoded.groupBy(*keys).agg(F.max_by(rec, "arrival_seq").alias("r")).select("r.*")


def latest_state(decoded: DataFrame) -> DataFrame:
    """The last-arrived record of each facility, whatever its event time."""
    return latest_state_by(decoded, ["facility_code"])


def event_probes(decoded: DataFrame) -> DataFrame:
    """Distinct readable event times of the feed, the probes of the market lookups."""
    return decoded.where(F.col("event_time").isNotNull()).select(F.col("event_time").alias("probe_ts")).distinct()
