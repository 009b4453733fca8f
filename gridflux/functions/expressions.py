"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen;
none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, GridConfig, LIVE_CLEAN_FUELS, RENEWABLE_FUELS

def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL for NULL or empty text: an empty value counts as missing."""
    return F.nullif(col(c), F.lit(""))


def zero_to_null(c) -> Column:
    """NULL for NULL or 0: a zero coordinate counts as missing."""
    c = col(c)
    return F.when(c != 0, c)


# ISO-8601 instant with an explicit offset: date, 'T', time to the minute with
# optional seconds and fraction, then 'Z' or +hh:mm / -hh:mm.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"


def parse_instant(c) -> Column:
    """An ISO-8601 instant with its offset ('Z' or +hh:mm), else NULL.

    The shape is checked first, so the lenient cast never accepts '2026',
    'now' or a local time without offset.
    """
    t = col(c)
    return F.when(t.rlike(ISO_INSTANT), t.try_cast("timestamp"))


# A decimal number with an optional exponent; the cast alone would also take '12d', '0x1p3' and 'Infinity'.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def read_number(c) -> Column:
    """A double from decimal text, infinite if beyond the type's range; other text gives NULL."""
    return F.when(col(c).rlike(DECIMAL_NUMBER), col(c).try_cast("double"))


def finite(v) -> Column:
    """Whether a number is there and finite."""
    return F.coalesce(F.abs(v) < float("inf"), F.lit(False))


def parse_number(c) -> Column:
    """A finite double from text; NaN, infinite, empty and non-numeric text give NULL."""
    v = read_number(c)
    return F.when(finite(v), v)


def nan_to_null(c) -> Column:
    return F.nanvl(col(c), F.lit(None).cast("double"))


def clip0(c) -> Column:
    """Clip below at 0, keeping NULL (unlike `greatest`, which turns NULL to 0)."""
    c = col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def clip0_or_zero(c) -> Column:
    """Clip below at 0 with NULL counted as 0."""
    return F.coalesce(clip0(c), F.lit(0.0))


def safe_ratio(num, den) -> Column:
    """num / den when den > 0, else NULL."""
    den = col(den)
    return F.when(den > 0, col(num) / den)


def fuel_category(c) -> Column:
    """Warehouse category of a fuel: Fossil, Renewable, Storage or Other."""
    f = F.lower(col(c))
    return (
        F.when(f.startswith("coal") | f.startswith("gas") | f.startswith("distillate"), "Fossil")
        .when(f.isin(*RENEWABLE_FUELS), "Renewable")
        .when(f.startswith("battery"), "Storage")
        .otherwise("Other")
    )


def is_renewable(c) -> Column:
    """Warehouse renewable flag: exact membership in the renewable set."""
    return col(c).isin(*RENEWABLE_FUELS)


def fuel_group(c) -> Column:
    """Dashboard fuel group (case-sensitive prefixes); NULL fuel gives Other."""
    f = col(c)
    return (
        F.when(f.startswith("coal"), "Coal")
        .when(f.startswith("gas"), "Gas")
        .when(f.startswith("solar"), "Solar")
        .when(f.startswith("wind"), "Wind")
        .when(f == "hydro", "Hydro")
        .when(f.startswith("battery") | (f == "pumps"), "Storage")
        .when(f.startswith("bioenergy"), "Bioenergy")
        .when(f == "distillate", "Distillate")
        .otherwise("Other")
    )


def profile_group(c) -> Column:
    """Fuel group of the contract profile: as `fuel_group`, but distillate is Other."""
    f = col(c)
    return F.when(f == "distillate", "Other").otherwise(fuel_group(f))


def live_clean(c) -> Column:
    """Live-feed clean flag: exact membership in the clean set."""
    return col(c).isin(*LIVE_CLEAN_FUELS)


def region_state(c, cfg: GridConfig = DEFAULT) -> Column:
    """State of a market region; NULL for other or NULL regions."""
    m = F.create_map(*[x for k, v in cfg.region_states.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, col(c))


def region_centroid(c, cfg: GridConfig = DEFAULT) -> tuple[Column, Column]:
    """(lat, lon) centroid of a market region; NULLs for other regions."""
    lat_m = F.create_map(*[x for k, v in cfg.region_centroids.items() for x in (F.lit(k), F.lit(v[0]))])
    lon_m = F.create_map(*[x for k, v in cfg.region_centroids.items() for x in (F.lit(k), F.lit(v[1]))])
    return F.try_element_at(lat_m, col(c)), F.try_element_at(lon_m, col(c))


def in_box(lat, lon, cfg: GridConfig = DEFAULT) -> Column:
    """True when both are non-null and inside the Australian box; false otherwise."""
    lat, lon = col(lat), col(lon)
    inside = lat.between(cfg.lat_min, cfg.lat_max) & lon.between(cfg.lon_min, cfg.lon_max)
    return F.coalesce(inside, F.lit(False))


def local_time(ts, cfg: GridConfig = DEFAULT) -> Column:
    """Wall-clock time in the local zone as TIMESTAMP_NTZ (session zone is UTC)."""
    return F.from_utc_timestamp(col(ts), cfg.local_zone).cast("timestamp_ntz")


def iso_utc_text(ts) -> Column:
    """Instant as 'YYYY-MM-DDTHH:MM:SS+00:00' (session zone is UTC)."""
    return F.date_format(col(ts), "yyyy-MM-dd'T'HH:mm:ssxxx")
