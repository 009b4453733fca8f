"""Grid settings shared by every job.

All domain constants live here in one frozen object so a job for another
window, market or rule set is a `replace(DEFAULT, ...)` away.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone


def _utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# The five market regions, with the state each one lies in and the centroid
# (lat, lon) used when a facility's own point is missing or implausible.
REGION_STATES = {"NSW1": "NSW", "QLD1": "QLD", "VIC1": "VIC", "SA1": "SA", "TAS1": "TAS"}
REGION_CENTROIDS = {
    "NSW1": (-32.16, 147.02),
    "QLD1": (-22.58, 144.43),
    "VIC1": (-36.85, 144.28),
    "SA1": (-34.29, 135.71),
    "TAS1": (-42.02, 146.60),
}

# Metric names accepted in landed series (compared lower-cased) and the
# contract column each one feeds.
METRIC_ALIASES = {
    "power": "power_mw",
    "power_mw": "power_mw",
    "emissions": "emissions_tco2e",
    "emissions_tco2e": "emissions_tco2e",
    "co2_emissions": "emissions_tco2e",
}

# Warehouse fuel rule: fuels in this set are renewable (category Renewable).
RENEWABLE_FUELS = (
    "solar_utility", "solar_rooftop", "wind", "hydro", "pumps",
    "bioenergy_biomass", "bioenergy_biogas",
)
# Live-feed rule: fuels counted as clean generation in live headline figures.
LIVE_CLEAN_FUELS = (
    "solar_utility", "solar_rooftop", "solar", "wind", "hydro",
    "bioenergy_biomass", "bioenergy_biogas", "pumps",
)

# Dashboard fuel groups summed into the mix subtotals.
RENEWABLE_GROUPS = ("Hydro", "Wind", "Solar", "Bioenergy")
FOSSIL_GROUPS = ("Coal", "Gas", "Distillate")
MIX_GROUP_ORDER = ("Coal", "Gas", "Distillate", "Bioenergy", "Hydro", "Wind", "Solar", "Storage")


@dataclass(frozen=True)
class GridConfig:
    """Window, time and geography settings of one grid job."""

    window_start: datetime = _utc("2026-05-12T00:00:00")
    window_end: datetime = _utc("2026-05-19T00:00:00")
    interval_minutes: int = 5
    local_zone: str = "Australia/Sydney"
    # Zone in which `interval_date` is taken; UTC by decision, see README.
    date_zone: str = "UTC"
    network_default: str = "NEM"
    regions: tuple[str, ...] = ("NSW1", "QLD1", "VIC1", "SA1", "TAS1")
    # Plausible box for Australian coordinates, bounds inclusive.
    lat_min: float = -44.0
    lat_max: float = -9.0
    lon_min: float = 112.0
    lon_max: float = 154.5
    # Landed-file planning: windows of at most this many days, codes per request.
    fetch_window_days: int = 7
    fetch_batch_size: int = 25
    # Largest dimension (bytes) that a join may broadcast; larger ones shuffle.
    broadcast_max_bytes: int = 256 << 20
    # Upper bound on the rows of any catalogue-derived dimension, proven once by
    # counting the catalogue's unit rows; None means each join counts its side.
    dimension_rows: int | None = None
    region_states: dict = field(default_factory=lambda: dict(REGION_STATES))
    region_centroids: dict = field(default_factory=lambda: dict(REGION_CENTROIDS))
    metric_aliases: dict = field(default_factory=lambda: dict(METRIC_ALIASES))

    @property
    def intervals_per_hour(self) -> float:
        return 60.0 / self.interval_minutes

    @property
    def hours_per_interval(self) -> float:
        return self.interval_minutes / 60.0


DEFAULT = GridConfig()
