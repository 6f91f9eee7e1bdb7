"""Constants of the feature model and run defaults.

Every constant is also a parameter of the function that uses it; these are
the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Detector wall clocks and the calendar slots use this zone.
PACIFIC = "America/Los_Angeles"

# Incident event types, in slot order; slot 5 means "no incident".
INCIDENT_TYPES = ["CONSTRUCTION", "SPECIAL_EVENT", "INCIDENT", "WEATHER_CONDITION",
                  "ROAD_CONDITION"]

# Weather conditions, in slot order.
WEATHER_CONDITIONS = ["Thunderstorm", "Drizzle", "Rain", "Snow", "Mist", "Smoke", "Haze",
                      "Dust", "Fog", "Sand", "Ash", "Squall", "Tornado", "Clear", "Clouds"]

# Incident severity to score weight.
SEVERITY_WEIGHTS = {"Minor": 1, "Moderate": 2, "Major": 3, "Severe": 4, "Unknown": 1}

# Speed assumed for a station without a usable reading, mph.
DEFAULT_SPEED_MPH = 60.0
# Incidents farther than this from a segment's point do not affect it, miles.
INCIDENT_RADIUS_MILES = 10.0
# Decay constants of the incident score: age in seconds, distance in miles.
SCORE_AGE_SCALE_S = 1800.0
SCORE_DISTANCE_SCALE_MILES = 5.0
# Visibility assumed when none is reported, metres.
DEFAULT_VISIBILITY = 10000.0
# Weather condition assumed when a window has no observation.
DEFAULT_CONDITION = "Clear"

# Congestion bands of the dashboard map, lower bounds inclusive.
SPEED_BANDS = [(30.0, "under_30"), (40.0, "30_40"), (50.0, "40_50"), (60.0, "50_60")]
TOP_SPEED_BAND = "60_plus"

# Feature vector layout: 7 incident, 1 speed, 16 weather, 7 weekday, 24 hour slots.
SPEED_SLOT = 7
SCORE_SLOT = 6

# Dashboard defaults: the map shows speeds below this cap.
MAP_SPEED_CAP = 100.0
MAP_SIZE_DIVISOR = 20.0
MAP_SPAN_S = 300


@dataclass(frozen=True)
class Run:
    """Bounds and windowing of one feature run.

    Archive rows are selected by arrival: ``start - size <= publish_time < end``
    (seconds), so the first window of the run is full.  Windows are
    ``[e - size, e)`` and only window ends ``start <= e < end`` are kept.
    """

    start: int
    end: int
    version: int = 3
    size: int = 900
    period: int = 300

    @property
    def scan_from_us(self) -> int:
        return (self.start - self.size) * 1_000_000

    @property
    def scan_to_us(self) -> int:
        return self.end * 1_000_000
