"""Column-to-column building blocks shared by batch and streaming jobs."""

from roadcast.functions.encode import (incident_type_one_hot, one_hot, severity_weight,
                                       speed_band, weather_one_hot)
from roadcast.functions.geo import geodesic_miles
from roadcast.functions.replay import ReplayClock
from roadcast.functions.time import (calendar_slots, iso_epoch, micros_to_seconds,
                                     reading_epoch)
from roadcast.functions.vector import dot

__all__ = ["calendar_slots", "dot", "incident_type_one_hot", "iso_epoch",
           "micros_to_seconds", "one_hot", "reading_epoch", "ReplayClock",
           "severity_weight", "weather_one_hot"]
