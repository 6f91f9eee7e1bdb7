"""Fixed-vocabulary encodings: one-hot vectors, severity weights, speed bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadcast.config import (INCIDENT_TYPES, SEVERITY_WEIGHTS, SPEED_BANDS, TOP_SPEED_BAND,
                             WEATHER_CONDITIONS)


def one_hot(label: Column, vocabulary: list[str]) -> Column:
    """Array of doubles with 1.0 at the label's position in ``vocabulary``.

    No category is dropped.  A label outside the vocabulary (case counts) or
    null gives null, so callers decide how to treat it.
    """
    return F.when(label.isin(vocabulary),
                  F.array(*[(label == v).cast("double") for v in vocabulary]))


def weather_one_hot(condition: Column) -> Column:
    """15-slot weather condition vector."""
    return one_hot(condition, WEATHER_CONDITIONS)


def incident_type_one_hot(event_type: Column) -> Column:
    """6-slot incident type vector; slot 5 stands for "no incident"."""
    return F.when(event_type.isNull(), F.array(*[F.lit(0.0)] * len(INCIDENT_TYPES),
                                               F.lit(1.0))).otherwise(
        F.when(event_type.isin(INCIDENT_TYPES),
               F.array(*[(event_type == v).cast("double") for v in INCIDENT_TYPES],
                       F.lit(0.0))))


def severity_weight(severity: Column, weights: dict[str, int] | None = None) -> Column:
    """Score weight of an incident severity; null for any other value."""
    table = weights or SEVERITY_WEIGHTS
    pairs = []
    for name, weight in table.items():
        pairs += [F.lit(name), F.lit(int(weight)).cast("bigint")]
    return F.when(severity.isNotNull(), F.try_element_at(F.create_map(*pairs), severity))


def speed_band(speed: Column) -> Column:
    """Congestion band of a speed in mph; lower bounds are inclusive."""
    expr = None
    for upper, label in SPEED_BANDS:
        expr = (F.when(speed < upper, F.lit(label)) if expr is None
                else expr.when(speed < upper, F.lit(label)))
    return F.when(speed.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(TOP_SPEED_BAND)))
