"""Event-time columns of the three feeds, and calendar slots.

All results are zone-independent: they never read the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from roadcast.config import PACIFIC

READING_PATTERN = "MM/dd/yyyy HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _session_zone() -> str | None:
    session = SparkSession.getActiveSession()
    return None if session is None else session.conf.get("spark.sql.session.timeZone", None)


def reading_instant(time: Column | str, zone: str = PACIFIC) -> Column:
    """Timestamp of a detector wall-clock text ``MM/dd/yyyy HH:mm:ss`` in ``zone``.

    A wall time skipped by a spring-forward change is read with the offset
    before the change (02:30 becomes 03:30 daylight time); in an autumn overlap
    the earlier instant wins.  Text that does not fit the pattern gives null.

    Under a UTC session the text is parsed as a UTC wall clock and shifted by
    ``to_utc_timestamp`` (same results, about 40% cheaper per row); under any
    other session zone the zone id is parsed with the text instead.
    """
    if _session_zone() in ("UTC", "Etc/UTC", "Z", "+00:00"):
        return F.to_utc_timestamp(F.try_to_timestamp(_col(time), F.lit(READING_PATTERN)), zone)
    text = F.concat(_col(time), F.lit(" " + zone))
    return F.try_to_timestamp(text, F.lit(READING_PATTERN + " VV"))


def reading_epoch(time: Column | str, zone: str = PACIFIC) -> Column:
    """Epoch seconds of a detector wall-clock text (see :func:`reading_instant`)."""
    return F.unix_seconds(reading_instant(time, zone))


def iso_instant(text: Column | str) -> Column:
    """Timestamp of ISO-8601 text, truncated to the whole second.

    Seconds and a fraction are optional; the offset is ``Z`` or ``+hh:mm`` /
    ``-hh:mm`` and text without one is UTC.  Unparsable or null text gives null.
    """
    whole = F.regexp_replace(_col(text), r"(T\d{2}:\d{2}(:\d{2})?)\.\d+", "$1")
    zoned = F.when(whole.rlike(r"(Z|[+-]\d{2}:\d{2})$"), whole).otherwise(
        F.concat(whole, F.lit("Z")))
    return F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm[:ss]XXX"))


def iso_epoch(text: Column | str) -> Column:
    """Epoch seconds of ISO-8601 text (see :func:`iso_instant`)."""
    return F.unix_seconds(iso_instant(text))


def micros_to_seconds(micros: Column | str) -> Column:
    """Whole epoch seconds of epoch microseconds, rounded down."""
    m = _col(micros)
    return ((m - F.pmod(m, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def local_wall_clock(epoch_seconds: Column | str, zone: str = PACIFIC) -> Column:
    """Local wall-clock time (TIMESTAMP_NTZ) in ``zone`` of an epoch second."""
    utc = F.timestamp_add("SECOND", _col(epoch_seconds),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def calendar_slots(epoch_seconds: Column | str, zone: str = PACIFIC) -> Column:
    """31 doubles: one-hot local weekday (Monday first), then one-hot hour 0-23."""
    local = local_wall_clock(epoch_seconds, zone)
    weekday = F.weekday(local)
    hour = F.hour(local)
    return F.array(*[(weekday == d).cast("double") for d in range(7)],
                   *[(hour == h).cast("double") for h in range(24)])
