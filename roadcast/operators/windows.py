"""Event-time sliding windows.

Windows start at multiples of ``period`` seconds since the epoch and last
``size`` seconds, half-open ``[start, start + size)``; a row belongs to every
window holding its event time, so with 900/300 each row lands in three.  A
window is identified by its end.  Spark's ``window`` function does the
assignment, which keeps the window usable as a watermarked event-time key in
streaming aggregations.  When the period exceeds the size (gaps between
windows), tumbling windows of one period are taken and only their first
``size`` seconds are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_event_ts(df: DataFrame, event_time: str = "event_time") -> DataFrame:
    """Add ``event_ts`` (timestamp) from epoch seconds; rows without one drop out.

    An existing ``event_ts`` (for example one carrying a stream's watermark)
    is kept as it is.
    """
    if "event_ts" in df.columns:
        return df
    return (df.where(F.col(event_time).isNotNull())
            .withColumn("event_ts", F.timestamp_seconds(F.col(event_time))))


def assign_windows(df: DataFrame, size: int, period: int,
                   event_ts: str = "event_ts") -> DataFrame:
    """One row per input row and window holding its ``event_ts``; adds ``window``."""
    if period <= size:
        return df.withColumn("window", F.window(event_ts, f"{size} seconds",
                                                f"{period} seconds"))
    tumbling = df.withColumn("window", F.window(event_ts, f"{period} seconds"))
    return tumbling.where(
        F.col(event_ts) < F.col("window.start") + F.make_dt_interval(secs=F.lit(size)))


def windows_by_end(df: DataFrame, size: int, period: int) -> DataFrame:
    """One row per batch row and window holding its ``event_time``; adds ``window``, its end second.

    The same windows as :func:`assign_windows` without a struct for each, which
    is most of the cost where a row does little else.  Rows without an event
    time drop out.
    """
    time = F.col("event_time")
    last = time - F.pmod(time, F.lit(int(period))) + F.lit(int(size))
    ends = F.array(*[last - F.lit(i * int(period)) for i in range(-(-size // period))])
    return df.where(time.isNotNull()).withColumn("window", F.explode(ends)).where(F.col("window") > time)


def window_end(size: int, period: int, window: str = "window") -> Column:
    """Window end in epoch seconds."""
    if period <= size:
        return F.unix_seconds(F.col(f"{window}.end"))
    return F.unix_seconds(F.col(f"{window}.start")) + F.lit(int(size))


def end_of(df: DataFrame, size: int, period: int, window: str = "window") -> Column:
    """Window end in epoch seconds of ``df``'s window column.

    Batch plans key windows by their end second (a plain long groups faster
    than the window struct); streaming plans keep Spark's window struct, which
    carries the watermark.
    """
    if isinstance(df.schema[window].dataType, StructType):
        return window_end(size, period, window)
    return F.col(window)


def in_run(timestamp: Column, start: int | None, end: int | None) -> Column:
    """Window ends inside ``[start, end)``; open bounds are unrestricted."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (timestamp >= F.lit(int(start)))
    if end is not None:
        cond = cond & (timestamp < F.lit(int(end)))
    return cond


def sliding_windows(df: DataFrame, size: int, period: int,
                    event_time: str = "event_time") -> DataFrame:
    """Rows with ``window_end`` for each window containing their event time."""
    windowed = assign_windows(with_event_ts(df, event_time), size, period)
    return windowed.withColumn("window_end", window_end(size, period)).drop("window", "event_ts")
