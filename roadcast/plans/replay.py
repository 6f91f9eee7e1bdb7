"""Replay of archived messages on a sped-up clock.

A replay walks a simulated timeline faster than real time.  At each real
tick it selects, per source archive, the messages published in the trailing
``fetch_interval`` before the tick's simulated time (open at both ends) and
republishes them.  Here the ticks are a small generated table and the slice
selection is a range join, run as an equi-join on time buckets followed by
the exact bounds, so each archive row meets only the ticks that can hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.replay import ReplayClock
from roadcast.plans.tables import Tables
from roadcast.sources.network import BROADCAST_MAX_ROWS

DEFAULT_CLOCK = ReplayClock(real_start=1767225600, sim_start=1741334400, sim_end=1741420800,
                            speed=2)


def rescale_time_job(spark: SparkSession, tables_dir: str,
                     clock: ReplayClock = DEFAULT_CLOCK) -> DataFrame:
    """Real time at which a replay republishes each archived weather message."""
    sim = (F.col("publish_time").cast("double") / F.lit(1e6))
    return Tables(spark, tables_dir).weather.select(
        "message_id", sim.alias("sim_time"), clock.real(sim).alias("real_time"))


def replay_phase_job(spark: SparkSession, tables_dir: str,
                     clock: ReplayClock = DEFAULT_CLOCK) -> DataFrame:
    """Phase (before, active, after) of every archived incident message."""
    t = F.col("publish_time").cast("double") / F.lit(1e6)
    return Tables(spark, tables_dir).incidents.select("message_id", "publish_time",
                                                      clock.phase(t).alias("phase"))


def ticks(spark: SparkSession, clock: ReplayClock, every: int) -> DataFrame:
    """Real ticks ``real_start + every * k`` whose simulated time is inside the range."""
    span = clock.sim_end - clock.sim_start
    n = -(-span // (every * clock.speed))  # ticks with simulated time below sim_end
    return (spark.range(0, n).select((F.lit(clock.real_start) + F.col("id") * every)
                                     .alias("tick"))
            .withColumn("sim_time", clock.simulated(F.col("tick")))
            .where(clock.phase(F.col("sim_time")) == "active"))


def replay_slices(spark: SparkSession, sources: dict[str, DataFrame], clock: ReplayClock,
                  every: int = 300, fetch_interval_s: int = 600) -> DataFrame:
    """One row per tick, source and archived row published inside the tick's slice.

    A row with arrival second ``p`` lies in the slice of simulated time ``s``
    when ``s - fetch_interval < p < s``.  Ticks are bucketed by
    ``fetch_interval``; a row can only meet ticks of its own or the next bucket.
    """
    b = int(fetch_interval_s)
    tk = ticks(spark, clock, every)
    tk = tk.withColumn("bucket", F.explode(F.array(
        F.floor(F.col("sim_time") / b), F.floor(F.col("sim_time") / b) - 1)))
    # Two rows per tick; the tick count follows from the clock, not the data.
    n_rows = 2 * -(-(clock.sim_end - clock.sim_start) // (every * clock.speed))
    limit = int(spark.conf.get("roadcast.broadcast.maxRows", str(BROADCAST_MAX_ROWS)))
    if n_rows <= limit:
        tk = F.broadcast(tk)
    out = None
    for name, df in sources.items():
        rows = (df.select("message_id", "publish_time")
                .withColumn("p", F.col("publish_time").cast("double") / F.lit(1e6))
                .withColumn("bucket", F.floor(F.col("p") / b)))
        joined = (rows.join(tk, "bucket")
                  .where((F.col("p") > F.col("sim_time") - b) & (F.col("p") < F.col("sim_time")))
                  .select("tick", "sim_time", F.lit(name).alias("source"), "message_id",
                          "publish_time"))
        out = joined if out is None else out.unionByName(joined)
    return out


def replay_slices_job(spark: SparkSession, tables_dir: str,
                      clock: ReplayClock = DEFAULT_CLOCK, every: int = 300,
                      fetch_interval_minutes: int = 10) -> DataFrame:
    """Archived incident and weather messages selected by each tick of a replay."""
    t = Tables(spark, tables_dir)
    return replay_slices(spark, {"incidents": t.incidents, "weather": t.weather}, clock, every,
                         fetch_interval_minutes * 60)



# Reference SQL (DuckDB dialect, tables as views under their names).
REPLAY_PHASES_SQL = """
SELECT message_id, publish_time,
       CASE WHEN publish_time / 1e6 < 1741334400 THEN 'before'
            WHEN publish_time / 1e6 >= 1741420800 THEN 'after' ELSE 'active' END AS phase
FROM incident_snapshots
"""

REPLAY_REAL_TIMES_SQL = """
SELECT message_id, publish_time / 1e6 AS sim_time,
       1767225600 + (publish_time / 1e6 - 1741334400) / 2 AS real_time
FROM weather_observations
"""

REPLAY_SLICES_SQL = """
WITH ticks AS (SELECT 1767225600 + 300 * k AS tick, 1741334400 + 300 * k * 2 AS sim_time
               FROM range(0, 100000) r(k) WHERE 1741334400 + 600 * k < 1741420800),
src AS (SELECT 'incidents' AS source, message_id, publish_time FROM incident_snapshots
        UNION ALL SELECT 'weather', message_id, publish_time FROM weather_observations)
SELECT tick, sim_time, source, message_id, publish_time
FROM ticks JOIN src ON publish_time / 1e6 > sim_time - 600 AND publish_time / 1e6 < sim_time
"""
