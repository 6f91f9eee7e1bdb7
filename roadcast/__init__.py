"""roadcast: freeway speed features, scoring and dashboards on Apache Spark.

The package turns three traffic feeds -- loop-detector readings, incident
reports and weather observations -- into one feature vector per road segment
and sliding time window, scores those vectors with a versioned linear model
and answers the map and chart queries of a congestion dashboard.

Layout:

* ``functions``  -- ``Column -> Column`` building blocks (time parsing,
  geodesic distance, encodings, dot product, replay clock).
* ``sources``    -- readers and writers: archives, the network document,
  landed raw files and pages, sinks.
* ``operators``  -- ``DataFrame -> DataFrame`` steps: feed-to-segment
  matching, event-time windows, window aggregates, vector assembly, scoring.
* ``plans``      -- end-to-end batch jobs composed from the operators.
* ``streaming``  -- the same rules run as Structured Streaming queries.
"""

from roadcast.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
