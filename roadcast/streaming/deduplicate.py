"""Incident and weather messages without the broker's repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadcast.schemas import INCIDENT_DDL, INCIDENTS_ARCHIVE, WEATHER_ARCHIVE, WEATHER_DDL
from roadcast.session import new_run_dir
from roadcast.streaming.messages import to_messages
from roadcast.streaming.runner import finish, read_sink, start_to_parquet, table_stream

DELIVERED = "source STRING, message_id STRING, publish_time BIGINT, message STRING"


def delivered(rows: DataFrame, source: str, ddl: str) -> DataFrame:
    """Delivered messages of one feed, with the name of their ``source``."""
    return to_messages(rows, ddl, "message_id", "publish_time").select(
        F.lit(source).alias("source"), "message_id", "publish_time", F.col("value").alias("message"))


def deduplicate(messages: DataFrame, redelivery: str = "1 hour") -> DataFrame:
    """Each message of a stream once, by ``source`` and ``message_id``.

    Copies carry the publish time of the first delivery.  An id is forgotten
    when the stream has moved on by ``redelivery``, the longest time after which
    the broker still delivers again.
    """
    return (messages.withColumn("published", F.timestamp_micros("publish_time"))
            .withWatermark("published", redelivery)
            .dropDuplicatesWithinWatermark(["source", "message_id"]).drop("published"))


def run_deduplication(messages: DataFrame, out_dir: str, redelivery: str = "1 hour",
                      available_now: bool = False) -> StreamingQuery:
    """Start passing messages on to ``{out_dir}/messages``, each once."""
    return start_to_parquet(deduplicate(messages, redelivery), f"{out_dir}/messages",
                            f"{out_dir}/_checkpoints/messages", partition_by=["source"],
                            available_now=available_now)


def deduplicated_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All archived incident and weather messages, each once.

    The feeds run as separate streams: one that lags behind the other would
    otherwise fall out of the common time window.
    """
    out = new_run_dir(spark, "deduplicated-messages")
    feeds = {"incident_snapshots": (INCIDENTS_ARCHIVE, INCIDENT_DDL), "weather_observations": (WEATHER_ARCHIVE, WEATHER_DDL)}
    finish(*(run_deduplication(delivered(table_stream(spark, tables_dir, name, archive), name, ddl),
                               f"{out}/{name}", available_now=True) for name, (archive, ddl) in feeds.items()))
    found = [read_sink(spark, f"{out}/{name}/messages", DELIVERED) for name in feeds]
    return found[0].unionByName(found[1])
