"""Message streams: typed records as JSON messages, and archive backfills.

A message is one row's message fields serialised as JSON text (the envelope
is not part of it).  Publishing writes messages to a topic folder; consuming
reads the folder as a stream and parses each message under the fixed
message schema, checkpointed so a restart neither loses nor repeats one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadcast.plans.tables import Tables
from roadcast.schemas import FEATURE_DDL, INCIDENT_DDL, READING_DDL, WEATHER_ARCHIVE, WEATHER_MESSAGE
from roadcast.session import new_run_dir
from roadcast.sources.archive import scan_archive
from roadcast.streaming.runner import finish, read_sink, start_to_parquet, table_stream

log = logging.getLogger(__name__)
REPORT, REPORT_DDL = "_report", "source STRING, messages BIGINT"     # readers of the topics skip it


def message_columns(ddl: str) -> list[str]:
    return [f.name for f in StructType.fromDDL(ddl).fields]


def to_messages(rows: DataFrame, ddl: str, *envelope: str) -> DataFrame:
    """Each row's message fields as JSON text in ``value``, behind the named envelope columns."""
    return rows.select(*envelope, F.to_json(F.struct(*message_columns(ddl))).alias("value"))


def from_messages(messages: DataFrame, ddl: str) -> DataFrame:
    """Contract rows parsed from a ``value`` column of JSON messages."""
    return messages.select(F.from_json("value", ddl).alias("m")).select("m.*")


def publish(stream: DataFrame, ddl: str, topic: str, checkpoint: str,
            available_now: bool = False) -> StreamingQuery:
    """Start publishing a stream of rows to a topic folder as JSON text messages."""
    writer = (to_messages(stream, ddl).writeStream.format("text").outputMode("append")
              .option("path", topic).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def consume(spark: SparkSession, topic: str, ddl: str, sink: str, checkpoint: str,
            available_now: bool = False) -> StreamingQuery:
    """Start consuming a topic folder into message rows at ``sink``."""
    return start_to_parquet(from_messages(spark.readStream.text(topic), ddl), sink, checkpoint,
                            available_now=available_now)


def message_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather archive rows published as messages and consumed back as message rows."""
    out = new_run_dir(spark, "weather-messages")
    weather = table_stream(spark, tables_dir, "weather_observations", WEATHER_ARCHIVE)
    finish(publish(weather, WEATHER_MESSAGE, f"{out}/topic", f"{out}/_checkpoints/publish", True))
    finish(consume(spark, f"{out}/topic", WEATHER_MESSAGE, f"{out}/consumed",
                   f"{out}/_checkpoints/consume", True))
    return read_sink(spark, f"{out}/consumed", WEATHER_MESSAGE).select(
        "name", "dt", "id", "visibility", "weather", "coord")


def narrowed(ddl: str) -> str:
    """The same message schema with 32-bit fractional numbers."""
    return ddl.replace("DOUBLE", "FLOAT")


def backfill(rows: DataFrame, ddl: str, topic: str, compression: str = "none") -> int:
    """Write archived rows as messages of schema ``ddl``, in publish-time order.

    Rows are range-partitioned and sorted by ``publish_time``, so the message
    files, taken in name order, hold the messages in publish-time order.
    Returns the number of messages, counted while they are written.
    """
    ordered = (rows.repartitionByRange("publish_time").sortWithinPartitions("publish_time")
               .select(*(F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in StructType.fromDDL(ddl).fields)))
    written = Observation()
    (to_messages(ordered, ddl).observe(written, F.count(F.lit(1)).alias("messages"))
     .write.mode("errorifexists").text(topic, compression=compression))
    return written.get["messages"]


def backfill_stream_job(spark: SparkSession, tables_dir: str, start: int = 1741161600,
                        end: int = 1741248000) -> DataFrame:
    """Feature messages of an archive range, replayed and read back from the topic."""
    out, ddl = new_run_dir(spark, "feature-backfill"), narrowed(FEATURE_DDL)
    backfill(scan_archive(Tables(spark, tables_dir).features, start, end), ddl, f"{out}/topic")
    finish(consume(spark, f"{out}/topic", ddl, f"{out}/consumed", f"{out}/_checkpoints/consume", True))
    return read_sink(spark, f"{out}/consumed", ddl)


# Archives that a replay can feed back into their streams, with their messages.
REPLAYED = {"incident_snapshots": INCIDENT_DDL, "weather_observations": WEATHER_MESSAGE,
            "detector_readings": READING_DDL}


def backfill_feeds(spark: SparkSession, tables_dir: str, archives: tuple[str, ...] = tuple(REPLAYED),
                   start: int = 1741334400, end: int = 1741676400, out_dir: str | None = None) -> DataFrame:
    """Feed what the archives received between two moments back into their streams.

    Each archive gets a topic of its own below ``out_dir`` (by default a new
    folder), written in publish-time order; both ends of the range are open.
    Topics are compressed: JSON repeats its field names in every message.
    The number of messages of each archive is logged and stored beside the topics,
    see :func:`backfill_report`.  Returns every message with its ``source``.
    """
    out, tables = out_dir or new_run_dir(spark, "feed-backfill"), Tables(spark, tables_dir)
    counts = []
    for name in archives:
        arrived = F.col("publish_time")
        rows = tables[name].where((arrived > F.lit(start * 1_000_000)) & (arrived < F.lit(end * 1_000_000)))
        counts.append((name, backfill(rows, narrowed(REPLAYED[name]), f"{out}/source={name}", "snappy")))
        log.info("replayed %d messages of %s", counts[-1][1], name)
    spark.createDataFrame(counts, REPORT_DDL).write.parquet(f"{out}/{REPORT}")
    return spark.read.text(out).select("source", F.col("value").alias("message"))


def backfill_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Number of ``messages`` of each ``source`` that a backfill wrote below ``out_dir``."""
    return spark.read.schema(REPORT_DDL).parquet(f"{out_dir}/{REPORT}")
