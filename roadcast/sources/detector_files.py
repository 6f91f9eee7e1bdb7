"""Landed detector files: gzip archives of headerless CSV lines, one per district-day.

Each line holds 12 station fields (time, station_id, district, freeway,
direction, lane_type, station_length, samples, percentage_observed,
total_flow, average_occupancy, average_speed) and then five fields per lane
(samples, flow, occupancy, speed, observed flag).  The pipeline is
select files -> decompress and split lines -> type station fields -> fold lane
groups -> store defaults as missing -> stamp publish time.  Everything but
decompression is Spark expressions; gzip is not splittable, so each file is
decompressed by one task, streamed in bounded chunks of lines.
"""

from __future__ import annotations

import gzip
import io
import sys
from collections.abc import Iterator
from datetime import date, timedelta
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.config import PACIFIC
from roadcast.functions.time import reading_instant
from roadcast.schemas import LANE_DDL

LINE_CHUNK = 50_000
PIECE_BYTES = 1 << 11      # of a compressed file; Python gets up to 10,000 pieces at once

# Python workers receive this module's functions by value, so jobs run even
# where the package is installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DayRequestError(ValueError):
    """Requested day labels span more than one year."""


def day_labels(days: list[str] | None = None, as_of: date | str | None = None) -> list[str]:
    """``yyyy_MM_dd`` labels to load: ``days``, or the day before ``as_of``.

    All labels must share one year.
    """
    if not days:
        if as_of is None:
            from datetime import datetime
            from zoneinfo import ZoneInfo
            as_of = datetime.now(ZoneInfo(PACIFIC)).date()
        day = date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        days = [(day - timedelta(days=1)).strftime("%Y_%m_%d")]
    years = {d[:4] for d in days}
    if len(years) > 1:
        raise DayRequestError(f"requested days span several years: {sorted(years)}")
    return list(days)


def select_daily_files(files: DataFrame, labels: list[str]) -> DataFrame:
    """Files whose name contains any of the day labels (each file once)."""
    cond = F.lit(False)
    for label in labels:
        cond = cond | F.col("file_name").contains(label)
    return files.where(cond)


class _Pieces(io.RawIOBase):
    """The pieces of one file as a readable stream."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces, self._rest = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._rest:
            piece = next(self._pieces, None)
            if piece is None:
                return 0
            self._rest = memoryview(piece)
        n = min(len(buffer), len(self._rest))
        buffer[:n], self._rest = self._rest[:n], self._rest[n:]
        return n


def _numbered(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[int, str], bytes]]:
    """Pieces under the number and name of their file; piece 0 starts a file."""
    file = 0
    for batch in batches:
        for name, piece, content in zip(batch["file_name"], batch["piece"], batch["content"]):
            file += piece == 0
            yield (file, name), content


def _split_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for (_, name), pieces in groupby(_numbered(batches), itemgetter(0)):
        names, numbers, lines = [], [], []
        with gzip.GzipFile(fileobj=io.BufferedReader(_Pieces(content for _, content in pieces))) as fh:
            text = io.TextIOWrapper(fh, encoding="utf-8", newline="\n")
            for number, raw in enumerate(text, start=1):
                line = raw.removesuffix("\n").removesuffix("\r")
                if not line:
                    continue
                names.append(name)
                numbers.append(number)
                lines.append(line)
                if len(lines) >= LINE_CHUNK:
                    yield pd.DataFrame({"file_name": names, "line_number": numbers, "line": lines})
                    names, numbers, lines = [], [], []
        if lines:
            yield pd.DataFrame({"file_name": names, "line_number": numbers, "line": lines})


def read_lines(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per non-empty line: ``file_name``, ``line_number`` (1-based), ``line``.

    Each file is decompressed by one task, which gets it in pieces and never
    holds it whole in Python.  Where many small files share a partition,
    ``partitions`` deals them over more tasks first.
    """
    landed = files.select("file_name", "content")
    if partitions:
        landed = landed.repartition(partitions)
    last = F.floor(F.octet_length("content") / PIECE_BYTES).cast("int")
    pieces = landed.withColumn("piece", F.explode(F.sequence(F.lit(0), last))).withColumn(
        "content", F.substring("content", F.col("piece") * PIECE_BYTES + 1, F.lit(PIECE_BYTES)))
    return pieces.mapInPandas(_split_lines, "file_name STRING, line_number BIGINT, line STRING")


def split_fields(line: Column) -> Column:
    """Comma-separated fields of a line, empty ones kept.

    A field that starts with a double quote runs to its closing quote; the
    enclosing quotes go, and a doubled quote inside stands for one.
    """
    # The added comma gives every match a character, so empty fields are found too.
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line),
                                  F.lit(r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'), F.lit(1))

    def unquote(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        whole = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        return F.when(whole, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.when(line.contains('"'), F.transform(quoted, unquote)).otherwise(F.split(line, ",", -1))


def read_detector_csv(files: DataFrame) -> DataFrame:
    """Lines split into their text fields: ``fields`` ARRAY<STRING>."""
    return read_lines(files).select("file_name", "line_number", split_fields(F.col("line")).alias("fields"))


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


#: Numbers as the detectors write them; nothing is trimmed.
NUMBER_PATTERNS = {"bigint": r"\A[+-]?[0-9]+\z",
                   "double": r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"}


def _number(text: Column, kind: str) -> Column:
    """Empty or missing text is null; anything else must be a number, or the job fails."""
    return (F.when(text.isNull() | (text == ""), F.lit(None).cast(kind))
            .when(text.rlike(NUMBER_PATTERNS[kind]), text.cast(kind))
            .otherwise(F.raise_error(F.concat(F.lit("not a number: "), text)).cast(kind)))


STATION_FIELDS = [("time", "string"), ("station_id", "bigint"), ("district", "bigint"),
                  ("freeway", "bigint"), ("direction", "string"), ("lane_type", "string"),
                  ("station_length", "double"), ("samples", "bigint"),
                  ("percentage_observed", "bigint"), ("total_flow", "bigint"),
                  ("average_occupancy", "double"), ("average_speed", "double")]


def station_columns() -> list[Column]:
    cols = []
    for i, (name, kind) in enumerate(STATION_FIELDS):
        if kind == "string":
            cols.append(_field(i).alias(name))
        elif name == "station_length":
            cols.append(F.coalesce(_number(_field(i), kind), F.lit(0.0)).alias(name))
        else:
            cols.append(_number(_field(i), kind).alias(name))
    return cols


def type_readings(lines: DataFrame) -> DataFrame:
    """Type the 12 station fields by position; blank numbers are null
    (blank ``station_length`` is 0.0), zeros stay zeros."""
    return lines.select("file_name", "line_number", *station_columns())


def lanes_column() -> Column:
    """Complete groups of five fields after the 12th, folded into lane records.

    A group with blank samples and flag 0 is an unused lane and is dropped; a
    trailing partial group is ignored.  ``observed`` is flag = 1, false for a
    blank flag; a flag that is no number fails the job.
    """
    n_groups = F.floor((F.size("fields") - F.lit(12)) / F.lit(5)).cast("int")

    def group(k: Column) -> Column:
        base = k * 5 + 12
        flag = _number(F.get(F.col("fields"), base + 4), "double")
        samples = F.get(F.col("fields"), base)
        return F.struct(samples.alias("s_text"), flag.alias("flag"),
                        _number(samples, "bigint").alias("samples"),
                        _number(F.get(F.col("fields"), base + 1), "bigint").alias("flow"),
                        _number(F.get(F.col("fields"), base + 2), "double")
                        .alias("average_occupancy"),
                        _number(F.get(F.col("fields"), base + 3), "double")
                        .alias("average_speed"))

    groups = F.transform(F.sequence(F.lit(0), n_groups - 1), group)
    kept = F.filter(groups, lambda g: ~F.coalesce(
        (g["s_text"] == "") & (g["flag"] == 0), F.lit(False)))
    lanes = F.transform(kept, lambda g: F.struct(
        g["samples"].alias("samples"), g["flow"].alias("flow"),
        g["average_occupancy"].alias("average_occupancy"),
        g["average_speed"].alias("average_speed"),
        F.coalesce(g["flag"] == 1, F.lit(False)).alias("observed")))
    return F.when(n_groups > 0, lanes).otherwise(F.array().cast(f"array<{LANE_DDL}>"))


def fold_lanes(lines: DataFrame) -> DataFrame:
    """Lane records of each line (see :func:`lanes_column`)."""
    return lines.select("file_name", "line_number", lanes_column().alias("lanes"))


def _elide(c: Column, kind: str) -> Column:
    if kind == "string":
        return F.when(c != "", c)
    return F.when(c != 0, c)


def elide_defaults(typed: DataFrame) -> DataFrame:
    """Zeros, empty text and false become null, inside lanes too; lanes are kept."""
    cols = []
    for name in typed.columns:
        kind = dict(STATION_FIELDS).get(name)
        if kind is not None:
            cols.append(_elide(F.col(name), kind).alias(name))
        elif name == "lanes":
            cols.append(F.transform("lanes", lambda g: F.struct(
                _elide(g["samples"], "bigint").alias("samples"),
                _elide(g["flow"], "bigint").alias("flow"),
                _elide(g["average_occupancy"], "double").alias("average_occupancy"),
                _elide(g["average_speed"], "double").alias("average_speed"),
                F.when(g["observed"], F.lit(True)).alias("observed"))).alias("lanes"))
        else:
            cols.append(F.col(name))
    return typed.select(*cols)


def publish_micros(time: Column, zone: str = PACIFIC) -> Column:
    """Publish time of a reading: its event time in epoch microseconds."""
    return F.unix_micros(reading_instant(time, zone))


def typed_readings(lines: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Archive rows of split lines: typed, lanes folded, defaults elided, envelope stamped."""
    typed = lines.select("file_name", "line_number", *station_columns(),
                         lanes_column().alias("lanes"))
    elided = elide_defaults(typed)
    return elided.withColumns({
        "subscription_name": F.lit(None).cast("string"),
        "message_id": F.lit(None).cast("string"),
        "publish_time": publish_micros(F.col("time"), zone),
        "attributes": F.lit(None).cast("string")})
