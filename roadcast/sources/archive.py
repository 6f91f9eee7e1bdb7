"""Reading archive tables and selecting a run's rows by arrival time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadcast.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``{tables_dir}/{name}.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | str | None = None) -> DataFrame:
    """Read a table under its declared schema (never inferred)."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(tables_dir, name))


def scan_archive(archive: DataFrame, start: int, end: int, buffer: int = 0) -> DataFrame:
    """Rows that arrived in ``[start - buffer, end)`` (epoch seconds).

    Selection is by arrival (``publish_time``, microseconds), never by event
    time, so a run sees exactly what had been published when it ran.  The
    predicate is a plain range on a column, so it reaches the Parquet reader
    as a pushed filter; archives partitioned by ``publish_date`` are pruned
    on that column too.
    """
    lo = (int(start) - int(buffer)) * 1_000_000
    hi = int(end) * 1_000_000
    cond = (F.col("publish_time") >= F.lit(lo)) & (F.col("publish_time") < F.lit(hi))
    if "publish_date" in archive.columns:
        cond = (cond & (F.col("publish_date") >= utc_date(F.lit(lo)))
                & (F.col("publish_date") <= utc_date(F.lit(hi))))
    return archive.where(cond)


def utc_date(micros: Column) -> Column:
    """UTC calendar date of epoch microseconds (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Number of rows of each named table, one row per table.

    Each count is a separate aggregate (partial counts per task, one number
    per table), combined with a union of one-row results.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), F.col("rows"))
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
