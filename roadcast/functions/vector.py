"""Vector arithmetic on array columns, kept inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(x: Column, w: Column) -> Column:
    """Sum of ``x[i] * w[i]``; null when the lengths differ or any slot is null."""
    products = F.zip_with(x, w, lambda a, b: a * b)
    total = F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    return F.when(F.size(x) == F.size(w), total)
