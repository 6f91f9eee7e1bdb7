"""Replay clock: map real time onto an archive's simulated timeline.

A replay republishes archived messages with a sped-up clock: real time ``r``
shows simulated time ``sim_start + (r - real_start) * speed``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ReplayClock:
    real_start: int
    sim_start: int
    sim_end: int | None = None
    speed: int = 2

    def simulated(self, real: Column) -> Column:
        """Simulated time of a real time (both in epoch seconds)."""
        return F.lit(self.sim_start) + (real - F.lit(self.real_start)) * F.lit(self.speed)

    def real(self, simulated: Column) -> Column:
        """Real time at which a simulated time is reached, as a double."""
        return (F.lit(float(self.real_start))
                + (simulated.cast("double") - F.lit(float(self.sim_start))) / F.lit(float(self.speed)))

    def phase(self, simulated: Column) -> Column:
        """'before' below sim_start, 'after' from sim_end on, else 'active'."""
        expr = F.when(simulated < F.lit(self.sim_start), F.lit("before"))
        if self.sim_end is not None:
            expr = expr.when(simulated >= F.lit(self.sim_end), F.lit("after"))
        return expr.otherwise(F.lit("active"))
