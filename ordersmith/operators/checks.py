"""Turning a violation query into a gate.

A gate is a query that returns offending rows. ``enforce`` runs it as one
action and raises with a bounded sample, so a job fails before it writes
anything. Checks are never attached as lazy ``assert``-style columns, because
the optimizer prunes columns that nothing reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SAMPLE_ROWS = 5


class GateError(RuntimeError):
    """A data-quality gate found rows that make the job unsafe to run."""

    def __init__(self, gate: str, sample: list):
        self.gate = gate
        self.sample = sample
        shown = "; ".join(str(row.asDict()) for row in sample)
        super().__init__(f"{gate} found violations, e.g. {shown}")


def enforce(violations: DataFrame, gate: str) -> None:
    """Raise ``GateError`` if the violation query returns any row."""
    sample = violations.limit(SAMPLE_ROWS).collect()
    if sample:
        raise GateError(gate, sample)


def enforce_all(gates: dict[str, DataFrame]) -> None:
    """Check several gates with one action: each contributes at most a few rows."""
    from functools import reduce

    from pyspark.sql import functions as F

    if not gates:
        return
    tagged = [
        df.limit(SAMPLE_ROWS).select(F.lit(name).alias("gate"), F.to_json(F.struct("*")).alias("row"))
        for name, df in gates.items()
    ]
    found = reduce(DataFrame.unionByName, tagged).collect()
    if found:
        first = found[0]["gate"]
        raise GateError(first, [r for r in found if r["gate"] == first])
