"""Outcome labels to activity codes.

Labels are compared exactly as stored: case, spaces and tabs matter, so
``active`` or ``Inactive `` are not documented labels and code 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five outcome labels the result service documents, in its own spelling.
DOCUMENTED_LABELS = ("Active", "Inactive", "Inconclusive", "Unspecified", "Probe")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strict_code(outcome="outcome") -> Column:
    """Consensus rule: Active 1, Inactive -1, anything else 0 (Probe and null too)."""
    o = _col(outcome)
    return (
        F.when(o == F.lit("Active"), F.lit(1))
        .when(o == F.lit("Inactive"), F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def inclusive_code(outcome="outcome") -> Column:
    """Bulk rule: Active and Probe 1, Inactive -1, anything else 0 (null too)."""
    o = _col(outcome)
    return (
        F.when(o.isin("Active", "Probe"), F.lit(1))
        .when(o == F.lit("Inactive"), F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )
