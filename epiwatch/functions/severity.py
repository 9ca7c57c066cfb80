"""Severity classes from confirmed case counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class edges on confirmed cases: Low below the first, Medium up to and
# including the second, High up to and including the third, Critical above.
SEVERITY_BOUNDS = (10_000, 100_000, 1_000_000)
SEVERITY_LABELS = ("Low", "Medium", "High", "Critical")


def severity_class(
    confirmed: str | Column,
    bounds: tuple[int, int, int] = SEVERITY_BOUNDS,
    labels: tuple[str, str, str, str] = SEVERITY_LABELS,
    null_label: str | None = None,
) -> Column:
    """Class label of ``confirmed``.

    The edges mix open and closed ends (``< b0``, ``<= b1``, ``<= b2``),
    which a Bucketizer cannot express. NULL falls through to the last class
    unless ``null_label`` is given.
    """
    c = F.col(confirmed) if isinstance(confirmed, str) else confirmed
    low, medium, high = bounds
    expr = F.when(c < low, labels[0]).when(c <= medium, labels[1]).when(c <= high, labels[2])
    if null_label is not None:
        expr = expr.when(c.isNull(), null_label)
    return expr.otherwise(labels[3])
