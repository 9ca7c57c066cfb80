"""Column expressions shared by the operators."""

from epiwatch.functions.names import DEFAULT_ALIASES, raw_names_for, standard_name, standardize
from epiwatch.functions.rates import (
    growth_ratio,
    hundred_times_ratio,
    per_100_rounded,
    percent_of,
)
from epiwatch.functions.severity import SEVERITY_BOUNDS, SEVERITY_LABELS, severity_class

__all__ = [
    "DEFAULT_ALIASES",
    "SEVERITY_BOUNDS",
    "SEVERITY_LABELS",
    "growth_ratio",
    "hundred_times_ratio",
    "per_100_rounded",
    "percent_of",
    "raw_names_for",
    "severity_class",
    "standard_name",
    "standardize",
]
