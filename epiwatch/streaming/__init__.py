"""Structured Streaming jobs over the daily feeds."""

from epiwatch.streaming.jobs import (
    stream_late_province_reports,
    stream_latest_per_place,
    stream_panel_upsert,
    stream_region_totals,
    stream_state_weekly_counts,
)
from epiwatch.streaming.silence import stream_silent_places
from epiwatch.streaming.sources import stream_source

__all__ = [
    "stream_late_province_reports",
    "stream_latest_per_place",
    "stream_panel_upsert",
    "stream_region_totals",
    "stream_silent_places",
    "stream_source",
    "stream_state_weekly_counts",
]
