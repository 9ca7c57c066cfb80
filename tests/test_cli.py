"""The command line runs a report and writes it."""

from __future__ import annotations

from epiwatch.__main__ import jobs, main


def test_every_report_is_listed():
    names = jobs()
    for name in ("top_per_region", "final_report", "stream_panel_upsert", "region_weekly_growth"):
        assert name in names
    assert "cleaned_panel" not in names


def test_run_writes_a_report(spark, sf001, scratch):
    out = f"{scratch}/top"
    assert main(["run", "top_confirmed", "--folder", sf001, "--out", out, "--param", "k=3"]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 3
