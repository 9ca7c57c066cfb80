"""The shared storage folder helpers."""

from __future__ import annotations

from epiwatch.session import ensure_checkpoint_dir, new_work_dir, storage_root


def test_work_folders_are_unique_under_the_storage_root(spark):
    root = storage_root(spark)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/epiwatch/job-")


def test_checkpoints_write_under_the_storage_root(spark):
    root = ensure_checkpoint_dir(spark)
    assert root == storage_root(spark)
    assert spark.sparkContext.getCheckpointDir()
    assert spark.range(3).checkpoint().count() == 3
