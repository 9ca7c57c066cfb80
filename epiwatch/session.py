"""Session settings and the shared folder that writing jobs use.

Jobs that store tables or stream checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage
(HDFS, object store, NFS) on a real cluster; the library never falls back to
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in the package: UTC day boundaries, adaptive
# execution (coalescing small shuffle partitions, splitting skewed joins) and
# no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "epiwatch",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``shuffle_partitions`` should follow the data: a few times the core
    count for small inputs, and input bytes / ~128 MB at scale (adaptive
    execution then coalesces what is too small).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``). Raises when neither is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that store tables or stream"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's storage root.

    ``spark.checkpoint.dir`` given at startup already sets the context's
    checkpoint folder; one set later on the session is applied here. Raises
    like ``storage_root`` when neither is set.
    """
    root = storage_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the storage root (not created yet)."""
    return f"{storage_root(spark)}/epiwatch/{purpose}-{uuid.uuid4().hex[:12]}"
