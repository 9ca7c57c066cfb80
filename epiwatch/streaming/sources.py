"""Streaming reads of the surveillance feeds.

A feed is a folder (or a single file inside a folder of tables) of Parquet
files under a declared schema; new files arriving in it are new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiwatch.sources.batches import is_folder
from epiwatch.sources.catalog import source_path
from epiwatch.sources.schemas import SOURCE_SCHEMAS


def stream_source(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Source ``name`` of ``folder`` as a streaming DataFrame.

    ``{folder}/{name}.parquet`` may be a folder of part files (streamed as
    files land in it) or a single file, which is picked out of ``folder``
    with a file-name filter since a file stream watches folders.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = source_path(folder, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
