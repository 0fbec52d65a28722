"""Streaming reads of input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalcast.session import is_folder
from signalcast.sources.tables import SCHEMAS, table_path


def table_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    *,
    file_glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Streams the Parquet files of table ``name`` found in ``source_dir`` as they arrive.

    ``file_glob`` picks the table's files in a shared folder.  By default the table is the file ``{name}.parquet``, or
    all files in the folder of that name.  Files are taken in arrival order, ``files_per_trigger`` at a time.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob is None and is_folder(spark, table_path(source_dir, name)):
        source_dir = table_path(source_dir, name)
    else:
        reader = reader.option("pathGlobFilter", file_glob or f"{name}.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)
