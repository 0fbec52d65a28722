"""File sources: dated series delivered as CSV and metrics records stored as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.functions.scalar import parse_date_text, parse_decimal_text
from signalcast.sources.metrics import parse_run_metrics
from signalcast.sources.predictions import read_named_csv

ISO_DATE = "yyyy-MM-dd"


def read_series_csv(
    spark: SparkSession,
    path: str,
    ts_col: str = "Date",
    value_col: str = "Data",
    *,
    ts_format: str = ISO_DATE,
    out_value: str = "data",
) -> DataFrame:
    """Reads two columns of CSV files by their names in the header, whatever else the files hold.

    Returns ``ts timestamp_ntz`` and ``out_value double``.  Missing-value tokens and empty text
    load as NULL and numbers are parsed explicitly; a time that does not match ``ts_format``
    raises when the rows are read, so a wrong format is noticed instead of silently losing rows.
    """
    raw = read_named_csv(spark, path).select(ts_col, value_col)
    return raw.select(
        parse_date_text(ts_col, ts_format).alias("ts"),
        parse_decimal_text(value_col).alias(out_value),
    )


def read_series_files(spark: SparkSession, path: str, value_col: str) -> DataFrame:
    """Reads ``Date``, ``Series`` and ``value_col`` of CSV files, each by its own header line.

    The files may hold their columns in any order, and any others.  Returns ``series_id``, ``ts`` and ``value``; empty text
    and ``NA`` are NULL.  A file that lacks one of the columns raises a ValueError naming it, before any row is read.
    """
    needed = ["Date", "Series", value_col]
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
    lines = lines.where("_metadata.file_block_start = 0")
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    layouts = headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()  # one entry per file, as in Spark's own listing
    rows = spark.createDataFrame([], "series_id bigint, ts timestamp_ntz, value double")
    for header, files in layouts:
        found = spark.read.option("header", "true").csv(files)
        for column in needed:
            if column not in found.columns:
                raise ValueError(f"column {column} is missing in {files[0]}, whose header is {header!r}")
        value = F.when(F.col(f"`{value_col}`") != "NA", F.col(f"`{value_col}`")).cast("double")
        rows = rows.unionByName(found.select(F.col("Series").cast("long").alias("series_id"), F.col("Date").cast("timestamp_ntz").alias("ts"), value.alias("value")))
    return rows


def read_metrics_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Reads stored metrics JSON files, indented or on one line, into typed records.

    One row per file: ``file_name``, ``model``, ``readable`` and the metric columns.  Whole files
    are read as text, so an incomplete file is flagged as unreadable rather than dropped.
    """
    files = spark.read.format("text").option("wholetext", "true").load(list(paths))
    named = files.select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
        F.col("value").alias("payload"),
    )
    return parse_run_metrics(named, keep=("file_name",))
