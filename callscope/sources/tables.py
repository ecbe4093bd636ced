"""Parquet tables of a data folder: raw log lines, call records, view requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log export, one row per exported line (copies share ``seq``)."""
    return read_table(spark, folder, "log_lines")


def read_call_records(spark: SparkSession, folder: str) -> DataFrame:
    """Processed call export as text columns, or a written typed call table (copies share ``seq``)."""
    return read_table(spark, folder, "call_records")


def read_view_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard selections, one row per request."""
    return read_table(spark, folder, "view_requests")
