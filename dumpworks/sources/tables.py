"""Access to the input tables.

Every table is one parquet dataset ``<data_dir>/<name>.parquet``. Readers
return lazy DataFrames, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

USER_FIELDS = [
    "Id", "Reputation", "CreationDate", "DisplayName", "LastAccessDate",
    "WebsiteUrl", "Location", "AboutMe", "Views", "UpVotes", "DownVotes",
    "AccountId", "Age", "ProfileImageUrl",
]
"""The 14 fields of a user record, in the dumps' order."""

NUMERIC_USER_FIELDS = ["Id", "Reputation", "Views", "UpVotes", "DownVotes", "AccountId", "Age"]
"""User fields typed bigint; the others are text."""

USER_COLUMNS = USER_FIELDS + ["site"]
"""Columns of the ``user_profiles`` table."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines")


def dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_files")


def book_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_records")
