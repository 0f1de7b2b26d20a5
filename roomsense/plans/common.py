"""Helpers shared by the plan modules."""

from __future__ import annotations

from pyspark.sql import SparkSession

from roomsense.session import split_skewed_joins, use_utc
from roomsense.sources.tables import FeedTables


def tables(spark: SparkSession, tables_dir: str) -> FeedTables:
    """The landed tables of ``tables_dir`` under a UTC session that splits skewed joins."""
    split_skewed_joins(use_utc(spark))
    return FeedTables(spark, tables_dir)
