"""Landed feed tables: one Parquet dataset per table under a base folder.

Tables are read lazily; Catalyst prunes columns and pushes filters into the
Parquet scan, so a reader here never forces a full-width read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ["feed_pushes", "luxmeter_messages", "thermo_messages", "thermo_objects",
               "light_polls", "rooms", "occupancy_labels", "occupancy_history",
               "measurement_files"]


def table_path(base: str, name: str) -> str:
    """Path of one landed table under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(table_path(base, name))


@dataclass
class FeedTables:
    """The feed tables of one landing folder."""

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        """Any landed table by name."""
        return read_table(self.spark, self.base, name)

    def pushes(self) -> DataFrame:
        """Humidity and CO2 webhook bodies (all routes)."""
        return self.table("feed_pushes")

    def light_messages(self) -> DataFrame:
        return self.table("luxmeter_messages")

    def thermo_messages(self) -> DataFrame:
        return self.table("thermo_messages")

    def thermo_objects(self) -> DataFrame:
        return self.table("thermo_objects")

    def light_polls(self) -> DataFrame:
        return self.table("light_polls")

    def rooms(self) -> DataFrame:
        return self.table("rooms")

    def occupancy_labels(self) -> DataFrame:
        return self.table("occupancy_labels")

    def occupancy_history(self) -> DataFrame:
        return self.table("occupancy_history")

    def measurement_files(self) -> DataFrame:
        return self.table("measurement_files")
