"""A latest-reading table keyed by room_id, upserted per micro-batch.

Each micro-batch writes a new version of the table: the version before it combined
with the batch's latest row per room, keeping per room the row with the greatest date
(a late, older row never replaces a newer one). Versions are named by batch id, so a
replayed batch rewrites the same version and the upsert is idempotent. The table is one
row per room, so it grows with the number of rooms, not with the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.operators.history import latest_per_room
from roomsense.sinks.versions import VersionedTable

LATEST_COLUMNS = ["room_id", "date", "Temperature", "Humidity", "Light", "CO2", "HumidityRatio"]


class LatestTable:
    """A room-keyed latest-reading table kept in versions, of which only the newest stay."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch writer: fold one micro-batch into a new version."""
        stored = self.table.before(batch_id)
        fresh = latest_per_room(batch).select(*LATEST_COLUMNS)
        if stored is not None:
            fresh = latest_per_room(stored.select(*LATEST_COLUMNS).unionByName(fresh)).select(*LATEST_COLUMNS)
        self.table.write(fresh, batch_id)

    def read(self) -> DataFrame:
        """The newest finished version of the table."""
        found = self.table.read()
        if found is None:
            return self.spark.createDataFrame(
                [], "room_id string, date timestamp, Temperature double, Humidity float, "
                    "Light float, CO2 float, HumidityRatio float")
        return found.select(*LATEST_COLUMNS)
