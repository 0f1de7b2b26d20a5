"""Tables that are replaced whole, in versions, so that readers never meet half a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KEPT = 3


class VersionedTable:
    """Parquet folders ``version=<n>`` under one root; the newest finished one is the table.

    A version counts once its write has finished (it has a _SUCCESS marker). Each object removes the
    versions that it wrote itself once ``keep`` newer ones exist; a version that is written again
    still finds the one before it.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = KEPT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = max(keep, 2)
        self._written: list[int] = []

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def folder(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def versions(self) -> list[int]:
        """The finished versions, oldest first."""
        files = self._files()
        if not files.exists(self._path()):
            return []
        names = [status.getPath().getName() for status in files.listStatus(self._path())]
        return sorted(int(name.split("=", 1)[1]) for name in names
                      if name.startswith("version=") and files.exists(self._path(name, "_SUCCESS")))

    def before(self, version: int) -> DataFrame | None:
        """The newest finished version older than ``version``."""
        earlier = [v for v in self.versions() if v < version]
        return self.spark.read.parquet(self.folder(earlier[-1])) if earlier else None

    def write(self, rows: DataFrame, version: int | None = None) -> int:
        """Write a whole new table, by default as the next version; returns its number."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        rows.write.mode("overwrite").parquet(self.folder(version))
        self._written = [v for v in self._written if v != version] + [version]
        while len(self._written) > self.keep:
            self._files().delete(self._path(f"version={self._written.pop(0)}"), True)
        return version

    def read(self) -> DataFrame | None:
        """The table, or None while nothing has been written."""
        versions = self.versions()
        return self.spark.read.parquet(self.folder(versions[-1])) if versions else None
