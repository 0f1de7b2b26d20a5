"""Table writes, including day-partitioned tables rewritten one day at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roomsense.session import path_exists, run_folder


def write_day_partitioned(df: DataFrame, path: str, day_col: str = "day") -> None:
    """Write rows into a table partitioned by ``day_col``.

    Dynamic partition overwrite: only the days present in ``df`` are replaced,
    other days stay untouched, so rerunning one day never doubles it. Rows are
    not regrouped by day: a day holds a large share of all rows, so every task
    writes its own file for each day it holds, and the write stays as wide as
    the upstream stage.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col)
     .parquet(path))


def replace_days(df: DataFrame, path: str, days: list[str], day_col: str = "day") -> None:
    """Replace exactly ``days`` in a day-partitioned table, also those for which ``df`` has no row.

    ``df`` holds rows of these days only. They are written aside first, so that a failure on the way
    leaves the table as it was. A day without rows keeps an empty folder, as only files are replaced.
    """
    spark = df.sparkSession
    aside = run_folder(spark, "replaced-days")
    write_day_partitioned(df, aside, day_col)
    rows = spark.read.schema(df.schema).parquet(aside)
    filled = {r[0].isoformat() for r in rows.select(day_col).distinct().collect()}
    if filled:
        write_day_partitioned(rows, path, day_col)
    for day in set(days) - filled:
        folder = f"{path}/{day_col}={day}"
        if path_exists(spark, folder):
            spark.createDataFrame([], rows.drop(day_col).schema).write.mode("overwrite").parquet(folder)


def append_new(rows: DataFrame, path: str, key: str, arrival: str) -> None:
    """Append the rows whose ``key`` the table does not hold yet, each key once.

    Rows with one key are copies of each other. The table is its own ledger: it is partitioned by the
    UTC day of ``arrival``, which copies share, so only the days present in ``rows`` are looked up. A
    write that broke off is completed by the next call with the same rows.
    """
    fresh = rows.dropDuplicates([key]).withColumn("day", F.to_date(arrival))
    if path_exists(rows.sparkSession, path):
        days = [r["day"] for r in rows.select(F.to_date(arrival).alias("day")).distinct().collect()]
        held = rows.sparkSession.read.schema(fresh.schema).parquet(path).where(F.col("day").isin(days))
        fresh = fresh.join(held.select(key), key, "left_anti")
    fresh.write.mode("append").partitionBy("day").parquet(path)


def read_day_partitioned(spark: SparkSession, path: str, day_col: str = "day") -> DataFrame:
    """Read a day-partitioned table; the partition column comes back as a DATE."""
    return spark.read.parquet(path).withColumn(day_col, F.col(day_col).cast("date"))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame as a Parquet table; by default it must not exist yet,
    so nothing already at ``path`` is replaced."""
    df.write.mode(mode).parquet(path)
