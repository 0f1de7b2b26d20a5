"""Room-sensor analytics on Spark.

Ingests humidity, CO2, light and temperature feeds, fuses them into one row per
room and minute (batch or Structured Streaming, same code), answers latest-reading
and recent-history queries, and trains and applies an occupancy classifier with
Spark MLlib.

Layout:
    functions/  column expressions (text, JSON, time, units)
    sources/    readers for landed feed tables, object-store files and streams
    operators/  DataFrame -> DataFrame building blocks (decode, fuse, history, ...)
    sinks/      writers for tables, topic folders and CSV snapshots
    plans/      whole jobs and queries over a folder of feed tables
    streaming/  streaming jobs (fusion, resume, inspection, ingestion, upserts)
"""

__version__ = "0.1.0"
