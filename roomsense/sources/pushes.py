"""Webhook push landing: bodies kept verbatim, tagged with their feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roomsense.schemas import PUSH_ROUTES


# Plain SQL (DuckDB, tables as views) for the landed push tables.
HUMIDITY_PUSHES_SQL = """
SELECT push_id, received_at, 'humidity' AS feed, body
FROM feed_pushes WHERE route = '/api/moisturemate'
"""
CO2_PUSHES_SQL = """
SELECT push_id, received_at, 'co2' AS feed, body
FROM feed_pushes WHERE route = '/api/carbonsense'
"""
ACCEPTED_PUSHES_SQL = """
SELECT push_id,
       CASE route WHEN '/api/moisturemate' THEN 'humidity' ELSE 'co2' END AS feed,
       received_at, body
FROM feed_pushes WHERE route IN ('/api/moisturemate', '/api/carbonsense')
"""

def _feed_of_route() -> F.Column:
    expr = None
    for route, feed in PUSH_ROUTES.items():
        expr = (F.when(F.col("route") == F.lit(route), F.lit(feed)) if expr is None
                else expr.when(F.col("route") == F.lit(route), F.lit(feed)))
    return expr


def ingest_push(pushes: DataFrame, feed: str) -> DataFrame:
    """Bodies pushed on one feed's route (matched exactly), verbatim, repeats
    included. Columns: push_id, received_at, feed, body."""
    routes = [r for r, f in PUSH_ROUTES.items() if f == feed]
    if not routes:
        raise ValueError(f"unknown push feed {feed!r}; expected one of {sorted(PUSH_ROUTES.values())}")
    return (pushes.where(F.col("route") == F.lit(routes[0]))
            .select("push_id", "received_at", F.lit(feed).alias("feed"), "body"))


def ingest_humidity_push(pushes: DataFrame) -> DataFrame:
    """Humidity pushes, verbatim, tagged with the feed."""
    return ingest_push(pushes, "humidity")


def ingest_co2_push(pushes: DataFrame) -> DataFrame:
    """CO2 pushes, verbatim, tagged with the feed."""
    return ingest_push(pushes, "co2")


def route_pushes(pushes: DataFrame) -> DataFrame:
    """Every push with ``feed`` set for a known route and null otherwise.

    Columns: push_id, feed, received_at, body, route.
    """
    return pushes.select("push_id", _feed_of_route().alias("feed"), "received_at", "body", "route")


def accepted(routed: DataFrame) -> DataFrame:
    """Pushes on a known route: push_id, feed, received_at, body."""
    return routed.where(F.col("feed").isNotNull()).select("push_id", "feed", "received_at", "body")


def rejected(routed: DataFrame) -> DataFrame:
    """Pushes on other routes, with the route (the not-found replies)."""
    return routed.where(F.col("feed").isNull()).select("push_id", "route", "received_at", "body")
