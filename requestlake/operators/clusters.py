"""Clusters of incidents of one problem that lie close together in space and time.

Two incidents are linked when they are at most an hour and 50 metres apart, and
links chain.  Comparing all pairs near each other would grow with the square of a
busy place, so points are put on a grid whose cells are so small that everything
in one cell and hour is linked anyway: a cell is one node, however much it holds.

Whether two neighbouring cells are linked is decided from their parts, of a few
metres each, of which a cell has a bounded number.  Parts that are certainly close
enough need only the first and last time of their incidents.  Only cells that no
such pair links, and only their parts about 50 metres apart, are compared by
single locations.

The grid divides space, not longitude and latitude, so it is the same everywhere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlake.functions.metrics import wall_micros
from requestlake.operators.components import components
from requestlake.sources.lake import write_and_read
from requestlake.workspace import run_dir

EARTH_RADIUS = 6_371_008.8  # metres
LINK_METRES = 50.0
LINK_MICROS = 3600 * 1_000_000

# A cell's diagonal stays below the distance of a link; parts and blocks are whole shares and multiples of it.
PARTS = 8
PART_METRES = LINK_METRES * 0.998 / math.sqrt(3) / PARTS
BLOCK_PARTS = 128
REACH = math.ceil(LINK_METRES / PART_METRES)
AXES = ("x", "y", "z")
CELL = ["problem", "hour", "cx", "cy", "cz"]


def metres_between(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def places(incidents: DataFrame) -> DataFrame:
    """Incidents that can be clustered: ticket, problem, time of creation and place."""
    lon, lat = F.col("location.longitude").cast("double"), F.col("location.latitude").cast("double")
    complete = incidents.where("ticket_id is not null and problem is not null and created_date is not null and location is not null")
    return complete.select("ticket_id", "problem", "created_date", lon.alias("lon"), lat.alias("lat")).where("lon is not null and lat is not null")


def on_grid(rows: DataFrame) -> DataFrame:
    """``rows``, as ``places`` gives them, with the grid part, cell and hour that they lie in."""
    flat = F.cos(F.radians("lat"))
    place = {"x": flat * F.cos(F.radians("lon")), "y": flat * F.sin(F.radians("lon")), "z": F.sin(F.radians("lat"))}
    rows = rows.select("*", *[F.floor(c * (EARTH_RADIUS / PART_METRES)).alias(a) for a, c in place.items()], wall_micros("created_date").alias("at"))
    return rows.select("*", F.floor(F.col("at") / LINK_MICROS).alias("hour"), *[F.floor(F.col(a) / PARTS).alias(f"c{a}") for a in AXES])


def located(incidents: DataFrame) -> DataFrame:
    """Incidents that can be clustered, on the grid."""
    return on_grid(places(incidents))


def _in_time(a: str, b: str) -> Column:
    """Whether some incidents of two groups, ``b`` in the same hour or the next, are at most an hour apart."""
    return (F.col(f"{a}.hour") == F.col(f"{b}.hour")) | (F.col(f"{b}.first") - F.col(f"{a}.last") <= LINK_MICROS)


def _neighbours(parts: DataFrame) -> DataFrame:
    """Pairs of parts of different cells that may hold a link; ``sure`` if they do wherever in them the points lie.

    A part waits in its own block and looks into those within reach, in its hour and the hour before.
    """
    around = lambda a: F.explode(F.sequence(F.floor((F.col(a) - REACH) / BLOCK_PARTS), F.floor((F.col(a) + REACH) / BLOCK_PARTS)))
    home = parts.select("*", *[F.floor(F.col(a) / BLOCK_PARTS).alias(f"b{a}") for a in AXES], F.col("hour").alias("slot"))
    looking = parts.withColumn("slot", F.explode(F.array(F.col("hour"), F.col("hour") - 1)))
    for a in AXES:
        looking = looking.withColumn(f"b{a}", around(a))
    keys = ["problem", "slot", *[f"b{a}" for a in AXES]]
    pairs = home.alias("p").join(looking.alias("q"), [F.col(f"p.{k}") == F.col(f"q.{k}") for k in keys])
    apart = {a: F.abs(F.col(f"p.{a}") - F.col(f"q.{a}")) for a in AXES}
    length = lambda change: F.sqrt(sum(F.pow(F.greatest(d + change, F.lit(0)), 2) for d in apart.values())) * PART_METRES
    # Within one hour both parts look at each other; one of the two pairs is enough.
    once = (F.col("p.hour") != F.col("q.hour")) | (F.col("p.node") < F.col("q.node"))
    near = pairs.where((F.col("p.node") != F.col("q.node")) & once & (length(-1) <= LINK_METRES) & _in_time("p", "q"))
    side = lambda s, name: F.struct(*[F.col(f"{s}.{c}") for c in ("problem", "hour", *AXES)]).alias(name)
    sure = (length(1) < LINK_METRES * 0.9999).alias("sure")
    return near.select(F.col("p.node").alias("a"), F.col("q.node").alias("b"), sure, side("p", "part_a"), side("q", "part_b"))


def cell_links(points: DataFrame) -> DataFrame:
    """(a, b): linked cells, named by their smallest tickets, from ``points`` (one row for each location, hour and problem)."""
    spark = points.sparkSession
    parts = points.groupBy("problem", "hour", *AXES, "node").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    near = write_and_read(spark, _neighbours(parts), run_dir(spark, "near-parts"))
    sure = near.where("sure").select("a", "b").distinct()
    open_ = near.where("not sure").join(sure, ["a", "b"], "left_anti")
    here = lambda s, part: [F.col(f"{s}.{c}") == F.col(f"o.{part}.{c}") for c in ("problem", "hour", *AXES)]
    pairs = open_.alias("o").join(points.alias("p"), here("p", "part_a")).join(points.alias("q"), here("q", "part_b"))
    close = metres_between(F.col("p.lon"), F.col("p.lat"), F.col("q.lon"), F.col("q.lat")) <= LINK_METRES
    return sure.unionByName(pairs.where(close & _in_time("p", "q")).select("o.a", "o.b").distinct())


def ticket_clusters(rows: DataFrame) -> DataFrame:
    """(ticket_id, cluster_id) of every ticket in ``rows``, as ``located`` gives them.

    ``cluster_id`` is the cluster's smallest ticket.  A ticket with several rows
    joins all that lies near any of them.
    """
    spark = rows.sparkSession
    kept = lambda df, name: write_and_read(spark, df, run_dir(spark, name))
    points = rows.groupBy(*CELL, *AXES, "lon", "lat").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min("ticket_id").alias("ticket"))
    points = kept(points, "points")
    cells = kept(points.groupBy(*CELL).agg(F.min("ticket").alias("node")), "cells")
    members = kept(rows.select("ticket_id", *CELL).join(cells, CELL).select("ticket_id", "node").distinct(), "members")

    again = members.groupBy("ticket_id").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    shared = members.join(again, "ticket_id").select("a", F.col("node").alias("b"))
    joined = kept(components(cell_links(points.join(cells, CELL)).unionByName(shared)), "joined-cells")
    tickets = members.join(joined, "node", "left").groupBy("ticket_id").agg(F.min(F.coalesce("root", "node")).alias("cluster_id"))
    return kept(tickets, "clusters")


def spatial_clusters(rows: DataFrame) -> DataFrame:
    """``ticket_clusters`` with the number of tickets in each one's cluster as ``cluster_size``."""
    tickets = ticket_clusters(rows)
    return tickets.join(tickets.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")), "cluster_id").select("ticket_id", "cluster_id", "cluster_size")


def cluster_summary(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per cluster of ``clusters`` (ticket_id, cluster_id): its tickets, when it began and ended, and the bounds of its locations.

    Rows are first combined by ticket, so that counting tickets moves nothing of its own.
    """
    first_last = lambda c, low, high: [F.min(c).alias(low), F.max(c).alias(high)]
    bounds = {"created_date": ("first_created", "last_created"), "lon": ("min_longitude", "max_longitude"), "lat": ("min_latitude", "max_latitude")}
    tickets = rows.groupBy("ticket_id").agg(*[a for c, names in bounds.items() for a in first_last(c, *names)])
    found = tickets.join(clusters.select("ticket_id", "cluster_id"), "ticket_id").groupBy("cluster_id")
    return found.agg(
        F.count("*").alias("cluster_size"),
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
        F.min("min_longitude").alias("min_longitude"),
        F.min("min_latitude").alias("min_latitude"),
        F.max("max_longitude").alias("max_longitude"),
        F.max("max_latitude").alias("max_latitude"),
    )
