"""Incidents: complaints of one type that are near each other in place and time."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicpulse.operators.graph import connected_components
from civicpulse.plans.models import staged_complaints
from civicpulse.session import written_once
from civicpulse.sources.tables import RAW_COLUMNS, read_raw, scan_table

DEGREES = Decimal("0.001")
DAY = 24 * 3600 * 1_000_000   # microseconds
EXTENT = {"latitude": ("south", "north", DEGREES), "longitude": ("west", "east", DEGREES), "at": ("since", "until", DAY)}
# Half of the 26 boxes around a box: the other half see it as their neighbour.
NEIGHBOURS = [step for step in product((-1, 0, 1), repeat=3) if step > (0, 0, 0)]


def _near(a: str, b: str) -> Column:
    """Whether the extents of two boxes or places leave no gap wider than complaints may be apart."""
    near = F.lit(True)
    for low, high, reach in EXTENT.values():
        near = near & (F.col(f"{b}.{low}") - F.col(f"{a}.{high}") <= F.lit(reach)) & (F.col(f"{a}.{low}") - F.col(f"{b}.{high}") <= F.lit(reach))
    return near


def incidents_of(staged: DataFrame) -> DataFrame:
    """Incidents of at least two complaints, linked directly or through a chain of others.

    Two complaints of one type are linked when they are at most 0.001 degrees apart
    each way and at most 24 hours in time. Boxes of just that size hold only linked
    complaints, so each box counts as one node and a box with a third of all rows
    costs one row. Two boxes side by side along one axis are linked if their extents
    are near; for boxes that meet at an edge or corner, the places at their borders
    are compared. Complaints without type or coordinates belong to no incident.
    """
    box = ["complaint_type", "y", "x", "day"]
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("created_at"))
    located = staged.dropna(subset=["complaint_type", "latitude", "longitude", "created_at"]).withColumn("at", at)
    places = written_once(
        located.groupBy("complaint_type", "latitude", "longitude", F.floor(F.col("at") / F.lit(DAY)).alias("day")).agg(
            F.min("at").alias("since"), F.max("at").alias("until"), F.count(F.lit(1)).alias("n"), F.max("created_at").alias("last"),
            F.min(F.struct("created_at", "complaint_id", "latitude", "longitude")).alias("first"))
        .select("*", F.floor(F.col("latitude") / F.lit(DEGREES)).cast("bigint").alias("y"), F.floor(F.col("longitude") / F.lit(DEGREES)).cast("bigint").alias("x"),
                F.col("latitude").alias("south"), F.col("latitude").alias("north"), F.col("longitude").alias("west"), F.col("longitude").alias("east")), "places")
    lows, highs = zip(*[(F.min(low).alias(low), F.max(high).alias(high)) for low, high, _ in EXTENT.values()], strict=True)
    boxes = written_once(places.groupBy(*box).agg(*lows, *highs, F.sum("n").alias("n"), F.max("last").alias("last"), F.min("first").alias("first"))
                         .withColumn("node", F.col("first.complaint_id")), "boxes")

    steps = F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for v, c in zip(s, "yxd", strict=True)]) for s in NEIGHBOURS]))
    a = boxes.withColumn("step", steps).alias("a")
    beside = a.join(boxes.alias("b"), (F.col("a.complaint_type") == F.col("b.complaint_type")) & (F.col("a.y") + F.col("a.step.y") == F.col("b.y"))
                    & (F.col("a.x") + F.col("a.step.x") == F.col("b.x")) & (F.col("a.day") + F.col("a.step.d") == F.col("b.day")) & _near("a", "b"))
    extent = [c for low, high, _ in EXTENT.values() for c in (low, high)]
    beside = written_once(beside.select(F.col("a.node").alias("a_node"), F.col("b.node").alias("b_node"), F.struct(*[f"a.{c}" for c in extent]).alias("a"),
                                        F.struct(*[f"b.{c}" for c in extent]).alias("b"),
                                        (F.abs("a.step.y") + F.abs("a.step.x") + F.abs("a.step.d")).alias("axes")), "beside")
    named = places.join(boxes.select(*box, "node"), box).select("node", F.struct(*extent).alias("place"))
    from_a = beside.where("axes > 1").join(named.select(F.col("node").alias("a_node"), F.col("place").alias("p")), "a_node").where(_near("p", "b"))
    meeting = from_a.join(named.select(F.col("node").alias("b_node"), F.col("place").alias("q")), "b_node").where(_near("a", "q") & _near("p", "q"))
    links = beside.where("axes = 1").select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).unionByName(
        meeting.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct())

    joined = boxes.join(connected_components(links), "node", "left").groupBy(F.coalesce("component", "node").alias("component")).agg(
        F.min("first").alias("first"), F.first("complaint_type").alias("complaint_type"), F.sum("n").alias("complaints"), F.max("last").alias("last_created_at"))
    return joined.where(F.col("complaints") > 1).select(
        F.col("first.complaint_id").alias("incident_id"), "complaint_type", "first.latitude", "first.longitude", "complaints",
        F.col("first.created_at").alias("first_created_at"), "last_created_at")


def incident_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents over the archived and the current complaints, each complaint counted once."""
    archive = scan_table(spark, base_dir, "complaints_archive", RAW_COLUMNS)
    return incidents_of(staged_complaints(read_raw(spark, base_dir).unionByName(archive)))
