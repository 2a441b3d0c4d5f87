"""Recurring problems: addresses that report one type of complaint again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civicpulse.plans.models import staged_complaints
from civicpulse.sources.tables import RAW_COLUMNS, read_raw, scan_table

LEAST_IN_A_WEEK = 3
WEEK = 7 * 24 * 3600 * 1_000_000   # microseconds


def repeat_locations_of(staged: DataFrame, least: int = LEAST_IN_A_WEEK, span: int = WEEK) -> DataFrame:
    """Locations and complaint types with at least ``least`` complaints within some ``span``.

    A complaint's count takes in those created at the same time or less than
    ``span`` before it. The rolling count runs over stretches of time: each one
    holds the rows of its own span and, as context, of the one before. Rows
    created at the same time are counted together first. So an address with a
    third of all complaints is spread over many tasks, and none of them holds
    more rows than a stretch has points in time.
    """
    place = ["incident_address", "borough", "complaint_type"]
    times = (staged.where(F.col("incident_address").isNotNull() & F.col("complaint_type").isNotNull())
             .groupBy(F.upper("incident_address").alias("incident_address"), "borough", "complaint_type", "created_at")
             .agg(F.count(F.lit(1)).alias("n"))
             .withColumn("at", F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("created_at"))))
    own = F.floor(F.col("at") / F.lit(span))
    stretches = times.withColumn("own", own).withColumn("stretch", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    rolling = Window.partitionBy(*place, "stretch").orderBy("at").rangeBetween(1 - span, 0)
    counted = stretches.withColumn("recent", F.sum("n").over(rolling)).where(F.col("stretch") == F.col("own"))
    peaks = counted.groupBy(*place).agg(F.sum("n").alias("complaints"), F.max(F.struct("recent", (-F.col("at")).alias("earliest"), "created_at")).alias("peak"))
    return peaks.where(F.col("peak.recent") >= least).select(
        *place, "complaints", F.col("peak.recent").alias("peak_complaints"), F.col("peak.created_at").alias("peak_at"))


def repeat_location_complaints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring problems over the archived and the current complaints, each complaint counted once."""
    archive = scan_table(spark, base_dir, "complaints_archive", RAW_COLUMNS)
    return repeat_locations_of(staged_complaints(read_raw(spark, base_dir).unionByName(archive)))
