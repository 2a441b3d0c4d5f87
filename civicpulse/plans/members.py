"""Which boroughs and complaint types enter or leave the dimensions with each load.

A dimension holds the values that current complaints have. Instead of collecting
them anew from all complaints after every load, each complaint's change is
counted: one less for the value it had, one more for its new one. A member
enters when its count leaves zero and leaves when it returns there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civicpulse.operators.columns import clean_payload
from civicpulse.operators.relational import latest_per_key
from civicpulse.plans.inputs import complaint_tables
from civicpulse.plans.models import UNKNOWN_MEMBER, base_complaints, latest_row_order

DIMENSIONS = ("borough", "complaint_type")


def member_changes(raw: DataFrame) -> DataFrame:
    """Changes of each member's number of complaints: extracted_at, dimension, member, change.

    After a load, a complaint has the values of its greatest delivery so far, or
    none if that one has no valid creation time. Deliveries are first reduced to
    one for each complaint and load.
    """
    rows = clean_payload(base_complaints(raw, keep=("raw_data",))).where(F.col("extracted_at").isNotNull())
    order = F.struct("source_filename", "extracted_at", "raw_data", "source_relation")
    loads = latest_per_key(rows, ["complaint_id", "extracted_at"], latest_row_order(), drop_null_keys=True)
    valid = F.col("created_at").isNotNull()
    states = loads.select("complaint_id", "extracted_at", order.alias("delivery"), *[F.when(valid, F.nullif(F.col(c), F.lit(UNKNOWN_MEMBER))).alias(c) for c in DIMENSIONS])
    by_load = Window.partitionBy("complaint_id").orderBy("extracted_at")
    greatest = F.max("delivery").over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    current = states.withColumn("greatest", greatest).where(F.col("greatest").isNull() | (F.col("delivery") > F.col("greatest")))
    steps = [F.struct(F.lit(c).alias("dimension"), member.alias("member"), F.lit(change).alias("change"))
             for c in DIMENSIONS for member, change in ((F.col(c), 1), (F.lag(c).over(by_load), -1))]
    return (current.select("extracted_at", F.array(*steps).alias("steps")).select("extracted_at", F.explode("steps").alias("s"))
            .where(F.col("s.member").isNotNull()).groupBy("extracted_at", "s.dimension", "s.member").agg(F.sum("s.change").alias("change"))
            .where(F.col("change") != 0))


def member_log(changes: DataFrame) -> DataFrame:
    """Loads with which a member entered or left, and its number of complaints then. A member has one row for each load."""
    so_far = Window.partitionBy("dimension", "member").orderBy("extracted_at")
    counted = changes.withColumn("complaints", F.sum("change").over(so_far))
    return counted.where((F.col("complaints") == 0) | (F.col("complaints") == F.col("change"))).select(
        "extracted_at", "dimension", "member", F.when(F.col("complaints") == 0, "removed").otherwise("added").alias("change"), "complaints")


def dimension_member_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return member_log(member_changes(complaint_tables(spark, base_dir).raw))
