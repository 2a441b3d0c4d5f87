"""Accounting for every raw row: what a load delivered and what became of it.

Each raw row has one outcome: it has no complaint id; another delivery of its
complaint took its place; it was chosen but has no valid creation time; it is in
the published fact; or it should be there and is not, which is a loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civicpulse.operators.columns import FEED_FIELDS, flatten_payload
from civicpulse.plans.facts import fact_complaints_full_build
from civicpulse.plans.inputs import complaint_tables

OUTCOMES = ("missing_id", "superseded", "invalid_created_at", "published", "lost")


def delivery_outcomes(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw rows by load stamp, complaint id and outcome: extracted_at, complaint_id, outcome, rows.

    Deliveries are first counted by complaint and load, before any shuffle, so
    a complaint delivered a million times is ranked as one row for each load.
    Of equal rows one is chosen and the others are superseded.
    """
    deciding = [field for field in FEED_FIELDS if field[0] in ("complaint_id", "created_at")]
    rows = flatten_payload(raw, fields=deciding, keep=("raw_data",)).withColumn("complaint_id", F.trim("complaint_id"))
    order = F.struct("source_filename", "extracted_at", "raw_data", "source_relation", "created_at")
    loads = rows.groupBy("complaint_id", "extracted_at").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(F.col("complaint_id").isNotNull(), order)).alias("best"))
    newest = Window.partitionBy("complaint_id").orderBy(F.col("best").desc_nulls_last())
    ranked = loads.withColumn("chosen", F.when(F.row_number().over(newest) == 1, 1).otherwise(0))
    published = fact.select("complaint_id").distinct().withColumn("in_fact", F.lit(True))
    fate = (F.when(F.col("best.created_at").isNull(), "invalid_created_at").when(F.col("in_fact"), "published").otherwise("lost"))
    outcomes = F.when(F.col("complaint_id").isNull(), F.array(F.struct(F.lit("missing_id").alias("outcome"), F.col("n").alias("rows")))) \
        .otherwise(F.array(F.struct(fate.alias("outcome"), F.col("chosen").cast("bigint").alias("rows")),
                           F.struct(F.lit("superseded").alias("outcome"), (F.col("n") - F.col("chosen")).alias("rows"))))
    return (ranked.join(published, "complaint_id", "left").select("extracted_at", "complaint_id", F.explode(outcomes).alias("o"))
            .select("extracted_at", "complaint_id", "o.outcome", "o.rows").where(F.col("rows") > 0))


def reconciliation_report(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per load stamp (NULL is one): the number of its raw rows and of those with each outcome."""
    return delivery_outcomes(raw, fact).groupBy("extracted_at").agg(
        F.sum("rows").alias("raw_rows"),
        *[F.sum(F.when(F.col("outcome") == name, F.col("rows")).otherwise(0)).alias(name) for name in OUTCOMES])


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account of the raw table against the stored fact that was built from it."""
    return reconciliation_report(complaint_tables(spark, base_dir).raw, fact_complaints_full_build(spark, base_dir))
