"""What a full refresh of the fact would change.

A fact kept by daily merges can drift from the raw table, for instance when raw
rows arrive without a load stamp or are corrected by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicpulse.plans.facts import fact_complaints_daily_replay, fact_complaints_full_build
from civicpulse.plans.models import FACT_COLUMNS

RUN_DEPENDENT = ("days_since_created", "complaint_age_bucket", "fct_loaded_at")


def drift_of(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """One row per complaint that differs between two fact tables.

    ``difference`` is 'stale' for a complaint only in ``kept``, 'missing' for one
    only in ``rebuilt`` and 'changed' where a column differs; ``changed_columns``
    names these. Columns that depend on the time of the run are not compared.
    """
    compared = [c for c in FACT_COLUMNS if c not in ("complaint_id", *RUN_DEPENDENT)]

    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.select("complaint_id", F.struct(*compared).alias(name))

    both = side(kept, "kept").join(side(rebuilt, "rebuilt"), "complaint_id", "full")
    changed = F.concat_ws(",", *[F.when(~F.col(f"kept.{c}").eqNullSafe(F.col(f"rebuilt.{c}")), F.lit(c)) for c in compared])
    difference = (F.when(F.col("rebuilt").isNull(), "stale").when(F.col("kept").isNull(), "missing")
                  .when(changed != "", "changed"))
    return both.select(
        "complaint_id", difference.alias("difference"), F.when(difference == "changed", changed).alias("changed_columns"),
        F.col("kept.extracted_at").alias("kept_extracted_at"), F.col("rebuilt.extracted_at").alias("rebuilt_extracted_at"),
    ).where(F.col("difference").isNotNull())


def fact_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact of the daily runs against one built from all raw rows at once."""
    return drift_of(fact_complaints_daily_replay(spark, base_dir), fact_complaints_full_build(spark, base_dir))
