"""An extraction run: feed pages -> page profiles -> landed page files -> run totals.

The fetched records are kept as a table first (the feed moves, so a second
read would not return the same pages); profiling and landing both read that
table. Pages are landed as ``{prefix}/{run date}/batch{offset}_{run time}.json``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from civicpulse.plans.landing import PROFILE_COLUMNS, land_records, profile_elements

LANDING_PREFIX = "complaints"


def page_paths(run_ts: dt.datetime, prefix: str = LANDING_PREFIX) -> F.Column:
    """The landing path of each fetched page (the date is the run's, not the records')."""
    stamp = run_ts.strftime("%Y-%m-%d_%H-%M-%S")
    return F.concat(F.lit(f"{prefix}/{run_ts.date().isoformat()}/batch"), F.col("page_offset").cast("string"),
                    F.lit(f"_{stamp}.json"))


def fetched_records(records: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fetched records keyed by the landing path of their page, with their position in it."""
    return records.where(F.col("position") >= 0) \
        .select(page_paths(run_ts).alias("path"), F.col("payload").alias("record"), "position")


def page_profiles(records: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The page-quality profile of every fetched page."""
    elements = records.where(F.col("position") >= 0) \
        .select(page_paths(run_ts).alias("path"), F.try_parse_json("payload").alias("element"))
    return profile_elements(elements, "path")


def page_outcomes(records: DataFrame) -> DataFrame:
    """One row per page: the requests it took, whether it arrived, and its records."""
    return records.groupBy("page_offset").agg(
        F.max("attempts").alias("attempts"), (F.max("position") >= 0).alias("landed"),
        F.count_if(F.col("position") >= 0).cast("bigint").alias("records"))


def run_totals(profiles: DataFrame, records: DataFrame, started: dt.datetime) -> DataFrame:
    """One row: pages landed, records, the summed quality counters, pages lost with their offsets, seconds since ``started``.

    Pages that the feed did not deliver are those that a read with ``on_error="skip"`` marks.
    """
    totals = profiles.agg(F.count(F.lit(1)).alias("files"),
                          *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in PROFILE_COLUMNS])
    lost = records.where(F.col("position") < 0).agg(F.count(F.lit(1)).alias("lost_pages"),
                                                    F.sort_array(F.collect_set("page_offset")).alias("lost_offsets")).first()
    return totals.withColumns({"lost_pages": F.lit(lost.lost_pages).cast("bigint"), "lost_offsets": F.lit(lost.lost_offsets).cast("array<bigint>"),
                               "duration_seconds": F.lit((dt.datetime.now() - started).total_seconds())})


def extract_to_landing(records: DataFrame, landing_root: str, run_ts: dt.datetime) -> DataFrame:
    """Profile and land fetched ``records`` (page_offset, position, payload); returns the profiles
    joined with the number of records written per file."""
    written = land_records(fetched_records(records, run_ts), landing_root, order=["position"]) \
        .withColumnRenamed("records", "written_records")
    return page_profiles(records, run_ts).join(written, "path", "inner")


def extraction_run(records: DataFrame, folder: str, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """A whole run over a feed that may lose pages: every page that arrives is landed as one file under ``folder``.

    Returns the outcome of each page and the run's totals. The fetched records
    are stored first, because the feed moves between two reads.
    """
    started = dt.datetime.now()
    records.write.parquet(f"{folder}/fetched")
    kept = records.sparkSession.read.parquet(f"{folder}/fetched")
    extract_to_landing(kept, f"{folder}/landing", run_ts).write.parquet(f"{folder}/report")
    return page_outcomes(kept), run_totals(records.sparkSession.read.parquet(f"{folder}/report"), kept, started)
