"""Streams over the raw table: running delivery counts and per-file quality profiles.

Both keep exact results with no watermark, because a late row must still be
counted. Their state is keyed finely enough that no key is hot: delivery
counts by (date, borough, complaint id) and file profiles by (file, key).
Each micro-batch emits only the state rows it changed (update mode) into a
:class:`~civicpulse.streaming.ledger.BatchLedger`; the answer is the newest
emitted row per state key, rolled up. A restart resumes from the checkpoint
and the ledger, so no row is skipped or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civicpulse.functions.casts import strict_timestamp
from civicpulse.functions.text import borough_clean
from civicpulse.operators.columns import json_text_fields
from civicpulse.plans.landing import PROFILE_KEYS
from civicpulse.session import new_work_dir
from civicpulse.sources.landing import empty_string_values, field_of, is_missing
from civicpulse.sources.tables import RAW_SCHEMA, table_path
from civicpulse.streaming.ledger import BatchLedger


def stream_path(path: str) -> str:
    """A path pattern the file stream source accepts for a table stored as one file or a folder.

    The source needs a folder or a glob; a one-character class matches exactly
    the given name either way.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def raw_stream(spark: SparkSession, path: str) -> DataFrame:
    """The raw table as a stream of its rows (new files are new rows)."""
    return spark.readStream.schema(RAW_SCHEMA).parquet(stream_path(path))


def run_available(stream: DataFrame, checkpoint: str, sink, mode: str = "update") -> None:
    """Process everything available now through ``sink`` and stop."""
    query = stream.writeStream.outputMode(mode).foreachBatch(sink) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("_batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_batch_id")


# ---- delivery counts ---------------------------------------------------------------------------

DELIVERY_STATE = "created_date date, borough string, complaint_id string, deliveries bigint"


def delivery_state(raw: DataFrame) -> DataFrame:
    """Streaming aggregation: deliveries per (creation date, cleaned borough, trimmed id)."""
    p = json_text_fields(F.col("raw_data"), ["unique_key", "created_date", "borough"])
    rows = raw.select(p.alias("_p")).select(
        strict_timestamp(F.col("_p.created_date")).cast("date").alias("created_date"),
        borough_clean(F.col("_p.borough")).alias("borough"),
        F.trim(F.col("_p.unique_key")).alias("complaint_id"),
    ).where(F.col("created_date").isNotNull())
    return rows.groupBy("created_date", "borough", "complaint_id").agg(F.count(F.lit(1)).alias("deliveries"))


def delivery_counts(state: DataFrame) -> DataFrame:
    """Roll the per-id state up to (date, borough): deliveries and distinct complaints."""
    return state.groupBy("created_date", "borough").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.count("complaint_id").alias("distinct_complaints"))


def live_delivery_counts(spark: SparkSession, raw_path: str, work_dir: str) -> DataFrame:
    """Run (or resume) the delivery-count stream over ``raw_path`` and return the current counts."""
    ledger = BatchLedger(spark, f"{work_dir}/out")
    sink = ledger.sink(lambda batch, _: {"state": batch.select(*[c.split()[0] for c in DELIVERY_STATE.split(", ")])})
    run_available(delivery_state(raw_stream(spark, raw_path)), f"{work_dir}/checkpoint", sink)
    state = _latest(ledger.read("state", DELIVERY_STATE), ["created_date", "borough", "complaint_id"])
    return delivery_counts(state)


def live_delivery_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_delivery_counts(spark, table_path(base_dir, "complaints_raw"), new_work_dir(spark, "delivery-counts"))


# ---- per-file quality ---------------------------------------------------------------------------

PROFILE_STATE = ("filename string, _key string, rows bigint, missing_unique_key bigint, "
                 "missing_created_date bigint, missing_complaint_type bigint, missing_borough bigint, "
                 "empty_strings bigint")


def file_profile_state(raw: DataFrame) -> DataFrame:
    """Streaming aggregation of the page-profile counters per (file, JSON text of the key)."""
    e = F.try_parse_json("raw_data")
    uk = field_of(e, "unique_key")
    rows = raw.select(
        "filename",
        F.when(e.isNotNull() & ~is_missing(uk), F.to_json(uk)).alias("_key"),
        *[F.when(e.isNotNull() & is_missing(field_of(e, k)), 1).otherwise(0).alias(f"missing_{k}")
          for k in PROFILE_KEYS],
        F.coalesce(F.when(e.isNotNull(), empty_string_values(e)), F.lit(0)).alias("empty_strings"),
    )
    return rows.groupBy("filename", "_key").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(f"missing_{k}").cast("bigint").alias(f"missing_{k}") for k in PROFILE_KEYS],
        F.sum("empty_strings").cast("bigint").alias("empty_strings"))


def file_profiles(state: DataFrame) -> DataFrame:
    """Roll (file, key) state up to one profile row per file."""
    return state.groupBy("filename").agg(
        F.sum("rows").cast("bigint").alias("records"),
        *[F.sum(f"missing_{k}").cast("bigint").alias(f"missing_{k}") for k in PROFILE_KEYS],
        F.sum("empty_strings").cast("bigint").alias("empty_strings"),
        F.count_if(F.col("_key").isNotNull() & (F.col("rows") > 1)).alias("duplicate_keys"))


def raw_file_profiles(spark: SparkSession, raw_path: str, work_dir: str) -> DataFrame:
    """Run (or resume) the per-file profile stream over ``raw_path`` and return the profiles."""
    ledger = BatchLedger(spark, f"{work_dir}/out")
    cols = [c.split()[0] for c in PROFILE_STATE.split(", ")]
    sink = ledger.sink(lambda batch, _: {"state": batch.select(*cols)})
    run_available(file_profile_state(raw_stream(spark, raw_path)), f"{work_dir}/checkpoint", sink)
    return file_profiles(_latest(ledger.read("state", PROFILE_STATE), ["filename", "_key"]))


def raw_stream_page_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_file_profiles(spark, table_path(base_dir, "complaints_raw"), new_work_dir(spark, "file-quality"))
