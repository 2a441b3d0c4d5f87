"""Loading landed page files into the raw table, once per file.

The landing area is read as a stream of files, so the stream checkpoint
remembers which files were offered, and every micro-batch is recorded in a
:class:`~civicpulse.streaming.ledger.BatchLedger` before it counts as loaded.
Files already present in the raw table, or loaded by an earlier batch, are
skipped; unreadable files are quarantined with a reason instead of failing
the load. Rerunning or restarting appends nothing twice.

The delivered raw table is never rewritten. Appended rows are stored beside it,
and :func:`raw_with_loads` is the raw table as all later jobs read it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicpulse.operators.columns import as_of_literal
from civicpulse.plans.audits import raw_load_report_of
from civicpulse.session import shared_dir
from civicpulse.sources.landing import is_one_json_value, parse_page
from civicpulse.sources.tables import LANDED_SCHEMA, read_raw, table_path
from civicpulse.streaming.ledger import BatchLedger
from civicpulse.streaming.raw_stream import stream_path

log = logging.getLogger(__name__)

# Load stamp of the scheduled load that follows the last landed day.
DEFAULT_LOAD_AT = "2025-07-02 05:00:00"
APPENDED_SCHEMA = "raw_data string, filename string, extracted_at timestamp_ntz, source_relation string"
QUARANTINE_SCHEMA = "path string, reason string"


def unreadable_reason(content) -> F.Column:
    """Why a page cannot be loaded, or NULL when it can."""
    parsed = F.try_parse_json(content)
    kind = F.schema_of_variant(parsed)
    return (F.when(F.trim(content) == "", F.lit(None))
            .when(parsed.isNull() & F.get_json_object(content, "$").isNotNull(), "repeated_key")
            .when(parsed.isNull(), "invalid_json")
            .when(~kind.startswith("ARRAY"), "not_an_array")
            .when(~is_one_json_value(content), "invalid_json")
            .when(parse_page(content).isNull(), "non_object_element"))


def load_batch(files: DataFrame, already_loaded: DataFrame, load_at: str | dt.datetime,
               relation: str = "S3") -> dict[str, DataFrame]:
    """Rows to append and files to quarantine for one batch of landed files."""
    fresh = files.join(already_loaded.select(F.col("filename").alias("_loaded")).distinct(),
                       F.col("path") == F.col("_loaded"), "left_anti")
    pages = fresh.select("path", parse_page(F.col("content")).alias("_elements"),
                         unreadable_reason(F.col("content")).alias("reason"))
    rows = pages.where(F.col("_elements").isNotNull()) \
        .select(F.col("path").alias("filename"), F.explode("_elements").alias("_e")) \
        .select(F.to_json("_e").alias("raw_data"), "filename",
                as_of_literal(load_at).alias("extracted_at"), F.lit(relation).alias("source_relation"))
    quarantine = pages.where(F.col("_elements").isNull()).select("path", F.coalesce("reason", F.lit("unreadable"))
                                                                  .alias("reason"))
    return {"rows": rows, "quarantine": quarantine}


def load_landing(spark: SparkSession, landed_path: str, raw: DataFrame, work_dir: str,
                 load_at: str | dt.datetime = DEFAULT_LOAD_AT) -> BatchLedger:
    """Run (or resume) the loader over the landing table at ``landed_path``; returns its ledger."""
    ledger = BatchLedger(spark, f"{work_dir}/out")

    def build(batch: DataFrame, _batch_id: int) -> dict[str, DataFrame]:
        batch.persist()
        loaded_here = ledger.read("rows", APPENDED_SCHEMA).select("filename")
        return load_batch(batch, raw.select("filename").unionByName(loaded_here), load_at)

    stream = spark.readStream.schema(LANDED_SCHEMA).parquet(stream_path(landed_path))
    stream.writeStream.foreachBatch(ledger.sink(build)).option("checkpointLocation", f"{work_dir}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    return ledger


def appended_rows(ledger: BatchLedger) -> DataFrame:
    return ledger.read("rows", APPENDED_SCHEMA).drop("_batch_id")


def raw_with_loads(raw: DataFrame, ledger: BatchLedger) -> DataFrame:
    """The raw table with the rows that the loader appended."""
    return raw.unionByName(appended_rows(ledger))


def quarantined_files(ledger: BatchLedger) -> DataFrame:
    return ledger.read("quarantine", QUARANTINE_SCHEMA).drop("_batch_id")


def load_report(ledger: BatchLedger) -> DataFrame:
    """Rows loaded and files touched by the loader, per load stamp."""
    return raw_load_report_of(appended_rows(ledger))


def landing_load_to_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landing table's unloaded pages into the raw table; returns the appended rows.

    Progress is kept in the shared folder under the name of the source folder, so
    that a second run, also in a later session, loads only files that are new.
    """
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    ledger = load_landing(spark, table_path(base_dir, "landed_files"), read_raw(spark, base_dir),
                          f"{shared_dir(spark)}/landing-load/{source}")
    for row in load_report(ledger).collect():  # one row per load stamp
        log.info("loaded %s rows from %s files at %s", row.rows_loaded, row.files_loaded, row.extracted_at)
    for row in quarantined_files(ledger).groupBy("reason").count().collect():  # one row per reason
        log.warning("quarantined %s files: %s", row["count"], row.reason)
    return appended_rows(ledger)
