"""The raw table compacted to the deliveries that current tables need, and laid out by complaint.

The append-only raw table keeps every delivery. Compaction keeps the newest one
of each complaint key in hash buckets, so that given complaints are read from
their buckets alone, and moves all others to an archive. Names of loaded files are
remembered, also of files of which no row is kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicpulse.operators.columns import json_text_fields
from civicpulse.operators.relational import latest_per_key
from civicpulse.plans.models import latest_row_order
from civicpulse.sources.store import TableStore
from civicpulse.sources.tables import RAW_COLUMNS, read_raw

RAW, ARCHIVE, FILES = "complaints_raw", "complaints_raw_archive", "loaded_files"
BUCKETS = 64   # a table of many terabytes takes thousands


def complaint_key() -> Column:
    """A raw row's complaint key as delivered; NULL when it has none."""
    return json_text_fields(F.col("raw_data"), ["unique_key"])["unique_key"]


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def compact(store: TableStore, added: DataFrame | None = None, buckets: int = BUCKETS) -> None:
    """Compact the stored raw table together with ``added`` rows.

    The kept rows, the archive and the file names become current together, so a
    run that stops loses nothing. Rows are told apart by a number given to each,
    not by their key: a complaint delivered a million times is ranked as one row
    for each task and then archived by many.
    """
    rows = store.read(RAW) if store.exists(RAW) else store.spark.createDataFrame([], added.schema)
    rows = (rows if added is None else rows.unionByName(added)).select(*RAW_COLUMNS)
    numbered = store.stage(rows.select("*", complaint_key().alias("key"), F.monotonically_increasing_id().alias("row")))
    newest = latest_per_key(numbered, ["key"], latest_row_order("filename"), drop_null_keys=True).select("row", F.lit(True).alias("kept"))
    marked = store.stage(numbered.join(newest, "row", "left").drop("row", "key"))
    files = rows.select("filename")
    with store.together():
        store.publish(RAW, marked.where("kept").drop("kept"), partition_by=bucket_of(complaint_key(), buckets))
        moved = marked.where("kept is null").drop("kept")
        if not moved.isEmpty():
            store.publish(ARCHIVE, moved, partition_by=F.lit(f"run{len(store.versions(ARCHIVE)) + 1:06d}"), replace=[])
        store.publish(FILES, (files.union(store.read(FILES)) if store.exists(FILES) else files).distinct())


def deliveries_of(store: TableStore, keys: Iterable[str], buckets: int = BUCKETS) -> DataFrame:
    """The kept rows of given complaints (a short list), read from their buckets only."""
    keys = list(keys)
    wanted = store.spark.createDataFrame([(k,) for k in keys], "key string").select(bucket_of(F.col("key"), buckets).cast("string")).distinct()
    return store.read(RAW, parts=[r[0] for r in wanted.collect()]).where(complaint_key().isin(keys))


def raw_table_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the delivered raw table into a new store; the kept rows."""
    store = TableStore.for_session(spark, "raw-table")
    compact(store, read_raw(spark, base_dir))
    return store.read(RAW)
