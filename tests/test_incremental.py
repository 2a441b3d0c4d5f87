"""The one-pass history and fact replays equal running the single-run operators load by load.

The raw rows are built here: a few complaints over four loads, with a key
that changes and changes back, a late file, a re-delivered file, an invalid
creation time, a blank and a missing key, and repeated rows. (All made up for the test.)
"""

import json

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from civicpulse.plans import history

LOADS = ["2025-01-01 08:00:00", "2025-01-02 08:00:00", "2025-01-03 08:00:00", "2025-01-04 08:00:00"]


def record(key, created="2025-01-01T10:00:00", status="Open", closed=None, agency="PSB", **extra):
    rec = {"unique_key": key, "created_date": created, "status": status, "agency": agency,
           "complaint_type": "HEAT OUTAGE", "borough": "EASTMERE"}
    if closed:
        rec["closed_date"] = closed
    rec.update(extra)
    return json.dumps(rec)


def raw_rows():
    f = lambda day, off=0: f"complaints/2025-01-0{day}/batch{off}_2025-01-0{day}_05:00:00.json"
    rows = [
        (record("1"), f(1), LOADS[0]), (record("1"), f(1), LOADS[0]),
        (record("2", status="Assigned"), f(1), LOADS[0]),
        (record(" 3 "), f(1, 9000), LOADS[0]),
        (record("1", status="Closed", closed="2025-01-02T01:00:00"), f(2), LOADS[1]),
        (record("2", status="Assigned"), f(2), LOADS[1]),
        (record("3", created="not available"), f(2), LOADS[1]),
        (record("4", status="CLOSED", closed="2025-01-02T03:00:00"), f(2, 10000), LOADS[1]),
        (record("4", status="Open"), f(2, 9000), LOADS[1]),
        (record("", status="Open"), f(2), LOADS[1]),
        (json.dumps({"status": "Open"}), f(2), LOADS[1]),
        (record("1", status="Open"), f(3), LOADS[2]),
        (record("2", status="Closed", closed="2025-01-03T02:00:00"), f(1), LOADS[2]),  # old file loaded late
        (record("5"), f(3), LOADS[2]),
        (record("1", status="Open"), f(3), LOADS[3]),  # the same file loaded again
        (record("6"), f(4), None),
    ]
    return rows


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(raw_rows(), "raw_data string, filename string, e string") \
        .select("raw_data", "filename", F.col("e").cast("timestamp_ntz").alias("extracted_at"),
                F.lit("S3").alias("source_relation"))


def visible(raw, stamp):
    return raw.where(F.col("extracted_at") <= F.lit(stamp).cast("timestamp_ntz"))


def plus_hour(stamp):
    return stamp[:11] + f"{int(stamp[11:13]) + 1:02d}" + stamp[13:]


def test_history_backfill_equals_runs(spark, raw):
    hist = None
    for stamp in LOADS:
        hist = history.snapshot_run(hist, visible(raw, stamp), plus_hour(stamp))
        hist = spark.createDataFrame(hist.collect(), hist.schema)  # cut the lineage between runs
    assert rows_of_spark(history.history_backfill(raw)) == rows_of_spark(hist.select(*history.HISTORY_COLUMNS))


def test_snapshot_rerun_adds_nothing(spark, raw):
    once = history.snapshot_run(None, raw, "2025-01-05 00:00:00")
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = history.snapshot_run(once, raw, "2025-01-06 00:00:00")
    assert rows_of_spark(twice) == rows_of_spark(once)


def test_history_integrity_passes(raw):
    checks = {r.check_name: r.failures for r in history.history_integrity_of(history.history_backfill(raw)).collect()}
    assert checks == {"one_open_version": 0, "no_overlap": 0, "valid_to_after_from": 0, "unique_scd_id": 0}


def test_status_dwell_times(raw):
    rows = {r.status: r for r in history.status_dwell_of(history.history_backfill(raw)).collect()}
    # key 1 goes Open -> Closed -> Open; the first Open version lasts one day between runs
    assert rows["Open"].closed_versions >= 1 and rows["Open"].max_hours == 24.0
    assert sum(r.versions for r in rows.values()) == history.history_backfill(raw).count()


def test_month_scoped_history_runs_equal_backfill(spark, raw):
    from civicpulse.sources.store import TableStore
    # the same deliveries, one load per month, so runs touch different month partitions
    monthly = {LOADS[0]: "2025-01-01 08:00:00", LOADS[1]: "2025-02-01 08:00:00",
               LOADS[2]: "2025-03-01 08:00:00", LOADS[3]: "2025-04-01 08:00:00"}
    stamp = F.col("extracted_at").cast("string")
    shifted = raw.withColumn("extracted_at", F.coalesce(
        *[F.when(stamp == k, F.lit(v).cast("timestamp_ntz")) for k, v in monthly.items()]))
    store = TableStore.for_session(spark, "history-test")
    for s in sorted(monthly.values()):
        seen = visible(shifted, s)
        delivered = history.raw_state_rows(seen.where(F.col("extracted_at") == F.lit(s).cast("timestamp_ntz"))) \
            .select("complaint_id").distinct()
        history.snapshot_into_store(store, seen, plus_hour(s), keys=delivered)
    parts = store._entry("complaint_history").parts
    # the April run re-delivers an unchanged file: it rewrites no month, every folder is carried over
    assert len(store.versions("complaint_history")) == 4 and parts
    assert not [p for p in parts if "/v00004-" in p.path]
    assert rows_of_spark(store.read("complaint_history")) == rows_of_spark(history.history_backfill(shifted))
