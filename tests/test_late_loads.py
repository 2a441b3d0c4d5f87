"""Loads that arrive in parts or late, full refreshes of a stored fact, and records with repeated keys."""

import json

import pytest

from compare import rows_of_spark
from civicpulse.operators.quality import TableContract
from civicpulse.plans import audits, facts, history
from civicpulse.session import new_work_dir
from civicpulse.sources.seeds import BOROUGH_SEED, COMPLAINT_TYPE_SEED, read_seed
from civicpulse.sources.store import TableStore
from civicpulse.sources.tables import RAW_SCHEMA
from civicpulse.streaming.refresh import refresh_on_arrival


def made_up_rows(spark, deliveries):
    """Raw rows from (complaint id, status, file name, load stamp); the complaints are made up for the test."""
    return spark.createDataFrame([
        (json.dumps({"unique_key": key, "status": status, "created_date": "2025-03-04T10:22:31",
                     "complaint_type": "Noise", "borough": "BRONX", "agency": "DEP"}), name, stamp, "S3")
        for key, status, name, stamp in deliveries], "raw_data string, filename string, t string, r string") \
        .selectExpr("raw_data", "filename", "cast(t as timestamp_ntz) extracted_at", "r source_relation")


def test_refresh_takes_loads_in_parts_and_late_loads(spark, sf001):
    work = new_work_dir(spark, "late")
    raw_path, store = f"{work}/raw", TableStore(spark, f"{work}/tables")
    seeds = read_seed(spark, sf001, BOROUGH_SEED), read_seed(spark, sf001, COMPLAINT_TYPE_SEED)
    arrivals = [
        [("a", "Open", "f2", "2025-03-06 05:00:00"), ("b", "Open", "f2", "2025-03-06 05:00:00")],
        [("c", "Open", "f3", "2025-03-06 05:00:00")],                                              # the same load's rest
        [("d", "Open", "f1", "2025-03-05 05:00:00"), ("a", "Started", "f1", "2025-03-05 05:00:00"),
         ("b", "Closed", "f9", "2025-03-05 05:00:00")],                                            # an older load
    ]
    for rows in arrivals:
        made_up_rows(spark, rows).coalesce(1).write.mode("append").parquet(raw_path)
        refresh_on_arrival(spark, raw_path, *seeds, store, f"{work}/checkpoint")
    raw = spark.read.schema(RAW_SCHEMA).parquet(raw_path)
    fact = rows_of_spark(store.read("fct_complaints"))
    assert {r.complaint_id for r in store.read("fct_complaints").collect()} == {"a", "b", "c", "d"}
    assert fact == rows_of_spark(facts.fact_as_of_runs(facts.replay_deltas(raw)))
    assert rows_of_spark(store.read("complaint_history")) == \
        rows_of_spark(history.history_backfill(raw).select(*history.HISTORY_COLUMNS))
    # files already applied change nothing, neither after a restart nor offered again by a new stream
    versions = len(store.versions("fct_complaints"))
    refresh_on_arrival(spark, raw_path, *seeds, store, f"{work}/checkpoint")
    refresh_on_arrival(spark, raw_path, *seeds, store, f"{work}/another-checkpoint")
    assert len(store.versions("fct_complaints")) == versions == 3


def test_an_empty_partitioned_table_can_be_stored(spark):
    store = TableStore.for_session(spark, "empty")
    store.publish("t", spark.createDataFrame([], "k string, m string"), partition_by="m")
    assert store.read("t").count() == 0


def test_key_inventory_counts_records_that_repeat_a_key(spark):
    raw = spark.createDataFrame([('{"a": 1, "a": "x", "b": ""}',), ('{"b": null}',), ("[1]",), ("{broken",), (None,)],
                                "raw_data string").selectExpr("raw_data", "timestamp_ntz'2025-01-01 00:00:00' extracted_at")
    got = {r.json_key: (r.rows_with_key, r.null_values, r.empty_strings, r.non_string_values)
           for r in audits.payload_key_inventory_report(raw).collect()}
    assert got == {"a": (1, 0, 0, 1), "b": (2, 1, 1, 0)}
