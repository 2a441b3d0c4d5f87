"""Scheduled runs on a store that already holds tables, runs that stop, and extraction runs that lose pages."""

import datetime as dt
import json
import os

import pytest

from civicpulse.plans import models as M
from civicpulse.plans.extraction import page_profiles, run_totals
from civicpulse.plans.landing import arrow_uri
from civicpulse.plans.pipeline import RunStopped, nightly_run
from civicpulse.sources.feed import (
    FEED_SCHEMA, ComplaintFeedReader, FeedConnectionError, FeedPartition, FeedTimeout, plan_pages,
)
from civicpulse.sources.store import TableStore
from civicpulse.sources.tables import read_raw, scan_table


def test_second_run_merges_new_loads_and_a_stopped_run_leaves_the_fact(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    raw = read_raw(spark, folder).where("extracted_at is not null")
    boroughs, types = scan_table(spark, folder, "borough_lookup"), scan_table(spark, folder, "complaint_type_lookup")
    store = TableStore.for_session(spark, "two-runs")
    nightly_run(spark, raw.where("extracted_at < timestamp_ntz'2025-05-01'"), boroughs, types, store, "2025-05-01 06:00:00")
    first = store.read("fct_complaints").count()
    nightly_run(spark, raw, boroughs, types, store)

    columns = ["complaint_id", "status", "closed_at", "extracted_at"]
    merged, expected = (sorted(map(str, df.select(*columns).collect()))
                        for df in (store.read("fct_complaints"), M.staged_complaints(raw)))
    assert merged == expected and len(merged) > first

    known = boroughs.orderBy("borough_name").limit(1)   # the other boroughs are no longer accepted
    with pytest.raises(RunStopped, match="accepted_borough_name"):
        nightly_run(spark, raw, known, types, store, "2025-07-03 06:00:00")
    assert sorted(map(str, store.read("fct_complaints").select(*columns).collect())) == expected


class FlakyTransport:
    """Invented pages of two records each; the one at offset 2 never arrives."""

    def get(self, params):
        offset = int(params["$offset"])
        if offset == 2:
            raise FeedTimeout("offset 2")
        return json.dumps([{"unique_key": str(offset + i)} for i in range(2)]).encode()


def test_lost_pages_are_marked_and_counted(spark):
    options = {"page_size": "2", "max_records": "6", "attempts": "1", "delay": "0", "pause": "0"}
    pages = FeedPartition(plan_pages(6, 2))
    rows = list(ComplaintFeedReader({**options, "on_error": "skip"}, FlakyTransport()).read(pages))
    records = spark.createDataFrame(rows, FEED_SCHEMA)
    totals = run_totals(page_profiles(records, dt.datetime(2025, 7, 2)), records, dt.datetime.now()).first()
    assert (totals.files, totals.records, totals.lost_pages, totals.lost_offsets) == (2, 4, 1, [2]) and totals.duration_seconds >= 0
    with pytest.raises(FeedTimeout):
        list(ComplaintFeedReader(options, FlakyTransport()).read(pages))


class UnreliableTransport:
    """Invented feed of ``size`` records in which every page number that ``lost`` names times out."""

    def __init__(self, size, lost, page_size=10):
        self.size, self.lost, self.page_size = size, lost, page_size

    def get(self, params):
        offset, limit = int(params["$offset"]), int(params["$limit"])
        if self.lost(offset // self.page_size):
            raise FeedTimeout(str(offset))
        return json.dumps([{"unique_key": str(i)} for i in range(offset, min(offset + limit, self.size))]).encode()


@pytest.mark.parametrize("size", [0, 1, 10, 181, 190, 191, 200, 236])
@pytest.mark.parametrize("concurrency", [1, 4, 5, 10])
def test_all_readers_agree_on_the_end_of_a_feed_that_loses_pages(size, concurrency):
    options = {"page_size": "10", "attempts": "2", "delay": "0", "pause": "0", "on_error": "skip", "concurrency": str(concurrency)}
    reader = ComplaintFeedReader(options, UnreliableTransport(size, lambda page: page % 5 == 3))
    rows = sorted((r for part in reader.partitions() for r in reader.read(part)), key=lambda r: r[:2])
    pages = range(-(-size // 10))
    assert sorted({r[0] for r in rows}) == [p * 10 for p in pages]
    assert [r[0] for r in rows if r[1] < 0] == [p * 10 for p in pages if p % 5 == 3]
    assert [json.loads(r[2])["unique_key"] for r in rows if r[1] >= 0] == [str(i) for i in range(size) if i // 10 % 5 != 3]
    assert {r[3] for r in rows if r[1] < 0} <= {2} and {r[3] for r in rows if r[1] >= 0} <= {1}


def test_a_long_outage_does_not_end_the_run_and_a_dead_feed_does():
    options = {"page_size": "10", "attempts": "1", "delay": "0", "pause": "0", "on_error": "skip"}
    reader = ComplaintFeedReader(options, UnreliableTransport(1000, lambda page: 20 <= page < 75))
    rows = [r for part in reader.partitions() for r in reader.read(part)]
    assert sum(r[1] >= 0 for r in rows) == 450 and sum(r[1] < 0 for r in rows) == 55
    with pytest.raises(FeedConnectionError):
        ComplaintFeedReader(options, UnreliableTransport(1000, lambda page: True)).partitions()


def test_object_storage_folders_get_the_scheme_arrow_knows():
    assert arrow_uri("s3a://bucket/landing") == "s3://bucket/landing"
    assert arrow_uri("file:/data/landing") == "file:/data/landing" and arrow_uri("/data/landing") == "/data/landing"
