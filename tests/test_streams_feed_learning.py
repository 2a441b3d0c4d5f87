"""Streams resume without double counting; the loader loads each file once; feed retries;
the learning jobs beat simple baselines on held-out data."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from civicpulse.plans import facts, learning
from civicpulse.plans.inputs import complaint_tables
from civicpulse.plans.landing import raw_file_quality_of
from civicpulse.session import new_work_dir
from civicpulse.sources.feed import (
    FeedConnectionError, FeedHTTPError, FeedJSONError, FeedTimeout, fetch_page, plan_pages,
)
from civicpulse.sources.tables import read_raw
from civicpulse.streaming import landing_loader, raw_stream


def test_streams_resume_without_double_counting(spark, sf001):
    raw = read_raw(spark, sf001)
    folder = new_work_dir(spark, "raw-parts")
    loads = [r[0] for r in raw.select("extracted_at").distinct().where("extracted_at is not null")
             .orderBy("extracted_at").collect()]
    cut = loads[len(loads) // 2]
    # the raw table arrives in two parts; the stream is stopped after the first
    raw.where(F.col("extracted_at") <= cut).write.parquet(f"{folder}/raw")
    work = new_work_dir(spark, "counts")
    first = raw_stream.live_delivery_counts(spark, f"{folder}/raw", work)
    assert first.count() > 0
    raw.where(~(F.col("extracted_at") <= cut) | F.col("extracted_at").isNull()).write.mode("append").parquet(f"{folder}/raw")
    resumed = raw_stream.live_delivery_counts(spark, f"{folder}/raw", work)
    again = raw_stream.live_delivery_counts(spark, f"{folder}/raw", work)
    whole = raw_stream.delivery_counts(raw_stream.delivery_state(raw))
    assert rows_of_spark(resumed) == rows_of_spark(whole) == rows_of_spark(again)


def test_file_profile_stream_equals_batch(spark, sf001):
    raw = read_raw(spark, sf001)
    streamed = raw_stream.raw_file_profiles(spark, f"{sf001}/complaints_raw.parquet", new_work_dir(spark, "prof"))
    batch = raw_file_quality_of(raw).select(*streamed.columns)
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def test_landing_loader_loads_each_file_once(spark, sf001):
    raw = read_raw(spark, sf001)
    work = new_work_dir(spark, "loader")
    ledger = landing_loader.load_landing(spark, f"{sf001}/landed_files.parquet", raw, work)
    rows = rows_of_spark(landing_loader.appended_rows(ledger))
    ledger = landing_loader.load_landing(spark, f"{sf001}/landed_files.parquet", raw, work)
    assert rows_of_spark(landing_loader.appended_rows(ledger)) == rows
    loaded = {r.filename for r in raw.select("filename").distinct().collect()}
    appended_files = {r.filename for r in landing_loader.appended_rows(ledger).select("filename").distinct().collect()}
    assert appended_files and not appended_files & loaded
    reasons = Counter(r.reason for r in landing_loader.quarantined_files(ledger).collect())
    assert reasons and set(reasons) <= {"invalid_json", "repeated_key", "not_an_array", "non_object_element"}
    report = landing_loader.load_report(ledger).first()
    assert report.rows_loaded == sum(rows.values()) and report.files_loaded == len(appended_files)


def test_loaded_pages_reach_the_fact(spark, sf001):
    raw = read_raw(spark, sf001)
    page = json.dumps([{"unique_key": "made-up-1", "created_date": "2025-07-01T10:00:00", "status": "Open"}])
    folder = new_work_dir(spark, "landed")   # one page, made up for the test
    spark.createDataFrame([("landing/2025-07-02/page.json", page)], "path string, content string") \
        .selectExpr("*", "1L size_bytes", "timestamp_ntz'2025-07-02 04:00:00' modified_at").write.parquet(f"{folder}/files")
    ledger = landing_loader.load_landing(spark, f"{folder}/files", raw, f"{folder}/work")
    fact = facts.fact_build(landing_loader.raw_with_loads(raw, ledger))
    assert fact.where("complaint_id = 'made-up-1'").count() == 1
    assert fact.count() == facts.fact_build(raw).count() + 1


def test_landing_job_loads_nothing_twice(spark, sf001):
    first = landing_loader.landing_load_to_raw(spark, sf001)
    assert first.count() > 0
    assert rows_of_spark(landing_loader.landing_load_to_raw(spark, sf001)) == rows_of_spark(first)


class FakeTransport:
    """Answers from a list of scripted outcomes (exceptions or page bodies); made up for the test."""

    def __init__(self, outcomes):
        self.outcomes = list(outcomes)
        self.calls = 0

    def get(self, params):
        self.calls += 1
        outcome = self.outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome


def test_fetch_retries_timeouts_only():
    page = json.dumps([{"unique_key": "1"}]).encode()
    t = FakeTransport([FeedTimeout(), FeedConnectionError(), page])
    assert fetch_page(t, 0, 10, sleep=lambda s: None) == [{"unique_key": "1"}] and t.calls == 3
    with pytest.raises(FeedTimeout):
        fetch_page(FakeTransport([FeedTimeout()] * 3), 0, 10, sleep=lambda s: None)
    t = FakeTransport([FeedHTTPError("500"), page])
    with pytest.raises(FeedHTTPError):
        fetch_page(t, 0, 10, sleep=lambda s: None)
    assert t.calls == 1
    with pytest.raises(FeedJSONError):
        fetch_page(FakeTransport([b"{not json"]), 0, 10, sleep=lambda s: None)


def test_page_plan_caps_the_last_page():
    assert [(p.offset, p.limit) for p in plan_pages(2500, 1000)] == [(0, 1000), (1000, 1000), (2000, 500)]
    assert plan_pages(0, 1000) == []


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_response_model_beats_median_baseline(spark, data_root, folder):
    t = complaint_tables(spark, os.path.join(data_root, folder))
    train, test = learning.split_by_time(t.enriched)
    predictions = learning.predict_response(learning.fit_response_model(train), test)
    scores = learning.response_model_scores(train, predictions)
    assert scores["model"] <= 0.85 * scores["baseline"]
    assert predictions.where("predicted_hours < 0").count() == 0


def test_volume_forecast_beats_flat_mean_on_held_out_weeks(spark, data_root):
    t = complaint_tables(spark, os.path.join(data_root, "sf0.1"))
    counts = learning.daily_category_counts(t.labelled).cache()
    origin = counts.where("created_date < date'2025-06-15'").agg(F.max("created_date")).first()[0]
    history = counts.where(F.col("created_date") <= F.lit(origin))
    forecast = learning.forecast_volume(history, origin)
    actual = counts.withColumnRenamed("created_date", "forecast_date")
    scored = forecast.join(actual, ["category", "forecast_date"], "left") \
        .withColumn("complaints", F.coalesce("complaints", F.lit(0)))
    flat = history.where(F.col("created_date") > F.date_sub(F.lit(origin), 56)).groupBy("category") \
        .agg((F.sum("complaints") / 56).alias("flat"))
    errors = scored.join(flat, "category").agg(
        F.avg(F.abs(F.col("forecast_complaints") - F.col("complaints"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("complaints"))).alias("flat")).first()
    assert errors.model <= errors.flat * 1.05


def test_refresh_stream_equals_daily_replay(spark, sf001):
    from civicpulse.streaming import refresh
    assert rows_of_spark(refresh.refresh_on_arrival_stream(spark, sf001)) == \
        rows_of_spark(facts.fact_complaints_daily_replay(spark, sf001))
