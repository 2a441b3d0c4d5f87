"""Checks catch planted faults; the store publishes only clean versions; pages round-trip."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicpulse.operators import quality as Q
from civicpulse.plans import landing
from civicpulse.session import new_work_dir
from civicpulse.sources.landing import json_array_rows, landed_files_in
from civicpulse.sources.seeds import BOROUGH_SEED, SeedError, load_seed


def test_checks_catch_planted_faults(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, None, -1), (2, "zz", None)], "id int, s string, n int")
    parent = spark.createDataFrame([(1,)], "id int")
    suite = [Q.not_null("s"), Q.unique("id"), Q.accepted("s", ["a"]), Q.expression("n >= 0", "nonneg"),
             Q.relationship("id", parent, "id"), Q.equal_rowcount(parent, severity="warn"),
             Q.unique_combination(["id", "s"], "grain")]
    got = {r.check_name: (r.failures, r.status) for r in Q.run_checks(df, suite).collect()}
    assert got == {"not_null_s": (1, "fail"), "unique_id": (1, "fail"), "accepted_s": (1, "fail"),
                   "nonneg": (1, "fail"), "relationship_id": (1, "fail"), "equal_rowcount": (2, "warn"),
                   "grain": (0, "pass")}
    assert Q.failing_rows(df, Q.not_null("s")).count() == 1


def test_seed_load_fails_on_violations(spark):
    from decimal import Decimal
    bad = spark.createDataFrame([("Northbank", "NBX", "Ashford", Decimal(10), Decimal("1.5"))],
                                "borough_name string, borough_code string, county_name string, "
                                "population_2020 decimal(10,0), area_sq_mi decimal(6,2)")
    with pytest.raises(SeedError):
        load_seed(bad, BOROUGH_SEED)


def test_landing_round_trip(spark, sf001):
    written = landing.land_pages_as_files(spark, sf001)
    root = written.inputFiles()[0].split("/written/")[0].replace("file:", "") + "/pages"
    back = json_array_rows(landed_files_in(spark, root))
    raw = spark.read.parquet(os.path.join(sf001, "complaints_raw.parquet")).where("source_relation = 'S3'")
    as_values = lambda rows: Counter(json.dumps(json.loads(t), sort_keys=True) for t in rows)
    assert as_values(r.raw_data for r in back.collect()) == as_values(r.raw_data for r in raw.collect())
    assert written.agg(F.sum("records")).first()[0] == raw.count()


def test_unreadable_pages_give_no_rows(spark):
    # made-up page texts: valid, empty, empty array, object, repeated key, truncated, non-object element
    files = spark.createDataFrame([
        ("a.json", '[{"x": 1}, {"x": "é"}]'), ("b.json", ""), ("c.json", "[]"), ("d.json", '{"x": 1}'),
        ("e.json", '[{"x": 1, "x": 2}]'), ("f.json", '[{"x": 1}'), ("g.json", "[1]")], "path string, content string")
    rows = json_array_rows(files).collect()
    assert sorted((r.filename, r.position) for r in rows) == [("a.json", 0), ("a.json", 1)]
    profile = {r.path: r.records for r in landing.page_quality_of(files).collect()}
    assert profile == {"a.json": 2, "b.json": 0, "c.json": 0}


def test_page_profile_counts(spark):
    # made-up page: keys a, a, a (as text) and "" plus the number 5 and the text "5"
    page = json.dumps([{"unique_key": "a", "borough": ""}, {"unique_key": "a", "created_date": 0},
                       {"unique_key": "a"}, {"unique_key": ""}, {"unique_key": 5}, {"unique_key": "5"}])
    files = spark.createDataFrame([("p.json", page)], "path string, content string")
    r = landing.page_quality_of(files).first()
    assert (r.records, r.missing_unique_key, r.empty_strings, r.duplicate_keys) == (6, 1, 2, 1)
    assert r.missing_created_date == 6 and r.missing_borough == 6


def test_work_dirs_are_fresh(spark):
    assert new_work_dir(spark, "x") != new_work_dir(spark, "x")


def test_seed_csv_loads_typed_and_rejects_bad_rows(spark):
    from civicpulse.sources.seeds import COMPLAINT_TYPE_SEED, read_seed_csv
    folder = new_work_dir(spark, "seed-csv")
    good = spark.createDataFrame([("Pothole", "Transportation", "false", "false"),
                                  ("Heat/Hot Water", "Housing", "true", "true")], "a string, b string, c string, d string")
    good.toDF("complaint_type", "category", "is_quality_of_life", "is_emergency") \
        .write.option("header", True).csv(f"{folder}/good")
    loaded = read_seed_csv(spark, f"{folder}/good", COMPLAINT_TYPE_SEED)
    assert dict(loaded.dtypes)["is_emergency"] == "boolean" and loaded.count() == 2
    bad = spark.createDataFrame([("Pothole", None, "maybe", "false")], "a string, b string, c string, d string")
    bad.toDF("complaint_type", "category", "is_quality_of_life", "is_emergency") \
        .write.option("header", True).csv(f"{folder}/bad")
    with pytest.raises(SeedError):
        read_seed_csv(spark, f"{folder}/bad", COMPLAINT_TYPE_SEED)


def test_landing_folder_listing_skips_file_bodies(spark, sf001):
    written = landing.land_pages_as_files(spark, sf001)
    root = written.inputFiles()[0].split("/written/")[0].replace("file:", "") + "/pages"
    listing = landed_files_in(spark, root, with_content=False)
    assert listing.columns == ["path", "size_bytes", "modified_at"]
    assert listing.count() == written.count()
    assert "content" not in listing._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[-1][:80]


def test_checks_can_be_limited_to_some_rows(spark):
    rows = spark.createDataFrame([("open", None), ("closed", None), ("closed", 1), ("closed", 1), (None, 1)],
                                 "status string, hours int")
    closed = "status = 'closed'"
    results = Q.run_checks(rows, [Q.not_null("hours").only(closed), Q.unique("hours").only("status is null"),
                                  Q.unique("hours", "unique_closed").only(closed)])
    assert {r.check_name: r.failures for r in results.collect()} == \
        {"not_null_hours": 1, "unique_hours": 0, "unique_closed": 1}
