"""Column expressions and row-wise operators on small hand-built rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from civicpulse.functions.casts import strict_timestamp
from civicpulse.functions.keys import md5_hex, surrogate_key
from civicpulse.functions.text import borough_clean, clean_title
from civicpulse.operators.columns import (
    LATITUDE_BOUNDS, age_bucket, as_of_literal, bound_to_null, lifecycle_flags, response_time,
)


def one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_restarts_after_delimiters(spark):
    got = one_col(spark, ["HEAT/HOT WATER", "non-emergency", "  Pothole ", "o'neil st", "Noise\t", "", None,
                          "mold/mildew", "a(b)c", "ÉCOLE ÉTÉ"], clean_title)
    assert got == ["Heat/Hot Water", "Non-Emergency", "Pothole", "O'neil St", "Noise\t", None, None,
                   "Mold/Mildew", "A(B)C", "École Été"]


def test_borough_placeholders_become_null(spark):
    got = one_col(spark, ["UNSPECIFIED", " n/a ", "NA", "", "  ", "EASTMERE", " central hill ", None, "Unknown"],
                  borough_clean)
    assert got == [None, None, None, None, None, "Eastmere", "Central Hill", None, "Unknown"]


def test_strict_timestamps(spark):
    got = one_col(spark, ["2025-03-04T10:22:31.000", "2025-03-04 10:22:31", "2025-03-04T10:22:31",
                          "03/04/2025 10:22:31 AM", "not available", "", "2025", "2025-02-30T00:00:00",
                          "2025-03-04T10:22:31Z", None], strict_timestamp)
    assert got[:3] == [dt.datetime(2025, 3, 4, 10, 22, 31)] * 3
    assert got[3:] == [None] * 7


def test_response_time_counts_boundaries(spark):
    rows = [("2025-01-01 10:59:00", "2025-01-01 11:01:00"), ("2025-01-01 23:59:00", "2025-01-02 00:01:00"),
            ("2025-01-02 00:00:00", "2025-01-01 00:00:00"), ("2025-01-01 00:00:00", None)]
    df = spark.createDataFrame(rows, "s string, e string").select(
        F.col("s").cast("timestamp_ntz").alias("created_at"), F.col("e").cast("timestamp_ntz").alias("closed_at"))
    got = [(r.response_time_hours, r.response_time_days) for r in df.select(*[
        c.alias(n) for n, c in response_time().items()]).collect()]
    assert got == [(1, 0), (1, 1), (None, None), (None, None)]


def test_lifecycle_flags_are_not_complements(spark):
    rows = [("Closed", "2025-01-02 00:00:00"), ("Closed", None), ("Unspecified", "2025-01-02 00:00:00"),
            (None, "2025-01-02 00:00:00"), ("Pending", "2025-01-02 00:00:00"), ("Resolved", "2025-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "status string, c string") \
        .select("status", F.col("c").cast("timestamp_ntz").alias("closed_at"))
    got = [(r.is_resolved, r.is_open) for r in df.select(*[c.alias(n) for n, c in lifecycle_flags().items()]).collect()]
    assert got == [(True, False), (False, True), (False, False), (False, False), (False, True), (True, False)]


def test_age_buckets(spark):
    as_of = as_of_literal("2025-07-02 06:00:00")
    days = [-1, 0, 7, 8, 30, 31, 90, 91]
    rows = [(dt.date(2025, 7, 2) - dt.timedelta(days=d),) for d in days]
    df = spark.createDataFrame(rows, "created_date date")
    got = [r.complaint_age_bucket for r in df.select(*[c.alias(n) for n, c in age_bucket(as_of).items()]).collect()]
    assert got == ["Same Week", "Same Day", "Same Week", "Within Month", "Within Month", "Within Quarter",
                   "Within Quarter", "Over Quarter"]


def test_coordinate_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(Decimal("40.4"),), (Decimal("41.0"),), (Decimal("41.000001"),), (None,)],
                               "v decimal(18,12)")
    got = [r[0] for r in df.select(bound_to_null(F.col("v"), *LATITUDE_BOUNDS)).collect()]
    assert got == [Decimal("40.4"), Decimal("41.0"), None, None]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("Unknown", None)], "a string, b string")
    row = df.select(md5_hex(F.col("a")).alias("one"), surrogate_key("a", "b").alias("two")).first()
    assert row.one == "88183b946cc5f0e8c96b2e66e1c74a7e"
    import hashlib
    assert row.two == hashlib.md5(b"Unknown-_dbt_utils_surrogate_key_null_").hexdigest()
