"""Audits of the raw feed: how values clean up, what staging rejects, how loads overlap.

All of these read the raw table directly and aggregate early: grouping by a raw
value or a load stamp merges map-side, so a hot value costs one partial row per
task, not one reducer holding all its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicpulse.functions.casts import lenient_decimal, strict_timestamp
from civicpulse.functions.text import borough_clean, clean_title
from civicpulse.operators.columns import LATITUDE_BOUNDS, LONGITUDE_BOUNDS, as_of_literal, json_text_fields
from civicpulse.plans.inputs import complaint_tables
from civicpulse.operators.relational import latest_per_key
from civicpulse.plans.models import DEFAULT_AS_OF, latest_row_order

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
LANDING_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _normalization(base: DataFrame, raw_col: str, clean: Column, lookup_names: DataFrame,
                   out_raw: str, out_clean: str) -> DataFrame:
    counts = base.groupBy(F.col(raw_col).alias(out_raw)).agg(F.count(F.lit(1)).alias("raw_rows"))
    cleaned = counts.withColumn(out_clean, clean)
    names = lookup_names.select(F.col(lookup_names.columns[0]).alias("_name")).distinct() \
        .withColumn("_hit", F.lit(True))
    joined = cleaned.join(names, cleaned[out_clean] == names["_name"], "left")
    return joined.select(out_raw, out_clean, F.coalesce("_hit", F.lit(False)).alias("in_lookup"), "raw_rows")


def complaint_type_normalization_report(base: DataFrame, types: DataFrame) -> DataFrame:
    """Each distinct raw complaint-type text, its cleaned value, lookup match and row count."""
    return _normalization(base, "complaint_type", clean_title(F.col("raw_complaint_type")),
                          types.select("complaint_type"), "raw_complaint_type", "complaint_type")


def complaint_type_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    t = complaint_tables(spark, base_dir)
    return complaint_type_normalization_report(t.base, t.complaint_types)


def borough_normalization_report(base: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Each distinct raw borough text, its cleaned value (placeholders NULL), lookup match, rows."""
    return _normalization(base, "borough", borough_clean(F.col("raw_borough")),
                          boroughs.select("borough_name"), "raw_borough", "borough")


def borough_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    t = complaint_tables(spark, base_dir)
    return borough_normalization_report(t.base, t.boroughs)


def _coordinate_outcome(text: Column, low, high) -> Column:
    value = lenient_decimal(text)
    return (F.when(text.isNull(), "absent").when(value.isNull(), "unparseable")
            .when(~value.between(F.lit(low), F.lit(high)), "out_of_bounds").otherwise("kept"))


def coordinate_bounds_report(raw: DataFrame) -> DataFrame:
    """Per axis, raw rows whose coordinate is absent, unparseable, out of bounds or kept."""
    p = json_text_fields(F.col("raw_data"), ["latitude", "longitude"])
    outcomes = raw.select(p.alias("_p")).select(
        _coordinate_outcome(F.col("_p.latitude"), *LATITUDE_BOUNDS).alias("latitude"),
        _coordinate_outcome(F.col("_p.longitude"), *LONGITUDE_BOUNDS).alias("longitude"))
    pairs = outcomes.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    long_form = pairs.unpivot(["n"], ["latitude", "longitude"], "axis", "outcome")
    return long_form.groupBy("axis", "outcome").agg(F.sum("n").cast("bigint").alias("raw_rows"))


def coordinate_bounds_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return coordinate_bounds_report(complaint_tables(spark, base_dir).raw)


def rejected_records_report(raw: DataFrame) -> DataFrame:
    """Raw rows staging drops: every row without an id, and each id whose latest row has no
    valid creation time. Older valid rows of a rejected id are not offered instead.

    Rows without an id are rejected one by one (no ranking, so they form no
    group); for the others only the latest row per id is kept, with the
    partial group limit cutting a much re-delivered id down before the shuffle.
    """
    p = json_text_fields(F.col("raw_data"), ["unique_key", "created_date"])
    rows = raw.select(
        F.trim(p.getField("unique_key")).alias("complaint_id"),
        F.col("filename").alias("source_filename"), "extracted_at", "source_relation", "raw_data",
        p.getField("created_date").alias("raw_created_date"))
    out = ["complaint_id", "source_filename", "extracted_at", "raw_created_date", "reason"]
    missing_id = rows.where(F.col("complaint_id").isNull()).withColumn("reason", F.lit("missing_complaint_id"))
    latest = latest_per_key(rows.where(F.col("complaint_id").isNotNull()), ["complaint_id"], latest_row_order())
    bad_time = latest.where(strict_timestamp(F.col("raw_created_date")).isNull()) \
        .withColumn("reason", F.lit("invalid_created_at"))
    return missing_id.select(*out).unionByName(bad_time.select(*out))


def rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicpulse.sources.store import TableStore
    store = TableStore.for_session(spark, "quarantine")
    store.publish("rejected_records", rejected_records_report(complaint_tables(spark, base_dir).raw))
    return store.read("rejected_records")


def raw_duplicate_rows_report(raw: DataFrame) -> DataFrame:
    """Raw rows loaded more than once with identical text, file, stamp and source."""
    cols = ["raw_data", "filename", "extracted_at", "source_relation"]
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def raw_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_duplicate_rows_report(complaint_tables(spark, base_dir).raw)


def _trimmed_key(raw: DataFrame) -> Column:
    key = F.trim(json_text_fields(F.col("raw_data"), ["unique_key"]).getField("unique_key"))
    return F.when(key != "", key)


def redelivery_stats_report(raw: DataFrame) -> DataFrame:
    """Per load: rows, distinct keys, keys never delivered by an earlier load, and re-deliveries."""
    loads = raw.where(F.col("extracted_at").isNotNull()).select("extracted_at", _trimmed_key(raw).alias("_key"))
    rows = loads.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("rows"))
    pairs = loads.where(F.col("_key").isNotNull()).select("extracted_at", "_key").distinct()
    distinct_keys = pairs.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("distinct_keys"))
    first_load = pairs.groupBy("_key").agg(F.min("extracted_at").alias("extracted_at"))
    new_keys = first_load.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("new_keys"))
    out = rows.join(distinct_keys, "extracted_at", "left").join(new_keys, "extracted_at", "left")
    out = out.select("extracted_at", "rows",
                     F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
                     F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"))
    return out.withColumn("redelivered_keys", F.col("distinct_keys") - F.col("new_keys"))


def redelivery_stats_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return redelivery_stats_report(complaint_tables(spark, base_dir).raw)


def late_arrivals_report(base: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per load: rows, rows created more than ``lag_days`` before the load, longest delay, future rows."""
    rows = base.where(F.col("extracted_at").isNotNull() & F.col("created_at").isNotNull()) \
        .select("extracted_at", F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("extracted_at")).alias("_lag"))
    return rows.groupBy("extracted_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") > lag_days * MICROS_PER_DAY).alias("late_rows"),
        F.max(F.floor(F.col("_lag") / F.lit(MICROS_PER_DAY))).cast("bigint").alias("max_lag_days"),
        F.count_if(F.col("_lag") < 0).alias("future_rows"),
    )


def late_arrivals_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arrivals_report(complaint_tables(spark, base_dir).base)


def payload_key_inventory_report(raw: DataFrame) -> DataFrame:
    """Per top-level payload key: rows carrying it, JSON nulls, empty strings, non-string values,
    and the first and last load stamps that carried it."""
    v = F.try_parse_json("raw_data")
    parsed = raw.select(v.alias("_v"), "raw_data", "extracted_at")
    # A variant can't hold an object that repeats a key; the map keeps each value, and the first one counts.
    repeated = F.when(F.col("_v").isNull() & F.col("raw_data").rlike(r"^\s*\{"),
                      F.from_json("raw_data", "map<string,variant>"))
    fields = F.when(F.schema_of_variant("_v").startswith("OBJECT"), F.col("_v").cast("map<string,variant>")) \
        .otherwise(repeated)
    keyed = parsed.select(fields.alias("_f"), "extracted_at") \
        .select("_f", F.explode(F.array_distinct(F.map_keys("_f"))).alias("key"), "extracted_at")
    kv = keyed.select("key", F.col("_f")[F.col("key")].alias("value"), "extracted_at")
    kind = F.schema_of_variant("value")
    return kv.groupBy(F.col("key").alias("json_key")).agg(
        F.count(F.lit(1)).alias("rows_with_key"),
        F.count_if(F.is_variant_null("value")).alias("null_values"),
        F.count_if((kind == "STRING") & (F.col("value").cast("string") == "")).alias("empty_strings"),
        F.count_if((kind != "STRING") & ~F.is_variant_null("value")).alias("non_string_values"),
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
    )


def payload_key_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return payload_key_inventory_report(complaint_tables(spark, base_dir).raw)


def landing_day(path: Column) -> Column:
    """The date folder of a landing path ``<prefix>/<YYYY-MM-DD>/<file>``; NULL if not a date."""
    part = F.get(F.split(path, "/"), 1)
    return F.when(part.rlike(LANDING_DAY_PATTERN), part.try_cast("date"))


def duplicate_key_pages_report(raw: DataFrame) -> DataFrame:
    """Keys delivered in more than one file of the same landing day, with file and row counts."""
    rows = raw.select(landing_day(F.col("filename")).alias("landing_day"), _trimmed_key(raw).alias("complaint_id"),
                      "filename") \
        .where(F.col("landing_day").isNotNull() & F.col("complaint_id").isNotNull())
    grouped = rows.groupBy("landing_day", "complaint_id").agg(
        F.count_distinct("filename").alias("files"), F.count(F.lit(1)).alias("rows"))
    return grouped.where(F.col("files") > 1)


def duplicate_key_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_key_pages_report(complaint_tables(spark, base_dir).raw)


def raw_load_report_of(raw: DataFrame) -> DataFrame:
    """Rows loaded and distinct files touched per load stamp (NULL stamps form one group)."""
    return raw.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("rows_loaded"),
                                           F.count_distinct("filename").alias("files_loaded"))


def raw_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_load_report_of(complaint_tables(spark, base_dir).raw)


FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48


def freshness_report(raw: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF,
                     warn_hours: float = FRESHNESS_WARN_HOURS, error_hours: float = FRESHNESS_ERROR_HOURS) -> DataFrame:
    """Age of the newest load: pass, warn or error. Reported as a row, never raised."""
    newest = raw.agg(F.max("extracted_at").alias("newest_loaded_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("newest_loaded_at"), as_of_literal(as_of)) / F.lit(MICROS_PER_HOUR)
    status = (F.when(F.col("age_hours").isNull(), "error").when(F.col("age_hours") <= warn_hours, "pass")
              .when(F.col("age_hours") <= error_hours, "warn").otherwise("error"))
    return newest.withColumn("age_hours", age.cast("double")).withColumn("status", status)


def source_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return freshness_report(complaint_tables(spark, base_dir).raw)
