"""The complaint models, composed from the operators.

raw -> base -> staged -> enriched -> fact -> daily summary, with the borough and
complaint-type dimensions built from staged rows and the curated lookups.

Every function takes DataFrames and returns a lazy DataFrame; nothing is
collected. The large shuffles are the per-id deduplication and the summary's
grouping; dimensions are a distinct over one low-cardinality column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from civicpulse.functions.keys import md5_hex
from civicpulse.operators.columns import (
    FEED_FIELDS, LINEAGE_COLUMNS, PAYLOAD_COLUMNS, age_bucket, as_of_literal, calendar_parts, clean_payload,
    density, flatten_payload, lifecycle_flags, presence_flags, response_time,
)
from civicpulse.operators.relational import (
    append_sentinel, count_flags, distinct_members, exact_quantiles, latest_per_key,
    lookup_enrich, percent_rate,
)

# Reference time of the nightly run that follows the last delivered day.
DEFAULT_AS_OF = "2025-07-02 06:00:00"

# Name of the catch-all dimension member used when a natural key is missing.
UNKNOWN_MEMBER = "Unknown"

BASE_COLUMNS = PAYLOAD_COLUMNS + LINEAGE_COLUMNS

DERIVED_COLUMNS = (
    "created_date", "created_month", "created_week", "created_year", "created_hour",
    "created_day_of_week", "response_time_hours", "response_time_days", "is_resolved", "is_open",
    "days_since_created", "complaint_age_bucket", "has_geolocation", "has_borough",
)
ENRICHED_COLUMNS = PAYLOAD_COLUMNS + DERIVED_COLUMNS + LINEAGE_COLUMNS

FACT_COLUMNS = (
    "complaint_sk", "borough_sk", "complaint_type_sk", "complaint_id", "agency_code", "agency_name",
    "status", "submission_channel", "incident_zip", "incident_address", "community_board",
    "council_district", "latitude", "longitude", "created_at", "created_date", "created_week",
    "created_month", "created_year", "created_hour", "created_day_of_week", "closed_at",
    "resolution_updated_at", "response_time_hours", "response_time_days", "days_since_created",
    "is_resolved", "is_open", "has_geolocation", "has_borough", "complaint_age_bucket",
    "resolution_description", "extracted_at", "fct_loaded_at",
)

def latest_row_order(filename: str = "source_filename") -> list[Column]:
    """Which delivered row of a complaint is the latest: greatest file name (byte order), then
    greatest load stamp (NULL lowest), then greatest record text, then source relation."""
    return [F.col(filename).desc_nulls_last(), F.col("extracted_at").desc_nulls_last(),
            F.col("raw_data").desc_nulls_last(), F.col("source_relation").desc_nulls_last()]


def base_complaints(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, flat, uncleaned complaint columns with lineage; one row per raw row."""
    return flatten_payload(raw, keep=keep)


def staged_complaints(raw: DataFrame) -> DataFrame:
    """Cleaned complaints, one per id: the latest delivered row, dropped when its id or
    creation time is missing (an older valid row never replaces it).

    Only these two fields are parsed to find the latest rows, so the shuffle
    carries raw rows; the whole record is parsed for the rows that remain.
    """
    latest = latest_per_key(keyed_deliveries(raw), ["complaint_id"], latest_row_order(), drop_null_keys=True)
    return parsed_deliveries(latest.where(F.col("created_at").isNotNull()))


def keyed_deliveries(raw: DataFrame) -> DataFrame:
    """Raw rows with their cleaned complaint id and creation time, the only fields parsed so far."""
    deciding = [field for field in FEED_FIELDS if field[0] in ("complaint_id", "created_at")]
    return flatten_payload(raw, fields=deciding, keep=("raw_data",)).withColumn("complaint_id", F.trim("complaint_id"))


def parsed_deliveries(keyed: DataFrame) -> DataFrame:
    """The cleaned complaints of rows from :func:`keyed_deliveries`."""
    raw = keyed.withColumnRenamed("source_filename", "filename")
    return clean_payload(flatten_payload(raw, parse_once=True)).select(*BASE_COLUMNS)


def enriched_complaints(staged: DataFrame, as_of: str | dt.datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Staged complaints plus calendar parts, response times, lifecycle flags, age and presence flags."""
    as_of_col = as_of if isinstance(as_of, Column) else as_of_literal(as_of)
    derived = {}
    derived.update(calendar_parts(staged))
    derived.update(response_time())
    derived.update(lifecycle_flags())
    enriched = staged.withColumns(derived)
    enriched = enriched.withColumns(age_bucket(as_of_col))
    enriched = enriched.withColumns(presence_flags({"has_geolocation": ["latitude", "longitude"],
                                                    "has_borough": ["borough"]}))
    return enriched.select(*ENRICHED_COLUMNS)


def dim_borough(staged: DataFrame, boroughs: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Observed boroughs with census data and density, plus the ``Unknown`` member."""
    members = distinct_members(staged, "borough", exclude=[UNKNOWN_MEMBER]) \
        .withColumnRenamed("borough", "borough_name")
    enriched = lookup_enrich(members, boroughs, "borough_name")
    dim = enriched.select(
        md5_hex(F.col("borough_name")).alias("borough_sk"),
        "borough_name", "borough_code", "county_name",
        F.col("population_2020").cast("bigint").alias("population_2020"),
        F.round("area_sq_mi", 0).cast("bigint").alias("area_sq_mi"),
        density(F.col("population_2020"), F.col("area_sq_mi")).cast("bigint").alias("population_density_per_sq_mi"),
        "is_missing_metadata",
    )
    dim = append_sentinel(dim, {
        "borough_sk": md5_hex(F.lit(UNKNOWN_MEMBER)), "borough_name": F.lit(UNKNOWN_MEMBER),
        "borough_code": F.lit("UN"), "county_name": F.lit(UNKNOWN_MEMBER),
        "population_2020": F.lit(None), "area_sq_mi": F.lit(None),
        "population_density_per_sq_mi": F.lit(None), "is_missing_metadata": F.lit(False),
    })
    return dim.withColumn("dim_loaded_at", as_of_literal(as_of))


def dim_complaint_type(staged: DataFrame, types: DataFrame,
                       as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Observed complaint types with category and flags, defaults for unlisted ones, plus ``Unknown``."""
    members = distinct_members(staged, "complaint_type", exclude=[UNKNOWN_MEMBER])
    enriched = lookup_enrich(members, types, "complaint_type")
    dim = enriched.select(
        md5_hex(F.col("complaint_type")).alias("complaint_type_sk"),
        "complaint_type",
        F.coalesce("category", F.lit("Other")).alias("category"),
        F.coalesce("is_quality_of_life", F.lit(False)).alias("is_quality_of_life"),
        F.coalesce("is_emergency", F.lit(False)).alias("is_emergency"),
        "is_missing_metadata",
    )
    dim = append_sentinel(dim, {
        "complaint_type_sk": md5_hex(F.lit(UNKNOWN_MEMBER)), "complaint_type": F.lit(UNKNOWN_MEMBER),
        "category": F.lit("Other"), "is_quality_of_life": F.lit(False), "is_emergency": F.lit(False),
        "is_missing_metadata": F.lit(False),
    })
    return dim.withColumn("dim_loaded_at", as_of_literal(as_of))


def fact_rows(enriched: DataFrame, as_of: str | dt.datetime | Column = DEFAULT_AS_OF,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows from enriched complaints: surrogate keys, decimal measures and the load stamp.

    A dimension key is the MD5 of its natural key and every observed value is
    a member, so the foreign keys are computed directly rather than looked up;
    a missing borough or type points at the ``Unknown`` member. ``keep`` names
    columns carried through after them.
    """
    as_of_col = as_of if isinstance(as_of, Column) else as_of_literal(as_of)
    return enriched.select(
        md5_hex(F.col("complaint_id")).alias("complaint_sk"),
        md5_hex(F.coalesce("borough", F.lit(UNKNOWN_MEMBER))).alias("borough_sk"),
        md5_hex(F.coalesce("complaint_type", F.lit(UNKNOWN_MEMBER))).alias("complaint_type_sk"),
        "complaint_id", "agency_code", "agency_name", "status", "submission_channel", "incident_zip",
        "incident_address", "community_board", "council_district", "latitude", "longitude",
        "created_at", "created_date", "created_week", "created_month", "created_year", "created_hour",
        "created_day_of_week", "closed_at", "resolution_updated_at",
        F.col("response_time_hours").cast("decimal(18,2)").alias("response_time_hours"),
        F.col("response_time_days").cast("decimal(18,2)").alias("response_time_days"),
        "days_since_created", "is_resolved", "is_open", "has_geolocation", "has_borough",
        "complaint_age_bucket", "resolution_description", "extracted_at",
        as_of_col.alias("fct_loaded_at"), *keep,
    )


def star(fact: DataFrame, dim_b: DataFrame, dim_t: DataFrame) -> DataFrame:
    """Inner join of the fact to both dimensions on their surrogate keys."""
    b = dim_b.select("borough_sk", "borough_name", "borough_code")
    t = dim_t.select("complaint_type_sk", F.col("complaint_type").alias("type_name"), "category",
                     F.col("is_quality_of_life").alias("type_is_quality_of_life"),
                     F.col("is_emergency").alias("type_is_emergency"))
    return fact.join(b, "borough_sk", "inner").join(t, "complaint_type_sk", "inner")


def labelled_facts(enriched: DataFrame, boroughs: DataFrame, types: DataFrame,
                   as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The rows of :func:`star`, straight from enriched complaints and the two curated lookups.

    Every observed value is a dimension member, so its attributes follow from
    the value itself. That spares a report the two dimensions, each of which
    takes another pass over the raw rows. The fixed lookups are broadcast while
    under Spark's size threshold; the fact then isn't shuffled on its few keys.
    """
    named = enriched.withColumns({"borough_name": F.coalesce("borough", F.lit(UNKNOWN_MEMBER)),
                                  "type_name": F.coalesce("complaint_type", F.lit(UNKNOWN_MEMBER))})
    b = boroughs.where(F.col("borough_name") != UNKNOWN_MEMBER).select("borough_name", "borough_code")
    t = types.where(F.col("complaint_type") != UNKNOWN_MEMBER).select(
        F.col("complaint_type").alias("type_name"), "category", F.col("is_quality_of_life").alias("type_is_quality_of_life"),
        F.col("is_emergency").alias("type_is_emergency"))
    joined = fact_rows(named, as_of, keep=("borough_name", "type_name")).join(b, "borough_name", "left").join(t, "type_name", "left")
    return joined.withColumns({
        "borough_code": F.when(F.col("borough_name") == UNKNOWN_MEMBER, "UN").otherwise(F.col("borough_code")),
        "category": F.coalesce("category", F.lit("Other")),
        "type_is_quality_of_life": F.coalesce("type_is_quality_of_life", F.lit(False)),
        "type_is_emergency": F.coalesce("type_is_emergency", F.lit(False)),
    })


def daily_summary(fact: DataFrame, dim_b: DataFrame, dim_t: DataFrame,
                  as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily summary of stored gold tables."""
    return summary_of(star(fact, dim_b, dim_t), as_of)


def summary_of(labelled: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Counts, resolution rate and response-time median, p90 and maximum per date, borough, category."""
    grouped = labelled.groupBy("created_date", "borough_name", "category").agg(
        *count_flags({
            "resolved_complaints": F.col("is_resolved"),
            "open_complaints": F.col("is_open"),
            "quality_of_life_complaints": F.col("type_is_quality_of_life"),
            "emergency_complaints": F.col("type_is_emergency"),
        }, total="total_complaints"),
        *exact_quantiles("response_time_hours", [0.5, 0.9], ["_median", "_p90"]),
        F.max("response_time_hours").alias("max_response_hours"),
    )
    return grouped.select(
        "created_date", "borough_name", "category", "total_complaints", "resolved_complaints",
        "open_complaints", "quality_of_life_complaints", "emergency_complaints",
        percent_rate(F.col("resolved_complaints"), F.col("total_complaints")).alias("pct_resolved"),
        F.round(F.col("_median").cast("decimal(38,6)"), 1).cast("decimal(18,1)").alias("median_response_hours"),
        F.round(F.col("_p90").cast("decimal(38,6)"), 1).cast("decimal(18,1)").alias("p90_response_hours"),
        F.col("max_response_hours").cast("decimal(18,2)").alias("max_response_hours"),
        as_of_literal(as_of).alias("report_loaded_at"),
    )
