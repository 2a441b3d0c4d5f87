"""Row-wise operators: each is one projection, so Catalyst fuses them into one codegen stage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicpulse.functions.casts import lenient_decimal, strict_timestamp
from civicpulse.functions.text import blank_to_null, borough_clean, clean_title

# Output column -> top-level JSON key of the feed record, in output order, with the value kind.
FEED_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("complaint_id", "unique_key", "text"),
    ("created_at", "created_date", "timestamp"),
    ("closed_at", "closed_date", "timestamp"),
    ("resolution_updated_at", "resolution_action_updated_date", "timestamp"),
    ("agency_code", "agency", "text"),
    ("agency_name", "agency_name", "text"),
    ("complaint_type", "complaint_type", "text"),
    ("complaint_descriptor", "descriptor", "text"),
    ("status", "status", "text"),
    ("resolution_description", "resolution_description", "text"),
    ("incident_zip", "incident_zip", "text"),
    ("incident_address", "incident_address", "text"),
    ("street_name", "street_name", "text"),
    ("city", "city", "text"),
    ("borough", "borough", "text"),
    ("community_board", "community_board", "text"),
    ("council_district", "council_district", "text"),
    ("latitude", "latitude", "decimal"),
    ("longitude", "longitude", "decimal"),
    ("submission_channel", "open_data_channel_type", "text"),
)

PAYLOAD_COLUMNS = tuple(name for name, _, _ in FEED_FIELDS)
LINEAGE_COLUMNS = ("extracted_at", "source_filename", "source_relation")

# Cleaning rule per payload column of the staged layer.
BLANK_TO_NULL_COLUMNS = ("agency_code", "agency_name", "resolution_description", "incident_zip",
                         "incident_address", "street_name", "city", "community_board", "council_district")
TITLE_CASE_COLUMNS = ("complaint_type", "complaint_descriptor", "status", "submission_channel")

# City bounding box, inclusive, per axis.
LATITUDE_BOUNDS = (Decimal("40.4"), Decimal("41.0"))
LONGITUDE_BOUNDS = (Decimal("-74.3"), Decimal("-73.7"))

RESOLVED_STATUSES = ("Closed", "Resolved")
OPEN_STATUSES = ("Open", "Pending", "Started", "In Progress", "Assigned")

# Age buckets: (upper bound in days, inclusive, label), first match wins; the rest is the last label.
AGE_BUCKETS: tuple[tuple[int, str], ...] = (
    (0, "Same Day"), (7, "Same Week"), (30, "Within Month"), (90, "Within Quarter"),
)
OLDEST_AGE_BUCKET = "Over Quarter"


def json_text_fields(raw: Column, keys: Iterable[str]) -> Column:
    """Parse JSON object text once into a struct of the named top-level keys, all as text.

    Keys match case-sensitively; an absent key or JSON null gives NULL, and a
    number, boolean, object or array gives its JSON text. Non-object text gives
    all NULLs.
    """
    schema = StructType([StructField(k, StringType()) for k in dict.fromkeys(keys)])
    return F.from_json(raw, schema)


def flatten_payload(raw: DataFrame, raw_col: str = "raw_data",
                    fields: Sequence[tuple[str, str, str]] = FEED_FIELDS,
                    keep: Sequence[str] = (), parse_once: bool = False) -> DataFrame:
    """Typed, uncleaned columns from the JSON payload plus the lineage columns; one row per input row.

    ``keep`` names raw columns carried through unchanged after the lineage columns.
    With ``parse_once``, the record comes out of a generator. Filters on its
    columns stay above that; otherwise Spark moves them below the parse and
    parses the record again for each condition.
    """
    record = json_text_fields(F.col(raw_col), [k for _, k, _ in fields])
    parsed = raw.select((F.explode(F.array(record)) if parse_once else record).alias("_p"),
                        "extracted_at", F.col("filename").alias("source_filename"), "source_relation",
                        *keep)
    out = []
    for name, key, kind in fields:
        value = F.col("_p").getField(key)
        if kind == "timestamp":
            value = strict_timestamp(value)
        elif kind == "decimal":
            value = lenient_decimal(value)
        out.append(value.alias(name))
    return parsed.select(*out, *LINEAGE_COLUMNS, *keep)


def clean_payload(base: DataFrame,
                  blank_cols: Sequence[str] = BLANK_TO_NULL_COLUMNS,
                  title_cols: Sequence[str] = TITLE_CASE_COLUMNS,
                  lat_bounds: tuple[Decimal, Decimal] = LATITUDE_BOUNDS,
                  lon_bounds: tuple[Decimal, Decimal] = LONGITUDE_BOUNDS) -> DataFrame:
    """Trim the id, blank-to-null text, title-case categorical text, null borough placeholders
    and coordinates outside the bounding box. Keeps every row and column order."""
    exprs = {"complaint_id": F.trim("complaint_id")}
    exprs.update({c: blank_to_null(F.col(c)) for c in blank_cols})
    exprs.update({c: clean_title(F.col(c)) for c in title_cols})
    exprs["borough"] = borough_clean(F.col("borough"))
    exprs["latitude"] = bound_to_null(F.col("latitude"), *lat_bounds)
    exprs["longitude"] = bound_to_null(F.col("longitude"), *lon_bounds)
    return base.withColumns(exprs)


def bound_to_null(c: Column, low: Decimal, high: Decimal) -> Column:
    """Keep values inside ``[low, high]``; others become NULL."""
    return F.when(c.between(F.lit(low), F.lit(high)), c)


def calendar_parts(df: DataFrame, ts: str = "created_at", prefix: str = "created") -> dict[str, Column]:
    """Date, month start, Monday week start, year, hour and short day name of ``ts``."""
    day = F.col(ts).cast("date")
    return {
        f"{prefix}_date": day,
        f"{prefix}_month": F.trunc(day, "month"),
        f"{prefix}_week": F.trunc(day, "week"),
        f"{prefix}_year": F.year(ts),
        f"{prefix}_hour": F.hour(ts),
        f"{prefix}_day_of_week": F.dayname(ts),
    }


def response_time(start: str = "created_at", end: str = "closed_at") -> dict[str, Column]:
    """Hours and days from ``start`` to ``end`` counting clock boundaries crossed.

    10:59 to 11:01 is one hour and 23:59 to 00:01 one day; NULL unless ``end >= start``.
    """
    days = F.datediff(F.col(end).cast("date"), F.col(start).cast("date")).cast("bigint")
    hours = days * 24 + F.hour(end) - F.hour(start)
    valid = F.col(end) >= F.col(start)
    return {"response_time_hours": F.when(valid, hours.cast("bigint")),
            "response_time_days": F.when(valid, days)}


def lifecycle_flags(status: str = "status", closed: str = "closed_at",
                    resolved: Sequence[str] = RESOLVED_STATUSES,
                    open_: Sequence[str] = OPEN_STATUSES) -> dict[str, Column]:
    """``is_resolved`` and ``is_open``; never NULL and deliberately not complements."""
    is_resolved = F.col(status).isin(list(resolved)) & F.col(closed).isNotNull()
    is_open = F.col(status).isin(list(open_)) | F.col(closed).isNull()
    return {"is_resolved": F.coalesce(is_resolved, F.lit(False)),
            "is_open": F.coalesce(is_open, F.lit(False))}


def as_of_literal(as_of: str | dt.datetime) -> Column:
    """A run's reference time as a ``timestamp_ntz`` literal."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.isoformat(sep=" ")
    return F.lit(as_of).cast("timestamp_ntz")


def age_bucket(as_of: Column, day_col: str = "created_date",
               buckets: Sequence[tuple[int, str]] = AGE_BUCKETS,
               oldest: str = OLDEST_AGE_BUCKET) -> dict[str, Column]:
    """Whole days from ``day_col`` to the date of ``as_of`` and its bucket label."""
    age = F.datediff(as_of.cast("date"), F.col(day_col)).cast("bigint")
    label = None
    for i, (upper, name) in enumerate(buckets):
        cond = (age == upper) if i == 0 else (age <= upper)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    label = label.otherwise(oldest) if label is not None else F.lit(oldest)
    return {"days_since_created": age, "complaint_age_bucket": F.when(age.isNotNull(), label)}


def presence_flags(groups: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """A flag per entry: true when every listed column is set."""
    out = {}
    for name, cols in groups.items():
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        out[name] = cond
    return out


def density(num: Column, den: Column) -> Column:
    """``round(num / den)`` half up to a whole number when ``den > 0``, else NULL."""
    return F.when(den > 0, F.round(num / den, 0))
