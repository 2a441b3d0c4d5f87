"""Lenient casts of feed text: bad values become NULL instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ISO wall-clock time: date, 'T' or one space, time, optional fraction; nothing else.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def strict_timestamp(text: Column) -> Column:
    """Parse ISO text into ``timestamp_ntz``; other shapes and impossible dates give NULL.

    Spark's own cast also accepts a bare year or date, so the shape is checked
    first; ``try_cast`` then rejects impossible values such as February 30.
    """
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def lenient_decimal(text: Column, precision: int = 18, scale: int = 12) -> Column:
    """Decimal text or JSON number text rounded to ``scale`` places; junk gives NULL."""
    return text.try_cast(f"decimal({precision},{scale})")
