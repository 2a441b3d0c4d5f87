"""Column expressions shared by the operators: JSON fields, casts, text cleaning, keys."""

from civicpulse.functions.casts import strict_timestamp, lenient_decimal, ISO_TIMESTAMP_PATTERN
from civicpulse.functions.text import blank_to_null, title_case, borough_clean, trim_spaces
from civicpulse.functions.keys import surrogate_key, md5_hex

__all__ = [
    "strict_timestamp", "lenient_decimal", "ISO_TIMESTAMP_PATTERN",
    "blank_to_null", "title_case", "borough_clean", "trim_spaces",
    "surrogate_key", "md5_hex",
]
