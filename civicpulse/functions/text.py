"""Text cleaning expressions, all evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

# Characters after which title case starts a new word: white space and this punctuation
# (the apostrophe is deliberately not one of them).
TITLE_CASE_DELIMITERS = "!?@\"^#$&~_,.:;+-*%/|\\[](){}<>"

# Borough texts that mean "no borough given", compared after trimming and upper-casing.
BOROUGH_PLACEHOLDERS = ("UNSPECIFIED", "", "NA", "N/A")


def _delimiter_class() -> str:
    escaped = "".join("\\" + ch for ch in TITLE_CASE_DELIMITERS)
    return r"(?<=[\s" + escaped + r"])"


_SPLIT_AFTER_DELIMITER = _delimiter_class()


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def title_case(c: Column) -> Column:
    """Lower-case, then upper-case the first character and every character after a delimiter.

    ``F.initcap`` only starts words after a space, which turns ``HEAT/HOT WATER``
    into ``Heat/hot Water``; splitting after every delimiter keeps lookups matching.
    """
    parts = F.split(F.lower(c), _SPLIT_AFTER_DELIMITER)
    cap = F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(cap, "")


def clean_title(c: Column) -> Column:
    """Blank-to-null, then title case."""
    return title_case(blank_to_null(c))


def borough_clean(c: Column, placeholders: Iterable[str] = BOROUGH_PLACEHOLDERS) -> Column:
    """NULL for placeholder texts in any case and padding, else trimmed and title-cased."""
    trimmed = F.trim(c)
    return F.when(~F.upper(trimmed).isin(list(placeholders)), title_case(trimmed))
