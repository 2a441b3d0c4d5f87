"""Surrogate keys: MD5 hex of the natural key."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Stand-in text for a NULL part of a multi-column key, so NULLs still hash.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def md5_hex(c: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of ``c`` (NULL stays NULL)."""
    return F.md5(c.cast("string"))


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of one column, or of several joined by ``-`` with NULLs replaced by a token."""
    columns = [F.col(c) if isinstance(c, str) else c for c in cols]
    if len(columns) == 1:
        return F.md5(F.coalesce(columns[0].cast("string"), F.lit(NULL_KEY_TOKEN)))
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_TOKEN)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))
