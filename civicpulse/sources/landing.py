"""The landing area: JSON array page files, read into raw records or written from them.

A landing file holds one feed page as one JSON array of record objects. Here a
file is a row ``(path, content, size_bytes, modified_at)``: read from a folder
with Spark's ``binaryFile`` source (:func:`landed_files_in`), or taken from a
table that already holds them. Parsing uses Spark's variant type: each file is
parsed once, and a file is readable only when the whole text is an array of
objects with no key repeated inside any object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

_NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def landed_files_in(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """Files under ``folder`` as ``(path, content, size_bytes, modified_at)``.

    Without ``with_content`` only the listing is read (the source skips file bodies).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    cols = [F.col("path"), F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")]
    if with_content:
        cols.insert(1, F.col("content").cast("string").alias("content"))
    return files.select(*cols)


def is_one_json_value(content: Column) -> Column:
    """Whether a text is one JSON value and nothing after it.

    The parser stops at the end of the first value. Inside a list and inside an
    object, whatever follows would be a second element or an error.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), content, F.lit("]"))), "$", "array<variant>")
    named = F.try_parse_json(F.concat(F.lit('{"v":'), content, F.lit("}")))
    return F.coalesce((F.size(listed) == 1) & named.isNotNull(), F.lit(False))


def parse_page(content: Column) -> Column:
    """The page as ``array<variant>``, or NULL when the text is not a readable page.

    Empty text counts as an empty page. Invalid or truncated JSON, text after the array, a top-level
    value other than an array, a non-object element and a key repeated inside
    any object all make the page unreadable.
    """
    v = F.when(F.trim(content) == "", F.parse_json(F.lit("[]"))) \
        .when(is_one_json_value(content), F.try_parse_json(content))
    is_array = F.schema_of_variant(v).startswith("ARRAY")
    elements = F.try_variant_get(v, "$", "array<variant>")
    all_objects = F.forall(elements, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    return F.when(is_array & all_objects, elements)


def page_elements(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """One row per element of every readable page: ``path``, ``position`` and the element (variant).

    Readable pages without elements yield one row with a NULL element, so
    per-page counts can still report them.
    """
    pages = files.select(F.col(path_col).alias("path"), parse_page(F.col(content_col)).alias("_elements")) \
        .where(F.col("_elements").isNotNull())
    return pages.select("path", F.posexplode_outer("_elements").alias("position", "element"))


def json_array_rows(files: DataFrame) -> DataFrame:
    """Landed pages as raw records: ``filename``, 0-based ``position``, ``raw_data`` JSON text."""
    elements = page_elements(files).where(F.col("element").isNotNull())
    return elements.select(F.col("path").alias("filename"), F.col("position").cast("int").alias("position"),
                           F.to_json(F.col("element")).alias("raw_data"))


def is_missing(value: Column) -> Column:
    """Feed-profile notion of missing: absent, JSON null, '', 0, false, or an empty array or object."""
    kind = F.schema_of_variant(value)
    text = F.to_json(value)
    zero = kind.rlike(_NUMERIC_KINDS) & (F.try_variant_get(value, "$", "double") == 0)
    return (value.isNull() | F.is_variant_null(value) | text.isin('""', "false", "[]", "{}")
            | F.coalesce(zero, F.lit(False)))


def field_of(element: Column, key: str) -> Column:
    return F.try_variant_get(element, f"$.{key}", "variant")


def empty_string_values(element: Column) -> Column:
    """How many top-level values of an object element are exactly ''."""
    values = F.map_values(element.cast("map<string,variant>"))
    return F.size(F.filter(values, lambda x: F.try_variant_get(x, "$", "string") == ""))
