"""Reading the raw complaints table, the landing area table and the two lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = ("raw_data", "filename", "extracted_at", "source_relation")
RAW_SCHEMA = "raw_data string, filename string, extracted_at timestamp_ntz, source_relation string"
LANDED_COLUMNS = ("path", "content", "size_bytes", "modified_at")
LANDED_SCHEMA = "path string, content string, size_bytes bigint, modified_at timestamp_ntz"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base_dir: str, name: str,
               columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Read one Parquet table of ``base_dir``, selecting only ``columns`` so the scan is pruned."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The append-only raw table: ``raw_data`` JSON text, ``filename``, ``extracted_at``, ``source_relation``."""
    return scan_table(spark, base_dir, "complaints_raw", RAW_COLUMNS)


def read_landed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing area as a table: one row per file with its whole text."""
    return scan_table(spark, base_dir, "landed_files", LANDED_COLUMNS)
