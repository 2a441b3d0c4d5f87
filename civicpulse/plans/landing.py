"""Jobs over the landing area: read pages, profile them, list them, write them, load them.

Pages are bounded by the feed's page size, so per-page work (one file's
elements, one page written as one file) never concentrates an unbounded group
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicpulse.plans.audits import landing_day
from civicpulse.plans.inputs import complaint_tables
from civicpulse.sources.landing import (
    empty_string_values, field_of, is_missing, json_array_rows, page_elements,
)

# Keys the page profile checks for presence.
PROFILE_KEYS = ("unique_key", "created_date", "complaint_type", "borough")
PROFILE_COLUMNS = ("records", "missing_unique_key", "missing_created_date", "missing_complaint_type",
                   "missing_borough", "empty_strings", "duplicate_keys")


def landed_array_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable landed pages as one raw record per array element."""
    return json_array_rows(complaint_tables(spark, base_dir).landed)


def profile_elements(elements: DataFrame, group: str) -> DataFrame:
    """Per-group page profile from rows ``(group, element)``; a NULL element counts as no record.

    Everything is counted by (group, key) first and then added up, so repeated
    keys (compared as JSON values, so 5 and "5" differ) show in the same pass
    and each element is parsed once.
    """
    e = F.col("element")
    present = e.isNotNull()
    flags = {f"missing_{k}": present & is_missing(field_of(e, k)) for k in PROFILE_KEYS}
    uk = field_of(e, "unique_key")
    rows = elements.select(
        group, present.alias("_present"), *[c.alias(n) for n, c in flags.items()],
        F.when(present, empty_string_values(e)).alias("_empties"),
        F.when(present & ~is_missing(uk), F.to_json(uk)).alias("_key"),
    )
    by_key = rows.groupBy(group, "_key").agg(
        F.count_if("_present").alias("records"), *[F.count_if(F.col(n)).alias(n) for n in flags],
        F.sum("_empties").alias("empty_strings"), F.count("_key").alias("_n"))
    return by_key.groupBy(group).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in PROFILE_COLUMNS[:-1]],
        F.count_if(F.col("_n") > 1).alias("duplicate_keys"))


def page_quality_of(files: DataFrame) -> DataFrame:
    """Profile of every readable page file; unreadable files are absent."""
    return profile_elements(page_elements(files).select("path", "element"), "path")


def page_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_quality_of(complaint_tables(spark, base_dir).landed)


def run_totals_of(profile: DataFrame, path_col: str = "path") -> DataFrame:
    """Page profiles summed per landing day, as an extraction run reports its totals."""
    days = profile.withColumn("landing_day", landing_day(F.col(path_col))).where(F.col("landing_day").isNotNull())
    return days.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.sum(c).cast("bigint").alias(c) for c in PROFILE_COLUMNS],
    )


def extraction_run_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_totals_of(page_quality_profile(spark, base_dir))


def raw_file_quality_of(raw: DataFrame) -> DataFrame:
    """The page profile over raw rows grouped by file name (every row counts as a record)."""
    elements = raw.select("filename", F.try_parse_json("raw_data").alias("element"))
    prof = profile_elements(elements, "filename")
    totals = raw.groupBy("filename").agg(F.count(F.lit(1)).alias("_rows"))
    return prof.join(totals, "filename", "inner").withColumn("records", F.col("_rows")).drop("_rows") \
        .select("filename", *PROFILE_COLUMNS)


def file_listing_of(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Landed files with size and time, and whether the raw table already holds their records."""
    loaded = raw.select(F.col("filename").alias("_loaded")).distinct().withColumn("_hit", F.lit(True))
    listing = files.select("path", "size_bytes", "modified_at")
    joined = listing.join(loaded, listing["path"] == loaded["_loaded"], "left")
    return joined.select("path", "size_bytes", "modified_at", F.coalesce("_hit", F.lit(False)).alias("is_loaded"))


def landed_file_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    t = complaint_tables(spark, base_dir)
    return file_listing_of(t.landed, t.raw)


def arrow_uri(root: str) -> str:
    """A folder as Arrow names it: the Hadoop schemes ``s3a`` and ``s3n`` are ``s3`` there."""
    scheme, colon, rest = root.partition("://")
    return f"s3://{rest}" if colon and scheme in ("s3a", "s3n") else root


def _write_files(root: str):
    """A ``mapInPandas`` function writing records sorted by ``path`` as one JSON array file per path.

    Each file is streamed out record by record as its rows arrive, so a task
    never holds a whole page in memory, however large a page is. A file is
    written under a unique temporary name and moved into place when complete,
    so a retried or speculative task attempt never leaves a torn file.
    """
    def write(batches):
        import uuid

        import pandas as pd
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(root)
        state = {"path": None, "out": None, "tmp": None, "target": None, "count": 0}
        done_paths, done_counts = [], []

        def close():
            if state["out"] is not None:
                state["out"].write(b"\n]")
                state["out"].close()
                filesystem.move(state["tmp"], state["target"])
                done_paths.append(state["path"])
                done_counts.append(state["count"])
                state["out"] = None

        for pdf in batches:
            for path, record in zip(pdf["path"], pdf["record"]):
                if path != state["path"]:
                    close()
                    target = f"{base.rstrip('/')}/{path}"
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    tmp = f"{target}.{uuid.uuid4().hex}.inprogress"
                    state.update(path=path, out=filesystem.open_output_stream(tmp), tmp=tmp, target=target, count=0)
                    state["out"].write(b"[\n")
                state["out"].write((",\n" if state["count"] else "").encode("utf-8") + record.encode("utf-8"))
                state["count"] += 1
            if done_paths:
                yield pd.DataFrame({"path": done_paths, "records": done_counts})
                done_paths, done_counts = [], []
        close()
        if done_paths:
            yield pd.DataFrame({"path": done_paths, "records": done_counts})
    return write


def land_records(records: DataFrame, root: str, order: list | None = None) -> DataFrame:
    """Write records ``(path, record)`` (``record`` is JSON object text) as one JSON array file
    per path under ``root``; returns ``(path, records)`` with the element count per file.

    Records are hash-partitioned by path and sorted within partitions, so every
    file is written by one task in one sequential pass. Files are written
    through Arrow's file systems, so any URI they support works.
    """
    root = arrow_uri(root)
    sort_cols = ["path", *(order or [])]
    ordered = records.repartition("path").sortWithinPartitions(*sort_cols).select("path", "record")
    return ordered.mapInPandas(_write_files(root), "path string, records bigint")


def pages_from_raw(raw: DataFrame, relation: str = "S3") -> DataFrame:
    """Stand-in pages: raw rows of file loads, one record per row, repeats kept, keyed by file name."""
    return raw.where(F.col("source_relation") == relation) \
        .select(F.col("filename").alias("path"), F.col("raw_data").alias("record"))


def land_pages_as_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the raw table's file loads back out as landing page files in a fresh folder."""
    from civicpulse.session import new_work_dir
    root = new_work_dir(spark, "landing")
    written = land_records(pages_from_raw(complaint_tables(spark, base_dir).raw), f"{root}/pages")
    # one action writes the pages; its per-file report is kept as a table beside them
    written.write.parquet(f"{root}/written")
    return spark.read.parquet(f"{root}/written")
