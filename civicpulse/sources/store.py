"""Published tables as versioned Parquet folders under one root.

Publishing writes the new contents to a fresh version folder and then appends
one row to the root's version log; readers take the newest logged version. A
reader therefore never sees a half-written table, a job can read a table and
publish its successor in one plan (Spark refuses to overwrite a path it is
reading), and nothing is ever deleted: a failed check simply never logs its
version. Versions committed inside :meth:`TableStore.together` enter the log in
one file, so that a run's tables change all at once or not at all. One writer
per root is assumed, as with any nightly batch.

A table published with a partition column keeps a manifest of partition
folders in its log row. A later version may replace only some partitions
(:meth:`TableStore.write_version` with ``replace``): its manifest takes the
new folders for those partitions and keeps pointing at the earlier folders
for all others, so an upsert touching a few months rewrites only those months.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import StructType

from civicpulse.session import new_work_dir

LOG_SCHEMA = ("table_name string, version int, path string, published_at timestamp_ntz, row_count bigint, "
              "schema_json string, part_col string, "
              "parts array<struct<value: string, path: string, rows: bigint>>")
PART_DIR = "store_part"  # folder-level copy of the partition column; the data files keep the column itself


@dataclass
class Written:
    """A version written but not yet (or never) published."""
    name: str
    version: int
    path: str
    schema_json: str
    part_col: str | None
    parts: list[tuple[str, str, int]] | None   # (partition value, folder, rows) of the whole table
    new_paths: list[str]                  # folders written by this version


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_versions"
        self._cached_log: list | None = None  # the log's rows; this store is the only writer
        self._open: list | None = None        # log rows of a run that commits its tables together

    @classmethod
    def for_session(cls, spark: SparkSession, purpose: str) -> "TableStore":
        """A new store in a fresh folder under the session's shared checkpoint folder."""
        return cls(spark, new_work_dir(spark, purpose))

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # a failed read doesn't mean that nothing is published
                raise
            return None

    def _entries(self, name: str) -> list:
        if self._cached_log is None:
            log = self._log()
            self._cached_log = [] if log is None else log.collect()  # one row per published version
        return sorted((r for r in self._cached_log + (self._open or []) if r.table_name == name), key=lambda r: r.version)

    def versions(self, name: str) -> list[tuple[int, str]]:
        return [(r.version, r.path) for r in self._entries(name)]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def _entry(self, name: str, version: int | None = None):
        entries = self._entries(name)
        if version is not None:
            entries = [e for e in entries if e.version == version]
        if not entries:
            raise KeyError(f"table {name!r} (version {version}) is not published in {self.root}")
        return entries[-1]

    def partitions(self, name: str) -> list[str]:
        entry = self._entry(name)
        return [p.value for p in entry.parts or []]

    def read(self, name: str, version: int | None = None, parts: Sequence[str] | None = None) -> DataFrame:
        """The newest (or the given) version of a published table, with its published schema and
        column order. For a partitioned table, ``parts`` limits the read to those partitions."""
        entry = self._entry(name, version)
        schema = StructType.fromJson(json.loads(entry.schema_json))
        if entry.part_col is None:
            return self.spark.read.schema(schema).parquet(entry.path).select(*schema.fieldNames())
        wanted = None if parts is None else set(parts)
        paths = [p.path for p in entry.parts or [] if wanted is None or p.value in wanted]
        return self._read_paths(paths, schema)

    def _read_paths(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def read_written(self, written: Written, new_only: bool = False) -> DataFrame:
        """A written version, published or not (``new_only``: just the folders it wrote)."""
        schema = StructType.fromJson(json.loads(written.schema_json))
        if written.part_col is None:
            return self.spark.read.schema(schema).parquet(written.path).select(*schema.fieldNames())
        paths = written.new_paths if new_only else [p for _, p, _ in written.parts]
        return self._read_paths(paths, schema)

    def stage(self, df: DataFrame) -> DataFrame:
        """Write rows that several steps of a run read, so that they are computed once."""
        path = f"{self.root}/_staged/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_version(self, name: str, df: DataFrame, partition_by: str | Sequence[str] | Column | None = None,
                      replace: Sequence[str] | None = None) -> Written:
        """Write ``df`` as the next version without publishing it.

        With ``partition_by`` (a column name or an expression over the rows)
        the table is kept per partition value. With ``replace`` (partition
        values, as text) ``df`` holds only the rows of those partitions and
        every other partition is carried over unchanged.
        """
        version = len(self.versions(name)) + 1
        # a fresh folder per attempt: a write that died half-way is never reused or removed
        path = f"{self.root}/{name}/v{version:05d}-{uuid.uuid4().hex[:8]}"
        schema_json = df.schema.json()
        if isinstance(partition_by, Column):
            part_col, part_value = str(partition_by), partition_by
        else:
            part_col = partition_by if isinstance(partition_by, str) or partition_by is None else partition_by[0]
            part_value = None if part_col is None else F.col(part_col)
        # Rebalancing lets adaptive execution size the write: small tasks are coalesced (no
        # swarm of tiny files) and a skewed partition is split over several tasks.
        if part_col is None:
            df.hint("rebalance").write.mode("errorifexists").parquet(path)
            return Written(name, version, path, schema_json, None, None, [path])
        keyed = df.withColumn(PART_DIR, part_value.cast("string"))
        keyed.hint("rebalance", PART_DIR).write.mode("errorifexists").partitionBy(PART_DIR).parquet(path)
        # one row per partition written, with its row count (answered from Parquet footers)
        counts = [(r[0], r[1]) for r in self.spark.read.schema(f"{PART_DIR} string").parquet(path)
                  .groupBy(PART_DIR).count().collect()]
        fresh = [(v, f"{path}/{PART_DIR}={v if v is not None else '__HIVE_DEFAULT_PARTITION__'}", n)
                 for v, n in counts]
        kept = []
        if replace is not None and self.exists(name):
            dropped = set(replace) | {v for v, _, _ in fresh}
            kept = [(p.value, p.path, p.rows) for p in self._entry(name).parts or [] if p.value not in dropped]
        parts = sorted(kept + fresh, key=lambda p: (p[0] is None, p[0] or ""))
        return Written(name, version, path, schema_json, part_col, parts, [p for _, p, _ in fresh])

    def commit(self, written: Written) -> None:
        """Make a written version the current one by appending it to the version log."""
        if written.parts is None:
            rows = self.read_written(written).count()  # answered from Parquet footers
            parts = None
        else:  # partition counts are known from the write; carried-over ones from the manifest
            rows = sum(n for _, _, n in written.parts)
            parts = [Row(value=v, path=p, rows=n) for v, p, n in written.parts]
        entry = Row(table_name=written.name, version=written.version, path=written.path, published_at=dt.datetime.now().replace(microsecond=0),
                    row_count=rows, schema_json=written.schema_json, part_col=written.part_col, parts=parts)
        if self._open is None:
            self._append([entry])
        else:
            self._open.append(entry)

    def _append(self, entries: list[Row]) -> None:
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._cached_log = None

    @contextmanager
    def together(self) -> Iterator[None]:
        """Versions committed inside become current for other readers at the end, all at once.

        Inside, this store already reads them. If the run stops, none of them becomes current.
        """
        self._open = []
        try:
            yield
            if self._open:
                self._append(self._open)
        finally:
            self._open = None

    def publish(self, name: str, df: DataFrame, partition_by: str | Sequence[str] | Column | None = None,
                replace: Sequence[str] | None = None) -> str:
        written = self.write_version(name, df, partition_by, replace)
        self.commit(written)
        return written.path
