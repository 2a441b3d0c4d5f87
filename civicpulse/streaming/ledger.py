"""Exactly-once results for ``foreachBatch`` streams.

``foreachBatch`` may run a micro-batch again after a failure. A
:class:`BatchLedger` makes that harmless: each batch's output is written to a
fresh attempt folder and only then recorded, with its batch id, in an
append-only ledger. A batch already in the ledger is skipped, and readers only
see recorded attempts, so a batch interrupted half-way never shows and nothing
is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

LEDGER_SCHEMA = "batch_id bigint, output string, path string"


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/_ledger"

    def _ledger(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # a failed read doesn't mean that nothing is recorded
                raise
            return None

    def done(self, batch_id: int) -> bool:
        ledger = self._ledger()
        return ledger is not None and ledger.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def paths(self, output: str) -> list[str]:
        ledger = self._ledger()
        if ledger is None:
            return []
        rows = ledger.where(F.col("output") == output).select("path").distinct().collect()
        return sorted(r.path for r in rows)

    def write(self, batch_id: int, outputs: dict[str, DataFrame]) -> None:
        """Write every output of one batch, then record them all at once."""
        written = []
        for name, df in outputs.items():
            path = f"{self.root}/{name}/b{batch_id:010d}-{uuid.uuid4().hex[:8]}"
            df.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).write.parquet(path)
            written.append((batch_id, name, path))
        entry = self.spark.createDataFrame(written, LEDGER_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.ledger_path)

    def read(self, output: str, schema: str) -> DataFrame:
        """All recorded rows of one output (with their ``_batch_id``)."""
        full = f"{schema}, _batch_id bigint"
        paths = self.paths(output)
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(*paths)

    def sink(self, build: Callable[[DataFrame, int], dict[str, DataFrame]]):
        """A ``foreachBatch`` function: skip recorded batches, else build and record the outputs."""
        def run(batch: DataFrame, batch_id: int) -> None:
            if self.done(batch_id):
                return
            try:
                self.write(batch_id, build(batch, batch_id))
            finally:
                batch.unpersist()  # a build may persist the batch it reads several times
        return run
