"""Lazily built model chain over one folder of source tables.

A job that needs several models asks one :class:`ComplaintTables` for them,
so every branch is built from the same definitions. Reports read the labelled
facts, which take one pass over the raw rows. A job that feeds several branches
(the fact and the two dimensions, say) first calls ``store_staged``; otherwise
each branch would parse and deduplicate the raw rows itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from civicpulse.plans import models as M
from civicpulse.session import written_once
from civicpulse.sources.seeds import BOROUGH_SEED, COMPLAINT_TYPE_SEED, read_seed
from civicpulse.sources.tables import read_landed, read_raw


@dataclass
class ComplaintTables:
    spark: SparkSession
    base_dir: str
    as_of: str = M.DEFAULT_AS_OF

    @cached_property
    def raw(self) -> DataFrame:
        return read_raw(self.spark, self.base_dir)

    @cached_property
    def landed(self) -> DataFrame:
        return read_landed(self.spark, self.base_dir)

    @cached_property
    def base(self) -> DataFrame:
        return M.base_complaints(self.raw)

    @cached_property
    def staged(self) -> DataFrame:
        return M.staged_complaints(self.raw)

    @cached_property
    def enriched(self) -> DataFrame:
        return M.enriched_complaints(self.staged, self.as_of)

    @cached_property
    def boroughs(self) -> DataFrame:
        return read_seed(self.spark, self.base_dir, BOROUGH_SEED)

    @cached_property
    def complaint_types(self) -> DataFrame:
        return read_seed(self.spark, self.base_dir, COMPLAINT_TYPE_SEED)

    @cached_property
    def dim_borough(self) -> DataFrame:
        return M.dim_borough(self.staged, self.boroughs, self.as_of)

    @cached_property
    def dim_complaint_type(self) -> DataFrame:
        return M.dim_complaint_type(self.staged, self.complaint_types, self.as_of)

    @cached_property
    def fact(self) -> DataFrame:
        return M.fact_rows(self.enriched, self.as_of)

    @cached_property
    def labelled(self) -> DataFrame:
        return M.labelled_facts(self.enriched, self.boroughs, self.complaint_types, self.as_of)

    @cached_property
    def summary(self) -> DataFrame:
        return M.summary_of(self.labelled, self.as_of)

    def store_staged(self) -> "ComplaintTables":
        """The same tables, with the staged rows written once for all models built from them."""
        stored = ComplaintTables(self.spark, self.base_dir, self.as_of)
        stored.staged = written_once(self.staged, "staged")
        return stored


def complaint_tables(spark: SparkSession, base_dir: str, as_of: str = M.DEFAULT_AS_OF) -> ComplaintTables:
    return ComplaintTables(spark, base_dir, as_of)
