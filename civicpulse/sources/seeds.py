"""Curated lookup tables ("seeds") loaded with declared types, failing on any violation.

A lookup is small and fixed, but it is validated with one Spark aggregation pass
(no collect of its rows): type and length violations and NULLs in required
columns are counted together, and the load raises before anything is published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicpulse.sources.tables import scan_table


class SeedError(ValueError):
    """A lookup table does not match its declaration."""


@dataclass(frozen=True)
class SeedColumn:
    name: str
    type: str                 # Spark SQL type the column must cast to without loss
    max_length: int | None = None
    required: bool = True


@dataclass(frozen=True)
class SeedSpec:
    name: str
    columns: tuple[SeedColumn, ...]
    unique: tuple[str, ...] = ()


BOROUGH_SEED = SeedSpec(
    "borough_lookup",
    (
        SeedColumn("borough_name", "string", 50),
        SeedColumn("borough_code", "string", 2),
        SeedColumn("county_name", "string", 50),
        SeedColumn("population_2020", "decimal(10,0)"),
        SeedColumn("area_sq_mi", "decimal(6,2)", required=False),
    ),
    unique=("borough_name", "borough_code"),
)

COMPLAINT_TYPE_SEED = SeedSpec(
    "complaint_type_lookup",
    (
        SeedColumn("complaint_type", "string", 100),
        SeedColumn("category", "string", 50),
        SeedColumn("is_quality_of_life", "boolean"),
        SeedColumn("is_emergency", "boolean"),
    ),
    unique=("complaint_type",),
)


def typed_seed(df: DataFrame, spec: SeedSpec) -> DataFrame:
    """Cast every declared column; extra or missing columns raise at once."""
    present = set(df.columns)
    declared = [c.name for c in spec.columns]
    missing = [c for c in declared if c not in present]
    extra = [c for c in df.columns if c not in set(declared)]
    if missing or extra:
        raise SeedError(f"{spec.name}: missing columns {missing}, extra columns {extra}")
    return df.select(*[F.col(c.name).try_cast(c.type).alias(c.name) for c in spec.columns])


def seed_violations(df: DataFrame, spec: SeedSpec) -> DataFrame:
    """One row of counts: values that do not fit their type or length, and NULLs in required columns."""
    exprs = []
    for c in spec.columns:
        raw = F.col(c.name)
        cast = raw.try_cast(c.type)
        if c.type.startswith("decimal"):
            # a value that needs rounding to fit the declared scale does not fit
            bad_type = raw.isNotNull() & (cast.isNull() | (cast != raw.try_cast("decimal(38,12)")))
        else:
            bad_type = raw.isNotNull() & cast.isNull()
        exprs.append(F.count_if(bad_type).alias(f"{c.name}__type"))
        if c.max_length is not None:
            exprs.append(F.count_if(F.length(raw.cast("string")) > c.max_length).alias(f"{c.name}__length"))
        if c.required:
            exprs.append(F.count_if(raw.isNull()).alias(f"{c.name}__null"))
    for u in spec.unique:
        exprs.append((F.count(u) - F.count_distinct(u)).alias(f"{u}__duplicate"))
    return df.agg(*exprs)


def load_seed(df: DataFrame, spec: SeedSpec) -> DataFrame:
    """Validate ``df`` against ``spec`` and return it with the declared types.

    Raises :class:`SeedError` naming every violated rule; nothing is returned then.
    """
    typed_seed(df, spec)  # raises on missing or extra columns
    counts = seed_violations(df, spec).first().asDict()
    broken = {k: v for k, v in counts.items() if v}
    if broken:
        raise SeedError(f"{spec.name}: {broken}")
    return typed_seed(df, spec)


def read_seed(spark: SparkSession, base_dir: str, spec: SeedSpec) -> DataFrame:
    """Read and validate one lookup table of ``base_dir``."""
    return load_seed(scan_table(spark, base_dir, spec.name), spec)


def read_seed_csv(spark: SparkSession, path: str, spec: SeedSpec) -> DataFrame:
    """Read a headed CSV lookup as text, then validate and type it like a table."""
    df = spark.read.csv(path, header=True, schema=", ".join(f"{c.name} string" for c in spec.columns),
                        mode="FAILFAST")
    return load_seed(df, spec)
