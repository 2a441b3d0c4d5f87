"""Reference SQL (DuckDB dialect) that states what the models and queries return.

Each ``sql/<name>.sql`` file computes one model or query from the tables
``complaints_raw``, ``landed_files``, ``borough_lookup`` and
``complaint_type_lookup``. Query files may name the shared models as if they
were tables; :func:`reference_query` prefixes the model chain as CTEs. The
tests run these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared models in dependency order; each may read the ones before it.
MODEL_CHAIN = (
    "base_complaints", "staged_complaints", "enriched_complaints", "dim_borough",
    "dim_complaint_type", "fact_complaints", "daily_summary",
)


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_query(name: str) -> str:
    """The full statement for ``name``: the model chain as CTEs, then the query itself.

    For a model of the chain the query selects the model (the base model without
    the record text it carries for tie-breaking).
    """
    if name in MODEL_CHAIN:
        body = "SELECT * EXCLUDE (raw_data) FROM base_complaints" if name == "base_complaints" \
            else f"SELECT * FROM {name}"
    else:
        body = sql_text(name).strip().rstrip(";")
    ctes = ",\n".join(f"{m} AS (\n{sql_text(m).strip().rstrip(';')}\n)" for m in MODEL_CHAIN)
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    stripped = "\n".join(lines).lstrip()
    if stripped[:4].upper() == "WITH":
        return f"WITH {ctes},\n{stripped[4:]}"
    return f"WITH {ctes}\n{stripped}"
