"""Names for helper columns that the caller's table doesn't use."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame


def unused(rows: DataFrame, *names: str) -> list[str]:
    """Each name, led by as many underscores as it takes to differ from all columns of the table."""
    taken, out = {c.lower() for c in rows.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def reserving(*names: str) -> Callable:
    """For an operator that gives columns these names while it works: input columns of the same names pass through it under others.

    Column names given to the operator as arguments may be among them.
    """
    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def renamed(docs: DataFrame, *args, **kwargs) -> DataFrame:
            clashing = [c for c in docs.columns if c.lower() in names]
            if not clashing:
                return operator(docs, *args, **kwargs)
            held = dict(zip(clashing, unused(docs, *[f"input{c}" for c in clashing])))
            swap = lambda value: held.get(value, value) if isinstance(value, str) else value
            out = operator(docs.withColumnsRenamed(held), *map(swap, args), **{k: swap(v) for k, v in kwargs.items()})
            return out.withColumnsRenamed({new: old for old, new in held.items()})
        return renamed
    return wrap
