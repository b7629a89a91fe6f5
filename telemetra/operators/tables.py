"""Plain table operations the inspection jobs use: projection, filter, rename, union."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_aliased(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Project to ``{new_name: column}`` in the given order."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in mapping.items()])


def below(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Rows whose ``column`` is below ``limit``; NULL does not pass."""
    return df.where(F.col(column) < limit)


def rename_strict(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns in place, failing when a name to rename does not exist.

    Spark silently ignores unknown names in ``withColumnsRenamed``; a typo would
    otherwise go unnoticed.
    """
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename unknown columns: {missing}")
    return df.withColumnsRenamed(mapping)


def union_all(*dfs: DataFrame) -> DataFrame:
    """All rows of every input by position, duplicates kept, in no set order."""
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.union(b), dfs)
