"""Row selection on columns that are expensive to compute.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting their defining expressions. For a column derived from a
JSON parse that means parsing again inside the filter, once per reference, and
the plan can grow with every layer it passes. Selecting through a generator
(an array of zero or one row, exploded) keeps the test above the projection, so
each row is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, columns: list[str | Column]) -> DataFrame:
    """``df.where(condition).select(columns)``, evaluating ``condition`` after ``df``'s projections."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    row = F.struct(*cols)
    # explode yields no row for a NULL array, so failing rows simply vanish.
    kept = df.select(F.explode(F.when(condition, F.array(row))).alias("_row"))
    return kept.select("_row.*")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it from there.

    For intermediate results that several branches of a job read: the work
    before it then runs once, and lineage is cut, so a lost executor does not
    force a recomputation from the raw input.
    """
    from telemetra.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
