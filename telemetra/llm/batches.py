"""Columns computed in Python from Arrow batches, added to a table."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import telemetra

#: Rows whose new columns are computed and handed back at once, so that a task holds few results.
SLICE_ROWS = 1000

_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once for each application, so they need not have it installed.

    Python workers then import it once and keep what it caches from task to task.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        folder = tempfile.TemporaryDirectory(prefix="telemetra-code-")
        root = os.path.dirname(os.path.dirname(os.path.abspath(telemetra.__file__)))
        context.addPyFile(shutil.make_archive(os.path.join(folder.name, "telemetra"), "zip", root, "telemetra"))
        _shipped[context.applicationId] = folder


def numbered(table: DataFrame, results: list[str], *used: str) -> tuple[DataFrame, list[str], list[str]]:
    """``table`` with numbers for column names, so that no name can clash with an operator's own columns.

    Columns named like the operator's ``results`` are left out. Also gives the names of the
    others and the new names of those that are ``used``.
    """
    names = table.drop(*results).columns
    return (table.drop(*results).toDF(*[f"column_{n}" for n in range(len(names))]), names,
            [f"column_{names.index(column)}" for column in used])


def add_columns(table: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``table`` with the columns ``added`` (a DDL string) that ``compute`` makes from each batch.

    Columns that already have one of these names are replaced.
    """
    ship_package(table.sparkSession)
    new = StructType.fromDDL(added)
    kept = table.drop(*new.names)
    names = [*kept.columns, *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part)], names=names)

    return kept.mapInArrow(run, StructType([*kept.schema, *new]))
