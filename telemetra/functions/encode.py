"""JSON encoding of rows for sinks, and positional conformance to a sink schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def json_options(millis: bool) -> dict[str, str]:
    """Explicit nulls, UTC times as ``yyyy-MM-dd HH:mm:ss[.SSS]Z``."""
    fmt = "yyyy-MM-dd HH:mm:ss.SSS'Z'" if millis else "yyyy-MM-dd HH:mm:ss'Z'"
    return {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": fmt}


def encode_json(columns: list[str], millis: bool = False) -> Column:
    """The named columns as one JSON object (UTF-8 text)."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), json_options(millis))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df``'s columns to ``schema`` by position, renaming them to its names."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for a sink of {len(schema.fields)}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])
