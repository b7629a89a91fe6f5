"""Declared-schema readers for every input the jobs consume."""

from telemetra.sources.schemas import (
    DB_ROLLUP_SCHEMA,
    GROUP_OFFSET_SCHEMA,
    KAFKA_RECORD_SCHEMA,
    LANDED_SCHEMA,
    SUB_LIST_SCHEMA,
    TELEMETRY_SCHEMA,
)

__all__ = [
    "DB_ROLLUP_SCHEMA",
    "GROUP_OFFSET_SCHEMA",
    "KAFKA_RECORD_SCHEMA",
    "LANDED_SCHEMA",
    "SUB_LIST_SCHEMA",
    "TELEMETRY_SCHEMA",
]
