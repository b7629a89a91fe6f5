"""Physical plans: work stays in the JVM, filters and column pruning reach the scan,
and the bridge adds no shuffle."""

from __future__ import annotations

import pytest

from telemetra.plans import bridge, devices, inspect, records, rollup_table, rollups

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "AggregateInPandas")

BATCH_JOBS = [rollups.tumbling_rollup, rollups.session_rollup, rollups.rollup_to_kafka,
              rollups.rollup_to_database, bridge.ingest_bridge, bridge.subscription_filter,
              bridge.bridge_rejects, bridge.landed_dedup, records.json_decode_coercing,
              records.late_record_report, records.schema_drift_fields, inspect.inspect_two_streams,
              devices.counter_resets, devices.status_transitions, devices.message_type_mix,
              devices.approx_reading_quantiles, rollup_table.db_replay_audit]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_route_filter_and_columns_reach_the_scan(spark, small):
    plan = _plan(rollups.tumbling_rollup(spark, small))
    assert "StringStartsWith(topic,k_data)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:binary,topic:string,timestamp:timestamp>" in scan


def test_bridge_has_no_key_shuffle(spark, small):
    for job in (bridge.ingest_bridge, bridge.subscription_filter, bridge.bridge_rejects):
        plan = _plan(job(spark, small))
        assert "hashpartitioning" not in plan and "rangepartitioning" not in plan, job.__name__
