"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest
from compare import duck_rows, rows_of

from telemetra.plans import bridge, devices, records, rollup_table

CASES = [
    (bridge.topic_depth_filter, bridge.DEEP_PATHS_SQL),
    (bridge.route_topic, bridge.PATH_ROUTES_SQL),
    (bridge.route_collisions, bridge.SHARED_ROUTES_SQL),
    (bridge.landed_message_scan, bridge.LANDED_ROWS_SQL),
    (bridge.running_message_count, bridge.MESSAGE_TOTAL_SQL),
    (bridge.landed_dedup, bridge.DEDUPLICATED_LANDING_SQL),
    (records.kafka_raw_source, records.READABLE_VALUES_SQL),
    (records.typed_schema_listing, records.TELEMETRY_COLUMNS_SQL),
    (records.resume_from_offsets, records.RESUMED_RECORDS_SQL),
    (records.consumer_lag, records.COMMIT_LAG_SQL),
    (records.offset_commit_regressions, records.BACKWARD_COMMITS_SQL),
    (records.late_record_report, records.OUT_OF_ORDER_RECORDS_SQL),
    (records.route_partition_skew, records.PARTITION_SPREAD_SQL),
    (records.route_window_counts, records.RECORDS_PER_WINDOW_SQL),
    (devices.top_devices_by_messages, devices.BUSIEST_PATHS_SQL),
    (devices.redelivery_rate, devices.GATEWAY_REDELIVERIES_SQL),
    (devices.payload_size_stats, devices.PAYLOAD_SIZES_SQL),
    (devices.device_silence_gaps, devices.SILENT_PERIODS_SQL),
    (devices.latest_status_per_device, devices.CURRENT_STATUS_SQL),
    (devices.status_transitions, devices.STATUS_CHANGES_SQL),
    (rollup_table.db_replay_audit, rollup_table.STORED_TWICE_SQL),
    (rollup_table.format_window_bounds, rollup_table.BOUND_TEXTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    got = rows_of(job(spark, folder))
    want = duck_rows(sql, folder)
    assert got == want, (sorted(got - want, key=repr)[:5], sorted(want - got, key=repr)[:5])
