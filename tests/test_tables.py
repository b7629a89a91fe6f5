"""Inspection operations and the fail-fast decode option."""

from __future__ import annotations

import pytest
from compare import rows_of

from telemetra.operators import tables as TB
from telemetra.operators.telemetry import assert_decodes, split_good_bad
from telemetra.plans import inspect, records, rollups
from telemetra.sources.files import read_table


def test_rename_refuses_unknown_columns(spark, small):
    typed = rollups.telemetry(spark, small)
    with pytest.raises(ValueError):
        TB.rename_strict(typed, {"data_99": "x"})
    assert inspect.rename_columns(spark, small).columns[1] == "data_1"


def test_filter_projection_union_and_sql(spark, odd):
    typed = rollups.telemetry(spark, odd)
    below = rows_of(typed.where("data1 < 100"))
    assert rows_of(inspect.filter_rows(spark, odd)) == below
    assert rows_of(records.sql_over_tables(spark, odd)) == below
    assert rows_of(inspect.union_all_streams(spark, odd)) == rows_of(typed)
    assert rows_of(inspect.inspect_two_streams(spark, odd)) == rows_of(typed)
    twice = inspect.union_all_streams(spark, odd, first=["k_datanorthline-5"], second=["k_datanorthline-5"])
    assert twice.count() == 2 * inspect._typed(spark, odd, topics=["k_datanorthline-5"], prefix=None).count()
    projected = inspect.select_columns(spark, odd)
    assert projected.columns == ["device", "reading", "counter", "ts"]
    assert rows_of(projected) == rows_of(typed.select("topic", "data1", "data2", "ts"))


def test_fail_fast_decode(spark, odd):
    recs = read_table(spark, odd, "broker_records").where("topic like 'k_data%'")
    with pytest.raises(Exception):
        assert_decodes(recs).count()
    good, bad = split_good_bad(recs)
    assert bad.count() > 0
    from telemetra.operators.rows import materialize

    # Materialised first: otherwise the check, being a plain filter, may be
    # evaluated below the join that removes the bad records.
    clean = materialize(recs.join(bad.select("kafka_topic", "partition", "offset")
                                  .withColumnRenamed("kafka_topic", "topic"),
                                  ["topic", "partition", "offset"], "left_anti"))
    assert assert_decodes(clean).count() == good.count()
