"""Command-line settings and starting the bridge job from them."""

from __future__ import annotations


from compare import rows_of

from telemetra.operators import bridge as B
from telemetra.sinks.files import read_routed
from telemetra.sources.files import read_table
from telemetra.streaming.run import Settings, start


def test_settings_from_environment():
    s = Settings.from_environment({"TELEMETRA_TOPICS": " k_a, k_b ,", "TELEMETRA_SUB_TOPICS": " data/#, ,alarm/+ ",
                                   "TELEMETRA_CHECKPOINT": "/shared/ck"})
    assert s.topics == ["k_a", "k_b"] and s.sub_topics == ["data/#", "alarm/+"]
    assert s.checkpoint == "/shared/ck" and s.kafka_servers is None and s.watermark == "5 minutes"


def test_bridge_forwards_or_quarantines_each_message_once_across_a_restart(spark, odd, tmp_path):
    landed = read_table(spark, odd, "mqtt_messages")
    s = Settings(landed_path=str(tmp_path / "landed"), sub_topics=["data/#", "alarm/+"],
                 output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    for half in (0, 1):
        landed.where(f"landing_seq % 2 = {half}").coalesce(1).write.mode("append").parquet(s.landed_path)
        queries = start("bridge", spark, s)
        try:
            for query in queries:
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
    want = B.bridge_records(landed, s.sub_topics).select("kafka_topic", "key", "value")
    assert rows_of(read_routed(spark, f"{s.output}/records")) == rows_of(want)
    assert rows_of(spark.read.parquet(f"{s.output}/quarantine")) == rows_of(B.rejects(B.subscribed(landed, s.sub_topics)))
