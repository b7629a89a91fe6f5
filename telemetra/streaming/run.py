"""Start a streaming job from the command line, configured by environment variables.

    python -m telemetra.streaming.run <job>

Jobs: ``bridge``, ``inspect``, ``inspect_merged``, ``tumbling``, ``sessions``, ``rollup_to_kafka``,
``rollup_to_database``, ``telemetry_table``.

Settings (environment variables):

* ``TELEMETRA_KAFKA_SERVERS`` - Kafka bootstrap servers (jobs reading or writing Kafka)
* ``TELEMETRA_TOPICS`` - comma-separated Kafka topics to read (default: pattern ``k_data.*``)
* ``TELEMETRA_MORE_TOPICS`` - the second set of topics that ``inspect_merged`` shows
* ``TELEMETRA_LANDED_PATH`` - folder of landed device messages (the bridge's input)
* ``TELEMETRA_SUB_TOPICS`` - comma-separated MQTT filters for the bridge (default ``#``)
* ``TELEMETRA_OUTPUT`` - output folder for file sinks
* ``TELEMETRA_CHECKPOINT`` - checkpoint folder (shared storage on a cluster)
* ``TELEMETRA_JDBC_URL``, ``TELEMETRA_JDBC_TABLE``, ``TELEMETRA_JDBC_USER``,
  ``TELEMETRA_JDBC_PASSWORD`` - database sink
* ``TELEMETRA_WATERMARK`` - how late a record may arrive (default ``5 minutes``)
"""

from __future__ import annotations

import os
import sys
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class Settings:
    kafka_servers: str | None = None
    topics: list[str] | None = None
    more_topics: list[str] | None = None
    landed_path: str | None = None
    sub_topics: list[str] = field(default_factory=lambda: ["#"])
    output: str | None = None
    checkpoint: str | None = None
    jdbc_url: str | None = None
    jdbc_table: str | None = None
    jdbc_user: str | None = None
    jdbc_password: str | None = None
    watermark: str = "5 minutes"

    @classmethod
    def from_environment(cls, env: dict[str, str] | None = None) -> Settings:
        from telemetra.functions.topics import split_filter_list

        env = dict(os.environ if env is None else env)

        def get(name):
            value = env.get(f"TELEMETRA_{name}")
            return value if value else None

        def names(name):
            return [t.strip() for t in (get(name) or "").split(",") if t.strip()] or None

        subs = get("SUB_TOPICS")
        return cls(
            kafka_servers=get("KAFKA_SERVERS"),
            topics=names("TOPICS"),
            more_topics=names("MORE_TOPICS"),
            landed_path=get("LANDED_PATH"),
            sub_topics=split_filter_list(subs) if subs else ["#"],
            output=get("OUTPUT"),
            checkpoint=get("CHECKPOINT"),
            jdbc_url=get("JDBC_URL"),
            jdbc_table=get("JDBC_TABLE"),
            jdbc_user=get("JDBC_USER"),
            jdbc_password=get("JDBC_PASSWORD"),
            watermark=get("WATERMARK") or "5 minutes",
        )


def _require(value, name):
    if not value:
        raise SystemExit(f"set TELEMETRA_{name}")
    return value


def _records(spark: SparkSession, s: Settings, topics: list[str] | None):
    from telemetra.sources.kafka import kafka_reader_options, read_kafka

    servers = _require(s.kafka_servers, "KAFKA_SERVERS")
    opts = kafka_reader_options(servers, topics=topics, pattern=None if topics else "k_data.*")
    return read_kafka(spark, opts, streaming=True)


def start(job: str, spark: SparkSession, s: Settings):
    """Start ``job`` and return its query (or queries)."""
    from telemetra.sources.landed import stream_landed
    from telemetra.streaming import bridge, jobs

    ckpt = _require(s.checkpoint, "CHECKPOINT")
    if job == "bridge":
        landed = stream_landed(spark, _require(s.landed_path, "LANDED_PATH"))
        output, every_second = _require(s.output, "OUTPUT"), {"processingTime": "1 second"}
        rejects = bridge.start_rejects(landed, os.path.join(output, "quarantine"), os.path.join(ckpt, "quarantine"),
                                       s.sub_topics, every_second)
        records = os.path.join(ckpt, "records")
        if s.kafka_servers:
            return bridge.start_to_kafka(landed, s.sub_topics, s.kafka_servers, records, every_second), rejects
        return bridge.start_to_folders(landed, s.sub_topics, os.path.join(output, "records"), records,
                                       every_second), rejects
    records = _records(spark, s, s.topics)
    if job == "inspect":
        return jobs.start_inspection(records, ckpt)
    if job == "inspect_merged":
        more = _records(spark, s, _require(s.more_topics, "MORE_TOPICS"))
        return jobs.start_merged_inspection(records, more, ckpt)
    if job in ("tumbling", "sessions"):
        return jobs.start_rollup_console(records, ckpt, sessions=job == "sessions", delay=s.watermark)
    if job == "rollup_to_kafka":
        return jobs.start_rollup_to_kafka(records, s.kafka_servers, ckpt, delay=s.watermark)
    if job == "rollup_to_database":
        from telemetra.sinks.jdbc import connection_properties

        props = connection_properties(s.jdbc_user, s.jdbc_password)
        return jobs.start_rollup_to_database(records, _require(s.jdbc_url, "JDBC_URL"),
                                             _require(s.jdbc_table, "JDBC_TABLE"), props, ckpt, delay=s.watermark)
    if job == "telemetry_table":
        out = _require(s.output, "OUTPUT")
        return jobs.start_telemetry_table(records, os.path.join(out, "table"), os.path.join(out, "quarantine"),
                                          ckpt, {"processingTime": "5 seconds"})
    raise SystemExit(f"unknown job {job!r}")


def main(argv: list[str]) -> None:
    if len(argv) != 2:
        raise SystemExit(__doc__)
    spark = SparkSession.builder.appName(f"telemetra-{argv[1]}").getOrCreate()
    started = start(argv[1], spark, Settings.from_environment())
    for query in started if isinstance(started, tuple) else (started,):
        query.awaitTermination()


if __name__ == "__main__":
    main(sys.argv)
