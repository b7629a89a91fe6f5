"""Results do not depend on the session time zone."""

from __future__ import annotations

from compare import rows_of

from telemetra.plans import devices, records, rollup_table, rollups


def test_text_and_hours_are_utc_in_any_session_zone(spark, odd):
    jobs = [rollups.rollup_to_database, rollups.rollup_to_kafka, rollup_table.format_window_bounds,
            devices.hourly_device_summary, records.json_encode, records.route_window_counts]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [rows_of(job(spark, odd)) for job in jobs]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
        for job, want in zip(jobs, utc):
            got = job(spark, odd)
            if any(f.dataType.simpleString() == "timestamp" for f in got.schema.fields):
                # Instants are the same; compare them through their UTC text.
                from pyspark.sql import functions as F
                from telemetra.functions.timefmt import utc_text
                cols = [utc_text(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name)
                        if f.dataType.simpleString() == "timestamp" else F.col(f.name) for f in got.schema.fields]
                spark.conf.set("spark.sql.session.timeZone", "UTC")
                base = job(spark, odd)
                want_text = rows_of(base.select(*[
                    utc_text(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name)
                    if f.dataType.simpleString() == "timestamp" else F.col(f.name) for f in base.schema.fields]))
                spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
                assert rows_of(got.select(*cols)) == want_text, job.__name__
            else:
                assert rows_of(got) == want, job.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
