"""Spark-native device telemetry: route, decode, roll up and publish device messages.

The package is organised the way a Spark job is:

* ``sources``   - declared-schema readers for landed MQTT messages, Kafka records
                  (from Kafka itself or from files holding Kafka's row shape) and the
                  small configuration tables.
* ``functions`` - column expressions: topic-path routing, JSON payload checks and
                  typed decoding, UTC time helpers.  They work on batch and streaming
                  DataFrames alike.
* ``operators`` - DataFrame-to-DataFrame building blocks: the bridge, typed
                  telemetry, window rollups, skew-safe ordered sequences, offsets,
                  rollup-table maintenance and traffic statistics.
* ``sinks``     - Kafka, file, JDBC, console and per-batch callback writers.
* ``streaming`` - Structured Streaming jobs that compose the above with checkpoints.
* ``plans``     - named end-to-end jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
