"""Schemas of the inputs and of the typed telemetry table.

Every read declares its schema; nothing is inferred from the data.
"""

from pyspark.sql import types as T

# Device messages as landed from an MQTT broker.
LANDED_SCHEMA = T.StructType([
    T.StructField("landing_seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("qos", T.IntegerType()),
    T.StructField("retained", T.BooleanType()),
    T.StructField("dup", T.BooleanType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# Spark's Kafka source row (the shape Kafka itself and landed copies share).
KAFKA_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Subscription filter lists: comma-separated MQTT filters.
SUB_LIST_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("sub_topics", T.StringType()),
])

# Consumer-group commit log.
GROUP_OFFSET_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# The SQL rollup table: text bounds to the second, widened sums and product.
DB_ROLLUP_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("g_data1", T.IntegerType()),
    T.StructField("g_data2", T.IntegerType()),
    T.StructField("acc_data1", T.LongType()),
    T.StructField("acc_data2", T.LongType()),
    T.StructField("data1xdata2", T.LongType()),
])

# Number of readings a typed telemetry row declares (data1 .. data10).
READING_COUNT = 10
READING_COLUMNS = [f"data{i}" for i in range(1, READING_COUNT + 1)]

# The typed telemetry table the window jobs read.
TELEMETRY_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in READING_COLUMNS]
    + [T.StructField("ts", T.TimestampType())]
)
