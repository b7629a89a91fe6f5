"""SQL database sinks: batched appends and staged merges over JDBC.

Credentials and URLs are always arguments; nothing is hard-coded. Writes run on
the executors, ``numPartitions`` connections at a time, ``batchsize`` rows per
round trip. A failed write fails the Spark job (and, in a stream, the batch, so
it is retried from the checkpoint): no row is silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def connection_properties(user: str | None = None, password: str | None = None,
                          driver: str | None = None, **extra: str) -> dict[str, str]:
    props = {k: v for k, v in {"user": user, "password": password, "driver": driver}.items() if v}
    props.update(extra)
    return props


def append(df: DataFrame, url: str, table: str, properties: dict[str, str],
           batch_size: int = 10_000, num_partitions: int = 8) -> None:
    """Append rows to ``table``."""
    (df.write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).option("numPartitions", str(num_partitions))
     .options(**properties).save())


def merge_statement(target: str, staging: str, key: list[str], columns: list[str]) -> str:
    """A standard SQL ``MERGE`` replacing target rows by staged rows on ``key`` (NULL-safe).

    It ends with a semicolon, which some databases require after a ``MERGE``.
    """
    on = " AND ".join(f"(t.{k} = s.{k} OR (t.{k} IS NULL AND s.{k} IS NULL))" for k in key)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in key)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals});")


def stage_and_merge(spark: SparkSession, df: DataFrame, url: str, target: str, staging: str,
                    key: list[str], properties: dict[str, str]) -> None:
    """Overwrite the staging table with ``df``, then merge it into ``target`` in one statement.

    The merge runs inside the database as a single set-based statement; only the
    statement text passes through the Spark driver.
    """
    (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", staging)
     .options(**properties).save())
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, properties.get("user"), properties.get("password"))
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, key, df.columns))
        conn.commit()
    finally:
        conn.close()
