"""Readers for the landed topic tables and the transaction archive.

Tables are Parquet; reading them through ``spark.read`` lets Catalyst prune columns and push
filters (for example an event-time range) down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmguard import schemas

TRANSACTION_TOPIC_TABLE = "atm_messages"
ARCHIVE_TABLE = "atm_history"
ALERT_TOPIC_TABLE = "alert_messages"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet. A table that can't be read is an error.
    Without a ``schema``, the files tell it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    there = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path) if there else None


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed transaction topic: partition, offset, key, raw payload, broker time."""
    return spread_for_decoding(read_table(spark, base_dir, TRANSACTION_TOPIC_TABLE))


def read_alert_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed alert topic, raw."""
    return spread_for_decoding(read_table(spark, base_dir, ALERT_TOPIC_TABLE))


def read_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive of decoded transactions, in the typed transaction schema."""
    return read_table(spark, base_dir, ARCHIVE_TABLE).select(*schemas.TRANSACTION_COLUMNS)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Normalises rows of Spark's Kafka source (``key``, ``value`` as binary, ``partition``,
    ``offset``, ``timestamp``) to the landed message schema, so that every decoder works the
    same on a live topic and on a landed table."""
    return records.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("broker_time"),
    )


def spread_for_decoding(df: DataFrame) -> DataFrame:
    """Spreads a batch input over every task slot when it has fewer splits than slots.

    Decoding JSON is CPU-bound and runs where the rows are read, so an input stored as a few
    large row groups would be decoded by a few tasks. Only then is it dealt out round-robin
    (Spark sorts before such a repartition, so a retried task gets the same rows); an input
    with enough splits is left as it is and costs no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
