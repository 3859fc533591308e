"""Keeping the archive of transactions up to date from the live topic.

The archive is a table of different transactions: what was sent, landed or archived twice is in it once. An update
reads the topic as a stream. Each micro-batch adds only what the archive lacks, in a part of its own, so a batch that
runs again after a stop replaces its own part and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atmguard import schemas
from atmguard.operators import decode
from atmguard.sources.tables import read_if_there

ARCHIVE, QUARANTINE = "archive", "quarantine"


def _different(transactions: DataFrame) -> DataFrame:
    """Each transaction once. Numerically equal places are equal: distinct() keeps one zero and one NaN."""
    return transactions.select(*schemas.TRANSACTION_COLUMNS).distinct()


def start_archive(history: DataFrame, folder: str) -> None:
    """Writes ``history`` as the first part of a new archive below ``folder``."""
    _different(history).write.parquet(f"{folder}/{ARCHIVE}/part=history")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{ARCHIVE}").select(*schemas.TRANSACTION_COLUMNS)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that could not be decoded, with payload and reason."""
    return spark.read.parquet(f"{folder}/{QUARANTINE}").drop("part")


def _lacking(found: DataFrame, archive: DataFrame) -> DataFrame:
    """Rows of ``found`` that ``archive`` does not have, nulls and NaN compared like values. The time range of the
    batch is pushed into the scan, so old parts of the archive are skipped."""
    first, last = found.agg(F.min("event_time"), F.max("event_time")).first()
    held = archive.filter(F.col("event_time").between(F.lit(first), F.lit(last)))
    a, b = found.alias("a"), held.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("account_id", "event_time", "transaction_id", "location.lat", "location.lon")]
    same += [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("atm", "amount")]
    return a.join(b, same, "left_anti")


def update_archive(messages: DataFrame, folder: str, checkpoint: str, update: str) -> StreamingQuery:
    """Adds the valid transactions of the stream ``messages`` to the archive below ``folder`` as far as it lacks them,
    and puts messages that cannot be decoded aside. The query ends when all that has arrived is read.

    ``update`` names the parts that this update writes. Restart a stopped update with the same name and
    checkpoint; give another update another name."""

    def add(batch: DataFrame, number: int) -> None:
        part, spark = f"part={update}-{number}", batch.sparkSession
        decode.landing_layout(decode.decode_transactions(batch)).write.mode("overwrite").parquet(f"{folder}/decoded/{part}")
        decoded = spark.read.parquet(f"{folder}/decoded/{part}")
        rejected = decoded.filter(F.col("status") == decode.REJECTED)
        rejected.select("kafka_partition", "kafka_offset", "payload", "reject_reason").write.mode("overwrite").parquet(f"{folder}/{QUARANTINE}/{part}")
        found = _different(decoded.filter(F.col("status") == decode.VALID))
        archive = read_if_there(spark, f"{folder}/{ARCHIVE}")
        if archive is not None:
            found = _lacking(found, archive.filter(F.col("part") != f"{update}-{number}"))
        found.write.mode("overwrite").parquet(f"{folder}/{ARCHIVE}/{part}")

    writer = messages.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
