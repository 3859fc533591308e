"""The detector as a batch job over the raw transaction topic.

One pass decodes every message and writes the decoded topic as a table partitioned by
outcome: ``status=valid`` holds the typed transactions, ``status=rejected`` is the quarantine
with the payload and the reason. The detector then reads the typed partition (columnar, only
the columns it needs) for both sides of its self-join, so the JSON is parsed once however the
join is planned, and a lost executor never sends the job back to the raw payloads. The alerts
are written once and the published records and log lines are derived from that table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmguard import schemas
from atmguard.operators import decode, last_place, pairs, wire
from atmguard.session import run_folder
from atmguard.sources import tables

VALID = decode.VALID
REJECTED = decode.REJECTED


def land_decoded(messages: DataFrame, out_dir: str, strict_ids: bool = True) -> None:
    """Writes the decoded topic to ``out_dir``: typed columns for valid messages, payload and
    reason for rejected ones, partitioned by ``status``."""
    decoded = decode.decode_transactions(messages, strict_ids=strict_ids)
    decode.landing_layout(decoded).write.partitionBy("status").parquet(out_dir)


def read_typed(spark: SparkSession, decoded_dir: str) -> DataFrame:
    """Typed transactions of a decoded topic (partition ``status=valid``)."""
    return _read_status(spark, decoded_dir, VALID).select(*schemas.TRANSACTION_COLUMNS)


def read_quarantine(spark: SparkSession, decoded_dir: str) -> DataFrame:
    """The quarantine of a decoded topic: partition, offset, payload and reason."""
    return _read_status(spark, decoded_dir, REJECTED).select("kafka_partition", "kafka_offset", "payload", "reject_reason")


def _read_status(spark: SparkSession, decoded_dir: str, status: str) -> DataFrame:
    return spark.read.schema(decode.LANDED_SCHEMA).parquet(decoded_dir).filter(F.col("status") == status)


@dataclass(frozen=True)
class FeedJobOutput:
    decoded_dir: str
    alerts_dir: str
    records_dir: str
    log_dir: str


def run(
    spark: SparkSession,
    messages: DataFrame,
    out_dir: str,
    strict_ids: bool = True,
    history: DataFrame | None = None,
) -> FeedJobOutput:
    """Decodes the topic, quarantines bad messages, detects pairs (over the archive as well,
    when ``history`` is given), and writes the alerts, the account-keyed JSON records and
    one log line per alert below ``out_dir``, which must not exist yet: the job never
    replaces data it did not write."""
    out = FeedJobOutput(f"{out_dir}/decoded", f"{out_dir}/alerts", f"{out_dir}/alert_records", f"{out_dir}/alert_log")
    land_decoded(messages, out.decoded_dir, strict_ids)
    transactions = read_typed(spark, out.decoded_dir)
    if history is not None:
        transactions = history.select(*schemas.TRANSACTION_COLUMNS).unionByName(transactions)
    pairs.fraud_alerts(transactions).write.parquet(out.alerts_dir)
    alerts = spark.read.parquet(out.alerts_dir)
    wire.export_alerts(alerts).write.parquet(out.records_dir)
    wire.alert_log(alerts).select("line").write.text(out.log_dir)
    return out


def _alerts_of_run(spark: SparkSession, base_dir: str, job: str, strict_ids: bool, with_history: bool) -> DataFrame:
    history = tables.read_history(spark, base_dir) if with_history else None
    out = run(spark, tables.read_messages(spark, base_dir), run_folder(spark, job), strict_ids, history)
    return spark.read.parquet(out.alerts_dir).select(*schemas.ALERT_COLUMNS)


def fraud_alerts_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job in batch over the raw topic; returns the alerts it wrote."""
    return _alerts_of_run(spark, base_dir, "feed-job", True, False)


def fraud_alerts_lenient_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job with any string accepted as a transaction id."""
    return _alerts_of_run(spark, base_dir, "feed-job-lenient", False, False)


def fraud_alerts_history_and_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job over the archive and the decoded topic together."""
    return _alerts_of_run(spark, base_dir, "feed-job-with-history", True, True)


# --- landing the topics as tables ------------------------------------------------------------


def land_transaction_topic(spark: SparkSession, base_dir: str, job: str = "transaction-topic") -> str:
    """Lands the raw transaction topic as the decoded table (typed rows and quarantine) in a
    new folder below the shared folder and returns it."""
    out = run_folder(spark, job)
    land_decoded(tables.read_messages(spark, base_dir), out)
    return out


def land_alert_topic(messages: DataFrame, out_dir: str) -> None:
    """Writes a decoded alert topic to ``out_dir``: typed alerts for messages that decode,
    payload and reason for the rest, partitioned by ``status``."""
    decoded = wire.decode_alerts(messages)
    ok = F.col("reject_reason").isNull()
    decoded.select(
        "kafka_partition",
        "kafka_offset",
        *schemas.ALERT_COLUMNS,
        F.when(~ok, F.col("payload")).alias("payload"),
        "reject_reason",
        F.when(ok, F.lit(VALID)).otherwise(F.lit(REJECTED)).alias("status"),
    ).write.partitionBy("status").parquet(out_dir)


def _alert_topic_status(spark: SparkSession, base_dir: str, status: str) -> DataFrame:
    out = run_folder(spark, "alert-topic")
    land_alert_topic(tables.read_alert_messages(spark, base_dir), out)
    return spark.read.parquet(out).filter(F.col("status") == status)


def ingest_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands the alert topic and returns its typed alerts."""
    return _alert_topic_status(spark, base_dir, VALID).select("kafka_partition", "kafka_offset", *schemas.ALERT_COLUMNS)


def rejected_alert_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands the alert topic and returns its quarantine (partition, offset, payload)."""
    return _alert_topic_status(spark, base_dir, REJECTED).select("kafka_partition", "kafka_offset", "payload")


def valid_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands the transaction topic and returns the typed transaction table."""
    return read_typed(spark, land_transaction_topic(spark, base_dir))


def rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands the transaction topic and returns its quarantine."""
    return read_quarantine(spark, land_transaction_topic(spark, base_dir))


def last_known_place(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid message of the topic with the account's last transaction before it, in the archive or the topic."""
    live = _read_status(spark, land_transaction_topic(spark, base_dir), VALID)
    live = live.select("kafka_partition", "kafka_offset", *schemas.TRANSACTION_COLUMNS)
    found = last_place.last_known_places(live, tables.read_history(spark, base_dir))
    return found.select(
        "kafka_partition",
        "kafka_offset",
        "account_id",
        "prev_timestamp",
        F.col("event_time").alias("later_timestamp"),
        "distance_between_trxns_KM",
        "minutes_difference",
        "KMH_required",
        "prev_transaction_id",
        F.col("transaction_id").alias("later_transaction_id"),
        "prev_transaction_location",
        F.col("location").alias("later_transaction_location"),
    )
