"""Batch jobs over the landed tables. Each takes a session and the folder holding the tables.

These are the whole-table views of the detector over the archive and of the raw topic: the
alerts and the audit views of the candidate pairs, the decoded topic, exports and the alert
log. Jobs that land tables (the decoded topics, the detector over the topic) are in
:mod:`atmguard.plans.feed_job`; the backfill is in :mod:`atmguard.plans.backfill`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atmguard import schemas
from atmguard.operators import areas, decode, investigation, lateness, machines, pairs, rings, wire
from atmguard.session import run_folder
from atmguard.sources import tables


def decoded_feed(spark: SparkSession, base_dir: str, strict_ids: bool = True) -> DataFrame:
    return decode.decode_transactions(tables.read_messages(spark, base_dir), strict_ids=strict_ids)


def feed_transactions(spark: SparkSession, base_dir: str, strict_ids: bool = True) -> DataFrame:
    """Valid transactions of the raw topic."""
    return decode.valid_transactions(decoded_feed(spark, base_dir, strict_ids))


# --- the detector ---------------------------------------------------------------------------


def fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts over the whole archive."""
    return pairs.fraud_alerts(tables.read_history(spark, base_dir))


def fraud_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts of the archive gathered into cases."""
    return investigation.fraud_cases(tables.read_history(spark, base_dir))


def compromise_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of the archive that accounts used before their first alert."""
    return investigation.compromise_points(tables.read_history(spark, base_dir))


def fraud_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts of the archive in rings that used the same machines at the same time."""
    return rings.fraud_rings(tables.read_history(spark, base_dir))


# --- accounts and machines ------------------------------------------------------------------


def home_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usual areas of each account of the archive, and the places outside them."""
    return areas.home_areas(tables.read_history(spark, base_dir))


def machine_rate_jumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the rate of withdrawals of each machine of the archive changed most."""
    return machines.rate_jumps(tables.read_history(spark, base_dir))


def alerts_near_machines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts and victims around each machine of the archive."""
    return machines.alerts_near_machines(tables.read_history(spark, base_dir))


# --- candidate pairs and their audit views --------------------------------------------------


def interval_self_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.candidate_pairs(tables.read_history(spark, base_dir))


def exclude_same_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.exclude_same_transaction(interval_self_join(spark, base_dir))


def exclude_same_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.exclude_same_location(interval_self_join(spark, base_dir))


def pair_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.pair_verdicts(
        pairs.candidate_pairs(tables.read_history(spark, base_dir), fields=("event_time", "transaction_id", "location"))
    )


def pair_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.pair_projection(
        pairs.candidate_pairs(tables.read_history(spark, base_dir), fields=("event_time", "transaction_id", "location"))
    )


def pair_distance_km(spark: SparkSession, base_dir: str) -> DataFrame:
    cands = pairs.candidate_pairs(tables.read_history(spark, base_dir), fields=("event_time", "transaction_id", "location"))
    return pairs.with_distance(cands).select(*schemas.PAIR_KEY_COLUMNS, "distance_between_trxns_KM")


def pair_time_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    cands = pairs.candidate_pairs(tables.read_history(spark, base_dir), fields=("event_time", "transaction_id"))
    return pairs.with_time_gap(cands).select(
        *schemas.PAIR_KEY_COLUMNS, "millisecond_difference", "minutes_difference"
    )


def pair_required_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed for each candidate pair with different ids (places not tested)."""
    cands = pairs.candidate_pairs(
        tables.read_history(spark, base_dir),
        fields=("event_time", "transaction_id", "location"),
        condition=pairs.different_transaction(),
    )
    return pairs.with_required_speed(cands).select(
        *schemas.PAIR_KEY_COLUMNS, "distance_between_trxns_KM", "minutes_difference", "KMH_required"
    )


# --- the raw topic as tables ----------------------------------------------------------------


def ingest_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return decoded_feed(spark, base_dir).select(
        "kafka_partition", "kafka_offset", *schemas.TRANSACTION_COLUMNS, "reject_reason"
    )


def event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.payload_event_time(tables.read_messages(spark, base_dir)).select(
        "kafka_partition", "kafka_offset", "event_time"
    )


def key_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.key_by_account(feed_transactions(spark, base_dir))


def late_records(spark: SparkSession, base_dir: str, delay_seconds: int = 24 * 3600) -> DataFrame:
    """Decoded messages more than ``delay_seconds`` behind the event time already seen.

    The report reads the valid messages twice (for the running maximum and for the rows), so
    the few columns it needs are decoded once into a table below the shared folder."""
    staged = run_folder(spark, "late-records")
    decoded = decoded_feed(spark, base_dir).filter("reject_reason IS NULL")
    decoded.select(*lateness.INPUT_COLUMNS).write.parquet(staged)
    return lateness.late_records(spark.read.parquet(staged), delay_seconds)


# --- exports ---------------------------------------------------------------------------------


def export_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return wire.export_transactions(tables.read_history(spark, base_dir))


def export_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return wire.export_alerts(fraud_alerts(spark, base_dir))


def alert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return wire.alert_log(fraud_alerts(spark, base_dir))


