"""The batch queries against the reference SQL, on the smallest scale and on the odd tables."""

from __future__ import annotations

import os

import pytest
from compare import diff, duck, duck_bag, spark_bag

from atmguard.plans import backfill, batch, feed_job, reference_sql

QUERIES = {
    "fraud_alerts": (batch.fraud_alerts, reference_sql.FRAUD_ALERTS),
    "fraud_alerts_from_feed": (feed_job.fraud_alerts_from_feed, reference_sql.FRAUD_ALERTS_FROM_FEED),
    "fraud_alerts_history_and_feed": (feed_job.fraud_alerts_history_and_feed, reference_sql.FRAUD_ALERTS_HISTORY_AND_FEED),
    "fraud_alerts_lenient_ids": (feed_job.fraud_alerts_lenient_ids, reference_sql.FRAUD_ALERTS_LENIENT_IDS),
    "backfill_alerts_for_range": (backfill.backfill_alerts_for_range, reference_sql.BACKFILL_ALERTS_FOR_RANGE),
    "fraud_cases": (batch.fraud_cases, reference_sql.FRAUD_CASES),
    "compromise_points": (batch.compromise_points, reference_sql.COMPROMISE_POINTS),
    "interval_self_join": (batch.interval_self_join, reference_sql.INTERVAL_SELF_JOIN),
    "exclude_same_transaction": (batch.exclude_same_transaction, reference_sql.EXCLUDE_SAME_TRANSACTION),
    "exclude_same_location": (batch.exclude_same_location, reference_sql.EXCLUDE_SAME_LOCATION),
    "pair_verdicts": (batch.pair_verdicts, reference_sql.PAIR_VERDICTS),
    "pair_projection": (batch.pair_projection, reference_sql.PAIR_PROJECTION),
    "pair_distance_km": (batch.pair_distance_km, reference_sql.PAIR_DISTANCE_KM),
    "pair_time_gap": (batch.pair_time_gap, reference_sql.PAIR_TIME_GAP),
    "pair_required_speed": (batch.pair_required_speed, reference_sql.PAIR_REQUIRED_SPEED),
    "ingest_transactions": (batch.ingest_transactions, reference_sql.INGEST_TRANSACTIONS),
    "valid_transactions": (feed_job.valid_transactions, reference_sql.VALID_TRANSACTIONS),
    "rejected_records": (feed_job.rejected_records, reference_sql.REJECTED_RECORDS),
    "event_time": (batch.event_time, reference_sql.EVENT_TIME),
    "key_by_account": (batch.key_by_account, reference_sql.KEY_BY_ACCOUNT),
    "late_records": (batch.late_records, reference_sql.LATE_RECORDS),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    base = os.path.join(data_root, scale)
    job, sql = QUERIES[name]
    got = spark_bag(job(spark, base))
    want = duck_bag(duck(base), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["ingest_alerts", "rejected_alert_records"])
def test_alert_topic_split_is_complete(spark, data_root, name):
    base = os.path.join(data_root, "odd")
    valid = feed_job.ingest_alerts(spark, base).count()
    rejected = feed_job.rejected_alert_records(spark, base).count()
    raw = spark.read.parquet(os.path.join(base, "alert_messages.parquet")).count()
    assert valid + rejected == raw
    assert rejected > 0
