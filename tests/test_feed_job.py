"""The batch feed job: one decode of the topic, a quarantine, alerts, records and log lines."""

from __future__ import annotations

import json
import os

from compare import duck, duck_bag, spark_bag

from atmguard import schemas
from atmguard.plans import feed_job, reference_sql
from atmguard.sources import tables


def test_run_writes_every_output(spark, data_root, work_dir):
    base = os.path.join(data_root, "odd")
    out = feed_job.run(spark, tables.read_messages(spark, base), os.path.join(work_dir, "job"))
    alerts = spark.read.parquet(out.alerts_dir)
    n = alerts.count()
    assert spark_bag(alerts.select(*schemas.ALERT_COLUMNS)) == duck_bag(duck(base), reference_sql.FRAUD_ALERTS_FROM_FEED)
    records = spark.read.parquet(out.records_dir).collect()
    assert len(records) == n and all(json.loads(r.value)["account_id"] == r.key for r in records)
    assert spark.read.text(out.log_dir).count() == n
    typed = feed_job.read_typed(spark, out.decoded_dir).count()
    quarantine = feed_job.read_quarantine(spark, out.decoded_dir)
    assert typed + quarantine.count() == spark.read.parquet(os.path.join(base, "atm_messages.parquet")).count()
    assert quarantine.filter("payload IS NULL AND reject_reason <> 'malformed_json'").count() == 0


def test_landing_queries_split_the_topics(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(base, "atm_messages.parquet")).count()
    assert feed_job.valid_transactions(spark, base).count() + feed_job.rejected_records(spark, base).count() == raw
    raw_alerts = spark.read.parquet(os.path.join(base, "alert_messages.parquet")).count()
    valid = feed_job.ingest_alerts(spark, base)
    rejected = feed_job.rejected_alert_records(spark, base)
    assert valid.count() + rejected.count() == raw_alerts
    assert valid.columns == ["kafka_partition", "kafka_offset", *schemas.ALERT_COLUMNS]
    assert rejected.columns == ["kafka_partition", "kafka_offset", "payload"]
