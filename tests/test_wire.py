"""Wire formats: exports read back by the decoders, and the readable alert log."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from builders import transactions
from pyspark.sql import functions as F

from atmguard import schemas
from atmguard.operators import decode, pairs, wire


def _as_messages(records):
    return records.select(
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
        F.current_timestamp().alias("broker_time"),
    )


def _tx(spark):
    rows = [("acct", 1, "10:00:00", "A"), ("acct", 2, "10:00:00", "B"), ("acct", 3, "10:04:00", "E")]
    df = transactions(spark, rows)
    return df.withColumn("amount", F.lit("50").cast(schemas.AMOUNT))


def test_export_transactions_round_trip(spark):
    tx = _tx(spark).union(
        spark.createDataFrame(
            [("b", dt.datetime(2024, 3, 1, 10, 0, 0, 250000, tzinfo=dt.timezone.utc), None, None, (-0.0, 179.9), "00000000-0000-4000-8000-000000000009")],
            schemas.TRANSACTION,
        )
    )
    records = wire.export_transactions(tx)
    values = [json.loads(r.value) for r in records.collect()]
    assert all(set(v) == {"account_id", "timestamp", "atm", "amount", "location", "transaction_id"} for v in values)
    assert any(v["atm"] is None and v["amount"] is None for v in values)
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d \+0000", v["timestamp"]) for v in values)
    back = decode.valid_transactions(decode.decode_transactions(_as_messages(records)))
    truncated = tx.withColumn("event_time", F.date_trunc("second", "event_time"))
    assert sorted(back.collect()) == sorted(truncated.collect())


def test_export_alerts_round_trip_with_infinite_speed(spark):
    alerts = pairs.fraud_alerts(_tx(spark))
    records = wire.export_alerts(alerts)
    values = [json.loads(r.value) for r in records.collect()]
    assert all(list(v) == schemas.ALERT_COLUMNS for v in values)
    assert any(v["KMH_required"] == "Infinity" for v in values)
    back = wire.valid_alerts(wire.decode_alerts(_as_messages(records))).select(*schemas.ALERT_COLUMNS)
    assert back.count() == alerts.count()
    got = sorted((r.prev_transaction_id, r.later_transaction_id, r.KMH_required, r.distance_between_trxns_KM) for r in back.collect())
    want = sorted((r.prev_transaction_id, r.later_transaction_id, r.KMH_required, r.distance_between_trxns_KM) for r in alerts.collect())
    assert got == want


def test_alert_log_names_every_field_and_reads_back(spark):
    alerts = pairs.fraud_alerts(_tx(spark)).orderBy("prev_transaction_id", "later_transaction_id")
    rows = wire.alert_log(alerts).collect()
    originals = alerts.collect()
    for line_row, alert in zip(rows, originals):
        line = line_row.line
        assert line.startswith("Fraudulent transaction: ")
        body = line[len("Fraudulent transaction: "):]
        names = re.findall(r"(?:^|, )([A-Za-z_]+)=", body)
        assert names == schemas.ALERT_COLUMNS
        fields = dict(re.findall(r"([A-Za-z_]+)=(\([^)]*\)|[^,]*)", body))
        assert float(fields["distance_between_trxns_KM"]) == alert.distance_between_trxns_KM
        kmh = float(fields["KMH_required"])
        assert kmh == alert.KMH_required or (math.isinf(kmh) and math.isinf(alert.KMH_required))
        stamp = dt.datetime.strptime(fields["prev_timestamp"], "%Y-%m-%d %H:%M:%S %z")
        assert stamp.replace(tzinfo=None) == alert.prev_timestamp
        lat, lon = (float(x) for x in fields["later_transaction_location"].strip("()").split(", "))
        assert (lat, lon) == tuple(alert.later_transaction_location)


def test_alert_log_is_in_utc_whatever_the_session_zone(spark):
    alerts = pairs.fraud_alerts(_tx(spark))
    before = sorted(r.line for r in wire.alert_log(alerts).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(r.line for r in wire.alert_log(alerts).collect())
        exported = [json.loads(r.value)["prev_timestamp"] for r in wire.export_alerts(alerts).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert all(t.startswith("2024-03-01 10:0") for t in exported)


def test_alert_decoder_rejects_bad_messages(spark):
    good = wire.export_alerts(pairs.fraud_alerts(_tx(spark))).first().value
    obj = json.loads(good)
    bad_time = json.dumps({**obj, "prev_timestamp": "2024-03-01 10:00:00"})
    quoted_number = json.dumps({**obj, "distance_between_trxns_KM": "12.5"})
    fractional_gap = json.dumps({**obj, "millisecond_difference": 12.5})
    extra = json.dumps({**obj, "kmhrequired": 1.0})
    rows = [good, bad_time, quoted_number, fractional_gap, extra, None, "", good[:30], good + "]]}", good + "]] oops }"]
    msgs = spark.createDataFrame(
        [(0, i, None, p, dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)) for i, p in enumerate(rows)],
        schemas.RAW_MESSAGE,
    )
    d = wire.decode_alerts(msgs).orderBy("kafka_offset").collect()
    assert [r.reject_reason is None for r in d] == [True, False, False, False, True, False, False, False, False, False]


def test_alert_decoder_reads_special_numbers_and_rejects_quoted_places(spark):
    good = json.loads(wire.export_alerts(pairs.fraud_alerts(_tx(spark))).first().value)
    variants = [
        {**good, "KMH_required": "-Infinity"},
        {**good, "KMH_required": "NaN"},
        {**good, "distance_between_trxns_KM": 1.0e-4},
        {**good, "prev_transaction_location": {"lat": "50.0", "lon": -2.0}},
        {**good, "prev_transaction_id": good["prev_transaction_id"].upper()},
    ]
    msgs = spark.createDataFrame(
        [(0, i, None, json.dumps(v), dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)) for i, v in enumerate(variants)],
        schemas.RAW_MESSAGE,
    )
    rows = wire.decode_alerts(msgs).orderBy("kafka_offset").collect()
    assert rows[0].KMH_required == -math.inf
    assert math.isnan(rows[1].KMH_required)
    assert rows[2].distance_between_trxns_KM == 1.0e-4
    assert rows[3].reject_reason == "bad_prev_transaction_location"
    assert rows[4].reject_reason is None and rows[4].prev_transaction_id == good["prev_transaction_id"]
