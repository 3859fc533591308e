"""Streaming: one landed file per micro-batch, out-of-order rows, watermarks and restarts."""

from __future__ import annotations

import json
import os
import time

import pytest
from builders import at, txn_id

from atmguard import schemas
from atmguard.operators import decode, pairs
from atmguard.plans import batch, feed_job, repair
from atmguard.streaming import catch_up, detector

# Invented rows: (id number, account, "HH:MM:SS"); every row is at a different place.
BATCHES = [
    [(1, "x", "10:00:00"), (5, "y", "10:00:00"), (6, "y", "10:00:00")],
    [(2, "x", "10:10:00"), (3, "x", "10:10:01"), (9, "z", "13:00:00")],
    [(8, "w", "13:00:01")],
    [(0, "x", "09:55:00")],
]


def _payload(n, account, clock):
    return json.dumps(
        {
            "account_id": account,
            "timestamp": at(clock).strftime("%Y-%m-%d %H:%M:%S +0000"),
            "atm": "ATM",
            "amount": 20,
            "location": {"lat": 50.0 + n / 10, "lon": -2.0},
            "transaction_id": txn_id(n),
        }
    )


def _land_batches(spark, folder, batches, offset=0):
    for i, rows in enumerate(batches):
        data = [(0, offset + 10 * i + j, None, _payload(*r), at(r[2])) for j, r in enumerate(rows)]
        spark.createDataFrame(data, schemas.RAW_MESSAGE).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def _pairs_of(df):
    return sorted((int(r.prev_transaction_id[-12:]), int(r.later_transaction_id[-12:])) for r in df.collect())


def _state_and_drops(progress):
    states, dropped = [], 0
    for p in progress:
        ops = p.stateOperators
        states.append(sum(o.numRowsTotal for o in ops))
        dropped += sum(o.numRowsDroppedByWatermark for o in ops)
    return states, dropped // pairs.STREAM_COPIES


@pytest.mark.parametrize(
    "delay,expected,states,dropped",
    [
        ("24 hours", [(0, 1), (1, 2), (2, 3), (5, 6), (6, 5)], [9, 18, 21, 24], 0),
        ("10 minutes", [(1, 2), (2, 3), (5, 6), (6, 5)], [9, 18, 6, 6], 1),
    ],
)
def test_watermark_decides_what_late_rows_can_match(spark, work_dir, delay, expected, states, dropped):
    landing = os.path.join(work_dir, "landing")
    _land_batches(spark, landing, BATCHES)
    source = detector.read_landed_stream(spark, landing, max_files_per_trigger=1)
    query = detector.start_file_sink(
        detector.alerts_from_messages(source, delay), os.path.join(work_dir, "sink"), os.path.join(work_dir, "ck")
    )
    progress = [p for p in detector.run_to_end(query) if p.numInputRows > 0]
    assert _pairs_of(spark.read.parquet(os.path.join(work_dir, "sink"))) == sorted(expected)
    got_states, got_dropped = _state_and_drops(progress)
    assert got_states == states
    assert got_dropped == dropped


def test_a_transaction_stamped_far_ahead_makes_nothing_late(spark, work_dir):
    """Two messages that claim to be of another year (made up for the test) are paired with each other,
    and so are all that come after them."""
    landing = os.path.join(work_dir, "landing")
    ahead = [
        (0, n, None, _payload(n, "x", clock).replace("2024-", "2031-"), at("09:00:00")) for n, clock in ((20, "10:00:00"), (21, "10:05:00"))
    ]
    spark.createDataFrame(ahead, schemas.RAW_MESSAGE).coalesce(1).write.parquet(landing)
    time.sleep(0.05)
    _land_batches(spark, landing, BATCHES, offset=100)
    source = detector.read_landed_stream(spark, landing, max_files_per_trigger=1)
    alerts = detector.alerts_from_messages(source)
    progress = detector.run_to_end(detector.start_file_sink(alerts, os.path.join(work_dir, "sink"), os.path.join(work_dir, "ck")))
    found = _pairs_of(spark.read.parquet(os.path.join(work_dir, "sink")))
    assert found == [(0, 1), (1, 2), (2, 3), (5, 6), (6, 5), (20, 21)]
    assert sum(r.alerts for r in detector.progress_summary(spark, progress).collect()) == len(found)


def test_repair_adds_the_alerts_of_late_transactions_once(spark, work_dir):
    landing, table = os.path.join(work_dir, "landing"), os.path.join(work_dir, "table")
    _land_batches(spark, landing, BATCHES)
    source = detector.read_landed_stream(spark, landing, max_files_per_trigger=1)
    alerts = detector.alerts_from_messages(source, "10 minutes")
    detector.run_to_end(detector.start_file_sink(alerts, f"{table}/{repair.LIVE}", os.path.join(work_dir, "ck")))
    landed = decode.valid_transactions(decode.decode_transactions(spark.read.parquet(landing)))
    for _ in range(2):
        repair.append_missing_alerts(landed, table)
        found = repair.read_alert_table(spark, table)
        assert _pairs_of(found.filter("found_by = 'live'")) == [(1, 2), (2, 3), (5, 6), (6, 5)]
        assert _pairs_of(found.filter("found_by = 'repair'")) == [(0, 1)]


def test_restart_on_same_checkpoint_neither_loses_nor_repeats(spark, work_dir):
    landing = os.path.join(work_dir, "landing")
    sink, ck = os.path.join(work_dir, "sink"), os.path.join(work_dir, "ck")
    _land_batches(spark, landing, BATCHES[:1])
    for step in range(2):
        if step == 1:
            _land_batches(spark, landing, BATCHES[1:], offset=100)
        source = detector.read_landed_stream(spark, landing, max_files_per_trigger=1)
        detector.run_to_end(detector.start_file_sink(detector.alerts_from_messages(source), sink, ck))
    assert _pairs_of(spark.read.parquet(sink)) == [(0, 1), (1, 2), (2, 3), (5, 6), (6, 5)]


@pytest.mark.parametrize("delay,expected,late", [("24 hours", [(0, 1), (1, 2), (2, 3), (5, 6), (6, 5)], 0), ("10 minutes", [(1, 2), (2, 3), (5, 6), (6, 5)], 1)])
def test_a_backlog_is_searched_without_state_in_memory(spark, work_dir, delay, expected, late):
    """In four micro-batches, with a stop after the first two."""
    landing, sink, ck = (os.path.join(work_dir, name) for name in ("landing", "sink", "ck"))
    progress = []
    for offset, batches in ((0, BATCHES[:2]), (100, BATCHES[2:])):
        _land_batches(spark, landing, batches, offset)
        source = detector.read_landed_stream(spark, landing, max_files_per_trigger=1)
        progress += detector.run_to_end(detector.search_messages(source, catch_up.write_to(sink), ck, delay))
    assert not any(p["stateOperators"] for p in progress)
    assert _pairs_of(spark.read.parquet(sink)) == expected
    summary = catch_up.summary(spark, progress, ck, spark.read.parquet(sink)).orderBy("batch_id").collect()
    assert [r.input_rows for r in summary] == [3, 3, 1, 1]
    assert sum(r.rows_dropped_by_watermark for r in summary) == late
    assert sum(r.alerts for r in summary) == len(expected)
    # Later micro-batches read these rows, not all that came before.
    assert [spark.read.parquet(f"{ck}/carried/batch_id={r.batch_id}").count() for r in summary] == [r.state_rows for r in summary]


def test_a_search_keeps_late_transactions_for_the_repair(spark, work_dir):
    landing, table = os.path.join(work_dir, "landing"), os.path.join(work_dir, "table")
    ck = os.path.join(work_dir, "ck")
    _land_batches(spark, landing, BATCHES)
    source = detector.read_landed_stream(spark, landing, max_files_per_trigger=1)
    detector.run_to_end(detector.search_messages(source, catch_up.write_to(f"{table}/{repair.LIVE}"), ck, "10 minutes"))
    repair.append_missing_alerts(catch_up.read_transactions(spark, ck), table)
    assert _pairs_of(repair.read_alert_table(spark, table).filter("found_by = 'repair'")) == [(0, 1)]


def test_whole_job_publishes_logs_and_quarantines(spark, work_dir):
    landing = os.path.join(work_dir, "landing")
    _land_batches(spark, landing, BATCHES)
    # A damaged message, made up for the test.
    spark.createDataFrame([(1, 1, None, '{"account_id": "x"', at("12:00:00"))], schemas.RAW_MESSAGE).write.mode(
        "append"
    ).parquet(landing)
    source = detector.read_landed_stream(spark, landing)
    queries = detector.start_detector(
        source,
        os.path.join(work_dir, "alerts"),
        os.path.join(work_dir, "log"),
        os.path.join(work_dir, "decoded"),
        os.path.join(work_dir, "ck"),
    )
    for q in queries:
        detector.run_to_end(q)
    published = detector.read_published(spark, os.path.join(work_dir, "alerts")).collect()
    assert len(published) == 5 and all(json.loads(r.value)["account_id"] == r.key for r in published)
    assert spark.read.text(os.path.join(work_dir, "log")).count() == 5
    decoded = spark.read.schema(detector.DECODED_SCHEMA).parquet(os.path.join(work_dir, "decoded"))
    quarantine = decoded.filter("status = 'rejected'").collect()
    assert [(r.reject_reason, r.payload) for r in quarantine] == [("malformed_json", '{"account_id": "x"')]
    assert decoded.filter("status = 'valid'").count() == sum(len(b) for b in BATCHES)


def test_stream_equals_batch_on_the_odd_tables(spark, data_root, work_dir):
    base = os.path.join(data_root, "odd")
    landing = os.path.join(work_dir, "landing")
    batch.decoded_feed(spark, base).select(*schemas.RAW_MESSAGE.fieldNames()).coalesce(2).write.parquet(landing)
    source = detector.read_landed_stream(spark, landing)
    query = detector.start_file_sink(
        detector.alerts_from_messages(source), os.path.join(work_dir, "sink"), os.path.join(work_dir, "ck")
    )
    detector.run_to_end(query)
    streamed = spark.read.parquet(os.path.join(work_dir, "sink"))
    expected = feed_job.fraud_alerts_from_feed(spark, base)
    cols = ["account_id", "prev_transaction_id", "later_transaction_id", "prev_timestamp", "later_timestamp"]
    assert streamed.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(streamed.select(*cols)).count() == 0


def test_archive_replayed_as_stream(spark, work_dir):
    from builders import transactions

    tx = transactions(spark, [("a", 1, "10:00:00", "A"), ("a", 2, "10:01:00", "B")])
    landing = os.path.join(work_dir, "landing")
    tx.write.parquet(landing)
    alerts = detector.alerts_from_transactions(detector.read_transaction_stream(spark, landing))
    detector.run_to_end(detector.start_file_sink(alerts, os.path.join(work_dir, "sink"), os.path.join(work_dir, "ck")))
    assert _pairs_of(spark.read.parquet(os.path.join(work_dir, "sink"))) == [(1, 2)]


def test_rocksdb_state_store_gives_the_same_alerts(spark, work_dir):
    from atmguard.session import SCALE_CONF

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, SCALE_CONF[key])
    try:
        landing = os.path.join(work_dir, "landing")
        _land_batches(spark, landing, BATCHES)
        source = detector.read_landed_stream(spark, landing, max_files_per_trigger=1)
        query = detector.start_file_sink(
            detector.alerts_from_messages(source, "10 minutes"), os.path.join(work_dir, "sink"), os.path.join(work_dir, "ck")
        )
        detector.run_to_end(query)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    assert _pairs_of(spark.read.parquet(os.path.join(work_dir, "sink"))) == [(1, 2), (2, 3), (5, 6), (6, 5)]


def test_progress_summary_counts_reads_and_drops(spark, work_dir):
    landing = os.path.join(work_dir, "landing")
    _land_batches(spark, landing, BATCHES)
    source = detector.read_landed_stream(spark, landing, max_files_per_trigger=1)
    query = detector.start_file_sink(
        detector.alerts_from_messages(source, "10 minutes"), os.path.join(work_dir, "sink"), os.path.join(work_dir, "ck")
    )
    summary = detector.progress_summary(spark, detector.run_to_end(query)).collect()
    assert sum(r.input_rows for r in summary) == sum(len(b) for b in BATCHES)
    assert sum(r.rows_dropped_by_watermark for r in summary) == 1


def test_a_failed_query_stops_the_others_and_raises(spark, work_dir):
    from pyspark.errors import StreamingQueryException

    landing = os.path.join(work_dir, "landing")
    _land_batches(spark, landing, BATCHES[:1])

    def fail(batch, number):
        raise ValueError("made up for the test")

    source = detector.read_landed_stream(spark, landing)
    healthy = source.writeStream.format("noop").option("checkpointLocation", os.path.join(work_dir, "a")).start()
    failing = source.writeStream.foreachBatch(fail).option("checkpointLocation", os.path.join(work_dir, "b")).start()
    with pytest.raises(StreamingQueryException):
        detector.run_until_one_ends((healthy, failing))
    assert not healthy.isActive


def test_published_records_that_cannot_be_read_are_an_error(spark, work_dir):
    missing = os.path.join(work_dir, "missing")
    assert detector.read_published(spark, missing).count() == 0
    # Made up for the test: a damaged file among the published records.
    broken = os.path.join(work_dir, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="part-0"):
        detector.read_published(spark, broken).count()
