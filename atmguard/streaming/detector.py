"""Continuous decoding and detection with Structured Streaming.

The transforms are the batch ones; only the source, the watermark and the sinks differ:

* sources: a folder where topic messages land as files (``read_landed_stream``), a live
  Kafka topic (``read_topic_stream``), or a folder of typed transactions;
* the watermark bounds how long each side of the stream-stream self-join keeps rows. Rows
  whose event time is behind it are dropped before they enter the join; Spark reports them
  as ``numRowsDroppedByWatermark``;
* file sinks are exactly-once through their commit log, and the published alerts and log
  lines are written per micro-batch to a folder named by the batch id and overwritten on
  replay, so a restart on the same checkpoint neither loses nor repeats output;
* the whole job runs in two stages: a landing query decodes each message once into a table
  of typed transactions and quarantined messages, and the detector streams the typed part.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atmguard import schemas
from atmguard.operators import decode, pairs, wire
from atmguard.sources.tables import from_kafka_records, read_if_there
from atmguard.streaming import catch_up

DEFAULT_WATERMARK_DELAY = "24 hours"
POLL_SECONDS = 1

# --- sources --------------------------------------------------------------------------------


def read_landed_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Topic messages landed as files in ``source_dir``, read from the first file on, oldest
    first. ``max_files_per_trigger`` caps the files of one micro-batch."""
    reader = spark.readStream.schema(schemas.RAW_MESSAGE).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """A Kafka topic from its earliest offset, in the landed message schema. Needs Spark's
    Kafka connector on the classpath. ``max_offsets_per_trigger`` bounds a micro-batch (the
    first one otherwise reads the whole retained topic); ``fail_on_data_loss`` stops the query
    when offsets it has not read were deleted by retention."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return from_kafka_records(reader.load())


def read_transaction_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Typed transactions (for example an archive replayed in event-time order) as a stream."""
    reader = spark.readStream.schema(schemas.TRANSACTION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


# --- transforms -----------------------------------------------------------------------------


def watermarked(transactions: DataFrame, delay: str = DEFAULT_WATERMARK_DELAY) -> DataFrame:
    """Transactions with a watermark on ``event_time``. If they carry the ``broker_time`` of their message, the
    watermark moves with the earlier of the two times: a transaction stamped years ahead is paired like any
    other but doesn't make all that follow late."""
    if "broker_time" not in transactions.columns:
        return transactions.withWatermark("event_time", delay)
    clocked = transactions.withColumn("_clock", F.least("event_time", "broker_time")).withWatermark("_clock", delay)
    # The join drops state by event time, so that column takes over the mark of the clock.
    event_time = F.col("event_time").alias("event_time", metadata=clocked.schema["_clock"].metadata)
    return clocked.select(*[event_time if c == "event_time" else F.col(c) for c in schemas.TRANSACTION_COLUMNS])


def _valid_with_arrival(messages: DataFrame, strict_ids: bool = True) -> DataFrame:
    decoded = decode.decode_transactions(messages, strict_ids=strict_ids).filter("reject_reason IS NULL")
    return decoded.select(*schemas.TRANSACTION_COLUMNS, "broker_time")


def alerts_from_transactions(
    transactions: DataFrame, delay: str = DEFAULT_WATERMARK_DELAY
) -> DataFrame:
    """Alerts of a typed transaction stream; a pair is emitted when its second member
    arrives, whichever it is. Progress reports carry their number (see :func:`progress_summary`)."""
    alerts = pairs.stream_fraud_alerts(watermarked(transactions, delay))
    return alerts.observe("alerts", F.count(F.lit(1)).alias("n"))


def alerts_from_messages(
    messages: DataFrame, delay: str = DEFAULT_WATERMARK_DELAY, strict_ids: bool = True
) -> DataFrame:
    """Alerts of a raw message stream: decode, drop undecodable messages, detect."""
    return alerts_from_transactions(_valid_with_arrival(messages, strict_ids), delay)


def pair_verdicts_from_messages(
    messages: DataFrame, delay: str = DEFAULT_WATERMARK_DELAY
) -> DataFrame:
    """Every candidate pair of a raw message stream with its verdict."""
    cands = pairs.stream_candidate_pairs(
        watermarked(_valid_with_arrival(messages), delay), fields=("event_time", "transaction_id", "location")
    )
    return pairs.pair_verdicts(cands)


def pair_verdicts_of(transactions: DataFrame) -> DataFrame:
    """Every candidate pair of a batch of transactions with its verdict."""
    return pairs.pair_verdicts(pairs.candidate_pairs(transactions, fields=("event_time", "transaction_id", "location")))


def search_messages(
    messages: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    delay: str = DEFAULT_WATERMARK_DELAY,
    find: Callable[[DataFrame], DataFrame] = pairs.fraud_alerts,
) -> StreamingQuery:
    """Decodes all that a raw message stream has now, each message once, and hands ``write`` what ``find`` makes of
    the valid transactions: alerts, or the verdicts of :func:`pair_verdicts_of`. See :mod:`atmguard.streaming.catch_up`."""
    return catch_up.start_search(_valid_with_arrival(messages), write, checkpoint_dir, delay, find)


# --- sinks ----------------------------------------------------------------------------------


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_file_sink(
    df: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Appends a stream to a file sink, exactly once per row across restarts."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", sink_dir)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def run_until_one_ends(queries: tuple[StreamingQuery, ...]) -> None:
    """Waits until any of the queries ends, stops the others, and raises the error if one failed."""
    while all(query.isActive for query in queries):
        time.sleep(POLL_SECONDS)
    errors = [query.exception() for query in queries]
    for query in queries:
        query.stop()
    if error := next(filter(None, errors), None):
        raise error


def run_to_end(query: StreamingQuery) -> list[dict]:
    """Waits for an ``availableNow`` query to finish and returns its progress reports, one for each
    micro-batch. They are gathered while it runs, since Spark keeps only the latest of them."""
    reports = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(POLL_SECONDS)
        reports |= {p["batchId"]: p for p in query.recentProgress}
    return [reports[number] for number in sorted(reports)]


def publish_alerts_per_batch(
    records_dir: str, log_dir: str, kafka_options: dict[str, str] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer for alerts: account-keyed JSON records and one log line per
    alert. Each batch goes to ``batch_id=<n>`` folders written in overwrite mode, so a batch
    replayed after a failure replaces its own output instead of adding to it. With
    ``kafka_options`` (``kafka.bootstrap.servers`` and ``topic``) the records go to Kafka
    instead, at least once, as Spark's Kafka sink allows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # else the join would run once for each output
        records = wire.export_alerts(batch)
        if kafka_options:
            records.write.format("kafka").options(**kafka_options).save()
        else:
            records.write.mode("overwrite").parquet(f"{records_dir}/batch_id={batch_id}")
        wire.alert_log(batch).select("line").write.mode("overwrite").text(f"{log_dir}/batch_id={batch_id}")
        batch.unpersist()

    return write


DECODED_SCHEMA = decode.LANDED_SCHEMA


def decoded_for_landing(messages: DataFrame, strict_ids: bool = True) -> DataFrame:
    """Decoded messages in the landed layout (see :func:`atmguard.operators.decode.landing_layout`)."""
    return decode.landing_layout(decode.decode_transactions(messages, strict_ids=strict_ids))


def start_landing(
    messages: DataFrame,
    decoded_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Continuously decodes the topic into a table partitioned by ``status``: the typed
    transactions (``status=valid``) and the quarantine (``status=rejected``). One file sink,
    exactly once; each message is decoded once."""
    writer = (
        decoded_for_landing(messages)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("status")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", decoded_dir)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_landed_decoded(spark: SparkSession, decoded_dir: str, status: str = "valid") -> DataFrame:
    """One partition of a landed decoded topic, as a stream (files committed by the landing
    query, in order)."""
    stream = spark.readStream.schema(DECODED_SCHEMA).parquet(decoded_dir)
    return stream.filter(F.col("status") == status)


def start_detector(
    messages: DataFrame,
    records_dir: str,
    log_dir: str,
    decoded_dir: str,
    checkpoint_dir: str,
    delay: str = DEFAULT_WATERMARK_DELAY,
    available_now: bool = True,
    processing_time: str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """The whole continuous job in two stages.

    The landing query decodes the topic once into ``decoded_dir`` (typed transactions and the
    quarantine with payload and reason). The detector streams the typed partition of that
    table, pairs transactions in a watermarked stream-stream self-join, publishes
    account-keyed JSON alerts and logs one line per alert. Each stage keeps its offsets and
    state under ``checkpoint_dir``, so restarting with the same folders resumes both. With
    ``available_now`` the landing is run to its end before the detector starts, and the detector
    works through the backlog with :mod:`atmguard.streaming.catch_up`. Its state is of another kind,
    so go on in the way a checkpoint was begun.
    """
    landing = start_landing(messages, decoded_dir, f"{checkpoint_dir}/landing", available_now, processing_time)
    if available_now:
        run_to_end(landing)
    spark = messages.sparkSession
    typed = read_landed_decoded(spark, decoded_dir).select(*schemas.TRANSACTION_COLUMNS, "broker_time")
    publish = publish_alerts_per_batch(records_dir, log_dir, kafka_options)
    if available_now:
        return landing, catch_up.start_search(typed, publish, f"{checkpoint_dir}/catch-up", delay)
    alerts = alerts_from_transactions(typed, delay)
    writer = (
        alerts.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/alerts")
        .foreachBatch(publish)
    )
    return landing, _trigger(writer, available_now, processing_time).start()


def read_published(spark: SparkSession, records_dir: str) -> DataFrame:
    """The published alert records written by :func:`publish_alerts_per_batch` (none yet if
    no batch has produced an alert)."""
    schema = "key string, value string, batch_id bigint"
    found = read_if_there(spark, records_dir, schema)
    return (spark.createDataFrame([], schema) if found is None else found).select("key", "value")


def progress_summary(spark: SparkSession, progress: list[dict]) -> DataFrame:
    """Per micro-batch: rows read, rows held in join state, records dropped as too late by the
    join (each counted once, though it is dropped from every part of the state), alerts found, and the
    watermark in force. Built from the query's own progress reports (one small row per batch)."""
    rows = []
    for item in progress:
        p = item if isinstance(item, dict) else json.loads(item.json)
        ops = p.get("stateOperators") or []
        rows.append(
            (
                int(p.get("batchId", -1)),
                int(p.get("numInputRows", 0)) // pairs.STREAM_READS,
                int(sum(int(o.get("numRowsTotal", 0)) for o in ops)),
                int(sum(int(o.get("numRowsDroppedByWatermark", 0)) for o in ops)) // pairs.STREAM_COPIES,
                int(((p.get("observedMetrics") or {}).get("alerts") or {"n": 0})["n"]),
                (p.get("eventTime") or {}).get("watermark"),
            )
        )
    schema = (
        "batch_id bigint, input_rows bigint, state_rows bigint, "
        "rows_dropped_by_watermark bigint, alerts bigint, watermark string"
    )
    return spark.createDataFrame(rows, schema).select(
        "batch_id",
        "input_rows",
        "state_rows",
        "rows_dropped_by_watermark",
        "alerts",
        F.to_timestamp("watermark").alias("watermark"),
    )
