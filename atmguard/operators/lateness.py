"""Messages that arrive too far behind the event time already seen: the rows a watermark of
delay D would drop.

For a message, M is the greatest event time among valid messages appended strictly earlier
(by broker time); the message is late when its event time is before M - D.

M is an exclusive running maximum in broker-time order. A single global window would move
every row into one task, so it is computed as a prefix maximum over a hierarchy of time
buckets, where every window partition is bounded by the bucket fan-out, not by the data:

* per distinct broker time: the greatest event time appended at that instant (a partial
  aggregate, so a burst of messages at one instant costs one row);
* within one second: running maximum over the distinct instants of that second
  (at most one million rows per partition at microsecond resolution);
* within one day: running maximum over the seconds of that day (at most 86,400 rows);
* across days: running maximum over the days (one row per day of the feed).

M is the greatest of the three levels' exclusive prefixes. Rows with equal broker times do
not see each other, because the prefixes exclude the current instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INPUT_COLUMNS = ["kafka_partition", "kafka_offset", "account_id", "transaction_id", "event_time", "broker_time"]

_SECOND = 1_000_000
_DAY = 86_400 * _SECOND


def _floor_div(micros, unit: int):
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("bigint")


def seen_event_time(valid: DataFrame) -> DataFrame:
    """One row per distinct ``broker_time`` with ``max_seen``: the greatest ``event_time``
    among rows with a strictly smaller broker time (null for the first instant)."""
    per_instant = valid.groupBy("broker_time").agg(F.max("event_time").alias("at_instant"))
    micros = F.unix_micros(F.col("broker_time"))
    per_instant = per_instant.select(
        "broker_time",
        "at_instant",
        _floor_div(micros, _SECOND).alias("sec"),
        _floor_div(micros, _DAY).alias("day"),
    )
    before = Window.unboundedPreceding
    in_second = per_instant.withColumn(
        "prev_in_second",
        F.max("at_instant").over(Window.partitionBy("sec").orderBy("broker_time").rowsBetween(before, -1)),
    )
    seconds = per_instant.groupBy("day", "sec").agg(F.max("at_instant").alias("at_second"))
    seconds = seconds.withColumn(
        "prev_in_day",
        F.max("at_second").over(Window.partitionBy("day").orderBy("sec").rowsBetween(before, -1)),
    ).select("day", "sec", "prev_in_day")
    days = per_instant.groupBy("day").agg(F.max("at_instant").alias("at_day"))
    days = days.withColumn(
        "prev_days", F.max("at_day").over(Window.orderBy("day").rowsBetween(before, -1))
    ).select("day", "prev_days")
    joined = in_second.join(seconds.join(days, "day").drop("day"), "sec")
    return joined.select(
        "broker_time",
        F.greatest("prev_in_second", "prev_in_day", "prev_days").alias("max_seen"),
    )


def late_records(valid_messages: DataFrame, delay_seconds: int = 24 * 3600) -> DataFrame:
    """Valid decoded messages whose event time is more than ``delay_seconds`` behind the
    greatest event time seen in earlier broker time, with the lateness in whole seconds
    (rounded down). ``valid_messages`` needs ``kafka_partition``, ``kafka_offset``,
    ``account_id``, ``transaction_id``, ``event_time`` and ``broker_time``. Far-future event
    times raise the bar for every later row; that is reported, not corrected."""
    rows = valid_messages.select(*INPUT_COLUMNS)
    seen = seen_event_time(rows.select("broker_time", "event_time"))
    bar = F.col("max_seen") - F.make_dt_interval(secs=F.lit(delay_seconds))
    late = rows.join(seen, "broker_time").filter(F.col("event_time") < bar)
    gap = F.unix_micros(F.col("max_seen")) - F.unix_micros(F.col("event_time"))
    return late.select(
        "kafka_partition",
        "kafka_offset",
        "account_id",
        "transaction_id",
        "event_time",
        "broker_time",
        _floor_div(gap, _SECOND).alias("lateness_seconds"),
    )
