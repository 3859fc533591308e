"""Detection over a backlog: large micro-batches, each searched with the batch join.

The stream-stream join of :mod:`atmguard.streaming.detector` keeps three entries of state for every transaction, which
suits a live topic with small micro-batches. A run that catches up with months of messages has more of them than the
executors' memory holds. Here every micro-batch is written once as a table, ``held``, below the checkpoint folder. Its
transactions are then paired with each other and with those of earlier micro-batches that are still in reach. These are
carried on in a table of their own, so that a micro-batch doesn't read again all that came before it.

Late is what is further behind the greatest clock of the earlier micro-batches than the delay: such transactions are
counted and pair with nothing. What a micro-batch writes is named by its number and replaced if it is repeated after a
failure, so a restart on the same checkpoint neither loses nor repeats pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atmguard import schemas
from atmguard.operators import pairs
from atmguard.session import not_broadcast
from atmguard.sources.tables import read_if_there

_REPORT = "watermark timestamp, max_clock timestamp, held_rows bigint, late_rows bigint, batch_id bigint"
_HELD = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.TRANSACTION)}, clock timestamp, late boolean"


def read_reports(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """One row for each micro-batch: the time before which its rows were late, the greatest clock up to its end, how many
    transactions stay in reach of later ones, and its late rows."""
    found = read_if_there(spark, f"{checkpoint_dir}/reports", _REPORT)
    return spark.createDataFrame([], _REPORT) if found is None else found


def read_transactions(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """All transactions that a search has read, late ones included."""
    return spark.read.schema(_HELD).parquet(f"{checkpoint_dir}/held").select(*schemas.TRANSACTION_COLUMNS)


def write_to(folder: str) -> Callable[[DataFrame, int], None]:
    """Writes what each micro-batch finds to a part of ``folder``."""
    return lambda found, number: found.write.mode("overwrite").parquet(f"{folder}/batch_id={number}")


def start_search(
    transactions: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    delay: str,
    find: Callable[[DataFrame], DataFrame] = pairs.fraud_alerts,
    window_seconds: int = pairs.WINDOW_SECONDS,
) -> StreamingQuery:
    """Reads all that a stream of transactions has now and ends. ``find`` gets the transactions of a micro-batch and
    the earlier ones in reach (see :data:`atmguard.operators.pairs.IS_NEW`), ``write`` what it finds and the number.

    With a column ``broker_time``, a transaction's clock is the earlier of that and its event time."""
    clock = F.least("event_time", "broker_time") if "broker_time" in transactions.columns else F.col("event_time")
    rows = transactions.select(*schemas.TRANSACTION_COLUMNS, clock.alias("clock"))
    held_dir, carried_dir = f"{checkpoint_dir}/held", f"{checkpoint_dir}/carried"

    def mark(clock: int | None) -> Column:
        return F.timestamp_micros(F.lit(clock).cast("long")) - F.expr(f"INTERVAL {delay}")

    def search(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = read_reports(spark, checkpoint_dir).filter(F.col("batch_id") < number)
        seen, last = before.agg(F.max(F.unix_micros("max_clock")), F.max("batch_id")).first()
        bar = mark(seen)
        late = F.coalesce(F.col("event_time") < bar, F.lit(False))
        batch.withColumn("late", late).write.mode("overwrite").parquet(f"{held_dir}/batch_id={number}")

        held = spark.read.schema(_HELD).parquet(f"{held_dir}/batch_id={number}")
        new = held.filter(~F.col("late")).select(*schemas.TRANSACTION_COLUMNS)
        sizes = held.agg(F.max(F.unix_micros("clock")).alias("clock"), F.count_if("late").alias("late")).first()
        reachable = new
        if last is not None:
            earlier = spark.read.schema(schemas.TRANSACTION).parquet(f"{carried_dir}/batch_id={last}")
            reachable = new.unionByName(earlier)
            new = new.withColumn(pairs.IS_NEW, F.lit(True)).unionByName(earlier.withColumn(pairs.IS_NEW, F.lit(False)))
        write(find(not_broadcast(new)), number)

        clock = max((c for c in (seen, sizes.clock) if c is not None), default=None)
        needed = mark(clock) - F.make_dt_interval(secs=F.lit(window_seconds))
        reachable.filter(F.col("event_time") >= needed).write.mode("overwrite").parquet(f"{carried_dir}/batch_id={number}")
        in_reach = spark.read.schema(schemas.TRANSACTION).parquet(f"{carried_dir}/batch_id={number}").count()
        report = spark.range(1).select(
            bar.alias("watermark"),
            F.timestamp_micros(F.lit(clock).cast("long")).alias("max_clock"),
            *[F.lit(n).cast("long").alias(c) for c, n in (("held_rows", in_reach), ("late_rows", sizes.late))],
        )
        report.write.mode("overwrite").parquet(f"{checkpoint_dir}/reports/batch_id={number}")

    return rows.writeStream.option("checkpointLocation", f"{checkpoint_dir}/query").foreachBatch(search).trigger(availableNow=True).start()


def summary(spark: SparkSession, progress: list[dict], checkpoint_dir: str, found: DataFrame) -> DataFrame:
    """The reports of a search that wrote ``found``, in the columns of :func:`atmguard.streaming.detector.progress_summary`."""
    read = spark.createDataFrame([(p["batchId"], p["numInputRows"]) for p in progress], "batch_id bigint, input_rows bigint")
    counts = found.groupBy("batch_id").agg(F.count(F.lit(1)).alias("alerts"))
    return read.join(read_reports(spark, checkpoint_dir), "batch_id").join(counts, "batch_id", "left").select(
        "batch_id",
        "input_rows",
        F.col("held_rows").alias("state_rows"),
        F.col("late_rows").alias("rows_dropped_by_watermark"),
        F.coalesce("alerts", F.lit(0).cast("long")).alias("alerts"),
        "watermark",
    )
