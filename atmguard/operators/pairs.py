"""Candidate pairs of one account within the detection window, their verdicts and measures.

A pair (p, l) is two transactions of one account, compared exactly as written, with
``p.event_time <= l.event_time <= p.event_time + window`` (both ends inclusive). Every row
pairs with itself and with its copies, and equal times give both orders, so the pairs form
a bag, not a set.

Batch plan: the join key is (account, time bucket) with buckets as wide as the window. Each
later row has one bucket; each earlier row is sent to its own bucket and the next one, which
covers every partner exactly once. A busy account is thus spread over one join key per ten
minutes instead of one key for its whole history, and rows are only compared with rows at
most two windows away. The exact time range stays in the join condition. A cell that is still
too big (one account withdrawing thousands of times in ten minutes, or thousands of copies of
one row) is found by an aggregate over a sample and split over a grid of tasks; adaptive
execution's skew-join handling (``session.SCALE_CONF``) covers whatever the threshold lets
through.

Streaming plan: the same condition on watermarked event times, which Spark turns into a
symmetric stream-stream join whose state is evicted once the watermark passes, under the same
key of account and time bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmguard import schemas
from atmguard.functions.geo import EARTH_RADIUS_KM, haversine_km
from atmguard.functions.timecols import millis_between, time_bucket
from atmguard.session import checkpoint_root

WINDOW_SECONDS = 600

SAME_TRANSACTION = "same_transaction"
SAME_LOCATION = "same_location"
SUSPICIOUS = "suspicious"

# If a table has this column, only pairs with a member for which it is true are looked for.
IS_NEW = "is_new"

_P = "p"
_L = "l"
_BUCKET = "_bucket"


def _window_condition(p_time: Column, l_time: Column, window_seconds: int) -> Column:
    return (l_time >= p_time) & (l_time <= p_time + F.make_dt_interval(secs=F.lit(window_seconds)))


def _pair_select(p: str, l: str, fields: list[str]) -> list[Column]:
    names = {
        "event_time": "timestamp",
        "transaction_id": "transaction_id",
        "atm": "atm",
        "amount": "amount",
        "location": "transaction_location",
    }
    cols = [F.col(f"{p}.account_id").alias("account_id")]
    order = ["event_time", "transaction_id", "atm", "amount", "location"]
    for name in order:
        if name in fields:
            cols.append(F.col(f"{p}.{name}").alias(f"prev_{names[name]}"))
            cols.append(F.col(f"{l}.{name}").alias(f"later_{names[name]}"))
    return cols


# A ten-minute cell of one account with more rows than this is split over a grid of tasks.
HOT_CELL_ROWS = 100_000
# If more cells than this are hot, only the largest are split, so that the table of them stays small.
MAX_HOT_CELLS = 200_000

_SPLITS = "_splits"
_P_SALT = "_p_salt"
_L_SALT = "_l_salt"


# A cell at the threshold is expected to leave this many rows in the sample that finds hot cells.
HOT_CELL_SAMPLE_HITS = 20
_SAMPLE_SEED = 20260901


def _hot_cells(bucketed: DataFrame, hot_cell_rows: int) -> DataFrame:
    """(account, bucket) cells estimated to hold more than ``hot_cell_rows`` rows, with the
    number of splits each needs.

    Counting every cell would shuffle about one row per transaction, since nearly all cells
    are small and distinct. Instead a seeded Bernoulli sample (deterministic for a given
    input) keeps ``HOT_CELL_SAMPLE_HITS / hot_cell_rows`` of the rows, and a cell's count is
    scaled back up. Which cells get split only changes how the work is spread; every pair is
    still found exactly once. At most about rows / ``hot_cell_rows`` cells come out.
    """
    fraction = min(1.0, HOT_CELL_SAMPLE_HITS / hot_cell_rows)
    sampled = bucketed if fraction >= 1.0 else bucketed.sample(fraction=fraction, seed=_SAMPLE_SEED)
    counts = sampled.groupBy("account_id", _BUCKET).count()
    estimate = F.col("count") / F.lit(fraction)
    return counts.filter(estimate > hot_cell_rows).select(
        "account_id", _BUCKET, F.ceil(estimate / F.lit(hot_cell_rows)).cast("int").alias(_SPLITS)
    )


def _instance_hash() -> Column:
    """A hash that also separates identical copies of a row, so a cell made of copies still
    splits. The row position is stable for a given input split, so a recomputed task deals the
    same rows to the same salts."""
    return F.xxhash64(F.col("event_time"), F.col("transaction_id"), F.monotonically_increasing_id())


def _with_splits(df: DataFrame, hot: DataFrame) -> DataFrame:
    joined = df.join(F.broadcast(hot), ["account_id", _BUCKET], "left")  # see MAX_HOT_CELLS
    return joined.withColumn(_SPLITS, F.coalesce(F.col(_SPLITS), F.lit(1)))


def _split_hot_cells(earlier: DataFrame, later: DataFrame, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deals every row of a hot cell to one salt on its own side and copies it to every salt of
    the other side: a cell split s ways becomes s x s tasks, and each (earlier, later) pair
    meets in exactly one of them. Cells that are not hot keep one split and salt 0. The salt
    is computed in its own projection, before the copies are made, so all copies of a row
    carry the same salt."""
    earlier = _with_splits(earlier, hot).withColumn(
        _P_SALT, F.pmod(_instance_hash(), F.col(_SPLITS)).cast("int")
    )
    earlier = earlier.select(
        *[F.col(c) for c in earlier.columns if c != _SPLITS],
        F.explode(F.sequence(F.lit(0), F.col(_SPLITS) - 1)).alias(_L_SALT),
    )
    later = _with_splits(later, hot).withColumn(
        _L_SALT, F.pmod(_instance_hash(), F.col(_SPLITS)).cast("int")
    )
    later = later.select(
        *[F.col(c) for c in later.columns if c != _SPLITS],
        F.explode(F.sequence(F.lit(0), F.col(_SPLITS) - 1)).alias(_P_SALT),
    )
    return earlier, later


def candidate_pairs(
    transactions: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    fields: tuple[str, ...] = ("event_time", "transaction_id", "atm", "amount", "location"),
    condition: Column | None = None,
    hot_cell_rows: int | None = HOT_CELL_ROWS,
) -> DataFrame:
    """Every ordered pair of a batch transaction table within the window, as the columns of
    :data:`atmguard.schemas.PAIR_COLUMNS` (restricted to ``fields``).

    ``condition`` is an extra join predicate over ``p.*`` and ``l.*`` (for example the two
    exclusions of the alert rule) so that rejected pairs are never materialised.

    With ``hot_cell_rows`` set, cells of one account and one bucket holding more rows are
    looked for first (one aggregate over a sample of two columns); if there are any, they are
    checkpointed to the shared folder and split over a grid of tasks. ``None`` leaves skew to
    adaptive execution alone.
    """
    some_new = IS_NEW in transactions.columns
    tx = transactions.select(*schemas.TRANSACTION_COLUMNS, *[IS_NEW] * some_new)
    bucket = time_bucket(F.col("event_time"), window_seconds)
    earlier = tx.select("*", F.explode(F.array(bucket, bucket + 1)).alias(_BUCKET))
    later = tx.select("*", bucket.alias(_BUCKET))
    keys = [_BUCKET]
    if hot_cell_rows is not None:
        # A cell also meets the earlier rows of the cell before it, so those count.
        checkpoint_root(tx.sparkSession)
        hot = _hot_cells(earlier, hot_cell_rows).checkpoint(eager=True)
        found = hot.count()
        if found > MAX_HOT_CELLS:
            hot = hot.orderBy(F.desc(_SPLITS), "account_id", _BUCKET).limit(MAX_HOT_CELLS)
        if found:
            earlier, later = _split_hot_cells(earlier, later, hot)
            keys = [_BUCKET, _P_SALT, _L_SALT]
    earlier, later = earlier.alias(_P), later.alias(_L)
    cond = F.col(f"{_P}.account_id") == F.col(f"{_L}.account_id")
    for key in keys:
        cond = cond & (F.col(f"{_P}.{key}") == F.col(f"{_L}.{key}"))
    cond = cond & _window_condition(F.col(f"{_P}.event_time"), F.col(f"{_L}.event_time"), window_seconds)
    if some_new:
        cond = cond & (F.col(f"{_P}.{IS_NEW}") | F.col(f"{_L}.{IS_NEW}"))
    if condition is not None:
        cond = cond & condition
    joined = earlier.join(later, cond, "inner")
    return joined.select(*_pair_select(_P, _L, list(fields)))


# Rows of join state for each transaction of a stream: one as the later member, two as the earlier.
STREAM_COPIES = 3
# Each side of the join reads the stream for itself.
STREAM_READS = 2


def stream_candidate_pairs(
    transactions: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    fields: tuple[str, ...] = ("event_time", "transaction_id", "atm", "amount", "location"),
    condition: Column | None = None,
) -> DataFrame:
    """Streaming form of :func:`candidate_pairs`: a stream-stream self-join on account and time
    bucket with the window on the watermarked ``event_time`` columns, so that Spark can bound and
    evict the join state. ``transactions`` must already carry a watermark on ``event_time``.

    The key is the same for every account and every run, so a busy account's state is spread
    over its time buckets and a restart always finds the state it left.
    """
    tx = transactions.select(*schemas.TRANSACTION_COLUMNS)
    bucket = time_bucket(F.col("event_time"), window_seconds)
    earlier = tx.select("*", F.explode(F.array(bucket, bucket + 1)).alias(_BUCKET)).alias(_P)
    later = tx.select("*", bucket.alias(_BUCKET)).alias(_L)
    cond = F.col(f"{_P}.account_id") == F.col(f"{_L}.account_id")
    cond = cond & (F.col(f"{_P}.{_BUCKET}") == F.col(f"{_L}.{_BUCKET}"))
    cond = cond & _window_condition(F.col(f"{_P}.event_time"), F.col(f"{_L}.event_time"), window_seconds)
    if condition is not None:
        cond = cond & condition
    joined = earlier.join(later, cond, "inner")
    return joined.select(*_pair_select(_P, _L, list(fields)))


def different_transaction(p: str = _P, l: str = _L) -> Column:
    """The two members carry different transaction ids, compared as stored."""
    return F.col(f"{p}.transaction_id") != F.col(f"{l}.transaction_id")


def different_place(p: str = _P, l: str = _L) -> Column:
    """The two places differ: not both latitude and longitude numerically equal. ``-0.0``
    equals ``0.0`` under Spark's double comparison."""
    same = (F.col(f"{p}.location.lat") == F.col(f"{l}.location.lat")) & (
        F.col(f"{p}.location.lon") == F.col(f"{l}.location.lon")
    )
    return ~same


def alert_condition() -> Column:
    """Join predicate of the alert rule beyond the window: different ids and places."""
    return different_transaction() & different_place()


def exclude_same_transaction(pairs: DataFrame) -> DataFrame:
    """Drops pairs whose two transaction ids are equal: self-matches, redeliveries and
    reused ids. Places are not tested."""
    return pairs.filter(F.col("prev_transaction_id") != F.col("later_transaction_id"))


def _same_place() -> Column:
    return (F.col("prev_transaction_location.lat") == F.col("later_transaction_location.lat")) & (
        F.col("prev_transaction_location.lon") == F.col("later_transaction_location.lon")
    )


def exclude_same_location(pairs: DataFrame) -> DataFrame:
    """Drops pairs made at exactly the same coordinates, with no tolerance. Ids and labels
    are not tested."""
    return pairs.filter(~_same_place())


def verdict() -> Column:
    """Why a pair is kept or skipped; the id test comes first."""
    return (
        F.when(F.col("prev_transaction_id") == F.col("later_transaction_id"), F.lit(SAME_TRANSACTION))
        .when(_same_place(), F.lit(SAME_LOCATION))
        .otherwise(F.lit(SUSPICIOUS))
    )


def pair_verdicts(pairs: DataFrame) -> DataFrame:
    """Audit table: every candidate pair with the verdict that decided it."""
    return pairs.select(*schemas.PAIR_KEY_COLUMNS, verdict().alias("verdict"))


def pair_projection(pairs: DataFrame) -> DataFrame:
    """The alert's identity: account, both times, both ids and both places."""
    return pairs.select(
        *schemas.PAIR_KEY_COLUMNS, "prev_transaction_location", "later_transaction_location"
    )


def distance_km(radius_km: float = EARTH_RADIUS_KM) -> Column:
    return haversine_km(
        F.col("prev_transaction_location.lat"),
        F.col("prev_transaction_location.lon"),
        F.col("later_transaction_location.lat"),
        F.col("later_transaction_location.lon"),
        radius_km,
    )


def gap_millis() -> Column:
    return millis_between(F.col("prev_timestamp"), F.col("later_timestamp"))


def minutes_of(millis: Column) -> Column:
    """Milliseconds as fractional minutes (a double division, never integer)."""
    return millis.cast("double") / F.lit(60000.0)


def required_kmh(km: Column, minutes: Column) -> Column:
    """Speed needed to cover ``km`` in ``minutes``: +Infinity for a zero gap, NaN if the
    distance is zero as well (a guarded division, safe under ANSI mode)."""
    return (
        F.when(minutes != 0, km / (minutes / F.lit(60.0)))
        .when(km == 0, F.lit(float("nan")))
        .otherwise(F.lit(float("inf")))
    )


def with_distance(pairs: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    return pairs.withColumn("distance_between_trxns_KM", distance_km(radius_km))


def with_time_gap(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("millisecond_difference", gap_millis()).withColumn(
        "minutes_difference", minutes_of(F.col("millisecond_difference"))
    )


def with_required_speed(pairs: DataFrame) -> DataFrame:
    """Adds distance, gap and the required speed in km/h."""
    enriched = with_time_gap(with_distance(pairs))
    return enriched.withColumn(
        "KMH_required", required_kmh(F.col("distance_between_trxns_KM"), F.col("minutes_difference"))
    )


def to_alerts(pairs: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """The eleven alert columns of pairs that already passed the rule."""
    km = distance_km(radius_km)
    ms = gap_millis()
    minutes = minutes_of(ms)
    return pairs.select(
        F.col("prev_timestamp"),
        F.col("later_timestamp"),
        km.alias("distance_between_trxns_KM"),
        ms.alias("millisecond_difference"),
        minutes.alias("minutes_difference"),
        required_kmh(km, minutes).alias("KMH_required"),
        F.col("account_id"),
        F.col("prev_transaction_id"),
        F.col("later_transaction_id"),
        F.col("prev_transaction_location"),
        F.col("later_transaction_location"),
    )


_ALERT_FIELDS = ("event_time", "transaction_id", "location")


def fraud_alerts(
    transactions: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    radius_km: float = EARTH_RADIUS_KM,
    hot_cell_rows: int | None = HOT_CELL_ROWS,
) -> DataFrame:
    """The detection rule over a batch transaction table: pairs on one account at different
    places with different ids within the window, with distance, gap and required speed.
    There is no threshold: every such pair is an alert, and repeated rows repeat alerts."""
    pairs = candidate_pairs(transactions, window_seconds, _ALERT_FIELDS, alert_condition(), hot_cell_rows)
    return to_alerts(pairs, radius_km)


def stream_fraud_alerts(
    transactions: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """The detection rule over a watermarked streaming transaction table."""
    pairs = stream_candidate_pairs(transactions, window_seconds, _ALERT_FIELDS, alert_condition())
    return to_alerts(pairs, radius_km)
