"""Decoding of the raw transaction topic into typed transactions and a quarantine.

One ``from_json`` pass reads the six declared fields of each payload (see
:func:`atmguard.schemas.transaction_wire_ddl`); everything after that is cheap column
arithmetic on small values. The same functions serve batch tables
and streaming DataFrames, because they only add columns row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmguard import schemas
from atmguard.functions import jsonfields as jf
from atmguard.functions.timecols import parse_wire_time

# Reasons, in the order they are tested; the first that applies is reported.
MALFORMED_JSON = "malformed_json"
MISSING_ACCOUNT = "missing_account"
BAD_TIMESTAMP = "bad_timestamp"
BAD_AMOUNT = "bad_amount"
BAD_LOCATION = "bad_location"
BAD_TRANSACTION_ID = "bad_transaction_id"

REJECT_REASONS = [MALFORMED_JSON, MISSING_ACCOUNT, BAD_TIMESTAMP, BAD_AMOUNT, BAD_LOCATION, BAD_TRANSACTION_ID]

_WIRE = "_wire"
_FIRST = "_first_read"
_SECOND = "_second_read"
_LAT = "_lat"
_LON = "_lon"


def parse_payload(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Adds ``_wire``, the payload parsed once with the declared transaction fields.

    Only payloads that fail the first read (about one in fifty) are parsed a second time, with
    ``location`` as text: if that succeeds, the payload is JSON whose location is not an
    object, and ``_wire`` carries its other fields with a null location.

    The first read is the output of a generator (``inline(array(...))``), which the optimizer
    does not copy into later filters, and is referenced once (a generator's expression is not
    shared between references). The second read is a projected column used several times,
    which the optimizer therefore keeps as one column instead of inlining it.
    """
    payload = F.col(payload_col)
    first = F.from_json(payload, schemas.transaction_wire_ddl(), schemas.JSON_READ_OPTIONS)
    second = F.from_json(payload, schemas.transaction_wire_ddl(schemas.LOCATION_AS_TEXT), schemas.JSON_READ_OPTIONS)
    read = messages.select("*", F.inline(F.array(F.struct(first.alias(_FIRST)))))
    failed = F.col(_FIRST)[schemas.CORRUPT_COLUMN].isNotNull()
    read = read.select("*", F.when(failed, second).alias(_SECOND))
    no_location = F.lit(None).cast(schemas.LOCATION_AS_OBJECT)
    retried = F.struct(
        *[
            (no_location if name == "location" else F.col(_SECOND)[name]).alias(name)
            for name in ("account_id", "timestamp", "atm", "amount", "location", "transaction_id", schemas.CORRUPT_COLUMN)
        ]
    )
    wire = F.when(failed, retried).otherwise(F.col(_FIRST))
    return read.select(*[F.col(c) for c in messages.columns], wire.alias(_WIRE))


# Text of an amount that is right to the cent, although a bare number may have been rounded to a double before
# it became text.
_EXACT_AMOUNT = r"^-?([0-9]+|[0-9]{1,7}[.][0-9]{1,2})\z"
_BARE_AMOUNT = r'"amount"\s*:\s*(-?[0-9.eE+-]+)'


def _amount(payload: Column, text: Column) -> Column:
    """The amount, rounded to cents from its own digits. Where the text may hide some, they are looked up in the
    payload: the last bare amount with the value that was read."""
    number = jf.number_text(text)
    written = F.filter(F.regexp_extract_all(payload, F.lit(_BARE_AMOUNT), F.lit(1)), lambda x: x.try_cast("double") == number.try_cast("double"))
    digits = F.when(text.rlike(_EXACT_AMOUNT), text).otherwise(F.coalesce(F.try_element_at(written, F.lit(-1)), number))
    return digits.try_cast(schemas.AMOUNT)


def _typed_fields(strict_ids: bool, payload_col: str) -> dict[str, Column]:
    w = F.col(_WIRE)
    payload = F.col(payload_col)
    location = w["location"]
    if strict_ids:
        txn_text = w["transaction_id"]
        txn = F.when(txn_text.rlike(jf.UUID_PATTERN), F.lower(txn_text))
    else:
        txn = F.lower(jf.string_member(payload, w["transaction_id"], "transaction_id"))
    lat, lon = F.col(_LAT), F.col(_LON)
    return {
        "object_ok": jf.is_one_object(F.col(payload_col), w[schemas.CORRUPT_COLUMN], location),
        "account_id": jf.string_member(payload, w["account_id"], "account_id"),
        "event_time": parse_wire_time(w["timestamp"]),
        "atm": w["atm"],
        "amount_given": w["amount"].isNotNull(),
        "amount": _amount(payload, w["amount"]),
        "location": F.when(jf.is_finite(lat) & jf.is_finite(lon), F.struct(lat.alias("lat"), lon.alias("lon"))),
        "transaction_id": txn,
    }


def _reason(f: dict[str, Column]) -> Column:
    return (
        F.when(~f["object_ok"], F.lit(MALFORMED_JSON))
        .when(f["account_id"].isNull(), F.lit(MISSING_ACCOUNT))
        .when(f["event_time"].isNull(), F.lit(BAD_TIMESTAMP))
        .when(f["amount_given"] & f["amount"].isNull(), F.lit(BAD_AMOUNT))
        .when(f["location"].isNull(), F.lit(BAD_LOCATION))
        .when(f["transaction_id"].isNull(), F.lit(BAD_TRANSACTION_ID))
    )


def fence(df: DataFrame, computed: list[str]) -> DataFrame:
    """Returns ``df`` with its ``computed`` columns last, behind a generator the optimizer does not look through.

    Later filters and projections then refer to computed columns instead of having their
    defining expressions copied into them (a join's inferred ``isnotnull`` filters would
    otherwise repeat the whole decoding expression once per join key). The other columns stay
    outside, so that those nobody reads are dropped before.
    """
    others = [F.col(c) for c in df.columns if c not in computed]
    return df.select(*others, F.inline(F.array(F.struct(*[F.col(c) for c in computed]))))


_FLAGS = ["object_ok", "amount_given"]


def decode_transactions(messages: DataFrame, strict_ids: bool = True, payload_col: str = "payload") -> DataFrame:
    """Every input row with the typed transaction columns and ``reject_reason``.

    A payload decodes when it is one JSON object with a string ``account_id``, a ``timestamp``
    of the form ``yyyy-MM-dd HH:mm:ss +HHMM`` naming a real instant, an optional ``atm`` and an
    optional decimal ``amount`` (bare or quoted), a ``location`` object with finite ``lat`` and
    ``lon`` (bare or quoted), and a ``transaction_id`` that is a UUID in either case. Field
    names match exactly; unknown fields are ignored at any depth. With ``strict_ids=False`` any
    string is accepted as the id. Ids are lower-cased; accounts are kept as written.

    Rejected rows keep their input columns, carry the first failing test in ``reject_reason``
    and have all six typed columns null. The input's own columns pass through unchanged.
    """
    parsed = parse_payload(messages, payload_col)
    coordinates = {name: jf.number_text(F.col(_WIRE)["location"][of]).try_cast("double") for name, of in ((_LAT, "lat"), (_LON, "lon"))}
    parsed = parsed.select("*", *[c.alias(name) for name, c in coordinates.items()])
    f = _typed_fields(strict_ids, payload_col)
    typed = fence(
        parsed.select(
            *[F.col(c) for c in messages.columns],
            *[f[c].alias(c) for c in _FLAGS + schemas.TRANSACTION_COLUMNS],
        ),
        _FLAGS + schemas.TRANSACTION_COLUMNS,
    )
    reason = _reason({c: F.col(c) for c in _FLAGS + schemas.TRANSACTION_COLUMNS})
    ok = reason.isNull()
    return typed.select(
        *[F.col(c) for c in messages.columns],
        *[F.when(ok, F.col(c)).alias(c) for c in schemas.TRANSACTION_COLUMNS],
        reason.alias("reject_reason"),
    )


def valid_transactions(decoded: DataFrame) -> DataFrame:
    """The typed transaction table: decoded rows without a reject reason."""
    return decoded.filter(F.col("reject_reason").isNull()).select(*schemas.TRANSACTION_COLUMNS)


def rejected_records(decoded: DataFrame) -> DataFrame:
    """The quarantine: partition, offset, the payload exactly as given, and the reason."""
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "payload", "reject_reason"
    )


def payload_event_time(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Event time of each message from its payload alone, whatever its other fields hold.

    Undecodable or missing times fall back to 1970-01-01 00:00:00 UTC (epoch zero), as a
    timestamp extractor that returns 0 would; the broker's append time is never used.
    """
    parsed = parse_payload(messages, payload_col)
    w = F.col(_WIRE)
    ts = F.when(
        jf.is_one_object(F.col(payload_col), w[schemas.CORRUPT_COLUMN], w["location"]),
        parse_wire_time(w["timestamp"]),
    )
    return parsed.select(
        *[F.col(c) for c in messages.columns],
        F.coalesce(ts, F.timestamp_seconds(F.lit(0))).alias("event_time"),
    )


def key_by_account(transactions: DataFrame) -> DataFrame:
    """Re-keys transactions by account: ``key`` is the account as written; a producer's
    message key is not consulted."""
    return transactions.select(F.col("account_id").alias("key"), *schemas.TRANSACTION_COLUMNS)


VALID = "valid"
REJECTED = "rejected"

# The decoded topic as landed: typed columns of valid messages, the payload and reason of
# rejected ones, and their ``status``, by which the table is partitioned.
LANDED_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, broker_time timestamp, account_id string, "
    "event_time timestamp, atm string, amount decimal(18,2), location struct<lat:double,lon:double>, "
    "transaction_id string, payload string, reject_reason string, status string"
)


def landing_layout(decoded: DataFrame) -> DataFrame:
    """Decoded messages in the landed layout (:data:`LANDED_SCHEMA`). The payload is kept only
    for rejected messages: valid ones are fully described by their typed columns."""
    ok = F.col("reject_reason").isNull()
    return decoded.select(
        "kafka_partition",
        "kafka_offset",
        "broker_time",
        *schemas.TRANSACTION_COLUMNS,
        F.when(~ok, F.col("payload")).alias("payload"),
        "reject_reason",
        F.when(ok, F.lit(VALID)).otherwise(F.lit(REJECTED)).alias("status"),
    )
