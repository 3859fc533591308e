"""Wire formats: transactions and alerts as account-keyed JSON records, the readable alert
log line, and decoding of a published alert topic back into typed alerts.

Everything is built from ``to_json``, ``from_json`` and string functions, so it runs inside
generated code on the executors; no row goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmguard import schemas
from atmguard.functions import jsonfields as jf
from atmguard.functions.timecols import parse_wire_time, utc_text

# --- encoding -------------------------------------------------------------------------------


def export_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions as ``key`` (the account) and ``value``, one JSON object per row in the
    wire format: ``timestamp`` in UTC as ``yyyy-MM-dd HH:mm:ss +0000`` (sub-seconds dropped),
    ``amount`` as a number with two decimals, ``location`` as an object of numbers, and nulls
    written as ``null``."""
    value = F.to_json(
        F.struct(
            F.col("account_id"),
            F.col("event_time").alias("timestamp"),
            F.col("atm"),
            F.col("amount"),
            F.col("location"),
            F.col("transaction_id"),
        ),
        schemas.JSON_WRITE_OPTIONS,
    )
    return transactions.select(F.col("account_id").alias("key"), value.alias("value"))


def export_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts as ``key`` (the account) and ``value``, one JSON object with the eleven published
    field names. Times are written in UTC; an infinite speed is written as the string
    ``"Infinity"`` (and NaN as ``"NaN"``), since JSON has no such numbers."""
    value = F.to_json(F.struct(*[F.col(c) for c in schemas.ALERT_COLUMNS]), schemas.JSON_WRITE_OPTIONS)
    return alerts.select(F.col("account_id").alias("key"), value.alias("value"))


def _place_text(loc: Column) -> Column:
    return F.concat(F.lit("("), loc["lat"].cast("string"), F.lit(", "), loc["lon"].cast("string"), F.lit(")"))


def log_line(prefix: str = "Fraudulent transaction: ") -> Column:
    """One readable line naming every alert field as ``name=value``; places as ``(lat, lon)``,
    times in UTC to the second, doubles in a form that reads back to the same value."""
    parts = []
    for name in schemas.ALERT_COLUMNS:
        c = F.col(name)
        if name.endswith("_timestamp"):
            text = utc_text(c)
        elif name.endswith("_location"):
            text = _place_text(c)
        else:
            text = c.cast("string")
        parts.append(F.concat(F.lit(f"{name}="), F.coalesce(text, F.lit("null"))))
    return F.concat(F.lit(prefix), F.concat_ws(", ", *parts))


def alert_log(alerts: DataFrame) -> DataFrame:
    """The alert log: account, both ids and the readable line of each alert."""
    return alerts.select(
        "account_id", "prev_transaction_id", "later_transaction_id", log_line().alias("line")
    )


# --- decoding a published alert topic -------------------------------------------------------

_MEASURE_WORDS = ["Infinity", "-Infinity", "NaN"]
_INTEGER_PATTERN = r"^-?[0-9]+\z"


def _measure(v: Column) -> Column:
    """A double given as a JSON number, or as one of the strings Infinity, -Infinity, NaN."""
    text = jf.as_text(v)
    is_str = jf.is_json_string(v)
    return F.when(is_str & text.isin(_MEASURE_WORDS), text.try_cast("double")).when(
        ~is_str & text.rlike(jf.DECIMAL_NUMBER_PATTERN), text.try_cast("double")
    )


def _json_number(v: Column) -> Column:
    text = jf.as_text(v)
    d = F.when(~jf.is_json_string(v) & text.rlike(jf.DECIMAL_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def _place(v: Column) -> Column:
    lat = _json_number(jf.field(v, "lat"))
    lon = _json_number(jf.field(v, "lon"))
    return F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon")))


def _uuid(v: Column) -> Column:
    text = jf.string_value(v)
    return F.when(text.rlike(jf.UUID_PATTERN), F.lower(text))


def _integer(v: Column) -> Column:
    text = jf.as_text(v)
    return F.when(~jf.is_json_string(v) & text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def decode_alerts(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Every alert-topic row with the typed alert columns and ``reject_reason``.

    A payload decodes when it is one JSON object whose two times are wire times with an
    offset, whose account is a string, whose ids are UUIDs, whose distance, minutes and speed
    are numbers or the strings Infinity, -Infinity or NaN, whose gap is an integer, and whose
    places are objects of numeric ``lat`` and ``lon``. Unknown fields are ignored. Ids are
    lower-cased; times become instants.
    """
    wire = F.from_json(F.col(payload_col), schemas.ALERT_WIRE_DDL, schemas.JSON_READ_OPTIONS)
    parsed = messages.select("*", F.inline(F.array(F.struct(wire.alias("_wire")))))
    w = F.col("_wire")
    typed = {
        "prev_timestamp": parse_wire_time(jf.string_value(w["prev_timestamp"])),
        "later_timestamp": parse_wire_time(jf.string_value(w["later_timestamp"])),
        "distance_between_trxns_KM": _measure(w["distance_between_trxns_KM"]),
        "millisecond_difference": _integer(w["millisecond_difference"]),
        "minutes_difference": _measure(w["minutes_difference"]),
        "KMH_required": _measure(w["KMH_required"]),
        "account_id": jf.string_value(w["account_id"]),
        "prev_transaction_id": _uuid(w["prev_transaction_id"]),
        "later_transaction_id": _uuid(w["later_transaction_id"]),
        "prev_transaction_location": _place(w["prev_transaction_location"]),
        "later_transaction_location": _place(w["later_transaction_location"]),
    }
    reason = F.when(
        ~jf.is_one_object(F.col(payload_col), w[schemas.CORRUPT_COLUMN]), F.lit("malformed_json")
    )
    for name, col in typed.items():
        reason = reason.when(col.isNull(), F.lit(f"bad_{name}"))
    staged = parsed.select(
        *[F.col(c) for c in messages.columns],
        reason.alias("reject_reason"),
        *[col.alias(name) for name, col in typed.items()],
    )
    ok = F.col("reject_reason").isNull()
    return staged.select(
        *[F.col(c) for c in messages.columns],
        *[F.when(ok, F.col(c)).alias(c) for c in schemas.ALERT_COLUMNS],
        F.col("reject_reason"),
    )


def valid_alerts(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNull()).select(
        "kafka_partition", "kafka_offset", *schemas.ALERT_COLUMNS
    )


def rejected_alerts(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "payload", "reject_reason"
    )
