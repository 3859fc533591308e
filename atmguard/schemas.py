"""Schemas of the raw topics, the typed transaction table and the alert table.

All times are instants (Spark ``TimestampType``); wire formats render them in UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

# A message as landed from a topic: partition, offset, producer key, raw value, append time.
RAW_MESSAGE = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("broker_time", T.TimestampType()),
    ]
)

AMOUNT = T.DecimalType(18, 2)

# The typed transaction: what a valid payload decodes to.
TRANSACTION = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("atm", T.StringType()),
        T.StructField("amount", AMOUNT),
        T.StructField("location", LOCATION),
        T.StructField("transaction_id", T.StringType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION.fields]

# The published alert, in the order of its fields on the wire.
ALERT = T.StructType(
    [
        T.StructField("prev_timestamp", T.TimestampType()),
        T.StructField("later_timestamp", T.TimestampType()),
        T.StructField("distance_between_trxns_KM", T.DoubleType()),
        T.StructField("millisecond_difference", T.LongType()),
        T.StructField("minutes_difference", T.DoubleType()),
        T.StructField("KMH_required", T.DoubleType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("prev_transaction_id", T.StringType()),
        T.StructField("later_transaction_id", T.StringType()),
        T.StructField("prev_transaction_location", LOCATION),
        T.StructField("later_transaction_location", LOCATION),
    ]
)

ALERT_COLUMNS = [f.name for f in ALERT.fields]

# Candidate pair columns: both members of a pair with every transaction field.
PAIR_COLUMNS = [
    "account_id",
    "prev_timestamp",
    "later_timestamp",
    "prev_transaction_id",
    "later_transaction_id",
    "prev_atm",
    "later_atm",
    "prev_amount",
    "later_amount",
    "prev_transaction_location",
    "later_transaction_location",
]

PAIR_KEY_COLUMNS = [
    "account_id",
    "prev_timestamp",
    "later_timestamp",
    "prev_transaction_id",
    "later_transaction_id",
]

# The decoder reads the declared fields of a payload and ignores every other field. Most are
# read as text (a number arrives as its JSON text, which the text patterns then accept or
# reject). ``account_id`` (and ``transaction_id`` with lenient ids) must be a JSON string; its
# text decides that unless it could also be the text of a number, boolean, object or array,
# in which case the member is read again as a variant. ``location`` is read as an object of two
# text members; a payload whose location is not an object fails that read as a whole, and is
# read again with ``location`` as text (``LOCATION_AS_TEXT``) to tell it from text that is not
# JSON at all, which ``_corrupt_record`` catches.
CORRUPT_COLUMN = "_corrupt_record"

LOCATION_AS_OBJECT = "struct<lat: string, lon: string>"
LOCATION_AS_TEXT = "string"


def transaction_wire_ddl(location: str = LOCATION_AS_OBJECT) -> str:
    return (
        "account_id string, timestamp string, atm string, amount string, "
        f"location {location}, transaction_id string, {CORRUPT_COLUMN} string"
    )


ALERT_WIRE_DDL = (
    "prev_timestamp variant, later_timestamp variant, distance_between_trxns_KM variant, "
    "millisecond_difference variant, minutes_difference variant, KMH_required variant, "
    "account_id variant, prev_transaction_id variant, later_transaction_id variant, "
    f"prev_transaction_location variant, later_transaction_location variant, {CORRUPT_COLUMN} string"
)

# Strict JSON: no single quotes, no bare NaN or Infinity.
JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}

# Times on the wire: whole seconds and a numeric offset.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss Z"

JSON_WRITE_OPTIONS = {
    "timestampFormat": WIRE_TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
