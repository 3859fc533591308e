"""Ingest cases: each changes the base payload and expects a reject reason or a clean row."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest
from builders import messages, payload
from pyspark.sql import functions as F

from atmguard.functions import jsonfields
from atmguard.operators import decode

BASE = payload()
BASE_ROW = (
    "acct-1",
    dt.datetime(2024, 3, 1, 10, 0),
    "Site A",
    decimal.Decimal("60.00"),
    (50.0, -2.0),
    "00000000-0000-4000-8000-00000000000a",
)

# (name, payload, expected reason or None). Payloads are made up for the tests, some damaged
# on purpose.
CASES = [
    ("null", None, "malformed_json"),
    ("empty", "", "malformed_json"),
    ("cut_short", BASE[:40], "malformed_json"),
    ("json_null", "null", "malformed_json"),
    ("json_array", "[" + BASE + "]", "malformed_json"),
    ("log_line", "2026-10-07 ERROR relay timeout", "malformed_json"),
    ("trailing_text", BASE + " trailing", "malformed_json"),
    ("two_objects", BASE + BASE, "malformed_json"),
    ("two_elements", BASE + "," + BASE, "malformed_json"),
    ("text_with_brace_behind", BASE + " oops }", "malformed_json"),
    ("closes_the_array", BASE + "]]}", "malformed_json"),
    ("closes_the_array_with_text", BASE + "]] oops }", "malformed_json"),
    ("brace_in_text_and_behind", payload(atm="{") + " }", "malformed_json"),
    ("no_location_and_brace_behind", '{"account_id": "a"} }', "malformed_json"),
    ("closed_brackets_between", BASE + "],[" + BASE, "malformed_json"),
    ("line_break_after_id", payload(transaction_id="00000000-0000-4000-8000-00000000000a\n"), "bad_transaction_id"),
    ("line_break_after_lat", payload(location={"lat": "50.0\n", "lon": "-2.0"}), "bad_location"),
    ("line_break_after_amount", payload(amount="60\n"), "bad_amount"),
    ("line_break_after_time", payload(timestamp="2024-03-01 10:00:00 +0000\n"), "bad_timestamp"),
    ("no_account", payload(account_id=None), "missing_account"),
    ("null_account", BASE.replace('"acct-1"', "null"), "missing_account"),
    ("numeric_account", BASE.replace('"acct-1"', "123"), "missing_account"),
    ("no_timestamp", payload(timestamp=None), "bad_timestamp"),
    ("word_timestamp", payload(timestamp="yesterday"), "bad_timestamp"),
    ("feb_30", payload(timestamp="2024-02-30 10:00:00 +0000"), "bad_timestamp"),
    ("month_13", payload(timestamp="2024-13-01 10:00:00 +0000"), "bad_timestamp"),
    ("epoch_number", payload(timestamp=1709287200000), "bad_timestamp"),
    ("iso_timestamp", payload(timestamp="2024-03-01T10:00:00Z"), "bad_timestamp"),
    ("fractional_seconds", payload(timestamp="2024-03-01 10:00:00.250 +0000"), "bad_timestamp"),
    ("lots", payload(amount="lots"), "bad_amount"),
    ("pounds", payload(amount="£50"), "bad_amount"),
    ("thousands", payload(amount="1,000.00"), "bad_amount"),
    ("empty_amount", payload(amount=""), "bad_amount"),
    ("no_location", payload(location=None), "bad_location"),
    ("no_lat", payload(location={"lon": "-2.0"}), "bad_location"),
    ("north", payload(location={"lat": "north", "lon": "-2.0"}), "bad_location"),
    ("nan", payload(location={"lat": "NaN", "lon": "-2.0"}), "bad_location"),
    ("infinity", payload(location={"lat": "50.0", "lon": "Infinity"}), "bad_location"),
    ("location_string", payload(location="50.0,-2.0"), "bad_location"),
    ("null_lat", BASE.replace('"lat": "50.0"', '"lat": null'), "bad_location"),
    ("no_id", payload(transaction_id=None), "bad_transaction_id"),
    ("prefixed_id", payload(transaction_id="xxx00000000-0000-4000-8000-00000000000a"), "bad_transaction_id"),
    ("id_extra", payload(transaction_id="00000000-0000-4000-8000-00000000000a-extra"), "bad_transaction_id"),
    ("id_no_dashes", payload(transaction_id="00000000000040008000000000000000a"), "bad_transaction_id"),
    ("two_failures", payload(account_id=None, amount="lots"), "missing_account"),
]

SAME_AS_BASE = [
    ("unknown_top", json.dumps({**json.loads(BASE), "channel": "contactless", "tags": ["a"]})),
    ("unknown_nested", payload(location={"lat": "50.0", "lon": "-2.0", "accuracy_m": 30})),
    ("bare_coordinates", payload(location={"lat": 50.0, "lon": -2})),
    ("trailing_zero", payload(location={"lat": "50.00", "lon": "-2.0"})),
    ("upper_id", payload(transaction_id="00000000-0000-4000-8000-00000000000A")),
    ("offset", payload(timestamp="2024-03-01 11:00:00 +0100")),
    ("quoted_amount", payload(amount="60")),
    ("braces_in_text", json.dumps({**json.loads(BASE), "note": "}{}"})),
    ("compact", BASE.replace(": ", ":").replace(", ", ",")),
    ("padded", "  " + BASE + "\n"),
]


def test_a_plain_message_is_not_read_again_to_see_that_it_is_one_object(spark):
    """The test fails if the message were read as an element of an array: the second reading is made to raise an error."""
    again = {rest: F.raise_error(F.lit(f"read again {rest}")).cast("int") for rest in ("", ",0")}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jsonfields, "_elements", lambda payload, rest: again[rest])
        rows = decode.decode_transactions(messages(spark, [BASE, payload(amount=None)]))
        assert [r.reject_reason for r in rows.collect()] == [None, None]


@pytest.fixture(scope="module")
def decoded(spark):
    payloads = [p for _, p, _ in CASES] + [p for _, p in SAME_AS_BASE] + [payload(atm=None, amount=None)]
    rows = decode.decode_transactions(messages(spark, payloads)).orderBy("kafka_offset").collect()
    return rows


def test_reject_reasons(decoded):
    for i, (name, _, reason) in enumerate(CASES):
        assert decoded[i].reject_reason == reason, name
        if reason is not None:
            assert decoded[i].account_id is None and decoded[i].location is None, name


def test_valid_variants_equal_the_base_row(decoded):
    start = len(CASES)
    for j, (name, _) in enumerate(SAME_AS_BASE):
        r = decoded[start + j]
        assert r.reject_reason is None, name
        got = (r.account_id, r.event_time, r.atm, r.amount, tuple(r.location), r.transaction_id)
        assert got == BASE_ROW, name


def test_missing_atm_and_amount_are_nulls(decoded):
    r = decoded[-1]
    assert r.reject_reason is None
    assert r.atm is None and r.amount is None


def test_valid_plus_rejected_equals_input(spark):
    msgs = messages(spark, [p for _, p, _ in CASES] + [p for _, p in SAME_AS_BASE])
    d = decode.decode_transactions(msgs)
    assert decode.valid_transactions(d).count() + decode.rejected_records(d).count() == msgs.count()


def test_lenient_ids_keep_any_string(spark):
    msgs = messages(spark, [payload(transaction_id="xxx-ABC"), payload(transaction_id=""), payload(transaction_id=None)])
    rows = decode.decode_transactions(msgs, strict_ids=False).orderBy("kafka_offset").collect()
    assert [r.transaction_id for r in rows] == ["xxx-abc", "", None]
    assert [r.reject_reason for r in rows] == [None, None, "bad_transaction_id"]


def test_event_time_falls_back_to_epoch_zero(spark):
    msgs = messages(spark, [BASE, None, payload(timestamp=1709287200000), payload(amount="lots")])
    rows = decode.payload_event_time(msgs).orderBy("kafka_offset").collect()
    epoch = dt.datetime(1970, 1, 1)
    assert [r.event_time for r in rows] == [BASE_ROW[1], epoch, epoch, BASE_ROW[1]]


def test_accounts_are_kept_as_written(spark):
    msgs = messages(spark, [payload(account_id="A1"), payload(account_id="a1 "), payload(account_id="a1")])
    rows = decode.key_by_account(decode.valid_transactions(decode.decode_transactions(msgs))).collect()
    assert sorted(r.key for r in rows) == ["A1", "a1", "a1 "]
    assert all(r.key == r.account_id for r in rows)


def test_parse_is_not_copied_into_filters(spark):
    # The reject-reason filter must test computed columns, never re-run the JSON reads.
    d = decode.valid_transactions(decode.decode_transactions(messages(spark, [BASE])))
    plan = d._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters and not any("from_json" in line for line in filters)


def test_long_amounts_are_exact(spark):
    bare = BASE.replace('"amount": 60', '"amount": 1234567890123456.78')
    quoted = payload(amount="-1234567890123456.785")
    found = [r.amount for r in decode.decode_transactions(messages(spark, [bare, quoted])).orderBy("kafka_offset").collect()]
    assert found == [decimal.Decimal("1234567890123456.78"), decimal.Decimal("-1234567890123456.79")]


@pytest.mark.parametrize("quote", ["", '"'])
def test_amounts_are_rounded_from_their_own_digits(spark, quote):
    amounts = {
        "999999999999999.99": "999999999999999.99",
        "9999999999999999.99": "9999999999999999.99",
        "9999999999999999.994": "9999999999999999.99",
        "9999999999999999.995": None,
        "0.00499999999999999999999": "0.00",
        "0.005": "0.01",
        "-1.005": "-1.01",
        "5e-3": "0.01",
        "1e400": None,
        "123456789.125": "123456789.13",
        "12345678901234567": None,
    }
    texts = [BASE.replace('"amount": 60', f'"x": {{"amount": 7}}, "amount": {quote}{a}{quote}') for a in amounts]
    rows = decode.decode_transactions(messages(spark, texts)).orderBy("kafka_offset").collect()
    assert [r.amount for r in rows] == [a and decimal.Decimal(a) for a in amounts.values()]
    assert [r.reject_reason for r in rows] == [None if a else "bad_amount" for a in amounts.values()]


def test_columns_that_nobody_reads_are_dropped_before_decoding_ends(spark):
    """The payload is long and would otherwise be copied with every decoded row."""
    decoded = decode.decode_transactions(messages(spark, [BASE])).select("account_id")
    typed = next(line for line in decoded._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate inline" in line)
    assert "object_ok" in typed and "payload" not in typed


@pytest.mark.parametrize(
    "text,whole",
    [
        ('{"a": {"b": 1}}', True),
        (' \n{"a": {"b": 1}}\t', True),
        ('{"a": {"b": 1}, "c": {}}', True),
        ('{"a": {"b": 1}} {}', False),
        ('{"a": {"b": 1}}, 2', False),
        ('{"a": {"b": 1}}]}', False),
    ],
)
def test_one_object_with_nothing_beside_it(spark, text, whole):
    row = spark.createDataFrame([(text,)], "payload string").select(
        jsonfields.is_one_object(F.col("payload"), F.lit(None).cast("string"), F.lit("read")).alias("whole")
    ).first()
    assert row.whole is whole
