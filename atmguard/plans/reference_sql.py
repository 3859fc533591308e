"""Reference SQL (DuckDB dialect) stating what the batch queries return, over the tables
registered as views under their own names. The tests run these against DuckDB and compare
with the Spark jobs; they are specifications, not the implementation.
"""

from __future__ import annotations

# A decimal number as text, a UUID, and a wire time (date, time to the second, numeric offset).
_DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_UUID_RE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"


def _decoded(strict_ids: bool) -> str:
    txn_ok = (
        f"(txn_type = 'VARCHAR' AND regexp_matches(txn_text, '{_UUID_RE}'))"
        if strict_ids
        else "(txn_type = 'VARCHAR')"
    )
    return f"""
fields AS (
    SELECT m.*,
           coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS object_ok
    FROM atm_messages m
), typed AS (
    SELECT *,
           CASE WHEN object_ok THEN json_type(payload, '$.account_id') END AS acct_type,
           CASE WHEN object_ok THEN payload ->> '$.account_id' END AS acct_text,
           CASE WHEN object_ok THEN json_type(payload, '$.timestamp') END AS ts_type,
           CASE WHEN object_ok THEN payload ->> '$.timestamp' END AS ts_text,
           CASE WHEN object_ok THEN json_type(payload, '$.amount') END AS amount_type,
           CASE WHEN object_ok THEN payload ->> '$.amount' END AS amount_text,
           CASE WHEN object_ok THEN payload ->> '$.atm' END AS atm_text,
           CASE WHEN object_ok THEN json_type(payload, '$.location') END AS loc_type,
           CASE WHEN object_ok THEN json_type(payload, '$.location.lat') END AS lat_type,
           CASE WHEN object_ok THEN payload ->> '$.location.lat' END AS lat_text,
           CASE WHEN object_ok THEN json_type(payload, '$.location.lon') END AS lon_type,
           CASE WHEN object_ok THEN payload ->> '$.location.lon' END AS lon_text,
           CASE WHEN object_ok THEN json_type(payload, '$.transaction_id') END AS txn_type,
           CASE WHEN object_ok THEN payload ->> '$.transaction_id' END AS txn_text
    FROM fields
), checked AS (
    SELECT *,
           CASE WHEN ts_type = 'VARCHAR' AND regexp_matches(ts_text, '{_TIME_RE}')
                THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S %z') END AS ts_value,
           CASE WHEN amount_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                 AND regexp_matches(amount_text, '{_DECIMAL_RE}')
                THEN TRY_CAST(amount_text AS DECIMAL(18, 2)) END AS amount_value,
           CASE WHEN loc_type = 'OBJECT' AND lat_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                 AND regexp_matches(lat_text, '{_DECIMAL_RE}') AND isfinite(TRY_CAST(lat_text AS DOUBLE))
                THEN TRY_CAST(lat_text AS DOUBLE) END AS lat_value,
           CASE WHEN loc_type = 'OBJECT' AND lon_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                 AND regexp_matches(lon_text, '{_DECIMAL_RE}') AND isfinite(TRY_CAST(lon_text AS DOUBLE))
                THEN TRY_CAST(lon_text AS DOUBLE) END AS lon_value
    FROM typed
), decoded AS (
    SELECT *,
           CASE WHEN NOT object_ok THEN 'malformed_json'
                WHEN acct_type IS DISTINCT FROM 'VARCHAR' THEN 'missing_account'
                WHEN ts_value IS NULL THEN 'bad_timestamp'
                WHEN amount_type IS NOT NULL AND amount_type <> 'NULL' AND amount_value IS NULL THEN 'bad_amount'
                WHEN lat_value IS NULL OR lon_value IS NULL THEN 'bad_location'
                WHEN NOT coalesce({txn_ok}, false) THEN 'bad_transaction_id'
           END AS reject_reason
    FROM checked
), feed AS (
    SELECT kafka_partition, kafka_offset, broker_time,
           acct_text AS account_id,
           ts_value AS event_time,
           atm_text AS atm,
           amount_value AS amount,
           {{'lat': lat_value, 'lon': lon_value}} AS location,
           lower(txn_text) AS transaction_id
    FROM decoded
    WHERE reject_reason IS NULL
)"""


def _pairs(source: str, extra: str = "TRUE") -> str:
    return f"""
cand AS (
    SELECT p.account_id,
           p.event_time AS prev_timestamp,
           l.event_time AS later_timestamp,
           p.transaction_id AS prev_transaction_id,
           l.transaction_id AS later_transaction_id,
           p.atm AS prev_atm,
           l.atm AS later_atm,
           p.amount AS prev_amount,
           l.amount AS later_amount,
           p.location AS prev_transaction_location,
           l.location AS later_transaction_location
    FROM {source} p
    JOIN {source} l
      ON p.account_id = l.account_id
     AND l.event_time >= p.event_time
     AND l.event_time <= p.event_time + INTERVAL 10 MINUTE
    WHERE {extra}
), measured AS (
    SELECT *,
           least(greatest(
               pow(sin(radians(later_transaction_location.lat - prev_transaction_location.lat) / 2), 2)
             + cos(radians(prev_transaction_location.lat)) * cos(radians(later_transaction_location.lat))
               * pow(sin(radians(later_transaction_location.lon - prev_transaction_location.lon) / 2), 2),
             0.0), 1.0) AS a,
           epoch_ms(later_timestamp) - epoch_ms(prev_timestamp) AS ms
    FROM cand
), enriched AS (
    SELECT *,
           2 * 6367.0 * atan2(sqrt(a), sqrt(1.0 - a)) AS distance_between_trxns_KM,
           ms::BIGINT AS millisecond_difference,
           ms / 60000.0::DOUBLE AS minutes_difference
    FROM measured
), alerts_src AS (
    SELECT *,
           CASE WHEN millisecond_difference <> 0 THEN distance_between_trxns_KM / (minutes_difference / 60.0)
                WHEN distance_between_trxns_KM = 0 THEN 'NaN'::DOUBLE
                ELSE 'Infinity'::DOUBLE END AS KMH_required
    FROM enriched
)"""


_DIFFERENT = (
    "p.transaction_id <> l.transaction_id "
    "AND NOT (p.location.lat = l.location.lat AND p.location.lon = l.location.lon)"
)

_ALERT_SELECT = """
SELECT prev_timestamp, later_timestamp, distance_between_trxns_KM, millisecond_difference,
       minutes_difference, KMH_required, account_id, prev_transaction_id, later_transaction_id,
       prev_transaction_location, later_transaction_location
FROM alerts_src"""

_PAIR_SELECT = """
SELECT account_id, prev_timestamp, later_timestamp, prev_transaction_id, later_transaction_id,
       prev_atm, later_atm, prev_amount, later_amount,
       prev_transaction_location, later_transaction_location
FROM cand"""

_KEYS = "account_id, prev_timestamp, later_timestamp, prev_transaction_id, later_transaction_id"

FRAUD_ALERTS = "WITH " + _pairs("atm_history", _DIFFERENT) + _ALERT_SELECT

_PLACED = "placed AS (SELECT {what} FROM atm_history WHERE location.lat IS NOT NULL AND location.lon IS NOT NULL),"

FRAUD_CASES = (
    "WITH "
    + _PLACED.format(what="DISTINCT *")
    + _pairs("placed", _DIFFERENT)
    + """, members AS (
    SELECT account_id, prev_timestamp AS event_time, prev_transaction_id AS transaction_id, prev_atm AS atm,
           prev_amount AS amount, prev_transaction_location AS location, 1 AS first, distance_between_trxns_KM AS km
    FROM alerts_src
    UNION ALL
    SELECT account_id, later_timestamp, later_transaction_id, later_atm,
           later_amount, later_transaction_location, 0, distance_between_trxns_KM
    FROM alerts_src
), suspicious AS (
    SELECT account_id, event_time, transaction_id, atm, amount, location, sum(first) AS alerts, max(km) AS km
    FROM members GROUP BY ALL
), marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 10 MINUTE, true)::INT AS begins
    FROM suspicious WINDOW w AS (PARTITION BY account_id ORDER BY event_time)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY account_id ORDER BY event_time) AS number FROM marked
)
SELECT account_id, min(event_time) AS case_start, max(event_time) AS case_end, count(*) AS transactions,
       count(DISTINCT (location.lat + 0.0, location.lon + 0.0)) AS places, sum(alerts)::BIGINT AS alerts,
       max(km) AS max_distance_km, sum(amount) AS total_amount
FROM numbered GROUP BY account_id, number"""
)

COMPROMISE_POINTS = (
    "WITH "
    + _PLACED.format(what="*")
    + _pairs("placed", _DIFFERENT)
    + """, onsets AS (
    SELECT account_id, min(prev_timestamp) AS onset FROM alerts_src GROUP BY account_id
)
SELECT location.lat + 0.0 AS lat, location.lon + 0.0 AS lon, count(DISTINCT account_id) AS accounts,
       count(DISTINCT account_id) FILTER (event_time < onset) AS hit_accounts, hit_accounts / accounts AS hit_share
FROM placed LEFT JOIN onsets USING (account_id)
GROUP BY 1, 2 HAVING hit_accounts > 0"""
)

INTERVAL_SELF_JOIN = "WITH " + _pairs("atm_history") + _PAIR_SELECT

EXCLUDE_SAME_TRANSACTION = "WITH " + _pairs("atm_history", "p.transaction_id <> l.transaction_id") + _PAIR_SELECT

EXCLUDE_SAME_LOCATION = (
    "WITH "
    + _pairs("atm_history", "NOT (p.location.lat = l.location.lat AND p.location.lon = l.location.lon)")
    + _PAIR_SELECT
)

_VERDICT = """
SELECT {keys},
       CASE WHEN prev_transaction_id = later_transaction_id THEN 'same_transaction'
            WHEN prev_transaction_location.lat = later_transaction_location.lat
             AND prev_transaction_location.lon = later_transaction_location.lon THEN 'same_location'
            ELSE 'suspicious' END AS verdict
FROM cand""".format(keys=_KEYS)

PAIR_VERDICTS = "WITH " + _pairs("atm_history") + _VERDICT

PAIR_PROJECTION = (
    "WITH "
    + _pairs("atm_history")
    + f"\nSELECT {_KEYS}, prev_transaction_location, later_transaction_location FROM cand"
)

PAIR_DISTANCE_KM = "WITH " + _pairs("atm_history") + f"\nSELECT {_KEYS}, distance_between_trxns_KM FROM alerts_src"

PAIR_TIME_GAP = (
    "WITH " + _pairs("atm_history") + f"\nSELECT {_KEYS}, millisecond_difference, minutes_difference FROM alerts_src"
)

PAIR_REQUIRED_SPEED = (
    "WITH "
    + _pairs("atm_history", "p.transaction_id <> l.transaction_id")
    + f"\nSELECT {_KEYS}, distance_between_trxns_KM, minutes_difference, KMH_required FROM alerts_src"
)

INGEST_TRANSACTIONS = (
    "WITH "
    + _decoded(True)
    + """
SELECT kafka_partition, kafka_offset,
       CASE WHEN reject_reason IS NULL THEN acct_text END AS account_id,
       CASE WHEN reject_reason IS NULL THEN ts_value END AS event_time,
       CASE WHEN reject_reason IS NULL THEN atm_text END AS atm,
       CASE WHEN reject_reason IS NULL THEN amount_value END AS amount,
       CASE WHEN reject_reason IS NULL THEN {'lat': lat_value, 'lon': lon_value} END AS location,
       CASE WHEN reject_reason IS NULL THEN lower(txn_text) END AS transaction_id,
       reject_reason
FROM decoded"""
)

VALID_TRANSACTIONS = (
    "WITH " + _decoded(True) + "\nSELECT account_id, event_time, atm, amount, location, transaction_id FROM feed"
)

KEY_BY_ACCOUNT = (
    "WITH "
    + _decoded(True)
    + "\nSELECT account_id AS key, account_id, event_time, atm, amount, location, transaction_id FROM feed"
)

REJECTED_RECORDS = (
    "WITH "
    + _decoded(True)
    + "\nSELECT kafka_partition, kafka_offset, payload, reject_reason FROM decoded WHERE reject_reason IS NOT NULL"
)

EVENT_TIME = (
    "WITH "
    + _decoded(True)
    + "\nSELECT kafka_partition, kafka_offset, coalesce(ts_value, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS event_time"
    + "\nFROM decoded"
)

FRAUD_ALERTS_FROM_FEED = "WITH " + _decoded(True) + "," + _pairs("feed", _DIFFERENT) + _ALERT_SELECT

FRAUD_ALERTS_LENIENT_IDS = "WITH " + _decoded(False) + "," + _pairs("feed", _DIFFERENT) + _ALERT_SELECT

FRAUD_ALERTS_HISTORY_AND_FEED = (
    "WITH "
    + _decoded(True)
    + """, bag AS (
    SELECT account_id, event_time, atm, amount, location, transaction_id FROM atm_history
    UNION ALL
    SELECT account_id, event_time, atm, amount, location, transaction_id FROM feed
),"""
    + _pairs("bag", _DIFFERENT)
    + _ALERT_SELECT
)

PAIR_VERDICTS_OF_FEED = "WITH " + _decoded(True) + "," + _pairs("feed") + _VERDICT

BACKFILL_ALERTS_FOR_RANGE = (
    "SELECT * FROM (" + FRAUD_ALERTS + ") a\n"
    "WHERE later_timestamp >= TIMESTAMPTZ '2026-09-10 00:00:00+00'\n"
    "  AND later_timestamp < TIMESTAMPTZ '2026-09-20 00:00:00+00'"
)

LATE_RECORDS = (
    "WITH "
    + _decoded(True)
    + """, seen AS (
    SELECT *,
           max(event_time) OVER (ORDER BY broker_time
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS max_seen
    FROM feed
)
SELECT kafka_partition, kafka_offset, account_id, transaction_id, event_time, broker_time,
       ((epoch_us(max_seen) - epoch_us(event_time)) // 1000000)::BIGINT AS lateness_seconds
FROM seen
WHERE event_time < max_seen - INTERVAL 24 HOUR"""
)

STREAM_SOURCE = "SELECT kafka_partition, kafka_offset, msg_key, payload, broker_time FROM atm_messages"
