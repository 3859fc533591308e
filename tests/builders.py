"""Small invented inputs for the tests: transactions, raw messages and sites."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from atmguard import schemas

# Sites as (lat, lon) in degrees, made up for the tests.
SITES = {
    "A": (50.0, -2.0),
    "B": (51.0, -2.0),
    "C": (52.0, -2.0),
    "D": (50.00001, -2.0),
    "E": (0.0, 179.5),
    "F": (0.0, -179.5),
}

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def txn_id(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def at(clock: str) -> dt.datetime:
    h, m, s = (int(x) for x in clock.split(":"))
    return DAY.replace(hour=h, minute=m, second=s)


def transactions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (account, id number, "HH:MM:SS", site letter or (lat, lon))."""
    data = []
    for account, n, clock, site in rows:
        lat, lon = SITES[site] if isinstance(site, str) else site
        data.append((account, at(clock), "ATM", None, (float(lat), float(lon)), txn_id(n)))
    return spark.createDataFrame(data, schemas.TRANSACTION)


def payload(**changes) -> str:
    """The base wire payload of the ingest cases with fields replaced (None removes one)."""
    base = {
        "account_id": "acct-1",
        "timestamp": "2024-03-01 10:00:00 +0000",
        "atm": "Site A",
        "amount": 60,
        "location": {"lat": "50.0", "lon": "-2.0"},
        "transaction_id": "00000000-0000-4000-8000-00000000000a",
    }
    for key, value in changes.items():
        if value is None:
            base.pop(key, None)
        else:
            base[key] = value
    return json.dumps(base)


def messages(spark: SparkSession, payloads: list[str | None], start_offset: int = 0) -> DataFrame:
    rows = [
        (0, start_offset + i, None, p, DAY + dt.timedelta(seconds=start_offset + i))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, schemas.RAW_MESSAGE)
