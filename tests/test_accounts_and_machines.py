"""Views of accounts and machines against plain versions, on the smallest tables and on invented rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import plain
import pytest
from builders import DAY, txn_id

from atmguard import schemas
from atmguard.operators import areas, components, last_place, machines, rings
from atmguard.plans import feed_job, profiles
from atmguard.sources import tables


def _invented(spark, n=400, seed=3):
    """Rows of few accounts at few places, some around longitude 180 and the poles, with repeats and odd places."""
    rng = random.Random(seed)
    spots = [(0.0, 179.99), (0.01, -179.99), (-0.0, 180.0), (89.99, 10.0), (89.98, -170.0), (-90.0, 0.0), (-89.97, 90.0), (50.0, 1.0), (50.1, 1.1), (50.2, 1.3), (50.0, -0.0), (50.0, 0.0)]
    rows = []
    for _ in range(n):
        when = DAY + dt.timedelta(minutes=rng.randrange(3000), seconds=rng.choice([0, 0, 30]))
        rows.append((f"a{rng.randrange(12)}", when, rng.choice(["X", None]), None, rng.choice(spots), txn_id(rng.randrange(150))))
    odd = [("a1", DAY, None, None, (float("nan"), 1.0), txn_id(1)), ("a1", DAY, None, None, (1.0, float("inf")), txn_id(2))]
    return spark.createDataFrame([*rows, *rows[:20], *odd], schemas.TRANSACTION)


@pytest.fixture(scope="module", params=["invented", "sf0.001", "odd"])
def history(request, spark, data_root):
    if request.param == "invented":
        return _invented(spark).cache()
    return tables.read_history(spark, os.path.join(data_root, request.param)).limit(3000).cache()


def test_fraud_rings(history):
    assert set(map(tuple, rings.fraud_rings(history).collect())) == plain.fraud_rings(history.collect())


def test_home_areas(history):
    found = {(r.account_id, r.lat, r.lon, r.transactions, r.area, r.km_from_usual and round(r.km_from_usual, 6)) for r in areas.home_areas(history).collect()}
    assert found == plain.home_areas(history.collect())


def test_rate_jumps(history):
    found = machines.rate_jumps(history).withColumn("change_time", machines.F.unix_seconds("change_time")).collect()
    found = {(r.lat, r.lon): (r.transactions, r.change_time, round(r.hourly_before, 9), round(r.hourly_after, 9), round(r.score, 6)) for r in found}
    assert found == plain.rate_jumps(history.collect())


def test_alerts_near_machines(history):
    assert set(map(tuple, machines.alerts_near_machines(history).collect())) == plain.alerts_near_machines(history.collect())


def test_last_known_places(history):
    live, known = history.filter("hash(transaction_id, event_time) % 3 = 0"), history.filter("hash(transaction_id, event_time) % 3 != 0")
    others = plain.by_account([*live.collect(), *plain.different_rows(known.collect())])
    found = last_place.last_known_places(live, known).collect()
    assert len(found) == live.count()
    for r in found:
        want = plain.last_known(r, others[r.account_id])
        got = r.prev_timestamp and (r.prev_timestamp, r.prev_transaction_id, tuple(r.prev_transaction_location))
        assert got == want, r
        if want:
            minutes = (r.event_time - want[0]).total_seconds() / 60
            distance = plain.km(plain.place(r), want[2])
            assert (r.minutes_difference, r.distance_between_trxns_KM) == pytest.approx((minutes, distance), abs=1e-6, nan_ok=True)
            assert r.KMH_required == pytest.approx(distance / minutes * 60, abs=1e-5, nan_ok=True)
        else:
            assert r.KMH_required is r.minutes_difference is r.distance_between_trxns_KM is None


def test_last_place_is_found_behind_repeats_of_the_same_transaction(spark):
    at = lambda minutes: DAY + dt.timedelta(minutes=minutes)
    rows = [("a", at(-3000), None, None, (1.0, 1.0), txn_id(1))] + [("a", at(i * 700), None, None, (2.0, 2.0), txn_id(2)) for i in range(6)]
    table = spark.createDataFrame(rows, schemas.TRANSACTION)
    found = last_place.last_known_places(table, table.limit(0)).orderBy("event_time").collect()
    assert [r.prev_transaction_id for r in found] == [None, *[txn_id(1)] * 6]


def test_last_place_is_found_months_before(spark):
    rng = random.Random(5)
    when = lambda: DAY + dt.timedelta(days=rng.randrange(400), minutes=rng.choice([0, 0, 1]))
    rows = [(f"a{rng.randrange(5)}", when(), None, None, (rng.choice([1.0, 2.0]), 0.0), txn_id(rng.choice([1, 1, 1, 2, 3]))) for _ in range(120)]
    live, known = (spark.createDataFrame(part, schemas.TRANSACTION) for part in (rows[:60], rows[60:]))
    others = plain.by_account([*live.collect(), *known.collect()])
    for r in last_place.last_known_places(live, known).collect():
        got = r.prev_timestamp and (r.prev_timestamp, r.prev_transaction_id, tuple(r.prev_transaction_location))
        assert got == plain.last_known(r, others[r.account_id]), r


def test_last_place_shuffles_transactions_only_to_their_account_and_period(spark):
    table = _invented(spark)
    found = last_place.last_known_places(table, table)
    assert found.inputFiles() == []  # nothing is stored on the way, so the plan has every shuffle
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Once for the search, once for what each period leaves behind; then these ends, by account and back.
    assert plan.count("Exchange hashpartitioning") == 4


def test_every_valid_message_has_a_row(spark, data_root):
    base = os.path.join(data_root, "odd")
    found = feed_job.last_known_place(spark, base)
    assert found.count() == feed_job.valid_transactions(spark, base).count()
    assert found.filter("prev_timestamp IS NOT NULL").count() > 0


def test_no_rows_give_no_rows(spark):
    none = spark.createDataFrame([], schemas.TRANSACTION)
    for view in (rings.fraud_rings, areas.home_areas, machines.rate_jumps, machines.alerts_near_machines):
        assert view(none).count() == 0
    assert last_place.last_known_places(none, none).count() == 0


@pytest.mark.parametrize("view", [areas.home_areas, rings.fraud_rings])
def test_no_table_is_sent_whole_to_the_driver(spark, view):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        assert view(_invented(spark)).count() > 0
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_long_chains_are_one_group(spark):
    links = spark.createDataFrame([(f"n{i:03}", f"n{i + 1:03}") for i in range(100)] + [("x", "y"), ("z", "z")], "a string, b string")
    found = {r.node: r.first for r in components.first_linked(links).collect()}
    assert found == {f"n{i:03}": "n000" for i in range(101)} | {"x": "x", "y": "x"}


@pytest.mark.parametrize("days", [(10, 19), (1, 30), (12, 12)])
def test_amount_profile_of_any_range(spark, data_root, days):
    first, last = (dt.date(2026, 9, d) for d in days)
    base = os.path.join(data_root, "sf0.01")
    amounts = {}
    for r in tables.read_history(spark, base).filter("amount IS NOT NULL").collect():
        if first <= r.event_time.date() <= last:
            amounts.setdefault(r.atm, []).append(r.amount)
    found = {r.atm: r for r in profiles.amount_profile(spark, base, first, last).collect()}
    assert found.keys() == amounts.keys()
    for atm, r in found.items():
        assert r.transactions == len(amounts[atm])
        assert all(plain.is_quantile(r[name], amounts[atm], q) for name, q in profiles.QUANTILES.items())


def test_days_are_summarized_one_by_one(spark, data_root, work_dir):
    history = tables.read_history(spark, os.path.join(data_root, "sf0.01"))
    midnight = lambda day: dt.datetime(2026, 9, day, tzinfo=dt.timezone.utc)
    for day in (1, 2, 3):
        profiles.summarize_days(history, f"{work_dir}/days", midnight(day), midnight(day + 1))
    profiles.summarize_days(history, f"{work_dir}/all")
    sides = [profiles.profile_days(spark, f"{work_dir}/{t}", dt.date(2026, 9, 1), dt.date(2026, 9, 3)) for t in ("days", "all")]
    assert sides[0].exceptAll(sides[1]).count() == sides[1].exceptAll(sides[0]).count() == 0


def test_large_amounts_stay_within_the_error(spark):
    rows = spark.range(300_000).selectExpr("'X' AS atm", "timestamp_seconds(1788307200 + id * 7) AS event_time", "CAST(id * 7919 % 300000 / 100 AS DECIMAL(18,2)) AS amount")
    folder = profiles.run_folder(spark, "amounts-test")
    profiles.summarize_days(rows, folder)
    r = profiles.profile_days(spark, folder, dt.date(2026, 1, 1), dt.date(2027, 1, 1)).first()
    assert [float(r[name]) / 3000 for name in profiles.QUANTILES] == pytest.approx(list(profiles.QUANTILES.values()), abs=0.001)
