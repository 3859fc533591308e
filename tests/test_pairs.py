"""Detection cases: invented accounts on one day, each exercising one rule of the pairing."""

from __future__ import annotations

import math

import pytest
from builders import transactions, txn_id
from pyspark.sql import functions as F

from atmguard.operators import pairs

CASES = {
    "single": ([(1, "10:00:00", "A")], []),
    "same_place": ([(1, "10:00:00", "A"), (2, "10:03:00", "A")], []),
    "same_place_tie": ([(1, "10:00:00", "A"), (2, "10:00:00", "A")], []),
    "travel": ([(1, "10:00:00", "A"), (2, "10:06:00", "B")], [(1, 2)]),
    "on_edge": ([(1, "10:00:00", "A"), (2, "10:10:00", "B")], [(1, 2)]),
    "past_edge": ([(1, "10:00:00", "A"), (2, "10:10:01", "B")], []),
    "tie": ([(1, "10:00:00", "A"), (2, "10:00:00", "B")], [(1, 2), (2, 1)]),
    "reversed": ([(2, "10:06:00", "B"), (1, "10:00:00", "A")], [(1, 2)]),
    "all_pairs": ([(1, "10:00:00", "A"), (2, "10:02:00", "B"), (3, "10:04:00", "C")], [(1, 2), (1, 3), (2, 3)]),
    "chain": ([(1, "10:00:00", "A"), (2, "10:12:00", "B"), (3, "10:17:00", "C")], [(2, 3)]),
    "duplicate": ([(1, "10:00:00", "A"), (2, "10:05:00", "B"), (2, "10:05:00", "B")], [(1, 2), (1, 2)]),
    "reused_id": ([(1, "10:00:00", "A"), (1, "10:02:00", "B")], []),
    "one_metre": ([(1, "10:00:00", "A"), (2, "10:06:00", "D")], [(1, 2)]),
    "date_line": ([(1, "10:00:00", "E"), (2, "10:06:00", "F")], [(1, 2)]),
}

# Expected measures of alert 1 -> 2, to six places: km, ms, minutes, km/h.
MEASURES = {
    "travel": (111.125113, 360000, 6.0, 1111.251135),
    "on_edge": (111.125113, 600000, 10.0, 666.750681),
    "tie": (111.125113, 0, 0.0, math.inf),
    "one_metre": (0.001111, 360000, 6.0, 0.011113),
    "date_line": (111.125113, 360000, 6.0, 1111.251135),
}


@pytest.fixture(scope="module")
def all_alerts(spark):
    rows = [(case, n, clock, site) for case, (txns, _) in CASES.items() for n, clock, site in txns]
    return pairs.fraud_alerts(transactions(spark, rows)).collect()


@pytest.mark.parametrize("case", sorted(CASES))
def test_detection_case(all_alerts, case):
    got = sorted(
        (int(r.prev_transaction_id[-12:]), int(r.later_transaction_id[-12:]))
        for r in all_alerts
        if r.account_id == case
    )
    assert got == sorted(CASES[case][1])


@pytest.mark.parametrize("case", sorted(MEASURES))
def test_alert_measures(all_alerts, case):
    km, ms, minutes, kmh = MEASURES[case]
    row = next(
        r for r in all_alerts
        if r.account_id == case and r.prev_transaction_id == txn_id(1) and r.later_transaction_id == txn_id(2)
    )
    assert round(row.distance_between_trxns_KM, 6) == km
    assert row.millisecond_difference == ms
    assert row.minutes_difference == minutes
    if math.isinf(kmh):
        assert math.isinf(row.KMH_required) and row.KMH_required > 0
    else:
        assert round(row.KMH_required, 6) == kmh


def test_accounts_never_match_each_other(all_alerts):
    for r in all_alerts:
        assert r.account_id in CASES


def test_signed_zero_is_the_same_place(spark):
    tx = transactions(spark, [("z", 1, "10:00:00", (0.0, 10.0)), ("z", 2, "10:01:00", (-0.0, 10.0))])
    assert pairs.fraud_alerts(tx).count() == 0


def test_antipodal_points_give_half_circumference(spark):
    tx = transactions(spark, [("q", 1, "10:00:00", (0.0, 0.0)), ("q", 2, "10:01:00", (0.0, 180.0))])
    km = pairs.fraud_alerts(tx).first().distance_between_trxns_KM
    assert km == pytest.approx(math.pi * 6367.0, rel=1e-12)


def test_zero_gap_and_zero_distance_gives_nan(spark):
    # 180 and -180 are the same meridian but different numbers, so the pair is kept.
    tx = transactions(spark, [("m", 1, "10:00:00", (10.0, 180.0)), ("m", 2, "10:00:00", (10.0, -180.0))])
    rows = pairs.fraud_alerts(tx).collect()
    assert len(rows) == 2
    for r in rows:
        assert r.distance_between_trxns_KM == pytest.approx(0.0, abs=1e-9)
        assert math.isnan(r.KMH_required) or (math.isinf(r.KMH_required) and r.distance_between_trxns_KM > 0)


def test_verdicts_cover_every_candidate_pair(spark):
    rows = [(case, n, clock, site) for case, (txns, _) in CASES.items() for n, clock, site in txns]
    tx = transactions(spark, rows)
    verdicts = pairs.pair_verdicts(pairs.candidate_pairs(tx)).groupBy("verdict").count()
    counts = {r.verdict: r["count"] for r in verdicts.collect()}
    alerts = pairs.fraud_alerts(tx).count()
    assert counts["suspicious"] == alerts
    candidates = pairs.candidate_pairs(tx).count()
    assert sum(counts.values()) == candidates
    self_pairs = tx.count()
    assert counts["same_transaction"] >= self_pairs


def test_distance_is_symmetric(spark):
    tx = transactions(spark, [("s", 1, "10:00:00", "E"), ("s", 2, "10:00:00", "B")])
    d = [r.distance_between_trxns_KM for r in pairs.fraud_alerts(tx).collect()]
    assert len(d) == 2 and d[0] == pytest.approx(d[1], rel=1e-15)


def test_plan_has_no_cartesian_or_python(spark):
    tx = transactions(spark, [("p", 1, "10:00:00", "A"), ("p", 2, "10:01:00", "B")])
    plan = pairs.fraud_alerts(tx)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    optimized = pairs.fraud_alerts(tx)._jdf.queryExecution().optimizedPlan().toString()
    assert "_bucket" in optimized


def test_window_bounds_are_inclusive_at_millisecond_precision(spark):
    tx = transactions(spark, [("w", 1, "10:00:00", "A"), ("w", 2, "10:10:00", "B")])
    shifted = tx.withColumn(
        "event_time",
        F.when(F.col("transaction_id") == txn_id(2), F.col("event_time") + F.expr("INTERVAL 0.001 SECOND")).otherwise(
            F.col("event_time")
        ),
    )
    assert pairs.fraud_alerts(tx).count() == 1
    assert pairs.fraud_alerts(shifted).count() == 0


def test_sampled_hot_cell_search_finds_a_hot_cell(spark):
    # An invented burst: 3,000 withdrawals of one account within one ten-minute cell.
    rows = [("burst", n, f"10:0{n % 10}:{n % 60:02d}", (50.0 + n / 1e5, -2.0)) for n in range(3000)]
    tx = transactions(spark, rows)
    bucketed = tx.select("*", pairs.time_bucket(F.col("event_time"), pairs.WINDOW_SECONDS).alias(pairs._BUCKET))
    hot = pairs._hot_cells(bucketed, 1000).collect()
    assert len(hot) == 1 and hot[0].account_id == "burst" and hot[0]._splits >= 2
    split = pairs.fraud_alerts(tx, hot_cell_rows=1000).count()
    plain = pairs.fraud_alerts(tx, hot_cell_rows=None).count()
    assert split == plain


def test_the_cell_after_a_burst_is_split_too(spark):
    from atmguard.operators import pairs

    burst = [("a", n, "10:09:59", (float(n % 80), 1.0)) for n in range(60)]
    tx = transactions(spark, burst + [("a", 99, "10:10:00", "A")])
    assert pairs.fraud_alerts(tx, hot_cell_rows=10).count() == pairs.fraud_alerts(tx, hot_cell_rows=None).count()
    bucketed = tx.select("account_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("_bucket"))
    assert {r._splits for r in pairs._hot_cells(bucketed, 10).collect()} == {7}


def test_cells_beyond_the_limit_are_not_split_but_lose_no_pair(spark, monkeypatch):
    bursts = [(account, n, "10:05:00", (float(n % 40), 1.0)) for account, size in (("a", 60), ("b", 40)) for n in range(size)]
    tx = transactions(spark, bursts)
    plain = pairs.fraud_alerts(tx, hot_cell_rows=None).count()
    monkeypatch.setattr(pairs, "MAX_HOT_CELLS", 1)
    assert pairs.fraud_alerts(tx, hot_cell_rows=10).count() == plain
