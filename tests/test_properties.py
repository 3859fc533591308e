"""Property: the bucketed self-join gives exactly the pairs of a brute-force comparison."""

from __future__ import annotations

import collections
import datetime as dt

from builders import DAY
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from atmguard import schemas
from atmguard.operators import pairs

NAIVE_DAY = DAY.replace(tzinfo=None)

row = st.tuples(
    st.sampled_from(["a", "b", "A", "a "]),
    st.integers(min_value=-3600, max_value=3600),
    st.integers(min_value=0, max_value=4),
    st.sampled_from([(50.0, -2.0), (51.0, -2.0), (0.0, 0.0), (-0.0, 0.0)]),
)


def brute_force(rows):
    out = collections.Counter()
    for p in rows:
        for q in rows:
            if p[0] == q[0] and p[1] <= q[1] <= p[1] + 600_000 and p[2] != q[2] and p[3] != q[3]:
                out[(p[0], p[2], q[2], p[1], q[1])] += 1
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=14))
def test_bucketed_join_equals_brute_force(spark, rows):
    # Times in milliseconds around a bucket boundary; ids are small integers.
    typed = [
        (acct, DAY + dt.timedelta(milliseconds=ms * 250), "ATM", None, loc, f"id-{n}")
        for acct, ms, n, loc in rows
    ]
    df = spark.createDataFrame(typed, schemas.TRANSACTION)
    got = collections.Counter(
        (r.account_id, int(r.prev_transaction_id[3:]), int(r.later_transaction_id[3:]),
         round((r.prev_timestamp - NAIVE_DAY).total_seconds() * 1000), round((r.later_timestamp - NAIVE_DAY).total_seconds() * 1000))
        for r in pairs.fraud_alerts(df).collect()
    )
    expected = brute_force([(acct, ms * 250, n, (loc[0] + 0.0, loc[1] + 0.0)) for acct, ms, n, loc in rows])
    assert got == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=14), st.integers(min_value=1, max_value=3))
def test_split_hot_cells_give_the_same_pairs(spark, rows, hot_cell_rows):
    # Every row is copied twice so that cells made of copies get split as well.
    typed = [
        (acct, DAY + dt.timedelta(milliseconds=ms * 250), "ATM", None, loc, f"id-{n}")
        for acct, ms, n, loc in rows + rows
    ]
    df = spark.createDataFrame(typed, schemas.TRANSACTION)
    def bag(hot):
        return collections.Counter(
            (r.account_id, r.prev_transaction_id, r.later_transaction_id, r.prev_timestamp, r.later_timestamp)
            for r in pairs.candidate_pairs(df, hot_cell_rows=hot).collect()
        )
    assert bag(hot_cell_rows) == bag(None)
