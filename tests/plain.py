"""Plain versions of the views of accounts and machines, row by row, for comparison."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations
from math import asin, cos, inf, isfinite, log, radians, sin, sqrt

WINDOW = dt.timedelta(minutes=10)


def km(p, q):
    (lat1, lon1), (lat2, lon2) = p, q
    a = sin(radians(lat2 - lat1) / 2) ** 2 + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) ** 2
    return 2 * 6367 * asin(min(1, sqrt(a)))


def place(row):
    return row.location.lat + 0.0, row.location.lon + 0.0


def different_rows(rows):
    return set(r for r in rows if isfinite(r.location.lat) and isfinite(r.location.lon))


def by_account(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.account_id].append(r)
    return found


def alerts(rows):
    for own in by_account(rows).values():
        for p in own:
            for q in own:
                if p.event_time <= q.event_time <= p.event_time + WINDOW and p.transaction_id != q.transaction_id and place(p) != place(q):
                    yield p, q


def groups(nodes, links):
    """The least node of each node's group."""
    first = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(first[a], first[b])
            changed |= first[a] != least or first[b] != least
            first[a] = first[b] = least
    return first


def fraud_rings(rows):
    suspicious = {r for pair in alerts(different_rows(rows)) for r in pair}
    there = defaultdict(list)
    for r in suspicious:
        there[place(r)].append(r)
    links = {
        tuple(sorted([p.account_id, q.account_id]))
        for own in there.values()
        for p, q in combinations(own, 2)
        if p.account_id != q.account_id and abs(p.event_time - q.event_time) <= WINDOW
    }
    ring = groups({r.account_id for r in suspicious}, links)
    sizes, degrees = Counter(ring.values()), Counter(a for link in links for a in link)
    return {(a, r, sizes[r], degrees[a]) for a, r in ring.items()}


def home_areas(rows, near=25.0, least=3):
    found = set()
    for account, own in by_account(different_rows(rows)).items():
        places = Counter(map(place, own))
        usual = [p for p in places if sum(n for q, n in places.items() if km(p, q) <= near) >= least]
        south = groups(usual, [(p, q) for p, q in combinations(usual, 2) if km(p, q) <= near])
        numbers = {p: i for i, p in enumerate(sorted(set(south.values())), 1)}
        for p, n in places.items():
            away, area = (0.0, numbers[south[p]]) if p in south else min(((km(p, q), numbers[south[q]]) for q in usual), default=(None, None))
            found.add((account, *p, n, area if away is not None and away <= near else None, away and round(away, 6)))
    return found


def rate_jumps(rows):
    rows = different_rows(rows)
    hour = lambda r: int(r.event_time.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    first, last = min(map(hour, rows)), max(map(hour, rows))
    hours, found = last - first + 1, {}
    part = lambda n, h: n * log(n / h) if n else 0.0
    there = defaultdict(Counter)
    for r in rows:
        there[place(r)][hour(r) - first] += 1
    for p, counts in there.items():
        total, a, scores = sum(counts.values()), 0, []
        for k in range(1, hours):
            a += counts[k - 1]
            scores.append((part(a, k) + part(total - a, hours - k) - part(total, hours), k, a))
        best = max(scores)[0]
        score, k, a = next(s for s in scores if s[0] >= best - 1e-6)
        found[p] = (total, (first + k) * 3600, round(a / k, 9), round((total - a) / (hours - k), 9), round(score, 6))
    return found


def alerts_near_machines(rows, near=5.0):
    rows = different_rows(rows)
    found = list(alerts(rows))
    out = set()
    for m in set(map(place, rows)):
        close = [p.account_id for p, q in found if km(m, place(p)) <= near or km(m, place(q)) <= near]
        out.add((*m, len(close), len(set(close))))
    return out


def last_known(row, others):
    """The transaction before ``row`` among ``others`` of its account: time, id and place."""
    earlier = [r for r in others if r.event_time < row.event_time and r.transaction_id != row.transaction_id]
    if not earlier:
        return None
    last = max(r.event_time for r in earlier)
    return (last, *min((r.transaction_id, place(r)) for r in earlier if r.event_time == last))


def is_quantile(value, amounts, q, error=0.001):
    n = len(amounts)
    below, upto = sum(a < value for a in amounts) / n, sum(a <= value for a in amounts) / n
    return value in amounts and below <= q + error and upto >= q - error and value != inf
