"""Quality rules, collocations and clusters against plain versions, on small inputs made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import comb, floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from atmguard.llm import centroids, collocations, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "One", "a b a b a b", "x y z\x85 \x1f q", "Zoë's. Café; été!\r\nÉté\x0bB", "# *$ %&|<> ###", "l\n l\nl\n\n\nl", "very " * 9000]


def _texts(seed, n, words=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)]
    return ["".join(w + rng.choice("     .,\n") for w in rng.choices(vocabulary, k=rng.randint(20, 120))) for _ in range(n)]


# --- quality rules ------------------------------------------------------------------------------


def _plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeats = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) for j in range(3) if windows[w] > 1}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:i] for i, line in enumerate(lines)), len(repeats)


@pytest.mark.parametrize("text", [*ODD, *_texts(1, 20, 9)])
def test_text_counts(text):
    assert quality_rules.text_counts(text) == _plain_counts(text)


@pytest.mark.parametrize(("k", "n"), [(0, 10), (0, 100), (3, 200), (9, 200), (10, 200), (40, 1000)])
def test_binomial_tail_is_exact(k, n):
    plain = sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
    found = quality_rules.chance_of_so_few(k, n, 0.05)
    assert found == pytest.approx(plain, rel=1e-9) if k < n * 0.05 else found == 1.0


def test_junk_goes_and_good_documents_stay(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(1600):
        junk = i % 8 == 0
        text = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) + ("%%" if junk and rng.random() < 0.8 else "") for _ in range(80))
        lang = "en" if i % 2 else "fr" if i % 4 else None
        rows.append((i, text, "en" if junk and i % 16 else lang, "x", 1))
        if i % 5 or junk:
            labels.append((i, 0 if junk else 1))
    rows += [(5000 + i, t, "en", None, None) for i, t in enumerate(ODD)] + [(6000, "word% " + rows[1][1].replace(" ", "% "), "xx", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, stratum string, n_words int")
    known = spark.createDataFrame([*labels, (1, 1), (2, None), (99999, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs, known).collect()}
    assert len(found) == len(rows)
    good = [found[i].kept for i in range(1600) if i % 8]
    assert np.mean(good) > 0.95
    assert not any(found[i].kept for i in range(0, 1600, 8) if rows[i][2] == "en")
    assert all(found[5000 + i].base_failed and not found[5000 + i].kept for i in range(len(ODD)))
    assert found[6000].kept and found[6000].cutoffs is None  # nothing is known of this language


def test_without_labels_only_the_base_rules_hold(spark):
    docs = spark.createDataFrame([(1, "a b", "en"), (2, " ".join(map(str, range(60))), "en")], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, none).collect()} == {1: False, 2: True}
    assert quality_rules.judge_quality(docs.limit(0), none).count() == 0


# --- collocations -------------------------------------------------------------------------------


def _plain_collocations(rows, top, least):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 2 * b >= a and p in (q[:2], q[1:]) for q, b in candidates.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(c for p, c in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("words", [4, 30])
def test_collocations_equal_a_plain_count(spark, words, monkeypatch):
    texts = [*_texts(2, 60, words), *_texts(3, 5, words) * 4, *ODD]
    rows = [(t, ["en", "fr", None][i % 3]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, phrase string, words int")
    monkeypatch.setattr(collocations, "PART_BYTES", 2000)
    found = sorted(map(tuple, collocations.collocations(docs, 25, 3).collect()))
    assert found == _plain_collocations(rows, 25, 3) and found
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_do_not_overflow(spark):
    big = 3_000_000_000_000
    counts = spark.createDataFrame(
        [("en", 1, "a", big + 7), ("en", 1, "b", big + 1), ("en", 2, "a b", big)], "lang string, words int, phrase string, times long"
    )
    assert collocations._scored(counts).first().score == 1000000 * big * big // ((big + 7) * (big + 1))


# --- clusters -----------------------------------------------------------------------------------


def _plain_clusters(rows, k, rounds):
    kept = {i: [floor(256 * x) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and isfinite(x) for x in v)}
    centers = [kept[i] for i in sorted(kept, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))[::-1]

    for _ in range(rounds):
        groups = defaultdict(list)
        for v in kept.values():
            groups[near(v)[0]].append(v)
        centers = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if j in groups else c for j, c in enumerate(centers)]
    found = {i: near(v) for i, v in kept.items()}
    inertia = Counter()
    for j, d in found.values():
        inertia[j] += d
    return {(i, j, d, inertia[j], sum(inertia.values()), sha256(",".join(map(str, centers[j])).encode()).hexdigest()) for i, (j, d) in found.items()}


@pytest.mark.parametrize(("n", "spread"), [(3, 1.0), (150, 0.2), (150, 900.0)])
def test_clusters_equal_a_plain_version(spark, n, spread):
    rng = np.random.default_rng(n)
    rows = [(i, rng.normal(0, spread, 64).astype("f4").tolist()) for i in range(n)]
    rows += [(1000 + i, rows[i % 2][1]) for i in range(10)]  # repeated vectors
    odd = [None, [], [1.0] * 63, [None] + [0.0] * 63, [float("nan")] + [0.0] * 63, [float("inf")] + [0.0] * 63]
    rows += [(2000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int")
    assert set(map(tuple, centroids.cluster_vectors(table, 8, 3).collect())) == _plain_clusters(rows, 8, 3)
    assert centroids.cluster_vectors(table.filter(F.col("vec_id") >= 2000)).count() == 0


def test_packed_vectors_come_back():
    vectors = np.random.default_rng(1).integers(-900, 900, (70, 64))
    packed = centroids.pack(vectors, 11)
    assert (centroids.unpack(packed) == vectors).all()
    assert (centroids.dot_products(packed, packed[:5]) == vectors @ vectors[:5].T).all()
