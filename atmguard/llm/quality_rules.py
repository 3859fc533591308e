"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects texts with too much of something: symbols, repeated words or lines, very long or very short
words. How much is too much is learned for each stratum (a language) from labelled documents. One part of
these proposes cutoffs. The other, the holdout, shows how many good documents they would reject, and an exact
binomial test tells whether that can be relied on for all documents of the stratum.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, lgamma, log

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmguard.llm.keyranges import hashed_fraction
from atmguard.session import run_folder

# Of the good documents of a stratum, no more than this share may be rejected ...
MAX_FALSE_REJECTION = 0.05
# ... and the chance that this fails for any stratum is no more than this.
MAX_FAILURE = 0.05
# Share of the labelled documents that proposes cutoffs; the rest is the holdout.
PROPOSING = 1 / 3
# Cutoffs are proposed so many times as far from the median of the good documents as their last percent begins.
REACHES = [4, 3, 2, 1.5, 1.2, 1]
# That distance is no less than this, so that a signal which few of the documents at hand show at all has some play.
LEAST_REACH = 0.02

UNKNOWN = "und"
SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\x0b\x0c\r"
_NOT_COUNTED = _WHITE + bytes(range(0x80, 0xC0))  # all but the first byte of a character
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    found, total, upto = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            total += i + 3 - max(i, upto)
            upto = i + 3
    return total


def text_counts(text: str | None) -> tuple[int, ...]:
    """Words, code points in words, symbols, repeated lines and repeated words of a text."""
    data = (text or "").encode()
    words = data.split()  # bytes are split at the six white characters of ASCII only
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(data.translate(None, _NOT_COUNTED)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def with_counts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum`` (the language, ``und`` if null), the counts of :func:`text_counts`, and
    ``base_failed``: the text has under 50 words, or more than half of them repeat."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(text_counts(text.as_py()) for text in batch.column("text")), strict=True)
            kept = [batch.column("doc_id"), batch.column("stratum")]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(x, pa.int64()) for x in found)], ["doc_id", "stratum", *COUNTS])

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit(UNKNOWN)).alias("stratum"), "text")
    counted = rows.mapInArrow(count, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


N_SIGNALS = 5


def _signals() -> Column:
    """What the rules look at; more of it is worse."""
    words = F.greatest("n_words", F.lit(1))
    length = F.col("word_chars") / words
    return F.array(F.col("n_symbols") / words, F.col("n_repeat_words") / words, F.col("n_dup_lines") / words, length, -length)


def _exceeds(signals: Column, cutoffs: Column) -> Column:
    return F.exists(F.zip_with(signals, cutoffs, lambda signal, cutoff: signal > cutoff), lambda over: over)


def chance_of_so_few(rejected: int, good: int, share: float) -> float:
    """The chance that of ``good`` documents no more than ``rejected`` are rejected, if the true share is
    ``share``: the lower tail of the binomial distribution."""
    if rejected >= good * share:
        return 1.0  # not few at all
    odds = (1 - share) / share
    term = exp(
        lgamma(good + 1) - lgamma(rejected + 1) - lgamma(good - rejected + 1) + rejected * log(share) + (good - rejected) * log(1 - share)
    )
    total, k = term, rejected
    while k and term > total * 1e-17:
        term *= odds * k / (good - k + 1)
        total, k = total + term, k - 1
    return total


def learn_cutoffs(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """``stratum`` and ``cutoffs`` (one for each signal) for the strata where some can be relied on.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad); other values and unknown documents are left
    out. Cutoffs are tested from the mildest on, until the first that fails. Testing in a fixed order needs no
    correction, and the strata share :data:`MAX_FAILURE` evenly. Of the cutoffs that pass, those that best tell
    the bad from the good are taken, the mildest of equal ones.
    """
    spark = counted.sparkSession
    folder = run_folder(spark, "quality-labels")
    known = labels.filter("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    (
        counted.filter(~F.col("base_failed"))
        .join(known, "doc_id")
        .select("stratum", (F.col("quality") == 1).alias("good"), _signals().alias("signals"), (hashed_fraction("doc_id") < PROPOSING).alias("proposes"))
        .write.parquet(f"{folder}/labelled")
    )
    labelled = spark.read.parquet(f"{folder}/labelled")
    quantiles = [F.percentile_approx(F.col("signals")[i], [0.5, 0.99], 10_000).alias(f"q{i}") for i in range(N_SIGNALS)]
    cutoff = lambda q, reach: q[0] + reach * F.greatest(q[1] - q[0], F.lit(LEAST_REACH))
    by_reach = F.array(*[F.array(*[cutoff(F.col(f"q{i}"), reach) for i in range(N_SIGNALS)]) for reach in REACHES])
    (
        labelled.filter("proposes AND good")
        .groupBy("stratum")
        .agg(*quantiles)
        .select("stratum", F.posexplode(by_reach).alias("step", "cutoffs"))
        .write.parquet(f"{folder}/proposed")
    )
    proposed = spark.read.parquet(f"{folder}/proposed")
    rejected = _exceeds(F.col("signals"), F.col("cutoffs"))
    good, bad, holdout = F.col("good"), ~F.col("good"), ~F.col("proposes")
    tried = (
        labelled.join(proposed, "stratum")
        .groupBy("stratum", "step", "cutoffs")
        .agg(
            F.count_if(holdout & good).alias("n"),
            F.count_if(holdout & good & rejected).alias("k"),
            (F.count_if(bad & rejected) / F.greatest(F.count_if(bad), F.lit(1)) - F.count_if(good & rejected) / F.count_if(good)).alias("gain"),
        )
    )

    @F.pandas_udf("double")
    def chance(k: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([chance_of_so_few(a, b, MAX_FALSE_REJECTION) for a, b in zip(k, n, strict=True)], dtype="float64")

    strata = labelled.agg(F.greatest(F.count_distinct("stratum"), F.lit(1))).first()[0]
    passed = tried.withColumn("passed", chance("k", "n") <= MAX_FAILURE / strata)
    steps = passed.groupBy("stratum").agg(
        F.min(F.when(~F.col("passed"), F.col("step"))).alias("failed"),
        F.collect_list(F.struct("gain", (-F.col("step")).alias("order"), "cutoffs")).alias("steps"),  # one for each reach
    )
    usable = F.filter("steps", lambda s: F.col("failed").isNull() | (-s["order"] < F.col("failed")))
    return steps.select("stratum", F.array_max(usable)["cutoffs"].alias("cutoffs")).filter("cutoffs IS NOT NULL")


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document of ``documents`` (``doc_id, text, lang``) with its counts, ``base_failed`` and ``kept``.

    A document goes if it fails the base rules or exceeds a cutoff of its stratum. A stratum with too few
    labelled documents for any guarantee has no cutoffs, so only the base rules hold there. Texts that are null
    or have no words fail the base rules. ``doc_id`` is unique and not null; other columns are not read.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "quality")
    with_counts(documents).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    learn_cutoffs(counted, labels).write.parquet(f"{folder}/cutoffs")
    judged = counted.join(spark.read.parquet(f"{folder}/cutoffs"), "stratum", "left")
    exceeds = F.coalesce(_exceeds(_signals(), F.col("cutoffs")), F.lit(False))
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~exceeds).alias("kept"), "stratum", "cutoffs")
