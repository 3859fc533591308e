"""Collocations: phrases whose words stand together more often than their parts suggest.

Phrases are counted by prefix-free parsing. Some words, chosen by their hash, begin a new chunk wherever they
stand, so copied passages give the same chunks whatever surrounds them. Each chunk also holds the first words
of the next one, as far as a phrase may reach. The different chunks are a dictionary, far smaller than a corpus
full of copies; phrases are counted once in each of them, times the chunk's frequency. A phrase belongs to the
chunk in which it begins, so none counts twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from atmguard.llm.textbytes import mixed, shingle_hashes, small_texts
from atmguard.session import run_folder

LONGEST = 3
MIN_COUNT = 10
# One word in so many begins a chunk.
CHUNK_WORDS = 32
# Chunks whose phrases are counted together.
PART_BYTES = 4 << 20
# Size of the table of frequent pairs that every task gets: 16 MB whatever the corpus holds. If it fills up, more
# rare phrases are counted, and the result is the same.
PAIR_MARKS = 1 << 27
UNKNOWN = "und"

_BREAK = b"."
_CLEAN = bytes(
    ord(_BREAK) if b in b".,;:!?\n\x0b\x0c\r" else ord(" ") if b == ord("\t") else b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256)
)


def _tokens(text: str) -> list[bytes]:
    """The words of a text in lower case, with :data:`_BREAK` where a piece ends."""
    return text.encode().translate(_CLEAN).replace(_BREAK, b" . ").split()


def parse(text: str) -> list[tuple[int, bytes]]:
    """The chunks of a text: how many words (or breaks) are its own, and all of them, with those of the next
    chunk that a phrase may reach."""
    tokens = _tokens(text)
    starts = [i for i, token in enumerate(tokens) if i and token != _BREAK and not crc32(token) % CHUNK_WORDS]
    edges = [0, *starts, len(tokens)] if tokens else []
    return [(b - a, b" ".join(tokens[a : b + LONGEST - 1])) for a, b in zip(edges, edges[1:], strict=False)]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in small_texts(batch, "text"):
            found = [parse(text or "") for text in some.column("text").to_pylist()]
            langs = some.column("lang").take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
            own = pa.array([n for f in found for n, _ in f], pa.int32())
            chunks = pa.array([chunk.decode() for f in found for _, chunk in f], pa.string())
            yield pa.RecordBatch.from_arrays([langs, own, chunks], ["lang", "own", "chunk"])


class _Dictionary:
    """Chunks laid out word by word, and the places where phrases begin: each chunk's own words."""

    def __init__(self, rows: pa.RecordBatch):
        split = pc.split_pattern(rows.column("chunk"), " ")
        sizes = pc.list_value_length(split).to_numpy()
        words = split.flatten().dictionary_encode()
        own, lang = rows.column("own").to_numpy(), rows.column("lang").dictionary_encode()
        self.langs, self.times = rows.column("lang"), rows.column("times").to_numpy()
        self.lang = lang.indices.to_numpy().astype(np.int64)
        self.spelled, self.word = words.dictionary, words.indices.to_numpy()
        self.stop = pc.index(self.spelled, pa.scalar(_BREAK.decode())).as_py()
        self.chunk = np.repeat(np.arange(len(own)), own)
        self.ends = np.cumsum(sizes)
        self.at = np.arange(len(self.chunk)) - np.repeat(np.cumsum(own) - own, own) + (self.ends - sizes)[self.chunk]
        hashed = [np.fromiter(map(xxh3_64_intdigest, d.to_pylist()), np.uint64, len(d)) for d in (self.spelled, lang.dictionary)]
        self.pairs = shingle_hashes(hashed[0][self.word] ^ mixed(hashed[1][np.repeat(self.lang, sizes)]), 2)

    def goes_on(self, at: np.ndarray, chunk: np.ndarray) -> np.ndarray:
        """Whether there is another word of the same piece at each place."""
        found = at < self.ends[chunk]
        found[found] = self.word[at[found]] != self.stop
        return found

    def count_pairs(self) -> pa.RecordBatch:
        """``pair`` (a hash of two words and their language) and ``times``."""
        two = self.goes_on(self.at, self.chunk) & self.goes_on(self.at + 1, self.chunk)
        pair, which = np.unique(self.pairs[self.at[two]].view(np.int64), return_inverse=True)
        return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(_sums(which, self.times[self.chunk[two]]))], ["pair", "times"])

    def count_phrases(self, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
        """``lang, words, phrase, times`` of the phrases of up to :data:`LONGEST` words all of whose pairs are in
        ``frequent``, in a batch for each length. The empty phrase begins at every word."""
        inside = self.goes_on(self.at, self.chunk)
        at, chunk = self.at[inside], self.chunk[inside]
        key = self.lang[chunk]
        for n in range(LONGEST + 1):
            if n:
                key = key * len(self.spelled) + self.word[at + n - 1]
            _, one, key = np.unique(key, return_index=True, return_inverse=True)
            parts = [self.spelled.take(pa.array(self.word[at[one] + i])) for i in range(n)]
            phrase = pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""] * len(one))
            columns = [self.langs.take(pa.array(chunk[one])), pa.array(np.full(len(one), n, np.int32)), phrase, pa.array(_sums(key, self.times[chunk]))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "times"])
            inside = self.goes_on(at + n, chunk)
            if n:
                inside[inside] = _holds(frequent, self.pairs[at[inside] + n - 1].view(np.int64))
            at, chunk, key = at[inside], chunk[inside], key[inside]


def _sums(which: np.ndarray, times: np.ndarray) -> np.ndarray:
    total = np.zeros(which.max(initial=-1) + 1, np.int64)
    np.add.at(total, which, times)
    return total


def _holds(marks: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    place = pairs & (PAIR_MARKS - 1)
    return (marks[place >> 6] >> (place & 63) & 1).astype(bool)


def _in_parts(count: Callable[[_Dictionary], Iterable[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies ``count`` to parts of the dictionary of about :data:`PART_BYTES`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch:
                held.append(batch)
            if held and (batch is None or sum(b.nbytes for b in held) > PART_BYTES):
                rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held.clear()
                yield from count(_Dictionary(rows))

    return run


def _frequent_pairs(dictionary: DataFrame, min_count: int) -> np.ndarray:
    """A mark for each pair of words that occurs ``min_count`` times or more. Other pairs may share a mark."""
    pairs = dictionary.mapInArrow(_in_parts(lambda d: [d.count_pairs()]), "pair long, times long")
    place = F.col("pair").bitwiseAND(F.lit(PAIR_MARKS - 1))
    often = pairs.groupBy("pair").agg(F.sum("times").alias("times")).filter(F.col("times") >= min_count)
    marks = often.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, int(pair & 63))").alias("mark"))
    found = marks.groupBy("word").agg(F.bit_or("mark").alias("mark")).toArrow()  # at most PAIR_MARKS / 64 rows
    out = np.zeros(PAIR_MARKS // 64, np.int64)
    out[found.column("word").to_numpy()] = found.column("mark").to_numpy()
    return out


def write_frequent(documents: DataFrame, folder: str, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, words, phrase, times`` of the phrases of one to three words that occur ``min_count`` times or more
    in the ``documents`` of a language (``text, lang``), and of the empty phrase, which stands for every word.

    Phrases with a rare pair of words in them are rare too, and most are. So pairs are counted by their hashes
    first, and only phrases made of frequent pairs are spelled out and counted."""
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    chunks = texts.mapInArrow(_chunks, "lang string, own int, chunk string")
    chunks.groupBy("lang", "own", "chunk").agg(F.count(F.lit(1)).alias("times")).write.parquet(f"{folder}/dictionary")
    dictionary = spark.read.parquet(f"{folder}/dictionary")
    frequent = _frequent_pairs(dictionary, min_count)
    phrases = dictionary.mapInArrow(_in_parts(lambda d: d.count_phrases(frequent)), "lang string, words int, phrase string, times long")
    counts = phrases.groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times"))
    counts.filter((F.col("times") >= min_count) | (F.col("words") == 0)).write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts")


def _words(begin: int, n: int) -> Column:
    """``n`` words of the phrase from the given one on."""
    return F.array_join(F.slice(F.split("phrase", " "), begin, n), " ")


def _scored(counts: DataFrame) -> DataFrame:
    """Phrases of two and three words with ``a``, their count, and ``l``, ``r`` and ``score`` of their worst cut."""
    cut = lambda k, n: F.struct(F.lit(k).alias("k"), _words(1, k).alias("left"), _words(k + 1, n - k).alias("right"))
    cuts = F.when(F.col("words") == 2, F.array(cut(1, 2))).otherwise(F.array(cut(1, 3), cut(2, 3)))
    parts = counts.filter("words > 1").select("lang", "words", "phrase", F.col("times").alias("a"), F.inline(cuts))
    count_of = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("times").alias(name))
    both = parts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}  # products may pass 64 bits
    both = both.select("*", (F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"]).alias("above"), (exact["l"] * exact["r"]).alias("below"))
    worst = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r"))
    return both.groupBy("lang", "words", "phrase", "a").agg(worst.alias("w")).select("lang", "words", "phrase", "a", "w.l", "w.r", "w.score")


def _without_parts(scored: DataFrame) -> DataFrame:
    """Leaves out phrases that mostly occur inside a longer one: at least half as often as at all."""
    inside = F.explode(F.array(_words(1, 2), _words(2, 2)))
    longer = scored.filter("words = 3").select("lang", inside.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("in_longer"))
    return scored.join(longer, ["lang", "phrase"], "left").filter("in_longer IS NULL OR 100 * in_longer < 50 * a")


def collocations(documents: DataFrame, top: int = 2_000, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of the language. The score is
    ``a * a / (l * r)`` in millionths, rounded down, for the cut that makes it lowest. Letters A to Z count as
    lower case, and phrases do not cross the marks ``.,;:!?`` or line ends. A null ``lang`` is ``und``; null and
    empty texts have no words. Equal scores go by count, then by the phrase's bytes.
    """
    counts = write_frequent(documents, run_folder(documents.sparkSession, "collocations"), min_count)
    best = [F.desc("score"), F.desc("a"), "phrase"]
    found = _without_parts(_scored(counts)).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    # Ranked in shares first, so that no task sorts all phrases of a language.
    for keys in (["lang", "share"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).filter(F.col("rank") <= top)
    totals = counts.filter("words = 0").select("lang", F.col("times").alias("n"))
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
