"""Benchmark passages in training documents, found by greedy string tiling.

Runs of words that a document shares with a benchmark item seed the search. Running Karp-Rabin hashes
then find the longest matches, which are marked as tiles and never overlap, again and again with
shorter matches. What counts is how much of the item the tiles cover, in whatever order, so a passage
that was cut up and rearranged is found as well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema as to_spark_schema

from atmguard.llm.textbytes import shingle_hashes, small_texts, word_hashes

SHORTEST_TILE = 5
LONGEST_START = 20
MIN_COVERAGE = 0.5
# Benchmark items are sent to the tasks in blocks of so many characters, one pass over the documents
# each, so the size of what is sent has a bound.
BLOCK_CHARS = 20_000_000

_TILE = pa.struct([("item_word", pa.int32()), ("document_word", pa.int32()), ("words", pa.int32())])
_LEAK = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(_TILE))])


def _matches(item: np.ndarray, item_free: np.ndarray, doc: np.ndarray, doc_free: np.ndarray, length: int) -> list[tuple]:
    """Matches of at least ``length`` free words that cannot be made longer: (words, place in the item,
    place in the document)."""
    at = defaultdict(list)
    for i, h in enumerate(shingle_hashes(item, length)[: len(item) - length + 1].tolist()):
        at[h].append(i)
    hashes = shingle_hashes(doc, length)[: max(0, len(doc) - length + 1)]
    found = []
    for d in np.flatnonzero(np.isin(hashes, np.fromiter(at, np.uint64, len(at)))).tolist():
        for i in at[int(hashes[d])]:
            if i and d and item_free[i - 1] and doc_free[d - 1] and item[i - 1] == doc[d - 1]:
                continue  # the match that begins one word earlier holds this one
            n = 0
            while i + n < len(item) and d + n < len(doc) and item_free[i + n] and doc_free[d + n] and item[i + n] == doc[d + n]:
                n += 1
            if n >= length:
                found.append((n, i, d))
    return found


def _free_parts(free: np.ndarray) -> list[tuple[int, int]]:
    """Where each stretch of free words begins and ends."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8))).tolist()
    return list(zip(edges[::2], edges[1::2], strict=True))


def greedy_tiles(item: np.ndarray, doc: np.ndarray, shortest: int = SHORTEST_TILE) -> list[tuple[int, int, int]]:
    """Tiles of at least ``shortest`` equal words as (place in the item, place in the document, words), in
    the order of the item. The longest match of free words is always marked next, of equal ones the first in
    the item and then in the document."""
    item_free, doc_free, tiles = np.ones(len(item), bool), np.ones(len(doc), bool), []
    length = max(shortest, min(LONGEST_START, len(item)))
    while len(item) >= length >= shortest:
        waiting = [(-n, i, d) for n, i, d in _matches(item, item_free, doc, doc_free, length)]
        heapify(waiting)
        while waiting:
            n, i, d = heappop(waiting)
            free = item_free[i : i - n] & doc_free[d : d - n]
            if free.all():
                item_free[i : i - n] = doc_free[d : d - n] = False
                tiles.append((i, d, -n))
                continue
            for a, b in _free_parts(free):  # what a tile left of this match waits for its turn
                if b - a >= length:
                    heappush(waiting, (a - b, i + a, d + a))
        length = max(shortest, length // 2) if length > shortest else 0
    return sorted(tiles)


def _leaks_in(documents: pa.RecordBatch, items: list[tuple[int, np.ndarray]], seeds: np.ndarray, owners: np.ndarray, least: float) -> list[dict]:
    words, at = word_hashes(documents.column("text"))
    runs = shingle_hashes(words, SHORTEST_TILE)
    place = np.minimum(np.searchsorted(seeds, runs), len(seeds) - 1)
    hits = np.flatnonzero(seeds[place] == runs)
    of_doc = np.searchsorted(at, hits, "right") - 1
    hits, of_doc = hits[inside := hits + SHORTEST_TILE <= at[of_doc + 1]], of_doc[inside]
    pairs = set()
    first, last = np.searchsorted(seeds, runs[hits]), np.searchsorted(seeds, runs[hits], "right")
    for doc, a, b in set(zip(of_doc.tolist(), first.tolist(), last.tolist(), strict=True)):
        pairs.update((doc, item) for item in owners[a:b].tolist())
    found, ids = [], documents.column("doc_id")
    for doc, item in sorted(pairs):
        item_id, item_words = items[item]
        tiles = greedy_tiles(item_words, words[at[doc] : at[doc + 1]])
        coverage = sum(n for _, _, n in tiles) / len(item_words)
        if coverage >= least:
            tiles = [{"item_word": i, "document_word": d, "words": n} for i, d, n in tiles]
            found.append({"doc_id": ids[doc].as_py(), "item_id": item_id, "coverage": coverage, "tiles": tiles})
    return found


def _find_block(documents: DataFrame, block: list, least: float) -> DataFrame:
    hashes, at = word_hashes(pa.array([row["text"] for row in block], pa.string()))
    items = [(row["item_id"], hashes[a:b]) for row, a, b in zip(block, at, at[1:], strict=False)]
    runs = [np.unique(shingle_hashes(words, SHORTEST_TILE)[: max(0, len(words) - SHORTEST_TILE + 1)]) for _, words in items]
    seeds, owners = np.concatenate(runs), np.repeat(np.arange(len(items)), [len(r) for r in runs])
    order = np.argsort(seeds, kind="stable")
    seeds, owners = seeds[order], owners[order]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in small_texts(batch, "text"):
                if len(seeds) and (found := _leaks_in(some, items, seeds, owners, least)):
                    yield pa.RecordBatch.from_pylist(found, _LEAK)

    return documents.mapInArrow(find, to_spark_schema(_LEAK))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item of which its tiles cover ``min_coverage`` or more:
    ``doc_id, item_id, coverage, tiles``.

    Words are compared without regard to the case of A to Z and to white space. Items of fewer than five
    words, null texts among them, are too common to prove anything and match nothing. Repeated items are
    reported each. Only ``doc_id`` and ``text``, ``item_id`` and ``text`` are read.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    found, block, size = None, [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    for row in rows:
        block.append(row)
        size += len(row["text"] or "")
        if size >= BLOCK_CHARS:
            part = _find_block(documents, block, min_coverage)
            found, block, size = part if found is None else found.union(part), [], 0
    if block or found is None:
        part = _find_block(documents, block or [{"item_id": None, "text": None}], min_coverage)
        found = part if found is None else found.union(part)
    return found
