"""Near-duplicate documents: MinHash signatures with banding find who may be alike, full shingle sets
decide it, and linked documents form components.

Documents with equal shingle sets are one node from the start. Nodes that share a band are gathered
into candidate groups, and every link lies within one group. A group is searched in blocks of
bounded size, where only documents with a common band are compared. Blocks of one group are then joined by comparing only what is not yet linked, so even a
group with a large share of all documents is never compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmguard.llm.components import connected_components
from atmguard.llm.textbytes import mixed, shingle_hashes, small_texts, word_hashes
from atmguard.session import run_folder

BANDS, BAND_ROWS = 30, 5
HASHES = BANDS * BAND_ROWS
# Two sets that are alike enough agree in fewer minima than their similarity less this about once in
# a million pairs.
SIGNATURE_SLACK = 0.15
# Characters of text in a block of a candidate group.
BLOCK_CHARS = 16_000_000
# Documents of each block that look for the same component in the other blocks first.
SCOUTS = 16

_random = np.random.default_rng(2024)
_FACTORS = _random.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, HASHES, np.uint64)

_SIGNATURES = "doc_id long, n_shingles long, set_key binary, signature binary"


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text, the distinct hashes of ``words`` words in a row, ascending. A shorter text has one
    shingle of all its words, and one without words has none."""
    hashes, at = word_hashes(texts)
    shingles = shingle_hashes(hashes, words)
    out = []
    for a, b in zip(at, at[1:], strict=False):
        if 0 < b - a < words:
            out.append(shingle_hashes(hashes[a:b], b - a)[:1])
        else:
            out.append(np.unique(shingles[a : max(a, b - words + 1)]))
    return out


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 32-bit minima for each set; the sets are not empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out, hashed = np.empty((len(sets), HASHES), np.uint32), np.empty_like(values)
    for i in range(HASHES):
        np.multiply(values, _FACTORS[i], out=hashed)
        np.add(hashed, _OFFSETS[i], out=hashed)
        out[:, i] = np.minimum.reduceat(hashed, starts) >> np.uint64(32)
    return out


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_key`` (equal for equal sets) and ``signature`` of ``documents``; the last
    two are null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in small_texts(batch, "text"):
                sets = shingle_sets(some.column("text"), words)
                full = [s for s in sets if len(s)]
                rows = iter(_minima(full) if full else [])
                signed = [next(rows).tobytes() if len(s) else None for s in sets]
                keys = [np.array([s.sum(), mixed(s).sum()]).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), pa.array(signed, pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "signature"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, _SIGNATURES)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """One row of keys for each signature, equal where a band is."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signatures), BANDS))
    for i in range(BAND_ROWS):
        keys = mixed(keys * _FACTORS[i] + signatures[:, i::BAND_ROWS])
    return keys


class _Members:
    """Documents of a block with their sets, to be compared with one document at a time."""

    def __init__(self, table: pa.Table, words: int, percent: int):
        self.ids = table.column("node").to_numpy()
        self.percent = percent
        self.sets = shingle_sets(table.column("text").combine_chunks(), words)
        self.sizes = np.array([len(s) for s in self.sets])
        self.signatures = np.array([np.frombuffer(s, np.uint32) for s in table.column("signature").to_pylist()]).reshape(-1, HASHES)
        keys = _band_keys(self.signatures).ravel()
        order = np.argsort(keys, kind="stable")
        self.keys, at, count = np.unique(keys[order], return_index=True, return_counts=True)
        self.order, self.ends = order // BANDS, np.stack([at, at + count], axis=1)

    def candidates(self, signature: np.ndarray, free: np.ndarray | None = None) -> np.ndarray:
        """Places, ascending, of documents that have a band in common with ``signature``. With ``free``, only
        places that are free, and the others are not looked at again: none may become free later."""
        keys = _band_keys(signature.reshape(1, -1))[0]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = []
        for band in at[self.keys[at] == keys].tolist():
            begin, end = self.ends[band]
            places = self.order[begin:end]
            if free is not None and len(places):
                places = places[free[places]]
                self.order[begin : begin + len(places)] = places
                self.ends[band, 1] = begin + len(places)
            found.append(places)
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def linked(self, own: np.ndarray, signature: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Which of the places ``among`` hold a document linked with the one that has the set ``own``."""
        sizes = self.sizes[among]
        fits = np.minimum(sizes, len(own)) * 100 >= self.percent * np.maximum(sizes, len(own))
        among = among[fits]
        agree = (self.signatures[among] == signature).mean(axis=1)
        among = among[agree >= self.percent / 100 - SIGNATURE_SLACK]
        shared = np.array([len(np.intersect1d(own, self.sets[i], assume_unique=True)) for i in among], np.int64)
        return among[100 * shared >= self.percent * (self.sizes[among] + len(own) - shared)]


def _link_block(table: pa.Table, words: int, percent: int) -> list[tuple[int, int]]:
    """Links that join all linked documents of one block, one fewer than each component has nodes. A
    document is compared with those that share a band with it and that no component has taken yet."""
    members, links = _Members(table, words, percent), []
    free = np.ones(len(members.ids), bool)
    for first in range(len(free)):
        if not free[first]:
            continue
        free[first] = False
        reached = [first]
        for one in reached:  # grows as it is read
            found = members.linked(members.sets[one], members.signatures[one], members.candidates(members.signatures[one], free))
            links += [(members.ids[one], members.ids[i]) for i in found]
            free[found] = False
            reached += found.tolist()
    return links


def _link_across(movers: pa.Table, others: pa.Table, words: int, percent: int) -> list[tuple[int, int]]:
    """Links between ``movers`` and ``others`` of different components, one for each mover and component."""
    if not len(movers) or not len(others):
        return []
    members, moving = _Members(others, words, percent), _Members(movers, words, percent)
    component, own = others.column("component").to_numpy(), movers.column("component").to_numpy()
    links = []
    for i in range(len(moving.ids)):
        among = members.candidates(moving.signatures[i])
        found = members.linked(moving.sets[i], moving.signatures[i], among[component[among] != own[i]])
        links += [(moving.ids[i], members.ids[found[k]]) for k in np.unique(component[found], return_index=True)[1]]
    return links


def _as_links(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([int(a) for a, _ in links], pa.int64()), "b": pa.array([int(b) for _, b in links], pa.int64())})


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links)
    return members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _links_across(members: DataFrame, movers: DataFrame, words: int, percent: int, block_chars: int) -> DataFrame:
    """Compares ``movers`` with all ``members`` of their group. Every block of movers meets every block of
    members."""
    blocks = members.groupBy("group").agg(F.max("block").alias("last"))
    size = F.sum(F.char_length("text") + 1).over(Window.partitionBy("group", "block").orderBy("node"))
    moving = movers.withColumn("part", F.concat_ws("-", "block", F.floor(size / block_chars)))
    parts = moving.select("group", "part").distinct()
    left = moving.join(blocks, "group").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("last"))))
    right = members.join(parts, "group")
    keys = ["group", "part", "block"]
    columns = [*keys, "node", "component", "text", "signature"]
    return (
        left.select(columns)
        .toDF(*columns)
        .groupBy(keys)
        .cogroup(right.select(columns).toDF(*columns).groupBy(keys))
        .applyInArrow(lambda a, b: _as_links(_link_across(a, b, words, percent)), "a long, b long")
    )


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Links documents whose sets of ``words``-word shingles share at least ``percent`` percent of their
    union, and returns ``doc_id, n_shingles, component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (whether that is the document itself) for all of them.

    Words are split at white space and compared without regard to the case of A to Z. A null, empty or
    blank text has no shingles and is linked with nothing. ``doc_id`` is unique and not null; other
    columns are not read.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "near-duplicates")
    signatures(documents, words).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    classes = signed.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    nodes = signed.join(classes, signed.doc_id == classes.node).select("node", "signature")

    width = 4 * BAND_ROWS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + i * width, width)) for i in range(BANDS)])
    banded = nodes.select("node", F.explode(bands).alias("band"))
    firsts = banded.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    groups = connected_components(banded.join(firsts, "band").select(F.col("node").alias("a"), F.col("first").alias("b")))
    groups = groups.union(groups.select("component", "component").distinct()).toDF("node", "group")

    texts = documents.select(F.col("doc_id").alias("node"), "text").join(groups, "node").join(nodes, "node")
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    sizes = texts.groupBy("group").agg(F.ceil(F.sum(F.char_length("text")) / block_chars).cast("int").alias("blocks"))
    members = texts.join(sizes, "group").withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    links = members.groupBy("group", "block").applyInArrow(
        lambda table: _as_links(_link_block(table, words, percent)), "a long, b long"
    )
    links = links.checkpoint()

    large = members.filter("blocks > 1")
    if not large.isEmpty():
        for scouting in (True, False):
            labelled = _labelled(large, links)
            counts = labelled.groupBy("group", "component").count()
            largest = counts.groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
            labelled = labelled.join(largest, "group")
            outside = F.col("component") != F.col("largest")
            if scouting:
                rank = F.row_number().over(Window.partitionBy("group", "block").orderBy(F.xxhash64("node")))
                movers = labelled.withColumn("rank", rank).filter(F.col("rank") <= SCOUTS)
            else:
                movers = labelled.filter(outside)
            links = links.union(_links_across(labelled, movers, words, percent, block_chars)).checkpoint()

    found = connected_components(links)
    classes = classes.join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    return signed.join(classes, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
