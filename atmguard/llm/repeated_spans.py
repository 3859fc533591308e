"""Removing long byte strings that an earlier document has already, with suffix indexes that grow by
geometric merges.

Comparing every suffix of a corpus is not affordable, so each document is cut into runs of neighbouring
strings that share their least hashed part (a minimizer). Equal strings always share it, wherever they
stand. That part chooses a run's place in the index, a hash of its whole text is its entry, and sorted arrays
of such entries take the place of suffix arrays: a new batch is sorted, and arrays of equal size are merged, so
an entry moves only a logarithmic number of times. Runs that are known as a whole need no further look.
Only where texts with the same part differ, at the borders of copied passages, are single strings compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmguard.llm.textbytes import eight_bytes, mixed, small_texts, text_bytes
from atmguard.session import run_folder

PART_BYTES = 18
# Bytes of text behind each index partition.
PARTITION_BYTES = 16 << 20
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]

_SLICE = "slice long, doc_ids binary, ends binary, data binary"
_ENTRIES = "partition long, slice long, entries binary, firsts binary, keys binary"
_ANSWERS = "partition long, slice long, known binary, unclear binary"


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _bytes_hash(eight: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of ``length`` (8 or more) bytes from each place."""
    found = np.zeros(len(at), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        found = mixed((found ^ eight[at + offset]) * _FACTORS[0])
    return found


class _Slice:
    """Some documents in a row: ``documents`` are their places in ``doc_ids``, runs have the places of their
    first and last string, their document, their entry (a hash of the whole text) and their key (one of the part)."""

    def __init__(self, row: dict, length: int):
        self.doc_ids, self.ends = _unpacked(row["doc_ids"], np.int64), _unpacked(row["ends"], np.int64)
        self.data = np.frombuffer(zstandard.decompress(row["data"]), np.uint8) if row["data"] else np.zeros(0, np.uint8)
        self.length, self.eight = length, eight_bytes(self.data)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        strings = np.maximum(0, self.ends - self.starts - length + 1)
        part = np.zeros(len(self.data), np.uint64)
        for offset, factor in zip((0, 8, PART_BYTES - 8), _FACTORS, strict=True):
            part ^= self.eight[offset : offset + len(part)]
            part *= factor
            part ^= part >> np.uint64(32)
        width = length - PART_BYTES + 1
        reach = 1
        while reach < width:  # the least over a window, from the least over shorter ones
            step = min(reach, width - reach)
            part[:-step] = np.minimum(part[:-step], part[step:])
            reach += step
        self.at = np.repeat(self.starts - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
        least, document = part[self.at], np.repeat(np.arange(len(strings)), strings)
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (document[1:] != document[:-1])
        begin = np.flatnonzero(new)
        since = np.arange(len(new)) - np.repeat(begin, np.diff(np.append(begin, len(new))))
        begin = np.flatnonzero(since % width == 0)  # texts that repeat themselves have longer runs
        self.first = begin
        self.last = np.append(begin[1:], len(new)) - 1 if len(begin) else begin
        self.document = document[begin]
        a, b = self.at[self.first], self.at[self.last]
        context = _bytes_hash(self.eight, a, length) + mixed(_bytes_hash(self.eight, b, length) + (b - a).astype(np.uint64))
        key = mixed(least[begin])
        self.partition = (key >> np.uint64(32)).astype(np.int64)
        self.key = key.astype(np.uint32)  # its other half
        self.entry = mixed(context)

    def strings(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``at`` of all strings of some runs, and their documents."""
        counts = self.last[runs] - self.first[runs] + 1
        places = np.repeat(self.first[runs] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return places, np.repeat(self.document[runs], counts)


class _Distinct:
    """The distinct entries of a slice by partition, each with the least document that has it, and with its
    key if there are any."""

    def __init__(self, part: _Slice, entry: np.ndarray, partition: np.ndarray, document: np.ndarray, partitions: int, key: np.ndarray | None = None):
        self.partition = partition % partitions
        ids = part.doc_ids[document]
        order = np.lexsort((ids, entry, self.partition))
        entry, spread = entry[order], self.partition[order]
        new = np.ones(len(order), bool)
        new[1:] = (entry[1:] != entry[:-1]) | (spread[1:] != spread[:-1])
        self.place = np.empty(len(order), np.int64)  # of each entry among the distinct ones
        self.place[order] = np.cumsum(new) - 1
        self.entries, self.firsts, self.spread = entry[new], ids[order][new], spread[new]
        self.keys = np.zeros(len(self.entries), np.uint32) if key is None else key[order][new]
        self.later = ids > self.firsts[self.place]  # an earlier document of the slice has the same

    def rows(self, number: int) -> Iterator[dict]:
        found, at = np.unique(self.spread, return_index=True)
        for partition, a, b in zip(found.tolist(), at, [*at[1:], len(self.spread)], strict=False):
            columns = {"entries": self.entries, "firsts": self.firsts, "keys": self.keys}
            yield {"partition": partition, "slice": number} | {name: _packed(values[a:b]) for name, values in columns.items()}

    def answered(self, answers: list[dict], what: str) -> np.ndarray:
        """What the index says of each entry of the slice."""
        flags = np.zeros(len(self.entries), bool)
        for answer in answers or []:
            a, b = np.searchsorted(self.spread, [answer["partition"], answer["partition"] + 1])
            flags[a:b] = np.unpackbits(np.frombuffer(answer[what], np.uint8), count=b - a)
        return flags[self.place]


class SuffixIndex:
    """Sorted arrays of entries with the first document and the key of each, the smallest array last."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.shared: np.ndarray | None = None  # which entries share their key, once that is asked

    def add(self, entries: np.ndarray, firsts: np.ndarray, keys: np.ndarray) -> None:
        """Adds a sorted batch and merges levels until each is more than twice as large as the next."""
        self.levels.append((entries, firsts, keys))
        self.shared = None
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            self._merge_last()

    def _merge_last(self) -> None:
        entries, firsts, keys = (np.concatenate(both) for both in zip(self.levels.pop(), self.levels.pop(), strict=True))
        order = np.argsort(entries, kind="stable")  # both halves are sorted
        entries, firsts = entries[order], firsts[order]
        new = np.flatnonzero(np.append(True, entries[1:] != entries[:-1]))
        self.levels.append((entries[new], np.minimum.reduceat(firsts, new), keys[order[new]]))

    def scan(self, entries: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For a sorted batch, which entries an earlier document has, and which of the others share their key
        with another text."""
        while len(self.levels) > 1:
            self._merge_last()
        every, first, keys = self.levels[0]
        if self.shared is None:
            order = np.argsort(keys, kind="stable")
            same = np.append(np.diff(keys[order]) == 0, False)
            self.shared = np.empty(len(keys), bool)
            self.shared[order] = same | np.append(False, same[:-1])
        at = np.searchsorted(every, entries)
        known = first[at] < firsts
        return known, self.shared[at] & ~known


def _look_up(entries: DataFrame) -> DataFrame:
    """Answers each slice's entries from the entries of all slices."""

    def answer(table: pa.Table) -> pa.Table:
        index, batches = SuffixIndex(), []
        for row in table.to_pylist():
            batches.append((row["slice"], _unpacked(row["entries"], np.uint64), _unpacked(row["firsts"], np.int64)))
            index.add(*batches[-1][1:], _unpacked(row["keys"], np.uint32))
        found = [(number, *index.scan(own, firsts)) for number, own, firsts in batches]
        return pa.table(
            {
                "partition": table.column("partition"),
                "slice": pa.array([number for number, _, _ in found], pa.int64()),
                "known": pa.array([np.packbits(known).tobytes() for _, known, _ in found], pa.binary()),
                "unclear": pa.array([np.packbits(unclear).tobytes() for _, _, unclear in found], pa.binary()),
            }
        )

    answers = entries.groupBy("partition").applyInArrow(answer, _ANSWERS)
    return answers.groupBy("slice").agg(F.collect_list(F.struct("partition", "known", "unclear")).alias("answers"))


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """``documents`` without every byte that is covered by a string of ``length`` bytes which also starts in a
    document with a smaller ``doc_id``: ``doc_id, n_bytes`` (before), ``n_removed, n_spans`` (removed stretches)
    and ``kept`` (binary, what is left of the UTF-8 text; a span may end inside a character).

    Strings are looked for in the texts as they came and never reach over two documents. Null texts are
    empty, and texts shorter than ``length`` are kept. ``length`` is 26 or more. ``doc_id`` is unique and not
    null; other columns are not read.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "repeats")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PARTITION_BYTES)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for some in small_texts(batch, "text"):
                data, offsets = text_bytes(some.column("text"))
                ids = some.column("doc_id").to_numpy()
                yield pa.RecordBatch.from_pylist(
                    [{"slice": number, "doc_ids": _packed(ids), "ends": _packed(offsets[1:]), "data": zstandard.compress(data.tobytes())}]
                )
                number += 1

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = _Slice(row, length)
                distinct = _Distinct(part, part.entry, part.partition, part.document, partitions, part.key)
                if len(part.entry):
                    yield pa.RecordBatch.from_pylist(list(distinct.rows(row["slice"])))

    def unclear_strings(part: _Slice, answers: list[dict]) -> tuple[np.ndarray, _Distinct, np.ndarray]:
        """Which runs an earlier document has, and the single strings of those that only it may settle."""
        distinct = _Distinct(part, part.entry, part.partition, part.document, partitions, part.key)
        known = distinct.later | distinct.answered(answers, "known")
        places, document = part.strings(np.flatnonzero(distinct.answered(answers, "unclear") & ~known))
        hashes = _bytes_hash(part.eight, part.at[places], length)
        return known, _Distinct(part, hashes, (mixed(hashes) >> np.uint64(32)).astype(np.int64), document, partitions), places

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                distinct = unclear_strings(_Slice(row, length), row["answers"])[1]
                if len(distinct.entries):
                    yield pa.RecordBatch.from_pylist(list(distinct.rows(row["slice"])))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = _Slice(row, length)
                known, distinct, places = unclear_strings(part, row["answers"])
                found = np.concatenate([part.strings(np.flatnonzero(known))[0], places[distinct.later | distinct.answered(row["more"], "known")]])
                change = np.zeros(len(part.data) + 1, np.int32)
                np.add.at(change, part.at[found], 1)
                np.add.at(change, part.at[found] + length, -1)
                removed = np.cumsum(change[:-1]) > 0
                out = []
                for doc_id, a, b in zip(part.doc_ids.tolist(), part.starts, part.ends, strict=True):
                    gone = removed[a:b]
                    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    kept = part.data[a:b][~gone].tobytes()
                    out.append({"doc_id": doc_id, "n_bytes": int(b - a), "n_removed": int(gone.sum()), "n_spans": spans, "kept": kept})
                if out:
                    yield pa.RecordBatch.from_pylist(out)

    documents.mapInArrow(slices, _SLICE).write.parquet(f"{folder}/slices")
    texts = spark.read.parquet(f"{folder}/slices")
    _look_up(texts.mapInArrow(runs, _ENTRIES)).write.parquet(f"{folder}/runs")
    texts = texts.join(spark.read.parquet(f"{folder}/runs"), "slice", "left")
    more = _look_up(texts.mapInArrow(strings, _ENTRIES)).withColumnRenamed("answers", "more")
    return texts.join(more, "slice", "left").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
