"""Texts of an Arrow column as arrays of bytes, words and hashes, for work on many texts at once."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in groups of so many bytes; a longer text makes a group of its own.
GROUP_BYTES = 4 << 20


def give_back_memory() -> None:
    """Returns what this process no longer uses to the system. Python workers wait for further tasks for a while,
    also for those of stages that need the memory elsewhere."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # Linux only
    if trim:
        trim(0)


def small_texts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in slices of about :data:`GROUP_BYTES` of text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(size):
        end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + GROUP_BYTES, "right")))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins, with the end at last. Nulls are
    empty. The bytes are read-only."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def spans(ids: np.ndarray, at: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen spans of ``ids`` in a row, and where each begins, with the end at last. Span i reaches from
    ``at[i]`` to ``at[i + 1]``."""
    lengths = (at[which + 1] - at[which]).astype(np.int32)
    upto = np.zeros(len(which) + 1, np.int64)
    lengths.cumsum(out=upto[1:])
    places = np.repeat(at[which] - upto[:-1], lengths)
    places += np.arange(len(places))
    return ids[places], upto


def in_a_row(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all lists, and where each list's begin, with the end at last."""
    at = np.zeros(len(lists) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)), out=at[1:])
    return np.fromiter(chain.from_iterable(lists), np.uint32, at[-1]), at


class WordIds:
    """The ids of texts whose ids are those of their words: each word is encoded once and kept for the texts
    that follow. ``cut`` tells for each byte whether a word begins there, and ``encode`` gives the ids of new
    words, as :func:`in_a_row` does. When too many words are known, those that came only once are forgotten."""

    MAX_WORDS = 250_000

    def __init__(self, cut: Callable[[np.ndarray], np.ndarray], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.cut, self.encode = cut, encode
        self.known: dict[str, int] = {}
        self.ids, self.at, self.seen = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _forget_rare(self) -> None:
        keep = np.flatnonzero(self.seen > 1)
        if len(keep) > self.MAX_WORDS // 2:
            keep = np.sort(np.argsort(-self.seen, kind="stable")[: self.MAX_WORDS // 2])
        words = list(self.known)
        self.known = {words[place]: i for i, place in enumerate(keep.tolist())}
        self.ids, self.at = spans(self.ids, self.at, keep)
        self.seen = self.seen[keep] // 2

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self.known) > self.MAX_WORDS:
            self._forget_rare()
        new = [w for w in words if w not in self.known]
        ids, at = self.encode(new)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.ids, self.at = np.concatenate([self.ids, ids]), np.concatenate([self.at, self.at[-1] + at[1:]])
        self.seen = np.concatenate([self.seen, np.zeros(len(new), np.int32)])
        places = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.seen[places] += 1
        return places

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, with the end at last."""
        data, offsets = text_bytes(texts)
        begins = np.ones(len(data) + 1, bool)
        begins[:-1] = self.cut(data)
        begins[offsets] = True
        word_at = np.flatnonzero(begins)
        buffers = [None, pa.py_buffer(word_at), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_at) - 1, buffers).dictionary_encode()
        place = self._places(words.dictionary.to_pylist())
        ids, upto = spans(self.ids, self.at, place[words.indices.to_numpy()])
        return ids, upto[np.searchsorted(word_at, offsets)]


# Lower case for A to Z, every other byte as it is.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread over the whole range; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each place, the eight bytes from there as one integer; zeros follow the end. A view, so
    only the places that are looked at cost anything."""
    padded = np.zeros(len(data) + 64, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(data) + 56,), (1,))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in a row, and where each text's words begin, with the
    end at last. Words are runs of bytes other than space, tab and the line and page breaks, with A
    to Z in lower case."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    lengths = ends - starts
    hashes = mixed(lengths.astype(np.uint64) * _ODD)
    eight, longer, done = eight_bytes(data), np.arange(len(starts)), 0
    while len(longer):
        left = np.minimum(lengths[longer] - done, 8).astype(np.uint64)
        own = eight[starts[longer] + done] & (~np.uint64(0) >> (np.uint64(64) - np.uint64(8) * left))
        hashes[longer] = mixed((hashes[longer] ^ own) * _ODD)
        done += 8
        longer = longer[lengths[longer] > done]
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` words in a row from each place on; the last places have fewer."""
    found = words.copy()
    for i in range(1, size):
        found[:-i] = mixed(found[:-i] * _ODD + words[i:])
    return found
