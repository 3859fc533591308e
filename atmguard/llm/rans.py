"""Range asymmetric numeral system (rANS) coding of integer symbols with one static frequency table.

The symbols are cut into blocks that can be decoded alone. A block is dealt over interleaved
lanes, each with a coder state of its own, and the states and the place in the block's words are
noted at regular checkpoints, so decoding can start at any of them. All blocks, lanes and
checkpoints of one call are worked on side by side as array elements.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

LANES = 64
STEPS = 1024  # symbols of each lane in a block
CHECKPOINT_STEPS = 256
TABLE_BITS = 20  # frequencies add up to 2 ** TABLE_BITS
_LOW = np.uint64(1 << 31)  # states stay at or above this between steps
_WORD = np.uint64(32)


class Block(NamedTuple):
    symbols: int
    checkpoints: bytes  # for each checkpoint, the place in the words, then the lanes' states
    words: bytes
    crc32: int  # of the symbols as little-endian 32-bit integers


def frequency_table(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct symbols in ascending order and their frequencies, at least 1 each and together
    2 ** TABLE_BITS."""
    distinct, counts = np.unique(symbols, return_counts=True)
    room = (1 << TABLE_BITS) - len(distinct)
    if room < 0:
        raise ValueError(f"more than {1 << TABLE_BITS} distinct symbols")
    frequencies = 1 + counts * room // max(1, counts.sum())
    if len(distinct):
        frequencies[counts.argmax()] += (1 << TABLE_BITS) - frequencies.sum()
    return distinct.astype(np.uint32), frequencies.astype(np.uint32)


def encode(symbols: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> list[Block]:
    """``symbols`` (all of them in ``table``) as blocks in order; none for no symbols."""
    if not len(symbols):
        return []
    distinct, frequencies = table
    starts = np.cumsum(frequencies, dtype=np.uint64) - frequencies
    per_block = LANES * STEPS
    blocks = -(-len(symbols) // per_block)
    steps = STEPS if blocks > 1 else -(-len(symbols) // LANES)
    place_of = np.zeros(int(distinct[-1]) + 1, np.int32)
    place_of[distinct] = np.arange(len(distinct))
    places = np.full(blocks * steps * LANES, frequencies.argmax(), np.int32)  # the last block is filled up
    places[: len(symbols)] = place_of[symbols]
    places = places.reshape(blocks, steps, LANES)
    state = np.full((blocks, LANES), _LOW)
    emitted = np.zeros(places.shape, bool)
    words = np.zeros(places.shape, np.uint32)
    saved = {}
    for step in range(steps - 1, -1, -1):
        at = places[:, step]
        frequency = frequencies[at].astype(np.uint64)
        full = state >= frequency << np.uint64(63 - TABLE_BITS)
        emitted[:, step] = full
        words[:, step] = state.astype(np.uint32)
        state = np.where(full, state >> _WORD, state)
        whole = state // frequency
        state = (whole << np.uint64(TABLE_BITS)) + (state - whole * frequency) + starts[at]
        if step % CHECKPOINT_STEPS == 0:
            saved[step] = state
    out = []
    for b in range(blocks):
        own = symbols[b * per_block : (b + 1) * per_block]
        upto = np.concatenate([[0], emitted[b].sum(axis=1).cumsum()])
        notes = [np.concatenate([[np.uint64(upto[step])], saved[step][b]]) for step in sorted(saved)]
        crc = zlib.crc32(own.astype("<u4").tobytes())
        out.append(Block(len(own), np.concatenate(notes).astype("<u8").tobytes(), words[b][emitted[b]].astype("<u4").tobytes(), crc))
    return out


def decode(blocks: list[Block], table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The symbols of ``blocks``, from every checkpoint at once. Raises ValueError if a block does
    not match its checksum."""
    if not blocks:
        return np.zeros(0, np.uint32)
    distinct, frequencies = table
    starts = np.cumsum(frequencies, dtype=np.uint64) - frequencies
    slots = np.repeat(np.arange(len(distinct), dtype=np.int32), frequencies)
    words = np.concatenate([*(np.frombuffer(b.words, "<u4") for b in blocks), np.zeros(LANES, np.uint32)])
    notes = [np.frombuffer(b.checkpoints, "<u8").reshape(-1, LANES + 1) for b in blocks]
    first_word = np.cumsum([0] + [len(b.words) // 4 for b in blocks])
    at = np.concatenate([n[:, 0].astype(np.int64) + w for n, w in zip(notes, first_word, strict=False)])
    state = np.concatenate([n[:, 1:] for n in notes])
    steps = min(CHECKPOINT_STEPS, max(-(-b.symbols // LANES) for b in blocks))
    found = np.empty((len(state), steps, LANES), np.uint32)
    mask = np.uint64((1 << TABLE_BITS) - 1)
    for step in range(steps):
        low = state & mask
        place = slots[low.astype(np.int64)]
        found[:, step] = distinct[place]
        state = frequencies[place] * (state >> np.uint64(TABLE_BITS)) + low - starts[place]
        short = state < _LOW
        order = short.cumsum(axis=1)
        next_words = words[np.minimum(at[:, None] + order - short, len(words) - 1)]
        state = np.where(short, (state << _WORD) | next_words, state)
        at += order[:, -1]
    out, row = [], 0
    for block, note in zip(blocks, notes, strict=True):
        own = found[row : row + len(note)].reshape(-1)[: block.symbols]
        row += len(note)
        if len(own) != block.symbols or zlib.crc32(own.astype("<u4").tobytes()) != block.crc32:
            raise ValueError("a block of symbols does not match its checksum")
        out.append(own)
    return np.concatenate(out)
