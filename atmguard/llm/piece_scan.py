"""SentencePiece encoding and decoding by a max-plus scan.

A text's pieces are the ones with the highest total score. Texts longer than a chunk are not searched
from end to end: each chunk gives a matrix of the best scores between the ways a piece may reach over
its two borders. Such matrices combine associatively, with maximum for addition and addition for
multiplication, so a scan over them finds how the best pieces cross every border, and then each chunk is
traced back alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmguard.llm.textbytes import WordIds, give_back_memory, in_a_row, small_texts
from atmguard.session import run_folder

# Texts up to this length are searched in one go; cutting a text costs about as much as searching it.
CHUNK_CHARS = 50_000
# Scores are integers, so sums do not depend on the order of addition.
SCALE = 1_000_000
NONE = -(1 << 60)

# Words begin at a space behind another character and on both sides of a line break.
_WORD = re.compile(r" *[^ \n]+| +|\n")


def _word_begins(data: np.ndarray) -> np.ndarray:
    before = np.concatenate([[0], data[:-1]])
    return (data == 10) | (before == 10) | ((data == 32) & (before != 32))


class Pieces:
    """The pieces of a SentencePiece model. Spaces stand for the model's space mark, so the mark itself is
    an ordinary character; characters without a piece are spelled in bytes.

    A piece's score is its log probability. Models that give only the order in which pieces were merged
    get probabilities that fall with the rank, as word frequencies do.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        coder = SentencePieceProcessor(model_proto=model)
        ids = range(coder.vocab_size())
        plain = [i for i in ids if not (coder.is_byte(i) or coder.is_control(i) or coder.is_unknown(i) or coder.is_unused(i))]
        pieces = [coder.id_to_piece(i).replace("▁", " ") for i in plain]
        given = [coder.get_score(i) for i in plain]
        ranked = all(score == int(score) for score in given)
        if ranked:
            order = sorted(range(len(plain)), key=lambda k: -given[k])
            given = [0.0] * len(plain)
            for rank, k in enumerate(order):
                given[k] = -log(rank + 2) - log(log(len(plain) + 2))
        self.table = {p: (i, round(SCALE * s)) for p, i, s in zip(pieces, plain, given, strict=True) if "\n" not in p and " " not in p.lstrip(" ")}
        self.longest = max(map(len, self.table))
        # Every beginning of a piece; those that are no pieces themselves never win.
        self.begun = {p[:n]: ([], 2 * NONE) for p in self.table for n in range(1, len(p))}
        self.begun.update((p, ([i], s)) for p, (i, s) in self.table.items())
        self.scores: dict[str, int] = {}
        self.bytes = {int(coder.id_to_piece(i)[1:-1], 16): i for i in ids if coder.is_byte(i)}
        self.byte_score = 2 * min(score for _, score in self.table.values())
        texts = dict(zip(self.bytes.values(), (bytes([b]) for b in self.bytes), strict=True))
        texts.update((i, p.encode()) for p, (i, _) in self.table.items())
        self.spelled = pa.array([texts.get(i, b"") for i in ids], pa.large_binary())
        self.texts = WordIds(_word_begins, lambda words: in_a_row([self.best(w)[1] for w in words]))

    def _spelled(self, character: str) -> tuple[int, list[int]]:
        """Score and ids of a character that has no piece."""
        ids = [self.bytes[b] for b in character.encode()]
        return self.byte_score * len(ids), ids

    def best(self, text: str) -> tuple[int, list[int]]:
        """Score and ids of the best pieces of one word."""
        begun, end = self.begun, len(text)
        score, last = [0] + [NONE] * end, [(0, [])] * (end + 1)
        for i in range(end):
            if text[i] not in self.table:
                one, ids = self._spelled(text[i])
                if score[i] + one > score[i + 1]:
                    score[i + 1], last[i + 1] = score[i] + one, (i, ids)
            for j in range(i + 1, end + 1):
                found = begun.get(text[i:j])
                if found is None:
                    break
                if score[i] + found[1] > score[j]:
                    score[j], last[j] = score[i] + found[1], (i, found[0])
        ids, i = [], end
        while i:
            i, own = last[i]
            ids.append(own)
        return score[-1], [i for own in reversed(ids) for i in own]

    def _score(self, word: str) -> int:
        if word not in self.scores:
            if len(self.scores) > WordIds.MAX_WORDS:
                self.scores.clear()
            self.scores[word] = self.best(word)[0]
        return self.scores[word]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, with the end at last."""
        return self.texts.of_texts(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids spell."""
        spelled = self.spelled.take(ids.flatten())
        at = np.frombuffer(spelled.buffers()[1], np.int64)[: len(spelled) + 1]
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        buffers = [None, pa.py_buffer(at[ends].copy()), spelled.buffers()[2] or pa.py_buffer(b"")]
        return pa.Array.from_buffers(pa.large_string(), len(ids), buffers)

    def _over_border(self, text: str, start: int, border: int) -> np.ndarray:
        """Best score from ``start`` to each place from the border on, by pieces that begin before it."""
        score = [NONE] * (border + self.longest)
        score[start] = 0
        for i in range(start, border):
            if score[i] > NONE:
                if text[i] not in self.table:
                    score[i + 1] = max(score[i + 1], score[i] + self._spelled(text[i])[0])
                for j in range(i + 1, len(text) + 1):
                    found = self.begun.get(text[i:j])
                    if found is None:
                        break
                    score[j] = max(score[j], score[i] + found[1])
        return np.array(score[border:])

    def transfer(self, text: str, border: int) -> np.ndarray:
        """The matrix of a chunk: best score from entering with so many characters taken by the last chunk's
        piece (row) to leaving with so many taken of the next chunk (column). ``text`` goes on behind the
        border as far as a piece may reach.

        No piece reaches over the beginning of a word, so the words in between count once for all rows.
        """
        starts = [m.start() for m in _WORD.finditer(text) if 0 < m.start() < border and (text[m.start()] in " \n" or text[m.start() - 1] == "\n")]
        if not starts:
            return np.array([self._over_border(text, a, border) for a in range(self.longest)])
        between = sum(self._score(text[a:b]) for a, b in zip(starts, starts[1:], strict=False))
        enter = [self.best(text[a : starts[0]])[0] if a <= starts[0] else NONE for a in range(self.longest)]
        return np.maximum(np.add.outer(enter, self._over_border(text, starts[-1], border)) + between, NONE)


def combine(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Max-plus products of matrices: the transfer over a stretch and the one behind it."""
    return np.maximum((one[..., :, :, None] + other[..., None, :, :]).max(axis=-2), NONE)


def crossings(transfers: np.ndarray) -> list[tuple[int, int]]:
    """For each chunk of a text, the characters taken by the piece from before it, and those that its own
    last piece takes of the next chunk."""
    upto, reach = transfers.copy(), 1
    while reach < len(upto):  # after each step, a matrix covers twice as many chunks up to its own
        upto[reach:] = combine(upto[:-reach], upto[reach:])
        reach *= 2
    out, leave = [], 0
    for i in range(len(transfers) - 1, -1, -1):
        enter = int((upto[i - 1][0] + transfers[i][:, leave]).argmax()) if i else 0
        out.append((enter, leave))
        leave = enter
    return out[::-1]


_loaded: dict[int, Pieces] = {}


def _pieces(model: bytes) -> Pieces:
    """One table for each Python worker, so that later tasks find the words it knows."""
    key = zlib.crc32(model)
    if key not in _loaded:
        _loaded[key] = Pieces(model)
    return _loaded[key]


def _with_ids(keys: list[pa.Array], names: list[str], found: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    ids = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(found.astype(np.int32)))
    return pa.RecordBatch.from_arrays([*keys, ids], [*names, "ids"])


def encode_documents(documents: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` (array of piece ids) of ``documents``. A text is read with one space before it,
    as the model's own encoder does; null and empty texts have no ids. ``doc_id`` is unique and not null;
    other columns are not read. The length of a chunk does not change a text's score."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text"))
    long_text = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in small_texts(batch, "text"):
                yield _with_ids([some.column("doc_id")], ["doc_id"], *_pieces(model).encode(some.column("text")))
        give_back_memory()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = _pieces(model).longest - 1
        for batch in batches:
            for row in batch.to_pylist():
                for i, at in enumerate(range(0, len(row["text"]), chunk_chars)):
                    rest = len(row["text"]) - at
                    one = {"doc_id": row["doc_id"], "chunk": i, "border": min(chunk_chars, rest), "text": row["text"][at : at + chunk_chars + reach]}
                    yield pa.RecordBatch.from_pylist([one])

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_pieces(model).transfer(t.as_py(), b.as_py()).tobytes() for t, b in zip(batch.column("text"), batch.column("border"), strict=True)]
            yield batch.append_column("transfer", pa.array(found, pa.binary()))
        give_back_memory()

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        matrices = np.array([np.frombuffer(t, np.int64) for t in table.column("transfer").to_pylist()])
        size = round(matrices.shape[1] ** 0.5)
        enter, leave = zip(*crossings(matrices.reshape(-1, size, size)), strict=True)
        return pa.table({"doc_id": table.column("doc_id"), "chunk": table.column("chunk"), "enter": pa.array(enter, pa.int32()), "leave": pa.array(leave, pa.int32())})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column("doc_id"), batch.column("chunk")]
            yield _with_ids(keys, ["doc_id", "chunk"], *_pieces(model).encode(batch.column("text")))
        give_back_memory()

    folder = run_folder(spark, "pieces")
    chunks = texts.filter(long_text).mapInArrow(cut, "doc_id long, chunk long, border long, text string")
    chunks.repartition("doc_id", "chunk").mapInArrow(
        transfer, "doc_id long, chunk long, border long, text string, transfer binary"
    ).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    # A matrix for each chunk of one text, a tenth of the text's size.
    borders = chunks.select("doc_id", "chunk", "transfer").groupBy("doc_id").applyInArrow(scan, "doc_id long, chunk long, enter int, leave int")
    own = F.expr("substring(text, enter + 1, border + leave - enter)").alias("text")
    traced = chunks.join(borders, ["doc_id", "chunk"]).select("doc_id", "chunk", own).mapInArrow(trace, "doc_id long, chunk long, ids array<int>")
    joined = traced.groupBy("doc_id").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda c: c["ids"])).alias("ids"))
    # Kept, because encoding is the costly step, and so that no task needs a second Python process for what follows.
    texts.filter(~long_text).mapInArrow(encode, "doc_id long, ids array<int>").union(joined).write.parquet(f"{folder}/ids")
    return spark.read.parquet(f"{folder}/ids")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids`` and the ``text`` that the ids spell, without the space before it."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.utf8_slice_codeunits(_pieces(model).decode(batch.column("ids")), 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), texts.cast(pa.string())], ["doc_id", "ids", "text"])
        give_back_memory()

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
