"""Token files: the token ids of a corpus in the order of its documents, entropy-coded so that any
part can be read alone.

A file is a Parquet table with one row for each segment of a few million ids. A segment holds whole
documents, one frequency table, and the blocks coded with it (see :mod:`atmguard.llm.rans`).
Segments are written and read by separate tasks, so a lost task costs its own segments only.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.pandas.types import from_arrow_schema as to_spark_schema

from atmguard.llm import rans
from atmguard.llm.textbytes import WordIds, give_back_memory, in_a_row, small_texts, spans

# A segment ends with the document that fills it.
SEGMENT_IDS = 1 << 21
DOCUMENTS_AT_ONCE = 1_000
_MARKS = np.isin(np.arange(256), list(b".,;:!?"))
_BLOCK = pa.struct([("symbols", pa.int32()), ("checkpoints", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])
_SEGMENT = pa.schema(
    [
        ("part", pa.int32()),
        ("first", pa.int64()),  # ids of this part before the segment
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
        ("symbols", pa.binary()),
        ("frequencies", pa.binary()),
        ("blocks", pa.list_(_BLOCK)),
    ]
)
_DOCUMENT = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary())])


def _word_begins(data: np.ndarray) -> np.ndarray:
    """Words begin behind white space and with the marks behind a Latin letter."""
    begins = np.zeros(len(data), bool)
    if len(data):
        before, second = data[:-1], np.concatenate([[0], data[:-2]])
        accented = (second == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
        letter = ((before | 32) >= ord("a")) & ((before | 32) <= ord("z")) | accented
        begins[1:] = (before == 32) | ((before >= 9) & (before <= 13)) | letter & _MARKS[data[1:]]
    return begins


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins letters with the marks behind
    them, so that each word can be encoded once. Words of Latin letters skip the search for such borders, and
    many of them are encoded at once: each ends with a token that ends words."""

    _LETTERS = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
    WORDS_AT_ONCE = 64

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = Tokenizer(self.tokenizer.model)

        bytes_only = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), bytes_only])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.words = WordIds(_word_begins, self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        bare = pc.utf8_rtrim(pa.array(words, pa.large_string()), " \n")
        plain = pc.match_substring_regex(bare, self._LETTERS)
        letters, other = pc.utf8_lower(bare.filter(plain)).dictionary_encode(), bare.filter(pc.invert(plain))
        count = len(letters.dictionary)
        names = letters.dictionary.to_pylist()
        joined = [" ".join(names[i : i + self.WORDS_AT_ONCE]) for i in range(0, count, self.WORDS_AT_ONCE)]
        ids, _ = in_a_row([e.ids for e in self.letters.encode_batch_fast(joined, add_special_tokens=False)])
        more, at = in_a_row([e.ids for e in self.tokenizer.encode_batch_fast(other.to_pylist(), add_special_tokens=False)])
        at = np.concatenate([[0], np.flatnonzero(self.ends_word[ids]) + 1, len(ids) + at[1:]])
        which, is_plain = np.empty(len(words), np.int64), plain.to_numpy(zero_copy_only=False)
        which[is_plain] = letters.indices.to_numpy()
        which[~is_plain] = count + np.arange(len(other))
        return spans(np.concatenate([ids, more]), at, which)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, each followed by ``end_id``, and the number of each."""
        found, at = self.words.of_texts(texts)
        return np.insert(found, at[1:], end_id), np.diff(at) + 1


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker, so that later tasks find the words it knows."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and threads cost more than they save
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<u4").tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<u4")


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encodes ``documents`` (``doc_id, text``) in ascending ``doc_id`` order, each text followed by
    ``end_id``, and writes them to ``path``. A null text has no ids but the end; other columns are
    not read. ``doc_id`` is unique and not null."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        ids, doc_ids, lengths = [], [], []

        def segment() -> pa.RecordBatch:
            symbols = np.concatenate(ids)
            table = rans.frequency_table(symbols)
            row = {
                "part": part,
                "first": first,
                "n_ids": len(symbols),
                "doc_ids": np.concatenate(doc_ids),
                "doc_lengths": np.concatenate(lengths),
                "symbols": _packed(table[0]),
                "frequencies": _packed(table[1]),
                "blocks": [block._asdict() for block in rans.encode(symbols, table)],
            }
            return pa.RecordBatch.from_pylist([row], _SEGMENT)

        for batch in batches:
            for some in small_texts(batch, "text"):
                found, counts = encoder.encode(some.column("text"), end_id)
                ids.append(found)
                doc_ids.append(some.column("doc_id").to_numpy())
                lengths.append(counts)
                if sum(map(len, ids)) >= SEGMENT_IDS:
                    yield segment()
                    first += sum(map(len, ids))
                    ids, doc_ids, lengths = [], [], []
        if ids:
            yield segment()
        give_back_memory()

    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, to_spark_schema(_SEGMENT))
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files at ``path``: ``doc_id``, ``start`` (ids of all documents before it)
    and ``ids`` (binary, little-endian unsigned 32-bit integers, the end id included)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = _unpacked(row["symbols"]), _unpacked(row["frequencies"])
                ids = rans.decode([rans.Block(**block) for block in row["blocks"]], table).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                for i in range(0, len(ends), DOCUMENTS_AT_ONCE):
                    some = slice(i, i + DOCUMENTS_AT_ONCE)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "part": np.full(len(ends[some]), row["part"], np.int32),
                            "first": starts[some] + row["first"],
                            "doc_id": row["doc_ids"][some],
                            "ids": [ids[4 * a : 4 * b] for a, b in zip(starts[some], ends[some], strict=True)],
                        },
                        _DOCUMENT,
                    )

    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))  # one row for each writing task
    return (
        segments.mapInArrow(decode, to_spark_schema(_DOCUMENT))
        .join(F.broadcast(offsets), "part")
        .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "ids")
    )
