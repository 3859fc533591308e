"""Language identification by compression: a text belongs to the language whose sample text, used
as a raw-content zstandard dictionary, makes it smallest.

Each text is compressed whole, in blocks short enough for the dictionary to matter in every one of
them. The sizes of all blocks are added for each language; a narrow lead of the best language over
the second best marks the answer as doubtful.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmguard.llm.keyranges import hashed_fraction

# Bound of what is learned for each language: so many pieces of so many characters, each from
# another document.
SAMPLE_PIECES = 100
PIECE_CHARS = 2_000
BLOCK_BYTES = 4_096
LEVEL = 3
# A lead below this share of the second smallest size is too narrow.
MIN_LEAD = 0.002
UNDETERMINED = "und"
# Digits, marks and symbols say nothing about the language; each run of them counts as one space.
NOT_LETTERS = re.compile(r"[\W\d_]+")


def learn_languages(labelled: DataFrame, pieces: int = SAMPLE_PIECES) -> dict[str, bytes]:
    """Lower-case sample text for each language of ``labelled`` (``doc_id, text, lang``), from at
    most ``pieces`` documents each. They are chosen by a hash of the id, so every run learns the
    same. Rows without text or language are left out."""
    known = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 2.0 * pieces / n))])
    start = F.greatest(F.lit(1), F.floor((F.char_length("text") - PIECE_CHARS) / 2)).cast("int")
    chance = hashed_fraction(F.col("doc_id"))
    drawn = (
        known.filter(chance < share[F.col("lang")])
        .select("lang", chance.alias("chance"), F.lower(F.substring(F.col("text"), start, F.lit(PIECE_CHARS))).alias("piece"))
        .collect()
    )
    drawn.sort(key=lambda row: (row["chance"], row["piece"]))
    samples = {lang: " ".join([row["piece"] for row in drawn if row["lang"] == lang][:pieces]) for lang in sorted(counts)}
    return {lang: NOT_LETTERS.sub(" ", sample).encode() for lang, sample in samples.items()}


def _sizes(samples: dict[str, bytes]) -> Callable[[str], list[int]]:
    coders = []
    for sample in samples.values():
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary))

    def sizes(text: str) -> list[int]:
        data = NOT_LETTERS.sub(" ", text.lower()).encode()
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        return [sum(len(coder.compress(block)) for block in blocks) for coder in coders]

    return sizes


def predict_language(text: Column, samples: dict[str, bytes]) -> Column:
    """The language of a text as a struct of ``lang``, ``lead`` (0 to 1, by how much of the second
    smallest size the best language is smaller) and ``rejected`` (the lead is below
    :data:`MIN_LEAD`). A text that is null or has no letter is ``und``, with lead 0, rejected, and
    so is every text if nothing was learned. Of equal sizes, the language first in alphabetical
    order wins."""
    names = list(samples)

    @F.pandas_udf("lang string, lead double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sizes = _sizes(samples)
        for texts in batches:
            rows = []
            for one in texts:
                if not names or one is None or not any(map(str.isalpha, one)):
                    rows.append((UNDETERMINED, 0.0, True))
                    continue
                found = sizes(one)
                best = min(range(len(names)), key=found.__getitem__)
                second = min(found[:best] + found[best + 1 :], default=None)
                lead = 1.0 if second is None else 1 - found[best] / second
                rows.append((names[best], lead, lead < MIN_LEAD))
            yield pd.DataFrame(rows, columns=["lang", "lead", "rejected"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all that measures accuracy and is never learned
    from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def predict_documents(documents: DataFrame) -> DataFrame:
    """Learns from the documents that are not held out and predicts the language of all of them
    from their texts alone: ``doc_id, held_out, lang_pred, score, rejected``."""
    docs = documents.select("doc_id", "text", "lang")
    samples = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_language(F.col("text"), samples).alias("p"))
    return found.select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.lead").alias("score"), F.col("p.rejected").alias("rejected")
    )
