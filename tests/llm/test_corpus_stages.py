"""Each stage of the corpus pipeline on its own: what it takes out, and that it leaves the rest alone."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, letters="abcdefghijklmnop", words=60):
    rng = random.Random(seed)
    vocabulary = ["".join(random.Random(f"{letters}{i}").choices(letters, k=2 + i % 7)) for i in range(300)]
    return " ".join(rng.choices(vocabulary, k=words))


@pytest.fixture
def corpus(spark):
    def build(texts, langs=None):
        langs = langs or ["en"] * len(texts)
        rows = [(i, t, lang, "web", None if t is None else len(t)) for i, (t, lang) in enumerate(zip(texts, langs, strict=True))]
        return spark.createDataFrame(rows, SCHEMA)

    return build


def _left(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return {r.doc_id: r.text for r in df.collect()}


def test_documents_without_a_known_language_go(spark, corpus, work_dir):
    texts = [_text(i, "abcdefgh" if i % 2 else "stuvwxyz") for i in range(40)]
    docs = corpus([*texts, None, "", "12.5 %"], [*["one" if i % 2 else "two" for i in range(40)], None, "one", "two"])
    assert _left(corpus_pipeline.known_language(spark, docs, work_dir)) == dict(enumerate(texts))


def test_recurring_lines_go_and_lengths_follow(spark, corpus, work_dir):
    notice = "All rights reserved by the owners of this site and their partners"
    texts = [f"{_text(2 * i)}\n{notice}\n{_text(2 * i + 1)}" for i in range(30)]
    left = corpus_pipeline.without_boilerplate(spark, corpus([*texts, None, ""]), work_dir)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in left.collect())
    assert _left(left) == {i: t.replace(f"{notice}\n", "") for i, t in enumerate(texts)} | {30: None, 31: ""}


def test_one_document_of_each_group_of_copies_stays(spark, corpus, work_dir):
    long = _text(1, words=400_000)  # over two million characters
    texts = [long, _text(2, words=200), long + " end", _text(2, words=200) + " end", _text(3), None, "", None]
    left = _left(corpus_pipeline.without_near_duplicates(spark, corpus(texts), work_dir))
    assert sorted(left) == [0, 1, 4, 5, 6, 7]
    assert left[0] == long


def test_documents_with_benchmark_passages_go(spark, corpus, work_dir):
    item = _text(4, words=40)
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    words = item.split()
    reordered = " ".join([*words[20:], "and", *words[:20]])
    texts = [_text(5), f"{_text(6)} {item.upper()} {_text(7)}", reordered, f"{_text(8, words=300_000)} {item}", None, "", item[:40]]
    left = _left(corpus_pipeline.without_benchmark(spark, corpus(texts), work_dir))
    assert sorted(left) == [0, 4, 5, 6]


def test_pieces_decode_to_the_text(spark, corpus, work_dir):
    texts = [_text(9), "Zoë's café", "", None, _text(10, words=200_000)]
    found = {r.doc_id: r for r in corpus_pipeline.as_pieces(spark, corpus(texts), work_dir).collect()}
    assert {i: r.text or "" for i, r in found.items()} == {i: t or "" for i, t in enumerate(texts)}
