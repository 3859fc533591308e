"""Each operator against a plain version of itself, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from atmguard.llm import (
    components,
    decontamination,
    html_text,
    language_id,
    line_templates,
    merkle,
    near_duplicates,
    piece_scan,
    queries,
    rans,
    repeated_spans,
    sharding,
    token_files,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "\n\n", "a", "Zoë's  café, l'été.", "…", "x" * 3000, "▁   tab\tend ", "<|endoftext|> 12.5%", "same text", "same text"]


def _sentences(seed, n, words=400):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(30, 90))) for _ in range(n)]


# --- token files --------------------------------------------------------------------------------


@pytest.mark.parametrize("n", [0, 1, 63, 65, 70_000])
def test_symbols_survive_coding(n):
    symbols = np.minimum(np.random.default_rng(n).pareto(1, n) * 5, 49_000).astype(np.uint32)
    table = rans.frequency_table(symbols)
    blocks = rans.encode(symbols, table)
    assert (rans.decode(blocks, table) == symbols).all()
    if blocks:
        with pytest.raises(ValueError, match="checksum"):
            rans.decode([blocks[0]._replace(crc32=blocks[0].crc32 ^ 1), *blocks[1:]], table)


def test_token_files_hold_what_the_tokenizer_gives(spark, documents, work_dir):
    from tokenizers import Tokenizer

    texts = [*ODD, "It's A.B!c 'S ,' ÀÉ× x÷y. 中文 ﬁ", *_sentences(1, 20)]
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    with open(path) as file:
        token_files.write_token_files(documents(texts), f"{work_dir}/tokens", file.read(), 1)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{work_dir}/tokens").collect()}
    start = 0
    for i, encoded in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        ids = [*encoded.ids, 1]
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, ids), texts[i]
        start += len(ids)
    assert len(found) == len(texts)


# --- shards -------------------------------------------------------------------------------------


def test_shards_are_even_gapless_and_keep_equal_keys_together(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") == 1, None).otherwise(F.xxhash64(F.col("id") % 900)).alias("key"),
        (F.col("id") % 50 + 1).alias("size"),
        F.lit("x").alias("shard"),
    )
    found = sharding.shard_by_size(rows, "key", "doc_id", "size", 8, ranges=32).toPandas()
    totals = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and len(totals) == 8 and totals.max() < 1.1 * totals.min()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    small = found[(found["key"] != 7) & found["key"].notna()]
    assert small.groupby("key")["shard"].nunique().max() == 1 and found[found["key"] == 7]["shard"].nunique() > 1


# --- recurring lines ----------------------------------------------------------------------------


def test_recurring_lines_go_and_copied_documents_stay(documents):
    bodies = _sentences(2, 30)
    texts = [f"Posted on the 0{i % 9 + 1}.05. by the staff of {w.split()[0]}\n{w}" for i, w in enumerate(bodies[:12])]
    copies = [bodies[20] + "\n" + bodies[21]] * 12
    found = line_templates.drop_recurring_lines(documents([*texts, *copies, None, "", "\n"])).orderBy("doc_id").collect()
    assert [r.text for r in found] == [*bodies[:12], *copies, None, "", "\n"]
    assert [r.n_lines_dropped for r in found] == [1] * 12 + [0] * 15
    assert found[3].component == 7 and found[3].slot == 3


def test_recurring_lines_go_whatever_their_hash(documents):
    bodies = _sentences(12, 96)
    notices = [f"{w} or later, all rights reserved by the makers" for w in ("Today", "Monday", "Spring", "Noon", "Dawn", "Winter", "Easter", "Night")]
    texts = [f"{notices[i // 12]}\n\n{body}" for i, body in enumerate(bodies)]
    found = line_templates.drop_recurring_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["\n" + body for body in bodies]


def test_fields_anywhere_in_a_line_are_variable(documents):
    rng, bodies, names = random.Random(15), _sentences(16, 200), _sentences(17, 1)[0].split()[:25]
    notices = [f"This text was sent by {rng.choice(names)} to our office and read by {rng.choice(names)} before it was printed" for _ in bodies]
    alike = [f"This text was {' '.join(rng.sample(body.split(), 15))}" for body in bodies]  # same length and beginning only
    texts = [f"{notice}\n{other}\n{body}" for notice, other, body in zip(notices, alike, bodies, strict=True)]
    copies = [bodies[0] + "\n" + bodies[1]] * 50
    found = line_templates.drop_recurring_lines(documents([*texts, *copies])).orderBy("doc_id").collect()
    assert [r.text for r in found] == [f"{other}\n{body}" for other, body in zip(alike, bodies, strict=True)] + copies


def test_working_names_do_not_clash_with_columns(documents):
    names = ["places", "others", "_places", "_doc_id", "line", "template", "path"]
    docs = documents(["One line\n" + body for body in _sentences(18, 8)]).select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    for row in line_templates.drop_recurring_lines(docs).collect():
        assert row.n_lines_dropped == 1 and [row[name] for name in names] == list(range(7))
    names = ["range", "row", "start", "_start", "place", "key", "bytes"]
    rows = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.lit(5).alias("weight"), *[F.lit(i).alias(name) for i, name in enumerate(names)])
    for row in sharding.shard_by_size(rows, "hash", "doc_id", "weight", 2).collect():
        assert [row[name] for name in names] == list(range(7))
    names = ["by_paragraph", "_by_paragraph", "ends", "_ends", "row"]
    for row in merkle.with_merkle_tree(docs.select("text", *[F.lit(i).alias(name) for i, name in enumerate(names)]), "text").collect():
        assert [row[name] for name in names] == list(range(5)) and row.root


# --- benchmark passages -------------------------------------------------------------------------


def test_benchmark_passages_are_found_whole_and_rearranged(spark, documents):
    item, other, filler, clean = _sentences(3, 4)
    words = item.split()
    half = len(words) // 2
    rearranged = " ".join([*words[half:], "in between", *words[:half]]).upper()
    benchmark = spark.createDataFrame([(5, item), (6, other), (7, None), (8, "too short")], "item_id int, text string")
    texts = [f"{filler} {item} {filler}", rearranged, clean, None, "too short", " ".join(words[:8])]
    found = {(r.doc_id, r.item_id): r.coverage for r in decontamination.find_leaks(documents(texts), benchmark).collect()}
    assert found == {(0, 5): 1.0, (1, 5): 1.0}
    assert decontamination.find_leaks(documents(texts), benchmark.limit(0)).count() == 0


def _tiles_by_force(item, doc, shortest):
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] is not None and item[i + n] == doc[d + n]:
                    n += 1
                best = min(best, (-n, i, d))
        n, i, d = -best[0], best[1], best[2]
        if n < shortest:
            return sorted(tiles)
        tiles.append((i, d, n))
        item[i : i + n] = doc[d : d + n] = [None] * n


def test_tiles_equal_plain_greedy_ones():
    rng = np.random.default_rng(4)
    for case in range(150):
        item, doc = (rng.integers(0, 2 + case % 4, n).astype(np.uint64) for n in rng.integers(1, 45, 2))
        if case % 3 == 0:  # the document repeats parts of the item, so matches are long and overlap
            cuts = rng.integers(0, len(item), 6)
            doc = np.concatenate([item[min(a, b) : max(a, b) + 1] for a, b in zip(cuts[::2], cuts[1::2], strict=True)])
        assert decontamination.greedy_tiles(item, doc, 3) == _tiles_by_force(item.tolist(), doc.tolist(), 3)


# --- page text ----------------------------------------------------------------------------------


def test_main_text_of_a_page():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies, yes, we do.</div><div class="has-sidebar"><div class="content"><h1>Title</h1>
      <p>One, two &amp;\n three</p><p><b>Four<br>five<p>Six<ul><li>a<li>b</ul><form>Name</form><script>if (a<b) x("</p>")</script>
      </div><aside>More, more, more</aside></div><section id="comments"><p>Nice, very nice, so nice, really</p></section>
      <footer>&copy; Us</footer></body></html>"""
    assert html_text.main_text(page) == "Title\n\nOne, two & three\n\nFour five\n\nSix\n\na\n\nb"
    for page, text in ((None, ""), ("", ""), ("<p", ""), ("just text", "just text"), ("<div>" * 300 + "deep", "deep")):
        assert html_text.main_text(page) == text


def test_all_sections_of_an_article_are_kept():
    body = "".join(f"<p>Paragraph {i}, with some text, and more of it.</p>" for i in range(20))
    sections = f"<div><h1>Title</h1></div><div>{body}</div><div><p>Short last section.</p></div>"
    for page in (f"<main>{sections}</main>", f"<body><header><h1>Site</h1></header><div>{sections}</div><div><a href=/>Next</a></div></body>"):
        blocks = html_text.main_text(page).split("\n\n")
        assert (len(blocks), blocks[0], blocks[-1]) == (22, "Title", "Short last section.")


# --- near duplicates ----------------------------------------------------------------------------


def _components_by_force(texts, words, percent):
    sets = []
    for t in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


@pytest.mark.parametrize("block_chars", [near_duplicates.BLOCK_CHARS, 2_000])
def test_near_duplicates_match_brute_force(documents, block_chars):
    rng, texts = random.Random(5), [None, "", " ", "a", "A", "a b", "a  b"]
    for base in _sentences(6, 5):
        for _ in range(9):
            copy = base.split()
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    found = near_duplicates.near_duplicates(documents(texts), 3, 85, block_chars).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == _components_by_force(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_unlinked_texts_are_compared_within_bands_only(monkeypatch):
    compared, linked = [], near_duplicates._Members.linked
    monkeypatch.setattr(near_duplicates._Members, "linked", lambda self, own, signature, among: compared.append(len(among)) or linked(self, own, signature, among))
    texts = [*_sentences(19, 1500), *[_sentences(20, 1)[0] + f" {i}" for i in range(500)]]
    sets = near_duplicates.shingle_sets(pa.array(texts), 3)
    rows = {"node": range(len(texts)), "text": texts, "signature": [row.tobytes() for row in near_duplicates._minima(sets)]}
    assert len(near_duplicates._link_block(pa.table({k: list(v) for k, v in rows.items()}), 3, 85)) == 499
    assert sum(compared) < 2 * len(texts)


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 901: 900}


# --- pieces -------------------------------------------------------------------------------------


@pytest.mark.parametrize("chunk_chars", [20_000, 40])
def test_pieces_spell_the_text_at_every_chunk_length(documents, chunk_chars):
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = [*ODD, *_sentences(7, 10), " leading\n\n and   inner  "]
    encoded = piece_scan.encode_documents(documents(texts), model, chunk_chars)
    found = {r.doc_id: r.text for r in piece_scan.decode_documents(encoded, model).collect()}
    assert [found[i] for i in range(len(texts))] == [t or "" for t in texts]


def test_chunks_do_not_change_the_best_score():
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        pieces = piece_scan.Pieces(file.read())
    rng = random.Random(8)
    for _ in range(50):
        text = "".join(rng.choices(["the", " ", "a", "tion", "ing", "\n", "é"], k=40))
        whole = pieces.transfer(text, len(text))[0, 0]
        size = rng.choice([16, 25, 40])
        parts = [pieces.transfer(text[a : a + size + pieces.longest - 1], min(size, len(text) - a)) for a in range(0, len(text), size)]
        joined = parts[0]
        for part in parts[1:]:
            joined = piece_scan.combine(joined, part)
        assert joined[0, 0] == whole


# --- repeated spans -----------------------------------------------------------------------------


def test_repeated_spans_match_brute_force(documents):
    rng, long = random.Random(9), _sentences(10, 6)
    texts = [None, "", "short", "é" * 60, "In. " * 60, "In. " * 40 + "x"]
    for _ in range(40):
        a, b = rng.choice(long), rng.choice(long)
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        texts.append(a[i : i + rng.randint(20, 200)] + b[j : j + rng.randint(20, 200)])
    seen, expected = set(), []
    for text in texts:
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {k for i, s in enumerate(strings) if s in seen for k in range(i, i + 50)}
        seen.update(strings)
        expected.append((len(data), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone)))
    found = repeated_spans.remove_repeats(documents(texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == expected


def test_texts_with_the_same_part_are_told_apart(documents):
    # Made up for the test: two strings that begin alike and whose hashes agree in 36 bits.
    texts = ["ejceabkmlorbriwqprdfhhklezqgsbjwwprybjzsnlwndtkqmj", "ejceabkmlorbriwqprmpcswvigdcaxwhfftyiqacqutflszqzz"]
    found = repeated_spans.remove_repeats(documents(texts)).orderBy("doc_id").collect()
    assert [bytes(r.kept).decode() for r in found] == texts


# --- fingerprints -------------------------------------------------------------------------------


def test_fingerprints_follow_edits(documents):
    texts = [*ODD, *_sentences(11, 8)]
    found = {r.doc_id: r for r in merkle.fingerprints_after_edit(documents(texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        following = texts[i - 1] or ""
        taken = len(text) // 3
        edited = text[: len(text) - taken] + following[:taken]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (text == edited) == (found[i].near_edited == 1.0)
    assert found[10].fingerprint == found[11].fingerprint and found[11].near_next == 1.0


def test_texts_without_marks_stay_like_their_edited_versions(documents):
    texts = [*_sentences(13, 4), "again " * 100, "字" * 300 + "符" * 300, "第一句话。" * 9 + "第二句话。" * 30]
    found = merkle.fingerprints_after_edit(documents(texts)).collect()
    assert all(r.near_edited > 0.2 for r in found)


def test_an_insertion_leaves_other_leaves_alone(spark):
    words = " ".join(_sentences(14, 6))
    trees = merkle.with_merkle_tree(spark.createDataFrame([(words,), ("New words " + words,)], "text string"), "text")
    one, other = (set(r.leaves) for r in trees.collect())
    assert len(one) > 20 and len(one - other) <= 2


def test_edited_paragraphs_are_located(spark):
    before = spark.createDataFrame([("a.\nb.\nc.\n", "a.\nB.\nc.\n")], "old string, new string")
    trees = merkle.with_merkle_tree(merkle.with_merkle_tree(before, "old", "old_"), "new", "new_")
    assert trees.select(merkle.edited_paragraphs("old_", "new_"), merkle.edited_paragraphs("new_", "new_")).first()[:] == ([1], [])


# --- languages ----------------------------------------------------------------------------------


def test_languages_of_held_out_documents(spark, data_root):
    found = queries.document_languages(spark, os.path.join(data_root, "sf0.01"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right = found.join(labels, "doc_id").filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, None), (4, "12 %", "en"), (5, "und die Katze", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language_id.learn_languages(docs)
    found = docs.select(language_id.predict_language(F.col("text"), samples)["lang"].alias("l"), "doc_id").orderBy("doc_id").collect()
    assert [r.l for r in found] == ["en", "de", "und", "und", "de"]
    assert docs.select(language_id.predict_language(F.col("text"), {})["lang"]).distinct().collect()[0][0] == "und"


# --- odd and empty tables -----------------------------------------------------------------------


@pytest.mark.parametrize("name", [n for n in dir(queries) if n.startswith(("document", "page", "benchmark", "phrase", "vector")) and callable(getattr(queries, n))])
def test_queries_take_empty_tables(spark, data_root, work_dir, name):
    for table in ("documents", "pages", "benchmark", "labels", "embeddings"):
        spark.read.parquet(os.path.join(data_root, "odd", f"{table}.parquet")).limit(0).write.parquet(f"{work_dir}/{table}.parquet")
    assert getattr(queries, name)(spark, work_dir).count() == 0


def test_pipeline_keeps_clean_documents_of_the_odd_tables(spark, data_root):
    import corpus_pipeline

    before = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).count()
    assert 0.8 * before < corpus_pipeline.run(spark, os.path.join(data_root, "odd")).count() < before
