"""Merkle-tree fingerprints of documents: equal roots mean equal texts, and the branches that
differ show where two versions of a text were edited.

The leaves are the clauses of a paragraph (a line), long ones in pieces, a paragraph's node is the digest of its leaves,
a section is a run of paragraphs, and the root is the digest of the sections. The paragraphs set
the section borders themselves (one in eight ends a section), so an insertion changes the section
around it and leaves the others as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmguard.llm.keyranges import default_ranges, range_of, sample_bounds

PARAGRAPH_END = r"(?<=\n)"
CLAUSE_END = r"(?<=[.,;:!?|।،؛؟] |[。，、；：！？])"
# Longer clauses are cut behind one in so many different words, and what is still longer at this length.
LEAF_CHARS = 100
WORDS_PER_CUT = 8
# A paragraph whose digest ends in one of these two of sixteen digits ends its section.
SECTION_END_DIGITS = ["0", "8"]
# Hex digits of each leaf that a fingerprint keeps; likeness compares leaves of two texts only.
LEAF_DIGITS = 8


def _node(children: Column) -> Column:
    return F.sha2(F.array_join(children, ","), 256)


def _pieces(clause: Column) -> Column:
    """The leaves of a clause. The words themselves set the cuts in a long one, so an edit moves only those
    around it. A line break marks a cut; a clause has none but at its end."""
    words = F.split(clause, r"(?<= )(?=\S)")
    marked = F.transform(words, lambda word: F.when(F.pmod(F.xxhash64(word), F.lit(WORDS_PER_CUT)) == 0, F.concat(F.lit("\n"), word)).otherwise(word))
    cut = F.split(F.array_join(marked, ""), r"(?<=.)(?=\n.)")
    short = F.transform(cut, lambda piece: F.regexp_extract_all(piece, F.lit(f"(?s).{{1,{LEAF_CHARS}}}"), F.lit(0)))
    return F.when(F.char_length(clause) > LEAF_CHARS, F.flatten(short)).otherwise(F.array(clause))


def _section_ends(paragraphs: Column) -> Column:
    """Places (from 1) of the paragraphs that end a section; the last one always does."""
    places = F.sequence(F.lit(1), F.size(paragraphs))
    return F.filter(
        places,
        lambda i: (i == F.size(paragraphs)) | F.substring(F.get(paragraphs, i - 1), -1, 1).isin(SECTION_END_DIGITS),
    )


def with_merkle_tree(df: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """``df`` with the levels of each text's tree: ``leaves``, ``paragraphs`` and ``sections``
    (arrays of hex digests in reading order) and ``root`` (hex), their names after ``prefix``.
    A null text has the tree of an empty one, which has one empty leaf. Columns of ``df`` with
    these four names are replaced; all others stay."""
    names = [f"{prefix}{level}" for level in ("paragraphs", "leaves", "sections", "root")]
    by_paragraph = F.transform(
        F.split(F.coalesce(F.col(text), F.lit("")), PARAGRAPH_END),
        lambda p: F.transform(F.flatten(F.transform(F.split(p, CLAUSE_END), _pieces)), lambda piece: F.sha2(piece, 256)),
    )
    # The caller's columns travel in one, so that none can clash with a working name.
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), by_paragraph.alias("by_paragraph"))
    rows = rows.select("row", F.transform("by_paragraph", _node).alias("paragraphs"), F.flatten("by_paragraph").alias("leaves"))
    rows = rows.withColumn("ends", _section_ends(F.col("paragraphs")))

    def section(end: Column, i: Column) -> Column:
        begin = F.coalesce(F.get("ends", i - 1), F.lit(0))
        return _node(F.slice("paragraphs", begin + 1, end - begin))

    rows = rows.withColumn("sections", F.transform("ends", section)).withColumn("root", _node(F.col("sections")))
    kept = [F.col(f"row.`{c}`") for c in df.columns if c not in names]
    return rows.select(*kept, *[F.col(name.removeprefix(prefix)).alias(name) for name in names])


def fingerprint(prefix: str = "") -> Column:
    """A tree as one string: its root, a colon, and the first digits of each leaf."""
    short = F.transform(f"{prefix}leaves", lambda leaf: F.substring(leaf, 1, LEAF_DIGITS))
    return F.concat(F.col(f"{prefix}root"), F.lit(":"), F.array_join(short, "."))


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprints share, from 0 to 1: 1 for equal roots, else twice the leaves in
    common by the leaves of both."""
    a, b = (F.array_distinct(F.split(F.substring_index(x, ":", -1), r"\.")) for x in (one, other))
    shared = F.size(F.array_intersect(a, b)) * 2.0 / (F.size(a) + F.size(b))
    return F.when(F.substring_index(one, ":", 1) == F.substring_index(other, ":", 1), F.lit(1.0)).otherwise(shared)


def edited_paragraphs(before: str, after: str) -> Column:
    """Numbers (from 0) of the paragraphs of the text with tree ``after`` that its older version
    with tree ``before`` lacks. Only branches that differ are looked into: with equal roots, none
    is. ``before`` and ``after`` are prefixes given to :func:`with_merkle_tree`."""
    paragraphs = F.col(f"{after}paragraphs")
    changed = F.filter(
        F.sequence(F.lit(0), F.size(paragraphs) - 1),
        lambda i: ~F.array_contains(F.col(f"{before}paragraphs"), F.get(paragraphs, i)),
    )
    return F.when(F.col(f"{before}root") == F.col(f"{after}root"), F.array().cast("array<int>")).otherwise(changed)


def next_lower_id(ids: DataFrame, key: str) -> DataFrame:
    """``ids`` with ``next_id``: the next smaller ``key``, and after the smallest the largest one.
    Keys are unique and not null. The order is found within key ranges, and only each range's
    largest key crosses to its neighbour."""
    bounds = sample_bounds(ids.select(key, F.lit(1).alias("_weight")), key, "_weight", key, default_ranges(ids.sparkSession))
    placed = ids.withColumn("_range", range_of(F.col(key), F.col(key), bounds))
    tops = placed.groupBy("_range").agg(F.max(key).alias("_top"))  # one row for each range
    links = tops.select(
        "_range",
        F.coalesce(F.lag("_top").over(Window.orderBy("_range")), F.max("_top").over(Window.partitionBy())).alias("_below"),
    )
    down = Window.partitionBy("_range").orderBy(F.col(key).desc())
    return (
        placed.withColumn("_next", F.lead(key).over(down))
        .join(F.broadcast(links), "_range")
        .withColumn("next_id", F.coalesce("_next", "_below"))
        .drop("_range", "_next", "_below")
    )


def fingerprints_after_edit(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of the same texts after an edit of known size, to measure how
    well likeness finds versions of a text.

    The edit replaces the last third of a text's characters (rounded down) with as many from the
    start of the next document in descending ``doc_id``, or with all it has; the first follows
    the last. Null texts are empty ones. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``; the last two are the likeness to the edited
    text and to the next document.
    """
    ids = documents.select("doc_id", F.floor(F.char_length(F.coalesce("text", F.lit(""))) / 3).cast("int").alias("taken"))
    asked = next_lower_id(ids, "doc_id")
    # Both joins below take the same columns of the same rows, so each text's own tree is built and shuffled once.
    docs = with_merkle_tree(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text")
    docs = docs.select("doc_id", "text", fingerprint().alias("fingerprint"))
    following = docs.join(asked.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), "taken"), "doc_id").select(
        F.col("for_id").alias("doc_id"), "taken", F.expr("left(text, taken)").alias("head"), F.col("fingerprint").alias("next_fingerprint")
    )
    edited = docs.join(following, "doc_id").select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.concat(F.expr("left(text, char_length(text) - taken)"), F.col("head")).alias("edited"),
        "fingerprint",
        "next_fingerprint",
    )
    printed = with_merkle_tree(edited, "edited", "edited_").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        fingerprint("edited_").alias("edited_fingerprint"),
        "next_fingerprint",
    )
    return printed.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
