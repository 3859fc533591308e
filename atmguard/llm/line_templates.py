"""Dropping lines that recur across documents, by a log-template tree of fixed depth.

A line's path in the tree is its number of words and its leading words; words with digits are variable
everywhere. Different lines at the end of one path are compared place by place: a word that few of them have
there, while they agree elsewhere, is a variable field. So a notice that comes back with other names, dates or
counts in it, wherever they stand, is one template. A template is boilerplate when it turns up in many documents
that have little else in common; lines that recur because whole documents were copied are left for
near-duplicate detection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmguard.session import run_folder

LEADING_WORDS = 3
# A word is variable if so many times more lines agree with its line in another place. At least half of the words
# behind the leading ones are never variable.
FIELD_RATIO = 2
# A recurring template is found in at least so many different surroundings, and in one for every
# so many different texts that hold it.
MIN_SURROUNDINGS = 5
TEXTS_PER_SURROUNDING = 4
# How often lines are drawn to stand for a document; an odd number.
DRAWS = 7
# Documents that share a line with more than this part of their characters are copies.
MOST_OF_TEXT = 0.75

# A word with a digit in it.
_VARIABLE = r"(?<!\S)[^\s\d]*+\d\S*"


def _line_values(lines: Column) -> Column:
    """The different lines that are not blank, each with a ``value``, the hash of its first words."""
    lines = F.filter(F.array_distinct(F.transform(lines, lambda line: F.trim(line))), lambda line: line != "")
    return F.transform(
        lines,
        lambda line: F.named_struct(
            F.lit("line"), F.xxhash64(line), F.lit("value"), F.xxhash64(F.substring_index(line, " ", LEADING_WORDS)), F.lit("n"), F.char_length(line)
        ),
    )


def _drawn(values: str, draw: int) -> Column:
    """The two lines that stand for a document in one draw. Long lines are drawn more often, and near copies
    mostly get the same ones."""

    def rank(x: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(x["value"], F.lit(draw)), 11) + 0.5) / 2.0**53
        return F.named_struct(F.lit("rank"), -F.log(even) / x["n"], F.lit("line"), x["line"], F.lit("value"), x["value"])

    return F.slice(F.sort_array(F.transform(values, rank)), 1, 2)


def _on_path(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``line`` that is not blank, and its ``words`` without variable ones, ``path`` and ``line_key``."""
    rows = rows.withColumn("line", F.trim("line")).filter("line != ''")
    masked = F.when(F.col("line").rlike(r"\d"), F.regexp_replace("line", _VARIABLE, "*")).otherwise(F.col("line"))
    rows = rows.withColumn("words", F.split(masked, " "))
    path = F.xxhash64(F.size("words"), F.slice("words", 1, LEADING_WORDS))
    return rows.withColumn("path", path).withColumn("line_key", F.xxhash64("words"))


def document_lines(documents: DataFrame) -> DataFrame:
    """One row for each line that is not blank: ``doc_id, place`` (from 0), ``path`` and ``line_key`` (equal for
    equal lines but for words with digits), ``text_key`` and ``surroundings``: for each draw, a value for the rest
    of its document. A line that is most of its document stands for itself."""
    texts = documents.filter("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.char_length("text").alias("n_chars"), F.split("text", "\n").alias("lines")
    )
    # Drawn before the lines become rows, so once for each document.
    drawn = texts.withColumn("values", _line_values(F.col("lines"))).withColumn("drawn", F.array(*[_drawn("values", i) for i in range(DRAWS)]))
    rows = _on_path(drawn.select("doc_id", "text_key", "n_chars", "drawn", F.posexplode("lines").alias("place", "line")))
    own = F.xxhash64("line")
    others = F.transform("drawn", lambda two: F.when(F.get(two, F.lit(0))["line"] != own, F.get(two, F.lit(0))["value"]).otherwise(F.get(two, F.lit(1))["value"]))
    alone = F.char_length("line") > MOST_OF_TEXT * F.col("n_chars")
    surroundings = F.when(alone, F.array_repeat(own, DRAWS)).otherwise(F.transform(others, lambda x: F.coalesce(x, own)))
    return rows.select("doc_id", "place", "path", "line_key", "text_key", surroundings.alias("surroundings"))


def merge_similar(lines: DataFrame) -> DataFrame:
    """``line_key`` and ``template`` of different lines (``path, line_key, words``), the latter equal for lines
    that differ in variable fields only."""
    placed = lines.select("path", "line_key", F.posexplode("words").alias("at", "word"))
    agreeing = placed.groupBy("path", "at", "word").count().filter("count > 1")
    counted = placed.join(agreeing, ["path", "at", "word"], "left").filter(F.col("at") >= LEADING_WORDS)
    word = F.struct("at", "word", F.coalesce("count", F.lit(1)).alias("lines"))
    whole = counted.groupBy("path", "line_key").agg(F.sort_array(F.collect_list(word)).alias("words"))  # one line's words
    counts = F.sort_array("words.lines", asc=False)
    least = F.least(F.get(counts, F.ceil(F.size("words") / 2).cast("int") - 1), F.ceil(F.get(counts, F.lit(0)) / FIELD_RATIO))
    fixed = F.filter("words", lambda w: w["lines"] >= F.col("least"))
    return whole.withColumn("least", least).select(
        "line_key", F.xxhash64("path", F.transform(fixed, lambda w: F.struct(w["at"], w["word"]))).alias("template")
    )


def recurring_templates(lines: DataFrame, min_surroundings: int = MIN_SURROUNDINGS) -> DataFrame:
    """``template`` keys that recur across documents, from lines with ``template, text_key, surroundings``. The
    middle one of the draws' counts is taken, so a few draws that hit another recurring line, or an edited line of
    copies, do not matter."""
    return (
        lines.select("template", "surroundings", "text_key")
        .distinct()
        .select("template", F.posexplode("surroundings").alias("draw", "value"))
        .groupBy("template", "draw", "value")
        .agg(F.count(F.lit(1)).alias("texts"))
        .groupBy("template", "draw")
        .agg(F.count(F.lit(1)).alias("places"), F.sum("texts").alias("texts"))
        .groupBy("template")
        .agg(F.median("places").alias("places"), F.max("texts").alias("texts"))
        .filter((F.col("places") >= min_surroundings) & (F.col("places") * TEXTS_PER_SURROUNDING >= F.col("texts")))
        .select("template")
    )


def drop_recurring_lines(documents: DataFrame, min_surroundings: int = MIN_SURROUNDINGS) -> DataFrame:
    """``documents`` (``doc_id, text`` and any others) without the lines whose template recurs, and
    ``n_lines_dropped``. All other lines stay as they are, in their order; a text of recurring lines only
    becomes empty, and a null text stays null. ``doc_id`` is unique; a document without one is kept whole.
    A column ``n_lines_dropped`` is replaced.

    Small tables between the steps are written to the shared folder, so their size is known when they are
    joined: Spark broadcasts them up to its threshold and splits hot keys of larger ones.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "line-templates")

    def kept_as(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lines = kept_as("lines", document_lines(documents))
    found = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("line_key").alias("one"), F.max("line_key").alias("other"))
    found = found.filter(F.col("n") >= min_surroundings)
    paths = kept_as("paths", found.select("path", (F.col("one") != F.col("other")).alias("differ")))
    every = _on_path(documents.select(F.explode(F.split("text", "\n")).alias("line")))
    different = every.join(paths.filter("differ"), "path").select("path", "line_key", "words").distinct()
    merged = kept_as("merged", merge_similar(kept_as("different", different)))
    often = lines.join(paths.select("path"), "path").join(merged, "line_key", "left")
    often = kept_as("often", often.withColumn("template", F.coalesce("template", "line_key")).drop("path", "line_key"))
    counts = kept_as("counts", often.groupBy("template").count().filter(F.col("count") >= min_surroundings).select("template"))
    recurring = kept_as("recurring", recurring_templates(often.join(counts, "template"), min_surroundings))
    dropped = often.join(recurring, "template").groupBy("doc_id").agg(F.collect_set("place").alias("places"))  # no more than a document's lines

    # The caller's other columns travel in one, so that none can clash with a working name.
    columns = [c for c in documents.columns if c != "n_lines_dropped"]
    rows = documents.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("others"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, place: ~F.array_contains("places", place)), "\n")
    text = F.when(F.col("places").isNull(), F.col("text")).otherwise(kept)
    return rows.join(dropped, "doc_id", "left").select(
        *[text.alias("text") if c == "text" else F.col(f"others.`{c}`") for c in columns],
        F.coalesce(F.size("places"), F.lit(0)).alias("n_lines_dropped"),
    )
