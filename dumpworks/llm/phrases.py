"""Find benchmark passages in documents with a positional inverted index.

The index holds the positions of every benchmark term in every document, and each
document's length. A phrase is sought from its rarest term: that term's postings, shifted
by its offset in the phrase, give the alignments of phrase and document that can match,
and only those are intersected with the postings of the terms around it.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpworks.llm.common import small, stored

WINDOW = 13
"""Consecutive words that make a passage; a shorter item counts as a whole."""

CONTAMINATED = 20
"""A document is contaminated if at least one word in so many lies in a passage."""

BROADCAST_ROWS = 1_000_000
"""Most rows of a table of terms or documents that is sent to every task."""

_DELIMITERS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_END = ""


def words(text: Column) -> Column:
    """The words of ``text``: runs of a-z, 0-9 and non-ASCII characters, after lower-casing A-Z. Null has none."""
    plain = F.octet_length(text) == F.length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lower, _DELIMITERS), ""), F.array().cast("array<string>"))


@dataclass
class Index:
    """``postings``: doc, term, pos; ``ends``: doc, doc_id, n_words; ``terms``: word, term, count; ``items``: item, item_id, at, term, size."""

    postings: DataFrame
    ends: DataFrame
    terms: DataFrame
    items: DataFrame


def build_index(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> Index:
    """Index the positions of all words of ``items`` (columns ``item_col`` and text) in ``docs``.

    Every row is a document of its own, also if ids repeat or are null. The end of a
    document is indexed like a word, at the position that equals its length.
    """
    held = items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    held = stored(held.select("item", "item_id", F.size("words").alias("size"), F.posexplode("words").alias("at", "word")), "items")
    vocabulary = held.select("word").unionByName(docs.sparkSession.createDataFrame([(_END,)], "word string")).distinct()
    vocabulary = stored(vocabulary.select("word", F.when(F.col("word") == _END, -1).otherwise(F.monotonically_increasing_id()).alias("term")), "vocabulary")

    rows = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("doc_id"), F.concat(words(F.col(text_col)), F.array(F.lit(_END))).alias("words"))
    found = rows.select("doc", "doc_id", F.posexplode("words").alias("pos", "word")).join(small(vocabulary, BROADCAST_ROWS), "word")
    found = stored(found.select("doc", "doc_id", "term", "pos"), "postings")
    postings = found.where("term >= 0").select("doc", "term", "pos")
    ends = found.where("term = -1").select("doc", "doc_id", F.col("pos").cast("long").alias("n_words"))
    counts = postings.groupBy("term").count()
    terms = stored(vocabulary.join(counts, "term", "left").select("word", "term", F.coalesce("count", F.lit(0)).alias("count")), "terms")
    return Index(postings, ends, terms, held.join(terms.select("word", "term"), "word").select("item", "item_id", "at", "term", "size"))


def phrase_matches(index: Index, width: int = WINDOW) -> DataFrame:
    """Every stretch of a document that equals ``width`` or more consecutive words of an item, or a whole shorter item.

    Returns ``doc, item, item_id, start, end`` (words, end exclusive); stretches of
    one item at one alignment do not overlap.
    """
    ranked = index.items.join(index.terms.select("term", "count"), "term")
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, width - 1)
    rarest = ranked.withColumn("rarest", F.min(F.struct("count", "at", "term")).over(ahead)).where(F.col("at") <= F.greatest(F.col("size") - width, F.lit(0)))
    anchors = stored(rarest.select("item", "size", "rarest.at", "rarest.term", "rarest.count").distinct(), "anchors").where("count > 0")

    hits = index.postings.join(small(anchors, BROADCAST_ROWS), "term").select("doc", "item", (F.col("pos") - F.col("at")).alias("shift"), "at", "size")
    hits = stored(hits, "alignments")
    around = F.sequence(F.greatest(F.col("at") - width + 1, F.lit(0)), F.least(F.col("at") + width, F.col("size")) - 1)
    wanted = hits.select("doc", "item", "shift", F.explode(around).alias("at")).distinct().join(index.items.select("item", "item_id", "at", "term", "size"), ["item", "at"])
    wanted = wanted.withColumn("pos", F.col("shift") + F.col("at"))
    near = index.postings.join(small(stored(hits.select("doc").distinct(), "aligned-documents"), BROADCAST_ROWS), "doc")
    equal = wanted.join(near, ["doc", "pos", "term"])
    run = F.col("at") - F.row_number().over(Window.partitionBy("doc", "item", "shift").orderBy("at"))
    runs = equal.withColumn("run", run).groupBy("doc", "item", "item_id", "size", "shift", "run").agg(F.min("pos").alias("start"), (F.max("pos") + 1).alias("end"))
    return runs.where(F.col("end") - F.col("start") >= F.least(F.lit(width), F.col("size"))).select("doc", "item", "item_id", "start", "end")


def proximity_matches(index: Index, slop: int = 5, rarest: int = 5) -> DataFrame:
    """Documents that hold two of an item's ``rarest`` terms at their distance in the item, give or take ``slop`` words.

    Returns ``doc, item, item_id, start, slip``: where the item would start and by
    how much the distance differs. Finds edited passages, also if some
    of the rarest terms were replaced; items of one word have none.
    """
    order = Window.partitionBy("item").orderBy("count", "at")
    ranked = index.items.join(index.terms.where("count > 0").select("term", "count"), "term").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rarest)
    ranked = stored(ranked.select("item", "item_id", "term", "at", "rank"), "rare-terms")
    hits = index.postings.join(small(ranked, BROADCAST_ROWS), "term").withColumn("start", F.col("pos") - F.col("at"))
    by_start = Window.partitionBy("doc", "item").orderBy("start", "rank")
    pairs = hits.withColumn("other", F.lag("rank").over(by_start)).withColumn("slip", F.col("start") - F.lag("start").over(by_start))
    return pairs.where((F.col("other") != F.col("rank")) & (F.col("slip") <= slop)).select("doc", "item", "item_id", "start", "slip")


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", near: bool = False) -> DataFrame:
    """How much of each document is made of passages of ``items``.

    Returns one row for each row of ``docs``: ``doc_id, n_words, n_hit`` (words inside a
    passage), ``item_ids`` (sorted strings, without repeats) and ``contaminated``. Items without
    words are ignored; an item without an id counts for ``n_hit`` only. Without items nothing is hit.
    With ``near`` there is also ``near_item_ids``: the items of ``proximity_matches``, which
    include edited passages and do not count for the other columns.
    """
    index = build_index(docs, items, id_col, text_col, item_col)
    found = stored(phrase_matches(index), "phrases")
    covered = found.select("doc", F.explode(F.sequence("start", F.col("end") - 1)).alias("pos")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    named = found.groupBy("doc").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    no_ids = F.array().cast("array<string>")
    rows, more = index.ends.join(covered, "doc", "left").join(named, "doc", "left"), []
    if near:
        edited = proximity_matches(index).groupBy("doc").agg(F.sort_array(F.collect_set("item_id")).alias("near_item_ids"))
        rows, more = rows.join(edited, "doc", "left"), [F.coalesce("near_item_ids", no_ids).alias("near_item_ids")]
    return rows.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", no_ids).alias("item_ids"),
        ((n_hit > 0) & (CONTAMINATED * n_hit >= F.col("n_words"))).alias("contaminated"),
        *more,
    )
