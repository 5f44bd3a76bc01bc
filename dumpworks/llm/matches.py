"""Find and replace pattern matches in text columns with built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


BLOCK = 256
"""Matches that are put together at a time."""


def _zipped(text: Column, pattern: str) -> Column:
    """The text between matches, each with the match after it (null after the last)."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.arrays_zip(between.alias("between"), found.alias("found"))


def replace_matches(text: Column, pattern: str, change: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` replaced by ``change(match)``. Null stays null.

    ``pattern`` must not match the empty string.
    """
    parts = F.transform(_zipped(text, pattern), lambda x: F.concat(x["between"], F.coalesce(change(x["found"]), x["found"], F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(parts, "")).otherwise(text)


def match_spans(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as ``struct(start, end, value)``, counted in characters from 0.

    Null or a text without a match gives an empty array; ``pattern`` must not match the empty string.
    """
    # Adding to an array copies it, so spans are gathered in blocks and the blocks are joined once.
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    no_blocks = F.array().cast("array<array<struct<start:int,end:int,value:string>>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["between"])
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), x["found"].alias("value"))
        return F.struct(end.alias("at"), F.when(x["found"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        at = state["at"]
        moved = F.transform(block["spans"], lambda x: F.struct((x["start"] + at).alias("start"), (x["end"] + at).alias("end"), x["value"].alias("value")))
        return F.struct((at + block["at"]).alias("at"), F.concat(state["blocks"], F.array(moved)).alias("blocks"))

    def spans(parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK))
        blocks = F.transform(starts, lambda k: F.aggregate(F.slice(parts, k, F.lit(BLOCK)), F.struct(F.lit(0).alias("at"), empty.alias("spans")), add))
        return F.flatten(F.aggregate(blocks, F.struct(F.lit(0).alias("at"), no_blocks.alias("blocks")), add_block, lambda s: s["blocks"]))

    return F.when(text.rlike(pattern), F.transform(F.array(_zipped(text, pattern)), spans)[0]).otherwise(empty)
