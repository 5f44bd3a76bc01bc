"""Plain text from profile HTML, as Spark expressions.

Steps, in order: remove every tag (from ``<`` to the next ``>``; a ``<`` with
no later ``>`` stays), decode character entities once, turn CR LF and CR into
LF, collapse runs of spaces and tabs to one space, trim blanks at both ends of
every line, reduce three or more LF to two, and drop leading and trailing LF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dumpworks.functions.entities import decode_entities

WORD_REGEX = r"[\p{L}\p{Nd}]+"
"""A word: a maximal run of Unicode letters and decimal digits."""


def html_to_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(c, r"<[^>]*>", "")
    text = decode_entities(text)
    text = F.regexp_replace(text, r"\r\n?", "\n")
    text = F.regexp_replace(text, r"[ \t]+", " ")
    text = F.regexp_replace(text, r"(?md)^ | $", "")
    text = F.regexp_replace(text, r"\n{3,}", "\n\n")
    return F.regexp_replace(text, r"^\n+|\n+$", "")


def words(text: Column | str) -> Column:
    """Lower-cased words of a text, in order, repeats kept (NULL for NULL)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(c, F.lit(WORD_REGEX), 0), lambda w: F.lower(w))
