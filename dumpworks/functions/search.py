"""Profile search predicates.

A search term is data, never SQL text: it is lower-cased and turned into a
``LIKE`` pattern in Python, so quotes or backslashes in it cannot change the
query. In the term, ``%`` matches any run of characters (line breaks
included) and ``_`` one character; every other character is literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_pattern(term: str) -> str:
    """``%term%`` with Spark's escape character (backslash) neutralised."""
    return "%" + term.lower().replace("\\", "\\\\") + "%"


def matches_term(text: Column | str, term: str) -> Column:
    """Case-insensitive wildcard match anywhere in ``text``. NULL text gives
    NULL, which a filter treats as no match; leaving it NULL (not false) lets
    Spark push ``IsNotNull(text)`` into the scan."""
    col = F.col(text) if isinstance(text, str) else text
    return F.lower(col).like(like_pattern(term))


def contains_term(text: Column | str, term: str) -> Column:
    """Case-insensitive literal substring match; ``%`` and ``_`` match
    themselves. NULL text gives NULL (no match in a filter)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.lower(col).contains(F.lower(F.lit(term)))
