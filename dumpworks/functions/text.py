"""Text normalisation used by the profile reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CLASS = r"[ \t\n\r\f\x0B]"
"""Characters treated as white space when folding locations."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_location(col: Column | str) -> Column:
    """Trim white space, collapse inner runs to one space, lower-case.

    NULL stays NULL; a value of only white space folds to ``''``.
    """
    c = _col(col)
    collapsed = F.regexp_replace(c, WHITESPACE_CLASS + "+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


URL_AUTHORITY_REGEX = r"^[A-Za-z0-9+.\-]+://([^/?#]*)"
"""A scheme followed by ``://``; group 1 is the authority up to ``/``, ``?`` or ``#``."""


def website_host(col: Column | str) -> Column:
    """Lower-cased host of a URL with a scheme; NULL when there is no scheme.

    User-info up to the last ``@`` and a trailing ``:port`` are removed.
    """
    c = F.trim(_col(col))
    has_scheme = c.rlike(URL_AUTHORITY_REGEX)
    authority = F.regexp_extract(c, URL_AUTHORITY_REGEX, 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", "")
    return F.when(has_scheme, F.lower(host))


def link_key(col: Column | str) -> Column:
    """Website link as a grouping key: trimmed, lower-cased, one trailing ``/``
    removed; NULL when nothing is left."""
    c = F.regexp_replace(F.lower(F.trim(_col(col))), "/$", "")
    return F.when(F.length(c) > 0, c)


def has_text(col: Column | str) -> Column:
    """True when the value is not NULL and holds a non-white-space character."""
    return F.coalesce(_col(col).rlike(r"[^ \t\n\r\f\x0B]"), F.lit(False))
