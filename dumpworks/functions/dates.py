"""Lenient registration dates.

User dumps write ``CreationDate`` as ``yyyy-MM-ddTHH:mm:ss.SSS`` but real
exports also carry bare dates, zone suffixes, one-digit months, blanks and
impossible days. The rule used across all reports:

* optional leading blanks, a 4-digit year, ``-``, a 1- or 2-digit month,
  ``-``, a 1- or 2-digit day not followed by another digit; the rest of the
  text is ignored (no time zone is applied);
* the date is January 1 of the year plus ``month - 1`` months plus
  ``day - 1`` days, so overflow rolls forward (``2011-02-30`` is
  ``2011-03-02``, ``2011-13-01`` is ``2012-01-01``, ``2011-00-00`` is
  ``2010-11-30``);
* anything else is NULL.

Everything is a built-in expression, so the rule stays inside whole-stage
codegen and never raises, with or without ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENIENT_DATE_REGEX = r"^[ \t]*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([^0-9]|$)"
"""Leading blanks, year, month and day; the last group only ensures the day
is not followed by another digit."""


def _part(text: Column, group: int) -> Column:
    return F.regexp_extract(text, LENIENT_DATE_REGEX, group).try_cast("int")


def lenient_date(col: Column | str) -> Column:
    """The lenient date of a text column (see module doc)."""
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    year, month, day = _part(text, 1), _part(text, 2), _part(text, 3)
    first_of_year = F.make_date(year, F.lit(1), F.lit(1))
    return F.date_add(F.add_months(first_of_year, month - 1), day - 1)


def with_registration_date(users: DataFrame, source: str = "CreationDate", name: str = "CD") -> DataFrame:
    """Append the registration date ``CD``, keeping every row and column."""
    return users.withColumn(name, lenient_date(source))


def lenient_date_sql(column: str) -> str:
    """The same rule as DuckDB SQL text, used by the reference queries in tests."""
    rx = LENIENT_DATE_REGEX.replace("'", "''")
    parts = [f"TRY_CAST(NULLIF(regexp_extract({column}, '{rx}', {i}), '') AS INTEGER)" for i in (1, 2, 3)]
    return (
        f"CAST(make_date({parts[0]}, 1, 1) + to_months({parts[1]} - 1) + to_days({parts[2]} - 1) AS DATE)"
    )
