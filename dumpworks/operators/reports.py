"""The six user reports and their variants.

All take the user table (``user_profiles`` layout, or parsed dump records)
and return lazy DataFrames. Counts are ``COUNT(*)``: a NULL key is a group of
its own, so counts always add up to the input size. Aggregations run as
partial + final hash aggregates, so a hot key (one location holding a large
share of the rows) is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.functions.dates import with_registration_date
from dumpworks.functions.search import contains_term, matches_term
from dumpworks.operators.ordering import take_with_positions, with_positions

DEFAULT_SEARCH_TERM = "readytohelp"
"""Search term of the standard profile-search report."""

REPORT_FILES = [
    "AllUsers.csv",
    "AllUsersOrderedByReputation.csv",
    "UsersCountByLocation.csv",
    "SearchAboutMe.csv",
    "UsersGroupedByRegistrationYear.csv",
    "UsersGroupedByRegistrationMonthYear.csv",
]
"""File names of the six exported reports, in the order the batch runs them."""

ORDERED_FILES = [REPORT_FILES[k] for k in (1, 4, 5)]
"""Those whose rows have an order."""


def reputation_sort():
    """Reputation ascending, NULL first; ties by display name (code point
    order), NULL first."""
    return [F.col("Reputation").asc_nulls_first(), F.col("DisplayName").asc_nulls_first()]


def _with_cd(users: DataFrame) -> DataFrame:
    return users if "CD" in users.columns else with_registration_date(users)


def all_users(users: DataFrame) -> DataFrame:
    """Every row and column, with ``CD`` appended."""
    return _with_cd(users)


def registration_dates(users: DataFrame) -> DataFrame:
    return _with_cd(users).select("Id", "CreationDate", "CD")


def reputation_order(users: DataFrame) -> DataFrame:
    """Display name and reputation, sorted ascending by reputation (NULL
    first), ties by display name; no positions, ready to export in order."""
    return users.select("DisplayName", "Reputation").orderBy(*reputation_sort())


def users_by_reputation(users: DataFrame) -> DataFrame:
    """``position``, ``DisplayName``, ``Reputation`` over the whole table."""
    # The id lets the sort spread users of one name and reputation over several partitions.
    ranked = with_positions(users.select("DisplayName", "Reputation", "Id"), [*reputation_sort(), F.col("Id")])
    return ranked.drop("Id")


def report_preview(users: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of :func:`users_by_reputation`."""
    return take_with_positions(users.select("DisplayName", "Reputation"), reputation_sort(), n)


def preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of any report, as shown before exporting it. On a
    sorted report Spark plans this as a top-k (each partition keeps its own
    first ``n``), never a full sort."""
    return report.limit(n)


def users_by_location(users: DataFrame) -> DataFrame:
    return users.groupBy("Location").agg(F.count(F.lit(1)).alias("Count"))


def search_about_me(users: DataFrame, term: str = DEFAULT_SEARCH_TERM, literal: bool = False) -> DataFrame:
    """Rows whose lower-cased ``AboutMe`` matches the lower-cased term.

    With ``literal=False`` the term's ``%`` and ``_`` are wildcards; with
    ``literal=True`` every character matches itself.
    """
    pred = contains_term("AboutMe", term) if literal else matches_term("AboutMe", term)
    return users.where(pred).select("DisplayName", "AboutMe")


def users_by_year(users: DataFrame) -> DataFrame:
    return (
        _with_cd(users)
        .groupBy(F.year("CD").alias("Year"))
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy(F.col("Year").asc_nulls_first())
    )


def users_by_month(users: DataFrame) -> DataFrame:
    return (
        _with_cd(users)
        .groupBy(F.date_format("CD", "yyyy-MM").alias("MonthYear"))
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy(F.col("MonthYear").asc_nulls_first())
    )


def date_parse_failures(users: DataFrame) -> DataFrame:
    """Rows whose ``CreationDate`` is present (the empty string included) but
    gives no registration date."""
    return (
        _with_cd(users)
        .where(F.col("CreationDate").isNotNull() & F.col("CD").isNull())
        .select("Id", "site", "CreationDate")
    )


def standard_reports(users: DataFrame, term: str = DEFAULT_SEARCH_TERM) -> list[tuple[str, DataFrame]]:
    """The six reports of the batch, paired with their export file names.

    Sorted reports keep their order when written; the rest are unordered.
    """
    with_cd = _with_cd(users)
    return [
        ("AllUsers.csv", all_users(with_cd)),
        ("AllUsersOrderedByReputation.csv", reputation_order(with_cd)),
        ("UsersCountByLocation.csv", users_by_location(with_cd)),
        ("SearchAboutMe.csv", search_about_me(with_cd, term)),
        ("UsersGroupedByRegistrationYear.csv", users_by_year(with_cd)),
        ("UsersGroupedByRegistrationMonthYear.csv", users_by_month(with_cd)),
    ]
