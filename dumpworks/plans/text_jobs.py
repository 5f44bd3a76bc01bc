"""Jobs over profile texts and profile links (``user_profiles``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.functions.html import html_to_text, words
from dumpworks.operators import components, near_duplicates, profiles, text_reports
from dumpworks.sources.tables import user_profiles


def about_me_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's AboutMe as plain text: markup removed, entities decoded
    once, line breaks and blanks normalised."""
    return text_reports.about_me_plain_text(user_profiles(spark, data_dir))


def about_me_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all profile texts: occurrences and rows using each word."""
    return text_reports.word_counts(user_profiles(spark, data_dir))


def ranked_profile_search(spark: SparkSession, data_dir: str, query: str = "python spark") -> DataFrame:
    """Profiles that hold any word of the query, by relevance."""
    return text_reports.ranked_search(user_profiles(spark, data_dir), query)


def near_duplicate_about_me(spark: SparkSession, data_dir: str, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of current profiles whose AboutMe word sets are nearly the same."""
    current = profiles.latest_about_me(user_profiles(spark, data_dir))
    with_words = current.select("site", "Id", words(html_to_text("AboutMe")).alias("words")).where(
        F.col("words").isNotNull())
    return near_duplicates.near_duplicate_pairs(with_words, min_similarity)


def profile_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of profiles linked by account or website."""
    return components.profile_link_components(user_profiles(spark, data_dir))


def _decode_sql(col: str) -> str:
    """Single-pass entity decoding in DuckDB SQL (same rules as the Spark job)."""
    piece = (
        "CASE WHEN regexp_matches(p, '^(amp|lt|gt|quot|apos);') THEN "
        "(CASE regexp_extract(p, '^([a-z]+);', 1) WHEN 'amp' THEN '&' WHEN 'lt' THEN '<' WHEN 'gt' THEN '>' "
        "WHEN 'quot' THEN '\"' ELSE '''' END) || regexp_replace(p, '^[a-z]+;', '') "
        "WHEN regexp_matches(p, '^#[0-9]{1,7};') AND TRY_CAST(regexp_extract(p, '^#([0-9]{1,7});', 1) AS INTEGER) "
        "BETWEEN 1 AND 1114111 AND NOT TRY_CAST(regexp_extract(p, '^#([0-9]{1,7});', 1) AS INTEGER) BETWEEN 55296 AND 57343 "
        "THEN chr(TRY_CAST(regexp_extract(p, '^#([0-9]{1,7});', 1) AS INTEGER)) || regexp_replace(p, '^#[0-9]+;', '') "
        "WHEN regexp_matches(p, '^#[xX][0-9a-fA-F]{1,6};') AND TRY_CAST('0x' || regexp_extract(p, '^#[xX]([0-9a-fA-F]{1,6});', 1) AS INTEGER) "
        "BETWEEN 1 AND 1114111 AND NOT TRY_CAST('0x' || regexp_extract(p, '^#[xX]([0-9a-fA-F]{1,6});', 1) AS INTEGER) BETWEEN 55296 AND 57343 "
        "THEN chr(TRY_CAST('0x' || regexp_extract(p, '^#[xX]([0-9a-fA-F]{1,6});', 1) AS INTEGER)) || regexp_replace(p, '^#[xX][0-9a-fA-F]+;', '') "
        "ELSE '&' || p END"
    )
    parts = f"string_split({col}, '&')"
    return (
        f"(CASE WHEN contains({col}, '&') THEN {parts}[1] || "
        f"array_to_string(list_transform({parts}[2:], lambda p: {piece}), '') ELSE {col} END)"
    )


def _plain_text_sql(col: str) -> str:
    t = f"regexp_replace({col}, '<[^>]*>', '', 'g')"
    t = _decode_sql(t)
    t = f"regexp_replace({t}, '\\r\\n?', chr(10), 'g')"
    t = f"regexp_replace({t}, '[ \\t]+', ' ', 'g')"
    t = f"regexp_replace({t}, '(?m)^ | $', '', 'g')"
    t = f"regexp_replace({t}, '\\n{{3,}}', chr(10) || chr(10), 'g')"
    return f"regexp_replace({t}, '^\\n+|\\n+$', '', 'g')"


ABOUT_ME_PLAIN_TEXT_SQL = (
    f"SELECT Id, site, {_plain_text_sql('AboutMe')} AS text FROM user_profiles WHERE AboutMe IS NOT NULL"
)

ABOUT_ME_WORD_COUNTS_SQL = f"""
WITH w AS (SELECT row_number() OVER () AS r,
                  list_transform(regexp_extract_all({_plain_text_sql('AboutMe')}, '[\\p{{L}}\\p{{Nd}}]+'), lambda x: lower(x)) AS ws
           FROM user_profiles WHERE AboutMe IS NOT NULL),
e AS (SELECT r, unnest(ws) AS word FROM w)
SELECT word, COUNT(*) AS occurrences, COUNT(DISTINCT r) AS users FROM e GROUP BY word"""
