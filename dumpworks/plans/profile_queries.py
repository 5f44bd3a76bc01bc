"""Jobs over the loaded user table (``user_profiles``).

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dumpworks.functions.dates import lenient_date_sql
from dumpworks.operators import approx, profiles, reports
from dumpworks.session import fresh_dir
from dumpworks.sources.tables import user_profiles

CD_SQL = lenient_date_sql("CreationDate")
LA_SQL = lenient_date_sql("LastAccessDate")

DEFAULT_TERMS = ["readytohelp", "spark", "java", "python", "maps", "100%", "a_b", "it's", "license", ""]
"""Terms searched by the registered multi-term search job."""


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_profiles(spark, data_dir)


# --- the six standard reports ------------------------------------------------

ALL_USERS_SQL = f"SELECT *, {CD_SQL} AS CD FROM user_profiles"


def all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user record, every column, then the registration date CD."""
    return reports.all_users(_users(spark, data_dir))


REGISTRATION_DATE_SQL = f"SELECT Id, CreationDate, {CD_SQL} AS CD FROM user_profiles"


def registration_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, CreationDate and the lenient registration date CD of every record."""
    return reports.registration_dates(_users(spark, data_dir))


USERS_BY_YEAR_SQL = f"""
SELECT CAST(year(CD) AS INTEGER) AS Year, COUNT(*) AS Count
FROM (SELECT {CD_SQL} AS CD FROM user_profiles) GROUP BY 1"""


def users_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per calendar year of CD, NULL year first."""
    return reports.users_by_year(_users(spark, data_dir))


USERS_BY_MONTH_SQL = f"""
SELECT strftime(CD, '%Y-%m') AS MonthYear, COUNT(*) AS Count
FROM (SELECT {CD_SQL} AS CD FROM user_profiles) GROUP BY 1"""


def users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per yyyy-MM month of CD, NULL month first."""
    return reports.users_by_month(_users(spark, data_dir))


USERS_BY_LOCATION_SQL = "SELECT Location, COUNT(*) AS Count FROM user_profiles GROUP BY 1"


def users_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per exact Location text (NULL and '' are separate groups)."""
    return reports.users_by_location(_users(spark, data_dir))


USERS_BY_REPUTATION_SQL = """
SELECT row_number() OVER (ORDER BY Reputation NULLS FIRST, DisplayName NULLS FIRST) AS position,
       DisplayName, Reputation
FROM user_profiles"""


def users_by_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's name and reputation with its 1-based sort position."""
    return reports.users_by_reputation(_users(spark, data_dir))


REPORT_PREVIEW_SQL = f"SELECT * FROM ({USERS_BY_REPUTATION_SQL}) WHERE position <= 20"


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty lowest-reputation rows of the reputation report."""
    return reports.report_preview(_users(spark, data_dir))


SEARCH_ABOUT_ME_SQL = """
SELECT DisplayName, AboutMe FROM user_profiles WHERE lower(AboutMe) LIKE '%readytohelp%'"""


def search_about_me(spark: SparkSession, data_dir: str, term: str = reports.DEFAULT_SEARCH_TERM) -> DataFrame:
    """Profile search: lower-cased AboutMe matched against the term, with
    ``%`` and ``_`` as wildcards."""
    return reports.search_about_me(_users(spark, data_dir), term)


SEARCH_ABOUT_ME_LITERAL_SQL = """
SELECT DisplayName, AboutMe FROM user_profiles WHERE contains(lower(AboutMe), 'readytohelp')"""


def search_about_me_literal(spark: SparkSession, data_dir: str, term: str = reports.DEFAULT_SEARCH_TERM) -> DataFrame:
    """Profile search with every character of the term literal."""
    return reports.search_about_me(_users(spark, data_dir), term, literal=True)


DATE_PARSE_FAILURES_SQL = f"""
SELECT Id, site, CreationDate FROM user_profiles
WHERE CreationDate IS NOT NULL AND {CD_SQL} IS NULL"""


def date_parse_failures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records whose CreationDate is present but yields no date, written to a
    quarantine table and returned."""
    target = out_dir or fresh_dir(spark, "date_quarantine")
    reports.date_parse_failures(_users(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# --- site, period and account reports ------------------------------------

USERS_BY_SITE_SQL = "SELECT site, COUNT(*) AS records, COUNT(DISTINCT Id) AS users FROM user_profiles GROUP BY 1"


def users_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct Ids per site."""
    return profiles.users_by_site(_users(spark, data_dir))


USERS_BY_SITE_MONTH_SQL = f"""
SELECT site, strftime(CD, '%Y-%m') AS MonthYear, COUNT(*) AS Count
FROM (SELECT site, {CD_SQL} AS CD FROM user_profiles) GROUP BY 1, 2"""


def users_by_site_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per site and month of CD."""
    return profiles.users_by_site_month(_users(spark, data_dir))


USERS_BY_LOCATION_YEAR_SQL = f"""
SELECT Location, CAST(year(CD) AS INTEGER) AS Year, COUNT(*) AS Count
FROM (SELECT Location, {CD_SQL} AS CD FROM user_profiles) GROUP BY 1, 2"""


def users_by_location_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per exact Location and year of CD."""
    return profiles.users_by_location_year(_users(spark, data_dir))


USERS_BY_LOCATION_FOLDED_SQL = r"""
SELECT lower(regexp_replace(regexp_replace(Location, '[ \t\n\r\f\x0B]+', ' ', 'g'), '^ | $', '', 'g')) AS location,
       COUNT(*) AS Count
FROM user_profiles GROUP BY 1"""


def users_by_location_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per location with case and white space folded."""
    return profiles.users_by_location_folded(_users(spark, data_dir))


TOP_USERS_BY_SITE_SQL = """
WITH best AS (
  SELECT site, Id, max(Reputation) AS Reputation FROM user_profiles
  WHERE Reputation IS NOT NULL GROUP BY site, Id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY Reputation DESC, Id) AS rank FROM best),
names AS (
  SELECT site, Id, Reputation, max(DisplayName) AS DisplayName FROM user_profiles
  WHERE Reputation IS NOT NULL GROUP BY site, Id, Reputation)
SELECT r.site, CAST(r.rank AS INTEGER) AS rank, r.Id, r.Reputation, n.DisplayName
FROM ranked r JOIN names n USING (site, Id, Reputation) WHERE r.rank <= 10"""


def top_users_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-reputation users of each site."""
    return profiles.top_users_by_site(_users(spark, data_dir))


def _nearest_rank_sql(p: int) -> str:
    return f"max(CASE WHEN rn = (n * {p} + 99) // 100 THEN Reputation END) AS p{p}"


REPUTATION_QUANTILES_BY_YEAR_SQL = f"""
WITH v AS (SELECT CAST(year({CD_SQL}) AS INTEGER) AS Year, Reputation FROM user_profiles
           WHERE Reputation IS NOT NULL),
r AS (SELECT Year, Reputation,
             row_number() OVER (PARTITION BY Year ORDER BY Reputation) AS rn,
             COUNT(*) OVER (PARTITION BY Year) AS n FROM v)
SELECT Year, max(n) AS users, {_nearest_rank_sql(50)}, {_nearest_rank_sql(90)}, {_nearest_rank_sql(99)}
FROM r GROUP BY Year"""


def reputation_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 of reputation per registration year."""
    return profiles.reputation_quantiles_by_year(_users(spark, data_dir))


REPUTATION_HISTOGRAM_SQL = """
WITH b AS (SELECT site, CAST(CASE WHEN Reputation >= 1 THEN length(CAST(Reputation AS VARCHAR)) - 1
                                  WHEN Reputation <= 0 THEN -1 END AS INTEGER) AS band
           FROM user_profiles)
SELECT site, band, CASE WHEN band >= 0 THEN CAST(pow(10, band) AS BIGINT) END AS lower, COUNT(*) AS Count
FROM b GROUP BY site, band"""


def reputation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per site and power-of-ten reputation band."""
    return profiles.reputation_histogram(_users(spark, data_dir))


def _filled_sql(c: str) -> str:
    return rf"SUM(CASE WHEN regexp_matches({c}, '[^ \t\n\r\f\x0B]') THEN 1 ELSE 0 END)"


PROFILE_COMPLETENESS_BY_SITE_SQL = f"""
SELECT site, COUNT(*) AS records, {_filled_sql('Location')} AS with_location,
       {_filled_sql('WebsiteUrl')} AS with_website, {_filled_sql('AboutMe')} AS with_about_me,
       COUNT(Age) AS with_age, {_filled_sql('ProfileImageUrl')} AS with_image
FROM user_profiles GROUP BY site"""


def profile_completeness_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, how many records fill each optional profile field."""
    return profiles.profile_completeness_by_site(_users(spark, data_dir))


REGISTRATION_COHORT_RETENTION_SQL = f"""
WITH d AS (SELECT {CD_SQL} AS CD, {LA_SQL} AS LA FROM user_profiles)
SELECT strftime(CD, '%Y-%m') AS MonthYear, COUNT(*) AS users,
       COUNT(CASE WHEN LA - CD >= 30 THEN 1 END) AS seen_30d,
       COUNT(CASE WHEN LA - CD >= 365 THEN 1 END) AS seen_365d
FROM d WHERE CD IS NOT NULL GROUP BY 1"""


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registration month, users seen again 30 and 365 days later."""
    return profiles.registration_cohort_retention(_users(spark, data_dir))


CUMULATIVE_REGISTRATIONS_BY_SITE_SQL = f"""
WITH m AS (SELECT site, strftime(CD, '%Y-%m') AS MonthYear, COUNT(*) AS new_users
           FROM (SELECT site, {CD_SQL} AS CD FROM user_profiles) WHERE CD IS NOT NULL GROUP BY 1, 2)
SELECT site, MonthYear, new_users,
       CAST(SUM(new_users) OVER (PARTITION BY site ORDER BY MonthYear) AS BIGINT) AS total
FROM m"""


def cumulative_registrations_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's monthly registrations and running total."""
    return profiles.cumulative_registrations_by_site(_users(spark, data_dir))


USERS_BY_DAY_SQL = f"""
SELECT site, CD AS day, COUNT(*) AS Count
FROM (SELECT site, {CD_SQL} AS CD FROM user_profiles) GROUP BY 1, 2"""


def users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily registrations per site."""
    return profiles.users_by_day(_users(spark, data_dir))


ACCOUNT_LINKS_SQL = """
WITH r AS (SELECT site, Id, COALESCE(max(Reputation), 0) AS rep FROM user_profiles
           WHERE AccountId IS NOT NULL GROUP BY 1, 2),
p AS (SELECT DISTINCT u.AccountId, u.site, u.Id, r.rep FROM user_profiles u JOIN r USING (site, Id)
      WHERE u.AccountId IS NOT NULL)
SELECT AccountId, COUNT(*) AS profiles, COUNT(DISTINCT site) AS sites,
       CAST(SUM(rep) AS BIGINT) AS total_reputation, max(rep) AS max_reputation
FROM p GROUP BY AccountId"""


def account_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network account: profiles, sites and reputation over its profiles."""
    return profiles.account_links(_users(spark, data_dir))


USERS_BY_WEBSITE_HOST_SQL = r"""
WITH u AS (SELECT trim(WebsiteUrl) AS w FROM user_profiles)
SELECT CASE WHEN regexp_matches(w, '^[A-Za-z0-9+.\-]+://') THEN
         lower(regexp_replace(regexp_replace(regexp_extract(w, '^[A-Za-z0-9+.\-]+://([^/?#]*)', 1),
                                             '^.*@', ''), ':[0-9]*$', '')) END AS host,
       COUNT(*) AS Count
FROM u GROUP BY 1"""


def users_by_website_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per host name of the website link."""
    return profiles.users_by_website_host(_users(spark, data_dir))


def _terms_values() -> str:
    rows = ", ".join("(" + str(i) + ", '" + t.replace("'", "''") + "')" for i, t in enumerate(DEFAULT_TERMS))
    return rows


SEARCH_ABOUT_ME_TERMS_SQL = f"""
WITH t(idx, term) AS (VALUES {_terms_values()})
SELECT t.term, COUNT(u.AboutMe) AS matches, COUNT(DISTINCT CASE WHEN u.AboutMe IS NOT NULL THEN (u.site, u.Id) END) AS users
FROM t LEFT JOIN user_profiles u
  ON lower(u.AboutMe) LIKE '%' || lower(t.term) || '%'
GROUP BY t.term"""


def search_about_me_terms(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Matches and distinct users per search term, many terms in one scan."""
    return profiles.search_about_me_terms(_users(spark, data_dir), DEFAULT_TERMS if terms is None else terms)


REPEATED_USER_IDS_SQL = """
WITH v AS (SELECT site, Id, COUNT(*) AS n FROM user_profiles
           GROUP BY Id, Reputation, CreationDate, DisplayName, LastAccessDate, WebsiteUrl, Location,
                    AboutMe, Views, UpVotes, DownVotes, AccountId, Age, ProfileImageUrl, site)
SELECT site, Id, SUM(n) AS rows, COUNT(*) AS versions FROM v GROUP BY site, Id HAVING SUM(n) > 1"""


def repeated_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(site, Id) pairs loaded more than once: row count and distinct versions."""
    return profiles.repeated_user_ids(_users(spark, data_dir))


LATEST_USER_VERSIONS_SQL = """
SELECT Id, Reputation, CreationDate, DisplayName, LastAccessDate, WebsiteUrl, Location, AboutMe,
       Views, UpVotes, DownVotes, AccountId, Age, ProfileImageUrl, site
FROM (SELECT *, row_number() OVER (
        PARTITION BY site, Id
        ORDER BY LastAccessDate DESC NULLS LAST, Reputation DESC NULLS LAST, CreationDate DESC NULLS LAST,
                 DisplayName DESC NULLS LAST, WebsiteUrl DESC NULLS LAST, Location DESC NULLS LAST,
                 AboutMe DESC NULLS LAST, Views DESC NULLS LAST, UpVotes DESC NULLS LAST,
                 DownVotes DESC NULLS LAST, AccountId DESC NULLS LAST, Age DESC NULLS LAST,
                 ProfileImageUrl DESC NULLS LAST) AS rn
      FROM user_profiles)
WHERE rn = 1"""


def latest_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per (site, Id): latest LastAccessDate, then highest Reputation."""
    return profiles.latest_user_versions(_users(spark, data_dir))


VOTE_TOTALS_BY_YEAR_SQL = f"""
SELECT site, CAST(year(CD) AS INTEGER) AS Year, COUNT(*) AS users,
       CAST(COALESCE(SUM(UpVotes), 0) AS BIGINT) AS up_votes,
       CAST(COALESCE(SUM(DownVotes), 0) AS BIGINT) AS down_votes,
       CAST(COALESCE(SUM(Views), 0) AS BIGINT) AS views
FROM (SELECT *, {CD_SQL} AS CD FROM user_profiles) GROUP BY 1, 2"""


def vote_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote and view totals per site and registration year."""
    return profiles.vote_totals_by_year(_users(spark, data_dir))


AGE_DISTRIBUTION_SQL = """
SELECT CASE WHEN Age IS NULL THEN 'missing'
            WHEN Age < 13 OR Age > 100 THEN 'implausible'
            WHEN Age < 20 THEN '13-19'
            WHEN Age >= 90 THEN '90-100'
            ELSE CAST((Age // 10) * 10 AS VARCHAR) || '-' || CAST((Age // 10) * 10 + 9 AS VARCHAR) END AS band,
       COUNT(*) AS Count
FROM user_profiles GROUP BY 1"""


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per stated-age band, missing and implausible ages apart."""
    return profiles.age_distribution(_users(spark, data_dir))


SHARED_ACCOUNTS_BY_SITE_PAIR_SQL = """
WITH m AS (SELECT DISTINCT site, AccountId FROM user_profiles WHERE AccountId IS NOT NULL),
n AS (SELECT site, COUNT(*) AS members FROM m GROUP BY site),
s AS (SELECT a.site AS site_a, b.site AS site_b, COUNT(*) AS shared FROM m a JOIN m b USING (AccountId) WHERE a.site < b.site GROUP BY ALL)
SELECT site_a, site_b, a.members, b.members, shared, shared / (a.members + b.members - shared)
FROM s JOIN n a ON a.site = site_a JOIN n b ON b.site = site_b"""


def shared_accounts_by_site_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network accounts that two sites have in common, for each pair of sites."""
    return profiles.shared_accounts_by_site_pair(_users(spark, data_dir))


MEMBER_FLOW_BETWEEN_SITES_SQL = f"""
WITH j AS (SELECT AccountId, site, min({CD_SQL}) AS joined FROM user_profiles WHERE AccountId IS NOT NULL AND {CD_SQL} IS NOT NULL GROUP BY ALL),
s AS (SELECT lag(site) OVER w AS from_site, site AS to_site, joined - lag(joined) OVER w AS days FROM j WINDOW w AS (PARTITION BY AccountId ORDER BY joined, site))
SELECT from_site, to_site, COUNT(*) AS accounts, median(days) AS median_days FROM s GROUP BY ALL"""


def member_flow_between_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sites members join first, and which one they join next."""
    return profiles.member_flow_between_sites(_users(spark, data_dir))


# --- estimates -----------------------------------------------------------------

def approx_distinct_counts_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct locations, accounts and names per site (HyperLogLog++)."""
    return approx.approx_distinct_counts_by_site(_users(spark, data_dir))


def approx_reputation_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated reputation percentiles per registration year (bounded rank error)."""
    return approx.approx_reputation_quantiles_by_year(_users(spark, data_dir))


def approx_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent non-empty locations."""
    return approx.top_locations(_users(spark, data_dir))
