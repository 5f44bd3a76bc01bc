"""Per-site, per-period and per-account profile reports.

Design notes for large inputs:

* every count is a partial + final hash aggregate, so hot keys (one site or
  location holding a large share of rows) are combined before the shuffle;
* per-group rankings use ``row_number() <= k``, which Spark plans with a
  partial ``WindowGroupLimit`` before the exchange, so a hot site ships at
  most ``k`` rows per map partition;
* exact percentiles aggregate to one row per distinct (group, value) first and
  rank those, never sorting all rows of a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpworks.functions.dates import lenient_date, with_registration_date
from dumpworks.functions.search import matches_term
from dumpworks.functions.text import fold_location, has_text, website_host

def _count():
    return F.count(F.lit(1))


def _with_cd(users: DataFrame) -> DataFrame:
    return users if "CD" in users.columns else with_registration_date(users)


def users_by_site(users: DataFrame) -> DataFrame:
    return users.groupBy("site").agg(_count().alias("records"), F.countDistinct("Id").alias("users"))


def users_by_site_month(users: DataFrame) -> DataFrame:
    return (
        _with_cd(users)
        .groupBy("site", F.date_format("CD", "yyyy-MM").alias("MonthYear"))
        .agg(_count().alias("Count"))
    )


def users_by_location_year(users: DataFrame) -> DataFrame:
    return _with_cd(users).groupBy("Location", F.year("CD").alias("Year")).agg(_count().alias("Count"))


def users_by_location_folded(users: DataFrame) -> DataFrame:
    return users.groupBy(fold_location("Location").alias("location")).agg(_count().alias("Count"))


def users_by_day(users: DataFrame) -> DataFrame:
    return _with_cd(users).groupBy("site", F.col("CD").alias("day")).agg(_count().alias("Count"))


def top_users_by_site(users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-reputation users of each site.

    A user is a (site, Id) pair with its largest non-NULL reputation; ties by
    Id ascending. The display name is the largest one stored with that
    reputation.
    """
    best = (
        users.where(F.col("Reputation").isNotNull())
        .groupBy("site", "Id")
        .agg(F.max(F.struct("Reputation", "DisplayName")).alias("best"))
        .select("site", "Id", "best.Reputation", "best.DisplayName")
    )
    w = Window.partitionBy("site").orderBy(F.col("Reputation").desc(), F.col("Id").asc())
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("site", "rank", "Id", "Reputation", "DisplayName")
    )


def nearest_rank_percentiles(
    df: DataFrame, group: str, value: str, percents: list[int], count_name: str = "users"
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``group``.

    The value at 1-based position ``ceil(p * n / 100)`` of the group's sorted
    values, computed in integer arithmetic. Rows are first reduced to one per
    distinct (group, value) with a count, and the running count runs over those
    distinct values only.
    """
    vals = df.where(F.col(value).isNotNull())
    counted = vals.groupBy(group, value).agg(_count().alias("__c"))
    w_run = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(group)
    ranked = counted.select(
        group, value,
        F.sum("__c").over(w_run).alias("__cum"),
        F.sum("__c").over(w_all).alias("__n"),
    )
    aggs = [F.first(F.col("__n")).alias(count_name)]
    for p in percents:
        target = F.floor((F.col("__n") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("__cum") >= target, F.col(value))).alias(f"p{p}"))
    return ranked.groupBy(group).agg(*aggs)


def reputation_quantiles_by_year(users: DataFrame) -> DataFrame:
    with_year = _with_cd(users).select(F.year("CD").alias("Year"), "Reputation")
    return nearest_rank_percentiles(with_year, "Year", "Reputation", [50, 90, 99])


def reputation_histogram(users: DataFrame) -> DataFrame:
    r = F.col("Reputation")
    band = F.when(r >= 1, F.length(r.cast("string")) - 1).when(r <= 0, F.lit(-1))
    return (
        users.groupBy("site", band.cast("int").alias("band"))
        .agg(_count().alias("Count"))
        .select(
            "site", "band",
            F.when(F.col("band") >= 0, F.pow(F.lit(10), F.col("band")).cast("bigint")).alias("lower"),
            "Count",
        )
    )


def profile_completeness_by_site(users: DataFrame) -> DataFrame:
    def filled(c):
        return F.sum(F.when(has_text(c), 1).otherwise(0)).cast("bigint")

    return users.groupBy("site").agg(
        _count().alias("records"),
        filled("Location").alias("with_location"),
        filled("WebsiteUrl").alias("with_website"),
        filled("AboutMe").alias("with_about_me"),
        F.count("Age").alias("with_age"),
        filled("ProfileImageUrl").alias("with_image"),
    )


def registration_cohort_retention(users: DataFrame) -> DataFrame:
    cd = lenient_date("CreationDate")
    la = lenient_date("LastAccessDate")
    gap = F.datediff(la, cd)
    return (
        users.select(cd.alias("CD"), gap.alias("gap"))
        .where(F.col("CD").isNotNull())
        .groupBy(F.date_format("CD", "yyyy-MM").alias("MonthYear"))
        .agg(
            _count().alias("users"),
            F.count(F.when(F.col("gap") >= 30, 1)).alias("seen_30d"),
            F.count(F.when(F.col("gap") >= 365, 1)).alias("seen_365d"),
        )
    )


def cumulative_registrations_by_site(users: DataFrame) -> DataFrame:
    """Running total per site over months; the window runs over the monthly
    counts (one row per site and month), not over users."""
    monthly = (
        _with_cd(users)
        .where(F.col("CD").isNotNull())
        .groupBy("site", F.date_format("CD", "yyyy-MM").alias("MonthYear"))
        .agg(_count().alias("new_users"))
    )
    w = Window.partitionBy("site").orderBy("MonthYear").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("total", F.sum("new_users").over(w))


def account_links(users: DataFrame) -> DataFrame:
    """Per network account, over rows with an AccountId: its profiles
    (distinct (site, Id)), their sites, and the sum and maximum of the
    profiles' reputations. A profile's reputation is the largest among all
    its rows (0 if none), also when re-exports tie it to several accounts."""
    rows = users.where(F.col("AccountId").isNotNull())
    reputation = rows.groupBy("site", "Id").agg(F.coalesce(F.max("Reputation"), F.lit(0)).alias("rep"))
    profiles = rows.select("AccountId", "site", "Id").distinct().join(reputation, ["site", "Id"])
    return profiles.groupBy("AccountId").agg(
        _count().alias("profiles"),
        F.countDistinct("site").alias("sites"),
        F.sum("rep").alias("total_reputation"),
        F.max("rep").alias("max_reputation"),
    )


def shared_accounts_by_site_pair(users: DataFrame) -> DataFrame:
    """For each pair of sites, the accounts with profiles on both, and their share of the accounts on either.

    Accounts on the same sites are counted together first, so pairs are formed once for each
    combination of sites and not for each account.
    """
    combinations = (
        users.where("AccountId is not null").groupBy("AccountId").agg(F.array_sort(F.collect_set("site")).alias("sites"))
        .groupBy("sites").agg(_count().alias("n"))
    )
    members = combinations.select(F.explode("sites").alias("site"), "n").groupBy("site").agg(F.sum("n").alias("members"))
    later = F.transform("sites", lambda a: F.transform(F.filter("sites", lambda b: b > a), lambda b: F.struct(a.alias("site_a"), b.alias("site_b"))))
    shared = combinations.select(F.explode(F.flatten(later)).alias("pair"), "n").groupBy("pair.site_a", "pair.site_b").agg(F.sum("n").alias("shared"))
    return (
        shared.join(members.select(F.col("site").alias("site_a"), F.col("members").alias("members_a")), "site_a")
        .join(members.select(F.col("site").alias("site_b"), F.col("members").alias("members_b")), "site_b")
        .select("site_a", "site_b", "members_a", "members_b", "shared", (F.col("shared") / (F.col("members_a") + F.col("members_b") - F.col("shared"))).alias("overlap"))
    )


def member_flow_between_sites(users: DataFrame) -> DataFrame:
    """How many accounts joined one site directly after another, and the median of the days between.

    ``from_site`` is null where a site was an account's first. An account joins a site on its earliest registration date there.
    """
    joined = _with_cd(users).where("AccountId is not null and CD is not null").groupBy("AccountId", "site").agg(F.min("CD").alias("joined"))
    order = Window.partitionBy("AccountId").orderBy("joined", "site")
    steps = joined.select(F.lag("site").over(order).alias("from_site"), F.col("site").alias("to_site"), F.datediff("joined", F.lag("joined").over(order)).alias("days"))
    return steps.groupBy("from_site", "to_site").agg(_count().alias("accounts"), F.percentile("days", 0.5).alias("median_days"))


def users_by_website_host(users: DataFrame) -> DataFrame:
    return users.groupBy(website_host("WebsiteUrl").alias("host")).agg(_count().alias("Count"))


TERMS_PER_SCAN = 200
"""Terms tested in one projection; more terms are split into several scans
so the generated code stays small."""


def search_about_me_terms(users: DataFrame, terms: list[str], terms_per_scan: int = TERMS_PER_SCAN) -> DataFrame:
    """Match counts for many search terms.

    Each row is tested against a group of terms inside one projection and
    only the indices of matching terms are exploded, so no row-by-term
    product is built; up to ``terms_per_scan`` terms share one scan.
    ``users`` counts distinct (site, Id).
    """
    distinct_terms: list[str] = list(dict.fromkeys(terms))
    spark = users.sparkSession
    term_table = spark.createDataFrame(
        [(i, t) for i, t in enumerate(distinct_terms)], "term_idx int, term string"
    )
    if not distinct_terms:
        return term_table.select("term", F.lit(0).cast("bigint").alias("matches"),
                                 F.lit(0).cast("bigint").alias("users"))
    texts = users.where(F.col("AboutMe").isNotNull()).select("site", "Id", "AboutMe")
    groups = []
    for start in range(0, len(distinct_terms), terms_per_scan):
        chunk = list(enumerate(distinct_terms))[start:start + terms_per_scan]
        hits = F.array_compact(F.array(*[F.when(matches_term("AboutMe", t), F.lit(i)) for i, t in chunk]))
        groups.append(texts.select("site", "Id", F.explode(hits).alias("term_idx")))
    exploded = groups[0]
    for more in groups[1:]:
        exploded = exploded.unionByName(more)
    matched = exploded.groupBy("term_idx").agg(_count().alias("matches"), F.countDistinct("site", "Id").alias("users"))
    return (
        term_table.join(matched, "term_idx", "left")
        .select(
            "term",
            F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
            F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        )
    )


def repeated_user_ids(users: DataFrame) -> DataFrame:
    """(site, Id) pairs with more than one row; ``versions`` counts distinct
    rows with NULL equal to NULL (grouping, unlike ``countDistinct``, treats
    NULLs as equal)."""
    per_version = users.groupBy(*users.columns).agg(_count().alias("__n"))
    return (
        per_version.groupBy("site", "Id")
        .agg(F.sum("__n").alias("rows"), _count().alias("versions"))
        .where(F.col("rows") > 1)
    )


def latest_user_versions(users: DataFrame) -> DataFrame:
    """One row per (site, Id): greatest ``LastAccessDate`` as text (NULL
    lowest), then greatest ``Reputation``. A struct ``max`` aggregate, so it
    combines map-side and needs no sort of a user's rows."""
    others = [c for c in users.columns if c not in ("site", "Id", "LastAccessDate", "Reputation")]
    best = F.max(F.struct("LastAccessDate", "Reputation", *others)).alias("__best")
    return users.groupBy("site", "Id").agg(best).select(
        *[F.col(c) if c in ("site", "Id") else F.col(f"__best.{c}").alias(c) for c in users.columns]
    )


def latest_about_me(users: DataFrame) -> DataFrame:
    """(site, Id, AboutMe) of the row :func:`latest_user_versions` would pick
    (greatest LastAccessDate, then Reputation; among rows tied on both, the
    greatest AboutMe), reading only the columns that decide it."""
    best = F.max(F.struct("LastAccessDate", "Reputation", "AboutMe")).alias("__best")
    return users.groupBy("site", "Id").agg(best).select("site", "Id", F.col("__best.AboutMe").alias("AboutMe"))


def vote_totals_by_year(users: DataFrame) -> DataFrame:
    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return (
        _with_cd(users)
        .groupBy("site", F.year("CD").alias("Year"))
        .agg(_count().alias("users"), total("UpVotes").alias("up_votes"),
             total("DownVotes").alias("down_votes"), total("Views").alias("views"))
    )


def age_band(age) -> "F.Column":
    a = F.col(age) if isinstance(age, str) else age
    decade = F.floor(a / 10) * 10
    return (
        F.when(a.isNull(), F.lit("missing"))
        .when((a < 13) | (a > 100), F.lit("implausible"))
        .when(a < 20, F.lit("13-19"))
        .when(a >= 90, F.lit("90-100"))
        .otherwise(F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string")))
    )


def age_distribution(users: DataFrame) -> DataFrame:
    return users.groupBy(age_band("Age").alias("band")).agg(_count().alias("Count"))
