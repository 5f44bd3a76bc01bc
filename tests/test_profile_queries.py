import pytest

from dumpworks.plans import profile_queries as q
from tests.oracle import assert_same, duck

CASES = [
    "all_users", "registration_date", "users_by_year", "users_by_month", "users_by_location",
    "users_by_reputation", "report_preview", "search_about_me", "search_about_me_literal",
    "date_parse_failures", "users_by_site", "users_by_site_month", "users_by_location_year",
    "users_by_location_folded", "top_users_by_site", "reputation_quantiles_by_year",
    "reputation_histogram", "profile_completeness_by_site", "registration_cohort_retention",
    "cumulative_registrations_by_site", "users_by_day", "account_links", "users_by_website_host",
    "search_about_me_terms", "repeated_user_ids", "latest_user_versions", "vote_totals_by_year",
    "age_distribution", "shared_accounts_by_site_pair", "member_flow_between_sites",
]


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, data_dir, con, name):
    df = getattr(q, name)(spark, data_dir)
    assert_same(df, con, getattr(q, name.upper() + "_SQL"))


def test_term_groups_do_not_change_counts(spark, data_dir):
    from dumpworks.operators import profiles
    from dumpworks.sources.tables import user_profiles

    users = user_profiles(spark, data_dir)
    terms = q.DEFAULT_TERMS + ["the", "x%y", "readytohelp"]
    one = sorted(map(tuple, profiles.search_about_me_terms(users, terms).collect()))
    split = sorted(map(tuple, profiles.search_about_me_terms(users, terms, terms_per_scan=2).collect()))
    assert one == split
