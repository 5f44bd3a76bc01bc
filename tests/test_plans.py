"""Physical-plan properties the jobs rely on at scale."""

import os

from dumpworks.operators import profiles, reports
from dumpworks.sources import tables
from dumpworks.sources.dumps import parse_dumps
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_and_filter_reach_the_scan(spark):
    users = tables.user_profiles(spark, os.path.join(data_root(), "sf0.01"))
    plan = plan_of(reports.users_by_location(users))
    assert "ReadSchema: struct<Location:string>" in plan
    plan = plan_of(reports.search_about_me(users))
    assert "IsNotNull(AboutMe)" in plan and "ReadSchema: struct<DisplayName:string,AboutMe:string>" in plan


def test_aggregates_combine_before_the_shuffle(spark):
    users = tables.user_profiles(spark, os.path.join(data_root(), "sf0.01"))
    plan = plan_of(reports.users_by_location(users))
    assert "partial_count" in plan


def test_top_k_limits_before_the_shuffle(spark):
    users = tables.user_profiles(spark, os.path.join(data_root(), "sf0.01"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(profiles.top_users_by_site(users))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") >= 2


def test_positions_sort_by_range_not_in_one_partition(spark):
    users = tables.user_profiles(spark, os.path.join(data_root(), "sf0.01"))
    df = reports.users_by_reputation(users)
    lineage = df._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in lineage  # the sorted rows come from the checkpoint


def test_element_records_are_cut_in_chunks_of_lines(spark):
    d = os.path.join(data_root(), "sf0.01")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parsed = parse_dumps(tables.dump_lines(spark, d), tables.dump_files(spark, d).where("form = 'element'"))
        plan = plan_of(parsed.good_records())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    groups = [line for line in plan.split("\n") if "FlatMapGroupsInArrow" in line and "norm#" in line]
    assert groups and all("FlatMapGroupsInArrow [dump_file#" in line and ", chunk#" in line.split("]")[0] for line in groups)
    assert not any("line_no" in line for line in plan.split("\n") if "Window [" in line)
    parse_lines = [line for line in plan.split("\n") if "from_xml" in line]
    assert parse_lines and all("Generate" in line and line.count("from_xml") == 1 for line in parse_lines)
