"""Physical plans: predicates reach the Parquet scan, scans read only the
columns a query needs, cleaning stays in code-generated stages, and
per-group top-k keeps only k rows per group before its shuffle."""

import pytest

from recprep.plans import profiles, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_completeness_filters_reach_the_scan(spark, sf001):
    plan = plan_text(reports.user_activity(spark, sf001))
    assert "PushedFilters: [IsNotNull(app_id), IsNotNull(helpful)" in plan


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = plan_text(reports.game_activity(spark, sf001))
    assert "partial_count" in plan and "HashAggregate" in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def test_cleaning_runs_in_generated_code(spark, sf001):
    # With adaptive execution off the static plan shows code-generated
    # stages as "*(n)" prefixes; the casts and filters must be inside them.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = plan_text(reports.user_activity(spark, sf001)).splitlines()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    for marker in ("Filter", "HashAggregate", "Project"):
        nodes = [line for line in lines if marker in line.split("[")[0]]
        assert nodes and all("*(" in line for line in nodes), marker


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    # A group holding most rows sends at most k rows per task to the
    # shuffle, not all of its rows.
    lines = plan_text(profiles.top_values(spark, sf001)).splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(table_name" in line]
    assert partial and exchanges and min(exchanges) < min(partial)


def test_ranges_need_no_shuffle_of_whole_rows(spark, sf001):
    assert "hashpartitioning" not in plan_text(profiles.profile_ranges(spark, sf001))


def test_no_encoder_is_an_error(spark, sf001):
    from recprep.plans.features import embed_texts

    with pytest.raises(ValueError, match="encoder"):
        embed_texts(spark, sf001)
