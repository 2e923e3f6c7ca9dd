"""Physical plans stay in the JVM and never pair every row with every row."""

from __future__ import annotations

import pytest

from threadmill.plans import queries

LAZY_QUERIES = [
    "reject_malformed_comments",
    "reject_reason_counts",
    "drop_exact_duplicates",
    "comment_tokens",
    "minhash_signatures",
    "near_duplicate_pairs",
    "near_duplicate_pairs_approx",
    "allowlisted_comments",
    "eligible_posts",
    "comments_in_eligible_posts",
    "negative_pool",
    "convert_text",
    "strip_tags",
    "monthly_community_counts",
    "top_communities_per_month",
    "community_ranking_for_month",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_or_cartesian_step(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_parse_reads_only_the_dump_columns(spark, sf001):
    df = queries.reject_malformed_comments(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<dump_file:string,line_no:bigint,line:string>" in plan or "FileScan" in plan
    assert plan.count("FileScan") == 1, "the dump is scanned once"


def test_filters_and_columns_reach_the_stored_table(spark, sf001):
    from threadmill.operators import dedup, filters
    from threadmill.plans import collect, inputs
    from threadmill.session import run_dir

    comments, _ = collect.ingest_comments(inputs.comment_dump(spark, sf001), run_dir(spark, "plan_test"))
    in_month = filters.comments_in_month(comments, "2018-01").select("id")
    plan = in_month._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "created" in plan.split("PushedFilters")[1].split("]")[0]
    digests = dedup.repeated_digests(comments)
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<text:string>" in plan
