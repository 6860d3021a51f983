"""Plan shapes of the jobs: equi-joins only, no row-at-a-time Python."""

import contextlib
import io

import pytest

from tierwise import jobs

JOBS = [
    "weighted_rows", "member_scores", "kmeans_assign", "voucher_tiers", "range_summary",
    "member_engagement_profile", "brand_subject_totals", "code_contribution", "per_brand_tiers",
    "monthly_subject_tiers", "weight_what_if_tiers", "tier_migration", "score_quantiles",
    "top_members_by_score", "activity_quality_report", "daily_active_members", "cluster_tier_crosstab",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_pairwise_joins_or_row_udfs(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in text
    assert "NestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
