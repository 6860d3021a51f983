"""Queries compared with the DuckDB SQL that states their results."""

import math

import duckdb
import pytest

from tierwise import jobs
from tierwise.sql import oracle_queries
from tierwise.streaming import jobs as stream_jobs

QUERIES = {
    "activity_intake": jobs.activity_intake,
    "resolved_weights": jobs.resolved_weights,
    "weight_config_check": jobs.weight_config_report,
    "weighted_activity": jobs.weighted_rows,
    "subject_totals": jobs.subject_totals,
    "member_scores": jobs.member_scores,
    "subject_status": jobs.subject_status,
    "code_contribution": jobs.code_contribution,
    "daily_subject_totals": jobs.daily_subject_totals,
    "brand_subject_totals": jobs.brand_subject_totals,
    "approx_heavy_members": jobs.approx_heavy_members,
    "member_code_counts": jobs.member_code_counts,
    "daily_member_code_rollup": jobs.daily_member_code_rollup,
    "daily_active_members": jobs.daily_active_members,
    "exact_duplicate_rows": jobs.exact_duplicate_rows,
    "late_rows_by_day": jobs.late_rows_by_day,
    "unscored_activity_rows": jobs.unscored_activity_rows,
    "member_name_conflicts": jobs.member_name_conflicts,
    "activity_quality_report": jobs.activity_quality_report,
    "stream_daily_rollup_upsert": stream_jobs.stream_daily_rollup_upsert,
    "member_retention_cohorts": jobs.member_retention_cohorts,
    "repaired_activity": jobs.repaired_activity,
    "stream_subject_totals": stream_jobs.stream_subject_totals,
}


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def ordered(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("member_activity", "weight_config", "brand_shards"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    got = ordered(QUERIES[name](spark, folder).collect())
    want = ordered(con.execute(oracle_queries()[name]).fetchall())
    assert got == want


def test_approx_counts_within_bounds(spark, tables):
    folder, con = tables
    est = {r["statDate"]: r["members_estimate"] for r in jobs.approx_daily_distinct_members(spark, folder).collect()}
    exact = {r["statDate"]: r["members"] for r in jobs.daily_active_members(spark, folder).collect()}
    for d, n in exact.items():
        assert math.isclose(est[d], n, rel_tol=0.05)
