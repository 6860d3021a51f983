"""Jobs that combine several runs, against separate runs."""

import pytest
from pyspark.sql import functions as F

from tierwise import jobs
from tierwise.operators import kmeans
from tierwise.operators.weights import resolve_weights
from tierwise.plans.engagement import ScoringRun
from tierwise.streaming import jobs as stream_jobs
from tierwise.subjects import MEMBER_KEYS

KEY = [*MEMBER_KEYS, "classification"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def inputs(spark, folder):
    activity, config = jobs.load_inputs(spark, folder)
    return activity, resolve_weights(config)


def by_member(df, *columns):
    return {tuple(r[k] for k in KEY): tuple(r[c] for c in columns) for r in df.collect()}


def test_migration_joins_two_separate_runs(spark, folder, inputs):
    activity, weights = inputs
    split = F.lit("2026-04-01").cast("date")
    before, after = (by_member(ScoringRun(activity.where(part), weights).results(), "clu_category", "fraction") for part in (F.col("statDate") < split, F.col("statDate") >= split))
    got = by_member(jobs.tier_migration(spark, folder), "tier_before", "score_before", "tier_after", "score_after")
    none = (None, None)
    assert got == {m: before.get(m, none) + after.get(m, none) for m in before.keys() | after.keys()}


def test_brand_summaries_equal_runs_of_each_brand(spark, folder, inputs):
    activity, weights = inputs
    shards = {r.brandId: r.shardingId for r in spark.read.parquet(f"{folder}/brand_shards.parquet").collect()}
    got = {tuple(r) for r in jobs.per_brand_range_summary(spark, folder).collect()}
    want = set()
    for (brand,) in activity.select("brandId").distinct().collect():
        rows = ScoringRun(activity.where(F.col("brandId").eqNullSafe(F.lit(brand))), weights).range_rows(brand, shards.get(brand))
        want |= {tuple(r) for r in rows.collect()}
    assert got == want


def test_multi_start_tiers_follow_the_best_centres(spark, folder):
    run = jobs.scoring_run(spark, folder)
    model = kmeans.fit(run.ok_scores, run.fit_keys, starts=jobs.MULTI_STARTS)
    cost, cuts = {}, {}
    for r in model.evaluate().groupBy("classification", "start").agg(F.sum("cost").alias("cost"), F.sort_array(F.collect_list("fraction")).alias("f")).orderBy("start").collect():
        if r.cost < cost.get(r.classification, float("inf")):
            cost[r.classification], cuts[r.classification] = r.cost, (r.f[2], r.f[4])
    got = jobs.kmeans_multi_start_tiers(spark, folder).collect()
    assert got and len(got) == run.ok_scores.count()
    for r in got:
        low, high = cuts[r.classification]
        assert r.clu_category == (1 if r.fraction <= low else 3 if r.fraction >= high else 2)


def test_streamed_scores_equal_those_of_the_table(spark, folder):
    got, want = (by_member(job(spark, folder), "fraction", "freq") for job in (stream_jobs.stream_member_scores, jobs.member_scores))
    assert got.keys() == want.keys()
    assert all(got[m][0] == want[m][0] and got[m][1] == pytest.approx(want[m][1]) for m in want)
