"""A grouped run equals separate runs over each group's rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise import jobs
from tierwise.jobs import EQUAL_ROW_WEIGHTS, load_inputs
from tierwise.operators.weights import resolve_weights
from tierwise.plans.engagement import ScoringRun


def same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_per_brand_equals_separate_runs(spark, data_root):
    folder = f"{data_root}/odd"
    activity, config = load_inputs(spark, folder)
    weights = resolve_weights(config)
    brands = [r["brandId"] for r in activity.select("brandId").distinct().collect()]
    parts = []
    for b in brands:
        cond = F.col("brandId").isNull() if b is None else F.col("brandId") == b
        parts.append(ScoringRun(activity.where(cond), weights).results())
    assert same(jobs.per_brand_tiers(spark, folder), reduce(DataFrame.unionByName, parts))


def test_monthly_equals_separate_runs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    activity, config = load_inputs(spark, folder)
    weights = resolve_weights(config)
    months = [r["m"] for r in activity.select(F.trunc("statDate", "month").alias("m")).distinct().collect()]
    parts = [
        ScoringRun(activity.where(F.trunc("statDate", "month") == m), weights).results().withColumn("month", F.lit(m))
        for m in months
    ]
    want = reduce(DataFrame.unionByName, parts)
    got = jobs.monthly_subject_tiers(spark, folder)
    assert same(got.select(*want.columns), want)


def test_what_if_candidate_equals_a_run_with_those_weights(spark, data_root):
    folder = f"{data_root}/sf0.001"
    activity, config = load_inputs(spark, folder)
    cand = ScoringRun(activity, resolve_weights(config, overrides=EQUAL_ROW_WEIGHTS)).results()
    got = jobs.weight_what_if_tiers(spark, folder).where(F.col("tier_candidate").isNotNull())
    got = got.select("name", "vipId", "brandId", "copId", "classification",
                     F.col("tier_candidate").alias("clu_category"), F.col("score_candidate").alias("fraction"))
    want = cand.select("name", "vipId", "brandId", "copId", "classification", "clu_category", "fraction")
    assert same(got, want)


def test_centres_kept_in_spark_give_the_same_results(spark, data_root, monkeypatch):
    from tierwise.operators import kmeans

    folder = f"{data_root}/odd"
    activity, config = load_inputs(spark, folder)
    weights = resolve_weights(config)
    held = ScoringRun(activity, weights, ("brandId",))
    want = held.results()
    want_stats = held.tier_stats()
    monkeypatch.setattr(kmeans, "DRIVER_CENTRES_MAX", 0)
    kept = ScoringRun(activity, weights, ("brandId",))
    assert not kept.fit.on_driver
    assert same(kept.results(), want)
    assert same(kept.tier_stats(), want_stats)
    ev = kept.fit.evaluate().groupBy("brandId", "classification").agg(F.sum("members").alias("n"))
    stats = {(r["brandId"], r["classification"]): r["members"] for r in want_stats.collect()}
    for r in ev.collect():
        assert r["n"] == stats[(r["brandId"], r["classification"])]
    assigned = kmeans.assign(kept.ok_scores, kept.fit)
    assert assigned.count() == kept.ok_scores.count()


def test_many_groups_are_worked_out_in_spark(spark, data_root, monkeypatch):
    from tierwise.operators import kmeans
    from tierwise.plans import engagement

    folder = f"{data_root}/odd"
    activity, config = load_inputs(spark, folder)
    weights = resolve_weights(config)
    want = ScoringRun(activity, weights, ("brandId",))
    want_results, want_status = want.results(), want.status
    monkeypatch.setattr(engagement, "GROUP_ROWS_MAX", 0)
    monkeypatch.setattr(kmeans, "DRIVER_CENTRES_MAX", 0)
    big = ScoringRun(activity, weights, ("brandId",))
    assert not big.fit.on_driver
    assert same(big.status.select(*want_status.columns), want_status)
    assert same(big.results(), want_results)
    assert same(big.range_rows(), want.range_rows())
