"""Report queries against brute-force Python over the sample tables."""

import math

import pytest
from pyspark.sql import functions as F

from tierwise import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def ok_scores(spark, folder):
    run = jobs.scoring_run(spark, folder)
    rows = run.ok_scores.select("name", "vipId", "brandId", "copId", "classification", "freq", "fraction").collect()
    by = {}
    for r in rows:
        by.setdefault(r["classification"], []).append(r)
    return by


def test_exact_quantiles(spark, folder, ok_scores):
    got = {(r["classification"], r["p"]): r["score"] for r in jobs.score_quantiles(spark, folder).collect()}
    for code, rows in ok_scores.items():
        s = sorted(r["fraction"] for r in rows)
        for p in (0.1, 0.25, 0.5, 0.75, 0.9, 0.99):
            assert got[(code, p)] == s[math.ceil(p * len(s)) - 1]


def test_approx_quantiles_within_rank_error(spark, folder, ok_scores):
    got = jobs.approx_score_quantiles(spark, folder).collect()
    for r in got:
        s = sorted(x["fraction"] for x in ok_scores[r["classification"]])
        n = len(s)
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, v in enumerate(s) if v == r["score"]]
        assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_top_members_order(spark, folder, ok_scores):
    got = jobs.top_members_by_score(spark, folder, 10).collect()

    def key(r):
        return (-r["fraction"], -r["freq"], r["vipId"] is None, r["vipId"] or 0, r["name"] is None,
                (r["name"] or "").encode("utf-8"), r["brandId"] is None, r["brandId"] or 0, r["copId"] is None, r["copId"] or 0)

    for code, rows in ok_scores.items():
        want = [(r["vipId"], r["name"]) for r in sorted(rows, key=key)[:10]]
        mine = [(r["vipId"], r["name"]) for r in sorted((g for g in got if g["classification"] == code), key=lambda g: g["rank"])]
        assert mine == want


def test_member_count_estimates(spark, folder):
    exact = {r["classification"]: r["members"] for r in
             jobs.scoring_run(spark, folder).members.groupBy("classification").agg(F.count(F.lit(1)).alias("members")).collect()}
    for r in jobs.approx_member_counts(spark, folder).collect():
        assert math.isclose(r["members_estimate"], exact[r["classification"]], rel_tol=0.05)


def test_breakdowns_add_up(spark, folder):
    stats = {r["classification"]: r for r in jobs.subject_tier_stats(spark, folder).collect()}
    cross = jobs.cluster_tier_crosstab(spark, folder).groupBy("classification").agg(F.sum("members").alias("n")).collect()
    for r in cross:
        assert r["n"] == stats[r["classification"]]["members"]
    by_brand = jobs.tier_counts_by_brand(spark, folder).groupBy("classification", "clu_category").agg(F.sum("members").alias("n"))
    for r in by_brand.collect():
        assert r["n"] == stats[r["classification"]][f"tier{r['clu_category']}"]
    profile = jobs.member_engagement_profile(spark, folder)
    overlap = jobs.subject_overlap_counts(spark, folder).agg(F.sum("members")).first()[0]
    assert overlap == profile.count()
    assert profile.agg(F.sum("subjects")).first()[0] == sum(s["members"] for s in stats.values())


def test_given_cut_points(spark, folder, ok_scores):
    cuts = {2: (100.0, 5000.5), 4: (0.0, 0.0)}
    got = jobs.tiers_from_given_cuts(spark, folder, cuts).collect()
    assert {r["classification"] for r in got} == {2, 4}
    for r in got:
        lo, hi = cuts[r["classification"]]
        want = 1 if r["fraction"] <= lo else 3 if r["fraction"] >= hi else 2
        assert r["clu_category"] == want
