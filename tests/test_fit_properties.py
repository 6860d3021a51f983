"""Properties of the fitted centres on the sample tables."""

import math

from pyspark.sql import functions as F

from tierwise import jobs


def test_multi_start_centres_are_fixed_points(spark, data_root):
    folder = f"{data_root}/sf0.001"
    run = jobs.scoring_run(spark, folder)
    centres = jobs.kmeans_multi_start_centers(spark, folder).collect()
    cost_fixed = {r["classification"]: r["cost"] for r in jobs.kmeans_cost(spark, folder).collect()}
    by_subject = {}
    for r in centres:
        by_subject.setdefault(r["classification"], []).append(r)
    members = run.ok_scores.select("classification", "freq", "fraction").collect()
    for code, cs in by_subject.items():
        pts = [(m["freq"], float(m["fraction"])) for m in members if m["classification"] == code]
        sums = {}
        cost = 0.0
        for x, y in pts:
            d = [((x - c["freq"]) ** 2 + (y - c["fraction"]) ** 2, c["cluster"]) for c in cs]
            best = min(d)
            cost += best[0]
            s = sums.setdefault(best[1], [0.0, 0.0, 0])
            s[0] += x
            s[1] += y
            s[2] += 1
        assert cost <= cost_fixed[code] * (1 + 1e-9)
        for c in cs:
            if c["cluster"] in sums:
                sx, sy, n = sums[c["cluster"]]
                assert math.isclose(c["freq"], sx / n, rel_tol=1e-9, abs_tol=1e-6)
                assert math.isclose(c["fraction"], sy / n, rel_tol=1e-9, abs_tol=1e-6)
                assert c["members"] == n
        assert [c["fraction"] for c in sorted(cs, key=lambda c: c["cluster"])] == sorted(c["fraction"] for c in cs)


def test_sweep_at_five_matches_the_fit(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sweep = {r["classification"]: r["cost"] for r in jobs.kmeans_k_sweep(spark, folder).where(F.col("k") == 5).collect()}
    fixed = {r["classification"]: r["cost"] for r in jobs.kmeans_cost(spark, folder).collect()}
    assert sweep.keys() == fixed.keys()
    for code in fixed:
        assert math.isclose(sweep[code], fixed[code], rel_tol=1e-9)


def test_profile_counts_add_up(spark, data_root):
    folder = f"{data_root}/sf0.001"
    status = {r["classification"]: r["members"] for r in jobs.subject_status(spark, folder).collect()}
    prof = jobs.cluster_profile(spark, folder).groupBy("classification").agg(F.sum("num_categories").alias("n"))
    for r in prof.collect():
        assert r["n"] == status[r["classification"]]
