"""Named operators: cut points, member results, extents, counts, the MLlib
fit, the summary table and the totals line."""

from pyspark.sql import functions as F

from tierwise.operators import kmeans, tiers
from tierwise.operators.scoring import totals_line, weight_activity
from tierwise.operators.weights import resolve_weights
from tierwise.plans.engagement import ScoringRun
from tierwise.sources.tables import sql_over_view

from helpers import STANDARD_WEIGHTS, activity_rows, weight_rows


def _run(spark):
    rows = [(f"m{i}", i, 61 + i % 2, 1, code, (i * 7919) % 97 + 1) for i in range(1, 41) for code in (1, 0, 7, 9)]
    return ScoringRun(activity_rows(spark, rows), resolve_weights(weight_rows(spark, STANDARD_WEIGHTS)))


def test_thresholds_from_centres(spark):
    run = _run(spark)
    th = {r["classification"]: (r["t_low"], r["t_high"]) for r in tiers.tier_thresholds(run.centres()).collect()}
    ref = {r["classification"]: (r["t_low"], r["t_high"]) for r in run.thresholds().collect()}
    assert th == ref


def test_member_result_matches_run(spark):
    run = _run(spark)
    got = tiers.member_result(run.ok_scores, run.thresholds())
    assert got.exceptAll(run.results()).count() == 0 and run.results().exceptAll(got).count() == 0


def test_extent_and_counts(spark):
    run = _run(spark)
    ext = {r["classification"]: (r["min_score"], r["max_score"]) for r in tiers.score_extent(run.ok_scores).collect()}
    counts = {r["classification"]: (r["tier1"], r["tier2"], r["tier3"]) for r in tiers.tier_counts(run.tiered()).collect()}
    for r in run.tier_stats().collect():
        assert ext[r["classification"]] == (r["min_score"], r["max_score"])
        assert counts[r["classification"]] == (r["tier1"], r["tier2"], r["tier3"])


def test_mllib_fit_gives_k_sorted_centres(spark):
    run = _run(spark)
    model = kmeans.kmeans_centers(run.ok_scores, method="mllib")
    for fk, cs in model.centres.items():
        assert len(cs) == 5
        assert [c[1] for c in cs] == sorted(c[1] for c in cs)
    labels = kmeans.kmeans_assign(run.ok_scores, model).collect()
    for r in labels:
        cs = model.centres[((r["classification"],), 0, 5)]
        d = [(r["freq"] - c[0]) ** 2 + (r["fraction"] - c[1]) ** 2 for c in cs]
        assert d[r["cluster"]] == min(d)


def test_totals_line_with_missing_subject(spark):
    totals = spark.createDataFrame([(2, 123400.0), (4, 36902.5), (1, -3.25)], "classification int, total double")
    assert totals_line(totals).collect()[0]["value"] == "12340000.0====36902.5========-3.25"


def test_sql_over_view_and_weighting(spark):
    act = activity_rows(spark, [("a", 1, 61, 1, 3, 4), ("b", 2, 61, 1, 11, 3)])
    w = weight_activity(act, resolve_weights(weight_rows(spark, STANDARD_WEIGHTS)))
    got = {r["actType"]: r["v"] for r in sql_over_view(w, "weighted_view", "SELECT actType, value AS v FROM weighted_view").collect()}
    assert got == {3: 1.0, 11: 6.75}

