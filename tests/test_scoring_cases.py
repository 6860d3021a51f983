"""Hand-checkable scoring and tiering cases."""

import pytest
from pyspark.sql import functions as F

from tierwise.operators.weights import resolve_weights
from tierwise.plans.engagement import ScoringRun

from helpers import STANDARD_WEIGHTS, activity_rows, weight_rows


def run_of(spark, rows, weights=STANDARD_WEIGHTS):
    return ScoringRun(activity_rows(spark, rows), resolve_weights(weight_rows(spark, weights)))


def status_of(run):
    return {r["classification"]: r["status"] for r in run.status.collect()}


def test_ten_member_voucher_case(spark):
    counts = [10, 12, 50, 54, 100, 108, 200, 216, 600, 650]
    run = run_of(spark, [(f"m{i}", i, 61, 1, 1, c) for i, c in enumerate(counts, start=1)])
    res = {r["vipId"]: (r["fraction"], r["clu_category"]) for r in run.results().collect()}
    assert [res[i][0] for i in range(1, 11)] == [2500, 3000, 12500, 13500, 25000, 27000, 50000, 54000, 150000, 162500]
    assert [res[i][1] for i in range(1, 11)] == [1, 1, 1, 1, 1, 2, 2, 2, 2, 3]
    centres = sorted(r["fraction"] for r in run.centres().collect())
    assert centres == [2750, 13000, 26000, 52000, 156250]
    rang = run.range_rows(61, 47).collect()[0]
    assert rang["Rang"] == "2500-26000,5;26000-156250,4;156250-162500,1"
    assert rang["maximum"] == 162500


def test_score_divides_before_scaling(spark):
    # freq 41 of a total of 100 in subject 4 (scale 10,000,000) truncates to 4099999.
    rows = [("a", 1, 61, 1, 0, 41), ("b", 2, 61, 1, 0, 59)]
    run = run_of(spark, rows)
    got = {r["vipId"]: r["fraction"] for r in run.scores.collect()}
    assert got[1] == 4099999


def test_rounded_row_value(spark):
    rows = [("a", 1, 61, 1, 9, 3)]
    weights = [(1, 1, 1, 0.1), (2, 1, 2, 1.0)]
    run = run_of(spark, rows, weights)
    assert run.weighted.collect()[0]["value"] == 0.3


def test_missing_post_weight_puts_everyone_in_tier_one(spark):
    rows = [(f"m{i}", i, 61, 1, 1, 10 * i) for i in range(1, 7)]
    weights = [w for w in STANDARD_WEIGHTS if (w[1], w[2]) != (2, 1)]
    run = run_of(spark, rows, weights)
    rng = run.range_rows(61, 47).where(F.col("ActType") == 2).collect()[0]
    assert rng["Rang"] == "0-0,6;0-0,0;0-0,0"


def test_missing_row_weight_counts_zero(spark):
    rows = [("a", 1, 61, 1, 2, 5), ("b", 2, 61, 1, 0, 5)]
    weights = [w for w in STANDARD_WEIGHTS if (w[1], w[2]) != (4, 5)]
    run = run_of(spark, rows, weights)
    vals = {r["actType"]: r["value"] for r in run.weighted.collect()}
    assert vals[2] == 0.0 and vals[0] == 5.0


@pytest.mark.parametrize(
    "rows,weights,subject,expected",
    [
        # a NULL winning weight for subject 2's post weight
        ([(f"m{i}", i, 61, 1, 1, i) for i in range(1, 7)], [(1, 2, 1, None)], 2, "null_weight"),
        # four members only
        ([(f"m{i}", i, 61, 1, 1, i) for i in range(1, 5)], STANDARD_WEIGHTS, 2, "too_few_members"),
        # all counts zero
        ([(f"m{i}", i, 61, 1, 1, 0) for i in range(1, 7)], STANDARD_WEIGHTS, 2, "zero_total"),
        # no code 1 rows at all
        ([(f"m{i}", i, 61, 1, 7, i) for i in range(1, 7)], STANDARD_WEIGHTS, 2, "empty"),
    ],
)
def test_statuses(spark, rows, weights, subject, expected):
    run = run_of(spark, rows, weights)
    assert status_of(run)[subject] == expected
    assert run.results().where(F.col("classification") == subject).count() == 0


def test_other_subjects_run_when_one_is_skipped(spark):
    rows = [(f"m{i}", i, 61, 1, 7, i) for i in range(1, 7)]
    run = run_of(spark, rows)
    assert status_of(run)[3] == "ok"
    assert run.results().where(F.col("classification") == 3).count() == 6


def test_equal_members_share_tier_one(spark):
    run = run_of(spark, [(f"m{i}", i, 61, 1, 1, 7) for i in range(1, 6)])
    assert {r["clu_category"] for r in run.results().collect()} == {1}


def test_member_keys_are_exact(spark):
    # Made-up names: one id under two spellings, and a NULL name.
    rows = [
        ("Ana", 1, 61, 1, 1, 5), ("Ana ", 1, 61, 1, 1, 5), (None, 2, 61, 1, 1, 4),
        (None, 2, 61, 1, 1, 4), ("b", 3, 61, 1, 1, 1), ("c", 4, 61, 1, 1, 2),
        ("d", 5, 61, 1, 1, None),
    ]
    run = run_of(spark, rows)
    members = {(r["name"], r["vipId"]): r["freq"] for r in run.scores.where(F.col("classification") == 2).collect()}
    assert members == {("Ana", 1): 5.0, ("Ana ", 1): 5.0, (None, 2): 8.0, ("b", 3): 1.0, ("c", 4): 2.0}


def test_codes_outside_subjects_are_ignored(spark):
    rows = [("a", 1, 61, 1, 10, 5), ("b", 2, 61, 1, 12, 5), ("c", 3, 61, 1, None, 5), ("d", 4, 61, 1, -1, 5)]
    run = run_of(spark, rows)
    assert run.weighted.count() == 0
    assert set(status_of(run).values()) == {"empty"}


def test_totals_line_format(spark):
    rows = [("a", 1, 61, 1, 1, 123400), ("b", 2, 61, 1, 0, 36902)]
    line = run_of(spark, rows).totals_line().collect()[0]["value"]
    assert line == "12340000.0====36902.0========"


def test_tiers_rise_with_score(spark):
    rows = [(f"m{i}", i, 61 + i % 3, 1, 1, (i * 37) % 101 + 1) for i in range(60)]
    res = sorted((r["fraction"], r["clu_category"]) for r in run_of(spark, rows).results().collect())
    tiers = [t for _, t in res]
    assert tiers == sorted(tiers)


def test_grouped_run_scores_each_brand_alone(spark):
    rows = [(f"m{i}", i, 61, 1, 1, i) for i in range(1, 7)] + [(f"n{i}", 100 + i, 62, 1, 1, 10 * i) for i in range(1, 7)]
    act = activity_rows(spark, rows)
    weights = resolve_weights(weight_rows(spark, STANDARD_WEIGHTS))
    pooled = {(r["vipId"]): r["fraction"] for r in ScoringRun(act, weights).results().collect()}
    by_brand = {(r["vipId"]): r["fraction"] for r in ScoringRun(act, weights, ("brandId",)).results().collect()}
    # Brand 61 alone: member 6 holds 6/21 of the brand's total.
    assert by_brand[6] == int((6 / 21) * 1_000_000 * 0.5)
    assert pooled[6] == int((6 / 231) * 1_000_000 * 0.5)


def test_results_survive_repartitioning(spark, data_root):
    from tierwise.jobs import load_inputs

    activity, config = load_inputs(spark, f"{data_root}/sf0.001")
    a = ScoringRun(activity, resolve_weights(config)).results()
    b = ScoringRun(activity.repartition(7, "statDate"), resolve_weights(config)).results()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
