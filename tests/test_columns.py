"""Column functions against plain Python rules on random values."""

import math
import random

from pyspark.sql import functions as F

from tierwise.functions.columns import assign_tier, plain_decimal, range_text, share_score
from tierwise.operators.weights import resolve_weights
from tierwise.plans.engagement import ScoringRun

from helpers import STANDARD_WEIGHTS, activity_rows, weight_rows


def test_tiers_and_scores_follow_the_rules(spark):
    rnd = random.Random(17)
    rows = []
    for _ in range(3000):
        lo = rnd.choice([rnd.uniform(0, 100), float(rnd.randint(0, 100))])
        hi = lo + rnd.choice([0.0, rnd.uniform(0, 100)])
        score = rnd.choice([int(lo), int(hi), int(math.ceil(lo)), rnd.randint(-5, 250)])
        freq = rnd.choice([rnd.randint(-10, 1000) * 0.25, float(rnd.randint(0, 10**6))])
        total = rnd.choice([freq + rnd.randint(1, 10**6), 7.0, 0.0])
        rows.append((score, lo, hi, freq, total))
    df = spark.createDataFrame(rows, "score long, lo double, hi double, freq double, total double")
    out = df.select(
        "*",
        assign_tier("score", "lo", "hi").alias("tier"),
        share_score("freq", "total", F.lit(10_000_000.0), F.lit(0.75)).alias("frac"),
    ).collect()
    for r in out:
        want = 1 if r["score"] <= r["lo"] else 3 if r["score"] >= r["hi"] else 2
        assert r["tier"] == want
        if r["total"] == 0:
            assert r["frac"] is None
        else:
            assert r["frac"] == int(((r["freq"] / r["total"]) * 10_000_000.0) * 0.75)


def test_plain_decimal_and_range_text(spark):
    df = spark.createDataFrame(
        [(12340000.0,), (36902.5,), (-3.25,), (0.1 + 0.2,), (1e-11,), (None,)], "v double"
    )
    got = [r[0] for r in df.select(plain_decimal("v")).collect()]
    assert got == ["12340000.0", "36902.5", "-3.25", "0.3", "0.0", None]
    t = spark.createDataFrame([(-2.7, 10.2, 20.7, 30.0, 1, 2, 3)], "a double, b double, c double, d double, x long, y long, z long")
    assert t.select(range_text("a", "b", "c", "d", "x", "y", "z")).first()[0] == "-2-10,1;10-20,2;20-30,3"


def test_scale_can_be_raised(spark):
    rows = [(f"m{i}", i, 61, 1, 1, 1) for i in range(1, 2001)]
    act = activity_rows(spark, rows)
    w = resolve_weights(weight_rows(spark, STANDARD_WEIGHTS))
    default = ScoringRun(act, w).scores.agg(F.max("fraction")).first()[0]
    raised = ScoringRun(act, w, scales={2: 1e9}).scores.agg(F.max("fraction")).first()[0]
    assert default == int((1 / 2000) * 1_000_000 * 0.5)
    assert raised == int((1 / 2000) * 1e9 * 0.5)
