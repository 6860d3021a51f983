"""Runs on a catalog table and databases, histories over several runs, and
overall segments."""

import datetime as dt
import os
import types

import numpy as np
import pytest

from tierwise import jobs
from tierwise.operators import kmeans, segments
from tierwise.operators.scoring import standing_members
from tierwise.schemas import MEMBER_RESULT

from helpers import STANDARD_WEIGHTS, activity_rows, weight_rows


def _activity(spark, n=9, times=1):
    return activity_rows(spark, [(f"m{i}", i, 61, 1, code, times * i * (code + 1)) for i in range(1, n) for code in (1, 0, 7, 9)])


def test_tiers_over_runs_follow_each_member(spark, scratch):
    old, late = dt.datetime(2026, 1, 6), dt.datetime(2026, 3, 2)
    # Made-up members: one without a name, one with an empty one.
    names = [None, "", "c", "d", "e", "f"]
    rows = [(n, 1, 61, 1, 1, 10 * 3**i, old.date(), old) for i, n in enumerate(names)]
    rows += [("c", 1, 61, 1, 1, 100_000, late.date(), late), ("new", 1, 61, 1, 1, 5, late.date(), late)]
    activity_rows(spark, rows).write.parquet(f"{scratch}/member_activity.parquet")
    weight_rows(spark, STANDARD_WEIGHTS).write.parquet(f"{scratch}/weight_config.parquet")
    for _ in range(2):  # again: nothing is there twice
        got = jobs.member_tier_history(spark, scratch, f"{scratch}/history").collect()
        by = {(str(r.run)[:7], r.name): r for r in got}
        assert len(by) == len(got) == 13
    assert all(r.previous_tier is None for (run, _), r in by.items() if run == "2026-01")
    for name in names:
        assert by["2026-03", name].previous_tier == by["2026-01", name].clu_category
    assert by["2026-03", "new"].previous_tier is None and by["2026-03", "c"].clu_category == 3
    last = {(r.name, r.fraction, r.clu_category) for r in jobs.all_tiers(spark, scratch).collect()}
    assert last == {(r.name, r.fraction, r.clu_category) for (run, _), r in by.items() if run == "2026-03"}


def test_segments_find_planted_groups(spark):
    # Scores of made-up members: engaged everywhere, in games only, hardly.
    kinds = {"all": {1: 60_000, 2: 50_000, 3: 70_000, 4: 40_000}, "games": {4: 50_000}, "little": {2: 3, 4: 2}}
    rows = [(f"{kind}{i}", i, 61, None, s, score + i % 7) for kind, scores in kinds.items() for i in range(40) for s, score in scores.items()]
    df = spark.createDataFrame(rows, "name string, vipId long, brandId int, copId int, classification int, fraction long")
    got = {}
    for parts in (1, 7):
        found = segments.member_segments(df.repartition(parts), 3).collect()
        got[parts] = {r.name: r.segment for r in found}
        assert len(found) == 120
    assert got[1] == got[7]
    groups = {kind: {s for n, s in got[1].items() if n.startswith(kind)} for kind in kinds}
    assert groups == {"little": {1}, "games": {2}, "all": {3}}
    assert segments.member_segments(df.limit(0)).count() == 0


def test_centres_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(1)
    rows = [(1, float(x) / 7, int(x)) for x in rng.pareto(1.2, 3000) * 100]
    df = spark.createDataFrame(rows, "classification int, freq double, fraction long")
    fits = [kmeans.fit(df.repartition(n), ["classification"], cell_digits=4).centres for n in (1, 5, 11)]
    assert fits[0] == fits[1] == fits[2]


def test_members_stand_from_their_first_month_on(spark):
    jan, feb, mar = (dt.date(2026, m, 1) for m in (1, 2, 3))
    # Made-up sums of two members; nothing of theirs landed in February.
    rows = [(jan, 1, None, 1, 61, 1, 2.0, 1, 0), (mar, 1, None, 1, 61, 1, 3.0, 2, 1), (mar, 1, "", 1, 61, 1, None, 1, 1)]
    landed = spark.createDataFrame(rows, "month date, classification int, name string, vipId long, brandId int, copId int, freq double, rows long, null_values long")
    got = {(r.month, r.name): (r.freq, r.rows, r.null_values) for r in standing_members(landed, [jan, feb, mar]).collect()}
    assert got == {(jan, None): (2.0, 1, 0), (feb, None): (2.0, 1, 0), (mar, None): (5.0, 3, 1), (mar, ""): (None, 1, 1)}
