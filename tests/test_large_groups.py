"""Repaired activity where single ids hold very many rows."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import activity_rows
from tierwise.operators import activity_reports as ar


def made_up_activity(spark):
    # Made-up members: a card shared by many names, rows without an id, and others.
    late = dt.datetime(2026, 1, 9)
    rows = [(f"n{i % 3}", 7, 61, 1, 1, i) for i in range(300)] + [(f"m{i % 2}", None, 61, 1, 1, i) for i in range(200)]
    rows += [("last", 7, 61, 1, 1, 5, late.date(), late), ("a", 1, 61, 1, 1, 1), ("b", 1, 61, 1, 1, 1), (None, 2, 61, 1, 1, 1)]
    return activity_rows(spark, rows)


def test_common_ids_are_dealt_over_parts(spark):
    dealt, common = ar.deal_common_ids(made_up_activity(spark), part_rows=50)
    assert {(r.vipId, r._parts) for r in common.collect()} == {(7, 7), (None, 4)}
    sizes = dealt.groupBy("vipId", "_part").count().collect()
    assert sum(r["count"] for r in sizes) == 504 and max(r["count"] for r in sizes) < 100
    assert {r._part for r in sizes if r.vipId in (1, 2)} == {0}


def test_repair_is_the_same_however_ids_are_dealt(spark):
    activity = made_up_activity(spark)
    whole, dealt = (sorted(map(repr, ar.repaired_activity(activity, n).collect())) for n in (10**6, 50))
    assert whole == dealt and len(whole) == 503
    names = {r.vipId: r.names for r in ar.repaired_activity(activity, 50).groupBy("vipId").agg(F.sort_array(F.collect_set("name")).alias("names")).collect()}
    assert names == {7: ["last"], None: ["m0", "m1"], 1: ["a"], 2: []}
