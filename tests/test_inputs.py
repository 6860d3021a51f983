"""Reading inputs by their declared schemas and resolving weights."""

import os

import pytest
from pyspark.sql import functions as F

from tierwise.operators.weights import ConflictingWeights, resolve_weights
from tierwise.sources.tables import SchemaMismatch, read_activity

from helpers import activity_rows, weight_rows


def test_activity_columns_match_ignoring_case(spark, scratch):
    act = activity_rows(spark, [("a", 1, 61, 1, 1, 5)])
    renamed = act.select(*[F.col(c).alias(c.lower()) for c in act.columns], F.lit("x").alias("extra"))
    path = os.path.join(scratch, "act")
    renamed.write.parquet(path)
    back = read_activity(spark, path)
    assert back.columns == act.columns
    assert back.collect() == act.collect()


def test_activity_with_a_missing_column_is_refused(spark, scratch):
    path = os.path.join(scratch, "act")
    activity_rows(spark, [("a", 1, 61, 1, 1, 5)]).drop("loadTime").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="loadTime"):
        read_activity(spark, path)


def test_activity_with_an_unreadable_type_is_refused(spark, scratch):
    path = os.path.join(scratch, "act")
    activity_rows(spark, [("a", 1, 61, 1, 1, 5)]).withColumn("vipId", F.col("vipId").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="vipId"):
        read_activity(spark, path)


def test_narrow_integers_widen(spark, scratch):
    path = os.path.join(scratch, "act")
    activity_rows(spark, [("a", 1, 61, 1, 1, 5)]).withColumn("count", F.col("count").cast("int")).write.parquet(path)
    assert read_activity(spark, path).schema["count"].dataType.simpleString() == "bigint"


def test_latest_entry_wins_and_missing_keys_default(spark):
    cfg = weight_rows(spark, [(1, 2, 1, 9.0), (4, 2, 1, 0.5), (3, 4, 3, None), (8, 4, 3, 2.0), (9, 5, 1, 7.0)])
    got = {(r["Subject"], r["Type"]): (r["Weight"], r["found"]) for r in resolve_weights(cfg).collect()}
    assert len(got) == 9
    assert got[(2, 1)] == (0.5, True)
    assert got[(4, 3)] == (2.0, True)
    assert got[(1, 1)] == (0.0, False)


def test_null_latest_weight_stays_null(spark):
    cfg = weight_rows(spark, [(1, 2, 1, 9.0), (2, 2, 1, None)])
    got = {(r["Subject"], r["Type"]): r["Weight"] for r in resolve_weights(cfg).collect()}
    assert got[(2, 1)] is None


def test_unordered_conflicts_are_refused(spark):
    cfg = weight_rows(spark, [(1, 2, 1, 9.0), (2, 2, 1, 0.5)])
    with pytest.raises(ConflictingWeights):
        resolve_weights(cfg, order_col=None)
    same = weight_rows(spark, [(1, 2, 1, 0.5), (2, 2, 1, 0.5)])
    got = {(r["Subject"], r["Type"]): r["Weight"] for r in resolve_weights(same, order_col=None).collect()}
    assert got[(2, 1)] == 0.5


def test_activity_from_a_catalog_table(spark):
    from tierwise.sources.tables import scan_activity

    act = activity_rows(spark, [("a", 1, 61, 1, 1, 5), ("b", 2, 62, 1, 0, 3)])
    act.createOrReplaceTempView("activity_view_for_test")
    assert scan_activity(spark, "activity_view_for_test").collect() == act.collect()
