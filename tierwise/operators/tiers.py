"""Tier-level operators: cut points from centres, member results, score
extent, tier counts, range summaries, cluster profiles and previews.

These work on DataFrames whose rows are members (scores, tiers) or centres,
keyed by ``classification`` and any group columns, and are the building
blocks :class:`tierwise.plans.engagement.ScoringRun` composes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions.columns import assign_tier, range_text
from tierwise.schemas import MEMBER_RESULT_COLUMNS
from tierwise.session import join_on_keys
from tierwise.subjects import DEFAULT_BRAND_ID, DEFAULT_SHARDING_ID, HIGH_CUT_RANK, LOW_CUT_RANK, MEMBER_KEYS


def project_features(scores: DataFrame, keys=("classification",)) -> DataFrame:
    """The clustering features of each member: keys, ``freq`` and ``fraction``."""
    return scores.select(*keys, "freq", "fraction")


def tier_thresholds(centres: DataFrame, ranks=(LOW_CUT_RANK, HIGH_CUT_RANK), keys=("classification",)) -> DataFrame:
    """Per group: the centre scores sorted ascending (repeats kept), and the
    ones at the 1-based ``ranks`` as ``t_low`` and ``t_high``, unrounded.
    A group has as many centres as clusters, so the sort is tiny."""
    low, high = ranks
    sorted_scores = F.sort_array(F.collect_list(F.col("fraction").cast("double")))
    return (
        centres.groupBy(*keys)
        .agg(sorted_scores.alias("_s"))
        .select(*keys, F.try_element_at("_s", F.lit(low)).alias("t_low"), F.try_element_at("_s", F.lit(high)).alias("t_high"))
    )


def member_result(scores: DataFrame, thresholds: DataFrame, keys=("classification",)) -> DataFrame:
    """Members with their tier, in the published column order. The
    thresholds hold one row per group; Spark broadcasts them while small."""
    joined = join_on_keys(scores, thresholds, list(keys))
    tiered = joined.withColumn("clu_category", assign_tier("fraction", "t_low", "t_high"))
    extra = [k for k in keys if k not in MEMBER_RESULT_COLUMNS]
    return tiered.select(*extra, *MEMBER_RESULT_COLUMNS)


def score_extent(scores: DataFrame, keys=("classification",)) -> DataFrame:
    """Per group: the smallest and largest score."""
    return scores.groupBy(*keys).agg(F.min("fraction").alias("min_score"), F.max("fraction").alias("max_score"))


def tier_counts(tiers: DataFrame, keys=("classification",)) -> DataFrame:
    """Per group: members in tiers 1, 2 and 3 (0 for an empty tier)."""
    return tiers.groupBy(*keys).agg(
        F.count_if(F.col("clu_category") == 1).alias("tier1"),
        F.count_if(F.col("clu_category") == 2).alias("tier2"),
        F.count_if(F.col("clu_category") == 3).alias("tier3"),
    )


def range_summary(
    tiers: DataFrame,
    thresholds: DataFrame,
    brand_id=DEFAULT_BRAND_ID,
    sharding_id=DEFAULT_SHARDING_ID,
    keys=("classification",),
) -> DataFrame:
    """One summary row per group: the subject as ``ActType``, the brand and
    shard given (the group's own brand when brands are groups), the ``Rang``
    text of score ranges and tier sizes, and the largest score as
    ``maximum``. Extent and counts come from one aggregation."""
    keys = list(keys)
    agg = tiers.groupBy(*keys).agg(
        F.min("fraction").alias("min_score"),
        F.max("fraction").alias("max_score"),
        F.count_if(F.col("clu_category") == 1).alias("tier1"),
        F.count_if(F.col("clu_category") == 2).alias("tier2"),
        F.count_if(F.col("clu_category") == 3).alias("tier3"),
    )
    joined = join_on_keys(agg, thresholds, keys)
    # When brands are groups, each row is published under its own brand.
    by_brand = "brandId" in keys
    brand = F.col("brandId") if by_brand else F.lit(brand_id)
    extra = [k for k in keys if k not in ("classification", "brandId")]
    return joined.select(
        *extra,
        F.col("classification").cast("int").alias("ActType"),
        brand.cast("int").alias("BrandId"),
        F.lit(sharding_id).cast("int").alias("ShardingId"),
        range_text("min_score", "t_low", "t_high", "max_score", "tier1", "tier2", "tier3").alias("Rang"),
        F.col("max_score").cast("long").alias("maximum"),
    )


def cluster_profile(assigned: DataFrame, centres: DataFrame, keys=("classification",)) -> DataFrame:
    """Each centre with ``num_categories``, the number of members assigned
    to it (0 for an empty cluster)."""
    keys = list(keys)
    counts = assigned.groupBy(*keys, "cluster").agg(F.count(F.lit(1)).alias("num_categories"))
    out = join_on_keys(centres, counts, [*keys, "cluster"], how="left")
    return out.select(
        *keys, "cluster", "freq", "fraction", F.coalesce("num_categories", F.lit(0)).cast("long").alias("num_categories")
    )


def tiers_over_runs(history: DataFrame) -> DataFrame:
    """Each member's tier in every run and in the run before it that has them,
    from history rows whose ``run_id`` is the run's date. A member's rows are
    as many as runs and subjects."""
    earlier = Window.partitionBy("classification", *MEMBER_KEYS).orderBy("run")
    dated = history.withColumn("run", F.to_date("run_id"))
    return dated.select("run", *MEMBER_KEYS, "classification", "fraction", "clu_category", F.lag("clu_category").over(earlier).alias("previous_tier"))


def preview(df: DataFrame, n: int = 1, order_by=None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (any rows without one), as
    a quick look at a result; Spark keeps only n rows per task."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def has_rows(df: DataFrame) -> bool:
    """Whether ``df`` has at least one row; used before appending."""
    return not df.isEmpty()
