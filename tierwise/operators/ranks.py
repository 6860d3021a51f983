"""Exact row selection by position in a sorted order, per group.

Used for the seeding of the k-means fits and for exact quantiles. A window
``row_number() over (partition by group order by x)`` would sort each group
inside a single task, which does not hold when a group has a large share of
the data. Instead the rows are sorted globally (a range-partitioned shuffle),
each row gets an id that encodes its partition and its place inside it, and
the materialised result is summarised into one small row per group and
partition. Positions are then resolved against those spans, and the wanted
rows are fetched with a broadcast join on the row id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.session import cut_lineage, join_on_keys, localize

_PART_BITS = 33


def sorted_with_ids(df: DataFrame, keys, order_cols) -> DataFrame:
    """``df`` sorted by keys then order columns, with a ``_rid`` column whose
    upper bits hold the partition and lower bits the place in it; written to
    the checkpoint folder so that every later read sees the same ids."""
    ordered = df.orderBy(*keys, *order_cols).withColumn("_rid", F.monotonically_increasing_id())
    return cut_lineage(ordered)


def group_spans(ordered: DataFrame, keys) -> DataFrame:
    """One row per group and partition of a :func:`sorted_with_ids` table:
    the number of its rows there, the first row id, and the number of the
    group's rows in earlier partitions. Bounded by groups + partitions."""
    spans = ordered.groupBy(*keys, F.shiftright(F.col("_rid"), _PART_BITS).alias("_part")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_rid").alias("_first")
    )
    spans = localize(spans)
    w = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.withColumn("_offset", F.sum("_cnt").over(w) - F.col("_cnt"))


def rows_at_positions(ordered: DataFrame, spans: DataFrame, targets: DataFrame, keys, pos_col: str = "pos") -> DataFrame:
    """For each target row (group keys plus a 0-based position ``pos_col``),
    the row of ``ordered`` at that position in its group. Targets whose
    position is outside the group give no row."""
    hit = join_on_keys(targets, spans, keys, broadcast_right=True).where(
        (F.col(pos_col) >= F.col("_offset")) & (F.col(pos_col) < F.col("_offset") + F.col("_cnt"))
    )
    hit = hit.withColumn("_rid", F.col("_first") + (F.col(pos_col) - F.col("_offset"))).drop(
        "_part", "_cnt", "_first", "_offset"
    )
    hit = localize(hit)
    payload = ordered.drop(*keys)
    return payload.join(F.broadcast(hit), "_rid").drop("_rid")
