"""Reports over raw activity rows: data quality, repeats, name conflicts,
lateness, compact rollups and distinct-member counts.

All are aggregations keyed by a handful of columns. Distinct member counts
are computed as two aggregations (first per key and member, then per key),
so NULL member fields count as values and a hot member is reduced on the map
side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.session import join_on_keys
from tierwise.subjects import MEMBER_KEYS, SCORED_CODES

ACTIVITY_COLUMNS = ["name", "vipId", "brandId", "copId", "actType", "count", "statDate", "loadTime"]

QUALITY_CHECKS = [
    "all_rows",
    "repeated_rows",
    "null_name",
    "null_vip_id",
    "null_brand_id",
    "null_cop_id",
    "null_act_type",
    "null_count",
    "negative_count",
    "unknown_code",
    "unmapped_code",
    "unlisted_brand",
    "late_load",
    "early_load",
]

UNMAPPED_CODE = 10

# Rows of one member id that a single task may join; ids with more are dealt
# over several tasks.
COMMON_ID_ROWS = 500_000


def delay_days(stat_date: str = "statDate", load_time: str = "loadTime") -> Column:
    """Calendar days from the activity day to the day the row landed."""
    return F.datediff(F.to_date(F.col(load_time)), F.col(stat_date))


def member_key_struct() -> Column:
    """A value identifying a member exactly, NULL fields included, suitable
    for hashing into distinct-count sketches."""
    parts = []
    for k in MEMBER_KEYS:
        parts += [F.col(k).alias(k), F.col(k).isNull().alias(f"{k}_null")]
    return F.struct(*parts)


def quality_report(activity: DataFrame, brands: DataFrame) -> DataFrame:
    """Rows failing each data-quality check, one row per check.

    Identical rows fail the same checks, so the table is first grouped by
    all columns (one shuffle, reduced on the map side); each check then sums
    the copies of the distinct rows that fail it, and ``repeated_rows`` is
    all rows minus distinct rows.
    """
    listed = brands.select(F.col("brandId").alias("_listed")).distinct()
    rows = activity.groupBy(*ACTIVITY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    rows = rows.join(listed, F.col("brandId") == F.col("_listed"), "left")
    c = F.col("_copies")

    def failing(cond: Column) -> Column:
        return F.sum(F.when(cond, c).otherwise(F.lit(0)))

    summary = rows.agg(
        F.sum(c).alias("all_rows"),
        (F.sum(c) - F.count(F.lit(1))).alias("repeated_rows"),
        failing(F.col("name").isNull()).alias("null_name"),
        failing(F.col("vipId").isNull()).alias("null_vip_id"),
        failing(F.col("brandId").isNull()).alias("null_brand_id"),
        failing(F.col("copId").isNull()).alias("null_cop_id"),
        failing(F.col("actType").isNull()).alias("null_act_type"),
        failing(F.col("count").isNull()).alias("null_count"),
        failing(F.col("count") < 0).alias("negative_count"),
        failing((F.col("actType") < 0) | (F.col("actType") > 11)).alias("unknown_code"),
        failing(F.col("actType") == UNMAPPED_CODE).alias("unmapped_code"),
        failing(F.col("brandId").isNotNull() & F.col("_listed").isNull()).alias("unlisted_brand"),
        failing(delay_days() > 1).alias("late_load"),
        failing(F.col("loadTime") < F.col("statDate").cast("timestamp_ntz")).alias("early_load"),
    )
    stack = ", ".join(f"'{name}', cast(coalesce({name}, 0) as bigint)" for name in QUALITY_CHECKS)
    return summary.select(F.expr(f"stack({len(QUALITY_CHECKS)}, {stack}) as (check, rows)"))


def exact_duplicates(activity: DataFrame) -> DataFrame:
    """Each full row stored more than once, with its number of copies."""
    return (
        activity.groupBy(*ACTIVITY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def name_conflicts(activity: DataFrame) -> DataFrame:
    """Member ids seen under at least two distinct names (NULL counting as a
    name): the sorted non-NULL names, whether NULL occurs, and the id's rows."""
    pairs = activity.where(F.col("vipId").isNotNull()).groupBy("vipId", "name").agg(F.count(F.lit(1)).alias("_rows"))
    per = pairs.groupBy("vipId").agg(
        F.count(F.lit(1)).alias("_values"),
        F.array_sort(F.collect_list("name")).alias("names"),
        F.max(F.col("name").isNull()).alias("has_null_name"),
        F.sum("_rows").alias("rows"),
    )
    return per.where(F.col("_values") >= 2).select("vipId", "names", "has_null_name", "rows")


def late_rows_by_day(activity: DataFrame) -> DataFrame:
    """Per activity day: rows, rows landing more than a day late, rows
    landing before the day, and the largest delay in days."""
    d = delay_days()
    return activity.groupBy("statDate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d > 1).alias("late_rows"),
        F.count_if(d < 0).alias("early_rows"),
        F.max(d).cast("int").alias("max_delay_days"),
    )


def unscored_rows(activity: DataFrame) -> DataFrame:
    """Rows no subject can score, each with the first reason that applies:
    null_act_type, unknown_code, unmapped_code or null_count."""
    reason = (
        F.when(F.col("actType").isNull(), F.lit("null_act_type"))
        .when((F.col("actType") < 0) | (F.col("actType") > 11), F.lit("unknown_code"))
        .when(~F.col("actType").isin(list(SCORED_CODES)), F.lit("unmapped_code"))
        .when(F.col("count").isNull(), F.lit("null_count"))
    )
    return activity.select(*ACTIVITY_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def member_code_counts(activity: DataFrame) -> DataFrame:
    """Per member and activity code: rows, summed count, first and last day."""
    return activity.groupBy(*MEMBER_KEYS, "actType").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("count").alias("total_count"),
        F.min("statDate").alias("first_day"),
        F.max("statDate").alias("last_day"),
    )


def daily_member_code_rollup(activity: DataFrame) -> DataFrame:
    """Rows with a count compacted to one per member, code and day: summed
    count and number of rows. Scores the same as the raw rows."""
    return (
        activity.where(F.col("count").isNotNull())
        .groupBy(*MEMBER_KEYS, "actType", "statDate")
        .agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("rows"))
    )


def daily_active_members(activity: DataFrame) -> DataFrame:
    """Per activity day: distinct members (exact) and rows."""
    per = activity.groupBy("statDate", *MEMBER_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    return per.groupBy("statDate").agg(F.count(F.lit(1)).alias("members"), F.sum("_rows").alias("rows"))


def approx_daily_active_members(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per activity day: an estimate of the distinct members, from a
    HyperLogLog++ sketch per day (relative standard deviation ``rsd``)."""
    return activity.groupBy("statDate").agg(
        F.approx_count_distinct(member_key_struct(), rsd).cast("double").alias("members_estimate")
    )


def member_retention_cohorts(activity: DataFrame) -> DataFrame:
    """Members by the month of their first activity (``cohort``) and how many
    of them are active in each month from then on. Rows of any code and count
    make a member active; months without active members give no row."""
    active = activity.select(*MEMBER_KEYS, F.trunc("statDate", "month").alias("month")).distinct()
    # A member's months are few, so they travel as one array.
    per_member = active.groupBy(*MEMBER_KEYS).agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    counts = per_member.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("members")
    )
    sizes = counts.where("month = cohort").select("cohort", F.col("members").alias("cohort_members"))
    return counts.join(sizes, "cohort").select("cohort", "month", "members", "cohort_members")


def deal_common_ids(activity: DataFrame, part_rows: int = COMMON_ID_ROWS) -> tuple[DataFrame, DataFrame]:
    """Activity with ``_part``, which deals the rows of each very common
    ``vipId`` (such as a shared store card, or NULL) evenly over parts of about
    ``part_rows`` rows, and the table of these ids with their number of
    ``_parts``. Rows of all other ids are in part 0."""
    rows = activity.groupBy("vipId").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > part_rows)
    # At most one id for every part_rows rows of activity, so few enough to broadcast.
    common = rows.select("vipId", F.ceil(F.col("_rows") / part_rows).cast("int").alias("_parts"))
    dealt = join_on_keys(activity, common, ["vipId"], how="left", broadcast_right=True)
    part = F.pmod(F.xxhash64(*[F.col(c) for c in ACTIVITY_COLUMNS]), F.coalesce("_parts", F.lit(1))).cast("int")
    return dealt.withColumn("_part", part).drop("_parts"), common


def repaired_activity(activity: DataFrame, part_rows: int = COMMON_ID_ROWS) -> DataFrame:
    """Activity with one name for each member id and without repeated rows.

    All rows of a ``vipId`` take the name that was loaded last, among several
    the lowest in code point order; NULL names count only where an id has no
    other. Rows without a ``vipId`` keep their name. Rows that are then equal
    in every column become one."""
    # Reduced to ids and names first, so a card with very many rows reaches
    # the choice of a name as a few rows. Only ids with several names join.
    names = activity.where("vipId IS NOT NULL").groupBy("vipId", "name").agg(F.max("loadTime").alias("_last"))
    age = F.when(F.col("name").isNotNull(), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' - _last"))
    chosen = (
        names.groupBy("vipId")
        .agg(
            F.min(F.when(F.col("name").isNotNull(), F.struct(age.alias("age"), F.col("name").alias("name")))).alias("_c"),
            F.count(F.lit(1)).alias("_names"),
        )
        .where("_names > 1")
        .select("vipId", F.col("_c.name").alias("_name"))
    )
    # Each part of a common id meets a copy of its name, so no task gets all its rows.
    dealt, common = deal_common_ids(activity, part_rows)
    parts = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    chosen = chosen.join(F.broadcast(common), "vipId", "left").select("vipId", parts.alias("_part"), "_name")
    renamed = dealt.join(chosen, ["vipId", "_part"], "left").withColumn("name", F.coalesce("_name", "name"))
    return renamed.select(*ACTIVITY_COLUMNS).distinct()
