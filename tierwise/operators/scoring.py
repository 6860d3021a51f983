"""Row weighting, member sums, subject totals, statuses and scores.

Every step is a built-in DataFrame operation. The only shuffle of activity
rows is the member aggregation, keyed by (group, subject, member); Spark
aggregates each map task's rows first, so a member holding a large share of
the rows (such as a shared store card) reaches the shuffle as one partial
row per task. Totals and statuses are computed from the member table, which
is far smaller than the activity, and hold one row per group and subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.functions.columns import round_value, share_score
from tierwise.session import join_on_keys
from tierwise.subjects import (
    MEMBER_KEYS,
    SCORED_CODES,
    STATUS_EMPTY,
    STATUS_NULL_WEIGHT,
    STATUS_OK,
    STATUS_TOO_FEW,
    STATUS_ZERO_TOTAL,
    SUBJECTS,
)

MIN_MEMBERS = 5


def filter_activity(activity: DataFrame, act_types=SCORED_CODES) -> DataFrame:
    """Rows whose activity code is one of ``act_types``; the IN list reaches
    the Parquet scan as a pushed filter."""
    return activity.where(F.col("actType").isin(list(act_types)))


def weighted_activity(activity: DataFrame, factors: DataFrame, keep_cols=None) -> DataFrame:
    """Each usable activity row tagged with its subject (``classification``)
    and its weighted ``value``: count times the code's factor, rounded to ten
    places where the subject asks for it, NULL when the factor is a NULL
    weight. Rows with a NULL count or a code outside every subject are
    dropped. ``factors`` is the small per-code table of
    :func:`tierwise.operators.weights.code_factors` and is broadcast."""
    cols = list(keep_cols) if keep_cols is not None else list(activity.columns)
    rows = filter_activity(activity).where(F.col("count").isNotNull())
    joined = rows.join(F.broadcast(factors), "actType")
    raw = F.col("count").cast("double") * F.col("factor")
    value = F.when(F.col("rounded"), round_value(raw, 10)).otherwise(raw)
    extra = [c for c in factors.columns if c not in ("actType", "classification", "factor", "rounded")]
    return joined.select(*cols, *extra, F.col("classification"), value.alias("value"))


def weight_activity(activity: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted rows from activity and resolved weights (see
    :func:`weighted_activity`)."""
    from tierwise.operators.weights import code_factors

    return weighted_activity(activity, code_factors(weights))


def tag_subject(df: DataFrame, act_col: str = "actType") -> DataFrame:
    """Adds ``classification``, the subject code of each row's activity code
    (NULL for codes outside every subject)."""
    expr = None
    for s in SUBJECTS:
        cond = F.col(act_col).isin(list(s.act_types))
        expr = F.when(cond, F.lit(s.code)) if expr is None else expr.when(cond, F.lit(s.code))
    return df.withColumn("classification", expr.cast("int"))


def member_frequency(weighted: DataFrame, group_cols=()) -> DataFrame:
    """One row per group, subject and member: ``freq`` sums the member's
    values, ``rows`` counts their rows, ``null_values`` counts NULL values."""
    keys = list(dict.fromkeys([*group_cols, "classification", *MEMBER_KEYS]))
    return weighted.groupBy(*keys).agg(
        F.sum("value").alias("freq"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def standing_members(landed: DataFrame, months: list) -> DataFrame:
    """Member sums as they stood at the end of each of ``months``, from
    ``landed``, the sums of the rows that landed in each ``month``. A member
    counts from their first month on, also in months without rows of theirs."""
    so_far = Window.partitionBy("classification", *MEMBER_KEYS).orderBy("month")
    sums = [F.sum(c).over(so_far).alias(c) for c in ("freq", "rows", "null_values")]
    stood = landed.select("month", "classification", *MEMBER_KEYS, *sums, F.lead("month").over(so_far).alias("_next"))
    held = F.filter(
        F.array(*[F.lit(m) for m in months]),
        lambda m: (m >= F.col("month")) & (F.col("_next").isNull() | (m < F.col("_next"))),
    )
    return stood.select(F.explode(held).alias("month"), *[c for c in stood.columns if c not in ("month", "_next")])


def subject_totals(members: DataFrame, group_cols=()) -> DataFrame:
    """One row per group and subject with rows: the pooled ``total`` (NULL
    when any value is NULL), ``rows`` and ``members``."""
    agg = members.groupBy(*group_cols, "classification").agg(
        F.sum("freq").alias("_sum"),
        F.sum("null_values").alias("_nulls"),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("members"),
    )
    return agg.select(
        *group_cols,
        "classification",
        F.when(F.col("_nulls") > 0, F.lit(None).cast("double")).otherwise(F.col("_sum")).alias("total"),
        "rows",
        "members",
    )


def totals_from_rows(weighted: DataFrame, group_cols=()) -> DataFrame:
    """Subject totals straight from weighted rows: total (NULL when any value
    is NULL) and rows."""
    agg = weighted.groupBy(*group_cols, "classification").agg(
        F.sum("value").alias("_sum"),
        F.count_if(F.col("value").isNull()).alias("_nulls"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        *group_cols,
        "classification",
        F.when(F.col("_nulls") > 0, F.lit(None).cast("double")).otherwise(F.col("_sum")).alias("total"),
        "rows",
    )


def subject_status(rows, total, members, post, null_weight) -> str:
    """The status of one group and subject, the first that applies: empty
    (no rows), null_weight (a weight it uses is NULL), zero_total,
    too_few_members (fewer than five), else ok."""
    if not rows:
        return STATUS_EMPTY
    if null_weight:
        return STATUS_NULL_WEIGHT
    if total == 0:
        return STATUS_ZERO_TOTAL
    if (members or 0) < MIN_MEMBERS:
        return STATUS_TOO_FEW
    return STATUS_OK


STATUS_SCHEMA_FIELDS = [
    T.StructField("classification", T.IntegerType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("rows", T.LongType()),
    T.StructField("members", T.LongType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("post", T.DoubleType()),
    T.StructField("null_weight", T.BooleanType()),
    T.StructField("status", T.StringType()),
]


def status_rows(totals_rows, param_rows: dict, group_cols=(), all_subjects: bool = False, scenario_col=None) -> list:
    """Status rows (group values, then the fields of
    :data:`STATUS_SCHEMA_FIELDS`) from collected totals rows and subject
    parameters keyed by ``(scenario, classification)`` (scenario None when
    there is only one). With ``all_subjects`` every subject appears, as
    empty when it has no rows. ``members`` is the number of scored members:
    0 when the subject gets no scores (NULL or zero total, NULL post)."""
    tot = {tuple(r[k] for k in group_cols) + (r["classification"],): r for r in totals_rows}
    if all_subjects and not group_cols:
        for s in SUBJECTS:
            tot.setdefault((s.code,), None)
    out = []
    for key, t in sorted(tot.items(), key=lambda kv: repr(kv[0])):
        group, code = key[:-1], key[-1]
        scen = group[list(group_cols).index(scenario_col)] if scenario_col else None
        scale, post, null_weight = param_rows[(scen, code)]
        rows = t["rows"] if t else 0
        total = t["total"] if t else None
        members = t["members"] if t else 0
        status = subject_status(rows, total, members, post, null_weight)
        scored = total is not None and total != 0 and post is not None
        out.append((*group, code, total, rows or 0, members if scored else 0, scale, post, null_weight, status))
    return out


def status_frame(totals: DataFrame, params: DataFrame, group_cols=()) -> DataFrame:
    """The statuses of :func:`status_rows` as a Spark expression, for runs
    with too many groups to work them out on the driver. ``params`` is the
    small per-subject (and scenario) table; it is broadcast."""
    pkeys = [c for c in ("scenario",) if c in params.columns] + ["classification"]
    t = totals.join(F.broadcast(params), pkeys, "left")
    members = F.coalesce(F.col("members"), F.lit(0))
    status = (
        F.when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit(STATUS_EMPTY))
        .when(F.col("null_weight"), F.lit(STATUS_NULL_WEIGHT))
        .when(F.col("total") == 0, F.lit(STATUS_ZERO_TOTAL))
        .when(members < MIN_MEMBERS, F.lit(STATUS_TOO_FEW))
        .otherwise(F.lit(STATUS_OK))
    )
    scored = F.col("total").isNotNull() & (F.col("total") != 0) & F.col("post").isNotNull()
    return t.select(
        *group_cols,
        F.col("classification").cast("int").alias("classification"),
        "total",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.when(scored, members).otherwise(F.lit(0)).cast("long").alias("members"),
        "scale",
        "post",
        "null_weight",
        status.alias("status"),
    )


def scoreable(status: DataFrame) -> DataFrame:
    """Groups whose members get scores: a non-NULL, non-zero total and a
    non-NULL post weight."""
    return status.where(F.col("total").isNotNull() & (F.col("total") != 0) & F.col("post").isNotNull())


def share_of_total(members: DataFrame, group_info: DataFrame, group_cols=(), broadcast: bool = True) -> DataFrame:
    """Each member's integer score ``fraction`` from their ``freq`` and the
    group's total, scale and post weight. ``group_info`` holds one row per
    group and subject; it is broadcast when ``broadcast`` says it is small,
    otherwise Spark's size check decides."""
    keys = [*group_cols, "classification"]
    info = group_info.select(*keys, "total", "scale", "post", "status")
    joined = join_on_keys(members, info, keys, broadcast_right=broadcast)
    return joined.withColumn("fraction", share_score("freq", "total", "scale", "post"))


# Subjects of the totals line, in order, with the factor each total is
# multiplied by: vouchers (2) and profile completion (3) are printed times 100.
TOTALS_LINE_FIELDS = ((2, 100.0), (4, 1.0), (3, 100.0), (1, 1.0))


def totals_line(totals: DataFrame) -> DataFrame:
    """One row, one column ``value``: the subject totals joined with
    ``====`` in the order of :data:`TOTALS_LINE_FIELDS`, each as plain
    decimal text; a subject without a total leaves its field empty."""
    from tierwise.functions.columns import plain_decimal

    fields = []
    for code, factor in TOTALS_LINE_FIELDS:
        total = F.max(F.when(F.col("classification") == code, F.col("total")))
        fields.append(F.coalesce(plain_decimal(total * factor), F.lit("")))
    return totals.agg(F.concat_ws("====", *fields).alias("value"))
