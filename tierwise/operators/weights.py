"""Resolving the weight configuration into the weights a run uses.

The configuration is read once for all subjects. For each required
``(Subject, Type)`` key the entry with the highest ``Id`` wins, even when its
weight is NULL; a key with no entry resolves to 0.0 and is flagged as not
found. The result always has one row per required key, so it is safe to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.session import collect_small, local_frame
from tierwise.subjects import REQUIRED_WEIGHT_KEYS, SUBJECTS, code_rules

_KEY_SCHEMA = T.StructType([T.StructField("Subject", T.IntegerType()), T.StructField("Type", T.IntegerType())])


def required_keys(spark: SparkSession) -> DataFrame:
    """The nine weight keys a full run needs."""
    return local_frame(spark, list(REQUIRED_WEIGHT_KEYS), _KEY_SCHEMA)


def latest_entries(config: DataFrame, order_col: str = "Id") -> DataFrame:
    """One row per (Subject, Type) in the configuration: the weight of the
    entry with the highest ``order_col``."""
    return config.groupBy("Subject", "Type").agg(
        F.max_by("Weight", order_col).alias("Weight"),
        F.count(F.lit(1)).alias("entries"),
    )


class ConflictingWeights(ValueError):
    """Repeated configuration keys disagree and no column orders them."""


def resolve_weights(config: DataFrame, order_col: str | None = "Id", overrides: dict | None = None) -> DataFrame:
    """Subject, Type, Weight, found for the nine required keys.

    The entry with the highest ``order_col`` wins. Without an order column a
    repeated key is accepted only when all its entries agree; otherwise
    :class:`ConflictingWeights` is raised. ``overrides`` maps
    ``(Subject, Type)`` to a candidate weight that replaces the configured
    one for that key only (used for what-if runs).
    """
    spark = config.sparkSession
    subjects = sorted({s for s, _ in REQUIRED_WEIGHT_KEYS})
    wanted = config.where(F.col("Subject").isin(subjects))
    if order_col is None:
        per_key = wanted.groupBy("Subject", "Type").agg(
            F.count_distinct("Weight").alias("_values"),
            F.max(F.col("Weight").isNull()).alias("_null"),
            F.first("Weight", ignorenulls=True).alias("Weight"),
            F.count(F.lit(1)).alias("entries"),
        )
        rows = collect_small(per_key)
        clash = [
            (r["Subject"], r["Type"]) for r in rows
            if (r["Subject"], r["Type"]) in REQUIRED_WEIGHT_KEYS and (r["_values"] > 1 or (r["_null"] and r["_values"] > 0))
        ]
        if clash:
            raise ConflictingWeights(f"conflicting weights for {sorted(clash)} and no order column")
        latest = per_key.select(
            "Subject", "Type", F.when(F.col("_null"), F.lit(None).cast("double")).otherwise(F.col("Weight")).alias("Weight"), "entries"
        )
    else:
        latest = latest_entries(wanted, order_col)
    resolved = (
        required_keys(spark)
        .join(latest, ["Subject", "Type"], "left")
        .select(
            "Subject",
            "Type",
            F.when(F.col("entries").isNull(), F.lit(0.0)).otherwise(F.col("Weight")).alias("Weight"),
            F.col("entries").isNotNull().alias("found"),
        )
    )
    if overrides:
        rows = [(int(s), int(t), None if w is None else float(w)) for (s, t), w in overrides.items()]
        cand = local_frame(
            spark,
            rows,
            T.StructType(
                [
                    T.StructField("oSubject", T.IntegerType()),
                    T.StructField("oType", T.IntegerType()),
                    T.StructField("oWeight", T.DoubleType()),
                ]
            ),
        ).withColumn("overridden", F.lit(True))
        resolved = (
            resolved.join(cand, (F.col("Subject") == F.col("oSubject")) & (F.col("Type") == F.col("oType")), "left")
            .select(
                "Subject",
                "Type",
                F.when(F.col("overridden"), F.col("oWeight")).otherwise(F.col("Weight")).alias("Weight"),
                (F.col("found") | F.col("overridden").isNotNull()).alias("found"),
            )
        )
    return resolved


def weight_config_check(config: DataFrame, order_col: str = "Id") -> DataFrame:
    """One row per key present in the configuration or required by a run,
    with the issue that would affect a run: missing, null_winner,
    conflicting, unused or ok."""
    spark = config.sparkSession
    present = config.groupBy("Subject", "Type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("Weight").alias("distinct_weights"),
        F.max(F.col("Weight").isNull()).alias("has_null"),
        F.max_by("Weight", order_col).alias("winning_weight"),
    )
    req = required_keys(spark).withColumn("required", F.lit(True))
    out = present.join(req, ["Subject", "Type"], "full_outer").select(
        "Subject",
        "Type",
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        F.coalesce("distinct_weights", F.lit(0)).cast("long").alias("distinct_weights"),
        F.coalesce("has_null", F.lit(False)).alias("has_null"),
        F.coalesce("required", F.lit(False)).alias("required"),
        F.col("winning_weight"),
    )
    issue = (
        F.when(F.col("required") & (F.col("entries") == 0), "missing")
        .when((F.col("entries") > 0) & F.col("winning_weight").isNull(), "null_winner")
        .when(
            (F.col("distinct_weights") > 1) | (F.col("has_null") & (F.col("distinct_weights") > 0)),
            "conflicting",
        )
        .when(~F.col("required"), "unused")
        .otherwise("ok")
    )
    return out.withColumn("issue", issue)


def weight_map(weights: DataFrame) -> dict:
    """The resolved weights (at most one row per required key) as a dict
    ``{(Subject, Type): Weight}``; one small collect."""
    rows = collect_small(weights.select("Subject", "Type", "Weight"), 10_000)
    return {(r["Subject"], r["Type"]): r["Weight"] for r in rows}


def factor_rows(wmap: dict) -> list:
    """(actType, classification, factor, rounded) for every scored code."""
    rows = []
    for act, subject, ws, wt, rounded in code_rules():
        factor = 1.0 if wt is None else wmap.get((ws, wt), 0.0)
        rows.append((act, subject, factor, rounded))
    return rows


def parameter_rows(wmap: dict, scales: dict | None = None) -> list:
    """(classification, scale, post, null_weight) for every subject;
    ``scales`` may replace the default scale of some subjects."""
    rows = []
    for s in SUBJECTS:
        post = 1.0 if s.post_weight is None else wmap.get(s.post_weight, 0.0)
        null_weight = any(k in wmap and wmap[k] is None for k in s.weight_keys)
        scale = float((scales or {}).get(s.code, s.scale))
        rows.append((s.code, scale, post, null_weight))
    return rows


FACTORS_SCHEMA = T.StructType(
    [
        T.StructField("actType", T.IntegerType()),
        T.StructField("classification", T.IntegerType()),
        T.StructField("factor", T.DoubleType()),
        T.StructField("rounded", T.BooleanType()),
    ]
)

PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("classification", T.IntegerType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("post", T.DoubleType()),
        T.StructField("null_weight", T.BooleanType()),
    ]
)


def code_factors(weights: DataFrame) -> DataFrame:
    """One row per scored activity code: its subject, the factor that
    multiplies its counts (1.0 for raw counts, else the resolved weight,
    which may be NULL) and whether its values are rounded. At most eleven
    rows, built on the driver from the resolved weights and broadcast to the
    activity scan."""
    return local_frame(weights.sparkSession, factor_rows(weight_map(weights)), FACTORS_SCHEMA)


def subject_parameters(weights: DataFrame) -> DataFrame:
    """One row per subject: scale, post weight (1.0 when the subject has
    none) and whether any weight the subject uses resolves to NULL."""
    return local_frame(weights.sparkSession, parameter_rows(weight_map(weights)), PARAMS_SCHEMA)
