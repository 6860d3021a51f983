"""The scoring run: weights, member scores, statuses, cluster centres, cut
points and tiers, for all four subjects from one read of each input.

A run can be split into independent groups (``group_cols``): each group,
such as a brand, a calendar month or a period, is scored as if it were the
whole data, in the same Spark jobs as every other group. Weight scenarios
(what-if runs) are groups too: pass ``{label: weights}`` and each activity
row is weighted once per scenario by a broadcast join, still from one scan.

Only small tables come back to the driver: one row per group and subject
(totals and statuses) and one per fitted centre. Member rows stay on the
executors; the member table is persisted because statuses, the fit, the
tiers and the reports all read it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.functions.columns import assign_tier
from tierwise.operators import kmeans, tiers
from tierwise.operators.scoring import (
    STATUS_SCHEMA_FIELDS,
    member_frequency,
    scoreable,
    share_of_total,
    status_frame,
    status_rows,
    subject_totals,
    totals_from_rows,
    totals_line,
    weighted_activity,
)
from tierwise.operators.weights import FACTORS_SCHEMA, PARAMS_SCHEMA, factor_rows, parameter_rows, weight_map
from tierwise.schemas import MEMBER_RESULT_COLUMNS
from tierwise.session import collect_small, join_on_keys, keep, local_frame
from tierwise.subjects import (
    SUBJECT_BY_CODE,
    DEFAULT_BRAND_ID,
    DEFAULT_SHARDING_ID,
    HIGH_CUT_RANK,
    K_CLUSTERS,
    LOW_CUT_RANK,
    MEMBER_KEYS,
    STATUS_OK,
)


# Most group x subject rows whose totals and statuses are worked out on the
# driver; runs with more groups work them out in Spark.
GROUP_ROWS_MAX = 200_000


@dataclass
class ScoringRun:
    """A scoring run over ``activity`` with resolved ``weights``.

    ``weights`` is the output of
    :func:`tierwise.operators.weights.resolve_weights`, or a dict of such
    tables keyed by scenario label (the label becomes group column
    ``scenario``). ``group_cols`` name columns of ``activity`` (or of the
    scenario) that split the run into independent groups. ``scales`` may
    replace the default score scale of some subjects (``{subject: scale}``);
    with many members per subject a larger scale keeps scores from
    collapsing to 0.
    """

    activity: DataFrame | None
    weights: object
    group_cols: tuple = ()
    member_table: DataFrame | None = None
    scales: dict | None = None

    def __post_init__(self):
        self.group_cols = tuple(self.group_cols)
        if isinstance(self.weights, dict):
            if "scenario" not in self.group_cols:
                self.group_cols = ("scenario", *self.group_cols)
            # One read of the configuration serves every later step.
            self._wmaps = {label: weight_map(w) for label, w in self.weights.items()}
        else:
            self._wmaps = {None: weight_map(self.weights)}

    @classmethod
    def from_members(cls, members: DataFrame, weights, group_cols=()) -> "ScoringRun":
        """A run that starts from stored member sums (group columns,
        classification, member keys, freq, rows, null_values) instead of
        activity rows, as kept by the streaming jobs."""
        return cls(None, weights, group_cols, members)

    @property
    def spark(self) -> SparkSession:
        return (self.activity if self.activity is not None else self.member_table).sparkSession

    @property
    def fit_keys(self) -> list:
        """Columns that identify one scored group and subject."""
        return [*self.group_cols, "classification"]

    @property
    def _scenario(self) -> bool:
        return None not in self._wmaps

    @cached_property
    def factors(self) -> DataFrame:
        """Per activity code (and scenario): subject, factor, rounding."""
        if not self._scenario:
            return local_frame(self.spark, factor_rows(self._wmaps[None]), FACTORS_SCHEMA)
        rows = [(*r, label) for label, wm in self._wmaps.items() for r in factor_rows(wm)]
        schema = T.StructType([*FACTORS_SCHEMA.fields, T.StructField("scenario", T.StringType())])
        return local_frame(self.spark, rows, schema)

    @cached_property
    def _param_rows(self) -> dict:
        return {(label, r[0]): r[1:] for label, wm in self._wmaps.items() for r in parameter_rows(wm, self.scales)}

    @cached_property
    def params(self) -> DataFrame:
        """Per subject (and scenario): scale, post weight, NULL-weight flag."""
        if not self._scenario:
            return local_frame(self.spark, parameter_rows(self._wmaps[None], self.scales), PARAMS_SCHEMA)
        rows = [(*r, label) for label, wm in self._wmaps.items() for r in parameter_rows(wm, self.scales)]
        schema = T.StructType([*PARAMS_SCHEMA.fields, T.StructField("scenario", T.StringType())])
        return local_frame(self.spark, rows, schema)

    @cached_property
    def weighted(self) -> DataFrame:
        """Usable activity rows with subject and weighted value."""
        return weighted_activity(self.activity, self.factors)

    @cached_property
    def members(self) -> DataFrame:
        """Per group, subject and member: freq, rows, null_values (persisted)."""
        if self.member_table is not None:
            return keep(self.member_table)
        return keep(member_frequency(self.weighted, self.group_cols))

    @property
    def row_totals(self) -> DataFrame:
        """Per group and subject: total and rows. A run that has its table of
        members sums that; others sum the activity rows without one."""
        if self.activity is None or "members" in self.__dict__:
            return self.totals
        return totals_from_rows(self.weighted, self.group_cols)

    @cached_property
    def _totals_query(self) -> DataFrame:
        return subject_totals(self.members, self.group_cols)

    @cached_property
    def _totals_rows(self) -> list | None:
        """The totals as driver rows, or None when there are too many groups
        to hold on the driver (statuses are then worked out in Spark)."""
        rows = self._totals_query.limit(GROUP_ROWS_MAX + 1).collect()
        return None if len(rows) > GROUP_ROWS_MAX else rows

    @cached_property
    def totals(self) -> DataFrame:
        """Per group and subject with rows: total, rows, members."""
        if self._totals_rows is None:
            return keep(self._totals_query)
        return local_frame(self.spark, self._totals_rows, self._totals_query.schema)

    @cached_property
    def _status_rows(self) -> list | None:
        if self._totals_rows is None:
            return None
        return status_rows(
            self._totals_rows,
            self._param_rows,
            self.group_cols,
            all_subjects=not self.group_cols,
            scenario_col="scenario" if self._scenario else None,
        )

    @cached_property
    def status(self) -> DataFrame:
        """Per group and subject: totals, parameters and status. Without
        groups, all four subjects appear, with status empty where they have
        no rows."""
        if self._status_rows is None:
            return keep(status_frame(self.totals, self.params, self.group_cols))
        key_fields = [f for f in self._totals_query.schema.fields if f.name in self.group_cols]
        schema = T.StructType([*key_fields, *STATUS_SCHEMA_FIELDS])
        return local_frame(self.spark, self._status_rows, schema)

    @cached_property
    def scores(self) -> DataFrame:
        """Members of groups with a usable total, with their ``fraction``."""
        return share_of_total(
            self.members, scoreable(self.status), self.group_cols, broadcast=self._status_rows is not None
        )

    @cached_property
    def ok_scores(self) -> DataFrame:
        """Members of groups whose status is ok."""
        return self.scores.where(F.col("status") == STATUS_OK)

    @cached_property
    def fit(self) -> kmeans.KMeansFit:
        """The fixed-seed k-means fit of every ok group."""
        return kmeans.fit(self.ok_scores, self.fit_keys, ks=(K_CLUSTERS,), starts=1)

    def centres(self, model: kmeans.KMeansFit | None = None) -> DataFrame:
        """One row per ok group and cluster: the final centre."""
        model = model or self.fit
        return model.centres_frame().where(F.col("start") == 0).drop("start", "k")

    def thresholds(self, model: kmeans.KMeansFit | None = None, start: int = 0) -> DataFrame:
        """Per ok group: t_low and t_high, the 3rd and 5th smallest centre
        scores, unrounded."""
        model = model or self.fit
        if not model.on_driver:
            centres = model.centres_frame().where((F.col("start") == start) & (F.col("k") == K_CLUSTERS))
            return tiers.tier_thresholds(centres.drop("start", "k"), keys=self.fit_keys)
        rows = []
        for (g, s, k), cs in model.centres.items():
            if s != start or k != K_CLUSTERS:
                continue
            ys = sorted(c[1] for c in cs)
            rows.append((*g, float(ys[LOW_CUT_RANK - 1]), float(ys[HIGH_CUT_RANK - 1])))
        schema = T.StructType(
            [*model.key_fields, T.StructField("t_low", T.DoubleType()), T.StructField("t_high", T.DoubleType())]
        )
        return local_frame(self.spark, rows, schema)

    def tiered(self, thresholds: DataFrame | None = None) -> DataFrame:
        """Ok members with their tier ``clu_category`` and the cut points."""
        th = thresholds if thresholds is not None else self.thresholds()
        # Cut points are one row per group; they are broadcast when the
        # model is held on the driver and left to Spark's size check otherwise.
        joined = join_on_keys(self.ok_scores, th, self.fit_keys, broadcast_right=self.fit.on_driver)
        return joined.withColumn("clu_category", assign_tier("fraction", "t_low", "t_high"))

    def results(self, thresholds: DataFrame | None = None) -> DataFrame:
        """The member results: name, vipId, brandId, copId, freq, fraction,
        clu_category, classification (plus any group columns first)."""
        extra = [c for c in self.group_cols if c not in MEMBER_KEYS]
        return self.tiered(thresholds).select(*extra, *MEMBER_RESULT_COLUMNS)

    def tier_stats(self, thresholds: DataFrame | None = None) -> DataFrame:
        """Per ok group: members, min and max score, cut points and the
        number of members in each tier (0 for an empty tier)."""
        t = self.tiered(thresholds)
        return t.groupBy(*self.fit_keys).agg(
            F.count(F.lit(1)).alias("members"),
            F.min("fraction").alias("min_score"),
            F.max("fraction").alias("max_score"),
            F.first("t_low").alias("t_low"),
            F.first("t_high").alias("t_high"),
            F.count_if(F.col("clu_category") == 1).alias("tier1"),
            F.count_if(F.col("clu_category") == 2).alias("tier2"),
            F.count_if(F.col("clu_category") == 3).alias("tier3"),
        )

    def range_rows(self, brand_id=DEFAULT_BRAND_ID, sharding_id=DEFAULT_SHARDING_ID, thresholds: DataFrame | None = None) -> DataFrame:
        """Range summary per ok group: ActType (the subject), BrandId and
        ShardingId as given, the Rang text and the maximum score; group
        columns come first."""
        th = thresholds if thresholds is not None else self.thresholds()
        return tiers.range_summary(self.tiered(th), th, brand_id, sharding_id, keys=self.fit_keys)

    def totals_line(self) -> DataFrame:
        """The totals text of the run (see
        :func:`tierwise.operators.scoring.totals_line`)."""
        return totals_line(self.row_totals)

    def release(self):
        """Drop the persisted member table and the points of the fit."""
        if "members" in self.__dict__:
            self.members.unpersist()
        if "fit" in self.__dict__:
            self.fit.release()


def subject_tiers(activity: DataFrame, config: DataFrame, code: int) -> DataFrame:
    """The member results of one subject from activity rows and the raw
    weight configuration; empty when the subject is not ok."""
    from tierwise.operators.weights import resolve_weights

    own = list(SUBJECT_BY_CODE[code].act_types)
    run = ScoringRun(activity.where(F.col("actType").isin(own)), resolve_weights(config))
    return run.results().where(F.col("classification") == code)


def voucher_tiers(activity: DataFrame, config: DataFrame) -> DataFrame:
    """Members tiered by points redeemed for vouchers (subject 2)."""
    return subject_tiers(activity, config, 2)


def game_tiers(activity: DataFrame, config: DataFrame) -> DataFrame:
    """Members tiered by interactive games (subject 4)."""
    return subject_tiers(activity, config, 4)


def profile_tiers(activity: DataFrame, config: DataFrame) -> DataFrame:
    """Members tiered by profile completion (subject 3)."""
    return subject_tiers(activity, config, 3)


def review_invite_tiers(activity: DataFrame, config: DataFrame) -> DataFrame:
    """Members tiered by order reviews and invitations (subject 1)."""
    return subject_tiers(activity, config, 1)
