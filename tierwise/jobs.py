"""Named jobs over a folder of Parquet tables.

Each job takes a Spark session and the folder holding ``member_activity``,
``weight_config`` (and, for some, ``brand_shards``) and returns a DataFrame.
They read each input once, declare and check its schema, and leave the
heavy work to Spark. Jobs with side outputs (files, database rows) take the
destinations as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.functions.columns import assign_tier
from tierwise.operators import activity_reports as ar
from tierwise.operators import kmeans, scoring, segments
from tierwise.operators import score_reports as sr
from tierwise.operators import tiers
from tierwise.operators.weights import resolve_weights, weight_config_check
from tierwise.plans import engagement as presets
from tierwise.plans.engagement import ScoringRun
from tierwise.plans.publish import PublishTargets, append_run_history, publish_run, read_histories
from tierwise.schemas import MEMBER_RESULT_COLUMNS, RANGE_SUMMARY
from tierwise.session import join_on_keys, localize, work_dir
from tierwise.sinks.files import write_totals_text
from tierwise.sinks.jdbc import SummaryDatabaseError, append_ranges_jdbc, check_summary_target, read_table_jdbc, scan_weights_jdbc
from tierwise.sources.tables import conform, read_activity, read_brand_shards, read_weight_config, scan_activity, table_path
from tierwise.subjects import (
    DEFAULT_BRAND_ID,
    DEFAULT_SHARDING_ID,
    HIGH_CUT_RANK,
    K_CLUSTERS,
    LOW_CUT_RANK,
    MEMBER_KEYS,
)


# Summary database used when the caller names none: an in-memory Derby
# database inside this Spark process, visible to nothing else.
LOCAL_SUMMARY_DB = "jdbc:derby:memory:tierwise_summary;create=true"


def load_inputs(spark: SparkSession, tables_dir: str):
    """Activity and the raw weight configuration of a folder of tables."""
    activity = read_activity(spark, table_path(tables_dir, "member_activity"))
    config = read_weight_config(spark, table_path(tables_dir, "weight_config"))
    return activity, config


def scoring_run(spark: SparkSession, tables_dir: str, group_cols=()) -> ScoringRun:
    """A pooled (or grouped) scoring run over the folder's tables."""
    activity, config = load_inputs(spark, tables_dir)
    return ScoringRun(activity, resolve_weights(config), group_cols)


# -- inputs and weights -------------------------------------------------------


def activity_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity table read by its declared schema; refuses a table with
    a missing column or a type that cannot be read as declared."""
    return read_activity(spark, table_path(tables_dir, "member_activity"))


def resolved_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine weights a run uses, latest configuration entry winning."""
    return resolve_weights(read_weight_config(spark, table_path(tables_dir, "weight_config")))


def weight_config_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, NULL, conflicting and unused weight entries before a run."""
    return weight_config_check(read_weight_config(spark, table_path(tables_dir, "weight_config")))


# -- scoring ------------------------------------------------------------------


def weighted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable activity rows with their subject and weighted value."""
    return scoring_run(spark, tables_dir).weighted


def subject_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject: the pooled total of weighted values and the row count."""
    return scoring_run(spark, tables_dir).row_totals.select("classification", "total", "rows")


def member_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and member: summed value ``freq`` and integer score."""
    run = scoring_run(spark, tables_dir)
    return run.scores.select(*MEMBER_KEYS, "classification", "freq", "fraction")


def subject_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each of the four subjects could be scored, and why not."""
    run = scoring_run(spark, tables_dir)
    return run.status.select("classification", "status", "members", "total")


def kmeans_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five fixed-seed cluster centres of every ok subject."""
    run = scoring_run(spark, tables_dir)
    return run.centres().select("classification", "cluster", "freq", "fraction")


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member of an ok subject with the nearest final centre."""
    run = scoring_run(spark, tables_dir)
    return kmeans.assign(run.ok_scores, run.fit).select(*MEMBER_KEYS, "classification", "cluster")


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ok subject's centres with the number of members nearest to each."""
    run = scoring_run(spark, tables_dir)
    ev = run.fit.evaluate()
    return ev.where(F.col("start") == 0).select(
        "classification", "cluster", "freq", "fraction", F.col("members").alias("num_categories")
    )


def tier_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ok subject's low and high cut points."""
    return scoring_run(spark, tables_dir).thresholds()


def voucher_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members tiered low, medium or high by points redeemed for vouchers
    (subject 2)."""
    return presets.voucher_tiers(*load_inputs(spark, tables_dir))


def game_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members tiered by interactive games (subject 4)."""
    return presets.game_tiers(*load_inputs(spark, tables_dir))


def profile_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members tiered by profile completion (subject 3)."""
    return presets.profile_tiers(*load_inputs(spark, tables_dir))


def review_invite_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members tiered by order reviews and invitations (subject 1)."""
    return presets.review_invite_tiers(*load_inputs(spark, tables_dir))


def all_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member results of every ok subject."""
    return scoring_run(spark, tables_dir).results()


def subject_tier_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ok subject: score range, cut points and tier sizes."""
    return scoring_run(spark, tables_dir).tier_stats()


def range_summary(
    spark: SparkSession,
    tables_dir: str,
    brand_id: int = DEFAULT_BRAND_ID,
    sharding_id: int = DEFAULT_SHARDING_ID,
    jdbc_url: str | None = None,
    jdbc_table: str = "range_summary",
) -> DataFrame:
    """The range summary row of every ok subject, appended to the summary
    table (the in-process database unless ``jdbc_url`` names one)."""
    rows = localize(scoring_run(spark, tables_dir).range_rows(brand_id, sharding_id))
    append_ranges_jdbc(rows, jdbc_url or LOCAL_SUMMARY_DB, jdbc_table)
    return rows


def totals_line(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The one-line text of the four subject totals, which replaces the text
    file at ``out`` (by default in a new work folder) and is read back."""
    out = out or work_dir(spark, "totals")
    write_totals_text(scoring_run(spark, tables_dir).totals_line(), out)
    return spark.read.text(out)


# -- activity reports ---------------------------------------------------------


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_activity(spark, table_path(tables_dir, "member_activity"))


def _brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Joins against the brand dimension are left to Spark's size check,
    # which broadcasts it while it is small and shuffles otherwise.
    return read_brand_shards(spark, table_path(tables_dir, "brand_shards"))


def activity_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each data-quality check on the raw activity table."""
    return ar.quality_report(_activity(spark, tables_dir), _brands(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows stored more than once, with their number of copies."""
    return ar.exact_duplicates(_activity(spark, tables_dir))


def member_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids appearing under more than one name."""
    return ar.name_conflicts(_activity(spark, tables_dir))


def late_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity day, how many rows landed late or early, and how late."""
    return ar.late_rows_by_day(_activity(spark, tables_dir))


def unscored_activity_rows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Activity rows no subject can score, with the reason. They replace the
    quarantine table at ``out`` (by default in a new work folder)."""
    out = out or work_dir(spark, "quarantine")
    ar.unscored_rows(_activity(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def member_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member and code: rows, summed count, first and last day."""
    return ar.member_code_counts(_activity(spark, tables_dir))


def daily_member_code_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity compacted to one row per member, code and day."""
    return ar.daily_member_code_rollup(_activity(spark, tables_dir))


def member_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many members of each starting month are active in later months."""
    return ar.member_retention_cohorts(read_activity(spark, table_path(tables_dir, "member_activity")))


def repaired_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity with one name per member id and no repeated rows, to score
    in place of the table as landed."""
    return ar.repaired_activity(read_activity(spark, table_path(tables_dir, "member_activity")))


def daily_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct active members and rows per activity day."""
    return ar.daily_active_members(_activity(spark, tables_dir))


def approx_daily_distinct_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active members per activity day."""
    return ar.approx_daily_active_members(_activity(spark, tables_dir))


# -- score reports ------------------------------------------------------------


def code_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity code's raw and weighted part of its subject's total."""
    run = scoring_run(spark, tables_dir)
    return sr.code_contribution(run.weighted, run.totals)


def brand_subject_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's part of every subject's pooled activity."""
    run = scoring_run(spark, tables_dir)
    return sr.brand_subject_totals(run.members, run.totals, _brands(spark, tables_dir))


def daily_subject_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows, members and value per subject."""
    return sr.daily_subject_totals(scoring_run(spark, tables_dir).weighted)


def tier_counts_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled tiers broken down by brand and company."""
    return sr.tier_counts_by_brand(scoring_run(spark, tables_dir).results())


def member_engagement_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member with score and tier in every subject."""
    return sr.engagement_profile(scoring_run(spark, tables_dir).results())


def subject_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per combination of subjects they are tiered in."""
    return sr.subject_overlap(sr.engagement_profile(scoring_run(spark, tables_dir).results()))


def score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact score quantiles per ok subject."""
    run = scoring_run(spark, tables_dir)
    return sr.exact_quantiles(run.ok_scores)


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score quantiles per ok subject."""
    return sr.approx_quantiles(scoring_run(spark, tables_dir).ok_scores)


def top_members_by_score(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k highest-scoring members of each ok subject, ranked."""
    return sr.top_members(scoring_run(spark, tables_dir).ok_scores, k)


def approx_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct members per subject."""
    return sr.approx_member_counts(scoring_run(spark, tables_dir).weighted)


def approx_heavy_members(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Members carrying at least ``min_share`` of a subject's activity."""
    return sr.heavy_members(scoring_run(spark, tables_dir).scores, min_share)


# -- clustering diagnostics ---------------------------------------------------


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster squared error of each ok subject's fit."""
    ev = scoring_run(spark, tables_dir).fit.evaluate()
    return ev.groupBy("classification").agg(F.sum("members").alias("members"), F.sum("cost").alias("cost"))


def kmeans_k_sweep(spark: SparkSession, tables_dir: str, ks=tuple(range(2, 9))) -> DataFrame:
    """Squared error of each ok subject's fit for k from 2 to 8."""
    run = scoring_run(spark, tables_dir)
    model = kmeans.fit(run.ok_scores, run.fit_keys, ks=ks, starts=1)
    ev = model.evaluate()
    return ev.groupBy("classification", F.col("k").cast("int").alias("k")).agg(F.sum("cost").alias("cost"))


MULTI_STARTS = 12


def _best_start_centres(run: ScoringRun, starts: int = MULTI_STARTS):
    """Per ok subject, the centres and member counts of the lowest-error fit
    among ``starts`` starting points, clusters numbered by ascending score
    then freq."""
    model = kmeans.fit(run.ok_scores, run.fit_keys, ks=(K_CLUSTERS,), starts=starts)
    ev = localize(model.evaluate())
    cost = ev.groupBy(*run.fit_keys, "start").agg(F.sum("cost").alias("_cost"))
    best = cost.groupBy(*run.fit_keys).agg(F.min_by("start", F.struct("_cost", "start")).alias("start"))
    chosen = join_on_keys(ev, best, [*run.fit_keys, "start"], broadcast_right=True)
    w = Window.partitionBy(*run.fit_keys).orderBy("fraction", "freq", "cluster")
    return chosen.withColumn("cluster", (F.row_number().over(w) - 1).cast("int"))


def kmeans_multi_start_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five centres per ok subject from the best of several starts."""
    run = scoring_run(spark, tables_dir)
    c = _best_start_centres(run)
    return c.select("classification", "cluster", "freq", "fraction", "members")


def kmeans_multi_start_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member results tiered by the cut points of the multi-start centres."""
    run = scoring_run(spark, tables_dir)
    c = _best_start_centres(run)
    th = c.groupBy(*run.fit_keys).agg(F.sort_array(F.collect_list("fraction")).alias("_f")).select(
        *run.fit_keys,
        F.col("_f")[LOW_CUT_RANK - 1].alias("t_low"),
        F.col("_f")[HIGH_CUT_RANK - 1].alias("t_high"),
    )
    return run.results(localize(th))


def cluster_tier_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per ok subject, cluster and tier."""
    run = scoring_run(spark, tables_dir)
    tiered = run.tiered()
    assigned = kmeans.assign(tiered, run.fit)
    return sr.cluster_tier_crosstab(assigned)


# -- caller-supplied cut points and weights -----------------------------------


def tiers_from_given_cuts(spark: SparkSession, tables_dir: str, cuts: dict | None = None) -> DataFrame:
    """Member results tiered with cut points the caller supplies per subject
    as ``{subject: (t_low, t_high)}``, whatever the subject's status and
    without fitting. Without ``cuts``, each scoreable subject is cut at the
    median and the 90th percentile of its scores."""
    run = scoring_run(spark, tables_dir)
    scores = run.scores
    if cuts is None:
        q = scores.groupBy("classification").agg(
            F.percentile("fraction", 0.5).alias("t_low"), F.percentile("fraction", 0.9).alias("t_high")
        )
        th = localize(q)
    else:
        th = spark.createDataFrame(
            [(int(s), float(lo), float(hi)) for s, (lo, hi) in cuts.items()],
            "classification int, t_low double, t_high double",
        )
    tiered = scores.join(F.broadcast(th), "classification").withColumn(
        "clu_category", assign_tier("fraction", "t_low", "t_high")
    )
    return tiered.select(*MEMBER_RESULT_COLUMNS)


# Candidate weights of the default what-if run: every weighted activity code
# counts its raw occurrences (weight 1.0).
EQUAL_ROW_WEIGHTS = {(4, 1): 1.0, (4, 2): 1.0, (4, 3): 1.0, (4, 4): 1.0, (4, 5): 1.0, (1, 1): 1.0, (1, 2): 1.0}


def weight_what_if_tiers(spark: SparkSession, tables_dir: str, candidate: dict | None = None) -> DataFrame:
    """Tiers and scores under the configured weights and under candidate
    weights, per subject and member with a result in either run. Both runs
    share one scan: each row is weighted once per scenario."""
    activity, config = load_inputs(spark, tables_dir)
    current = resolve_weights(config)
    cand = resolve_weights(config, overrides=candidate if candidate is not None else EQUAL_ROW_WEIGHTS)
    run = ScoringRun(activity, {"current": current, "candidate": cand})
    res = run.results()
    return res.groupBy(*MEMBER_KEYS, "classification").agg(
        F.max(F.when(F.col("scenario") == "current", F.col("clu_category"))).cast("int").alias("tier_current"),
        F.max(F.when(F.col("scenario") == "candidate", F.col("clu_category"))).cast("int").alias("tier_candidate"),
        F.max(F.when(F.col("scenario") == "current", F.col("fraction"))).alias("score_current"),
        F.max(F.when(F.col("scenario") == "candidate", F.col("fraction"))).alias("score_candidate"),
    )


# -- grouped runs -------------------------------------------------------------


def per_brand_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members scored and tiered within their own brand."""
    return scoring_run(spark, tables_dir, group_cols=("brandId",)).results()


def per_brand_range_summary(
    spark: SparkSession,
    tables_dir: str,
    jdbc_url: str | None = None,
    jdbc_table: str = "range_summary",
) -> DataFrame:
    """Range summary rows per subject and brand under the brand's shard,
    appended to the summary table (the in-process database unless
    ``jdbc_url`` names one)."""
    run = scoring_run(spark, tables_dir, group_cols=("brandId",))
    rng = run.range_rows()
    shards = _brands(spark, tables_dir).select(F.col("brandId").alias("_b"), F.col("shardingId").alias("_shard"))
    out = rng.drop("ShardingId").join(shards, F.col("BrandId") == F.col("_b"), "left").select(
        "ActType",
        "BrandId",
        F.col("_shard").alias("ShardingId"),
        "Rang",
        "maximum",
    )
    out = localize(out)
    append_ranges_jdbc(out, jdbc_url or LOCAL_SUMMARY_DB, jdbc_table)
    return out


def monthly_subject_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar month scored and tiered as a run of its own."""
    activity, config = load_inputs(spark, tables_dir)
    monthly = activity.withColumn("month", F.trunc("statDate", "month"))
    return ScoringRun(monthly, resolve_weights(config), ("month",)).results()


def tier_migration(spark: SparkSession, tables_dir: str, split: str = "2026-04-01") -> DataFrame:
    """Each member's tier and score before and after ``split``, each period
    scored as a run of its own."""
    activity, config = load_inputs(spark, tables_dir)
    period = F.when(F.col("statDate") < F.lit(split).cast("date"), F.lit("before")).otherwise(F.lit("after"))
    res = ScoringRun(activity.withColumn("period", period), resolve_weights(config), ("period",)).results()
    return res.groupBy(*MEMBER_KEYS, "classification").agg(
        F.max(F.when(F.col("period") == "before", F.col("clu_category"))).cast("int").alias("tier_before"),
        F.max(F.when(F.col("period") == "before", F.col("fraction"))).alias("score_before"),
        F.max(F.when(F.col("period") == "after", F.col("clu_category"))).cast("int").alias("tier_after"),
        F.max(F.when(F.col("period") == "after", F.col("fraction"))).alias("score_after"),
    )


# -- the publishing run -------------------------------------------------------



def engagement_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    jdbc_url: str | None = LOCAL_SUMMARY_DB,
    jdbc_table: str = "range_summary",
    brand_id: int = DEFAULT_BRAND_ID,
    sharding_id: int = DEFAULT_SHARDING_ID,
    run_id: str | None = None,
) -> DataFrame:
    """Score and tier all four subjects and publish member CSV snapshots and
    histories, range summary rows and the totals line. Returns the member
    results. Without ``out_dir`` the files go to a new folder below the
    session's checkpoint folder."""
    activity, config = load_inputs(spark, tables_dir)
    targets = PublishTargets(out_dir or work_dir(spark, "run"), jdbc_url, jdbc_table)
    return publish_run(activity, config, targets, brand_id, sharding_id, run_id)


def catalog_engagement_run(
    spark: SparkSession,
    activity_table: str,
    weights_url: str,
    weights_table: str,
    summary_url: str | None,
    summary_table: str = "range_summary",
    out_dir: str | None = None,
    brand_id: int = DEFAULT_BRAND_ID,
    sharding_id: int = DEFAULT_SHARDING_ID,
    run_id: str | None = None,
    weights_options: dict | None = None,
    summary_options: dict | None = None,
) -> DataFrame:
    """The publishing run on a catalog table of activity and a database table
    of weights. Returns the summary table as it is afterwards, with the rows of
    earlier runs, but without the row ids that the database gives.

    The options hold what else the connections need, such as user, password
    and driver."""
    check_summary_target(spark, summary_url, summary_table, summary_options)
    if not summary_url:
        raise SummaryDatabaseError("name the database that takes the range summaries")
    activity = scan_activity(spark, activity_table)
    # Read once, so that the whole run weighs alike if the table changes.
    config = localize(scan_weights_jdbc(spark, weights_url, weights_table, weights_options))
    targets = PublishTargets(out_dir or work_dir(spark, "run"), summary_url, summary_table, summary_options or {})
    publish_run(activity, config, targets, brand_id, sharding_id, run_id)
    return conform(read_table_jdbc(spark, summary_url, summary_table, summary_options), RANGE_SUMMARY)


def member_tier_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Each member's tiers over time: one scoring run for every month in which
    activity landed, over all that had landed by its end. The runs append to
    the CSV histories in ``history_dir`` (by default a new work folder), from
    which the result is read. A run that is there already is written anew with
    the same rows, and runs of other months stay."""
    activity, config = load_inputs(spark, tables_dir)
    weights = localize(resolve_weights(config))
    history = (history_dir or work_dir(spark, "history")).rstrip("/")
    dated = activity.withColumn("month", F.trunc(F.to_date("loadTime"), "month")).where("month IS NOT NULL")
    months = [month for (month,) in dated.select("month").distinct().orderBy("month").collect()]
    if months:
        # The activity is summed up once; each run then reads only its members.
        landed = scoring.member_frequency(ScoringRun(dated, weights).weighted, ("month",))
        standing = scoring.standing_members(landed, months)
        folder = work_dir(spark, "standing")
        standing.write.partitionBy("month").parquet(folder)
        standing = spark.read.schema(standing.schema).parquet(folder)
    for month in months:
        run = ScoringRun.from_members(standing.where(F.col("month") == F.lit(month)).drop("month"), weights)
        append_run_history(run, history, month.isoformat())
        run.release()
    return tiers.tiers_over_runs(read_histories(spark, history))


def member_segments(spark: SparkSession, tables_dir: str, k: int = segments.SEGMENTS) -> DataFrame:
    """Each member's overall engagement segment, from 1 (least engaged) to
    ``k``, by their scores in all four subjects together."""
    return segments.member_segments(scoring_run(spark, tables_dir).ok_scores, k)


# -- operator-level views -----------------------------------------------------


def member_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and member: summed value and row count, before scoring."""
    run = scoring_run(spark, tables_dir)
    return run.members.select("classification", *MEMBER_KEYS, "freq", "rows")


def score_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest score of every ok subject."""
    return tiers.score_extent(scoring_run(spark, tables_dir).ok_scores)


def tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members in each tier of every ok subject."""
    return tiers.tier_counts(scoring_run(spark, tables_dir).tiered())


def kmeans_mllib_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five centres per ok subject fitted with Spark MLlib, best of three
    seeds, numbered by ascending score."""
    run = scoring_run(spark, tables_dir)
    model = kmeans.kmeans_centers(run.ok_scores, method="mllib")
    return model.centres_frame().select("classification", "cluster", "freq", "fraction")
