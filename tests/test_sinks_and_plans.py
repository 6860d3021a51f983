"""File and database sinks, publishing, and plan shapes."""

import os
import shutil

from pyspark.sql import functions as F

import pytest

from tierwise import jobs
from tierwise.operators.weights import resolve_weights
from tierwise.plans.engagement import ScoringRun
from tierwise.schemas import MEMBER_RESULT

from helpers import STANDARD_WEIGHTS, activity_rows, weight_rows


def _inputs(spark):
    rows = [(f"m{i}", i, 61, 1, code, i * (code + 1)) for i in range(1, 9) for code in (1, 0, 7, 9)]
    return activity_rows(spark, rows), weight_rows(spark, STANDARD_WEIGHTS)


def test_jobs_follow_files_added_from_outside(spark, scratch):
    activity, config = _inputs(spark)
    folder = os.path.join(scratch, "tables")
    activity.write.parquet(f"{folder}/member_activity.parquet")
    config.write.parquet(f"{folder}/weight_config.parquet")
    totals = lambda: {r["classification"]: r["total"] for r in jobs.subject_totals(spark, folder).collect()}
    members = lambda: {r["vipId"]: r["freq"] for r in jobs.voucher_tiers(spark, folder).collect()}
    before, freq = totals(), members()
    for name in os.listdir(f"{folder}/member_activity.parquet"):
        if name.startswith("part-"):
            shutil.copy(f"{folder}/member_activity.parquet/{name}", f"{folder}/member_activity.parquet/part-more-{name[5:]}")
    assert totals() == {k: 2 * v for k, v in before.items()}
    assert members() == {k: 2 * v for k, v in freq.items()}


def test_reads_only_what_the_job_needs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "vipId" not in plan(jobs.subject_totals(spark, folder))
    written = jobs.unscored_activity_rows(spark, folder)
    assert written.inputFiles() and written.count() > 0


def test_scan_prunes_and_pushes_filters(spark, data_root):
    run = jobs.scoring_run(spark, f"{data_root}/sf0.001")
    plan = run.members._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(actType" in plan or "IsNotNull(count)" in plan
    assert "BroadcastHashJoin" in plan
    assert "loadTime" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scoring_run_from_table_folder(spark, data_root):
    run = jobs.scoring_run(spark, f"{data_root}/sf0.001")
    status = {r["classification"]: r["status"] for r in run.status.collect()}
    assert set(status) == {1, 2, 3, 4}
    res = run.results()
    assert res.columns == [f.name for f in MEMBER_RESULT.fields]
    stats = run.tier_stats().collect()
    for r in stats:
        assert r["tier1"] + r["tier2"] + r["tier3"] == r["members"]
        assert r["t_low"] <= r["t_high"]


def test_what_if_with_same_weights_changes_nothing(spark):
    activity, config = _inputs(spark)
    w = resolve_weights(config)
    run = ScoringRun(activity, {"current": w, "candidate": resolve_weights(config)})
    res = run.results()
    a = res.where(F.col("scenario") == "current").drop("scenario")
    b = res.where(F.col("scenario") == "candidate").drop("scenario")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
