"""Streams resume from their checkpoints without losing or doubling rows."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tierwise.operators.activity_reports import daily_member_code_rollup
from tierwise.operators.scoring import member_frequency, weighted_activity
from tierwise.operators.weights import code_factors, resolve_weights
from tierwise.sql import oracle_queries
from tierwise.streaming import jobs as sj

from helpers import STANDARD_WEIGHTS, activity_rows, weight_rows


def _rows():
    rows = []
    for i in range(1, 30):
        day = dt.date(2026, 1, 1 + i % 9)
        late = 5 if i % 7 == 0 else 1
        load = dt.datetime.combine(day, dt.time(2, 0)) + dt.timedelta(days=late)
        name = None if i % 11 == 0 else f"m{i % 8}"
        count = None if i % 13 == 0 else i
        for code in (1, 0, 9, 10):
            rows.append((name, i % 8, 61, 1, code, count, day, load))
    rows.append(rows[0])
    return rows


def _sorted(df):
    return sorted(tuple((v is None, str(v)) for v in r) for r in df.collect())


def test_member_sums_resume_and_replay(spark, scratch):
    act = activity_rows(spark, _rows())
    weights = resolve_weights(weight_rows(spark, STANDARD_WEIGHTS))
    landing = os.path.join(scratch, "landing")
    store = sj.member_store(spark, os.path.join(scratch, "store"))
    ckpt = os.path.join(scratch, "ckpt")
    first = act.where(F.col("statDate") < dt.date(2026, 1, 5))
    rest = act.where(F.col("statDate") >= dt.date(2026, 1, 5))
    first.write.parquet(os.path.join(landing, "a"))
    sj.run_to_end(sj.member_sums_stream(sj.activity_stream(spark, landing), weights, store, ckpt))
    rest.write.parquet(os.path.join(landing, "b"))

    # Fail once right after a batch has written its delta, then restart.
    failed = []

    def failing(df, batch_id):
        store.add(batch_id, member_frequency(weighted_activity(df, code_factors(weights))))
        if not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped on purpose")

    stream = sj.activity_stream(spark, landing)
    try:
        sj.run_to_end(stream.writeStream.option("checkpointLocation", ckpt).foreachBatch(failing))
    except Exception:
        pass
    assert failed
    sj.run_to_end(sj.member_sums_stream(sj.activity_stream(spark, landing), weights, store, ckpt))
    want = member_frequency(weighted_activity(act, code_factors(weights)))
    assert _sorted(store.read()) == _sorted(want.select(*store.read().columns))


def test_rollup_compacts_and_matches_batch(spark, scratch):
    act = activity_rows(spark, _rows())
    landing = os.path.join(scratch, "landing")
    sj.replay_in_load_order(act, landing, slices=5)
    store = sj.SummedTable(
        spark, os.path.join(scratch, "rollup"), sj._ROLLUP_SCHEMA,
        ["name", "vipId", "brandId", "copId", "actType", "statDate"], ["count", "rows"], compact_every=2,
    )
    sj.run_to_end(sj.rollup_stream(sj.activity_stream(spark, landing), store, os.path.join(scratch, "ckpt")))
    assert any(k == "base" for k, _ in store._log())
    assert _sorted(store.read()) == _sorted(daily_member_code_rollup(act).select(*store.read().columns))


def test_late_rows_are_kept_apart(spark, scratch):
    act = activity_rows(spark, _rows())
    landing = os.path.join(scratch, "landing")
    sj.replay_in_load_order(act, landing, slices=3)
    base = os.path.join(scratch, "daily")
    sj.run_to_end(sj.daily_counts_stream(sj.activity_stream(spark, landing), base, 3))
    counts = sj.counts_store(spark, base).read()
    late = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(base, "quarantine"))
    on_time = F.col("loadTime") < F.date_add("statDate", 3).cast("timestamp_ntz")
    assert late.count() == act.where(~on_time).count()
    assert counts.agg(F.sum("rows")).first()[0] == act.where(on_time).count()


def test_streamed_tiers_end_equal_to_the_batch_run(spark, data_root, scratch):
    from tierwise import jobs

    folder = f"{data_root}/sf0.001"
    streamed = sj.stream_engagement_tiers(spark, folder, base=os.path.join(scratch, "tiers"))
    batch = jobs.all_tiers(spark, folder)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_closed_days_carry_final_counts(spark, scratch):
    """With one file per batch, files arrive out of order and closed days
    are emitted again; in any session time zone, the last word is complete."""
    act = activity_rows(spark, _rows()).repartition(6)
    landing = os.path.join(scratch, "landing")
    act.write.parquet(landing)
    base = os.path.join(scratch, "daily")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        sj.run_to_end(sj.daily_counts_stream(sj.activity_stream(spark, landing, 1), base, 3))
        closed = {(r["statDate"], r["actType"]): r["rows"] for r in sj.closed_days(spark, base).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    newest = max(r[7] for r in _rows())
    want = {}
    for row in _rows():
        close = dt.datetime.combine(row[6], dt.time()) + dt.timedelta(days=3)
        if row[7] < close <= newest:
            want[(row[6], row[4])] = want.get((row[6], row[4]), 0) + 1
    assert closed == want


@pytest.mark.parametrize("job", [
    sj.stream_member_scores, sj.stream_subject_totals, sj.stream_engagement_tiers, sj.stream_daily_code_counts,
    sj.stream_late_row_quarantine, sj.stream_daily_rollup_upsert,
])
def test_a_second_call_with_the_same_base_adds_nothing(spark, data_root, scratch, job):
    base = os.path.join(scratch, "again")
    first = _sorted(job(spark, f"{data_root}/sf0.001", base=base))
    assert first and _sorted(job(spark, f"{data_root}/sf0.001", base=base)) == first


def test_weekly_batches_close_each_day_once(spark, scratch):
    activity_rows(spark, _rows()).write.parquet(os.path.join(scratch, "member_activity.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW member_activity AS SELECT * FROM read_parquet('{scratch}/member_activity.parquet/*.parquet')")
    want = con.execute(oracle_queries()["stream_closed_days"]).fetchall()
    got = sj.stream_closed_days(spark, scratch, base=os.path.join(scratch, "weeks")).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert want and sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_superseded_versions_are_removed(spark, scratch):
    table = sj.VersionedTable(spark, os.path.join(scratch, "v"), spark.range(1).schema, ["id"])
    sums = sj.SummedTable(spark, os.path.join(scratch, "s"), spark.range(1).selectExpr("id", "id AS n").schema, ["id"], ["n"], 2)
    for batch in range(7):
        table.replace_all(batch, spark.range(batch))
        sums.add(batch, spark.range(3).selectExpr("id", "1L AS n"))
    assert len([f for f in os.listdir(table.path) if f.startswith("v=")]) == 2
    assert len(os.listdir(os.path.join(sums.path, "base"))) == 2
    for t in (sums, sj.SummedTable(spark, sums.path, sums.schema, ["id"], ["n"], 2)):
        assert sorted(map(tuple, t.read().collect())) == [(0, 7), (1, 7), (2, 7)]
    assert sj.VersionedTable(spark, table.path, table.schema, ["id"]).read().count() == 6


def test_empty_table_streams_to_empty_results(spark, scratch):
    act = activity_rows(spark, _rows()).limit(0)
    landing = os.path.join(scratch, "landing")
    sj.replay_in_load_order(act, landing)
    store = sj.rollup_store(spark, os.path.join(scratch, "s"))
    sj.run_to_end(sj.rollup_stream(sj.activity_stream(spark, landing), store, os.path.join(scratch, "ckpt")))
    assert store.read().count() == 0
