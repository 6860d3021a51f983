"""Streaming jobs over activity as it lands.

Activity files arriving in a landing folder are read with Structured
Streaming (a file source with the declared activity schema). Every job keeps
a checkpoint, so a stopped job resumes where it left off, and publishes
through the tables of :mod:`tierwise.streaming.store`, where a replayed
batch overwrites what it wrote before instead of counting twice. Sums are
added per batch (the batch's cost follows its size); snapshots and totals
are replaced per batch.

``replay_in_load_order`` lands an existing activity table in ``loadTime``
slices, which backfills these jobs with the table's history in arrival
order. Each job function here runs the stream to the end of the files in
``landing_dir`` and returns the final state. Without a landing folder, the
activity in the folder of tables is landed below ``base`` first, once: a call
with the same ``base`` resumes and adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise import schemas
from tierwise.operators.activity_reports import ACTIVITY_COLUMNS, daily_member_code_rollup, delay_days
from tierwise.operators.scoring import member_frequency, weighted_activity
from tierwise.operators.weights import code_factors, resolve_weights
from tierwise.plans.engagement import ScoringRun
from tierwise.session import localize, work_dir
from tierwise.sources.tables import read_activity, read_weight_config, table_path
from tierwise.streaming.store import SummedTable, VersionedTable, write_once
from tierwise.subjects import MEMBER_KEYS

DEFAULT_ALLOWANCE_DAYS = 3


def _moment(value: dt.datetime) -> Column:
    """A ``loadTime`` value as a literal that no time zone setting shifts."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def replay_in_load_order(activity: DataFrame, landing_dir: str, slices: int = 4) -> None:
    """Write ``activity`` into ``landing_dir`` as ``slices`` successive
    batches of files, each holding the next range of ``loadTime``. Each
    slice is a filtered write; the range filter on ``loadTime`` reaches the
    Parquet scan, so a table stored roughly in load order is read about once
    in total rather than once per slice."""
    if slices < 1:
        raise ValueError("slices must be at least 1")
    levels = [i / slices for i in range(1, slices)]
    bounds = activity.agg(F.percentile_approx("loadTime", levels, 10000).alias("b")).first()["b"] if levels else []
    if bounds is None:
        # An empty table has no quantiles: land it as one (empty) slice.
        bounds, slices = [], 1
    edges = [None, *bounds, None]
    for i in range(slices):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loadTime") >= _moment(lo))
        if hi is not None:
            cond = cond & (F.col("loadTime") < _moment(hi))
        part = activity.where(cond).sortWithinPartitions("loadTime")
        part.write.mode("append").parquet(f"{landing_dir.rstrip('/')}/slice={i:05d}")


def activity_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 16) -> DataFrame:
    """Activity rows landing in ``landing_dir``, oldest files first; all
    files that have landed make one batch when ``files_per_batch`` is None."""
    reader = spark.readStream.schema(schemas.ACTIVITY).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir).select(*ACTIVITY_COLUMNS)


def run_to_end(writer) -> None:
    """Start a stream writer, process everything available, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _landed(spark: SparkSession, tables_dir: str, base: str, landing_dir: str | None):
    if landing_dir is None:
        # The folder is on record once all slices are in it, so a landing
        # that was stopped halfway is started anew elsewhere.
        record = VersionedTable(spark, f"{base}/landed", T.StructType([T.StructField("folder", T.StringType())]), [])
        landed = record.read().first()
        if landed is None:
            landing_dir = f"{base}/landing-{uuid.uuid4().hex[:12]}"
            replay_in_load_order(read_activity(spark, table_path(tables_dir, "member_activity")), landing_dir)
            record.replace_all(0, spark.createDataFrame([(landing_dir,)], record.schema))
        else:
            landing_dir = landed["folder"]
    return activity_stream(spark, landing_dir)


def _weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return localize(resolve_weights(read_weight_config(spark, table_path(tables_dir, "weight_config"))))


_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("classification", T.IntegerType()),
        *[f for f in schemas.ACTIVITY.fields if f.name in MEMBER_KEYS],
        T.StructField("freq", T.DoubleType()),
        T.StructField("rows", T.LongType()),
        T.StructField("null_values", T.LongType()),
    ]
)


def member_sums_stream(stream: DataFrame, weights: DataFrame, store: SummedTable, checkpoint: str):
    """Keeps per-member sums of weighted values in ``store``: each batch's
    rows are summed per subject and member and added to the stored sums."""
    factors = localize(code_factors(weights))
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: store.add(batch_id, member_frequency(weighted_activity(df, factors)))
    )


def member_store(spark: SparkSession, base: str) -> SummedTable:
    """Stored member sums: per subject and member, freq, rows, null_values."""
    return SummedTable(
        spark, f"{base}/members", _MEMBER_SCHEMA, ["classification", *MEMBER_KEYS], ["freq", "rows", "null_values"]
    )


def stream_member_scores(spark: SparkSession, tables_dir: str, base: str | None = None, landing_dir: str | None = None) -> DataFrame:
    """Member sums kept current by the stream; scores from the stored sums."""
    base = base or work_dir(spark, "stream-scores")
    weights = _weights(spark, tables_dir)
    store = member_store(spark, base)
    run_to_end(member_sums_stream(_landed(spark, tables_dir, base, landing_dir), weights, store, f"{base}/checkpoint"))
    run = ScoringRun.from_members(store.read(), weights)
    return run.scores.select(*MEMBER_KEYS, "classification", "freq", "fraction")


_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("classification", T.IntegerType()),
        T.StructField("sum_value", T.DoubleType()),
        T.StructField("null_values", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def stream_subject_totals(spark: SparkSession, tables_dir: str, base: str | None = None, landing_dir: str | None = None) -> DataFrame:
    """Running subject totals and row counts over the activity stream."""
    base = base or work_dir(spark, "stream-totals")
    weights = _weights(spark, tables_dir)
    store = VersionedTable(spark, f"{base}/totals", _TOTALS_SCHEMA, ["classification"])
    weighted = weighted_activity(_landed(spark, tables_dir, base, landing_dir), localize(code_factors(weights)))
    totals = weighted.groupBy("classification").agg(
        F.sum("value").alias("sum_value"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count(F.lit(1)).alias("rows"),
    )
    run_to_end(
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(lambda df, batch_id: store.replace_all(batch_id, df))
    )
    t = store.read()
    return t.select(
        "classification",
        F.when(F.col("null_values") > 0, F.lit(None).cast("double")).otherwise(F.col("sum_value")).alias("total"),
        "rows",
    )


def stream_engagement_tiers(spark: SparkSession, tables_dir: str, base: str | None = None, landing_dir: str | None = None) -> DataFrame:
    """Members re-tiered after every batch over all rows seen so far; the
    member snapshot is replaced each batch."""
    base = base or work_dir(spark, "stream-tiers")
    weights = _weights(spark, tables_dir)
    factors = localize(code_factors(weights))
    members = member_store(spark, base)
    snapshot = VersionedTable(spark, f"{base}/snapshot", schemas.MEMBER_RESULT, ["classification", *MEMBER_KEYS])

    def each_batch(df: DataFrame, batch_id: int) -> None:
        members.add(batch_id, member_frequency(weighted_activity(df, factors)))
        run = ScoringRun.from_members(members.read(batch_id), weights)
        snapshot.replace_all(batch_id, run.results())
        run.release()

    stream = _landed(spark, tables_dir, base, landing_dir)
    run_to_end(stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(each_batch))
    return snapshot.read()


_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("statDate", T.DateType()),
        T.StructField("actType", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("sum_count", T.LongType()),
        T.StructField("counted", T.LongType()),
    ]
)


def _on_time(allowance_days: int):
    close = F.date_add(F.col("statDate"), allowance_days).cast("timestamp_ntz")
    return F.col("loadTime") < close


def counts_store(spark: SparkSession, base: str) -> SummedTable:
    """Stored on-time daily counts per activity code."""
    return SummedTable(
        spark, f"{base}/daily_counts", _COUNTS_SCHEMA, ["statDate", "actType"], ["rows", "sum_count", "counted"]
    )


def daily_counts_stream(stream: DataFrame, base: str, allowance_days: int = DEFAULT_ALLOWANCE_DAYS):
    """Daily counts per activity code from on-time rows; late rows go to the
    quarantine table. A day is emitted to ``closed`` once the stream's
    progress in ``loadTime`` has passed its allowance, and again, whole, by
    every later batch that still brings on-time rows for it, as happens when
    files arrive out of order."""
    spark = stream.sparkSession
    counts = counts_store(spark, base)
    progress = VersionedTable(spark, f"{base}/progress", T.StructType([T.StructField("loadTime", T.TimestampNTZType())]), [])

    def each_batch(df: DataFrame, batch_id: int) -> None:
        on_time = _on_time(allowance_days)
        late = df.where(~on_time).withColumn("delay_days", delay_days().cast("int"))
        late.write.mode("overwrite").parquet(f"{base}/quarantine/batch={batch_id:020d}")
        delta = (
            df.where(on_time)
            .groupBy("statDate", "actType")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("sum_count"),
                F.count("count").alias("counted"),
            )
        )
        counts.add(batch_id, delta)
        before = progress.latest_before(batch_id).first()
        prev = before["loadTime"] if before else None
        newest = df.agg(F.max("loadTime")).first()[0]
        now = max((t for t in (prev, newest) if t is not None), default=None)
        progress.replace_all(batch_id, spark.createDataFrame([(now,)], progress.schema))
        if now is None:
            return
        close = F.date_add(F.col("statDate"), allowance_days).cast("timestamp_ntz")
        closed = counts.read(batch_id).where(close <= _moment(now))
        if prev is not None:
            added = counts.delta(batch_id).select("statDate", F.lit(True).alias("_added")).distinct()
            closed = closed.join(added, "statDate", "left").where((close > _moment(prev)) | F.col("_added")).drop("_added")
        closed.withColumn("progress", _moment(now)).write.mode("overwrite").parquet(f"{base}/closed/batch={batch_id:020d}")

    return stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(each_batch)


_EMITTED_SCHEMA = T.StructType(
    [*_COUNTS_SCHEMA.fields, T.StructField("progress", T.TimestampNTZType()), T.StructField("batch", T.LongType())]
)


def emitted_days(spark: SparkSession, base: str) -> DataFrame:
    """Everything that the daily counts stream emitted to ``closed``: the
    counts, the ``loadTime`` the stream had reached and the batch."""
    try:
        return spark.read.schema(_EMITTED_SCHEMA).parquet(f"{base}/closed")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _EMITTED_SCHEMA)


def closed_days(spark: SparkSession, base: str) -> DataFrame:
    """The counts of each closed day as last emitted."""
    values = [f.name for f in _COUNTS_SCHEMA.fields if f.name not in ("statDate", "actType")]
    latest = emitted_days(spark, base).groupBy("statDate", "actType").agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return latest.select("statDate", "actType", "v.*")


_DAYS_SCHEMA = T.StructType([*_COUNTS_SCHEMA.fields, T.StructField("closed_in", T.DateType())])


def _land_weeks(spark: SparkSession, activity: DataFrame, base: str) -> None:
    """Land the weeks of ``loadTime`` that ``base`` does not have yet, and put
    a notice of each beside them, in order of time. The rows of a week may be
    many files; its notice is one, so a stream of notices takes week by week."""
    week = F.trunc(F.to_date("loadTime"), "week")
    landed = VersionedTable(spark, f"{base}/landed", T.StructType([T.StructField("week", T.DateType())]), [])
    last = landed.read().first()
    new = activity.withColumn("week", week).where(F.lit(True) if last is None else F.col("week") > F.lit(last["week"]))
    # One row per calendar week, however many rows there are.
    weeks = [r["week"] for r in new.select("week").distinct().orderBy("week").collect()]
    if not weeks:
        return
    new.write.partitionBy("week").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{base}/activity")
    for monday in weeks:
        write_once(spark, f"{base}/notices/{monday}.json", f'{{"week": "{monday}"}}\n')
    landed.replace_all(weeks[-1].toordinal(), spark.createDataFrame([(weeks[-1],)], landed.schema))


def closing_days_stream(spark: SparkSession, base: str, allowance_days: int = DEFAULT_ALLOWANCE_DAYS):
    """One batch for each landed week: adds its on-time rows to the counts of
    the days that are still open and emits the days it closes. A batch reads
    its own week and what the batch before it left open, and writes both to one
    folder, so one that runs again replaces what it wrote."""
    close = F.date_add(F.col("statDate"), allowance_days).cast("timestamp_ntz")
    sums = [F.sum(c).alias(c) for c in ("rows", "sum_count", "counted")]

    def each_batch(notices: DataFrame, batch_id: int) -> None:
        monday = notices.first()["week"]
        rows = spark.read.schema(T.StructType([*schemas.ACTIVITY.fields, T.StructField("week", T.DateType())])).parquet(f"{base}/activity").where(F.col("week") == F.lit(monday))
        newest = rows.agg(F.max("loadTime")).first()[0]
        counted = rows.where(_on_time(allowance_days)).select("statDate", "actType", F.lit(1).cast("bigint").alias("rows"), F.coalesce("count", F.lit(0)).cast("bigint").alias("sum_count"), F.col("count").isNotNull().cast("bigint").alias("counted"))
        if batch_id:
            before = spark.read.schema(_DAYS_SCHEMA).parquet(f"{base}/days/batch={batch_id - 1:020d}")
            counted = counted.unionByName(before.where("closed_in IS NULL").drop("closed_in"))
        days = counted.groupBy("statDate", "actType").agg(*sums)
        days.withColumn("closed_in", F.when(close <= _moment(newest), F.lit(monday))).write.mode("overwrite").parquet(f"{base}/days/batch={batch_id:020d}")

    stream = spark.readStream.schema("week date").option("maxFilesPerTrigger", 1).json(f"{base}/notices")
    return stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(each_batch)


def stream_closed_days(
    spark: SparkSession, tables_dir: str, allowance_days: int = DEFAULT_ALLOWANCE_DAYS, base: str | None = None
) -> DataFrame:
    """When each day's counts become final if activity is loaded once a
    week: every closed day and activity code with the Monday of the week
    whose batch closed it. Called again with the same ``base``, it goes on with
    the weeks that are new."""
    base = base or work_dir(spark, "stream-weeks")
    _land_weeks(spark, read_activity(spark, table_path(tables_dir, "member_activity")), base)
    try:
        run_to_end(closing_days_stream(spark, base, allowance_days))
        days = spark.read.schema(_DAYS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{base}/days")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        days = spark.createDataFrame([], _DAYS_SCHEMA)
    return days.where("closed_in IS NOT NULL").select(
        F.col("closed_in").alias("batch"),
        "statDate",
        "actType",
        "rows",
        F.when(F.col("counted") > 0, F.col("sum_count")).alias("total_count"),
    )


def stream_daily_code_counts(
    spark: SparkSession,
    tables_dir: str,
    allowance_days: int = DEFAULT_ALLOWANCE_DAYS,
    base: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Final daily counts per activity code over the on-time rows."""
    base = base or work_dir(spark, "stream-daily")
    run_to_end(daily_counts_stream(_landed(spark, tables_dir, base, landing_dir), base, allowance_days))
    counts = counts_store(spark, base).read()
    return counts.select(
        "statDate",
        "actType",
        "rows",
        F.when(F.col("counted") > 0, F.col("sum_count")).alias("total_count"),
    )


def stream_late_row_quarantine(
    spark: SparkSession,
    tables_dir: str,
    allowance_days: int = DEFAULT_ALLOWANCE_DAYS,
    base: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Rows that arrived too late for the daily stream counts."""
    base = base or work_dir(spark, "stream-daily")
    run_to_end(daily_counts_stream(_landed(spark, tables_dir, base, landing_dir), base, allowance_days))
    schema = T.StructType([*schemas.ACTIVITY.fields, T.StructField("delay_days", T.IntegerType())])
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{base}/quarantine")


_ROLLUP_SCHEMA = T.StructType(
    [
        *[f for f in schemas.ACTIVITY.fields if f.name in MEMBER_KEYS],
        T.StructField("actType", T.IntegerType()),
        T.StructField("statDate", T.DateType()),
        T.StructField("count", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def rollup_stream(stream: DataFrame, store: SummedTable, checkpoint: str):
    """Merges each batch's per member, code and day sums into ``store``."""
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: store.add(batch_id, daily_member_code_rollup(df))
    )


def rollup_store(spark: SparkSession, base: str) -> SummedTable:
    """The stored daily rollup per member, activity code and day."""
    return SummedTable(spark, f"{base}/rollup", _ROLLUP_SCHEMA, [*MEMBER_KEYS, "actType", "statDate"], ["count", "rows"])


def stream_daily_rollup_upsert(spark: SparkSession, tables_dir: str, base: str | None = None, landing_dir: str | None = None) -> DataFrame:
    """The stored daily rollup after the whole table has streamed."""
    base = base or work_dir(spark, "stream-rollup")
    store = rollup_store(spark, base)
    run_to_end(rollup_stream(_landed(spark, tables_dir, base, landing_dir), store, f"{base}/checkpoint"))
    return store.read()
