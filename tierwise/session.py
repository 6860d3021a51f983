"""Session helpers: the shared work folder, lineage cuts and bounded collects."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of rows a "small" table may have before it is refused for a
# driver-side step or a broadcast. Small tables here hold one row per subject,
# group or cluster centre, never one per member or activity row.
SMALL_TABLE_ROWS = 200_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Uses the folder the session already has, else ``spark.checkpoint.dir``.
    A local-mode session without either gets a fresh temporary folder; a
    cluster session without either is refused, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tierwise-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tierwise-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used where later steps must see exactly the same rows as earlier ones,
    for example row positions assigned after a sort.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df: DataFrame) -> DataFrame:
    """Persist a table that several later jobs read (memory, spilling to
    disk). Spark keys its cache by plan, so runs over the same tables with
    the same grouping share one cached copy; ``ScoringRun.release`` drops
    it."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def collect_small(df: DataFrame, limit: int = SMALL_TABLE_ROWS) -> list:
    """Collect a table that is small by construction, refusing it if it is not."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows, found more")
    return rows


def localize(df: DataFrame, limit: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Collect a small table once and rebuild it as a local relation.

    The result has an exact size estimate, so joins against it broadcast, and
    it is never recomputed from its lineage.
    """
    rows = collect_small(df, limit)
    return local_frame(df.sparkSession, rows, df.schema)


def _sql_literal(value, dtype: T.DataType) -> str:
    if value is None:
        return f"CAST(NULL AS {dtype.simpleString()})"
    if isinstance(dtype, T.BooleanType):
        return "TRUE" if value else "FALSE"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return f"CAST({int(value)} AS {dtype.simpleString()})"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"CAST('{float(value)!r}' AS {dtype.simpleString()})"
    if isinstance(dtype, T.DecimalType):
        return f"CAST('{value}' AS {dtype.simpleString()})"
    if isinstance(dtype, T.StringType):
        text = str(value).replace("\\", "\\\\").replace("'", "\\'")
        return f"'{text}'"
    if isinstance(dtype, T.DateType):
        return f"DATE'{value.isoformat()}'"
    if isinstance(dtype, T.TimestampNTZType):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(dtype, T.ArrayType):
        inner = ", ".join(_sql_literal(v, dtype.elementType) for v in value)
        return f"CAST(array({inner}) AS {dtype.simpleString()})"
    raise TypeError(f"no literal form for {dtype.simpleString()}")


def local_frame(spark: SparkSession, rows, schema: T.StructType) -> DataFrame:
    """A small table from driver-side rows, as a local relation built from
    SQL literals (no Python-side scan; exact size statistics)."""
    rows = list(rows)
    if not rows:
        return spark.createDataFrame([], schema)
    cols = ", ".join(f"c{i}" for i in range(len(schema.fields)))
    values = ", ".join(
        "(" + ", ".join(_sql_literal(r[i], f.dataType) for i, f in enumerate(schema.fields)) + ")" for r in rows
    )
    df = spark.sql(f"SELECT * FROM VALUES {values} AS t({cols})")
    return df.select(*[F.col(f"c{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def join_on_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner", broadcast_right: bool = False) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, keeping the left key columns.
    ``broadcast_right`` marks the right side, a small table, for broadcast."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_on_keys needs at least one key column")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])
