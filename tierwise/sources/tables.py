"""Reading the input tables by their declared schemas.

Every reader checks the stored schema (file footers or catalog metadata only,
no rows) before it builds the scan, so a table that does not fit is refused
before any output is produced. Column names match regardless of letter case,
extra columns are dropped and values pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise import schemas

_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


class SchemaMismatch(ValueError):
    """The stored table does not fit the declared schema."""


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    """Whether a stored column type can be read as the declared type without loss."""
    if stored == declared:
        return True
    s, d = type(stored), type(declared)
    if s in _INTEGRAL_WIDTH and d in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[s] <= _INTEGRAL_WIDTH[d]
    if d is T.DoubleType and (s is T.FloatType or s in _INTEGRAL_WIDTH):
        return True
    if d is T.TimestampNTZType and s is T.TimestampType:
        return True
    if d is T.TimestampType and s is T.TimestampNTZType:
        return True
    return False


def conform(df: DataFrame, declared: T.StructType, optional: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns of ``df`` (case-insensitively), cast to the
    declared types. Raises :class:`SchemaMismatch` for a missing column or a
    type that cannot be read as declared. Only metadata is inspected."""
    by_lower: dict[str, T.StructField] = {}
    for f in df.schema.fields:
        key = f.name.lower()
        if key in by_lower:
            raise SchemaMismatch(f"column {f.name!r} appears twice ignoring case")
        by_lower[key] = f
    cols = []
    problems = []
    for want in declared.fields:
        have = by_lower.get(want.name.lower())
        if have is None:
            if want.name in optional:
                cols.append(F.lit(None).cast(want.dataType).alias(want.name))
                continue
            problems.append(f"missing column {want.name}")
            continue
        if not _readable_as(have.dataType, want.dataType):
            problems.append(
                f"column {have.name} is {have.dataType.simpleString()}, cannot be read as {want.dataType.simpleString()}"
            )
            continue
        c = F.col(f"`{have.name}`")
        if have.dataType != want.dataType:
            c = c.cast(want.dataType)
        cols.append(c.alias(want.name))
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _load(spark: SparkSession, source: str) -> DataFrame:
    """A catalog table by name, or Parquet files by path, as it is now: what
    the session cached from an earlier state of the source is dropped."""
    if "/" in source or source.endswith(".parquet"):
        spark.catalog.refreshByPath(source)
        return spark.read.parquet(source)
    spark.catalog.refreshTable(source)
    return spark.table(source)


def scan_activity(spark: SparkSession, table: str) -> DataFrame:
    """The activity table from the catalog (by name) or from Parquet files
    (by path), checked against its declared schema."""
    return read_activity(spark, table)


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Registers ``df`` as the temporary view ``name`` and runs ``sql``
    over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def read_activity(spark: SparkSession, source: str) -> DataFrame:
    """Activity facts: one row per member, activity code and day as landed."""
    return conform(_load(spark, source), schemas.ACTIVITY)


def read_weight_config(spark: SparkSession, source: str) -> DataFrame:
    """The weight configuration: Id, Subject, Type, Weight."""
    return conform(_load(spark, source), schemas.WEIGHT_CONFIG)


def read_brand_shards(spark: SparkSession, source: str) -> DataFrame:
    """Brands with their company, publishing shard and display name."""
    return conform(_load(spark, source), schemas.BRAND_SHARDS)


def read_activity_codes(spark: SparkSession, source: str) -> DataFrame:
    """The documented activity codes and the subject each scores under."""
    return conform(_load(spark, source), schemas.ACTIVITY_CODES)
