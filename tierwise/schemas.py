"""Declared schemas of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

ACTIVITY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("vipId", T.LongType()),
        T.StructField("brandId", T.IntegerType()),
        T.StructField("copId", T.IntegerType()),
        T.StructField("actType", T.IntegerType()),
        T.StructField("count", T.LongType()),
        T.StructField("statDate", T.DateType()),
        T.StructField("loadTime", T.TimestampNTZType()),
    ]
)

WEIGHT_CONFIG = T.StructType(
    [
        T.StructField("Id", T.IntegerType()),
        T.StructField("Subject", T.IntegerType()),
        T.StructField("Type", T.IntegerType()),
        T.StructField("Weight", T.DoubleType()),
    ]
)

BRAND_SHARDS = T.StructType(
    [
        T.StructField("brandId", T.IntegerType()),
        T.StructField("copId", T.IntegerType()),
        T.StructField("shardingId", T.IntegerType()),
        T.StructField("brandName", T.StringType()),
    ]
)

ACTIVITY_CODES = T.StructType(
    [
        T.StructField("actType", T.IntegerType()),
        T.StructField("codeName", T.StringType()),
        T.StructField("subject", T.IntegerType()),
        T.StructField("weightType", T.IntegerType()),
    ]
)

MEMBER_RESULT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("vipId", T.LongType()),
        T.StructField("brandId", T.IntegerType()),
        T.StructField("copId", T.IntegerType()),
        T.StructField("freq", T.DoubleType()),
        T.StructField("fraction", T.LongType()),
        T.StructField("clu_category", T.IntegerType()),
        T.StructField("classification", T.IntegerType()),
    ]
)

MEMBER_RESULT_COLUMNS = [f.name for f in MEMBER_RESULT.fields]

RANGE_SUMMARY = T.StructType(
    [
        T.StructField("ActType", T.IntegerType()),
        T.StructField("BrandId", T.IntegerType()),
        T.StructField("ShardingId", T.IntegerType()),
        T.StructField("Rang", T.StringType()),
        T.StructField("maximum", T.LongType()),
    ]
)
