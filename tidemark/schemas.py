"""Declared schemas of the feeds the jobs consume.

Streams are always read with a declared schema: inference on a stream would
require listing and sampling files at start and could change between runs.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

IMPRESSIONS = StructType(
    [
        StructField("impressionId", LongType()),
        StructField("impressionAdId", LongType()),
        StructField("impressionTime", TimestampType()),
        StructField("receivedTime", TimestampType()),
    ]
)

CLICKS = StructType(
    [
        StructField("clickId", LongType()),
        StructField("clickAdId", LongType()),
        StructField("clickTime", TimestampType()),
        StructField("receivedTime", TimestampType()),
    ]
)

# Spark's fixed Kafka record schema.
KAFKA_RECORDS = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

TEXT_LINES = StructType(
    [
        StructField("value", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)

ATTRIBUTION = StructType(
    [
        StructField("impressionId", LongType()),
        StructField("impressionAdId", LongType()),
        StructField("impressionTime", TimestampType()),
        StructField("clickId", LongType()),
        StructField("clickAdId", LongType()),
        StructField("clickTime", TimestampType()),
    ]
)

LANDED_HITS = StructType(
    [
        StructField("hittime", StringType()),
        StructField("exact_zip", StringType()),
        StructField("zip", StringType()),
        StructField("day", StringType()),
    ]
)

PREFIX_LANDED_HITS = StructType(
    [
        StructField("hittime", StringType()),
        StructField("zip", StringType()),
        StructField("zip_prefix", StringType()),
        StructField("day", StringType()),
    ]
)

WINDOW = StructType(
    [
        StructField("start", TimestampType()),
        StructField("end", TimestampType()),
    ]
)

WORDS = ArrayType(StringType())
