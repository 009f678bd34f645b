"""Kafka topics as streams with Spark's fixed record schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Subscribe to one topic from its earliest offsets.

    Broker address and any other consumer options (security settings,
    ``maxOffsetsPerTrigger`` to bound micro-batches) come from the caller.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for name, value in options.items():
        reader = reader.option(name, value)
    return reader.load()
