"""Kafka source for the message topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from pyspark.sql import DataFrame, SparkSession


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    batch_size: int | None = None,
    start: str = "earliest",
) -> dict[str, str]:
    """Build source options that fail on data loss. Offsets are tracked in the job's checkpoint."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": start,
        "failOnDataLoss": "true",
    }
    return (
        options
        if batch_size is None
        else options | {"maxOffsetsPerTrigger": str(batch_size)}
    )


def to_message_schema(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the library's message schema."""
    return records.selectExpr(
        "CAST(partition AS BIGINT) AS shard_id",
        "offset AS shard_offset",
        "timestamp AS broker_time",
        "CAST(value AS STRING) AS payload",
    )


def stream_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a topic as a stream of messages, splitting hot partitions across multiple tasks."""
    options = {"minPartitions": str(spark.sparkContext.defaultParallelism)} | options
    return to_message_schema(spark.readStream.format("kafka").options(**options).load())
