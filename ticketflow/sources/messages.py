"""The ticket message log: a Kafka topic, or a folder of Parquet records.

Both transports carry the broker record columns (`key`, `value` as bytes,
`topic`, `partition`, `offset`, `timestamp`, `timestampType`). The folder
transport lets the same jobs run where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.schemas import MESSAGE
from ticketflow.session import is_folder

DEFAULT_TOPIC = "parking-tickets"


def _file_stream(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A single Parquet file: stream its folder, restricted to that file.
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def read_message_stream(
    spark: SparkSession,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to the message log from its earliest record, as a stream.

    With `bootstrap_servers` and `topic`, reads a Kafka topic from the
    earliest offset; otherwise streams the Parquet records under `path` in
    file order. The checkpoint of the query that consumes the stream records
    how far it got, so a restart neither skips nor repeats records.
    `min_partitions` lets several tasks share a topic partition that a frequent
    key has filled.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        return reader.load().select(*[f.name for f in MESSAGE.fields])
    if path is None:
        raise ValueError("give a message folder path or Kafka servers and topic")
    return _file_stream(spark, path, max_files_per_trigger)


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole message log under `path` as a batch table."""
    return spark.read.schema(MESSAGE).parquet(path)


def message_text(messages: DataFrame) -> DataFrame:
    """Key and value decoded from UTF-8 bytes to text (NULL stays NULL)."""
    return messages.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "offset",
    )


def publish_messages(
    messages: DataFrame,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    mode: str = "append",
) -> None:
    """Write keyed messages (`key`, `value`, text or bytes) to a topic or folder.

    With `bootstrap_servers`, each row becomes one Kafka record in `topic`,
    which Kafka places by key. Otherwise rows are appended to the Parquet
    message folder at `path` as broker-shaped records (no partition or
    offset yet). Repeated messages stay repeated.
    """
    out = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    if bootstrap_servers:
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if path is None:
        raise ValueError("give a message folder path or Kafka servers")
    records = out.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("timestampType"),
    )
    records.write.mode(mode).parquet(path)
