"""Message topics: a Kafka topic, or a folder of messages with the same columns.

Both give rows of ``(topic, partition, offset, key, value, timestamp)`` with
binary key and value, as a topic reader sees them.  The folder form keeps
a topic as parquet files, which is how topics are archived in the lake and
how jobs run where no broker is reachable.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbflow.schemas import TOPIC_RECORD_SCHEMA
from kbflow.session import path_exists
from kbflow.sources.tables import stream_path

_MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


#: Offsets that one micro-batch may use per partition.
_ROWS = 1 << 33


@dataclass
class KafkaTopic:
    """A Kafka topic; ``options`` go to the client with a ``kafka.`` prefix."""

    bootstrap_servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def _client_options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        for k, v in self.options.items():
            opts[k if k.startswith("kafka.") else f"kafka.{k}"] = v
        return opts

    def read(self, spark: SparkSession) -> DataFrame:
        return (spark.read.format("kafka").options(**self._client_options())
                .option("subscribe", self.topic).option("startingOffsets", "earliest")
                .load().select(*_MESSAGE_COLUMNS))

    def read_stream(self, spark: SparkSession, max_per_trigger: int | None = None) -> DataFrame:
        reader = (spark.readStream.format("kafka").options(**self._client_options())
                  .option("subscribe", self.topic).option("startingOffsets", "earliest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load().select(*_MESSAGE_COLUMNS)

    def write(self, messages: DataFrame) -> None:
        """Publish messages; those that name a ``topic`` go there."""
        writer = messages.write.format("kafka").options(**self._client_options())
        if "topic" not in messages.columns:
            writer = writer.option("topic", self.topic)
        writer.save()

    def write_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch."""
        self.write(messages)


@dataclass
class FolderTopic:
    """A topic kept as parquet files of messages under ``path``; it takes one writer at a time."""

    path: str
    topic: str
    #: First offset of the next micro-batch, once known.
    _next: int | None = field(default=None, init=False, repr=False, compare=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(self.path).where(
            F.col("topic") == self.topic).select(*_MESSAGE_COLUMNS)

    def read_stream(self, spark: SparkSession, max_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        return reader.parquet(stream_path(spark, self.path)).where(F.col("topic") == self.topic)

    def _as_messages(self, messages: DataFrame, first: int) -> DataFrame:
        return messages.select(
            F.col("topic") if "topic" in messages.columns else F.lit(self.topic).alias("topic"),
            F.spark_partition_id().alias("partition"),
            # The lower 33 bits number the rows of a partition.
            (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROWS - 1)) + first).alias("offset"),
            F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
            F.current_timestamp().alias("timestamp"))

    def _end(self, spark: SparkSession) -> int:
        """The offset after the last one in the folder."""
        last = (spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(self.path).agg(F.max("offset")).first()[0]
                if path_exists(spark, self.path) else None)
        return 0 if last is None else last + 1

    def write(self, messages: DataFrame) -> None:
        """Append messages after those that the folder holds.

        Messages that name a ``topic`` belong to that one, others to this one.
        """
        self._next = None
        self._as_messages(messages, self._end(messages.sparkSession)).write.mode("append").parquet(self.path)

    def write_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Append a micro-batch after all earlier messages; like a broker, a replayed batch may publish twice.

        The folder is searched for its last offset once per stream, not per batch.
        """
        if self._next is None:
            self._next = self._end(messages.sparkSession)
        self._as_messages(messages, self._next).write.mode("append").parquet(self.path)
        self._next += _ROWS


def keyless_utf8(values: DataFrame, value: str = "value") -> DataFrame:
    """``(key, value)`` messages without a key and with UTF-8 encoded text values."""
    return values.select(F.lit(None).cast("binary").alias("key"),
                         F.encode(F.col(value), "UTF-8").alias("value"))
