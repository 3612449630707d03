"""Stateless relays between topics and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbflow.operators.messages import decoded_text
from kbflow.sinks.files import stream_lines
from kbflow.sources.topics import keyless_utf8
from kbflow.streaming.totals import Totals, counted_batches, read_totals

#: Where a relay keeps its totals, under its checkpoint.
TOTALS = "/totals"


def message_lines(messages: DataFrame) -> DataFrame:
    """Non-NULL message values decoded as UTF-8 text (invalid bytes become U+FFFD)."""
    return messages.where(F.col("value").isNotNull()).select(decoded_text("value").alias("value"))


def archive_topic(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                  max_records_per_file: int | None = None):
    """Append every non-NULL message value as a text line under ``folder``.

    The file sink commits each micro-batch once, so a restart from the
    checkpoint neither loses nor repeats messages.
    """
    return stream_lines(message_lines(messages), folder, checkpoint,
                        trigger=trigger or {"processingTime": "5 seconds"},
                        max_records_per_file=max_records_per_file)


def relay(messages: DataFrame, publish, topic, checkpoint: str, totals: Totals, trigger: dict | None = None):
    """Send ``publish(batch)`` of every micro-batch to ``topic`` and keep exact totals of what was read.

    :func:`relay_totals` reads them, also while the stream runs.
    """
    run = counted_batches(lambda batch, batch_id: topic.write_batch(publish(batch), batch_id), totals,
                          checkpoint.rstrip("/") + TOTALS)
    return (messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def relay_totals(spark: SparkSession, checkpoint: str) -> list[dict]:
    """Totals of a relay since its first message, by the checkpoint it runs with."""
    return read_totals(spark, checkpoint.rstrip("/") + TOTALS)


def copy_topic(messages: DataFrame, stage_topic, checkpoint: str, trigger: dict | None = None):
    """Copy non-NULL values to ``stage_topic`` without keys; ``messages_read`` and ``messages_copied`` are totalled."""
    return relay(messages, lambda batch: keyless_utf8(message_lines(batch)), stage_topic, checkpoint,
                 Totals(sums={"messages_read": F.count(F.lit(1)), "messages_copied": F.count("value")}), trigger)


def relay_topics(messages: DataFrame, stage, checkpoint: str, suffix: str = "-stage", trigger: dict | None = None):
    """Copy every topic in ``messages`` to a stage topic of its own, named with ``suffix``.

    Non-NULL values are copied byte for byte, keys are not.  Totals are kept per
    topic and partition: ``messages_read, messages_copied, last_offset``.
    """
    def copies(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("value").isNotNull()).select(
            F.concat("topic", F.lit(suffix)).alias("topic"), F.lit(None).cast("binary").alias("key"), "value")

    return relay(messages, copies, stage, checkpoint, Totals(
        ["topic", "partition"], {"messages_read": F.count(F.lit(1)), "messages_copied": F.count("value")},
        {"last_offset": F.max("offset")}), trigger)


def publish_lines(lines: DataFrame, topic, checkpoint: str, value: str = "value", trigger: dict | None = None):
    """Publish every line (blank ones included) as a keyless UTF-8 message; ``records`` totals them."""
    return relay(lines, lambda batch: keyless_utf8(batch, value=value), topic, checkpoint, Totals(), trigger)
