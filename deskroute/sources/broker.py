"""Conversions between this library's messages and Spark's Kafka connector records.

A message's kind is stored in a header, and its payload is the record's value:

    records = spark.readStream.format("kafka").option("includeHeaders", "true")...load()
    to_kafka_records(responses(from_kafka_records(records), model, stop_list)).writeStream.format("kafka")...
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    shiftleft,
    struct,
    try_element_at,
)

# A message ID is the record's offset shifted left by this many bits, plus its partition number.
_PARTITION_BITS = 16


def from_kafka_records(records: DataFrame, kind_header: str = "kind") -> DataFrame:
    """Convert a single topic's records to ``message_id``, ``received_at``, ``kind`` and ``payload``."""
    matching_headers = F.filter("headers", lambda header: header["key"] == kind_header)
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").alias("received_at"),
        try_element_at(matching_headers, lit(-1))["value"].cast("string").alias("kind"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame, topic_prefix: str = "tickets.") -> DataFrame:
    """Convert messages with a ``topic`` column to Kafka records with ``kind`` and ``problem`` headers.

    Delivery is at least once, so a record may be written twice after a failure. The key is the ID
    of the originating message, which lets consumers deduplicate.
    """

    def make_header(name: str) -> Column:
        return struct(lit(name).alias("key"), col(name).cast("binary").alias("value"))

    headers = array(make_header("kind"), make_header("problem"))
    return messages.select(
        concat(lit(topic_prefix), "topic").alias("topic"),
        col("message_id").cast("string").alias("key"),
        col("payload").alias("value"),
        F.filter(headers, lambda header: header["value"].isNotNull()).alias("headers"),
    )
