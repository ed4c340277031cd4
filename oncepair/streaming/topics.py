"""The byte-level flagship against broker topics.

Reads the movies and ratings topics from the earliest offset and publishes
framed rated movies to the output topic. With Kafka options, source and sink
are Spark's Kafka connector; without them, a landed copy of the topics (the
same columns as the Kafka source) is replayed and the output is written as
files, which is how the job is exercised where no broker is reachable.

Spark's Kafka sink is at-least-once: a micro-batch replayed after a failure
publishes its records again. Every published record therefore carries its
origin (completing side, partition and offset) and its timestamp as headers,
so consumers drop repeats by origin; the file sink is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncepair.plans import wire
from oncepair.sources import logs
from oncepair.streaming import runs

ORIGIN_HEADER = "pairing-origin"
TS_HEADER = "pairing-ts-ms"


def kafka_frames(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Both input topics as a stream in the landed-log columns."""
    return (spark.readStream.format("kafka").options(**options)
            .option("subscribe", f"{wire.MOVIES_TOPIC},{wire.RATINGS_TOPIC}")
            .option("startingOffsets", "earliest").option("includeHeaders", "true")
            .load()
            .select("key", "value", "topic", "partition", "offset",
                    F.col("timestamp").alias("ts"),
                    F.col("timestampType").alias("timestamp_type"), "headers"))


def as_kafka_records(out: DataFrame, topic: str = wire.OUTPUT_TOPIC) -> DataFrame:
    """Framed rated movies as producer records, origin and timestamp in headers."""
    origin = F.concat_ws(":", "side", F.col("partition").cast("string"),
                         F.col("offset").cast("string"))
    extra = F.array(
        F.struct(F.lit(ORIGIN_HEADER).alias("key"), F.encode(origin, "UTF-8").alias("value")),
        F.struct(F.lit(TS_HEADER).alias("key"),
                 F.encode(F.unix_millis("ts").cast("string"), "UTF-8").alias("value")))
    headers = F.concat(F.coalesce(F.col("headers"), F.array().cast(logs.HEADERS_TYPE)), extra)
    return out.select("key", "value", F.lit(topic).alias("topic"), headers.alias("headers"))


def topic_rated_movies(spark: SparkSession, registry: DataFrame, folder: str,
                       kafka_source: dict[str, str] | None = None,
                       kafka_sink: dict[str, str] | None = None,
                       landed_topics: str | None = None) -> DataFrame:
    """Consume both topics and publish framed rated movies; returns what was published.

    With ``kafka_sink`` the records go to the output topic and the returned
    frame is empty; otherwise they are written under ``folder/sink``. Bad frames
    go to ``folder/quarantine``.
    """
    if kafka_source:
        stream = kafka_frames(spark, kafka_source)
    elif landed_topics:
        stream = logs.read_stream(spark, landed_topics, logs.WIRE_LOG_SCHEMA)
    else:
        raise ValueError("give kafka_source options or a landed_topics path")
    frames = wire.classify_frames(stream, registry, dedupe=False)
    writer = as_kafka_records(runs.framed_rated_movies(frames, registry)).writeStream
    if kafka_sink:
        writer = writer.format("kafka").options(**kafka_sink)
    else:
        writer = writer.format("parquet").option("path", f"{folder}/sink")
    for query in (runs.start(spark, writer, f"{folder}/checkpoint", runs.NOW),
                  runs.start_quarantine(frames, f"{folder}/quarantine", runs.NOW)):
        query.awaitTermination()
    published = "key binary, value binary, topic string, headers array<struct<key:string,value:binary>>"
    if kafka_sink:
        return spark.createDataFrame([], published)
    return spark.read.schema(published).parquet(f"{folder}/sink")
