"""Continuous jobs: streaming sources, stateful pairing, checkpointed sinks.

The ``stream_*`` jobs run their query over everything available
(``availableNow``) and return the committed sink content.
``start_rated_movies`` starts the flagship job and leaves it running, with the
trigger it is given; both continue from the same checkpoint. Sinks are Spark's
own file sinks, so a micro-batch that runs again after a failure adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from oncepair.functions import avro
from oncepair.operators import consume_once as co
from oncepair.plans import landings, pairing, runs, wire
from oncepair.session import RECOMMENDED_CONF
from oncepair.sources import logs
from oncepair.streaming import pairing_stream as ps

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PLAN_CHECK = "spark.sql.streaming.unsupportedOperationCheck"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
NOW = {"availableNow": True}
OVERDUE_AFTER = dt.timedelta(days=7)

MATCH_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("score", T.IntegerType()), T.StructField("side", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("partner_partition", T.IntegerType()),
    T.StructField("partner_offset", T.LongType()),
])

RATED_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("rating", T.IntegerType()), T.StructField("side", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("headers", logs.HEADERS_TYPE),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("side", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("outcome", T.StringType()),
])

OVERDUE_SCHEMA = T.StructType([
    T.StructField("side", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("due_ts", T.TimestampType()),
])

DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("pairs", T.LongType()),
    T.StructField("passed", T.LongType()), T.StructField("censored", T.LongType()),
    T.StructField("conflicts", T.LongType()),
])

FRAMED_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("side", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("headers", logs.HEADERS_TYPE),
])


def log_stream(spark: SparkSession, movie_source: str, rating_source: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Both logs as one stream of pairing records, from the earliest file."""
    return logs.log_records(
        logs.read_stream(spark, movie_source, logs.MOVIE_LOG_SCHEMA, max_files_per_trigger),
        logs.read_stream(spark, rating_source, logs.RATING_LOG_SCHEMA, max_files_per_trigger))


def _without_headers(records: DataFrame) -> DataFrame:
    """For jobs that write no headers, which are the longest part of a record."""
    return records.withColumn("headers", F.lit(None).cast(logs.HEADERS_TYPE))


def start(spark: SparkSession, writer: DataStreamWriter, checkpoint: str,
          trigger: dict[str, str | bool]) -> StreamingQuery:
    """Start a stateful query. Its state needs the RocksDB store, whatever the session's setting.

    Spark's check of streaming plans refuses every sort, as a stream has no end to
    wait for. The steps here sort each micro-batch by itself, so it is off for them.

    A stateful step gets packs of many records each. Counted in rows only, a task's
    whole share of the micro-batch would reach its Python process at once, so what
    is sent at once is limited in bytes too.
    """
    settings = {STATE_STORE: RECOMMENDED_CONF[STATE_STORE], PLAN_CHECK: "false", BATCH_BYTES: "8m"}
    before = {name: spark.conf.get(name) for name in settings}
    try:  # a query keeps the settings it was started with
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _append(rows: DataFrame, folder: str, trigger: dict[str, str | bool]) -> StreamingQuery:
    """Append a stream's rows to ``folder/sink``."""
    writer = rows.writeStream.format("parquet").option("path", f"{folder}/sink")
    return start(rows.sparkSession, writer, f"{folder}/checkpoint", trigger)


def _sink_after_all(spark: SparkSession, rows: DataFrame, folder: str, schema: T.StructType) -> DataFrame:
    """What the sink holds once everything available has gone through."""
    _append(rows.select(*schema.fieldNames()), folder, NOW).awaitTermination()
    return spark.read.schema(schema).parquet(f"{folder}/sink")


def stream_match_once(spark: SparkSession, movie_source: str, rating_source: str,
                      folder: str, **source) -> DataFrame:
    """Pairs appended to a sink as they complete; returns the sink content."""
    arr = ps.arrivals(_without_headers(log_stream(spark, movie_source, rating_source, **source)))
    return _sink_after_all(spark, pairing.match_once(arr), folder, MATCH_SCHEMA)


def stream_rated_movies(spark: SparkSession, movie_source: str, rating_source: str,
                        folder: str, on_conflict: str = "discard", **source) -> DataFrame:
    """The flagship job as a stream: rated movies appended as pairs complete.

    With ``on_conflict='error'`` a micro-batch holding a tombstone conflict
    fails, which stops the query before that batch commits.
    """
    arr = ps.arrivals(log_stream(spark, movie_source, rating_source, **source))
    return _sink_after_all(spark, pairing.rated_movies(arr, on_conflict=on_conflict), folder, RATED_SCHEMA)


def start_rated_movies(spark: SparkSession, movie_source: str, rating_source: str, folder: str,
                       trigger: dict[str, str | bool], on_conflict: str = "error",
                       **source) -> StreamingQuery:
    """Start the flagship job and return the running query; it goes on until it is stopped.

    ``trigger`` holds the arguments of the stream writer's trigger, for example
    ``{"processingTime": "1 minute"}``. Rated movies are appended under
    ``folder/sink``. Started again with the same folder, the job carries on.
    """
    arr = ps.arrivals(log_stream(spark, movie_source, rating_source, **source))
    return _append(pairing.rated_movies(arr, on_conflict=on_conflict), folder, trigger)


def stream_record_outcomes(spark: SparkSession, movie_source: str, rating_source: str,
                           folder: str, **source) -> DataFrame:
    """What the arrival of every record did, appended to a sink with its micro-batch."""
    records = _without_headers(log_stream(spark, movie_source, rating_source, **source))
    arr = ps.arrivals(records, outcomes=co.OUTCOMES)
    return _sink_after_all(spark, arr, folder, OUTCOME_SCHEMA)


def stream_interleaved_rated_movies(spark: SparkSession, movie_source: str, rating_source: str,
                                    folder: str, **source) -> DataFrame:
    """The flagship job as a stream in log-reader order, for logs whose timestamps go back."""
    arr = ps.arrivals(log_stream(spark, movie_source, rating_source, **source), running_clock=True)
    return _sink_after_all(spark, pairing.rated_movies(arr, on_conflict="discard"), folder, RATED_SCHEMA)


def start_live_rated_movies(spark: SparkSession, source: str, folder: str,
                            trigger: dict[str, str | bool]) -> StreamingQuery:
    """Start the flagship job over a folder where both topics land, at least once and in any order.

    The folder may still be missing. The query goes on until it is stopped, and
    carries on when it is started again with the same ``folder``; its output is
    read with ``read_live_rated_movies``. A record counts as it landed first.
    """
    stream = logs.landed_records(logs.read_stream(spark, source, logs.LANDED_LOG_SCHEMA))
    arr = ps.arrivals(stream, turn="landing").withColumn("landing", F.col("turn").cast("int"))
    return _append(landings.rated_movies(arr), folder, trigger)


def read_live_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """What the live job has written so far; empty before the first landing."""
    rows = runs.read_if_exists(spark, f"{folder}/sink", landings.RATED_SCHEMA)
    return spark.createDataFrame([], landings.RATED_SCHEMA) if rows is None else rows


def stream_pending_records(spark: SparkSession, movie_source: str, rating_source: str,
                           folder: str, **source) -> DataFrame:
    """Run the pairing stream, then read its waiting records from the checkpoint."""
    stream_match_once(spark, movie_source, rating_source, folder, **source)
    return read_waiting(spark, folder).select("key", "side", "ts", "partition", "offset")


def read_waiting(spark: SparkSession, folder: str) -> DataFrame:
    """The waiting records after the last committed micro-batch of a job."""
    return ps.waiting_records(spark, f"{folder}/checkpoint")


def start_overdue_alerts(spark: SparkSession, movie_source: str, rating_source: str, folder: str,
                         trigger: dict[str, str | bool], limit: dt.timedelta = OVERDUE_AFTER,
                         **source) -> StreamingQuery:
    """Start the alert for records that wait too long; it appends each of them once under ``folder/sink``.

    It runs beside the pairing job, with a checkpoint of its own. The limit is part of that.
    """
    late = ps.overdue_records(log_stream(spark, movie_source, rating_source, **source), limit)
    return _append(late.select(*OVERDUE_SCHEMA.fieldNames()), folder, trigger)


def stream_overdue_records(spark: SparkSession, movie_source: str, rating_source: str,
                           folder: str, limit: dt.timedelta = OVERDUE_AFTER, **source) -> DataFrame:
    """All alerts for records that waited for the limit, once everything available has gone through."""
    start_overdue_alerts(spark, movie_source, rating_source, folder, NOW, limit, **source).awaitTermination()
    return spark.read.schema(OVERDUE_SCHEMA).parquet(f"{folder}/sink")


def _rebuild_day_table(spark: SparkSession, deltas: str, table: str) -> None:
    (spark.read.schema(DAILY_SCHEMA).parquet(deltas)
     .groupBy("day").agg(*[F.sum(c).cast("long").alias(c)
                           for c in ("pairs", "passed", "censored", "conflicts")])
     .write.mode("overwrite").parquet(table))


def stream_daily_match_stats(spark: SparkSession, movie_source: str, rating_source: str,
                             folder: str, **source) -> DataFrame:
    """Daily monitoring counts, updated after each micro-batch of the pairing stream.

    Each batch writes its own per-day counts under its batch id (a replayed
    batch overwrites its own counts), then the day table is rebuilt from all
    batches' counts, so the table is exactly-once across restarts.
    """
    deltas, table = f"{folder}/deltas", f"{folder}/table"

    def update(arr: DataFrame, batch_id: int) -> None:
        (pairing.daily_match_stats(arr).select(*DAILY_SCHEMA.fieldNames())
         .write.mode("overwrite").parquet(f"{deltas}/batch={batch_id}"))
        _rebuild_day_table(arr.sparkSession, deltas, table)

    arr = ps.arrivals(_without_headers(log_stream(spark, movie_source, rating_source, **source)))
    start(spark, arr.writeStream.foreachBatch(update), f"{folder}/checkpoint", NOW).awaitTermination()
    return spark.read.schema(DAILY_SCHEMA).parquet(table)


def classified_stream(spark: SparkSession, wire_source: str, registry: DataFrame, **source) -> DataFrame:
    """A stream of framed records with their status and decoded fields, copies included."""
    return wire.classify_frames(logs.read_stream(spark, wire_source, logs.WIRE_LOG_SCHEMA, **source),
                                registry, dedupe=False)


def _quarantined(frames: DataFrame) -> DataFrame:
    return frames.where(~F.col("status").isin("ok", "tombstone")).select(
        "topic", "partition", "offset", "ts", F.col("status").alias("reason"), "schema_id")


def stream_decode_records(spark: SparkSession, wire_source: str, registry: DataFrame,
                          folder: str, **source) -> DataFrame:
    """Decode frames as they arrive; bad frames go to a quarantine sink.

    Each micro-batch writes both outputs under its batch id, so a replayed
    batch replaces its own output and every record lands once.
    """
    stream = ps.first_deliveries(logs.read_stream(spark, wire_source, logs.WIRE_LOG_SCHEMA, **source), "topic")
    frames = wire.classify_frames(stream, registry, dedupe=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one pass over the micro-batch.
        batch.persist()
        try:
            good = batch.where(F.col("status").isin("ok", "tombstone"))
            wire.decoded_rows(good).write.mode("overwrite").parquet(f"{folder}/decoded/batch={batch_id}")
            _quarantined(batch).write.mode("overwrite").parquet(f"{folder}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    start(spark, frames.writeStream.foreachBatch(write), f"{folder}/checkpoint", NOW).awaitTermination()
    return spark.read.parquet(f"{folder}/decoded").drop("batch")


def framed_rated_movies(frames: DataFrame, registry: DataFrame) -> DataFrame:
    """The byte-level flagship over a stream of classified frames of both topics."""
    subject = wire.subject(wire.OUTPUT_TOPIC, wire.MOVIE_RECORD)
    schema_id, spec = avro.latest_schemas(registry, [subject])[subject]
    good = frames.where(F.col("topic").isin(wire.MOVIES_TOPIC, wire.RATINGS_TOPIC)
                        & F.col("status").isin("ok", "tombstone"))
    rated = pairing.pairs(ps.arrivals(wire.wire_records(good))).where(F.col("pair_score") > pairing.THRESHOLD)
    frame = avro.encode_record(schema_id, spec, {"title": F.col("pair_title"), "rating": F.col("pair_score")})
    return rated.select(F.col("key").cast("binary").alias("key"), frame.alias("value"),
                        "side", "partition", "offset", "ts", "headers")


def start_quarantine(frames: DataFrame, folder: str, trigger: dict[str, str | bool]) -> StreamingQuery:
    """Append the bad frames of a classified stream to ``folder/sink``, each once.

    A query of its own, so that it can fall behind or restart without the pairing.
    """
    bad = _without_headers(_quarantined(frames))
    return _append(ps.first_deliveries(bad, "topic").drop("headers"), folder, trigger)


def stream_wire_rated_movies(spark: SparkSession, wire_source: str, registry: DataFrame,
                             folder: str, **source) -> DataFrame:
    """Framed records in, framed rated movies out, bad frames to a side output."""
    frames = classified_stream(spark, wire_source, registry, **source)
    queries = [_append(framed_rated_movies(frames, registry), folder, NOW),
               start_quarantine(frames, f"{folder}/quarantine", NOW)]
    for query in queries:
        query.awaitTermination()
    return spark.read.schema(FRAMED_SCHEMA).parquet(f"{folder}/sink")
