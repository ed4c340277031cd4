"""The flagship job on framed records, with a quarantine that later runs take up again.

A frame whose schema is not registered yet cannot be decoded. It waits in quarantine,
bytes and all. Once its schema is known, a replay decodes it and pairs it after
everything that earlier runs handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncepair.plans import pairing, runs, wire
from oncepair.sources import logs


def read_quarantine(spark: SparkSession, folder: str, run: int) -> DataFrame:
    """Frames that were left undecoded after a run, with the reason."""
    frames = runs.read_if_exists(spark, f"{folder}/frames/run={run}/is_bad=true")
    if frames is None:
        return spark.createDataFrame([], logs.WIRE_LOG_SCHEMA).selectExpr("*", "'' AS reason", "0 AS schema_id")
    return frames.select(*logs.WIRE_LOG_SCHEMA.names, F.col("status").alias("reason"), "schema_id")


def pair_frames(spark: SparkSession, frames: DataFrame, registry: DataFrame, folder: str, run: int,
                threshold: int = pairing.THRESHOLD, **engine) -> None:
    """Decode frames, pair them after what run ``run - 1`` left waiting, and quarantine the rest.

    Everything is written under the run's own number: its frames, its waiting records
    and its part of the output table. So a run that failed midway is simply started again.
    """
    path = f"{folder}/frames/run={run}"
    classified = wire.classify_frames(frames, registry)
    (classified.withColumn("is_bad", ~F.col("status").isin("ok", "tombstone"))
     .write.mode("overwrite").partitionBy("is_bad").parquet(path))
    good = runs.read_if_exists(spark, f"{path}/is_bad=false")
    if good is None:
        good = classified.limit(0)
    records = wire.wire_records(good.where(F.col("topic").isin(wire.MOVIES_TOPIC, wire.RATINGS_TOPIC)))
    waiting = runs.waiting_of(spark, f"{folder}/steps/run={run - 1}") if run > 1 else None
    arr, _ = runs.run_step(spark, records, waiting, f"{folder}/steps/run={run}", carried_first=True, **engine)
    topic = F.when(F.col("side") == logs.LEFT, wire.MOVIES_TOPIC).otherwise(wire.RATINGS_TOPIC)
    (pairing.rated_movies(arr, threshold, on_conflict="discard")
     # A string keeps the bytes it was made of, so this gives the key as it was stored.
     .select(topic.alias("topic"), "partition", "offset", "ts", F.col("key").cast("binary").alias("key"),
             "title", "rating", "headers")
     .write.mode("overwrite").parquet(f"{folder}/output/run={run}"))


def replay(spark: SparkSession, registry: DataFrame, folder: str, run: int, **engine) -> None:
    """Take up the quarantine of run ``run - 1`` with the schemas known by now.

    Frames that decode leave the quarantine and are paired; the others stay, with
    the reason that now holds. The output of earlier runs is not touched.
    """
    pair_frames(spark, read_quarantine(spark, folder, run - 1).drop("reason", "schema_id"),
                registry, folder, run, **engine)


def replay_quarantine(spark: SparkSession, wire_log: DataFrame, registry: DataFrame, folder: str,
                      known_versions: int = 1, **engine) -> DataFrame:
    """Run the job while only the first versions of all schemas are known, then replay with all.

    Returns the output table: rated movies with the run that completed them.
    """
    pair_frames(spark, wire_log, registry.where(F.col("version") <= known_versions), folder, 1, **engine)
    replay(spark, registry, folder, 2, **engine)
    return read_output(spark, folder)


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    """The rated movies of all runs."""
    return spark.read.parquet(f"{folder}/output").select(
        F.col("run").cast("int"), "topic", "partition", "offset", "ts", "key", "title", "rating", "headers")
