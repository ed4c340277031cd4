"""Jobs between raw framed broker records and typed rows.

The schema registry holds one row per registered schema. Spark knows the
table's size and broadcasts it to the frames when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncepair.functions import avro
from oncepair.operators import consume_once as co
from oncepair.plans import pairing
from oncepair.sources import logs

MOVIES_TOPIC = "movies"
RATINGS_TOPIC = "ratings"
OUTPUT_TOPIC = "rated_movies"
MOVIE_RECORD = "catalog.model.Movie"
RATING_RECORD = "catalog.model.Rating"


def subject(topic: str, record: str) -> str:
    """Registry subject of a topic and record full name."""
    return f"{topic}-{record}"


def _registry_specs(registry: DataFrame) -> DataFrame:
    """Schema id and field spec per registered schema."""
    return registry.select(F.col("schema_id").alias("_sid"),
                           avro.field_spec(F.col("schema_json")).alias("_spec"))


def classify_frames(wire_log: DataFrame, registry: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each distinct record with its frame status and decoded fields.

    Adds ``schema_id``, ``status`` ('ok', 'tombstone' or a bad-frame reason)
    and the reader fields ``title``, ``rating``, ``movie_id``, ``score``.
    Without ``dedupe``, copies are kept (a stream removes them downstream).
    """
    recs = wire_log
    if dedupe:
        recs = logs.distinct_positions(wire_log, ["topic", "partition", "offset"])
    recs = (recs.withColumn("schema_id", avro.frame_schema_id(F.col("value")))
            .withColumn("_problem", avro.header_problem(F.col("value"))))
    recs = recs.join(_registry_specs(registry), F.col("schema_id") == F.col("_sid"), "left")
    body = F.when(F.col("_problem").isNull() & F.col("_spec").isNotNull(),
                  F.expr(f"substring(value, {avro.HEADER_BYTES + 1})"))
    # Marked non-deterministic so that filters on the status are not pushed
    # below it, which would run the decoder once per filter and projection.
    recs = recs.withColumn("_dec", avro.decode_bodies.asNondeterministic()(
        body, F.col("_spec")))
    status = (F.when(F.col("value").isNull(), F.lit("tombstone"))
              .when(F.col("_problem").isNotNull(), F.col("_problem"))
              .when(F.col("_spec").isNull(), F.lit(avro.UNKNOWN_SCHEMA))
              .when(~F.col("_dec.ok"), F.lit(avro.TRUNCATED))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    return (recs.withColumn("status", status)
            .withColumn("title", F.when(ok, F.col("_dec.title")))
            .withColumn("rating", F.when(ok, F.col("_dec.rating")))
            .withColumn("movie_id", F.when(ok, F.col("_dec.movie_id")))
            .withColumn("score", F.when(ok, F.col("_dec.score")))
            .withColumn("other_fields", F.when(ok, F.col("_dec.other_fields")))
            .drop("_problem", "_sid", "_spec", "_dec"))


def _good(frames: DataFrame, on_bad_frame: str) -> DataFrame:
    """Records that decode; a bad frame fails the run unless quarantined."""
    if on_bad_frame not in ("error", "quarantine"):
        raise ValueError(f"on_bad_frame must be 'error' or 'quarantine', not {on_bad_frame!r}")
    good = F.col("status").isin("ok", "tombstone")
    if on_bad_frame == "quarantine":
        return frames.where(good)
    err = F.raise_error(F.concat(F.lit("bad frame ("), F.col("status"), F.lit(") in topic "),
                                 F.col("topic"), F.lit(" partition "),
                                 F.col("partition").cast("string"), F.lit(" offset "),
                                 F.col("offset").cast("string"))).cast("boolean")
    return frames.where(F.when(~good, err).otherwise(F.lit(True)))


def decode_records(wire_log: DataFrame, registry: DataFrame,
                   on_bad_frame: str = "error") -> DataFrame:
    """Typed rows of both topics, each decoded by the writer schema its frame names."""
    return decoded_rows(_good(classify_frames(wire_log, registry), on_bad_frame))


def decoded_rows(frames: DataFrame) -> DataFrame:
    """Classified good frames in the typed-record columns."""
    return frames.select(
        "topic", "partition", "offset", "ts",
        F.col("key").cast("string").alias("key"),
        F.col("value").isNull().alias("is_tombstone"),
        "schema_id", "title", "rating", "movie_id", "score", "headers")


def quarantine_bad_frames(wire_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Records whose frame cannot be decoded, with the reason."""
    return (classify_frames(wire_log, registry)
            .where(~F.col("status").isin("ok", "tombstone"))
            .select("topic", "partition", "offset", "ts",
                    F.col("status").alias("reason"), "schema_id"))


def frames_by_schema(wire_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Record counts per topic, decode status and schema id."""
    return (classify_frames(wire_log, registry)
            .groupBy("topic", "status", "schema_id")
            .agg(F.count(F.lit(1)).alias("records")))


def _encode(values: dict[str, Column], schema: tuple[int, str]) -> Column:
    sid, spec = schema
    return avro.encode_record(sid, spec, values)


def encode_records(movie_log: DataFrame, rating_log: DataFrame,
                   registry: DataFrame) -> DataFrame:
    """Typed records of both logs as frames under each topic's latest schema."""
    latest = avro.latest_schemas(registry, [subject(MOVIES_TOPIC, MOVIE_RECORD),
                                            subject(RATINGS_TOPIC, RATING_RECORD)])
    movie_frame = _encode({"title": F.col("value.title"), "rating": F.col("value.rating")},
                          latest[subject(MOVIES_TOPIC, MOVIE_RECORD)])
    rating_frame = _encode({"movieId": F.col("value.movieId"), "score": F.col("value.score")},
                           latest[subject(RATINGS_TOPIC, RATING_RECORD)])

    def framed(df: DataFrame, topic: str, frame: Column) -> DataFrame:
        return logs.distinct_positions(df).select(
            F.lit(topic).alias("topic"), "partition", "offset",
            F.encode(F.col("key"), "UTF-8").alias("key"),
            F.when(F.col("value").isNotNull(), frame).alias("value"),
            "ts", "headers")

    return framed(movie_log, MOVIES_TOPIC, movie_frame).unionByName(
        framed(rating_log, RATINGS_TOPIC, rating_frame))


def _with_other_fields(values: dict[str, Column], spec: str) -> dict[str, Column]:
    """Add the target schema's other fields, by name, from the decoded extras."""
    out = dict(values)
    for name, kind, _ in avro.parse_spec(spec):
        if name not in out:
            out[name] = F.col("other_fields")[name].cast(kind)
    return out


def reencode_frames(wire_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Frames rewritten under the latest version of their subject; current ones stay as they are."""
    subjects = {MOVIES_TOPIC: subject(MOVIES_TOPIC, MOVIE_RECORD),
                RATINGS_TOPIC: subject(RATINGS_TOPIC, RATING_RECORD)}
    latest = avro.latest_schemas(registry, list(subjects.values()))
    frames = classify_frames(wire_log, registry).where(F.col("status").isin("ok", "tombstone"))
    m_id, m_spec = latest[subjects[MOVIES_TOPIC]]
    r_id, r_spec = latest[subjects[RATINGS_TOPIC]]
    is_movie = F.col("topic") == MOVIES_TOPIC
    m_frame = avro.encode_record(m_id, m_spec, _with_other_fields(
        {"title": F.col("title"), "rating": F.col("rating")}, m_spec))
    r_frame = avro.encode_record(r_id, r_spec, _with_other_fields(
        {"movieId": F.col("movie_id"), "score": F.col("score")}, r_spec))
    tomb = F.col("value").isNull()
    new_id = F.when(is_movie, F.lit(m_id)).otherwise(F.lit(r_id))
    return frames.select(
        "topic", "partition", "offset", "key",
        F.when(~tomb, F.when(F.col("schema_id") == new_id, F.col("value"))
               .when(is_movie, m_frame).otherwise(r_frame)).alias("value"),
        F.when(~tomb, F.col("schema_id")).alias("old_schema_id"),
        F.when(~tomb, new_id).cast("int").alias("new_schema_id"))


def wire_records(frames: DataFrame) -> DataFrame:
    """Decoded frames as pairing records: movies side L, ratings side R."""
    is_movie = F.col("topic") == MOVIES_TOPIC
    return frames.select(
        F.col("key").cast("string").alias("key"),
        F.col("key").alias("key_bytes"),
        F.when(is_movie, F.lit(logs.LEFT)).otherwise(F.lit(logs.RIGHT)).alias("side"),
        F.col("value").isNull().alias("is_tombstone"),
        "title", "rating", "movie_id", "score", "ts", "partition", "offset", "headers")


def wire_rated_movies(wire_log: DataFrame, registry: DataFrame,
                      on_bad_frame: str = "error", threshold: int = pairing.THRESHOLD,
                      **engine) -> DataFrame:
    """The flagship job from framed records to framed rated movies."""
    out_schema = avro.latest_schemas(registry, [subject(OUTPUT_TOPIC, MOVIE_RECORD)])
    # Copies of a frame share key and timestamp, so the engine drops them in its
    # own key shuffle; no separate de-duplication shuffle is needed.
    frames = _good(classify_frames(wire_log, registry, dedupe=False).where(
        F.col("topic").isin(MOVIES_TOPIC, RATINGS_TOPIC)), on_bad_frame)
    arr = co.annotate_arrivals(wire_records(frames), **engine)
    rated = pairing.pairs(arr).where(F.col("pair_score") > threshold)
    frame = _encode({"title": F.col("pair_title"), "rating": F.col("pair_score")},
                    out_schema[subject(OUTPUT_TOPIC, MOVIE_RECORD)])
    return rated.select(F.col("key_bytes").alias("key"), frame.alias("value"),
                        "side", "partition", "offset", "ts", "headers")
