"""Declared schemas and readers for the landed record logs.

Every log row sits in the envelope of a broker record: key, value, ts,
partition, offset, headers. A null ``value`` is a tombstone. Schemas are
declared here and never inferred, so a drifted file fails fast instead of
silently changing types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADERS_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

MOVIE_TYPE = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("rating", T.IntegerType()),
])

RATING_TYPE = T.StructType([
    T.StructField("movieId", T.StringType()),
    T.StructField("score", T.IntegerType()),
])


def _envelope(value_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", value_type),
        T.StructField("ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("headers", HEADERS_TYPE),
    ])


MOVIE_LOG_SCHEMA = _envelope(MOVIE_TYPE)
RATING_LOG_SCHEMA = _envelope(RATING_TYPE)

WIRE_LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("headers", HEADERS_TYPE),
])

LANDED_LOG_SCHEMA = T.StructType([
    T.StructField("landing", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StructType([*MOVIE_TYPE.fields, *RATING_TYPE.fields])),
    T.StructField("ts", T.TimestampType()),
    T.StructField("headers", HEADERS_TYPE),
])

SCHEMA_REGISTRY_SCHEMA = T.StructType([
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_json", T.StringType()),
])

# Side tags: the movie log is the left side and sorts first on ties.
LEFT = "L"
RIGHT = "R"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               schema: T.StructType, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table with its declared schema, batch or stream."""
    path = table_path(base, name)
    if streaming:
        return read_stream(spark, path, schema, max_files_per_trigger)
    return spark.read.schema(schema).parquet(path)


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream from its earliest file.

    The table may be one Parquet file or a folder of part files. A file stream
    does not take a single file's path, but it takes a pattern, and one that
    matches only the table's own name covers both.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}/[{name[0]}]{name[1:]}")


def read_movie_log(spark: SparkSession, base: str, streaming: bool = False) -> DataFrame:
    return read_table(spark, base, "movie_log", MOVIE_LOG_SCHEMA, streaming)


def read_rating_log(spark: SparkSession, base: str, streaming: bool = False) -> DataFrame:
    return read_table(spark, base, "rating_log", RATING_LOG_SCHEMA, streaming)


def read_wire_log(spark: SparkSession, base: str, streaming: bool = False) -> DataFrame:
    return read_table(spark, base, "wire_log", WIRE_LOG_SCHEMA, streaming)


def read_landed_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_log", LANDED_LOG_SCHEMA)


def read_schema_registry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "schema_registry", SCHEMA_REGISTRY_SCHEMA)


def distinct_positions(df: DataFrame, position: list[str] | None = None) -> DataFrame:
    """One row per log position.

    Rows equal in their position are copies of one record, so any one of
    them stands for it. This shuffles on the position; the pairing engine
    removes copies inside its own key shuffle instead (see
    ``operators.consume_once``).
    """
    return df.dropDuplicates(position or ["partition", "offset"])


def movie_records(movie_log: DataFrame) -> DataFrame:
    """Movie log rows as pairing records: side L, flat payload columns."""
    return movie_log.select(
        "key",
        F.lit(LEFT).alias("side"),
        F.col("value").isNull().alias("is_tombstone"),
        F.col("value.title").alias("title"),
        F.col("value.rating").alias("rating"),
        F.lit(None).cast("string").alias("movie_id"),
        F.lit(None).cast("int").alias("score"),
        "ts", "partition", "offset", "headers",
    )


def rating_records(rating_log: DataFrame) -> DataFrame:
    """Rating log rows as pairing records: side R, flat payload columns."""
    return rating_log.select(
        "key",
        F.lit(RIGHT).alias("side"),
        F.col("value").isNull().alias("is_tombstone"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("int").alias("rating"),
        F.col("value.movieId").alias("movie_id"),
        F.col("value.score").alias("score"),
        "ts", "partition", "offset", "headers",
    )


def log_records(movie_log: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Both logs as one DataFrame of tagged records (bag union)."""
    return movie_records(movie_log).unionByName(rating_records(rating_log))


def landed_records(landed_log: DataFrame) -> DataFrame:
    """Rows of both topics as pairing records, with the landing that delivered them."""
    value = F.col("value")
    return landed_log.select(
        "key", F.when(F.col("topic") == "movies", F.lit(LEFT)).otherwise(F.lit(RIGHT)).alias("side"),
        value.isNull().alias("is_tombstone"), value["title"].alias("title"), value["rating"].alias("rating"),
        value["movieId"].alias("movie_id"), value["score"].alias("score"),
        "ts", "partition", "offset", "headers", "landing")


def first_landings(records: DataFrame) -> DataFrame:
    """One row per log position, with the values of its earliest landing."""
    place = ["side", "partition", "offset"]
    # The position never changes between landings, but any other column may.
    rest = F.struct(*[c for c in records.columns if c not in place])
    return (records.groupBy(*place).agg(F.min_by(rest, "landing").alias("_first"))
            .select(*place, "_first.*").select(*records.columns))


def scan_movies(movie_log: DataFrame) -> DataFrame:
    """Typed movie records, one row per log position, tombstones and keyless kept."""
    return distinct_positions(movie_log).select(
        "key",
        F.col("value.title").alias("title"),
        F.col("value.rating").alias("rating"),
        F.col("value").isNull().alias("is_tombstone"),
        "ts", "partition", "offset", "headers",
    )


def scan_ratings(rating_log: DataFrame) -> DataFrame:
    """Typed rating records, one row per log position, tombstones and keyless kept."""
    return distinct_positions(rating_log).select(
        "key",
        F.col("value.movieId").alias("movie_id"),
        F.col("value.score").alias("score"),
        F.col("value").isNull().alias("is_tombstone"),
        "ts", "partition", "offset", "headers",
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
