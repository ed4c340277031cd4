"""Reports for people who debug a disputed pair, size state or plan a migration."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncepair.operators import consume_once as co
from oncepair.plans import pairing
from oncepair.sources import logs


def key_timeline(arr: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every record of the keys (all by default) with what waited before and after it."""
    if keys is not None:
        arr = arr.where(F.col("key").isin(keys))
    waited = F.col("outcome").isin(co.PAIRED, co.REPLACED, co.WITHDREW, co.CONFLICT)
    waits = F.col("outcome").isin(co.STORED, co.REPLACED)
    place = ("side", "partition", "offset")
    return arr.select(
        "key", F.col("seq").alias("step"), *place, "ts", "is_tombstone", "title", "score",
        *(F.when(waited, F.col(f"prev_{c}")).alias(f"before_{c}") for c in place),
        *(F.when(waits, F.col(c)).alias(f"after_{c}") for c in place))


def copies_across_batches(landed_log: DataFrame) -> DataFrame:
    """Per topic, how many log positions land again, and how many landings later."""
    positions = (landed_log.groupBy("topic", "partition", "offset")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      (F.max("landing") - F.min("landing")).alias("gap")))
    return positions.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("rows") > 1).alias("repeated"),
        F.count_if(F.col("gap") > 0).alias("across"),
        F.max("gap").cast("long").alias("longest_gap"))


def copartition_check(landed_log: DataFrame, threshold: int = pairing.THRESHOLD) -> DataFrame:
    """Keys in several partition numbers, with their rated movies under two rules.

    ``rated`` counts pairs when a key's records meet wherever they lie, and
    ``source_rated`` when only those of the same partition number do, as in a
    system that keeps its waiting records per partition.
    """
    records = co.drop_null_keys(logs.first_landings(logs.landed_records(landed_log)))

    def rated(recs: DataFrame, name: str) -> DataFrame:
        arr = co.annotate_arrivals(recs, order_by=["landing", *co.DEFAULT_ORDER],
                                   carry=["title", "score", "own_key"], dedupe_positions=None)
        return (pairing.pairs(arr).where(F.col("pair_score") > threshold)
                .groupBy(F.col("own_key").alias("key")).agg(F.count(F.lit(1)).alias(name)))

    named = records.withColumn("own_key", F.col("key"))
    apart = named.withColumn("key", F.concat_ws(":", "partition", "key"))
    spread = (records.groupBy("key").agg(F.count_distinct("partition").alias("partitions"))
              .where("partitions > 1"))
    return (spread.join(rated(named, "rated"), "key", "left")
            .join(rated(apart, "source_rated"), "key", "left")
            .na.fill(0, ["rated", "source_rated"]))


def outdated_rated_movies(arr: DataFrame, threshold: int = pairing.THRESHOLD) -> DataFrame:
    """Keys whose latest published movie no longer stands as it was published.

    The output only gains rows, so a consumer keeps a key's last one. It is
    outdated when a later pair was `censored` by its score, when the movie was
    `withdrawn` by a tombstone, or when it was `retitled` since. One aggregation
    over the arrivals, combined map-side.
    """
    place = F.struct(*co.DEFAULT_ORDER)
    paired, is_movie = F.col("outcome") == co.PAIRED, F.col("side") == logs.LEFT
    pair = F.struct(place.alias("place"), pairing.pair_title().alias("title"),
                    pairing.pair_score().alias("rating"), "ts")
    last = (arr.groupBy("key").agg(
        F.max_by(pair, F.when(paired & (pairing.pair_score() > threshold), place)).alias("published"),
        F.max_by(pair, F.when(paired, place)).alias("pair"),
        F.max_by(F.struct("is_tombstone", "title"), F.when(is_movie, place)).alias("movie"))
        .where("published is not null"))
    withdrawn = F.col("movie.is_tombstone")
    return (last.select(
        "key", "published.title", "published.rating", "published.ts",
        (F.col("pair.place") > F.col("published.place")).alias("censored"), withdrawn.alias("withdrawn"),
        (~withdrawn & ~F.col("movie.title").eqNullSafe(F.col("published.title"))).alias("retitled"),
        F.col("pair.rating").alias("last_score"), F.col("movie.title").alias("last_title"))
        .where("censored or withdrawn or retitled"))


# White space that a key may have at its ends by mistake, the no-break space included.
KEY_PADDING = "\t\n\x0b\x0c\r \u00a0"

# Parts in which the records of one key are looked up.
KEY_PARTS = 8


def folded_key(key: str = "key") -> Column:
    """A key without outer white space and with A to Z in lower case."""
    return F.translate(F.btrim(key, F.lit(KEY_PADDING)), ascii_uppercase, ascii_lowercase)


def records_of(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The records whose `folded_key` is among the keys.

    Each key is looked up in several parts, so a frequent one is spread over tasks.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1)))
    return (keyed.withColumn("part", F.pmod(F.xxhash64("offset"), F.lit(KEY_PARTS)).cast("int"))
            .join(keys.select("folded_key", part.alias("part")), ["folded_key", "part"], "left_semi")
            .drop("part"))


def missed_key_spellings(records: DataFrame) -> DataFrame:
    """Keys that are written in several ways, with their rated movies as matched and as if written alike.

    `records` are those of both logs. Only records of such keys are paired again.
    """
    keyed = co.drop_null_keys(records).withColumn("folded_key", folded_key())
    spellings = (keyed.groupBy("folded_key").agg(F.count_distinct("key").alias("spellings"))
                 .where("spellings > 1"))
    several = records_of(keyed, spellings)

    def rated(own: DataFrame, name: str) -> DataFrame:
        rows = pairing.rated_movies(co.annotate_arrivals(own), on_conflict="discard")
        return rows.groupBy(folded_key().alias("folded_key")).agg(F.count("*").alias(name))

    exact = rated(several.drop("folded_key"), "rated")
    alike = rated(several.drop("key").withColumnRenamed("folded_key", "key"), "folded_rated")
    return (spellings.join(exact, "folded_key", "left").join(alike, "folded_key", "left")
            .fillna(0, ["rated", "folded_rated"]))
