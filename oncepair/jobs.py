"""Runnable jobs: each takes a session and the folder holding the landed tables.

Every function reads what it needs with declared schemas, runs one job from
``oncepair.plans`` or ``oncepair.streaming`` and returns the result as a
DataFrame. Jobs that write (output tables, waiting-record snapshots,
streaming checkpoints) do so under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncepair import session
from oncepair.operators import consume_once as co
from oncepair.plans import audits, expiry, landings, log_quality, pairing, quarantine, runs, wire
from oncepair.sources import logs
from oncepair.streaming import runs as streaming_runs
from oncepair.streaming import topics


def _logs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return logs.read_movie_log(spark, tables), logs.read_rating_log(spark, tables)


def _arrivals(spark: SparkSession, tables: str) -> DataFrame:
    return pairing.arrivals(*_logs(spark, tables))


# Reading the logs -------------------------------------------------------------

def scan_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Typed movie records, one per log position, keyless records and tombstones kept."""
    return logs.scan_movies(logs.read_movie_log(spark, tables))


def scan_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rating records, one per log position, keyless records and tombstones kept."""
    return logs.scan_ratings(logs.read_rating_log(spark, tables))


def drop_null_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The records of both logs that the pairing consumes: keyed, one per position."""
    recs = co.drop_null_keys(logs.log_records(*_logs(spark, tables)))
    return logs.distinct_positions(recs, ["side", "partition", "offset"]).select(
        "key", "side", "is_tombstone", "ts", "partition", "offset")


# Pairing -----------------------------------------------------------------------

def match_once(spark: SparkSession, tables: str) -> DataFrame:
    """Every consume-once pair: title, score, completing record, partner position.

    Tombstone conflicts are discarded, and counted in the metrics of ``pairing``.
    """
    return pairing.match_once(pairing.count_conflicts(_arrivals(spark, tables)))


def match_on_movie(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs completed by a movie arriving while a rating waited."""
    return pairing.match_on_movie(_arrivals(spark, tables))


def match_on_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs completed by a rating arriving while a movie waited."""
    return pairing.match_on_rating(_arrivals(spark, tables))


def merge_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs completed by movies and by ratings, as one bag union of two parts of one table."""
    matches = runs.write_table(spark, pairing.match_once(_arrivals(spark, tables)),
                               session.run_folder(spark, "merge_matches"))
    return pairing.merge_matches(pairing.completed_by(matches, logs.LEFT),
                                 pairing.completed_by(matches, logs.RIGHT))


def enrich_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Every matched movie with the score as its rating and the rating it came with."""
    return pairing.enrich_rating(_arrivals(spark, tables))


def carry_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Per pair, the completing record's ts and headers and the partner's position."""
    return pairing.carry_metadata(_arrivals(spark, tables))


def threshold_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Per pair, whether its score passes the strict threshold of 50."""
    return pairing.threshold_filter(_arrivals(spark, tables))


def censored_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Matched movies the threshold withholds (score 50 or below)."""
    return pairing.censored_movies(_arrivals(spark, tables))


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs passing at each threshold 0, 10, ..., 100, from one pass."""
    return pairing.threshold_sweep(_arrivals(spark, tables))


def rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The flagship job, discarding tombstone conflicts, written to an output table."""
    out = pairing.rated_movies(_arrivals(spark, tables), on_conflict="discard")
    return runs.write_table(spark, out, session.run_folder(spark, "rated_movies"))


def strict_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The flagship job in its default setting: fails at a tombstone conflict."""
    out = pairing.rated_movies(_arrivals(spark, tables), on_conflict="error")
    return runs.write_table(spark, out, session.run_folder(spark, "strict_rated_movies"))


def current_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Per key, the latest rated movie emitted and how many were emitted."""
    rated = pairing.rated_movies(_arrivals(spark, tables), on_conflict="discard")
    return pairing.current_rated_movies(rated)


def top_rated_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 keys with the most rated movies."""
    rated = pairing.rated_movies(_arrivals(spark, tables), on_conflict="discard")
    return pairing.top_rated_keys(rated)


# Waiting records and tombstones --------------------------------------------------

def pending_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every record still waiting for a partner: at most one per key."""
    return pairing.pending_records(_arrivals(spark, tables))


def pending_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Movies still waiting for a rating: the newest unmatched movie per key."""
    return pairing.pending_movies(_arrivals(spark, tables))


def pending_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Ratings still waiting for a movie: the newest unmatched rating per key."""
    return pairing.pending_ratings(_arrivals(spark, tables))


def oldest_pending(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 waiting records that have waited longest, ranked."""
    return pairing.oldest_pending(_arrivals(spark, tables))


def pending_backlog_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Waiting records counted by side and the UTC day they arrived."""
    return pairing.pending_backlog_by_day(_arrivals(spark, tables))


def pending_age_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Waiting records per side and age bucket at the logs' latest timestamp."""
    ml, rl = _logs(spark, tables)
    latest = (ml.select("ts").unionByName(rl.select("ts"))
              .agg(F.max(F.unix_micros("ts"))).first()[0])
    return pairing.pending_age_histogram(pairing.arrivals(ml, rl), latest)


def retract_tombstones(spark: SparkSession, tables: str) -> DataFrame:
    """What each keyed tombstone did: withdrew, nothing or conflict."""
    return pairing.retract_tombstones(_arrivals(spark, tables))


def tombstone_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Tombstones that met the other side's waiting record, with that record."""
    return pairing.tombstone_conflicts(_arrivals(spark, tables))


def record_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of both logs with what its arrival did, keyless ones included."""
    ml, rl = _logs(spark, tables)
    return pairing.record_outcomes(pairing.arrivals(ml, rl), ml, rl)


def key_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Every keyed record in its key's order, with the waiting record before and after it."""
    return audits.key_timeline(_arrivals(spark, tables))


def copies_across_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic, the log positions that land again in a later landing."""
    return audits.copies_across_batches(logs.read_landed_log(spark, tables))


def copartition_check(spark: SparkSession, tables: str) -> DataFrame:
    """Keys spread over partition numbers, and the pairs lost if partitions are kept apart."""
    return audits.copartition_check(logs.read_landed_log(spark, tables))


def outdated_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Published movies that a later score, withdrawal or title has overtaken."""
    return audits.outdated_rated_movies(_arrivals(spark, tables))


def missed_key_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Movie keys written in several ways, and the rated movies gained or lost through it."""
    return audits.missed_key_spellings(logs.log_records(*_logs(spark, tables)))


def outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Records per side, UTC day and arrival outcome."""
    ml, rl = _logs(spark, tables)
    return pairing.outcome_counts(pairing.record_outcomes(pairing.arrivals(ml, rl), ml, rl))


# Monitoring ------------------------------------------------------------------------

def match_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Per pair, how long the first record waited, in milliseconds."""
    return pairing.match_latency(_arrivals(spark, tables))


def match_latency_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate p50, p90 and p99 waiting time per completing side."""
    return pairing.match_latency_quantiles(pairing.match_latency(_arrivals(spark, tables)))


def daily_match_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day: pairs, passed, censored and tombstone conflicts."""
    return pairing.daily_match_stats(_arrivals(spark, tables))


def key_match_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per key with pairs: pairs, passed, first and last completion."""
    return pairing.key_match_counts(_arrivals(spark, tables))


def hot_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Per log, the 10 keys with the most records and their share."""
    return log_quality.hot_keys(*_logs(spark, tables))


def approx_hot_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Heavy-hitter keys per log from bounded-memory summaries."""
    return log_quality.approx_hot_keys(*_logs(spark, tables))


def approx_keys_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct keys per log and UTC day."""
    return log_quality.approx_keys_per_day(*_logs(spark, tables))


def movie_id_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Ratings whose movieId differs from the record key, by kind."""
    return log_quality.movie_id_mismatch(logs.read_rating_log(spark, tables))


def log_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of repeated, keyless, empty-key, tombstone, late and odd records."""
    return log_quality.log_quality_report(*_logs(spark, tables))


# Log order ------------------------------------------------------------------------

def interleave_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Every record with the running timestamp a log reader orders it by."""
    return log_quality.interleave_logs(*_logs(spark, tables))


def late_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records stamped earlier than a record appended before them."""
    return log_quality.late_records(*_logs(spark, tables))


def interleaved_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The flagship job in log-reader order (running timestamp per partition)."""
    ml, rl = _logs(spark, tables)
    arr = runs.interleaved_arrivals(ml, rl)
    return pairing.rated_movies(arr, on_conflict="discard")


# Runs that persist state ------------------------------------------------------------

def sink_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The flagship output appended idempotently to a keyed table, then retried."""
    return runs.sink_rated_movies(spark, *_logs(spark, tables),
                                  session.run_folder(spark, "sink_rated_movies"))


def resume_match_once(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs from three time slices, each resuming from the last one's waiting records."""
    return runs.resume_match_once(spark, *_logs(spark, tables),
                                  session.run_folder(spark, "resume_match_once"))


def resume_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The flagship job stopped at a cut and resumed from its waiting records."""
    return runs.resume_rated_movies(spark, *_logs(spark, tables),
                                    session.run_folder(spark, "resume_rated_movies"))


def daily_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The flagship job as one run per UTC day, carrying waiting records."""
    return runs.daily_rated_movies(spark, *_logs(spark, tables),
                                   session.run_folder(spark, "daily_rated_movies"))


def upsert_pending_store(spark: SparkSession, tables: str) -> DataFrame:
    """The waiting records kept as a keyed table, merged day by day."""
    return runs.upsert_pending_store(spark, *_logs(spark, tables),
                                     session.run_folder(spark, "upsert_pending_store"))


def run_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """The flagship job as one batch run per landing, with what each run did."""
    return landings.run_ledger(spark, tables, session.run_folder(spark, "run_ledger"))


def correct_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Changes that bring the output of late and reordered landings into timestamp order."""
    return landings.correct_rated_movies(spark, logs.read_landed_log(spark, tables),
                                         session.run_folder(spark, "correct_rated_movies"))


def expiry_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Rated movies lost or changed, against records held, if waiting records expired."""
    return expiry.expiry_sweep(spark, *_logs(spark, tables), session.run_folder(spark, "expiry_sweep"))


# Wire format --------------------------------------------------------------------------

def _wire(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return logs.read_wire_log(spark, tables), logs.read_schema_registry(spark, tables)


def decode_records(spark: SparkSession, tables: str) -> DataFrame:
    """Frames of both topics decoded by their writer schemas; bad frames quarantined."""
    return wire.decode_records(*_wire(spark, tables), on_bad_frame="quarantine")


def quarantine_bad_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Frames that cannot be decoded, with the reason."""
    return wire.quarantine_bad_frames(*_wire(spark, tables))


def frames_by_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Record counts per topic, decode status and schema id."""
    return wire.frames_by_schema(*_wire(spark, tables))


def encode_records(spark: SparkSession, tables: str) -> DataFrame:
    """Typed records of both logs framed under each topic's latest schema."""
    ml, rl = _logs(spark, tables)
    return wire.encode_records(ml, rl, logs.read_schema_registry(spark, tables))


def reencode_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Frames rewritten under the latest version of their subject."""
    return wire.reencode_frames(*_wire(spark, tables))


def wire_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The flagship job from framed records to framed rated movies, written out."""
    out = wire.wire_rated_movies(*_wire(spark, tables), on_bad_frame="quarantine")
    return runs.write_table(spark, out, session.run_folder(spark, "wire_rated_movies"))


def replay_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """The byte-level flagship while later schemas are unknown, then a replay of its quarantine."""
    return quarantine.replay_quarantine(spark, *_wire(spark, tables), session.run_folder(spark, "replay_quarantine"))


# Continuous jobs ------------------------------------------------------------------------

def _log_sources(tables: str) -> tuple[str, str]:
    return logs.table_path(tables, "movie_log"), logs.table_path(tables, "rating_log")


def stream_match_once(spark: SparkSession, tables: str) -> DataFrame:
    """Consume-once pairing on both logs read as streams, appended to a sink."""
    return streaming_runs.stream_match_once(
        spark, *_log_sources(tables), session.run_folder(spark, "stream_match_once"))


def stream_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The flagship job as a stream, rated movies appended as pairs complete."""
    return streaming_runs.stream_rated_movies(
        spark, *_log_sources(tables), session.run_folder(spark, "stream_rated_movies"))


def stream_record_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """What each record's arrival did, written with every micro-batch."""
    return streaming_runs.stream_record_outcomes(
        spark, *_log_sources(tables), session.run_folder(spark, "stream_record_outcomes"))


def stream_interleaved_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The flagship job as a stream in log-reader order."""
    return streaming_runs.stream_interleaved_rated_movies(
        spark, *_log_sources(tables), session.run_folder(spark, "stream_interleaved_rated_movies"))


def stream_pending_records(spark: SparkSession, tables: str) -> DataFrame:
    """The waiting records the pairing stream holds, read from its checkpoint."""
    return streaming_runs.stream_pending_records(
        spark, *_log_sources(tables), session.run_folder(spark, "stream_pending_records"))


def stream_overdue_records(spark: SparkSession, tables: str) -> DataFrame:
    """Movies and ratings that waited seven days for a partner, told while they still wait."""
    return streaming_runs.stream_overdue_records(
        spark, *_log_sources(tables), session.run_folder(spark, "stream_overdue_records"))


def stream_daily_match_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Daily monitoring counts updated after each micro-batch."""
    return streaming_runs.stream_daily_match_stats(
        spark, *_log_sources(tables), session.run_folder(spark, "stream_daily_match_stats"))


def stream_decode_records(spark: SparkSession, tables: str) -> DataFrame:
    """Frames decoded as they arrive, bad frames to a quarantine sink."""
    return streaming_runs.stream_decode_records(
        spark, logs.table_path(tables, "wire_log"), logs.read_schema_registry(spark, tables),
        session.run_folder(spark, "stream_decode_records"))


def stream_wire_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The byte-level flagship as a stream, bad frames to a side output."""
    return streaming_runs.stream_wire_rated_movies(
        spark, logs.table_path(tables, "wire_log"), logs.read_schema_registry(spark, tables),
        session.run_folder(spark, "stream_wire_rated_movies"))


def topic_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The broker job replayed from the landed copy of both topics."""
    return topics.topic_rated_movies(
        spark, logs.read_schema_registry(spark, tables),
        session.run_folder(spark, "topic_rated_movies"),
        landed_topics=logs.table_path(tables, "wire_log"))


__all__ = [name for name in dir() if not name.startswith("_")
           and name not in ("DataFrame", "SparkSession", "annotations", "co", "session",
                            "audits", "expiry", "landings", "log_quality", "pairing", "quarantine",
                            "runs", "wire", "logs", "F", "streaming_runs", "topics")]
