"""Reference SQL (DuckDB dialect) for the pairing jobs, over ``movie_log`` and ``rating_log``.

It states the pairing differently from the Spark engine: a recursive query
walks each key's records one at a time and carries the waiting record's
position, exactly as a stream processor with a key-value store would. Tests
compare the Spark jobs with these queries on the same tables.
"""

# Records of both logs, one per position, as pairing records.
LOG_RECORDS_SQL = """
movie AS (
    SELECT key, 'L' AS side, value IS NULL AS is_tombstone, value.title AS title,
           value.rating AS rating, CAST(NULL AS VARCHAR) AS movie_id,
           CAST(NULL AS INTEGER) AS score, ts, "partition", "offset", headers
    FROM movie_log
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
rating AS (
    SELECT key, 'R' AS side, value IS NULL AS is_tombstone, CAST(NULL AS VARCHAR) AS title,
           CAST(NULL AS INTEGER) AS rating, value.movieId AS movie_id,
           value.score AS score, ts, "partition", "offset", headers
    FROM rating_log
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
records AS (SELECT * FROM movie UNION ALL SELECT * FROM rating),
ordered AS (SELECT *, ts AS order_ts FROM records),"""

# The walk: records numbered per key in processing order; the recursive part
# carries the waiting record's number along each key. ``{records}`` must
# define ``records`` and ``ordered`` (records with the column ``order_ts``
# first in the processing order); ``{order}`` is the rest of the order.
WALK_TEMPLATE = """
WITH RECURSIVE
{records}
keyed AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY order_ts, {order}) AS rn
    FROM ordered WHERE key IS NOT NULL
),
walk(key, rn, before_rn, before_side, after_rn, after_side) AS (
    SELECT key, rn, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
           CASE WHEN is_tombstone THEN NULL ELSE rn END,
           CASE WHEN is_tombstone THEN NULL ELSE side END
    FROM keyed WHERE rn = 1
    UNION ALL
    SELECT r.key, r.rn, w.after_rn, w.after_side,
           CASE WHEN r.is_tombstone THEN NULL
                WHEN w.after_rn IS NOT NULL AND w.after_side <> r.side THEN NULL
                ELSE r.rn END,
           CASE WHEN r.is_tombstone THEN NULL
                WHEN w.after_rn IS NOT NULL AND w.after_side <> r.side THEN NULL
                ELSE r.side END
    FROM walk w JOIN keyed r ON r.key = w.key AND r.rn = w.rn + 1
),
arrivals AS (
    SELECT k.*,
           CASE WHEN NOT k.is_tombstone AND w.before_rn IS NOT NULL AND w.before_side <> k.side
                    THEN 'paired'
                WHEN NOT k.is_tombstone AND w.before_rn IS NOT NULL THEN 'replaced'
                WHEN NOT k.is_tombstone THEN 'stored'
                WHEN w.before_rn IS NOT NULL AND w.before_side <> k.side THEN 'conflict'
                WHEN w.before_rn IS NOT NULL THEN 'withdrew'
                ELSE 'nothing' END AS outcome,
           w.after_rn IS NOT NULL AND k.rn = max(k.rn) OVER (PARTITION BY k.key) AS waits_at_end,
           p.side AS p_side, p."partition" AS p_partition, p."offset" AS p_offset,
           p.ts AS p_ts, p.title AS p_title, p.rating AS p_rating, p.score AS p_score
    FROM keyed k
    JOIN walk w ON w.key = k.key AND w.rn = k.rn
    LEFT JOIN keyed p ON p.key = k.key AND p.rn = w.before_rn
),
pairs AS (
    SELECT *,
           CASE WHEN side = 'L' THEN title ELSE p_title END AS pair_title,
           CASE WHEN side = 'L' THEN p_score ELSE score END AS pair_score,
           CASE WHEN side = 'L' THEN rating ELSE p_rating END AS pair_arrived_rating
    FROM arrivals WHERE outcome = 'paired'
),
pending AS (SELECT * FROM arrivals WHERE waits_at_end)
"""

ARRIVALS_CTE = WALK_TEMPLATE.format(records=LOG_RECORDS_SQL,
                                    order='side, "offset", "partition"')

SCAN_MOVIES_SQL = """
SELECT key, value.title AS title, value.rating AS rating, value IS NULL AS is_tombstone,
       ts, "partition", "offset", headers
FROM movie_log
QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
"""

SCAN_RATINGS_SQL = """
SELECT key, value.movieId AS movie_id, value.score AS score, value IS NULL AS is_tombstone,
       ts, "partition", "offset", headers
FROM rating_log
QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
"""

MATCH_ONCE_SQL = ARRIVALS_CTE + """
SELECT key, pair_title AS title, pair_score AS score, side, "partition", "offset", ts,
       p_partition AS partner_partition, p_offset AS partner_offset
FROM pairs
"""

DROP_NULL_KEYS_SQL = ARRIVALS_CTE + """
SELECT key, side, is_tombstone, ts, "partition", "offset" FROM records WHERE key IS NOT NULL
"""

MATCH_ON_MOVIE_SQL = ARRIVALS_CTE + """
SELECT key, pair_title AS title, pair_score AS score, "partition", "offset", ts,
       p_partition AS partner_partition, p_offset AS partner_offset
FROM pairs WHERE side = 'L'
"""

MATCH_ON_RATING_SQL = ARRIVALS_CTE + """
SELECT key, pair_title AS title, pair_score AS score, "partition", "offset", ts,
       p_partition AS partner_partition, p_offset AS partner_offset
FROM pairs WHERE side = 'R'
"""

ENRICH_RATING_SQL = ARRIVALS_CTE + """
SELECT key, pair_title AS title, pair_score AS rating, pair_arrived_rating AS arrived_rating,
       side, "partition", "offset"
FROM pairs
"""

CARRY_METADATA_SQL = ARRIVALS_CTE + """
SELECT side, "partition", "offset", ts, headers, p_side AS partner_side,
       p_partition AS partner_partition, p_offset AS partner_offset, p_ts AS partner_ts
FROM pairs
"""

THRESHOLD_FILTER_SQL = ARRIVALS_CTE + """
SELECT key, side, "partition", "offset", pair_score AS score, pair_score > 50 AS passed
FROM pairs
"""

RATED_MOVIES_SQL = ARRIVALS_CTE + """
SELECT key, pair_title AS title, pair_score AS rating, side, ts, "partition", "offset", headers
FROM pairs WHERE pair_score > 50
"""

CENSORED_MOVIES_SQL = ARRIVALS_CTE + """
SELECT key, pair_title AS title, pair_score AS rating, side, "partition", "offset", ts
FROM pairs WHERE pair_score <= 50
"""

THRESHOLD_SWEEP_SQL = ARRIVALS_CTE + """
SELECT CAST(t.threshold AS INTEGER) AS threshold,
       CAST(count(p.pair_score) AS BIGINT) AS passing
FROM (SELECT unnest(range(0, 101, 10)) AS threshold) t
LEFT JOIN pairs p ON p.pair_score > t.threshold
GROUP BY t.threshold
"""

CURRENT_RATED_MOVIES_SQL = ARRIVALS_CTE + """,
rated AS (SELECT * FROM pairs WHERE pair_score > 50)
SELECT key, arg_max(pair_title, (ts, side, "offset", "partition")) AS title,
       arg_max(pair_score, (ts, side, "offset", "partition")) AS rating,
       max(ts) AS ts, count(*) AS emitted
FROM rated GROUP BY key
"""

TOP_RATED_KEYS_SQL = ARRIVALS_CTE + """,
counted AS (SELECT key, count(*) AS rated FROM pairs WHERE pair_score > 50 GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY rated DESC, key) AS INTEGER) AS rank, key, rated
FROM counted ORDER BY rated DESC, key LIMIT 20
"""

PENDING_RECORDS_SQL = ARRIVALS_CTE + """
SELECT key, side, ts, "partition", "offset" FROM pending
"""

# A record's wait ends with its key's next record, or goes on to the latest timestamp of both logs.
OVERDUE_RECORDS_SQL = ARRIVALS_CTE + """
SELECT side, "partition", "offset", key, ts, due_ts FROM (
    SELECT *, ts + INTERVAL 7 DAY AS due_ts, lead(ts) OVER (PARTITION BY key ORDER BY rn) AS next_ts
    FROM arrivals
) WHERE outcome IN ('stored', 'replaced')
    AND coalesce(next_ts, (SELECT max(ts) FROM records)) >= due_ts
"""

PENDING_MOVIES_SQL = ARRIVALS_CTE + """
SELECT key, title, rating, ts, "partition", "offset" FROM pending WHERE side = 'L'
"""

PENDING_RATINGS_SQL = ARRIVALS_CTE + """
SELECT key, movie_id, score, ts, "partition", "offset" FROM pending WHERE side = 'R'
"""

OLDEST_PENDING_SQL = ARRIVALS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ts, side, "partition", "offset") AS INTEGER) AS rank,
       key, side, ts, "partition", "offset"
FROM pending ORDER BY ts, side, "partition", "offset" LIMIT 100
"""

PENDING_BACKLOG_BY_DAY_SQL = ARRIVALS_CTE + """
SELECT side, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS waiting
FROM pending GROUP BY ALL
"""

PENDING_AGE_HISTOGRAM_SQL = ARRIVALS_CTE + """,
latest AS (SELECT max(ts) AS as_of FROM records),
aged AS (
    SELECT side, ts, epoch(as_of) - epoch(ts) AS age
    FROM pending, latest
)
SELECT side,
       CASE WHEN age < 3600 THEN 'under_1h' WHEN age < 86400 THEN '1h_to_1d'
            WHEN age < 604800 THEN '1d_to_7d' ELSE '7d_or_more' END AS bucket,
       count(*) AS waiting, min(ts) AS oldest_ts
FROM aged GROUP BY ALL
"""

RETRACT_TOMBSTONES_SQL = ARRIVALS_CTE + """
SELECT side, "partition", "offset", key, ts, outcome FROM arrivals WHERE is_tombstone
"""

TOMBSTONE_CONFLICTS_SQL = ARRIVALS_CTE + """
SELECT key, side, "partition", "offset", ts, p_partition AS dropped_partition,
       p_offset AS dropped_offset, p_ts AS dropped_ts
FROM arrivals WHERE outcome = 'conflict'
"""

RECORD_OUTCOMES_SQL = ARRIVALS_CTE + """
SELECT side, "partition", "offset", key, ts, outcome FROM arrivals
UNION ALL
SELECT side, "partition", "offset", key, ts, 'no_key' FROM records WHERE key IS NULL
"""

OUTCOME_COUNTS_SQL = ARRIVALS_CTE + """,
outcomes AS (
    SELECT side, ts, outcome FROM arrivals
    UNION ALL
    SELECT side, ts, 'no_key' FROM records WHERE key IS NULL
)
SELECT side, CAST(timezone('UTC', ts) AS DATE) AS day, outcome, count(*) AS records
FROM outcomes GROUP BY ALL
"""

MATCH_LATENCY_SQL = ARRIVALS_CTE + """
SELECT side, "partition", "offset", key,
       CAST((epoch_us(ts) - epoch_us(p_ts)) // 1000 AS BIGINT) AS waited_ms
FROM pairs
"""

DAILY_MATCH_STATS_SQL = ARRIVALS_CTE + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       count(*) FILTER (WHERE outcome = 'paired') AS pairs,
       count(*) FILTER (WHERE outcome = 'paired' AND
                        (CASE WHEN side = 'L' THEN p_score ELSE score END) > 50) AS passed,
       count(*) FILTER (WHERE outcome = 'paired' AND
                        (CASE WHEN side = 'L' THEN p_score ELSE score END) <= 50) AS censored,
       count(*) FILTER (WHERE outcome = 'conflict') AS conflicts
FROM arrivals WHERE outcome IN ('paired', 'conflict')
GROUP BY ALL
"""

KEY_MATCH_COUNTS_SQL = ARRIVALS_CTE + """
SELECT key, count(*) AS pairs, count(*) FILTER (WHERE pair_score > 50) AS passed,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM pairs GROUP BY key
"""

RESUME_MATCH_ONCE_SQL = ARRIVALS_CTE + """
SELECT key, pair_title AS title, pair_score AS score, side, "partition", "offset", ts,
       p_partition AS partner_partition, p_offset AS partner_offset,
       CASE WHEN ts < TIMESTAMPTZ '2026-02-10 00:00:00+00' THEN 1
            WHEN ts < TIMESTAMPTZ '2026-02-20 00:00:00+00' THEN 2 ELSE 3 END AS run
FROM pairs
"""

RESUME_RATED_MOVIES_SQL = ARRIVALS_CTE + """
SELECT key, pair_title AS title, pair_score AS rating, side, ts, "partition", "offset", headers,
       CASE WHEN ts < TIMESTAMPTZ '2026-02-15 00:00:00+00' THEN 1 ELSE 2 END AS run
FROM pairs WHERE pair_score > 50
"""

DAILY_RATED_MOVIES_SQL = ARRIVALS_CTE + """
SELECT key, pair_title AS title, pair_score AS rating, side, ts, "partition", "offset", headers,
       CAST(timezone('UTC', ts) AS DATE) AS run_date
FROM pairs WHERE pair_score > 50
"""

# The interleaved variant orders each key by the running timestamp of the
# record's log partition instead of its own timestamp.
INTERLEAVED_RATED_MOVIES_SQL = WALK_TEMPLATE.format(
    records=LOG_RECORDS_SQL.replace(
        "ordered AS (SELECT *, ts AS order_ts FROM records),",
        """ordered AS (
    SELECT *, max(ts) OVER (PARTITION BY side, "partition" ORDER BY "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS order_ts
    FROM records
),"""),
    order='side, "offset", "partition"') + """
SELECT key, pair_title AS title, pair_score AS rating, side, ts, "partition", "offset", headers
FROM pairs WHERE pair_score > 50
"""
