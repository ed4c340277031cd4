"""Reference SQL (DuckDB dialect) for the log validation reports."""

_SIDED = """
WITH sided AS (
    SELECT 'L' AS side, key, ts, "partition", "offset", value IS NULL AS is_tombstone,
           value.rating IS NOT NULL AS arrived_rated, FALSE AS mismatch, FALSE AS out_of_range
    FROM movie_log
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
    UNION ALL
    SELECT 'R', key, ts, "partition", "offset", value IS NULL, FALSE,
           key IS NOT NULL AND value IS NOT NULL AND value.movieId <> key,
           value.score < 0 OR value.score > 100
    FROM rating_log
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
ordered AS (
    SELECT *,
           max(ts) OVER (PARTITION BY side, "partition" ORDER BY "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS order_ts,
           max(ts) OVER (PARTITION BY side, "partition" ORDER BY "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_ts
    FROM sided
)
"""

INTERLEAVE_LOGS_SQL = _SIDED + """
SELECT side, "partition", "offset", key, ts, order_ts FROM ordered
"""

LATE_RECORDS_SQL = _SIDED + """
SELECT side, "partition", "offset", key, ts, max_earlier_ts,
       CAST((epoch_us(max_earlier_ts) - epoch_us(ts)) // 1000 AS BIGINT) AS lateness_ms
FROM ordered WHERE ts < max_earlier_ts
"""

HOT_KEYS_SQL = _SIDED + """,
counts AS (SELECT side, key, count(*) AS records FROM sided WHERE key IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY records DESC, key)
                      AS INTEGER) AS rank,
           key, records,
           CAST(records AS DOUBLE) / sum(records) OVER (PARTITION BY side) AS share
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""

MOVIE_ID_MISMATCH_SQL = """
SELECT "partition", "offset", key, value.movieId AS movie_id, ts,
       CASE WHEN value.movieId = '' THEN 'empty'
            WHEN lower(value.movieId) = lower(key) THEN 'case_only'
            ELSE 'other' END AS kind
FROM rating_log
WHERE key IS NOT NULL AND value IS NOT NULL AND value.movieId <> key
QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
"""

LOG_QUALITY_REPORT_SQL = _SIDED + """,
rows_per_side AS (
    SELECT 'L' AS side, count(*) AS n FROM movie_log
    UNION ALL SELECT 'R', count(*) FROM rating_log
),
flags AS (
    SELECT side,
           count(*) AS n_distinct,
           count(*) FILTER (WHERE key IS NULL) AS null_key,
           count(*) FILTER (WHERE key = '') AS empty_key,
           count(*) FILTER (WHERE is_tombstone) AS tombstone,
           count(*) FILTER (WHERE ts < max_earlier_ts) AS late,
           count(*) FILTER (WHERE arrived_rated) AS arrived_rated,
           count(*) FILTER (WHERE mismatch) AS movie_id_mismatch,
           count(*) FILTER (WHERE out_of_range) AS score_out_of_range
    FROM ordered GROUP BY side
),
report AS (
    SELECT f.side, 'repeated_row' AS rule, r.n - f.n_distinct AS records
    FROM flags f JOIN rows_per_side r USING (side)
    UNION ALL SELECT side, 'null_key', null_key FROM flags
    UNION ALL SELECT side, 'empty_key', empty_key FROM flags
    UNION ALL SELECT side, 'tombstone', tombstone FROM flags
    UNION ALL SELECT side, 'late', late FROM flags
    UNION ALL SELECT side, 'arrived_rated', arrived_rated FROM flags WHERE side = 'L'
    UNION ALL SELECT side, 'movie_id_mismatch', movie_id_mismatch FROM flags WHERE side = 'R'
    UNION ALL SELECT side, 'score_out_of_range', score_out_of_range FROM flags WHERE side = 'R'
)
SELECT side, rule, CAST(records AS BIGINT) AS records FROM report
"""
