"""Removal of long lines that many documents share.

Lines are compared by key: white space at both ends removed and A to Z in lower
case. Every document gives each of its long keys once, as a hash; counting those
finds the keys that many documents have. Joined back to the lines' positions,
they tell what to drop, and each text is put together again from the positions
that are left. Only hashes and positions are grouped; a text moves at most once.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncepair.llm.saved import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"

# At most so many lines are joined as common ones, so their table is small. Any
# other line has at most one in so many of the matches, which fits one task.
COMMON_LINES = 10_000

# What `drop_repeated_lines` does to the documents, in DuckDB.
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (
    SELECT doc_id, line, place, keeper IS NOT NULL AND keeper <> doc_id AS dropped
    FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _long_key(line: Column, least_chars: int) -> Column:
    """128-bit hash of a line's key; null for a short one."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    # Where all is ASCII, the faster function does the same.
    lower = F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(
        F.translate(key, ascii_uppercase, ascii_lowercase))
    # The second hash starts from another state, so the two are independent.
    both = F.struct(F.xxhash64(lower).alias("one"), F.xxhash64(F.lit(1), lower).alias("two"))
    return F.when(F.char_length(key) >= least_chars, both)


def _shared_lines(docs: DataFrame, least_documents: int) -> DataFrame:
    """Each long line that enough documents have, how many do, and the largest id among them."""
    return (docs.select("doc_id", F.explode(F.array_distinct(F.array_compact("keys"))).alias("line"))
            .groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
            .where(F.col("documents") >= least_documents))


def _dropped_places(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Positions of the shared lines in every document but the one that keeps them."""
    total = shared.agg(F.sum("documents")).first()[0] or 0
    is_common = F.col("documents") > total // COMMON_LINES
    common, others = F.broadcast(shared.where(is_common)), shared.where(~is_common)
    places = docs.select("doc_id", "row", F.posexplode("keys").alias("place", "line")).where("line is not null")
    found = places.join(common, "line").unionByName(
        places.join(common, "line", "left_anti").join(others, "line"))
    return (found.where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("row").agg(F.collect_set("place").alias("dropped")))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_documents: int = 5) -> DataFrame:
    """Columns doc_id, text, n_lines and n_dropped: every document without repeated lines.

    Lines end at a line feed. A line whose key has `least_chars` characters or
    more and occurs in `least_documents` documents or more is dropped everywhere
    but in the document with the largest id, which keeps all its copies. Other
    lines stay as they are and in place. `n_lines` counts the lines before.

    A null or empty text is one empty line. Every row is a document of its own:
    repeated rows are counted and returned as often as they occur, and rows that
    share the largest id all keep the line. A null id is smaller than any other.
    Further columns are left out, and an empty table gives an empty one.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    docs = docs.select("doc_id", "text", row.alias("row"))
    keys = F.transform(_lines(F.col("text")), lambda line: _long_key(line, least_chars))
    hashed = saved(docs.select("doc_id", "row", keys.alias("keys")), "line_keys")
    dropped = _dropped_places(hashed, saved(_shared_lines(hashed, least_documents), "shared_lines"))
    # The lines are split before the join, so that they can be picked by position after it.
    split = docs.select("doc_id", "row", _lines(F.col("text")).alias("lines")).join(dropped, "row", "left")
    none = F.array().cast("array<int>")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", none))
    return split.select(
        "doc_id", F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(places)).cast("long").alias("n_dropped"))
