"""oncepair: consume-once pairing of two keyed record logs on Spark.

Two logs share a key space. Per key, records are taken in a fixed order; a
record pairs with the partner waiting under its key, or becomes the waiting
record itself. Each record is used at most once and the newest unmatched
record wins. The flagship job pairs movies with ratings, copies the score into
the movie and keeps movies rated above a threshold.

Layout:

* ``sources``   -- declared schemas, log readers, position de-duplication.
* ``operators``  -- the pairing engine and the log-order operators.
* ``functions``  -- column-level helpers: Avro framing, zig-zag varints.
* ``plans``      -- the batch jobs, each a function of DataFrames or paths.
* ``streaming``  -- the continuous forms of the jobs.
"""

__all__ = ["session"]
