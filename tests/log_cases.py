"""Small movie and rating logs written as lists of arrivals."""

from __future__ import annotations

import datetime as dt

from oncepair.sources import logs

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def build_logs(spark, cases: dict[str, list[str]], headers=None):
    """Movie and rating logs from compact arrival lists, one key per case.

    ``M:a`` is a movie titled a, ``M:a/99`` one that arrives rated 99,
    ``R:80`` a rating of 80, ``M:-`` and ``R:-`` tombstones. The n-th
    arrival of a case has ts T0 + n seconds and offset n; partitions are
    numbered by case.
    """
    movies, ratings = [], []
    for p, (key, arrivals) in enumerate(cases.items()):
        for n, a in enumerate(arrivals, start=1):
            side, _, payload = a.partition(":")
            ts = T0 + dt.timedelta(seconds=n)
            hdr = headers(key, n) if headers else [("seq", str(n).encode())]
            if side == "M":
                if payload == "-":
                    value = None
                else:
                    title, _, rated = payload.partition("/")
                    value = (title, int(rated) if rated else None)
                movies.append((key, value, ts, p, n, hdr))
            else:
                value = None if payload == "-" else (key, int(payload))
                ratings.append((key, value, ts, p, n, hdr))
    ml = spark.createDataFrame(movies, logs.MOVIE_LOG_SCHEMA)
    rl = spark.createDataFrame(ratings, logs.RATING_LOG_SCHEMA)
    return ml, rl
