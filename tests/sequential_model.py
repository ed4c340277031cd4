"""A plain, one-record-at-a-time model of consume-once pairing.

It walks each key's records in order and keeps the single waiting record in a
dict, the way a stream processor with a key-value store would. Tests compare
the Spark jobs with it.
"""

from __future__ import annotations

from collections import defaultdict


def walk(records, order_key, conflicts="discard"):
    """Return (outcomes, pairs, pending).

    ``records`` are dicts with key, side, is_tombstone and whatever else the
    caller wants back. ``outcomes`` maps id(record) to its outcome; ``pairs``
    lists (completing, waiting) records; ``pending`` maps key to the waiting
    record at the end.
    """
    by_key = defaultdict(list)
    outcomes = {}
    for r in records:
        if r["key"] is None:
            outcomes[id(r)] = "no_key"
            continue
        by_key[r["key"]].append(r)
    pairs = []
    pending = {}
    for key, rows in by_key.items():
        rows.sort(key=order_key)
        waiting = None
        for r in rows:
            if not r["is_tombstone"]:
                if waiting is not None and waiting["side"] != r["side"]:
                    outcomes[id(r)] = "paired"
                    pairs.append((r, waiting))
                    waiting = None
                else:
                    outcomes[id(r)] = "replaced" if waiting is not None else "stored"
                    waiting = r
            else:
                if waiting is None:
                    outcomes[id(r)] = "nothing"
                elif waiting["side"] == r["side"]:
                    outcomes[id(r)] = "withdrew"
                else:
                    if conflicts == "error":
                        raise RuntimeError("tombstone conflict")
                    outcomes[id(r)] = "conflict"
                waiting = None
        if waiting is not None:
            pending[key] = waiting
    return outcomes, pairs, pending


def default_order(r):
    return (r["ts"], r["side"], r["offset"], r["partition"])
