"""Secrets in texts: fixed patterns, and formats learned from what they find.

The patterns find credentials by their names or prefixes. Their matches are
labelled examples from which one automaton for each kind is inferred, and
others from ordinary strings. Every other string in the texts that is as long
as a format's is then scored: if an automaton of credentials makes it far
likelier than the ordinary one does, it has the format of a credential and is a
secret too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import or_
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncepair.llm.automata import Automaton
from oncepair.llm.saved import saved

KINDS = ("assign", "access", "hex")
LEARNED = "format"
EXAMPLES_PER_KIND = 500
LONGEST_EXAMPLE = 100
# Values that the patterns find have so many characters at least.
LEAST_LENGTH = 6
# Strings from this length on are scored for every format, shorter ones only for formats as short.
LONG = 16
_MOST_KEPT = 200_000
# How much likelier (as a logarithm) a credential must be than an ordinary string,
# besides what its automaton may be off at each character with so few examples.
MARGIN = 7.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_RUN = r"[A-Za-z0-9+/_.=-]{%d,}"
# Names and values in a run, with the equals signs that fill up a value at its end.
_PART = re.compile(r"[^=]+(?:=+$)?")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")


def find(text: str, least: int = LONG) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of all matches, then of what other strings are left, with an empty kind.

    The others have `least` characters or more, which may be up to LONG.
    """
    found, lower = [], text.lower()
    if any(name in lower for name in _NAMES):
        found = [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_LENGTH]
    taken = [(start, end) for _, start, end, _ in found]
    others = []
    for run in re.finditer(_RUN % least, text):
        begin, end = run.span()
        # Matches of both patterns are made of the same characters as these runs.
        own = [(kind, begin + m.start(), begin + m.end(), m[0])
               for kind, pattern in (("access", _ACCESS), ("hex", _HEX)) for m in pattern.finditer(run[0])
               ] if end - begin >= LONG else []
        found += own
        cuts = [(a, b) for a, b in taken if a < end and begin < b] + [x[1:3] for x in own]
        for a, b in [*sorted(cuts), (end, end)]:
            if a - begin >= least:
                others.append(("", begin, a, text[begin:a]))
            begin = max(begin, b)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]))) + others


def _examples(docs: DataFrame) -> dict[str, list[str]]:
    """At most EXAMPLES_PER_KIND different values of each kind, the same in every run.

    Ordinary strings are of kind `long` or `short`. Those with the smallest
    checksums are taken, so each task has to send no more than that.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen: dict[str, dict[str, int]] = {}
        highest: dict[str, int] = {}
        for text in (t for batch in batches for t in batch.column(0)):
            for kind, start, end, value in find(text.as_py() or "", LEAST_LENGTH):
                kind = kind or ("long" if end - start >= LONG else "short")
                if len(value) > LONGEST_EXAMPLE or (rank := crc32(value.encode())) > highest.get(kind, rank):
                    continue
                values = chosen.setdefault(kind, {})
                values[value] = rank
                if len(values) >= 2 * EXAMPLES_PER_KIND:
                    best = sorted(values.items(), key=lambda x: (x[1], x[0]))[:EXAMPLES_PER_KIND]
                    chosen[kind], highest[kind] = dict(best), best[-1][1]
        rows = [(kind, value) for kind, values in chosen.items() for value in values]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)],
                                         ["kind", "value"])

    found = saved(docs.select("text").mapInArrow(choose, "kind string, value string").distinct()
                  .withColumn("rank", F.crc32(F.col("value").cast("binary")))
                  .withColumn("bits", F.length(F.bin("rank"))), "examples")
    # Each further bit of the checksums about doubles the values. As many bits as needed are taken, and the
    # few values beyond EXAMPLES_PER_KIND go below, so no task has to rank all values of a kind.
    values, bits = Counter(), {}
    for row in found.groupBy("kind", "bits").count().orderBy("kind", "bits").collect():
        if values[row["kind"]] < EXAMPLES_PER_KIND:
            values[row["kind"]] += row["count"]
            bits[row["kind"]] = row["bits"]
    fits = [(F.col("kind") == kind) & (F.col("bits") <= most) for kind, most in bits.items()]
    examples: dict[str, list[str]] = {}
    for row in sorted(found.where(reduce(or_, fits, F.lit(False))).collect(), key=lambda r: (r["rank"], r["value"])):
        if len(chosen := examples.setdefault(row["kind"], [])) < EXAMPLES_PER_KIND:
            chosen.append(row["value"])
    return examples


class Formats(dict):
    """Whether strings have a learned format, worked out at first sight and kept while there is room."""

    def __init__(self, examples: dict[str, list[str]]):
        super().__init__()
        self.ordinary = {kind: Automaton(examples.get(kind, [])) for kind in ("long", "short")}
        self.learned = [(Automaton(values), min(LONG, *map(len, values)))
                        for kind, values in sorted(examples.items()) if kind in KINDS]
        self.least = min((least for _, least in self.learned), default=LONG)

    def __missing__(self, value: str) -> bool:
        usual = self.ordinary["long" if len(value) >= LONG else "short"].log_likelihood(value) + MARGIN
        fits = any(len(value) >= least and a.log_likelihood(value) > usual + len(value) * a.error
                   for a, least in self.learned)
        if len(value) <= LONGEST_EXAMPLE:
            if len(self) >= _MOST_KEPT:
                self.clear()
            self[value] = fits
        return fits

    def spans(self, start: int, value: str) -> list[tuple[int, int]]:
        """Where a string that starts there has a learned format: as a whole, or else in parts between equals signs."""
        if self[value]:
            return [(start, start + len(value))]
        parts = _PART.finditer(value) if "=" in value else ()
        return [(start + m.start(), start + m.end()) for m in parts if len(m[0]) >= self.least and self[m[0]]]


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id and secrets: kind, start and end (exclusive, in characters) of each.

    Kinds are those of the patterns and `format` for learned formats. Secrets
    are ordered by start, then by kind. Those of different kinds may overlap,
    but learned ones never overlap others. A null or empty text has none, and
    repeated rows are scanned each time. The fewer different values of a kind the
    whole table has, the clearer others must have its format. The texts are read
    twice, first for examples.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    formats = Formats(_examples(docs))
    order = (*KINDS, LEARNED)

    def secrets(content: str) -> list[dict]:
        spans = []
        for kind, start, end, value in find(content, formats.least):
            spans += [(start, order.index(kind), end)] if kind else [
                (a, order.index(LEARNED), b) for a, b in formats.spans(start, value)]
        return [{"kind": order[no], "start": start, "end": end} for start, no, end in sorted(spans)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [secrets(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(search, f"doc_id {ids}, secrets array<struct<kind: string, start: int, end: int>>")
