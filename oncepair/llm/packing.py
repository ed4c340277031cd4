"""Packing documents into fixed-length training sequences of a steady mixture.

The documents of each source form a queue of tokens. Deficit round-robin visits
all queues once a round, and a round fills a sequence: a source may send its
share of the round's tokens, and what rounding keeps from it, or lends it, is
settled in later rounds. After r rounds a source has thus sent r times its
share, rounded; so any task can work out any round from the sources' totals
alone, and no state passes between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncepair.llm.saved import saved
from oncepair.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
# What a task holds at a time besides the batch it was given.
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 1_000
_MOST_CELLS = 500_000


class Rounds:
    """What each source sends in each round."""

    def __init__(self, tokens: list[int], length: int):
        self.tokens = np.array(tokens, dtype=np.int64)
        self.total = int(self.tokens.sum())
        self.length = length
        # The largest source makes up for the others' rounding, so it must send
        # more in a round than they can be off; with many sources, a round
        # therefore fills several sequences.
        self.largest = int(self.tokens.argmax())
        least = (len(tokens) + 1) * self.total / int(self.tokens.max())
        self.round = length * int(np.ceil(least / length))
        # The last round takes what is left, so it is the longest.
        self.rounds = max(1, self.total // self.round)
        self.share = self.round * (self.tokens / self.total)

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each source has sent before each of these rounds."""
        sent = np.floor(rounds[:, None] * self.share + 0.5).astype(np.int64)
        sent = np.minimum(sent, self.tokens)
        sent[:, self.largest] += rounds * self.round - sent.sum(axis=1)
        sent[rounds >= self.rounds] = self.tokens
        return sent

    def round_of(self, source: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The round that sends the token at each place of a source's queue."""
        found = np.clip((place / self.share[source]).astype(np.int64), 0, self.rounds - 1)
        # What all sources have sent is worked out for a few rounds at a time.
        step = max(1, _MOST_CELLS // len(self.tokens))
        for i in range(0, len(found), step):
            part, own, at = found[i:i + step], source[i:i + step], place[i:i + step]
            every = np.arange(len(part))
            while (early := self.sent(part)[every, own] > at).any():
                part -= early
            while (late := self.sent(part + 1)[every, own] <= at).any():
                part += late
        return found

    def pieces(self, source: np.ndarray, start: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut stretches of the queues into pieces: stretch, start in it, length and place among all tokens."""
        first = self.round_of(source, start)
        count = self.round_of(source, start + tokens - 1) - first + 1
        which = np.repeat(np.arange(len(source)), count)
        turn = first[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        place, begin, end = (np.empty(len(which), np.int64) for _ in range(3))
        step = max(1, _MOST_CELLS // len(self.tokens))
        for i in range(0, len(which), step):
            part = slice(i, i + step)
            own, every = source[which[part]], np.arange(len(which[part]))
            before, after = self.sent(turn[part]), self.sent(turn[part] + 1)
            ahead = np.cumsum(after - before, axis=1)[every, own] - (after - before)[every, own]
            begin[part] = np.maximum(start[which[part]], before[every, own])
            end[part] = np.minimum((start + tokens)[which[part]], after[every, own])
            place[part] = turn[part] * self.round + ahead + begin[part] - before[every, own]
        # A source's turn may run over the end of a sequence.
        count = np.where(end > begin, (place + end - begin - 1) // self.length - place // self.length + 1, 0)
        again = np.repeat(np.arange(len(which)), count)
        nth = np.arange(len(again)) - np.repeat(np.cumsum(count) - count, count)
        left = np.maximum(place[again], (place[again] // self.length + nth) * self.length)
        right = np.minimum((place + end - begin)[again], (left // self.length + 1) * self.length)
        which = which[again]
        return which, left - place[again] + begin[again] - start[which], right - left, left


def _tokenize(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Columns doc_id, source, part, start (tokens of the source before it in the part), tokens, ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, sent = encoder(ranks_path), TaskContext.get().partitionId(), {}
        end = np.array([END_ID], "<u4").tobytes()

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            names = ["doc_id", "source", "part", "start", "tokens", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        rows, held = [], 0
        for doc_id, source, text in (row for b in batches for row in zip(*b.columns)):
            source, ids = source.as_py(), words.encode(text.as_py() or "") + end
            start, held = sent.get(source, 0), held + len(ids)
            rows.append((doc_id.as_py(), source, part, start, len(ids) // 4, ids))
            sent[source] = start + len(ids) // 4
            if held > _BATCH_BYTES:
                yield batch(rows)
                rows, held = [], 0
        if rows:
            yield batch(rows)

    return docs.mapInArrow(encode, "doc_id long, source string, part int, start long, tokens long, ids binary")


def pack(docs: DataFrame, ranks_path: str, length: int = SEQUENCE_TOKENS, doc_id: str = "doc_id",
         text: str = "text", source: str = "source") -> DataFrame:
    """Pack whole documents into sequences of `length` tokens.

    One row for each piece of a document that lies in one sequence: doc_id,
    start (its document's tokens before it), length, ids (unsigned 32-bit
    numbers, little-endian), doc_tokens, sequence_id, offset (place in the
    sequence, without gaps). Every document ends with the id 1; a null or empty
    text is that id alone. Only the last sequence may be shorter. Each sequence
    has every source in proportion to all its tokens, to the token; with more
    sources than fit, groups of consecutive sequences do. A null source is a
    source of its own, and repeated rows are packed each time. `ranks_path` is a
    vocabulary file that all executors can open.
    """
    spark = docs.sparkSession
    tokenized = saved(_tokenize(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text")),
        ranks_path), "tokens")
    parts = saved(tokenized.groupBy("source", "part").agg(F.sum("tokens").alias("sum")), "token_parts")
    totals = parts.groupBy("source").agg(F.sum("sum").alias("sum")).collect()
    kind = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
            "sequence_id long, offset long")
    if not totals:
        return spark.createDataFrame([], kind)
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    number = {r["source"]: i for i, r in enumerate(totals)}
    rounds = Rounds([r["sum"] for r in totals], length)

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = saved(parts.select(F.col("source").alias("of"), F.col("part").alias("in"),
                               F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("base")), "token_bases")
    queued = tokenized.join(bases, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _BATCH_ROWS) for b in batches for i in range(0, b.num_rows, _BATCH_ROWS)):
            doc, start, tokens, ids = (batch.column(i) for i in (0, 2, 3, 4))
            own = np.array([number[s] for s in batch.column(1).to_pylist()])
            which, first, size, place = rounds.pieces(own, start.to_numpy(), tokens.to_numpy())
            # The pieces follow each other as the ids do, so these are cut by offsets alone.
            bounds = np.concatenate([[0], np.cumsum(size) * 4]).astype(np.int64)
            bytes_ = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [
                None, pa.py_buffer(bounds), pa.py_buffer(b"".join(ids.to_pylist()))])
            yield pa.RecordBatch.from_arrays([
                doc.take(pa.array(which)), pa.array(first), pa.array(size), bytes_.cast(pa.binary()),
                tokens.take(pa.array(which)), pa.array(place // length), pa.array(place % length)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return queued.select("doc_id", "source", (F.col("start") + F.col("base")).alias("start"),
                         "tokens", "ids").mapInArrow(cut, kind)
