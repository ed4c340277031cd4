"""Fingerprints that tell how much of two texts is alike.

A text's features are 64-byte windows that are unlikely to be in other texts by
chance. How unlikely is told by entropy: over all documents, some levels of
entropy within a window are common and others rare. Where a window stays the
rarest among its neighbours for long enough, it is selected. Selected windows go
into Bloom filters of a fixed size, a new one whenever the last is full, and two
texts are as alike as the bits that their filters share beyond chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 64
LEVELS = 600
# Windows below this entropy (runs of one or two characters) are never selected first.
PLAIN_LEVEL = 150
# Share of its neighbourhoods in which a selected window is the rarest.
POPULAR = 0.25
FILTER_BITS, HASHES, FEATURES_PER_FILTER = 1024, 5, 64
FILTER_HEX = FILTER_BITS // 4
ROWS_PER_RANGE, MOST_RANGES = 500, 10_000
# Shorter texts have too few windows of their own.
SHORT_TEXT = 4 * WINDOW
_BLOCK = 1 << 20
_LEVEL_BLOCK, _PLACE_BITS = 1 << 16, 17

_COUNTS = np.arange(WINDOW + 1)
# Steps of k * log2(k), in whole numbers so that sums are exact.
_STEPS = np.diff(np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 2**20).astype(np.int64), prepend=0)
_FACTORS = np.random.default_rng(5).integers(0, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _block_levels(data: np.ndarray) -> np.ndarray:
    count = len(data) - WINDOW + 1
    here = np.arange(len(data), dtype=np.int32)
    place = np.sort(data.astype(np.int32) << _PLACE_BITS | here)  # equal bytes follow each other
    # How often a byte comes again, or came before, within a window's length.
    again, before = np.ones((2, len(data)), np.uint8)
    for step in range(1, WINDOW):
        near = place[step:] - place[:-step] < WINDOW
        if not near.any():
            break
        again[:-step] += near
        before[step:] += near
    order = place & (1 << _PLACE_BITS) - 1
    later, earlier = np.empty((2, len(data)), np.uint8)
    later[order], earlier[order] = again, before
    sums = np.empty(count, np.int64)
    sums[0] = _STEPS.cumsum()[np.bincount(data[:WINDOW])].sum()
    sums[1:] = _STEPS[earlier[WINDOW:]] - _STEPS[later[:count - 1]]
    return np.round(LEVELS - np.cumsum(sums) * (LEVELS / (6 * 2**20 * WINDOW))).astype(np.int16)


def entropy_levels(data: bytes) -> np.ndarray:
    """Entropy of the bytes in every window, from 0 to LEVELS for 0 to 6 bits."""
    blocks = [_block_levels(block) for block in _blocks(data, _LEVEL_BLOCK, WINDOW - 1)]
    return np.concatenate(blocks) if len(blocks) > 1 else blocks[0]


def _blocks(data: bytes, size: int, overlap: int) -> Iterator[np.ndarray]:
    for start in range(0, max(1, len(data) - overlap), size):
        yield np.frombuffer(data[start:start + size + overlap], np.uint8)


def with_levels(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Each text with the entropy levels of its windows.

    Short texts get zero bytes in front, which give a window that ends at each
    of their bytes. Texts are laid end to end first, as one long array takes far
    less time than many short ones.
    """
    padded = [text if len(text) >= SHORT_TEXT else bytes(WINDOW - 1) + text for text in texts]
    levels: list[np.ndarray] = [np.empty(0, np.int16)] * len(texts)
    for short in (True, False):
        own = [i for i, text in enumerate(texts) if text and (len(text) < SHORT_TEXT) == short]
        found, start = entropy_levels(b"".join(padded[i] for i in own)) if own else None, 0
        for i in own:
            levels[i] = found[start:start + len(padded[i]) - WINDOW + 1]
            start += len(padded[i])
    return zip(padded, levels)


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each level, the rarest first and plain windows last."""
    order = np.lexsort((np.arange(len(counts)), counts, np.arange(len(counts)) < PLAIN_LEVEL))
    ranks = np.empty(len(counts), np.int32)
    ranks[order] = np.arange(len(counts))
    return ranks


def features(data: bytes, levels: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows in order; in short texts, fewer neighbours are compared."""
    found = [np.empty(0, np.uint64)]
    for start in range(0, len(levels), _BLOCK):
        own = levels[start:start + _BLOCK + WINDOW - 1]
        least, width = ranks[own] << 21 | np.arange(len(own), dtype=np.int32), 1
        while 2 * width <= min(WINDOW, len(own) // 4):
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        # The first of the rarest neighbours never moves back, so equal ones are in a row.
        least &= (1 << 21) - 1
        ends = np.append(np.flatnonzero(np.diff(least)), len(least) - 1)
        chosen = least[ends[np.diff(ends, prepend=-1) >= width * POPULAR]]
        block = np.frombuffer(data, np.uint8)[start:start + len(own) + WINDOW - 1]
        content = block[chosen[:, None] + np.arange(WINDOW)].astype(np.uint64)
        found.append((content * _FACTORS).sum(axis=1, dtype=np.uint64))
    hashes = np.concatenate(found)
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(29))


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """Chained Bloom filters of each text's features, one row of bytes each; at least one."""
    return [_chained_filters(features(data, levels, ranks)) for data, levels in with_levels(texts)]


def _chained_filters(hashes: np.ndarray) -> np.ndarray:
    filters = np.zeros((max(1, -(-len(hashes) // FEATURES_PER_FILTER)), FILTER_BITS), bool)
    for i in range(HASHES):
        bit = (hashes >> np.uint64(10 * i)) % np.uint64(FILTER_BITS)
        filters[np.arange(len(hashes)) // FEATURES_PER_FILTER, bit.astype(np.int64)] = True
    return np.packbits(filters, axis=1)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """From 0 to 1: how well the filters of the shorter fingerprint are matched by the other's."""
    if len(one) > len(other):
        one, other = other, one
    one, other = one.view(np.uint64), other.view(np.uint64)
    bits, other_bits = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (one, other))
    if not bits.sum() or not other_bits.sum():
        return float(bits.sum() == other_bits.sum())
    best = np.zeros(len(one))
    for i, row in enumerate(one):
        shared = np.bitwise_count(other & row).sum(axis=1, dtype=np.int64)
        chance = bits[i] * other_bits / FILTER_BITS
        room = np.maximum(np.minimum(bits[i], other_bits) - chance, 1e-9)
        best[i] = np.clip((shared - chance) / room, 0, 1).max()
    return float((best * bits).sum() / bits.sum())


def _chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Lists of texts with about _BLOCK bytes each."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= _BLOCK:
            yield held
            held, size = [], 0
    yield held


def corpus_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rarity ranks of entropy levels over all windows of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS + 1, np.int64)
        for texts in _chunks(value.as_py() or b"" for batch in batches for value in batch.column(0)):
            for _, levels in with_levels(texts):
                counts += np.bincount(levels, minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(counts)], ["level", "windows"])

    rows = (docs.select(F.col(text).cast("binary").alias("text"))
            .mapInArrow(count, "level long, windows long")
            .groupBy("level").agg(F.sum("windows").alias("windows")).collect())
    counts = np.zeros(LEVELS + 1, np.int64)
    for row in rows:
        counts[row["level"]] = row["windows"]
    return rarity_ranks(counts)


def _in_ranges(docs: DataFrame) -> DataFrame:
    """Add columns range and guest, for tasks that each see a stretch of the table in id order.

    The first document after a range, in descending order, is also its guest; to
    the last range that is the table's first document.
    """
    rows, most = docs.agg(F.count("*"), F.max("doc_id")).first()
    parts = max(1, min(MOST_RANGES, rows // ROWS_PER_RANGE))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [1.0], 100_000)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))

    @F.arrow_udf("array<struct<range: int, guest: boolean>>")
    def ranges(ids: pa.Array) -> pa.Array:
        own = np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False))
        places = [[{"range": r, "guest": False}] for r in own.tolist()]
        for i, doc in enumerate(ids.to_pylist()):
            if own[i] < len(bounds) and bounds[own[i]] == doc:
                places[i].append({"range": int(own[i]) + 1, "guest": True})
            if doc == most:
                places[i].append({"range": 0, "guest": True})
        return pa.array(places, pa.list_(pa.struct([("range", pa.int32()), ("guest", pa.bool_())])))

    return docs.withColumn("place", F.explode(ranges("doc_id"))).select(
        "*", "place.range", "place.guest").drop("place")


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The next document is the one with the next smaller doc_id, and after the
    smallest comes the largest. The edited text has its last third (rounded
    down) replaced by as many characters from the next text's start, or all if
    it has fewer. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (0 to 1). A null text is an
    empty one, and an empty text is like another empty one only. Of repeated
    ids, each row is a document, ordered by a hash of its text; a null id comes
    last. An empty table gives an empty one.
    """
    ranks = corpus_ranks(docs, text)
    lowest = F.lit(-2**63).cast("long")
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), lowest).alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        """Results for all rows that have their next one after them."""
        pairs = [i for i, (a, b) in enumerate(zip(rows, rows[1:])) if a[2] == b[2] and not a[3]]
        texts = [row[1] for row in rows]
        edited = [(texts[i][:len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][:len(texts[i]) // 3]).encode()
                  for i in pairs]
        own, others = fingerprints([t.encode() for t in texts], ranks), fingerprints(edited, ranks)
        found = [(None if rows[i][0] == -2**63 else rows[i][0], len(texts[i]), sha256(new).hexdigest(),
                  own[i].tobytes().hex(), other.tobytes().hex(), likeness(own[i], other), likeness(own[i], own[i + 1]))
                 for i, new, other in zip(pairs, edited, others)]
        columns = zip(*found) if found else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            held.append(row)
            size += len(row[1])
            if size >= _BLOCK and len(held) > 1:
                yield compared(held)
                held, size = held[-1:], len(row[1])
        if held:
            yield compared(held)

    return (_in_ranges(rows).repartition("range")
            .sortWithinPartitions("range", "guest", F.desc("doc_id"), F.xxhash64("text"))
            .select("doc_id", "text", "range", "guest")
            .mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))
