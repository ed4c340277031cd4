"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most 3 bits share at least 5 of their 8
bytes. An inverted index over byte positions finds such pairs: however the 5
shared bytes lie, some 3 of them lie in the same half of the fingerprint, so an
index on every 3 positions of a half brings the pair together. In a posting
list, the shared bytes of a pair are tallied, pairs with fewer than 5 are
passed over, and the bit distance of the others is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from oncepair.llm.components import connected_components
from oncepair.llm.saved import saved

HASH_SEED = 42
BYTES = 8
# Posting lists longer than this are split by further bits before a task gets them.
LONG_LIST = 20_000
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = len(words) - width + 1
    begins, stops = starts[:count], ends[width - 1:]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, count, _BLOCK):
        spans = zip(begins[i:i + _BLOCK].tolist(), stops[i:i + _BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle: int = 3) -> DataFrame:
    """Columns doc_id and fingerprint (a signed 64-bit number) of every document."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return docs.select(F.col(doc_id).alias("doc_id"),
                       simhash(F.col(text).cast("binary")).alias("fingerprint"))


def forest(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same distinct fingerprints as all links within `max_bits` would.

    Each fingerprint reached is compared with those not reached yet, so a dense
    group costs little and gives one link less than it has members.
    """
    links, left = [], prints
    while len(left):
        found, left = [left[0]], left[1:]
        while found and len(left):
            one = found.pop()
            apart = left ^ one
            shared = (apart.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = np.flatnonzero(shared >= BYTES - max_bits)
            near = near[np.bitwise_count(apart[near].view(np.uint64)) <= max_bits]
            links += [(int(one), int(x)) for x in left[near]]
            found += list(left[near])
            left = np.delete(left, near)
    return links


def _index_masks(max_bits: int) -> list[int]:
    """Bit masks of the byte positions that each posting list has in common."""
    half = BYTES // 2
    # Of the bytes that must be shared, the fuller half holds at least so many.
    width = -(-(BYTES - max_bits) // 2)
    return [sum(0xFF << 8 * p for p in places) for side in (range(half), range(half, BYTES))
            for places in combinations(side, width)]


def _finer_masks(mask: int, max_bits: int) -> list[int]:
    """Masks with more bits, of which two fingerprints that share `mask` and are near share one."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[i::max_bits + 1]) for i in range(max_bits + 1)]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def posting_lists(distinct: DataFrame, max_bits: int, longest: int = LONG_LIST) -> DataFrame:
    """Columns mask, shared (the bits under the mask) and fingerprint.

    Lists longer than `longest` are dealt out anew by finer masks, again and
    again while there are any with enough bits left to split, and no near pair
    is lost.
    """
    masks = _index_masks(max_bits)
    keyed = lambda rows: rows.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
    lists = keyed(distinct.select("fingerprint", F.explode(
        F.array(*(F.lit(_signed(m)).cast("long") for m in masks))).alias("mask")))
    done = None
    while True:
        masks = [m for m in masks if 64 - m.bit_count() > 14]
        if masks:
            long_lists = saved(lists.groupBy("mask", "shared").count().where(F.col("count") > longest)
                               .where(F.col("mask").isin([_signed(m) for m in masks]))
                               .select("mask", "shared"), "long_lists")
        if not masks or long_lists.isEmpty():
            return lists if done is None else done.unionByName(lists)
        short = lists.join(long_lists, ["mask", "shared"], "left_anti")
        done = short if done is None else done.unionByName(short)
        finer = {m: _finer_masks(m, max_bits) for m in masks}
        table = distinct.sparkSession.createDataFrame(
            [(_signed(m), _signed(f)) for m, fs in finer.items() for f in fs], "mask long, finer long")
        lists = saved(keyed(lists.join(long_lists, ["mask", "shared"], "left_semi")
                            .join(F.broadcast(table), "mask")
                            .select("fingerprint", F.col("finer").alias("mask"))), "finer_lists")
        masks = sorted({f for fs in finer.values() for f in fs})


def links(distinct: DataFrame, max_bits: int = 3, longest: int = LONG_LIST) -> DataFrame:
    """Columns a and b: pairs of distinct fingerprints that link all near ones.

    `distinct` has the column fingerprint without repeats. Any two that differ
    in at most `max_bits` bits are linked directly or through others.
    """
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
            sizes = np.diff(np.append(starts, len(keys)))
            pairs = [x for i, n in zip(starts[sizes > 1], sizes[sizes > 1])
                     for x in forest(prints[i:i + n], max_bits)]
            a, b = zip(*pairs) if pairs else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        keys, prints = np.empty((0, 2), np.int64), np.empty(0, np.int64)
        for batch in batches:
            mask, shared, more = (c.to_numpy() for c in batch.columns)
            keys = np.concatenate([keys, np.column_stack([mask, shared])])
            prints = np.concatenate([prints, more])
            # The last list may go on in the next batch.
            whole = int(np.argmax((keys == keys[-1]).all(axis=1)))
            if whole:
                yield linked(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield linked(keys, prints)

    lists = posting_lists(distinct, max_bits, longest).select("mask", "shared", "fingerprint")
    return (lists.repartition("mask", "shared").sortWithinPartitions("mask", "shared")
            .mapInArrow(connect, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Columns doc_id, fingerprint and component_id, one row for each document.

    Documents whose fingerprints differ in at most `max_bits` bits are linked;
    component_id is the smallest doc_id that links reach. Null, empty and blank
    texts have fingerprint 0 and are linked like any other. Repeated rows stay,
    with equal results; null ids are never a component's id unless it has no
    other. An empty table gives an empty one. Exact copies are one fingerprint,
    so a group of any size costs one entry in the index.
    """
    prints = saved(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(saved(links(classes.select("fingerprint"), max_bits), "links"))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return (prints.join(rooted.join(ids, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
