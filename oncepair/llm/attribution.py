"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one would count other tokens than training sees, as
merges stop at every cut. Here the whole text is encoded once; the tokens'
spans are then joined to the sections' spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncepair.llm.tokens import encoder

_BATCH_ROWS = 100_000


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Number of tokens of each section, all positions in bytes.

    A token that crosses boundaries belongs to the section that has most of its
    bytes, or to the first of these. Both lists end at the text's end.
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    owner = np.searchsorted(section_ends, starts, side="right")
    for i in np.flatnonzero(np.searchsorted(section_ends, token_ends, side="left") > owner):
        last = np.searchsorted(section_ends, token_ends[i], side="left")
        cuts = np.concatenate([[starts[i]], section_ends[owner[i]:last], [token_ends[i]]])
        owner[i] += int(np.diff(cuts).argmax())
    return np.bincount(owner, minlength=len(section_ends))


def lines(text: str) -> list[str]:
    """The text's lines, each with its line feed; an empty text is one empty line."""
    parts = [line + "\n" for line in text.split("\n")]
    parts[-1] = parts[-1][:-1]
    return parts if parts[-1] or len(parts) == 1 else parts[:-1]


def section_tokens(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, section, start, end and tokens: one row for each line of each document.

    Sections are numbered from 0, and start and end are in characters. The
    counts of a document add up to its number of tokens. A null or empty text is
    one section without tokens, and repeated rows are counted each time.
    `ranks_path` is a vocabulary file that all executors can open.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    names = ["doc_id", "section", "start", "end", "tokens"]
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, section int, start long, end long, tokens long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(ranks_path)
        size_of = np.array(words.lengths, np.int64)
        for batch in batches:
            rows, parts, held = [], [], 0

            def made() -> pa.RecordBatch:
                which = np.repeat(rows, [len(p[0]) for p in parts])
                section, start, end, tokens = (np.concatenate(c) for c in zip(*parts))
                return pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(which)), pa.array(section, pa.int32()),
                    pa.array(start), pa.array(end), pa.array(tokens, pa.int64())], names)

            for i, value in enumerate(batch.column(1)):
                content = value.as_py() or ""
                sections = lines(content)
                ends = np.cumsum([len(s) for s in sections])
                byte_ends = np.cumsum([len(s.encode()) for s in sections])
                token_ends = np.cumsum(size_of[np.frombuffer(words.encode(content), np.uint32)])
                tokens = attribute(token_ends, byte_ends) if content else np.zeros(1, np.int64)
                rows.append(i)
                parts.append((np.arange(len(ends)), np.concatenate([[0], ends[:-1]]), ends, tokens))
                held += len(ends)
                if held > _BATCH_ROWS:
                    yield made()
                    rows, parts, held = [], [], 0
            if rows:
                yield made()

    return docs.mapInArrow(count, kind)
