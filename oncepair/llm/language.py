"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to 3 bytes. A text's code length
under a tree is the sum, over its bytes, of what an arithmetic coder would spend
with the tree's frozen counts: the longest context seen predicts the byte, and
where it never saw that byte, an escape is paid and the next shorter context
takes over. The language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncepair.llm.samples import labelled_sample

ORDER = 3
TEXTS_PER_LANGUAGE = 500
UNKNOWN = "und"
_BLOCK = 1 << 20

# ASCII letters become small; digits, controls and white space are folded, as
# they say little about a language.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else 32 if c <= 32 else c for c in range(256))


@dataclass
class Contexts:
    """All contexts of one length in any language's tree, and the bytes that came after them.

    Both are numbers made of their bytes, in order. `bits` has for each byte after
    a context its code length in every language, `escapes` for each context what
    it costs to fall back on the next shorter one (0 where the tree lacks it).
    """

    grams: np.ndarray
    bits: np.ndarray
    names: np.ndarray
    escapes: np.ndarray


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted numbers are among the known, and which of them are there at all."""
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return place, known[place] == wanted


@dataclass
class LanguageModel:
    """The trees of all languages, one table for each length of context, shortest first."""

    languages: list[str]
    orders: list[Contexts]

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's tree needs for the whole text."""
        data = (b" " * ORDER + text).translate(_FOLD)
        total = np.zeros(len(self.languages))
        for start in range(0, len(text), _BLOCK):
            # Equal grams are looked up once.
            grams, count = np.unique(_grams(np.frombuffer(data[start:start + _BLOCK + ORDER], np.uint8), ORDER + 1),
                                     return_counts=True)
            total += count @ _lengths(self.orders, grams).astype(np.float64)
        return total

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """Language and its probability, if all were equally likely beforehand."""
        if not self.languages or not text or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        odds = np.exp2(np.maximum(bits.min() - bits, -1000))
        return self.languages[int(bits.argmin())], float(1 / odds.sum())


def _grams(data: np.ndarray, length: int) -> np.ndarray:
    """Every run of so many bytes as one number."""
    grams = np.zeros(len(data) - length + 1, np.uint32)
    for i in range(length):
        grams = grams << np.uint32(8) | data[i:len(data) - length + 1 + i]
    return grams


def _lengths(orders: list[Contexts], grams: np.ndarray) -> np.ndarray:
    """Code lengths of the last byte of each gram after those before it, in every language."""
    if not orders:
        return np.full((len(grams), 1), 8.0, np.float32)  # any byte, without statistics
    *shorter, longest = orders
    place, there = _find(longest.grams, grams)
    if there.all():
        return longest.bits[place]
    bits = np.empty((len(grams), longest.bits.shape[1]), np.float32)
    bits[there] = longest.bits[place[there]]
    left = grams[~there]
    context, known = _find(longest.names, left >> np.uint32(8))
    # The first byte of the context is left out next.
    rest = left & np.uint32((1 << 8 * max(1, len(shorter))) - 1)
    bits[~there] = _lengths(shorter, rest) + np.where(known[:, None], longest.escapes[context], np.float32(0))
    return bits


def fit(texts: dict[str, list[bytes]]) -> LanguageModel:
    """Count the contexts of each language's texts and work out all code lengths.

    Only what occurs in the texts is kept, so the model grows with them and
    nothing is left out, however many languages there are.
    """
    languages, orders = sorted(texts), []
    data = [np.frombuffer(b"".join(b" " * ORDER + t for t in texts[lang]).translate(_FOLD), np.uint8)
            for lang in languages]
    for order in range(ORDER + 1 if languages else 0):
        counted = [np.unique(_grams(d, order + 1), return_counts=True) for d in data]
        grams = np.unique(np.concatenate([g for g, _ in counted]))
        names = np.unique(grams >> np.uint32(8))
        escapes = np.zeros((len(names), len(languages)), np.float32)
        # What a tree pays that never saw the byte there: an escape, then the shorter context.
        rest = grams & np.uint32((1 << 8 * max(1, order)) - 1)
        bits = np.broadcast_to(_lengths(orders, rest), (len(grams), len(languages))).copy()
        context = np.searchsorted(names, grams >> np.uint32(8))
        for i, (gram, count) in enumerate(counted):
            own = np.searchsorted(grams, gram)
            total = np.bincount(context[own], count, len(names))
            kinds = np.bincount(context[own], minlength=len(names))
            there = total > 0
            # An escape is as likely as all bytes seen once more would make it.
            escapes[there, i] = np.log2((total + kinds)[there] / kinds[there])
            bits[:, i] += escapes[context, i]
            bits[own, i] = np.log2((total + kinds)[context[own]] / count)
        orders.append(Contexts(grams, bits, names, escapes))
    return LanguageModel(languages, orders)


def fit_on(docs: DataFrame, labels: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most `per_language` texts of each language.

    `docs` has the columns doc_id and text, `labels` doc_id and label.
    """
    texts: dict[str, list[bytes]] = {}
    for lang, text in labelled_sample(docs, labels, per_language):
        texts.setdefault(lang, []).append(text)
    return fit(texts)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add columns lang_pred and score, from the whole text.

    A null text, or one without any letter, is `und` with score 0, and so is every
    text if no language was learned. Repeated rows get equal results, an empty
    table stays empty, and columns of these two names are replaced.
    """
    kind = "struct<lang_pred: string, score: double>"
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())],
                                          ["lang_pred", "score"])

    return (docs.withColumn("_found", predict(F.col(text).cast("binary")))
            .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")})
            .drop("_found"))
