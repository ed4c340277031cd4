from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from oncepair.llm import packing
from oncepair.llm.tokens import encoder


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_equals_the_tokenizer(vocabulary, tokenizer, docs):
    texts = [r["text"] or "" for r in docs.collect()]
    texts += ["a  \n b \n\n\n c  d　　e \x1c\x1d f", "it's   they'll\t\tgo 12345 ", " ", "\r\n" * 9]
    texts += ["<|endoftext|>", "one <|endoftext|> two", "<|endoftext|><|endoftext|>\n\n a<|endoftext|",
              "a \x1c<|endoftext|> \x1d b  "]
    for text in texts:
        ids = np.frombuffer(encoder(vocabulary).encode(text), np.uint32).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_text_of_many_different_words_is_encoded_in_one_call(vocabulary, monkeypatch):
    calls, encode = [], tiktoken.Encoding.encode_ordinary
    monkeypatch.setattr(tiktoken.Encoding, "encode_ordinary", lambda self, text: calls.append(text) or encode(self, text))
    text = " ".join(f"{i}x{i * 7919}" for i in range(1000))  # made-up words
    encoder(vocabulary).encode(text)
    assert calls == [text]


@pytest.mark.parametrize("tokens", [[5], [1, 1, 1], [900, 40, 3, 1], [10_000, 1, 7, 2500], [300] * 50])
def test_pieces_cover_all_queues_and_sequences(tokens):
    length = 64
    rounds = packing.Rounds(tokens, length)
    source = np.repeat(np.arange(len(tokens)), 3)
    cuts = np.array([[0, t // 3, t // 2, t] for t in tokens])
    start, size = cuts[:, :3].ravel(), np.diff(cuts, axis=1).ravel()
    source, start, size = source[size > 0], start[size > 0], size[size > 0]
    which, first, count, place = rounds.pieces(source, start, size)
    taken = np.concatenate([np.arange(p, p + c) for p, c in zip(place, count)])
    assert sorted(taken) == list(range(sum(tokens)))
    assert (place // length == (place + count - 1) // length).all()
    for i in range(len(source)):
        own = np.concatenate([np.arange(f, f + c) for w, f, c in zip(which, first, count) if w == i])
        assert own.tolist() == list(range(size[i]))


def test_documents_come_back_whole(docs, vocabulary, tokenizer):
    pieces = packing.pack(docs, vocabulary, length=256).collect()
    want = defaultdict(list)
    for r in docs.collect():
        want[r["doc_id"]].append(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1])
    found = defaultdict(list)
    for r in sorted(pieces, key=lambda r: r["start"]):
        assert len(r["ids"]) == 4 * r["length"]
        found[r["doc_id"]].append(r)
    for doc, texts in want.items():
        ids = [i for r in found[doc] for i in np.frombuffer(bytes(r["ids"]), np.uint32)]
        if len(texts) == 1:
            assert ids == texts[0]
        else:
            assert len(ids) == sum(map(len, texts))
    ends = defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert all(n == 256 for s, n in ends.items() if s != max(ends))


def test_empty_table(no_docs, vocabulary):
    assert packing.pack(no_docs, vocabulary).collect() == []
