"""Packing against the tokenizer's own ids, and plans against what any packing needs. All texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from starmart.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_ids_are_the_tokenizers(vocabulary):
    from tokenizers import Tokenizer

    with open(vocabulary, encoding="utf-8") as file:
        encode = packing.encoder(file.read())
    own = Tokenizer.from_file(vocabulary)
    rnd = random.Random(1)
    parts = ["word", " ", "  ", "\n", "\t x", "é", "😀", "12", "'s", "-", "\x1c", "\x85", "<|endoftext|>", ". ", "日本", "\0"]
    texts = ["", " ", "a" * 600_000, " " * 3_000_000 + "a"] + ["".join(rnd.choices(parts, k=200)) for _ in range(200)]
    texts.append("".join(rnd.choices(parts, k=300_000)))  # several chunks
    for text in texts:
        assert encode(text).tolist() == own.encode(text, add_special_tokens=False).ids


def sequences_of(plan, histogram):
    """Check that every piece has a place of its own without gaps; return how many sequences are used."""
    spans = defaultdict(list)
    for length, count in histogram.items():
        for sequence, offset in zip(*plan.places(np.full(count, length), np.arange(count))):
            spans[sequence].append((offset, offset + length))
    for taken in spans.values():
        taken.sort()
        assert taken[0][0] == 0 and taken[-1][1] <= plan.capacity and all(a[1] == b[0] for a, b in zip(taken, taken[1:]))
    return len(spans)


def best_fit_decreasing(histogram, capacity):
    rooms = []
    for length in sorted((n for n, c in histogram.items() for _ in range(c)), reverse=True):
        found = min((r for r in rooms if r >= length), default=None)
        if found is None:
            rooms.append(capacity - length)
        else:
            rooms[rooms.index(found)] = found - length
    return len(rooms)


@pytest.mark.parametrize("capacity, lengths, spare", [
    (100, lambda rnd: rnd.randint(1, 100), 0.02),
    (100, lambda rnd: min(100, int(rnd.paretovariate(1) * 5)), 0.005),
    (64, lambda rnd: rnd.choice([30, 22, 12, 26, 21, 17]), 0.05),
    (2048, lambda rnd: 1, 0),
])
def test_plans_need_few_sequences(capacity, lengths, spare):
    rnd = random.Random(3)
    histogram = defaultdict(int)
    for _ in range(4000):
        histogram[lengths(rnd)] += 1
    used = sequences_of(packing.plan_sequences(histogram, capacity), histogram)
    tokens = sum(n * c for n, c in histogram.items())
    assert used <= best_fit_decreasing(histogram, capacity)
    assert used <= -(-tokens // capacity) * (1 + spare) + 1


def test_plan_beats_best_fit_where_lengths_are_awkward():
    histogram = {341: 600, 683: 600, 1025: 600, 400: 300}
    assert sequences_of(packing.plan_sequences(histogram, 2048), histogram) < best_fit_decreasing(histogram, 2048)
    assert packing.plan_sequences({}, 2048).sequences == 0


def test_pieces_hold_the_ids(spark, odd_docs, no_docs, vocabulary):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(vocabulary)
    rows = packing.pack(odd_docs, vocabulary, 64, with_ids=True).collect()
    docs = odd_docs.select("doc_id", "text").collect()
    ends, spans = defaultdict(int), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length <= 64 and (r.piece == 0 or r.length == 64)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        spans[r.sequence_id].append((r.offset, r.offset + r.length))
        ends[r.doc_id] += r.ids[-1] == 0
    for taken in spans.values():
        taken.sort()
        assert taken[0][0] == 0 and all(a[1] == b[0] for a, b in zip(taken, taken[1:])) and taken[-1][1] <= 64
    for doc_id in {d.doc_id for d in docs}:
        texts = [d.text or "" for d in docs if d.doc_id == doc_id]  # one text, maybe repeated
        pieces = sorted((r.start, r.piece, r.ids) for r in rows if r.doc_id == doc_id)
        ids = [i for n, (_, _, part) in enumerate(pieces) if n % len(texts) == 0 for i in part]
        assert ids == [*own.encode(texts[0], add_special_tokens=False).ids, 0]
    assert packing.pack(no_docs, vocabulary).count() == 0
