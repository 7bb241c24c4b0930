"""Packing of tokenized documents into as few sequences of one length as possible.

Documents become pieces of at most a sequence's length. How the pieces fit together is decided on the histogram of their
lengths alone, so that part costs the same for any corpus. A linear program over configurations, the sets of lengths that fit a
sequence, is solved by multiplicative weights: each round prices the lengths, finds the most valuable configuration
as a knapsack, and makes what it covers cheaper. The solution is rounded down, and what is left goes where it fits best.

The result is a list of runs. The n-th piece of a length finds its sequence and place there in it, wherever that piece is stored.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored

#: Rounds of the linear program, how fast a covered length loses value, and how much more a token counts in a long piece.
ROUNDS, RATE, LONG_BONUS = 400, 2.0, 1.0

#: The id after each document.
END = 0

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once, at least. A single space between two other characters starts a new token, so texts may be cut there.
CHUNK = 1 << 18
CUT = re.compile(r"\S(?= \S)")


def encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """The ids of a text under a byte-level BPE tokenizer, given the content of its JSON file.

    The ids are those of the ``tokenizers`` library, which takes five times as long. Only texts with more than a million blanks in a row are left to it.
    """
    import tiktoken
    from tokenizers import Tokenizer

    content = json.loads(vocabulary)
    # The file writes each byte as one printable character: itself if it is one, else the next from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def chunks(text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > CHUNK and (cut := CUT.search(text, start + CHUNK)):
            yield text[start:cut.end()]
            start = cut.end()
        yield text[start:] if start else text

    def encode(text: str) -> np.ndarray:
        try:
            parts = [np.array(fast.encode(part, allowed_special="all"), "<u4") for part in chunks(text)]
        except ValueError:
            parts = [np.array(Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids, "<u4")]
        return np.concatenate(parts)

    return encode


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: its ids and an end mark, cut to ``capacity`` from behind, so only the first may be shorter.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file. A null text is empty.

    Columns: doc_id; piece, from 0; start, the ids before it; length; ids_crc32, over little-endian 32-bit ids; ids, if asked for;
    part and nth, which number the pieces of each length where they were made.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()
    schema = f"{docs.select('doc_id').schema[0].simpleString()}, piece int, start long, length int, ids_crc32 long, part int, nth long".replace(
        "doc_id:", "doc_id ") + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(vocabulary), TaskContext.get().partitionId(), np.zeros(capacity + 1, "int64")
        for batch in batches:
            rows = {name: [] for name in ("row", "piece", "start", "length", "ids_crc32", "nth")}
            kept = []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(END)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    own = ids[start:end]
                    for name, value in zip(rows, (row, piece, start, len(own), zlib.crc32(own.tobytes()), seen[len(own)])):
                        rows[name].append(value)
                    seen[len(own)] += 1
                    if with_ids:
                        kept.append(own.astype("int32"))
            columns = {"doc_id": batch.column("doc_id").take(pa.array(rows["row"], "int64")), "piece": pa.array(rows["piece"], "int32"),
                       "start": pa.array(rows["start"], "int64"), "length": pa.array(rows["length"], "int32"),
                       "ids_crc32": pa.array(rows["ids_crc32"], "int64"), "part": pa.array([part] * len(rows["row"]), "int32"),
                       "nth": pa.array(rows["nth"], "int64")}
            if with_ids:
                columns["ids"] = pa.array(kept, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


@dataclass
class Plan:
    """Where the pieces go: runs of pieces of one length, spread evenly over neighbouring sequences."""

    capacity: int
    sequences: int = 0
    #: (length, first piece of the run, pieces in each sequence, first sequence, offset there)
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    #: Pieces of each length that have a place.
    placed: dict[int, int] = field(default_factory=dict)

    def add(self, length: int, each: int, sequence: int, sequences: int, offset: int) -> None:
        first = self.placed.get(length, 0)
        self.runs.append((length, first, each, sequence, offset))
        self.placed[length] = first + each * sequences

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers among the pieces of their length."""
        length, first, each, sequence, offset = np.array(sorted(self.runs), "int64").reshape(-1, 5).T
        order = np.searchsorted(length, lengths, "left")
        # Runs are sorted by length and first piece; both in one number, which holds 2^50 pieces of each length.
        run = np.searchsorted(length * (1 << 50) + first, lengths * (1 << 50) + ranks, "right") - 1
        assert (run >= order).all()
        within = ranks - first[run]
        return sequence[run] + within // each[run], offset[run] + within % each[run] * lengths


def best_configuration(values: np.ndarray) -> dict[int, int]:
    """The lengths, with repeats, that fit a sequence and have the greatest value in sum. ``values[n]`` is that of length n."""
    capacity = len(values) - 1
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, "int64")
    for room in range(1, capacity + 1):
        found = best[:room] + values[room:0:-1]
        before = int(found.argmax())
        best[room], last[room] = found[before], room - before
    configuration: dict[int, int] = {}
    room = capacity
    while room > 0:
        length = int(last[room])
        if values[length] > 0:
            configuration[length] = configuration.get(length, 0) + 1
        room -= length
    return configuration


def solve(counts: np.ndarray, rounds: int = ROUNDS) -> dict[tuple[tuple[int, int], ...], float]:
    """How many sequences each configuration should fill, as fractions, for ``counts[n]`` pieces of length n."""
    capacity = len(counts) - 1
    lengths, present = np.arange(capacity + 1), counts > 0
    share = float((counts * lengths).sum()) / capacity / rounds
    value = np.where(present, lengths * (1 + LONG_BONUS * lengths / capacity), 0.0)
    weight, solution = np.zeros(capacity + 1), {}
    for _ in range(rounds if present.any() else 0):
        configuration = best_configuration(value * np.exp(weight))
        chosen = tuple(sorted(configuration.items()))
        solution[chosen] = solution.get(chosen, 0.0) + share
        weight += RATE / rounds
        for length, times in chosen:
            weight[length] -= RATE * min(1.0, times * share / counts[length])
    return solution


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Plan:
    """A place for every piece of a histogram of lengths."""
    left = np.zeros(capacity + 1, "int64")
    for length, count in histogram.items():
        left[length] = count
    plan, open_sequences = Plan(capacity), {}  # room to groups of (first sequence, sequences)

    def room_for(room: int, sequence: int, sequences: int) -> None:
        if room and sequences:
            open_sequences.setdefault(room, []).append((sequence, sequences))

    shared = left.copy()
    shared[capacity] = 0  # a piece that fills a sequence needs no program
    for configuration, amount in sorted(solve(shared).items(), key=lambda item: -item[1]):
        times = min(int(amount), *(int(left[length]) // each for length, each in configuration))
        if times:
            offset = 0
            for length, each in configuration:
                plan.add(length, each, plan.sequences, times, offset)
                left[length] -= each * times
                offset += each * length
            room_for(capacity - offset, plan.sequences, times)
            plan.sequences += times

    for length in np.flatnonzero(left)[::-1].tolist():
        rest = int(left[length])
        while rest:
            room = min((r for r in open_sequences if r >= length), default=None)
            if room is None:
                fresh = -(-rest // (capacity // length))
                room_for(capacity, plan.sequences, fresh)
                plan.sequences += fresh
                continue
            sequence, sequences = open_sequences[room].pop()
            if not open_sequences[room]:
                del open_sequences[room]
            each = min(room // length, rest)
            filled = min(sequences, rest // each)
            plan.add(length, each, sequence, filled, capacity - room)
            rest -= each * filled
            room_for(room, sequence + filled, sequences - filled)
            room_for(room - each * length, sequence, filled)
    return plan


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents (see ``cut_documents``), each with its sequence_id and its offset there.

    Every row of ``docs`` is packed, repeated ones and those without doc_id or text too.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, with_ids), "pieces")
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("count")), "lengths")
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # one for each length
    plan = plan_sequences(histogram, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.places(length.to_numpy("int64"), rank.to_numpy("int64"))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("before") + F.col("nth"))
    return pieces.join(before, ["length", "part"]).withColumn("place", placed).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "place.*", *(["ids"] if with_ids else []))
