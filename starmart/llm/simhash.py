"""Near-duplicate documents by SimHash, linked with the generalised pigeonhole principle.

Every document gets a 64-bit fingerprint: the bitwise majority over the hashes of
its word shingles. Two documents are linked if their fingerprints differ in at most
``distance`` bits, and links are followed to whole groups.

To find the links, the 64 bits are dealt into parts, correlated bits together. Part
``i`` gets a threshold ``t_i`` of its own, and if the thresholds sum up to
``distance - parts + 1``, two fingerprints within the distance lie within ``t_i`` in
at least one part ``i``. A dynamic program picks the thresholds (-1: the part isn't
used) that cost least by the estimated number of candidates and of probes. So no
link is lost, at any size of the corpus; only the work differs.

Equal fingerprints are merged first, so a large group of copies costs as much as
one document. Groups of similar fingerprints are linked by a spanning forest, not
by all their pairs.

Defined results: a null, empty or blank text has the fingerprint 0 and is linked
like any other; a text with fewer words than a shingle is one shingle. Documents
with a null key take part, but never name a group unless all its keys are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import components
from starmart.llm.tables import join_common, stored

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once, which bounds the memory that a long text takes.
BLOCK = 1 << 15
#: A bucket up to this size is compared pair by pair for many buckets at once, a larger one grows a spanning forest.
SMALL_BUCKET = 32
#: Cost of shuffling one probe, in comparisons of two fingerprints.
PROBE_COST = 20.0


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The SimHash of one UTF-8 text as an unsigned number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    ends = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at:min(n, at + BLOCK)].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        made = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], ["key", "fp"])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int = 4) -> DataFrame:
    """``key`` and ``fp`` (the fingerprint as a signed long) of every document."""
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        partial(_fingerprints, shingle=shingle), f"key {kind}, fp long")


@dataclass(frozen=True)
class Part:
    """Some of the 64 bits, and how many of them may differ for a pair to become a candidate."""

    bits: tuple[int, ...]
    threshold: int


def _bit_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of bits is set together; in row ``BITS`` the number of fingerprints."""
    total = np.zeros((BITS + 1, BITS))
    for batch in batches:
        bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        total[:BITS] += bits.T @ bits
        total[BITS] += len(bits)
    yield pa.RecordBatch.from_arrays([pa.array(range(BITS + 1)), *map(pa.array, total.T)], ["row", *(f"b{i}" for i in range(BITS))])


def _correlated_parts(together: np.ndarray, n: float, parts: int) -> list[tuple[int, ...]]:
    """Deal the bits into parts of nearly equal width, each grown by the bit most correlated with it."""
    mean = np.diag(together) / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    tied = np.abs(together / n - np.outer(mean, mean)) / np.outer(spread, spread)
    free, dealt = set(range(BITS)), []
    for left in range(parts, 0, -1):
        width = -(-len(free) // left)
        part = [max(sorted(free), key=lambda b: tied[b, sorted(free)].sum())]
        free.discard(part[0])
        while len(part) < width:
            part.append(max(sorted(free), key=lambda b: tied[b, part].sum()))
            free.discard(part[-1])
        dealt.append(tuple(sorted(part)))
    return dealt


def plan_parts(together: np.ndarray, n: float, distance: int) -> list[Part]:
    """The cheapest parts and thresholds for a corpus of ``n`` fingerprints with these bit counts."""
    same = (np.diag(together) / n) ** 2 + (1 - np.diag(together) / n) ** 2
    best: tuple[float, list[Part]] = (float("inf"), [])
    for parts in range(2, distance + 2):
        dealt = _correlated_parts(together, n, parts)
        budget = distance + 1  # the sum of all (threshold + 1)
        table: list[tuple[float, list[Part]]] = [(0.0, [])] + [(float("inf"), [])] * budget
        for bits in dealt:
            near = np.zeros(budget + 1)  # chance that two fingerprints differ in so many of these bits
            near[0] = 1
            for b in bits:
                near = near * same[b] + np.concatenate(([0], near[:-1])) * (1 - same[b])
            cost = [0.0]
            for t in range(budget):
                probes = 1 + sum(comb(len(bits), k) for k in range(1, t + 1)) / 2
                cost.append(n * probes * PROBE_COST + n * n / 2 * near[:t + 1].sum())
            table = [min(((table[used - k][0] + cost[k], [*table[used - k][1], Part(bits, k - 1)]) for k in range(used + 1)), key=lambda x: x[0])
                     for used in range(budget + 1)]
        best = min(best, table[budget], key=lambda x: x[0])
    return [p for p in best[1] if p.threshold >= 0]


def _probes(batches: Iterator[pa.RecordBatch], parts: list[Part]) -> Iterator[pa.RecordBatch]:
    """For each part a row at the value of its bits, and rows at the values within its threshold.

    Of two values that differ, one has a 0 at the lowest differing bit. Only that
    one probes for the other, which halves the probes.
    """
    for batch in batches:
        fp = batch.column(0).to_numpy().view(np.uint64)
        for at, part in enumerate(parts):
            mask = np.uint64(sum(1 << b for b in part.bits))
            value, tag = fp & mask, np.uint64(at)
            rows = [(value, fp)]
            for flips in range(1, part.threshold + 1):
                for bits in combinations(part.bits, flips):
                    low = (fp >> np.uint64(bits[0])) & np.uint64(1) == 0
                    rows.append((value[low] ^ np.uint64(sum(1 << b for b in bits)), fp[low]))
            for k, (v, f) in enumerate(rows):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(v), tag.astype(np.int8))), pa.array(v.view(np.int64)), pa.array(np.full(len(v), k > 0)), pa.array(f.view(np.int64))],
                    ["part", "value", "probe", "fp"])


def spanning_links(fps: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among these distinct fingerprints."""
    left, links = fps, []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.bitwise_count(left ^ x) <= distance
            found, left = left[near], left[~near]
            links += [(int(x), int(y)) for y in found]
            queue += list(found)
    return links


def _link_buckets(part: np.ndarray, value: np.ndarray, probe: np.ndarray, fp: np.ndarray, distance: int) -> np.ndarray:
    """Links inside the buckets of rows sorted by part, value and probe."""
    starts = np.flatnonzero(np.concatenate(([True], (value[1:] != value[:-1]) | (part[1:] != part[:-1]))))
    sizes = np.diff(np.concatenate((starts, [len(fp)])))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(fp)) - 1  # rows after this one in its bucket
    small = np.repeat(sizes <= SMALL_BUCKET, sizes) & ~probe  # two probes never need to meet
    found = []
    for step in range(1, SMALL_BUCKET):
        i = np.flatnonzero(small & (left >= step))
        if not len(i):
            break
        near = np.bitwise_count(fp[i] ^ fp[i + step]) <= distance
        found.append(np.stack((fp[i[near]], fp[i[near] + step]), axis=1))
    for a, n in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        if not probe[a]:
            found.append(np.array(spanning_links(np.unique(fp[a:a + n]), distance), np.uint64).reshape(-1, 2))
    return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.uint64)


def _bucket_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links of all buckets of one partition. A bucket holds distinct fingerprints that agree in most bits of a part, which bounds it."""
    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        found = _link_buckets(*rows, distance)
        return pa.RecordBatch.from_arrays([pa.array(found[:, k].copy().view(np.int64)) for k in (0, 1)], ["a", "b"])

    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        held[-1][3] = held[-1][3].view(np.uint64)
        if held[0][1][0] == held[-1][1][-1] and held[0][0][0] == held[-1][0][-1]:
            continue  # still the bucket that began it
        rows = [np.concatenate(c) for c in zip(*held)]
        last = np.flatnonzero((rows[1] != rows[1][-1]) | (rows[0] != rows[0][-1]))[-1] + 1
        yield links([c[:last] for c in rows])
        held = [[c[last:] for c in rows]]
    if held:
        yield links([np.concatenate(c) for c in zip(*held)])


def near_links(fps: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``fp`` within ``distance`` bits, directly or by way of others."""
    names = [f"b{i}" for i in range(BITS)]
    sums = fps.select("fp").mapInArrow(_bit_sums, "row long, " + ", ".join(f"{x} double" for x in names))
    rows = sums.groupBy("row").agg(*[F.sum(x).alias(x) for x in names]).orderBy("row").collect()  # 65 rows
    counts = np.array([r[1:] for r in rows]) if rows else np.zeros((BITS + 1, BITS))
    parts = plan_parts(counts[:BITS], max(1.0, counts[BITS, 0]), distance)
    probes = fps.select("fp").mapInArrow(partial(_probes, parts=parts), "part byte, value long, probe boolean, fp long")
    return probes.repartition("part", "value").sortWithinPartitions("part", "value", "probe").mapInArrow(
        partial(_bucket_links, distance=distance), "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the least key of the document's group, for every document."""
    made = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = stored(made.groupBy("fp").agg(F.min("key").alias("first"), F.count("*").alias("copies")), "distinct-fingerprints")
    group = components(near_links(distinct, distance))
    linked = stored(distinct.join(group, distinct.fp == group.node).select("fp", "first", "root"), "linked-fingerprints")
    roots = stored(linked.groupBy("root").agg(F.min("first").alias("least"), F.count("*").alias("members")), "groups-of-fingerprints")
    grouped = join_common(linked.select("fp", "root"), roots, "root", "members").select("fp", "least")
    # A fingerprint without links is a group of its own.
    named = stored(distinct.join(grouped, "fp", "left").select("fp", "copies", F.coalesce("least", "first").alias("component_id")), "named-fingerprints")
    return join_common(made, named, "fp", "copies").select(F.col("key").alias(key), hex_digits(F.col("fp")).alias("fingerprint"), "component_id")


def hex_digits(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group, that with the least key, with all its columns.

    Rows that repeat a key are one document, of which one row stays. Documents
    with a null key cannot be told apart, so all of them stay.
    """
    groups = stored(near_duplicates(docs, key, text, shingle, distance).select(F.col(key).alias("_key"), "component_id"), "groups")
    repeated = groups.groupBy("_key").count().filter("count > 1 and _key is not null").select("_key")
    dropped = groups.filter("_key != component_id").select("_key").union(repeated).distinct()
    single = docs.join(dropped, docs[key] == dropped["_key"], "left_anti")
    twice = repeated.join(groups.filter("_key = component_id").select("_key").distinct(), "_key", "left_semi")
    if twice.isEmpty():
        return single
    return single.union(docs.join(twice, docs[key] == twice["_key"], "left_semi").dropDuplicates([key]))
