"""Finding benchmark passages in a training corpus by q-gram filtering.

Benchmark items are cut into overlapping segments, long ones for copies with scattered
edits and short ones for excerpts: an unchanged excerpt of ``SHORT + SHORT_STEP - 1``
characters holds a whole short segment wherever it begins. If a document holds a segment with at most
``e`` edits, then by the q-gram lemma the two share at least
``length + 1 - q * (e + 1)`` character q-grams, all of them in a band of ``e + 1``
neighbouring diagonals of the alignment matrix. So shared q-grams are counted in
overlapping diagonal bands, only bands that reach the bound are kept, and a banded
alignment confirms them. Nothing within the edit budget is lost.

The benchmark is the stated query set. It is read in blocks of a bounded size, and
each block is compared with every document where the document lies, without a
shuffle.

Texts are compared in lower case and with every ASCII blank as a space. Defined
results: null and empty texts hold no passage; benchmark items under ``MIN_CHARS`` characters must
occur unchanged between word borders, and of fewer than ``SHORT_WORDS`` words can't tell a leak from ordinary prose and are ignored;
equal items are all reported. Repeated documents are judged row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from starmart.llm.tables import words

Q = 8
#: Segments of benchmark items; an item of up to ``WHOLE`` characters is one segment.
SEGMENT, STEP, WHOLE = 96, 48, 128
MIN_CHARS = 32
#: Segments that find excerpts.
SHORT, SHORT_STEP = 48, 8
#: Edits allowed in each character of a segment.
EDIT_RATE = 0.08
#: Width of a diagonal band before its overlap with the next one.
BAND = 16
#: Benchmark characters in one block, and document characters compared at once: both bound a task's memory.
BLOCK_CHARS = 4_000_000
PIECE_CHARS = 1_000_000
_TABLE_BITS = 20
#: Pairs of equal q-grams counted at once.
PAIRS = 4_000_000
#: Text that repeats itself after this many characters is shortened: that covers a run of one character and any pattern whose
#: length divides it.
PERIOD = 720
#: Items of fewer than ``MIN_CHARS`` characters are searched exactly if they have this many words.
SHORT_WORDS = 3


def codes(text: str) -> np.ndarray:
    """Code points in lower case, with ASCII blanks as spaces, one for each character."""
    lowered = text.replace("\u0130", "i").lower()  # the only letter whose lower case is longer than itself
    c = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    c[(c - 9) < 5] = 32
    return c


def _grams(c: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` characters from each position on."""
    count = len(c) - Q + 1
    h = c[:count]
    for k in range(1, Q):
        h = h * np.uint32(2654435761) + c[k:k + count]
    return h * np.uint32(2246822519)


def _shortened(c: np.ndarray) -> np.ndarray | None:
    """The positions to keep of a text that repeats itself at length, or None.

    Of a periodic stretch enough is kept to hold every passage that it held, also those that reach over its ends.
    """
    if len(c) <= 4 * PERIOD:
        return None
    breaks = np.concatenate(([-1], np.flatnonzero(c[PERIOD:] != c[:-PERIOD]), [len(c) - PERIOD]))
    stretch = np.flatnonzero(np.diff(breaks) > 3 * PERIOD)
    if not len(stretch):
        return None
    kept = np.ones(len(c), bool)
    for first, last in zip(breaks[stretch] + 1, breaks[stretch + 1]):
        kept[first + PERIOD:first + PERIOD * ((last - first) // PERIOD)] = False
    return np.flatnonzero(kept)


def _cut(c: np.ndarray, length: int, step: int) -> list[np.ndarray]:
    """Segments of a text from every ``step``-th character on, and the one at its end."""
    return [c[a:a + length] for a in (*range(0, len(c) - length, step), len(c) - length)]


class PassageIndex:
    """The segments of some benchmark items and where their q-grams occur."""

    def __init__(self, items: list[tuple[object, str]], edit_rate: float = EDIT_RATE):
        self.items, parts, self.item = [i for i, _ in items], [], []
        for k, (_, text) in enumerate(items):
            c = codes(text)
            cuts = [c] if len(c) <= WHOLE else _cut(c, SEGMENT, STEP)
            cuts += _cut(c, SHORT, SHORT_STEP) if len(c) > SHORT else []
            parts += cuts
            self.item += [k] * len(cuts)
        self.item = np.array(self.item, np.int64)
        self.length = np.array([len(p) for p in parts], np.int64)
        self.edits = np.where(self.length < MIN_CHARS, 0, edit_rate * self.length).astype(np.int64)
        self.needed = self.length + 1 - Q * (self.edits + 1)
        self.text = np.zeros((len(parts), WHOLE), np.uint32)
        for k, p in enumerate(parts):
            self.text[k, :len(p)] = p
        grams = [_grams(p) for p in parts]
        flat = np.concatenate(grams) if grams else np.empty(0, np.uint32)
        order = np.argsort(flat, kind="stable")
        self.gram, self.first = np.unique(flat[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(flat)))
        self.segment = np.repeat(np.arange(len(parts)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else flat
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[flat >> np.uint32(32 - _TABLE_BITS)] = True

    def _candidates(self, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segments and bands of ``c`` with enough shared q-grams."""
        none = np.empty(0, np.int64)
        if len(c) < Q or not len(self.gram):
            return none, none
        grams = _grams(c)
        hit = self.known[grams >> np.uint32(32 - _TABLE_BITS)]
        # A passage lies in a stretch of this many positions, so one that has fewer hits than any segment needs holds none.
        span, least = int(self.length.max() + self.edits.max()), int(self.needed.min())
        total = np.concatenate(([0], np.cumsum(hit, dtype=np.int32)))
        ends = np.minimum(np.arange(len(hit)) + span, len(hit))
        full = np.flatnonzero(total[ends] - total[:-1] >= least)
        if not len(full):
            return none, none
        near = np.zeros(len(hit) + span + 1, np.int32)
        near[full] += 1
        near[full + span] -= 1
        at = np.flatnonzero(hit & (np.cumsum(near)[:len(hit)] > 0))
        place = np.minimum(np.searchsorted(self.gram, grams[at]), len(self.gram) - 1)
        real = self.gram[place] == grams[at]
        at, place = at[real], place[real]
        times = self.count[place]
        bands = 1 + (len(c) + WHOLE) // BAND + 1
        keys, counts, until = [none], [none], np.cumsum(times)
        cuts = np.searchsorted(until, np.arange(PAIRS, int(times.sum()), PAIRS))
        for part in np.split(np.arange(len(at)), cuts):
            found, shared = np.unique(self._bands(at[part], place[part], times[part], bands), return_counts=True)
            keys.append(found)
            counts.append(shared)
        key, where = np.unique(np.concatenate(keys), return_inverse=True)
        shared = np.bincount(where, np.concatenate(counts), len(key)).astype(np.int64)
        segment, band = np.divmod(key, bands)
        kept = shared >= self.needed[segment]
        return segment[kept], band[kept]

    def _bands(self, at: np.ndarray, place: np.ndarray, times: np.ndarray, bands: int) -> np.ndarray:
        """Segment and band, as one number, of each pair of a q-gram in the text and its equal in a segment."""
        entry = np.repeat(self.first[place] - np.cumsum(times) + times, times) + np.arange(times.sum())
        segment = self.segment[entry]
        diagonal = np.repeat(at, times) - self.offset[entry] + WHOLE
        band = diagonal // BAND
        below = diagonal % BAND <= self.edits[segment]  # also in the overlap of the band before
        return np.concatenate((segment * bands + band, (segment * bands + band - 1)[below & (band > 0)]))

    def _align(self, c: np.ndarray, segment: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Edits between each segment and the best stretch of its band."""
        most = int(self.edits.max())
        width = BAND + 3 * most + 1
        start = band * BAND - WHOLE - most
        padded = np.concatenate((np.zeros(WHOLE + most, np.uint32), c, np.zeros(2 * WHOLE + width, np.uint32)))
        steps, best = np.arange(width), np.full(len(segment), 1 << 20)
        row = np.zeros((len(segment), width), np.int64)
        for i in range(int(self.length[segment].max())):
            here = padded[(start + WHOLE + most + i)[:, None] + steps]
            skip = np.concatenate((row[:, 1:], np.full((len(row), 1), 1 << 20)), axis=1) + 1
            row = np.minimum(row + (here != self.text[segment, i][:, None]), skip)
            row = np.minimum.accumulate(row - steps, axis=1) + steps
            done = self.length[segment] == i + 1
            best[done] = row[done].min(axis=1)
        return best

    def _stands_alone(self, c: np.ndarray, segment: int, start: int) -> bool:
        """Whether a short item begins within a band of ``start`` and ends there as a word does."""
        length = int(self.length[segment])
        own = self.text[segment, :length]
        return any(np.array_equal(c[a:a + length], own) and not any(chr(x).isalnum() for x in (*c[max(0, a - 1):a], *c[a + length:a + length + 1]))
                   for a in range(max(0, start), start + BAND + 1))

    def find(self, c: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items found in ``c``, about where each begins, and the edits of the segment found there."""
        kept = _shortened(c)
        if kept is not None:
            item, start, edits = self.find(c[kept])
            return item, kept[np.minimum(start, len(kept) - 1)], edits
        segment, band = self._candidates(c)
        if not len(segment):
            return segment, segment, segment
        edits = self._align(c, segment, band)
        kept = edits <= self.edits[segment]
        for k in np.flatnonzero(kept & (self.length[segment] < MIN_CHARS)):
            kept[k] = self._stands_alone(c, segment[k], int(band[k]) * BAND - WHOLE)
        return self.item[segment[kept]], np.maximum(band[kept] * BAND - WHOLE, 0), edits[kept]


def _search(texts: list[str | None], index: PassageIndex) -> list[tuple[int, int, int, int]]:
    """(row, item, start, edits) of the passages in some texts, which are joined to pieces of a bounded length."""
    found: list[tuple[int, int, int, int]] = []
    rows, parts, size = [], [], 0

    def flush() -> None:
        nonlocal rows, parts, size
        if not parts:
            return
        gap = "\0" * WHOLE  # no passage reaches over it
        starts = np.cumsum([0] + [len(p) + WHOLE for p in parts[:-1]])
        for item, at, edits in zip(*(x.tolist() for x in index.find(codes(gap.join(parts))))):
            k = int(np.searchsorted(starts, at + WHOLE // 2, "right")) - 1  # a band begins a little before its passage
            found.append((rows[k][0], item, max(0, at - int(starts[k])) + rows[k][1], edits))
        rows, parts, size = [], [], 0

    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE_CHARS):
            piece = text[at:at + PIECE_CHARS + 2 * WHOLE]
            rows.append((row, at))
            parts.append(piece)
            size += len(piece)
            if size >= PIECE_CHARS:
                flush()
    flush()
    return found


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _report(batches: Iterator[pa.RecordBatch], index: PassageIndex, kinds: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in _slices(b)):
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, start, edits in _search(batch.column(1).to_pylist(), index):
            n, first, least = best.get((row, item), (0, start, edits))
            best[row, item] = n + 1, min(first, start), min(least, edits)
        keys = batch.column(0).take(pa.array([r for r, _ in best], pa.int64()))
        yield pa.RecordBatch.from_arrays([
            keys, pa.array([index.items[i] for _, i in best], kinds.field(1).type),
            *(pa.array([v[k] for v in best.values()], pa.int64()) for k in (1, 2))], schema=kinds)


def _clean(batches: Iterator[pa.RecordBatch], index: PassageIndex, text: int) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in _slices(b)):
        kept = np.ones(batch.num_rows, bool)
        kept[[row for row, *_ in _search(batch.column(text).to_pylist(), index)]] = False
        yield batch.filter(pa.array(kept))


def passage_indexes(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[PassageIndex]:
    """Indexes of the benchmark's items, each over about ``BLOCK_CHARS`` characters at most."""
    usable = benchmark.select(benchmark[item].alias("item"), benchmark[text].alias("text")).filter(
        (F.length("text") >= MIN_CHARS) | (F.length("text") >= Q) & (F.size(words(F.col("text"))) >= SHORT_WORDS))
    blocks = -(-(usable.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    for block in range(blocks):
        rows = usable.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield PassageIndex(sorted(((r.item, r.text) for r in rows), key=lambda r: (str(r[0]), r[1])))


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item found in it, with the place and edits of the best segment.

    ``start`` is where the passage begins, up to the width of a band.
    """
    shape = StructType([
        StructField("key", docs.schema[key].dataType), StructField("item", benchmark.schema[item].dataType),
        StructField("start", LongType()), StructField("edits", LongType())])
    wanted = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    found = docs.sparkSession.createDataFrame([], shape)
    for index in passage_indexes(benchmark, item, item_text):
        found = found.union(wanted.mapInArrow(partial(_report, index=index, kinds=to_arrow_schema(shape)), shape))
    return found.toDF(key, item, "start", "edits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    at = docs.columns.index(text)
    for index in passage_indexes(benchmark, item, item_text):
        docs = docs.mapInArrow(partial(_clean, index=index, text=at), docs.schema)
    return docs
