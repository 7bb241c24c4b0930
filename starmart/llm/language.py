"""Language identification by prediction by partial matching.

For each language, training texts give a tree of byte contexts up to ``ORDER`` bytes
long with the counts of the bytes that follow. A byte is coded in the longest known
context that has seen it; each longer context that hasn't costs an escape, with the
probability of the number of different followers. The statistics stay frozen while
texts are coded. A text has the language whose model codes it in the fewest bits.

The cost of a byte depends only on itself and the ``ORDER`` bytes before it, so each
different sequence in a block of texts is priced once and whole texts are summed up.

Defined results: ``und`` with score 0 for a text that is null or has no letter, and
for every text if there is nothing to learn from. Ties go to the first language by
name. Repeated rows and very long texts get the same treatment as any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.mixing import draw

ORDER = 3
#: Bytes of training text over all languages, about; they are drawn from the labelled texts by a hash of the key.
TRAIN_BYTES = 12_000_000
#: Characters in one piece of training text.
PIECE = 20_000
#: Bytes coded at once.
BLOCK = 1_000_000
#: What stands before a text's first byte.
START = b"\n" * ORDER
UNKNOWN = "und"


def _sequences(data: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it, as one number; the byte itself is lowest."""
    wide = data.astype(np.uint32)
    code = wide[ORDER:].copy()
    for back in range(1, ORDER + 1):
        code |= wide[ORDER - back:len(wide) - back] << np.uint32(8 * back)
    return code


class ContextTree:
    """Frozen byte statistics of one language."""

    def __init__(self, texts: list[bytes]):
        codes = np.concatenate([_sequences(np.frombuffer(START + t, np.uint8)) for t in texts])
        full, counts = np.unique(codes, return_counts=True)
        self.levels = []  # for each context length: sequences and their bits, contexts and the bits of their escape
        for order in range(ORDER + 1):
            if order < ORDER:
                seen, where = np.unique(full & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
                times = np.bincount(where, counts)
            else:
                seen, times = full, counts.astype(float)
            context, first, kinds = np.unique(seen >> np.uint32(8), return_index=True, return_counts=True)
            if order == 0:
                context, first, kinds = np.zeros(1, np.uint32), np.zeros(1, np.int64), np.array([len(seen)])
            total = np.add.reduceat(times, first) + kinds
            self.levels.append((seen, np.log2(np.repeat(total, kinds) / times), context, np.log2(total / kinds)))

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """The exact code length of the last byte of each sequence."""
        cost, open_ = np.zeros(len(codes)), np.arange(len(codes))
        for order in range(ORDER, -1, -1):
            seen, bits, context, escape = self.levels[order]
            own = codes[open_] & np.uint32((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(seen, own), len(seen) - 1)
            known = seen[at] == own
            cost[open_[known]] += bits[at[known]]
            open_, own = open_[~known], own[~known] >> np.uint32(8)
            at = np.minimum(np.searchsorted(context, own), len(context) - 1)
            cost[open_] += np.where(context[at] == own, escape[at], 0)
        cost[open_] += 8  # a byte never seen at all
        return cost


def code_lengths(texts: list[bytes], models: list[ContextTree]) -> np.ndarray:
    """Bits of each text under each model."""
    total, pieces, size = np.zeros((len(texts), len(models))), [], 0

    def flush() -> None:
        nonlocal pieces, size
        if pieces:
            codes = np.concatenate([_sequences(np.frombuffer(p, np.uint8)) for _, p in pieces])
            starts = np.cumsum([0] + [len(p) - ORDER for _, p in pieces[:-1]])
            different, where = np.unique(codes, return_inverse=True)
            for m, model in enumerate(models):
                np.add.at(total[:, m], [row for row, _ in pieces], np.add.reduceat(model.bits(different)[where], starts))
        pieces, size = [], 0

    for row, text in enumerate(texts):
        text = START + text
        for at in range(ORDER, len(text), BLOCK):
            pieces.append((row, text[at - ORDER:at + BLOCK]))
            size += len(pieces[-1][1])
            if size >= BLOCK:
                flush()
    flush()
    return total


def _predict(batches: Iterator[pa.RecordBatch], names: list[str], models: list[ContextTree]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            lettered = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
            texts = [t.as_py() if ok else b"" for t, ok in zip(part.column(1).cast(pa.binary()), lettered)]
            if models:
                bits = code_lengths(texts, models)
                best = bits.argmin(axis=1)
                chance = 1 / np.exp2(np.maximum(-1000, bits.min(axis=1, keepdims=True) - bits)).sum(axis=1)
            else:
                lettered[:] = False
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([names[best[i]] if ok else UNKNOWN for i, ok in enumerate(lettered)], pa.string()),
                pa.array([float(chance[i]) if ok else 0.0 for i, ok in enumerate(lettered)], pa.float64())], ["key", "lang_pred", "score"])


def train(docs: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, ContextTree]:
    """A model for each language among the ``usable`` documents, from an equal amount of text each.

    Texts are drawn in pieces, so the sample keeps to its size whatever their length, and each language has one piece at least.
    """
    rows = docs.filter(usable & docs[text].isNotNull() & docs[lang].isNotNull() & (docs[text] != "")).select(
        docs[lang].alias("lang"), docs[text].alias("text"), docs[key].alias("key"))
    pieces = rows.select("lang", "key", F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("piece", "text")).select(
        "lang", "text", draw([F.col("key"), F.col("piece")]).alias("u"))
    share, least = F.lit(0.0), F.lit(-1.0)
    sizes = pieces.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"), F.min("u").alias("least")).collect()
    for r in sizes:
        of_language = F.col("lang") == r.lang
        share = F.when(of_language, TRAIN_BYTES / len(sizes) / r["size"]).otherwise(share)
        least = F.when(of_language, r.least).otherwise(least)
    texts: dict[str, list[bytes]] = {}
    for r in pieces.filter((F.col("u") < share) | (F.col("u") == least)).select("lang", "text").collect():
        texts.setdefault(r.lang, []).append(r.text.encode())
    return {name: ContextTree(texts[name]) for name in sorted(texts)}


def identify(docs: DataFrame, models: dict[str, ContextTree], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score``, the chance of that language if all were equally likely before."""
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.coalesce(F.rlike(docs[text], F.lit(r"\p{L}")), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(partial(_predict, names=list(models), models=list(models.values())),
                           f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
