"""Mixing a corpus to target shares of sources, languages and topics.

The tokens of all documents are summed for each source, language and topic, and the
sums are raked (iterative proportional fitting): one marginal after the other is
scaled to its target until all agree. That gives a factor for each source, language
and topic. Their product is a document's weight: how often it is taken on average.
Weights are scaled so that the sample has about as many tokens as the corpus. Where a
target asks for more than there is, documents are repeated, so that it is still met.

Only column functions touch documents. The driver sees the summed cells, one for each combination
of source, language and topic that occurs. Every value has a target and a factor of its own; so have nulls, together.

Defined results: documents without tokens count as one token. An empty table gives
an empty sample. Repeated rows are drawn together.
"""

from __future__ import annotations

import json
import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Targets are the present shares to this power: 1 keeps the mix, 0 makes it even.
EVENNESS = 0.85
SWEEPS, TOLERANCE = 100, 1e-6
#: Stands for all values without a target of their own, and for null.
OTHER = "(other)"

#: Words that place a document in a topic; the first topic with a match counts.
TOPIC_WORDS = {
    "legal": ("license", "copyright", "all rights reserved"),
    "software": ("password", "token =", "api_key", "akia"),
    "contact": ("@", "phone"),
    "table": (" | ",),
}


def topic_of(text: Column) -> Column:
    lowered, topic = F.lower(text), F.lit("prose")
    for name, found in reversed(TOPIC_WORDS.items()):
        match = F.lit(False)
        for word in found:
            match = match | F.contains(lowered, F.lit(word))
        topic = F.when(match, F.lit(name)).otherwise(topic)
    return topic


def token_estimate(text: Column) -> Column:
    """About four UTF-8 bytes a token, and at least one."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


@dataclass(frozen=True)
class Mix:
    """Factors by dimension and value, and the scale that turns their product into a weight.

    ``missed`` is how far the worst marginal stays from its target, as a share of the target.
    """

    factors: tuple[dict[str, float], ...]
    scale: float
    missed: float = 0.0


def weighed(rows: DataFrame, mix: Mix, strata: list[str]) -> DataFrame:
    """``rows`` with their ``weight``: how often a document of these strata is taken on average."""
    weight = F.lit(mix.scale)
    for name, factor in zip(strata, mix.factors):
        # One small row for each value that occurs.
        table = rows.sparkSession.range(1).select(
            F.explode(F.from_json(F.lit(json.dumps(factor)), "map<string,double>")).alias(name, f"{name}_factor"))
        rows = rows.join(table, name, "left")
        weight = weight * F.coalesce(f"{name}_factor", F.lit(1.0))
    return rows.withColumn("weight", weight)


def tempered(sizes: dict[str, float], evenness: float = EVENNESS) -> dict[str, float]:
    """Shares more even than those of the sizes."""
    raised = {k: v ** evenness for k, v in sizes.items()}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def rake(cells: dict[tuple[str, ...], float], targets: list[dict[str, float]]) -> Mix:
    """Fit the cells' marginals to the targets.

    A target without any tokens can't be met; the others keep their proportions. Targets that contradict each other are
    met as well as possible, with a warning.
    """
    factors: list[dict[str, float]] = [{k: 1.0 for k in t} for t in targets]
    weight, worst = dict(cells), 0.0
    for _ in range(SWEEPS):
        worst = 0.0
        for d, target in enumerate(targets):
            total = dict.fromkeys(target, 0.0)
            for cell, w in weight.items():
                total[cell[d]] += w
            present = sum(share for k, share in target.items() if total[k])
            whole = sum(total.values())
            step = {k: target[k] / present * whole / total[k] if total[k] else 1.0 for k in target}
            worst = max([worst, *(abs(s - 1) for s in step.values())])
            factors[d] = {k: f * step[k] for k, f in factors[d].items()}
            weight = {cell: w * step[cell[d]] for cell, w in weight.items()}
        if worst < TOLERANCE:
            break
    if worst >= TOLERANCE:
        warnings.warn(f"the mix misses a target by {worst:.1%}", stacklevel=2)
    taken = sum(weight.values())
    return Mix(tuple(factors), sum(cells.values()) / taken if taken else 1.0, worst)


def full_target(present: dict[str, float], given: dict[str, float]) -> dict[str, float]:
    """A share for each present value: its own, or its part of what is given for ``OTHER`` by its tokens."""
    rest = sum(tokens for value, tokens in present.items() if value not in given or value == OTHER)
    return {**{k: v for k, v in given.items() if k != OTHER},
            **{value: given.get(OTHER, 0.0) * tokens / rest for value, tokens in present.items() if value not in given or value == OTHER}}


def fit_mix(rows: DataFrame, strata: list[str], targets: list[dict[str, float] | None] | None = None) -> Mix:
    """Rake the ``tokens`` of ``rows`` to the targets: a share for each named value, and one for ``OTHER``.

    Without targets, a dimension gets its present shares made more even.
    """
    cells = {tuple(r[:-1]): float(r[-1]) for r in rows.groupBy(*strata).agg(F.sum("tokens")).collect()}
    fitted = []
    for d, given in enumerate(targets or [None] * len(strata)):
        present: dict[str, float] = {}
        for cell, tokens in cells.items():
            present[cell[d]] = present.get(cell[d], 0.0) + tokens
        fitted.append(tempered(present) if given is None else full_target(present, given))
    return rake(cells, fitted)


def draw(key: list[Column], seed: int = 0) -> Column:
    """A number from 0 up to 1 that depends on the key and the seed only, so that a repeated task draws the same."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) * F.lit(2.0 ** -53)


def copies(weight: Column, drawn: Column) -> Column:
    """How often a document is taken: the whole part of its weight, and once more if the draw falls into the rest."""
    return (F.floor(weight) + (drawn < weight - F.floor(weight)).cast("int")).cast("int")


STRATA = ["source", "lang", "topic"]


def _drawn(docs: DataFrame, key: str, text: str, seed: int, targets: list[dict[str, float] | None] | None = None) -> DataFrame:
    """Each document as ``doc`` with its strata, tokens, weight and the ``copies`` drawn for it."""
    strata = [F.coalesce(s.cast("string"), F.lit(OTHER)).alias(n) for s, n in zip((docs["source"], docs["lang"], topic_of(docs[text])), STRATA)]
    tokens = token_estimate(docs[text]).alias("tokens")
    mix = fit_mix(docs.select(*strata, tokens), STRATA, targets)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), *strata, tokens, draw([docs[key], docs[text]], seed).alias("drawn"))
    return weighed(rows, mix, STRATA).withColumn("copies", copies(F.col("weight"), F.col("drawn")))


def sample(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 0,
           targets: list[dict[str, float] | None] | None = None) -> DataFrame:
    """The sampled documents, with all their columns: one row for each time that a document is taken."""
    rows = _drawn(docs, key, text, seed, targets)
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def report(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 0,
           targets: list[dict[str, float] | None] | None = None) -> DataFrame:
    """Strata, tokens, weight and outcome of every document; ``probability`` is that of being taken at all."""
    return _drawn(docs.select(key, text, "source", "lang"), key, text, seed, targets).select(
        F.col("doc")[key].alias(key), "doc.source", "doc.lang", "topic", F.col("tokens").alias("n_tokens"), F.least(F.lit(1.0), "weight").alias("probability"),
        (F.col("copies") > 0).alias("sampled"), "weight", "copies")
