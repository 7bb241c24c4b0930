"""How filters of a corpus interact: what each removes at each place of every order in which they can be applied.

Documents are first counted by source and by the set of filters they fail, which leaves at most 32 cells for a source.
Each cell then goes through all orders at once, as an array that holds one entry for each order and step.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import bind, stored, words

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = "#$%&*|"
#: A: too few words. B: too few of them differ. C: too many capitals. D: holds a symbol. E: repeats an earlier document.
FILTERS = "ABCDE"

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_filters(text: Column, repeats: Column) -> Column:
    """The letters of the filters that a text fails, in the order of ``FILTERS``."""
    def by_words(found: Column) -> Column:
        count = F.size(found)
        return F.concat(F.when(count < MIN_WORDS, "A").otherwise(""),
                        F.when(100 * F.size(F.array_distinct(found)) < MIN_DISTINCT_PERCENT * count, "B").otherwise(""))

    length = F.char_length(text)
    capitals = length - F.char_length(F.translate(text, ascii_uppercase, ""))
    return F.concat(bind(words(text), by_words),
                    F.when(100 * capitals > MAX_CAPITALS_PERCENT * length, "C").otherwise(""),
                    F.when(F.char_length(F.translate(text, SYMBOLS, "")) < length, "D").otherwise(""),
                    F.when(repeats, "E").otherwise(""))


def _steps_of(order: Column, failed: Column, rows: Column, good: Column, toxic: Column) -> Column:
    """What the filters of one order do to a cell, one struct of ``COUNTS`` for each step."""
    nothing = F.lit(0).cast("long")

    def apply(state: Column, letter: Column) -> Column:
        fails, alive = F.contains(failed, letter), state["alive"]
        removed = alive & fails
        step = F.struct(
            F.when(alive & ~fails, rows).otherwise(nothing).alias("kept"), F.when(removed, rows).otherwise(nothing).alias("removed"),
            F.when(fails & ~alive, rows).otherwise(nothing).alias("redundant"),
            F.when(failed == letter, rows).otherwise(nothing).alias("unique_fails"),
            F.when(removed, good).otherwise(nothing).alias("good_lost"), F.when(removed, toxic).otherwise(nothing).alias("toxic_lost"))
        return F.struct((alive & ~fails).alias("alive"), F.array_append(state["steps"], step).alias("steps"))

    start = F.struct(F.lit(True).alias("alive"), F.array().cast(_array_of_counts()).alias("steps"))
    return F.aggregate(F.split(order, ""), start, apply, lambda state: state["steps"])


def _array_of_counts() -> str:
    return f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>"


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every source, order of the filters and step.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic. A null text is empty, a null source the
    empty one. A document repeats an earlier one if any smaller doc_id has the same text; rows that share a doc_id don't
    repeat each other. A document counts as good or toxic if any of its labels says so.

    Columns: part, the source; filter_order; step, from 1; kept after this step; removed by it; redundant, failing its filter but
    removed before; unique_fails, failing no other filter; good_lost and toxic_lost, labelled documents removed here; shapley, what its
    filter removes in all orders together.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    seen = stored(texts.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                               failed_filters(F.col("text"), F.lit(False)).alias("failed")), "filters")
    first = seen.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Both sides of each join have a document once, so no text with many copies meets itself.
    cells = seen.join(first, ["doc_id", "digest"], "left").join(marked, "doc_id", "left").groupBy(
        "part", F.concat("failed", F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), "E").otherwise("")).alias("failed")).agg(
        F.count("*").alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = F.flatten(F.transform(orders, lambda order: _steps_of(order, *map(F.col, ("failed", "rows", "good", "toxic")))))
    summed = F.aggregate(
        F.collect_list(steps), F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(c) for c in COUNTS]), factorial(len(FILTERS)) * len(FILTERS)),
        lambda total, cell: F.zip_with(total, cell, lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS])))
    found = cells.groupBy("part").agg(summed.alias("counts")).select("part", F.posexplode("counts").alias("at", "count"))
    order = F.element_at(orders, F.floor(F.col("at") / len(FILTERS)).cast("int") + 1)
    by_step = found.select("part", order.alias("filter_order"), (F.col("at") % len(FILTERS) + 1).alias("step"), "count.*")
    letter = F.substring("filter_order", F.col("step"), 1)
    shapley = by_step.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return by_step.withColumn("letter", letter).join(shapley, ["part", "letter"]).select("part", "filter_order", "step", *COUNTS, "shapley")
