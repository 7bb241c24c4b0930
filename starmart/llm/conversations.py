"""Repair of conversations that lost, repeated, emptied or mislabelled turns.

A sound conversation may open with one system turn; then user and assistant take
turns, and the assistant has the last word. The cheapest edits that lead there are
found on a lattice of turns read and turns written, searched from both ends.

Long conversations are cut into segments by turn number, so no task holds all texts
of one. What a task does hold for a whole conversation is two characters for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import BLANKS, stored

#: Turn numbers in one segment.
SEGMENT = 128
#: What each edit costs; keeping a turn costs nothing.
REROLE, DELETE, INSERT = 2, 3, 2
#: What a truncated turn costs that isn't deleted.
TRUNCATED = 1

#: Writing a sound conversation: nothing yet, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may come next, and the state after it. A system turn may only come first.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
SOUND_ENDS = (START, ASSISTANT)

#: What ``report`` gives for a conversation of which nothing is left.
NOTHING_DIGEST = hashlib.sha256().hexdigest()

#: A turn without a number comes first.
NO_TURN = -(1 << 63)


def _steps(node: int, turns: str) -> Iterator[tuple[str, int, int]]:
    """The edits possible at a lattice node: letter, next node, cost.

    A node is four times the number of turns read plus the state of writing. ``turns``
    has two characters for each turn: the initial of its role and its fault. Letters:
    D deletes, u and a insert a turn, K keeps one, U and A keep its text under another role.
    """
    read, state = divmod(node, 4)
    role, after = NEXT[state]
    if 2 * read < len(turns):
        initial, fault = turns[2 * read], turns[2 * read + 1]
        yield "D", node + 4, DELETE
        if fault in ".t":
            extra = TRUNCATED if fault == "t" else 0
            if initial == role:
                yield "K", 4 * read + 4 + after, extra
            elif initial == "s" and state == START:
                yield "K", 4 * read + 4 + SYSTEM, extra
            yield role.upper(), 4 * read + 4 + after, REROLE + extra
    yield role, 4 * read + after, INSERT


def _steps_back(node: int, turns: str) -> Iterator[tuple[int, int]]:
    """The nodes from which one edit leads to ``node``, and its cost."""
    read, state = divmod(node, 4)
    for at in ((read, read - 1) if read else (read,)):
        for before in range(4):
            for _, reached, cost in _steps(4 * at + before, turns):
                if reached == node:
                    yield 4 * at + before, cost


#: The order in which equally cheap edits are preferred, by the letters of the audit: D, I, K, R.
PREFERENCE = "DuaKUA"


@lru_cache(maxsize=10_000)  # most conversations are short and share few patterns of faults
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the letters (see ``_steps``) of the cheapest edits that make a conversation sound.

    Two searches by least cost, from the start and from the sound ends, run until together
    they have spent more than the best meeting costs, so that every equally cheap crossing is known. The
    way through them whose audit is least is then walked from the start.
    """
    size = len(turns) // 2
    spent, rest = {START: 0}, {4 * size + state: 0 for state in SOUND_ENDS}
    ahead, behind = [(0, START)], [(0, node) for node in rest]
    best = spent[START] + rest[START] if START in rest else None
    while ahead and behind and (best is None or ahead[0][0] + behind[0][0] <= best):
        forward = len(ahead) <= len(behind)
        heap, known, other = (ahead, spent, rest) if forward else (behind, rest, spent)
        cost, node = heappop(heap)
        if cost > known[node]:
            continue
        for *_, reached, c in _steps(node, turns) if forward else _steps_back(node, turns):
            if reached not in known or cost + c < known[reached]:
                known[reached] = cost + c
                heappush(heap, (cost + c, reached))
                if reached in other and (best is None or cost + c + other[reached] < best):
                    best = cost + c + other[reached]
    # The way from each crossing back to the start: what is left to spend from there.
    open_ends = list(rest)
    while open_ends:
        node = open_ends.pop()
        for before, cost in _steps_back(node, turns):
            if before in spent and spent[before] + cost + rest[node] == best and rest.get(before, best + 1) > cost + rest[node]:
                rest[before] = cost + rest[node]
                open_ends.append(before)
    node, cost, letters = START, 0, []
    while node // 4 < size or rest[node]:
        letter, node, step = min(((letter, reached, c) for letter, reached, c in _steps(node, turns)
                                  if reached in rest and cost + c + rest[reached] == best),
                                 key=lambda found: PREFERENCE.index(found[0]))
        cost += step
        letters.append(letter)
    return best, "".join(letters)


def _by_turn(letters: str, turns: str) -> list[str]:
    """The letters of each distinct turn: insertions before it, its own edit, the deletion of its copies.

    Copies of the turn before have their fault in upper case. Insertions at the end go to the last turn.
    """
    found, pending, read = [], "", 0
    for letter in letters:
        pending += letter
        if letter not in "ua":
            if turns[2 * read + 1].isupper():
                found[-1] += pending
            else:
                found.append(pending)
            pending, read = "", read + 1
    if pending:
        found[-1] += pending
    return found


PLAN = "blank long, duplicate long, truncated long, illegal long, cost long, edits array<array<string>>"


def _plan(segments: pd.Series) -> pd.DataFrame:
    rows = []
    for parts in segments:
        coded = "".join(parts)
        turns = coded.replace("B", "b").replace("C", "d").replace("c", "d")
        faults, initials = turns[1::2], turns[::2]
        cost, letters = cheapest_edits(turns)
        edits, done = _by_turn(letters, coded), 0
        by_segment = []
        for part in parts:
            size = sum(not fault.isupper() for fault in part[1::2])
            by_segment.append(edits[done:done + size])
            done += size
        rows.append((faults.count("b"), faults.count("d"), faults.count("t"),
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, by_segment))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "edits"])


def _messages(conversations: DataFrame) -> DataFrame:
    """The columns that count, in a form that sorts and joins: a null role or text is one space."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(NO_TURN)).alias("segment"),
        F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("at"), F.coalesce("role", F.lit(" ")).alias("role"),
        text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored, as are rows
    without conv_id. Rows are read by turn, those without one first, those of one turn by role and digest of the text.
    A row's fault is the first that applies: blank; duplicate (role and text came before); truncated
    (the last character isn't ``.``, ``!`` or ``?``).

    Columns: conv_id; gaps, the turn numbers missing between the first and the last; blank, duplicate and truncated,
    the rows with each fault; illegal, the neighbours whose roles can't follow each other; cost; audit, the initials of the
    edits (Keep, Rerole, Delete, Insert); segments and edits, the letters of each distinct turn.
    """
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    turns = _messages(conversations).select(
        "conv_id", "segment", "at", "role", "digest", (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"))
    turns = turns.groupBy(*turns.columns).agg(F.count("*").alias("copies"))
    first = turns.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at"), F.lit(True).alias("first"))
    turns = turns.join(first, ["conv_id", "role", "digest", "at"], "left")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    fault = F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(F.col("truncated"), "t").otherwise(".")
    copy = F.when(F.col("blank"), "B").otherwise("C")
    code = F.concat(initial, fault, F.repeat(F.concat(initial, copy), (F.col("copies") - 1).cast("int")))
    numbered = F.when(F.col("at") != NO_TURN, F.col("at"))
    segments = turns.groupBy("conv_id", "segment").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "role", "digest", code.alias("code")))),
                                 lambda turn: turn["code"]), "").alias("turns"),
        F.size(F.collect_set(numbered)).alias("numbers"), F.min(numbered).alias("least"), F.max(numbered).alias("greatest"))
    whole = segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", "turns"))).alias("parts"),
        F.coalesce(F.max("greatest") - F.min("least") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"))
    planned = whole.select("conv_id", "gaps", "parts.segment", F.pandas_udf(_plan, PLAN)("parts.turns").alias("plan"))
    audit = F.translate(F.array_join(F.flatten("plan.edits"), ""), "uaUA", "IIRR")
    return planned.select("conv_id", "gaps", "plan.blank", "plan.duplicate", "plan.truncated", "plan.illegal", "plan.cost",
                          audit.alias("audit"), F.col("segment").alias("segments"), "plan.edits")


def _repaired_segments(conversations: DataFrame, plan: DataFrame) -> DataFrame:
    """The sound turns of each segment, in order, and how many segments the conversation has."""
    # Copies go first: they are deleted in any case, and one row may have very many.
    texts = _messages(conversations).distinct().groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(F.struct("at", "role", "digest", "text"))).alias("turns"))
    edits = plan.select("conv_id", F.size("segments").alias("of"), F.inline(F.arrays_zip("segments", "edits"))).withColumnRenamed(
        "segments", "segment")

    def turn(role, text):
        return F.struct(role.alias("role"), text.alias("text"))

    def edited(row, letters):
        user, assistant, empty = F.lit("user"), F.lit("assistant"), F.lit("")
        return F.transform(F.split(F.regexp_replace(letters, "D", ""), ""), lambda letter: F.when(letter == "K", turn(row["role"], row["text"]))
                           .when(letter == "U", turn(user, row["text"])).when(letter == "A", turn(assistant, row["text"]))
                           .when(letter == "u", turn(user, empty)).when(letter == "a", turn(assistant, empty)))

    written = F.filter(F.flatten(F.zip_with("turns", "edits", edited)), lambda t: t.isNotNull())
    return texts.join(edits, ["conv_id", "segment"]).select("conv_id", "segment", "of", written.alias("turns"))


def repair(conversations: DataFrame) -> DataFrame:
    """The repaired conversations, one row for each turn: conv_id, segment, place (in the segment, from 0), role, text."""
    segments = _repaired_segments(conversations, stored(plan_repairs(conversations), "repairs"))
    return segments.select("conv_id", "segment", F.posexplode("turns").alias("place", "turn")).select(
        "conv_id", "segment", "place", "turn.role", "turn.text")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation whose segments come one after another."""
    def found(key, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], key_type), pa.array([digest.hexdigest()])],
                                          ["conv_id", "repaired_sha256"])

    current = digest = None
    for batch in batches:
        key_type = batch.schema.field("conv_id").type
        for key, text in zip(batch.column("conv_id").to_pylist(), batch.column("text")):
            if digest is None or key != current:
                if digest is not None:
                    yield found(current, digest)
                current, digest, started = key, hashlib.sha256(), False
            if text.is_valid:
                digest.update((b"\n" if started else b"") + text.as_py().encode())
                started = True
    if digest is not None:
        yield found(current, digest)


def report(conversations: DataFrame) -> DataFrame:
    """Faults, cost and audit of each conversation (see ``plan_repairs``), and the SHA-256 of its repaired turns.

    The digest covers ``role:text`` of every turn, joined by line breaks. A conversation of several segments is
    digested as its segments stream by, one after another, as SHA-256 demands.
    """
    plan = stored(plan_repairs(conversations), "repairs")
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    texts = _repaired_segments(conversations, plan).select(
        "conv_id", "segment", "of", F.when(F.size("turns") > 0, F.array_join(lines, "\n")).alias("text"))
    short = texts.filter("of = 1").select("conv_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("repaired_sha256"))
    long = texts.filter("of > 1").repartition("conv_id").sortWithinPartitions("conv_id", "segment").select("conv_id", "text").mapInArrow(
        _digests, short.schema)
    return plan.drop("segments", "edits").join(short.union(long), "conv_id")
