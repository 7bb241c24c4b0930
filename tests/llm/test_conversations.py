"""Conversation repair against every possible edit of short conversations. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from starmart.llm import conversations
from starmart.llm.conversations import cheapest_edits

SOUND = re.compile(r"(s?(ua)+)?")
ANYTHING_INSERTED = ["", "u", "a", "ua", "au", "aa", "uu"]


def by_trying_all(turns):
    """(cost, audit, letters) of the best of all edits with at most two insertions in a row."""
    each = []
    for initial, fault in zip(turns[::2], turns[1::2]):
        late = fault == "t"
        each.append([("D", 3, "")] + ([] if fault in "bd" else [("K", late, initial), ("U", 2 + late, "u"), ("A", 2 + late, "a")]))
    best = None
    for inserted in itertools.product(ANYTHING_INSERTED, repeat=len(each) + 1):
        for edits in itertools.product(*each):
            roles = inserted[0] + "".join(e[2] + i for e, i in zip(edits, inserted[1:]))
            if SOUND.fullmatch(roles):
                letters = inserted[0] + "".join(e[0] + i for e, i in zip(edits, inserted[1:]))
                cost = sum(e[1] for e in edits) + 2 * sum(map(len, inserted))
                found = (cost, letters.translate(str.maketrans("uaUA", "IIRR")), letters)
                best = min(best or found, found)
    return best


def test_cheapest_edits_equal_the_best_of_all():
    every = ["".join(t) for t in itertools.product("sua?", ".tbd")]
    for turns in every + ["".join(t) for t in itertools.product(every, repeat=2)]:
        cost, _, letters = by_trying_all(turns)
        assert cheapest_edits(turns) == (cost, letters), turns
    rnd = random.Random(1)
    for _ in range(25):
        turns = "".join(rnd.choices(every, k=3))
        cost, _, letters = by_trying_all(turns)
        assert cheapest_edits(turns) == (cost, letters), turns


def plain_report(rows):
    """The report of one conversation, by reading its turns one after another."""
    rows = [(NO_NUMBER if t is None else t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda row: (row[0], row[1], hashlib.sha256(row[2].encode()).digest()))
    seen, turns = set(), ""
    for _, role, text in rows:
        last = text.strip(" \t\n\x0b\x0c\r")[-1:]
        fault = "b" if not last else "d" if (role, text) in seen else "t" if last not in ".!?" else "."
        seen.add((role, text))
        turns += (role[:1] if role[:1] in ("s", "u", "a") else "?") + fault
    cost, letters = cheapest_edits(turns)
    read, lines = iter(rows), []
    for letter in letters:
        if letter in "ua":
            lines.append({"u": "user:", "a": "assistant:"}[letter])
        else:
            _, role, text = next(read)
            if letter != "D":
                lines.append({"K": role, "U": "user", "A": "assistant"}[letter] + ":" + text)
    numbers = {t for t, *_ in rows if t != NO_NUMBER}
    initials = turns[::2]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, turns[1::2].count("b"), turns[1::2].count("d"),
            turns[1::2].count("t"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost,
            letters.translate(str.maketrans("uaUA", "IIRR")), hashlib.sha256("\n".join(lines).encode()).hexdigest())


NO_NUMBER = -(1 << 63)


def test_report_equals_reading_turn_by_turn(spark):
    rnd = random.Random(2)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "a: b\nc.", "long " * 500 + "."]
    rows = []
    for conv in range(60):
        for turn in range(rnd.randrange(1, 9) if conv else 1000):  # the first one has several segments
            if rnd.random() < 0.9:
                text = rnd.choice(texts) if rnd.random() < 0.5 else f"Turn {turn}."
                role = rnd.choice(["user", "assistant"][turn % 2:] + ["assistant", "system", "tool", None, ""][:rnd.choice([1, 1, 5])])
                rows += [(conv, None if rnd.random() < 0.03 else turn, role, text, "clash")] * rnd.choice([1, 1, 1, 1, 2, 5])
    rows.append((None, 1, "user", "Nobody's turn.", "clash"))
    rnd.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segment string").repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.report(table).collect()}
    groups = {}
    for conv, *row, _ in rows[:]:
        groups.setdefault(conv, []).append(tuple(row))
    groups.pop(None)
    assert got == {conv: plain_report(turns) for conv, turns in groups.items()}
    repaired = {}
    for r in conversations.repair(table).orderBy("conv_id", "segment", "place").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert all(hashlib.sha256("\n".join(repaired.get(c, [])).encode()).hexdigest() == r[-1] for c, r in got.items())


def test_no_rows(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.report(nothing).count() == 0 and conversations.repair(nothing).count() == 0
