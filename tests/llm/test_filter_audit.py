"""The filter audit against applying every order of the filters document by document. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from starmart.llm.filter_audit import audit_filters


def failed(text, repeats):
    found = re.findall("[^ \t\n\x0b\x0c\r]+", text)
    return {letter for letter, fails in {
        "A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": repeats}.items() if fails}


def by_document(docs, labels):
    """(part, order, step) to the seven counts."""
    total, shapley, parts = Counter(), Counter(), {source or "" for _, _, source in docs}
    for doc_id, text, source in docs:
        part, text = source or "", text or ""
        fails = failed(text, any(other < doc_id and (t or "") == text for other, t, _ in docs))
        quality, toxic = labels.get(doc_id, (None, None))
        for order in map("".join, permutations("ABCDE")):
            alive = True
            for step, letter in enumerate(order, 1):
                key = (part, order, step)
                total[key, "redundant"] += not alive and letter in fails
                total[key, "unique_fails"] += fails == {letter}
                if alive and letter in fails:
                    alive = False
                    shapley[part, letter] += 1
                    total[key, "removed"] += 1
                    total[key, "good_lost"] += quality == 1
                    total[key, "toxic_lost"] += toxic == 1
                total[key, "kept"] += alive
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {(part, order, step): (*(total[(part, order, step), n] for n in names), shapley[part, order[step - 1]])
            for part in parts for order in map("".join, permutations("ABCDE")) for step in range(1, 6)}


def test_counts_equal_applying_each_order(spark):
    rnd = random.Random(1)
    texts = [None, "", " \n ", "word " * 250, " ".join(f"w{i}" for i in range(199)), " ".join(f"w{i}" for i in range(200)),
             "LOUD " * 300, " ".join(f"w{i}" for i in range(300)) + " $", "É " * 40, "\x0b".join(f"q{i}" for i in range(400)), "x|y"]
    docs = [(i, rnd.choice(texts), rnd.choice(["a", "b", None, ""])) for i in range(80)]
    docs += [(i + 100, f"{i} " + " ".join(f"v{j}" for j in range(210)), "a") for i in range(10)]
    labels = {i: (rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i in range(0, 110, 2)}
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, source string, part string, kept int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(table.repartition(3), marks)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    assert got == by_document(docs, labels)


def test_no_documents_and_odd_ones(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, 1, 0), (0, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert audit_filters(no_docs, labels).count() == 0
    first = {r.part: r.kept + r.removed for r in audit_filters(odd_docs, labels).filter("filter_order = 'ABCDE' and step = 1").collect()}
    assert sum(first.values()) == odd_docs.count()
