import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import simhash
from starmart.operators.components import components


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(items, linked):
    """Least reachable item of each, by repeated search."""
    found = {}
    for start in sorted(items):
        if start not in found:
            queue = [start]
            found[start] = start
            while queue:
                x = queue.pop()
                for y in items:
                    if y not in found and linked(x, y):
                        found[y] = start
                        queue.append(y)
    return found


def test_groups_equal_brute_force(spark, odd_docs):
    base = [f"w{i}" for i in range(300)]
    rows = [(100 + i, " ".join(base[:i * 7] + [f"edit{i}"] + base[i * 7 + 1:])) for i in range(40)]  # near copies made for the test
    rows += [(200 + i, " ".join(f"{i}x{k}" for k in range(60))) for i in range(20)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {k: slow_fingerprint(t) for k, t in texts.items()}
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in got)
    named = {k: v for k, v in prints.items() if k is not None}
    expected = roots(named, lambda a, b: (named[a] ^ named[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == expected


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=8), st.lists(st.tuples(st.integers(0, 7), st.sets(st.integers(0, 63), max_size=6)), max_size=60),
       st.integers(1, 10**10))
def test_parts_lose_no_link(centres, edits, size):
    """Any two fingerprints within the distance meet in a bucket of the planned parts, however many documents the plan is for."""
    fps = np.unique(np.array([*centres, *(centres[c % len(centres)] ^ sum(1 << b for b in bits) for c, bits in edits)], np.uint64))
    bits = np.unpackbits(fps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    parts = simhash.plan_parts(bits.T @ bits * size / len(fps), size, 4)
    for a in fps:
        for b in fps:
            if np.bitwise_count(a ^ b) <= 4:
                assert any(sum(int(a ^ b) >> i & 1 for i in p.bits) <= p.threshold for p in parts)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(70, 71), (71, 70), (80, 80), (None, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 70: 70, 71: 70}


def test_one_of_each_group_stays(spark, odd_docs, no_docs):
    kept = simhash.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    groups = {r.component_id for r in simhash.near_duplicates(odd_docs).collect() if r.doc_id is not None}
    assert sorted(i for i in ids if i is not None) == sorted(groups)
    assert simhash.keep_one(no_docs).count() == 0
