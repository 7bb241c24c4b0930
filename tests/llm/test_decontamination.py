import random
import tracemalloc

import numpy as np

from starmart.llm import decontamination as decon

WORDS = [a + b for a in ("th", "re", "on", "er", "st", "an") for b in ("ing", "ed", "ble", "a", "ion", "ou", "")]


def prose(seed, words):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(words))


def edited(text, edits, seed):
    rnd, chars = random.Random(seed), list(text)
    for _ in range(edits):
        at = rnd.randrange(len(chars))
        chars[at:at + rnd.randrange(2)] = rnd.choice(["", "q", "z"])
    return "".join(chars)


def distance_inside(segment, text):
    """Edits between a segment and the best stretch of a text, by the full table."""
    chars, steps = np.array(list(text)), np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, c in enumerate(segment):
        new = np.append(i + 1, np.minimum(row[:-1] + (chars != c), row[1:] + 1))
        row = np.minimum.accumulate(new - steps) + steps
    return row.min()


def test_finds_what_the_full_table_finds():
    items = [(i, prose(i, 22)[:120]) for i in range(6)]
    index = decon.PassageIndex(items)
    for seed in range(60):
        item, text = items[seed % 6]
        doc = prose(100 + seed, 40) + " " + edited(text, seed % 12, seed) + " " + prose(200 + seed, 40)
        got = {i for _, i, _, _ in decon._search([doc], index)}
        want = {k for k, (_, t) in enumerate(items) if any(
            distance_inside(s, doc) <= int(decon.EDIT_RATE * len(s)) for s in (t, *(t[a:a + 48] for a in range(0, len(t) - 47, 8))))}
        assert got == want


def test_documents(spark, odd_docs, no_docs):
    long = prose(1, 60)
    bench = spark.createDataFrame([(1, long), (2, None), (3, "short"), (4, long)], "item_id long, text string")
    rows = [(100, "x " * 999 + long.upper() + " y"), (101, prose(2, 300)), (102, long.replace(" ", "\n")), (103, long[:40])]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in decon.find_passages(docs, bench).collect()} == {(100, 1), (100, 4), (102, 1), (102, 4)}
    kept = decon.drop_contaminated(docs, bench)
    assert kept.count() == docs.count() - 2 and kept.columns == docs.columns
    assert decon.drop_contaminated(no_docs, bench).count() == 0
    assert decon.find_passages(docs, bench.limit(0)).count() == 0


def test_passage_across_pieces(monkeypatch):
    monkeypatch.setattr(decon, "PIECE_CHARS", 500)
    text = prose(3, 30)[:100]
    index = decon.PassageIndex([(1, text)])
    for at in range(380, 520, 7):
        assert decon._search([prose(4, 400)[:at] + text + prose(5, 100)], index)


def test_case_of_all_letters():
    text = "Über größere Äcker zögen früh die Öchslein, schön übermütig und müde fürwahr, über öde Hügel, außen grün."
    index = decon.PassageIndex([(1, text)])
    for copy in (text.replace("ß", "z").upper(), "İ" * 300 + text.lower()):
        assert {i for _, i, _, _ in decon._search([copy], index)} == {0}


def test_excerpts_at_every_offset():
    items = [(1, prose(6, 60)[:200]), (2, prose(7, 40)[:110])]
    index = decon.PassageIndex(items)
    for item, text in items:
        for at in range(len(text) - 54):
            doc = prose(8, 30) + " " + text[at:at + 55] + " " + prose(9, 30)
            assert item in {index.items[i] for _, i, _, _ in decon._search([doc], index)}, at


def test_repetitive_texts_take_little_memory():
    rule = "Question 7\n" + "-" * 80 + "\n" + prose(11, 12)
    index = decon.PassageIndex([(1, rule), (2, prose(12, 30))])
    doc = prose(13, 50) + "-" * 1_000_000 + prose(14, 50) + "-=" * 300_000 + rule + "ab " * 200_000
    tracemalloc.start()
    found = decon._search([doc], index)
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()
    assert {item for _, item, _, _ in found} == {0}
    at = doc.index(rule)
    assert any(abs(start - at) < 200 for _, _, start, _ in found)


def test_pairs_are_counted_in_parts(monkeypatch):
    items = [(i, prose(i, 22)[:120]) for i in range(6)]
    doc = " ".join(edited(text, 3, i) + prose(i + 50, 30) for i, text in items)
    whole = decon._search([doc], decon.PassageIndex(items))
    monkeypatch.setattr(decon, "PAIRS", 50)
    assert decon._search([doc], decon.PassageIndex(items)) == whole and whole


def test_short_items_match_between_word_borders(spark):
    bench = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "Faust"), (3, prose(1, 60))], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So: who wrote\nFaust? Goethe."), (2, "xwho wrote faust?"), (3, "Faust"), (4, "who wrote faust?"), (5, "Who wrote Fausta?")],
                                 "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decon.find_passages(docs, bench).collect()} == {(1, 1), (4, 1)}
