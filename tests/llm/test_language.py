import math

from pyspark.sql import functions as F

from starmart.llm import language


def slow_bits(text, training):
    """Code length of a text by looking up one context after the other."""
    counts = {}
    for t in training:
        t = language.START + t
        for i in range(language.ORDER, len(t)):
            for order in range(language.ORDER + 1):
                followers = counts.setdefault(t[i - order:i], {})
                followers[t[i]] = followers.get(t[i], 0) + 1
    text, total = language.START + text, 0.0
    for i in range(language.ORDER, len(text)):
        for order in range(language.ORDER, -1, -1):
            followers = counts.get(text[i - order:i], {})
            whole = sum(followers.values()) + len(followers)
            if text[i] in followers:
                total += math.log2(whole / followers[text[i]])
                break
            total += math.log2(whole / len(followers)) if followers else 0
        else:
            total += 8
    return total


def test_code_lengths_are_exact(monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 50)
    training = [b"the cat sat on the mat", b"that is that", "é è".encode()]
    texts = [b"the hat", b"", b"zzz", "thé cat".encode() * 30]
    got = language.code_lengths(texts, [language.ContextTree(training)])[:, 0]
    assert all(abs(g - slow_bits(t, training)) < 1e-6 for g, t in zip(got, texts))


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    test = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 4 == 2
    found = language.identify(docs.filter(test), language.train(docs, ~test)).join(docs, "doc_id")
    right, count = found.selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert right > 0.98 * count > 0


def test_odd_rows(odd_docs, no_docs):
    models = language.train(odd_docs, F.lit(True))
    got = language.identify(odd_docs, models)
    unknown = got.filter("lang_pred = 'und'").select("doc_id").distinct().count()
    assert got.count() == odd_docs.count() and unknown == 6  # null, empty and blank texts, each under two keys
    assert language.identify(no_docs, models).count() == 0
    assert {r.lang_pred for r in language.identify(odd_docs, language.train(no_docs, F.lit(True))).collect()} == {"und"}


def test_a_language_with_one_long_document_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAIN_BYTES", 60_000)
    rows = [(1, "der die das und nicht ein schönes Haus " * 30_000, "de")] + [(i, f"the house and the garden number {i} " * 9, "en") for i in range(2, 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.train(docs, F.lit(True))
    assert set(models) == {"de", "en"}
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, models).collect()}
    assert found[1] == "de" and found[2] == "en"
