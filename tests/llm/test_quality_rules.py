import re
from collections import Counter

from starmart.llm import quality_rules as quality


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    passages = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if passages[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_direct_count(spark, odd_docs):
    passage = "one two three four five six seven eight nine"
    texts = [f"{passage} x {passage} {passage}", "a b " * 30, "same line here\n" * 5 + "other", "| a | b |\n" * 3, f"{passage} {passage[4:]} z"]
    made = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(made)
    for r in docs.select("text", quality.judge(docs["text"]).alias("j")).collect():
        assert (r.j.n_words, r.j.word_chars, r.j.n_symbols, r.j.n_dup_lines, r.j.n_repeat_words) == slow_counts(r.text), r.text


def test_verdicts(spark):
    prose = " ".join(f"the word{i} of a place{i} and time{i}." for i in range(20))
    rows = {1: prose, 2: prose.replace(" ", "$$$ "), 3: "too short", 4: (prose[:200] + " ") * 9, 5: "go " * 8 + prose + " no" * 90, 6: "line is here\n" * 9}
    kept = quality.keep_good(spark.createDataFrame(list(rows.items()), "doc_id long, text string"))
    assert [r.doc_id for r in kept.collect()] == [1]


def test_empty_table_and_other_columns(odd_docs, no_docs):
    assert quality.report(no_docs).count() == 0
    assert quality.keep_good(odd_docs).columns == odd_docs.columns


def test_agrees_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    judged = quality.report(spark.read.parquet(f"{folder}/documents.parquet")).filter("not base_failed").join(labels, "doc_id")
    right, count = judged.selectExpr("sum(int(kept = (quality = 1)))", "count(*)").first()
    assert right >= 0.99 * count > 0


def test_stop_words_only_count_in_languages_with_a_list(spark):
    text = " ".join(f"слово{i} место{i * 7}" for i in range(80))
    docs = spark.createDataFrame([(1, text, "ru"), (2, text, "en"), (3, text, "en-GB"), (4, text, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [1]
    assert quality.keep_good(docs.drop("lang")).count() == 0
