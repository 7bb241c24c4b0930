import pytest

#: Made-up rows for the tests: nulls, blanks, ties, repeats, clashing column names.
ODD_TEXTS = [None, "", " \n\t ", "a", "word " * 50, "Ünïcode é😀 text\nwith lines\nwith lines", "x" * 5000, "\0odd\x0bblanks\r\n"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Each odd text twice under its own key, one row repeated in full, one null key, and columns named like results."""
    rows = [(i, t, "en", "s", 0, "mine", 1) for i, t in enumerate(ODD_TEXTS * 2)]
    rows += [rows[4], (None, "no key here", None, None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, shard int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
