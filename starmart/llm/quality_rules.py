"""Rule-based text quality: a table of thresholds compiled into one projection.

Each text is reduced to a few exact counts (words, characters, symbols,
repeated lines, repeated passages, stop words). A rule bounds the ratio of two
counts; the whole table becomes one column expression, so a corpus is judged in
a single scan without a shuffle and without leaving the JVM.

Defined results: a null, empty or blank text has no words, so every count is 0
and it fails for having too few words. Equal texts in the same language get equal
verdicts. A rule for some languages spares documents whose ``lang`` names another;
without that column, or where it is null, it holds. Other columns aren't read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import bind, words

#: Characters counted as symbols: markup, table borders and other junk that prose hardly uses.
SYMBOLS = "#*$%&|<>"
#: A passage is this many words long; a word in a passage that occurs twice counts as repeated.
PASSAGE_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Frequent function words of these languages: English, French, German and Spanish.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "on", "with", "as", "was", "be", "by", "or", "this", "are", "from",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "qui", "dans", "pour", "par",
    "der", "die", "das", "den", "dem", "und", "ist", "ein", "eine", "nicht", "von", "zu", "mit", "auf", "im", "sich",
    "el", "los", "las", "del", "y", "en", "es", "se", "no", "con", "por", "una", "su",
)


@dataclass(frozen=True)
class Rule:
    """Texts of at least ``from_words`` words, in one of the ``languages`` if any are named, need ``least <= part / whole <= most``."""

    name: str
    part: str
    whole: str
    least: float = 0.0
    most: float = float("inf")
    from_words: int = 0
    languages: tuple[str, ...] = ()


#: The thresholds. Ratios of ordinary prose in any of the four languages lie well inside them.
RULES = (
    Rule("length", "n_words", "one", least=MIN_WORDS),
    Rule("word_length", "word_chars", "n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.4),
    Rule("repeated_neighbours", "n_echo_words", "n_words", most=0.2),
    Rule("stop_words", "n_stop_words", "n_words", least=0.02, from_words=100, languages=STOP_WORD_LANGUAGES),
)


def _from(items: Column, skip: int) -> Column:
    return F.slice(items, skip + 1, F.size(items))


def _passage_hashes(hashes: Column) -> Column:
    """The hash of the passage that starts at each word, built by doubling its length three times.

    Passages at the end are shorter than ``PASSAGE_WORDS``; no two of them are equally long, so none repeats.
    """
    def doubled(items: Column, length: int) -> Column:
        if length == PASSAGE_WORDS:
            return items
        pairs = F.zip_with(items, _from(items, length), lambda a, b: F.xxhash64(a, b))
        return bind(pairs, lambda longer: doubled(longer, 2 * length))

    return doubled(hashes, 1)


def _covered(hashes: Column) -> Column:
    """Words inside passages that occur twice or more, given the hash of the passage at each position."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = bind(placed, lambda s: F.transform(s, lambda x, i: F.when(
        (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]), x["i"])))
    starts = F.sort_array(F.array_compact(again))
    steps = bind(starts, lambda s: F.transform(s, lambda x, i: F.coalesce(
        F.least(F.get(s, i + 1) - x, F.lit(PASSAGE_WORDS)), F.lit(PASSAGE_WORDS))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def text_counts(text: Column) -> Column:
    """A struct of the exact counts that rules refer to, all long."""
    text = F.coalesce(text, F.lit(""))
    filled = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")

    def count(words_: Column, hashes: Column) -> Column:
        passages = _passage_hashes(hashes)
        return F.struct(
            F.size(words_).cast("long").alias("n_words"),
            F.size(F.filter(words_, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(F.array_compact(F.zip_with(hashes, _from(hashes, 1), lambda a, b: F.when(a == b, True))))
            .cast("long").alias("n_echo_words"),
            bind(passages, lambda p: F.when(F.size(F.array_distinct(p)) < F.size(p), _covered(p)).otherwise(0))
            .cast("long").alias("n_repeat_words"),
        )

    by_word = bind(words(text), lambda w: bind(F.transform(w, lambda x: F.xxhash64(x)), lambda h: count(w, h)))
    by_line = bind(filled, lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")))
    blanks = F.length(F.regexp_replace(text, "[^ \\x09-\\x0D]+", ""))
    symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))
    return bind(F.struct(by_word.alias("w"), by_line.alias("l")), lambda c: F.struct(
        *[c["w"][k].alias(k) for k in ("n_words", "n_stop_words", "n_echo_words", "n_repeat_words")],
        *[c["l"][k].alias(k) for k in ("n_lines", "n_dup_lines")],
        (F.length(text) - blanks).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        F.lit(1).cast("long").alias("one"),
    ))


def base_failed(counts: Column) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def broken_rules(counts: Column, rules: tuple[Rule, ...] = RULES, lang: Column | None = None) -> Column:
    """The names of the rules that a text breaks, in the table's order. Ratios are compared by multiplication, so nothing divides by 0."""
    def broken(r: Rule) -> Column:
        part, whole = counts[r.part].cast("double"), counts[r.whole].cast("double")
        outside = part < r.least * whole
        if r.most != float("inf"):
            outside = outside | (part > r.most * whole)
        if r.languages and lang is not None:
            outside = outside & F.coalesce(F.lower(F.substring_index(lang, "-", 1)).isin(*r.languages), F.lit(True))
        return F.when(outside & (counts["n_words"] >= r.from_words), F.lit(r.name))

    return F.array_compact(F.array(*[broken(r) for r in rules])) if rules else F.array().cast("array<string>")


def judge(text: Column, rules: tuple[Rule, ...] = RULES, lang: Column | None = None) -> Column:
    """A struct of the counts, ``base_failed``, the broken ``rules`` and the verdict ``kept``."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words", "n_echo_words")
    return bind(text_counts(text), lambda c: bind(broken_rules(c, rules, lang), lambda broken: F.struct(
        *[c[n].alias(n) for n in names], base_failed(c).alias("base_failed"), broken.alias("broken_rules"),
        (~base_failed(c) & (F.size(broken) == 0)).alias("kept"))))


def _language(docs: DataFrame) -> Column | None:
    return docs["lang"] if "lang" in docs.columns else None


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.filter(judge(docs[text], rules, _language(docs))["kept"])


def report(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict of every document."""
    judged = docs.select(docs[key].alias("key"), judge(docs[text], rules, _language(docs)).alias("j"))
    return judged.select(F.col("key").alias(key), "j.*")
