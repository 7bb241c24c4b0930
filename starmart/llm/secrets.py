"""Secrets in texts, found through an inverted index of trigrams.

From each rule's regular expression a Boolean trigram query is derived: trigrams that
every match must hold. The index lists, for each trigram in use, the texts that hold
it. Intersecting and joining those lists gives the candidates of a rule, and only
they are searched with its expression. A rule whose matches need not hold any fixed
trigram, such as a run of hexadecimal digits, is tried on every text.

All work on texts is done with column functions. Positions count code points; the end
is exclusive. Defined results: a null or empty text holds nothing. Equal texts get
equal results. Texts with very many secrets stay whole: positions are summed up by
doubling steps, not one by one.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import bind, stored


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: an expression valid in both Java and Python, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Kinds that hold for every text, then token formats that their issuers publish.
RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")

#: Fixed strings considered at once while a query is derived; more alternatives split the run.
MAX_STRINGS = 12


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that all hold for each match; a clause lists alternatives, of which one has all its trigrams in the text.

    Trigrams are lower case, to be looked up in lower-cased texts. No clause: nothing is certain.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(run: set[str]) -> None:
        if all(len(s) >= 3 for s in run):
            clauses.append(sorted({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}, key=sorted))

    def strings(item: tuple) -> set[str] | None:
        """All strings that an item can match, if they are few."""
        kind, value = item
        if kind is ops.LITERAL:
            return {chr(value).lower()}
        if kind is ops.IN:
            if any(k is not ops.LITERAL for k, _ in value):
                return None
            return {chr(v).lower() for _, v in value}
        if kind is ops.SUBPATTERN:
            return sequence(value[3])
        if kind is ops.BRANCH:
            options = [sequence(branch) for branch in value[1]]
            return None if None in options else set().union(*options)
        if kind is ops.MAX_REPEAT and value[1] == 1:
            inner = sequence(value[2])
            return None if inner is None else inner | {""}
        return None

    def sequence(items: parser.SubPattern) -> set[str] | None:
        run = {""}
        for item in items:
            options = strings(item)
            if options is None or len(run) * len(options) > MAX_STRINGS:
                return None
            run = {a + b for a, b in product(run, options)}
        return run

    def walk(items: parser.SubPattern) -> None:
        run = {""}
        for item in items:
            options = strings(item)
            if options is not None and len(run) * len(options) <= MAX_STRINGS:
                run = {a + b for a, b in product(run, options)}
                continue
            close(run)
            run = options if options is not None else {""}
            if options is None and item[0] is ops.SUBPATTERN:
                walk(item[1][3])
            elif options is None and item[0] is ops.MAX_REPEAT and item[1][0] > 0:
                walk(item[1][2])
        close(run)

    walk(parser.parse(pattern))
    return clauses


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row ``trigram``, ``row_key`` for each of these trigrams and text that holds it."""
    found = docs.select("row_key", F.lower("text").alias("text")).select(
        "row_key", F.explode(F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram"))
    return found.select("trigram", "row_key")


def candidates(index: DataFrame, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """``row_key`` and the ``kinds`` whose trigram query holds for the text."""
    parts = [(kind, c, a, t) for kind, clauses in queries.items() for c, clause in enumerate(clauses)
             for a, option in enumerate(clause) for t in sorted(option)]
    wanted = F.create_map(*[F.lit(x) for t in sorted({p[3] for p in parts}) for x in (t, [f"{k}/{c}/{a}" for k, c, a, u in parts if u == t])])
    needed = F.create_map(*[F.lit(x) for k, clauses in queries.items() for c, clause in enumerate(clauses)
                            for a, option in enumerate(clause) for x in (f"{k}/{c}/{a}", len(option))])
    # Each posting counts for the alternatives that ask for its trigram; an alternative holds if all its lists have the text.
    asked = index.select("row_key", F.explode(wanted[F.col("trigram")]).alias("option"))
    met = asked.groupBy("row_key", "option").count().filter(F.col("count") == needed[F.col("option")])
    clause = F.substring_index("option", "/", 2)
    by_text = met.groupBy("row_key").agg(F.collect_set(clause).alias("met"))
    kinds = F.array_compact(F.array(*[
        F.when(F.size(F.array_except(F.array(*[F.lit(f"{k}/{c}") for c in range(len(clauses))]), "met")) == 0, F.lit(k))
        for k, clauses in queries.items()]))
    return by_text.select("row_key", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def _running_sums(lengths: Column) -> Column:
    """Sums of all items up to each one, by adding what lies 1, 2, 4, ... places before."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(lengths) + 1)).cast("int"))
    return F.aggregate(steps, lengths, lambda sums, k: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.pow(F.lit(2), k).cast("int")), F.lit(0))))


def spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Start, order, end and kind of the rule's matches: leftmost and without overlap, short ones dropped afterwards."""
    pattern = F.lit(rule.pattern)

    def place(found: Column, gaps: Column) -> Column:
        ends = _running_sums(F.zip_with(found, gaps, lambda m, gap: F.length(m) + F.length(gap)))
        return F.zip_with(found, ends, lambda m, end: F.struct(
            (end - F.length(m)).alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")))

    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = lambda found: F.slice(F.split(text, rule.pattern, -1), 1, F.size(found))
    placed = bind(matches, lambda found: place(found, gaps(found)))
    if rule.least:
        lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
        placed = F.filter(F.zip_with(placed, lengths, lambda s, n: F.when(n >= rule.least, s)), lambda s: s.isNotNull())
    return placed


def listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``key`` and ``found`` for every document: the spans of all secrets by start, then by the order of the rules."""
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.xxhash64(docs[key], docs[text]).alias("row_key"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for clauses in queries.values() for clause in clauses for option in clause for t in option})
    if trigrams:
        index = stored(postings(rows, trigrams).distinct(), "trigram-postings")
        rows = rows.join(candidates(index, queries), "row_key", "left")
    else:
        rows = rows.withColumn("kinds", F.lit(None).cast("array<string>"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = F.concat(none, *[
        F.when((F.array_contains("kinds", r.kind) if r.kind in queries else F.lit(True)) & F.rlike("text", F.lit(r.pattern)),
               spans(F.col("text"), r, i)).otherwise(none) for i, r in enumerate(rules)])
    return rows.select(F.col("key").alias(key), F.coalesce(F.sort_array(found), none).alias("found"))


def report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts by kind and the spans of every document's secrets."""
    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return find_secrets(docs, key, text).select(
        key, *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
