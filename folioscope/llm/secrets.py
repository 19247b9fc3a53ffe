"""Secret scanning through a trigram index, in Spark's own functions throughout.

Each rule's regular expression is turned into trigrams that any match must hold.
An index of those trigrams over all documents is intersected to find each rule's
candidates, and only they are searched. Rules without such trigrams, like long
hexadecimal runs, search every document.
"""

from __future__ import annotations

import re._parser as regex_parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.llm.tables import free_name, stored


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: In order of precedence between spans with the same start.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
_MOST_STRINGS = 64


def _strings(items) -> set[str] | None:
    """Every string that a part of a pattern matches, or None if there are too many to list."""
    found = {""}
    for kind, value in items:
        match str(kind):
            case "LITERAL":
                options = {chr(value)}
            case "IN" if all(str(k) == "LITERAL" for k, _ in value):
                options = {chr(v) for _, v in value}
            case "BRANCH":
                each = [_strings(branch) for branch in value[1]]
                options = None if None in each else set().union(*each)
            case "SUBPATTERN":
                options = _strings(value[-1])
            case "MAX_REPEAT" if value[1] <= 4:
                once = _strings(value[2])
                options = None if once is None else {"".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
            case _:
                options = None
        if options is None or len(found) * len(options) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in options}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Lower-case trigrams that a match needs: all clauses, of each any alternative, of that every trigram.

    An empty list means that nothing is sure to occur.
    """
    clauses, run = [], []

    def close() -> None:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in (x.lower() for x in _strings(run) or {""})}
        if all(sets):
            clauses.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))
        run.clear()

    for item in regex_parser.parse(pattern):
        if _strings([*run, item]) is None:
            close()
        if _strings([item]) is not None:
            run.append(item)
    close()
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: a row ``trigram, doc_id`` for each trigram that a text holds in either case."""
    text = F.lower("text")
    held = F.array(*[F.struct(F.contains(text, F.lit(t)).alias("held"), F.lit(t).alias("trigram")) for t in trigrams])
    # In a projection of its own each text is folded once; a plain inline would add a filter that searches it again.
    rows = docs.select("doc_id", held.alias("found")).select("doc_id", F.inline_outer("found"))
    return rows.filter("held").select("doc_id", "trigram").distinct()


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents that may match rules with sure trigrams: ``doc_id`` and the ``kinds`` to search for."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    names = ("kind", "clauses", "clause", "alternative", "size", "trigram")
    needs = [
        dict(zip(names, (kind, len(clauses), c, a, len(alternative), trigram)))
        for kind, clauses in queries.items()
        for c, clause in enumerate(clauses)
        for a, alternative in enumerate(clause)
        for trigram in sorted(alternative)
    ]
    rows = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in need.items()]) for need in needs])
    wanted = docs.sparkSession.range(1).select(F.inline(rows))
    postings = trigram_postings(docs, sorted({need["trigram"] for need in needs}))
    met = postings.join(F.broadcast(wanted), "trigram")  # a few rows per rule
    met = met.groupBy("doc_id", "kind", "clauses", "clause", "alternative", "size").count().filter("count = size")
    met = met.groupBy("doc_id", "kind", "clauses").agg(F.countDistinct("clause").alias("met")).filter("met = clauses")
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of one rule as structs of start, rank, kind and end, in code points."""
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("judged"),
    )

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))

    def step(state: Column, part: Column) -> Column:
        start = state.at + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        found = F.when(part["judged"] >= rule.least, F.array(span(start, end))).otherwise(F.array().cast(kind))
        return F.struct(end.alias("at"), F.concat(state.spans, found).alias("spans"))

    kind = "array<struct<start:int,rank:int,kind:string,end:int>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))
    return F.aggregate(lengths, begin, step, lambda state: state.spans)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "spans") -> DataFrame:
    """Add ``column``, which replaces one of that name: an array of ``start, rank, kind, end`` by start, then by the order of the rules.

    Matches are leftmost and don't overlap within a rule; spans of different rules
    may. Places count code points and ``end`` is exclusive. A null or empty text has
    no spans. Repeated rows, and rows that share an id, are each searched by
    themselves; a null id means that every rule searches the text.
    """
    found = stored(candidates(docs.select("doc_id", "text"), rules), "candidates")
    candidate, kinds = (free_name(name, docs.columns) for name in ("candidate", "kinds"))
    found = found.filter("doc_id IS NOT NULL").select(F.col("doc_id").alias(candidate), F.col("kinds").alias(kinds))
    text = F.coalesce("text", F.lit(""))
    spans = []
    for rank, rule in enumerate(rules):
        search = _spans(text, rule, rank)
        if trigram_query(rule.pattern):
            search = F.when(F.array_contains(kinds, rule.kind) | F.col("doc_id").isNull(), search)
        spans.append(F.coalesce(search, F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")))
    joined = docs.join(found, F.col("doc_id") == F.col(candidate), "left")
    return joined.withColumn(column, F.array_sort(F.concat(*spans))).drop(candidate, kinds)


def redact(text: Column, spans: Column) -> Column:
    """The text with each stretch covered by spans replaced by its first rule's name in brackets."""

    def step(state: Column, span: Column) -> Column:
        fresh = span.start >= state["at"]
        kept = F.substr(text, state["at"] + 1, F.greatest(span.start - state["at"], F.lit(0)))
        added = F.when(fresh, F.concat(kept, F.lit("["), span.kind, F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span.end).alias("at"), F.concat(state.parts, F.array(added)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s.parts, ""), F.substr(text, s["at"] + 1)))
