"""Secrets in texts: a trigram index finds the candidates, regular expressions verify them.

From each rule's expression follows which three-letter sequences a matching text must contain.
An inverted index of those trigrams is intersected to get candidate documents, and only these
are searched with the expression. Rules without mandatory trigrams search every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import local_frame


#: Matches of one text are placed in blocks of this many, since an array is copied whenever it grows.
BLOCK_MATCHES = 256


@dataclass(frozen=True)
class Rule:
    """``group`` of a match must have at least ``least`` characters, or the match is dropped."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Well-known formats of credentials.
BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
]
MORE_RULES = [
    Rule("code_host", r"gh[opusr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed_claims", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams such that every match has all trigrams of at least one set.

    An empty set in the result means that the pattern has no mandatory trigrams.
    """
    parser = re._parser

    def either(parts) -> list[frozenset[str]]:
        sets, run = [frozenset()], ""

        def both(more: list[frozenset[str]]) -> None:
            sets[:] = {one | other for one in sets for other in more}
        for operator, value in [*parts, (None, None)]:
            if operator is parser.LITERAL:
                run += chr(value).lower()
                continue
            both([frozenset(run[at:at + 3] for at in range(len(run) - 2))])
            run = ""
            if operator is parser.SUBPATTERN:
                both(either(value[-1]))
            elif operator is parser.BRANCH:
                both([found for branch in value[1] for found in either(branch)])
            elif operator is parser.MAX_REPEAT and value[0]:
                both(either(value[2]))
        return sets
    return sorted(either(parser.parse(pattern)), key=sorted)


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id`` and ``rules``: the kinds with mandatory trigrams that may match in the document."""
    queries = [(rule.kind, at, trigram, len(needed)) for rule in rules
               for at, needed in enumerate(trigram_query(rule.pattern)) for trigram in sorted(needed)]
    wanted = local_frame(docs.sparkSession, queries, "kind string, choice int, trigram string, needed int")
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.col("lowered").contains(trigram), F.lit(trigram))
                                     for trigram in sorted({query[2] for query in queries})]))
    postings = lowered.select("doc_id", F.explode(held).alias("trigram")).distinct()
    return (postings.join(F.broadcast(wanted), "trigram").groupBy("doc_id", "kind", "choice", "needed").count()
            .where(F.col("count") == F.col("needed")).groupBy("doc_id").agg(F.collect_set("kind").alias("rules")))


def match_spans(text: Column, rule: Rule, order: int) -> Column:
    """Sorted array of ``start``, ``order``, ``kind``, ``end`` (code points, end exclusive) of all matches.

    Matches do not overlap; their places follow from the lengths of the matches and the text between.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                          F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    kind = "struct<start:int,order:int,kind:string,end:int>"
    none = F.array().cast(f"array<{kind}>").alias("spans")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= rule.least, F.concat(
            state["spans"], F.array(span.cast(kind)))).otherwise(state["spans"]).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(state["at"].alias("at"), none), step, lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["spans"], done["spans"]).alias("spans")))

    def place(found: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(found), F.lit(BLOCK_MATCHES)),
                             lambda first: F.slice(found, first, F.lit(BLOCK_MATCHES)))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), none), add_block, lambda state: state["spans"])
    # The one-element array gives the pieces a name, so that they are found once and not for every block.
    return F.transform(F.array(pieces), place)[0]


def find_secrets(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: ``doc_id`` and one array of spans per rule, named by its kind.

    The whole text is searched; null counts as empty. Repeated rows stay repeated.
    """
    filled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = [rule for rule in rules if all(trigram_query(rule.pattern))]
    likely = candidates(filled, indexed).withColumnRenamed("doc_id", "likely_id")
    joined = filled.join(likely, F.col("doc_id").eqNullSafe(F.col("likely_id")), "left")

    def spans(order: int, rule: Rule) -> Column:
        found = match_spans(F.col("text"), rule, order)
        may_match = F.array_contains("rules", rule.kind) if rule in indexed else F.col("text").rlike(rule.pattern)
        return F.when(may_match, found).otherwise(F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>"))
    return joined.select("doc_id", *[spans(order, rule).alias(rule.kind) for order, rule in enumerate(rules)])


def join_spans(*spans: str) -> Column:
    """``kind:start:end`` of all spans in the named columns, by start and order of the rules, joined by commas."""
    return F.array_join(F.transform(F.array_sort(F.concat(*spans)), lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")
