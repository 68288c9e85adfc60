"""Secrets in texts, found through a trigram index.

From each rule's pattern follows which three-letter sequences every match must
contain, as a Boolean query. An inverted index holds the documents of each such
trigram; intersecting them gives the few documents the pattern has to be tried
on. A rule without mandatory trigrams is tried on every text.

Spans are leftmost and don't overlap within a rule; they count code points, the
end excluded. Null texts are empty and have none. Only built-in functions run on
the data.
"""

from __future__ import annotations

from functools import reduce
from re import _constants as node
from re import _parser as pattern_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketeer.llm.bloom import where_held
from bucketeer.llm.common import materialise, table


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0  # the group that must have at least ``least`` characters
    least: int = 1


#: Kinds of secrets in the order in which spans at one place are listed.
RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
]

#: A query is a list of clauses that must all hold; a clause holds if all trigrams of one of its sets occur.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str, most_strings: int = 64) -> Query:
    """The trigrams, in lower case, that a text must contain for the pattern to match; empty if none must."""
    clauses: Query = []

    def close(strings: set[str]) -> set[str]:
        """What the pattern has spelled so far must occur as it stands."""
        if all(len(x) >= 3 for x in strings):
            clauses.append([frozenset(x[i:i + 3] for i in range(len(x) - 2)) for x in sorted(strings)])
        return {""}

    def spell(items, strings: set[str]) -> set[str] | None:
        """The strings extended by every way to match the items; null if there are too many ways."""
        for kind, value in items:
            if kind is node.LITERAL:
                ends = {chr(value).lower()}
            elif kind is node.SUBPATTERN:
                ends = spell(value[3], {""})
            elif kind is node.BRANCH:
                ways = [spell(x, {""}) for x in value[1]]
                ends = None if None in ways else set().union(*ways)
            elif kind is node.MAX_REPEAT and value[:2] == (0, 1):
                once = spell(value[2], {""})
                ends = None if once is None else once | {""}
            elif kind is node.IN and all(x[0] is node.LITERAL for x in value):
                ends = {chr(x[1]).lower() for x in value}
            else:
                return None
            if ends is None or len(ends) * len(strings) > most_strings:
                return None
            strings = {a + b for a in strings for b in ends}
        return strings

    run = {""}
    for item in pattern_parser.parse(pattern):
        longer = spell([item], run)
        run = close(run) if longer is None else longer
    close(run)
    return clauses


def build_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Write the postings (trigram, key) of the given trigrams; ``documents`` has key and text."""
    low = F.lower("text")
    found = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(x)), F.lit(x)) for x in trigrams]))
    return materialise(documents.select("key", F.explode(found).alias("trigram")), "trigram-index")


def candidates(index: DataFrame, query: Query) -> DataFrame:
    """Keys of the documents whose trigrams satisfy the query."""
    wanted = sorted(set().union(*(x for clause in query for x in clause)))
    has = {x: F.col(f"has_{i}") for i, x in enumerate(wanted)}
    found = index.where(F.col("trigram").isin(wanted)).groupBy("key").agg(
        *[F.bool_or(F.col("trigram") == x).alias(f"has_{i}") for i, x in enumerate(wanted)])

    def every(conditions: list[Column]) -> Column:
        return reduce(lambda a, b: a & b, conditions)

    def some(conditions: list[Column]) -> Column:
        return reduce(lambda a, b: a | b, conditions)

    return found.where(every([some([every([has[x] for x in sorted(way)]) for way in clause]) for clause in query])).select("key")


def rule_matches(documents: DataFrame, rule: Rule, order: int) -> DataFrame:
    """key, kind, order, start and end of every match in ``documents`` (key and text)."""
    pattern = F.lit(rule.pattern)
    # The text between matches and the matches themselves, in turn, give each match's place.
    each = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length).alias("inner"))
    matches = documents.where(F.col("text").rlike(rule.pattern)).dropDuplicates(["key"]).select(
        "key", F.posexplode(each).alias("place", "match")).select("key", "place", "match.*").where("size is not null")
    before = Window.partitionBy("key").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    return matches.withColumn("end", end).where(F.col("inner") >= rule.least).select(
        "key", F.lit(rule.kind).alias("kind"), F.lit(order).alias("order"), (F.col("end") - F.col("size")).alias("start"), "end")


def find_secrets(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Every document (doc_id, text) with ``found``: its spans as structs of start, order, end and kind, sorted."""
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({x for query in queries.values() for clause in query for way in clause for x in way})
    index = build_index(texts, trigrams) if trigrams else None
    matches = []
    for order, rule in enumerate(rules):
        chosen = texts
        if queries[rule]:
            keys = materialise(candidates(index, queries[rule]), "secret-candidates")
            chosen = where_held(texts, F.col("key"), keys, keys.count())
        matches.append(rule_matches(chosen, rule, order))
    spans = reduce(DataFrame.unionByName, matches).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "order", "end", "kind"))).alias("found"))
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    return texts.select("doc_id", "key").join(spans, "key", "left").select("doc_id", F.coalesce("found", none).alias("found"))


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts of each kind of secret per document, and where they are."""
    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.array_join(F.transform("found", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return find_secrets(documents).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans.cast("binary"), 256).alias("base_sha256"),
        spans.alias("spans"))


def secrets_in_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the secrets in its whole text."""
    return secret_report(table(spark, tables_dir, "documents"))
