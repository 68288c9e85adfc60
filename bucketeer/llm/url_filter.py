"""URL rules by host and path, looked up in a Bloom filter cascade.

The keys of a url are all its host's parent domains combined with the beginnings
of its path. The first level of a cascade is a Bloom filter of the listed keys;
the second holds those keys of the corpus that the first lets through wrongly,
the third the listed keys that the second lets through, and so on until none is
left. As the levels are fitted to every key that occurs in the corpus, a lookup
there is exact, and no url is joined with the rules.

The rows of the pages are kept as one struct column, so their own columns may have the
names of the judgement's. Repeated urls are judged alike; no pages give no rows.

The longest fitting rule decides. A url without a rule is allowed. A null url,
or one without ``://``, has an empty host and path, which no rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketeer.llm.bloom import bloom_filter, may_hold
from bucketeer.llm.common import ascii_lower, materialise, table

#: Rules as (host, beginning of the path, verdict).
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Most keys in one level of a cascade, so that its filter stays below 64 MiB; more are an error.
MAX_LEVEL_KEYS = 40_000_000


def split_urls(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` as the struct ``page``, with host and path of its url."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return pages.select(F.struct("*").alias("page"), ascii_lower(F.regexp_extract(url, pattern, 1)).alias("host"),
                        F.regexp_extract(url, pattern, 2).alias("path"))


def url_keys(path_lengths: list[int]) -> Column:
    """Every parent domain of host joined with the beginnings of path that rules can have."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in path_lengths]),
                      lambda x: x.isNotNull())
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[bytes]:
    """Filters that tell exactly which keys of ``universe`` are in ``listed`` (both distinct, column ``key``)."""
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    levels: list[bytes] = []
    while count := inside.count():
        if count > MAX_LEVEL_KEYS:
            raise ValueError(f"a cascade level of {count} keys is too large to send to every executor")
        bits = bloom_filter(inside, count, len(levels))
        passed = materialise(outside.where(may_hold(bits, F.col("key"), len(levels))), "cascade-level")
        levels.append(bits)
        inside, outside = passed, inside
    return levels


def in_cascade(levels: list[bytes], key: Column) -> Column:
    """A key is listed if the first level without it is the second, the fourth and so on."""
    result = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        result = F.when(~may_hold(levels[level], key, level), F.lit(level % 2 == 1)).otherwise(result)
    return result


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every row of ``pages`` as the struct ``page``, with host, path, the longest fitting rule (host and path joined, or null) and its verdict.

    ``rules`` has columns host, path and verdict (allow or block).
    """
    rules = rules.select(F.concat("host", "path").alias("key"), "verdict", F.length("path").alias("length")).distinct()
    lengths = sorted(row.length for row in rules.select("length").distinct().collect())  # bounded by the longest path
    urls = split_urls(pages).withColumn("keys", url_keys(lengths))
    universe = materialise(urls.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    allowed, blocked = (build_cascade(rules.where(F.col("verdict") == x).select("key").distinct(), universe)
                        for x in ("allow", "block"))
    fitting = F.filter("keys", lambda key: in_cascade(allowed, key) | in_cascade(blocked, key))
    rule = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("length"), key.alias("key"))))["key"]
    return urls.withColumn("rule", rule).withColumn(
        "verdict", F.when(F.col("rule").isNotNull() & in_cascade(blocked, F.col("rule")), "block").otherwise("allow")).drop("keys")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url judged by RULES."""
    rows = F.array(*[F.struct(*[F.lit(x).alias(name) for name, x in zip(("host", "path", "verdict"), rule)]) for rule in RULES])
    rules = spark.range(1).select(F.inline(rows))
    return judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), rules).select(
        "page.page_id", "host", "path", "rule", "verdict")
