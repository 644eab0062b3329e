"""Allow and block rules for URLs, by a sort-merge range join in column expressions.

A rule names a host and the start of a path. With the host's labels reversed,
host and path make a key (``com.example/en/``), and the rule covers the
interval of keys that begin with its own. A URL has one key for its host and
one for each domain above it, so its rules are those whose intervals hold one
of its keys.

All keys are sorted, cut into ranges, and swept together with the rules that
reach into the range. Intervals of prefixes lie within each other or apart, so
the active rules form a stack: its height is how many rules have begun and not
ended, and its top is the last rule that began at this height.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.tables import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A byte that UTF-8 never uses: a key followed by it lies behind all keys that begin with the key.
LAST = bytearray(b"\xff")
#: How much of a range's first and last key is kept to tell which rules may reach into it.
BOUND_BYTES = 512


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host in lower case (A to Z only), and the path. Both are empty without one."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _labels(host: Column) -> Column:
    """``www.example.com`` as com, example, www."""
    return F.reverse(F.split(host, r"\.", -1))


def _keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """row, key and part of every URL: its keys in order, cut into ranges. Only keys with a domain that has a rule are made."""
    deepest = rules.agg(F.coalesce(F.max(F.size(_labels(F.col("host")))), F.lit(0))).first()[0]
    labels = _labels(F.col("host"))
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    domains = F.when(F.lit(deepest) > 0, domains).otherwise(F.array().cast("array<string>"))
    named = rules.select(F.array_join(_labels(F.col("host")), ".").alias("domain")).distinct()
    keys = urls.select("row", "path", F.explode(domains).alias("domain")).join(named, "domain", "left_semi")
    keys = keys.select("row", F.concat("domain", "path").cast("binary").alias("key"))
    # Rows with one and the same key may lie in several ranges.
    ranges = keys.repartitionByRange("key", "row").withColumn("part", F.spark_partition_id())
    return saved(ranges, "url-keys")


def _events(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Where rules begin and end, once for each range of keys that they reach into."""
    start = F.concat(F.array_join(_labels(F.col("host")), "."), F.col("path")).cast("binary")
    own = rules.select(F.struct(F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("size")).alias("rule"), start.alias("start"))
    own = own.withColumn("end", F.concat("start", F.lit(LAST)))
    bounds = keys.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    bounds = bounds.select("part", F.substring("low", 1, BOUND_BYTES), F.concat(F.substring("high", 1, BOUND_BYTES), F.lit(LAST))).orderBy("part")
    found = bounds.collect()  # a row for each partition
    lows, highs = (F.array(*(F.lit(r[i]) for r in found)).cast("array<binary>") for i in (1, 2))
    parts = F.array(*(F.lit(r[0]) for r in found)).cast("array<int>")
    first, to = F.size(F.filter(highs, lambda x: x < F.col("start"))), F.size(F.filter(lows, lambda x: x < F.col("end")))
    reached = own.where(to > first).withColumn("part", F.explode(F.slice(parts, first + 1, to - first)))
    ends = F.array(F.struct(F.col("start").alias("key"), F.lit(1).alias("step")), F.struct(F.col("end").alias("key"), F.lit(-1).alias("step")))
    return reached.select("part", "rule", F.explode(ends).alias("at")).select("part", "at.key", "at.step", F.when(F.col("at.step") == 1, F.col("rule")).alias("begins"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """All columns of ``pages`` with host, path, rule and verdict.

    rules: host, path and verdict. A rule fits its host and all hosts below it,
    where the URL's path starts with the rule's. Of those that fit, the longest
    one decides (host and path together, then the host); of rules equal in both,
    ``block`` does. ``rule`` is its host and path, null where none fits; then the
    verdict is ``default``. Rules with a null are skipped, a null path is empty.
    A null URL, or one without ``://``, has an empty host and path. Rows that are
    equal are judged one by one, and an empty table gives an empty one. Columns
    called host, path, rule or verdict are replaced. A very long URL costs its
    length once for each domain above its host that has rules.
    """
    made = ("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col(url))
    # The input's columns travel in one struct, so that none can clash with the columns made here.
    row = F.struct(*(pages[c] for c in pages.columns if c not in made)).alias("page")
    schema = T.StructType([pages.schema[c] for c in pages.columns if c not in made])
    urls = saved(pages.select(F.monotonically_increasing_id().alias("row"), host.alias("host"), path.alias("path"), row), "urls")
    rules = rules.where("host is not null and verdict is not null").select(
        F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    )
    rules = saved(rules.groupBy("host", "path").agg(F.max_by("verdict", F.col("verdict") == "block").alias("verdict")), "url-rules")
    keys = _keys(urls, rules)
    events = _events(keys, rules).withColumn("row", F.lit(None).cast("long"))
    points = keys.select("part", "key", F.lit(0).alias("step"), F.lit(None).cast(events.schema["begins"].dataType).alias("begins"), "row")
    # At equal keys rules begin before URLs are met; no URL's key equals an end.
    order = [F.col("key"), F.desc("step")]
    swept = points.unionByName(events).withColumn("height", F.sum("step").over(Window.partitionBy("part").orderBy(*order)))
    top = F.last("begins", ignorenulls=True).over(Window.partitionBy("part", "height").orderBy(*order))
    swept = swept.withColumn("top", top).where("row is not null and height > 0")
    longest = F.max_by("top", F.struct(F.length("top.rule"), "top.size")).alias("top")
    judged = saved(swept.groupBy("row").agg(longest), "judged-urls")
    result = urls.join(judged, "row", "left")
    columns = [F.col("page")[x.name].alias(x.name) for x in schema]
    return result.select(*columns, "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict"))
